"""Readers and writers: raw logs, landing files and feature-table sinks."""
