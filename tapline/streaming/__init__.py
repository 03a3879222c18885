"""Structured Streaming jobs: the same rules as the batch jobs, kept up to date as logs arrive.

Every job checkpoints its progress and writes through idempotent sinks, so a
stop and restart neither loses nor repeats rows.
"""
