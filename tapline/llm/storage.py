"""Intermediate tables in the cluster's shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tapline.sources.sinks import shared_dir


def stored(df: DataFrame, name: str, plain: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the written table.

    No later step needs the shuffle files behind it then. Spark deletes them when the JVM collects the finished
    plan, which can take half an hour; asking for it here keeps a job's disk use near that of its largest step.

    Spark broadcasts a table by the size of its files. One that repeats few values a great many times is far larger in
    memory; ``plain`` writes it without dictionary and compression, so that its files tell its true size.
    """
    path = f"{shared_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    writer = df.write.options(**{"parquet.enable.dictionary": "false", "compression": "none"}) if plain else df.write
    writer.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)
