"""Session settings the jobs are designed for.

The jobs leave physical choices to Catalyst and adaptive execution: AQE sizes
shuffle partitions from measured map output, broadcasts a join side only when
its measured size is under the threshold, and splits skewed join partitions.
:func:`tuning` returns settings in that spirit for a given input size and
cluster; :func:`apply` sets those that a running session accepts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def tuning(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """SQL settings for reading ``input_bytes`` on ``total_cores`` cores.

    The initial shuffle partition count is high enough that each partition
    holds about ``target_partition_bytes`` of input (AQE merges small ones),
    and never below three waves of the cluster's cores.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set each setting on a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)
