"""Grouping by keys that must be non-null.

The item key is produced by parsing a JSON payload. A plain ``IS NOT NULL``
filter on it is pushed by Catalyst below the projection that parses the
payload, so every payload would be parsed twice (once to filter, once to
project). Here null keys are grouped like any other and their groups are
dropped by a flag computed as an aggregate, which cannot be pushed down:
the payload is parsed once and the flag costs one comparison per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_groups(df: DataFrame, keys, *aggs: Column) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggs)`` restricted to groups whose keys are all non-null."""
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    out = df.groupBy(*keys).agg(*aggs, F.min(present.cast("int")).alias("_keys_present"))
    return out.where(F.col("_keys_present") == 1).drop("_keys_present")
