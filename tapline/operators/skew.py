"""Equality joins in which one key may hold a large share of all rows.

A plain shuffle join sends all rows of a key to one task. Here the keys that hold many rows of the left side are
found first. Their left rows are dealt over several salts, and their right rows are copied to each of these.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is cut into pieces of at least this share of all left rows, so at most this many keys are frequent.
PIECES = 1000
MIN_ROWS = 10_000


def frequent_keys(rows: DataFrame, on: list[str], pieces: int = PIECES, min_rows: int = MIN_ROWS) -> DataFrame:
    """Keys with more than ``1 / pieces`` of all rows, and at least ``min_rows``, with ``_salts``: how many pieces
    of that size each one fills. There are fewer than ``pieces`` such keys, whatever the data."""
    counts = rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on]))
    total = rows.count()
    piece = max(total // pieces, min_rows)
    return counts.where(F.col("_n") > piece).select(*on, F.ceil(F.col("_n") / piece).cast("int").alias("_salts"))


def spread_join(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
                pieces: int = PIECES, min_rows: int = MIN_ROWS) -> DataFrame:
    """``left.join(right, on, how)`` with the rows of frequent keys dealt over many tasks.

    ``how`` is inner, left, left_semi or left_anti. The result has the same rows as the plain join. Left rows with a
    null key match nothing and are dealt over many tasks too. A row's salt depends on its values and its partition
    only, so a task that runs again deals its rows the same way.
    """
    on = [on] if isinstance(on, str) else list(on)
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"{how!r} can't be spread: rows of the right side would repeat")
    hot = F.broadcast(frequent_keys(left, on, pieces, min_rows))
    without_key = reduce(or_, [F.col(k).isNull() for k in on])
    place = F.xxhash64(*[F.col(f"`{c.name}`") for c in left.schema if "map" not in c.dataType.simpleString()],
                       F.spark_partition_id())
    salts = F.when(without_key, F.lit(pieces)).otherwise(F.coalesce("_salts", F.lit(1)))
    dealt = left.join(hot, on, "left").withColumn("_salt", F.pmod(place, salts).cast("int")).drop("_salts")
    copied = (right.join(hot, on, "left")
              .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))).drop("_salts"))
    return dealt.join(copied, [*on, "_salt"], how).drop("_salt")
