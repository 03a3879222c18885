"""Comparison of two feature tables: shape, columns, distributions, drift and row differences.

Both sides are tagged and unioned so that each comparison is one pass over
the data; no row of one side is ever paired with rows of the other beyond an
equality grouping.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.columns import nan_to_null
from tapline.operators.profile import NUMERIC_TYPES, column_stats
from tapline.operators.ranking import running_totals
from tapline.schemas import FEATURE_NAMES
from tapline.sources.sinks import kept_table


def _tagged(left: DataFrame, right: DataFrame, columns=None) -> DataFrame:
    cols = columns or [c for c in left.columns if c in right.columns]
    return (left.select(F.lit("left").alias("_side"), *cols)
            .unionByName(right.select(F.lit("right").alias("_side"), *cols)))


def compare_shape(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Names, rows and columns of each side and the absolute row difference."""
    counts = (left.select(F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(F.lit(0).alias("_l"), F.lit(1).alias("_r")))
              .agg(F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
                   F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows")))
    return counts.select(F.lit(left_name).alias("left_name"), F.lit(right_name).alias("right_name"),
                         "left_rows", "right_rows", F.lit(len(left.columns)).alias("left_columns"),
                         F.lit(len(right.columns)).alias("right_columns"),
                         F.abs(F.col("left_rows") - F.col("right_rows")).alias("row_difference"))


def compare_columns(spark: SparkSession, left: DataFrame, right: DataFrame) -> DataFrame:
    """Every column name of either side with where it exists (schemas only)."""
    names = list(dict.fromkeys(left.columns + right.columns))
    rows = [(n, n in left.columns, n in right.columns) for n in names]
    return spark.createDataFrame(rows, "column_name string, in_left boolean, in_right boolean")


def compare_distributions(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per common column: whether types agree, distinct counts (text), mean and std (numbers)."""
    common = [c for c in left.columns if c in right.columns]
    same = [c for c in common if left.schema[c].dataType == right.schema[c].dataType]
    stats = column_stats(_tagged(left, right, same), group="_side")
    pivoted = stats.groupBy("column_name").pivot("_side", ["left", "right"]).agg(
        F.first("distinct_count").alias("distinct"), F.first("mean").alias("mean"), F.first("std").alias("std"))
    # every common column is listed, even when a side (or both) has no rows
    names = left.sparkSession.createDataFrame([(c,) for c in same], "column_name string")
    wide = names.join(pivoted, "column_name", "left")
    numeric = [c for c in same if isinstance(left.schema[c].dataType, NUMERIC_TYPES)]
    text = [c for c in same if isinstance(left.schema[c].dataType, T.StringType)]
    out = wide.select(
        "column_name", F.lit(True).alias("types_match"),
        *[F.when(F.col("column_name").isin(text or [""]), F.coalesce(f"{s}_distinct", F.lit(0)))
          .otherwise(F.col(f"{s}_distinct")).alias(f"{s}_distinct") for s in ("left", "right")],
        *[F.when(F.col("column_name").isin(numeric or [""]), F.col(f"{s}_{k}")).alias(f"{s}_{k}")
          for s, k in (("left", "mean"), ("right", "mean"), ("left", "std"), ("right", "std"))])
    spark = left.sparkSession
    mismatched = [c for c in common if c not in same]
    if mismatched:
        flagged = spark.createDataFrame([(c, False) for c in mismatched], "column_name string, types_match boolean")
        for k in ("left_distinct", "right_distinct"):
            flagged = flagged.withColumn(k, F.lit(None).cast("bigint"))
        for k in ("left_mean", "right_mean", "left_std", "right_std"):
            flagged = flagged.withColumn(k, F.lit(None).cast("double"))
        out = out.unionByName(flagged)
    return out


def metric_drift(left: DataFrame, right: DataFrame, metrics=("clicked",) + FEATURE_NAMES) -> DataFrame:
    """Mean of each metric on both sides (NaN as null) and their absolute difference."""
    present = [m for m in metrics if m in left.columns and m in right.columns]
    tagged = _tagged(left, right, present)
    aggs = []
    for i, m in enumerate(present):
        v = nan_to_null(F.col(m).cast("double"))
        aggs += [F.avg(F.when(F.col("_side") == "left", v)).alias(f"_l{i}"),
                 F.avg(F.when(F.col("_side") == "right", v)).alias(f"_r{i}")]
    wide = tagged.agg(*aggs)
    parts = []
    for i, m in enumerate(present):
        parts += [F.lit(m), F.col(f"_l{i}"), F.col(f"_r{i}")]
    long = wide.select(F.stack(F.lit(len(present)), *parts).alias("metric", "left_mean", "right_mean"))
    return long.withColumn("abs_diff", F.abs(F.col("left_mean") - F.col("right_mean")))


def drift_verdicts(runs: DataFrame, metrics=("clicked",) + FEATURE_NAMES, run: str = "run_id",
                   alpha: float = 0.05) -> DataFrame:
    """For every pair of runs and metric: whether the two samples come from one distribution.

    Two-sample Kolmogorov-Smirnov test over non-null, non-NaN values. ``statistic`` is the greatest difference between
    the two sides' shares of values up to the same point, ``threshold`` its limit at level ``alpha``. Both are null
    where a side has no values. Rows without a run are left out.

    Values are counted per run first. What is copied for each pair are distinct values with their counts, and shares
    run up over ranges of values, so neither a frequent value nor a long run lands in one task.
    """
    names = runs.select(F.col(run).alias("_run")).where("_run IS NOT NULL").distinct()
    pairs = (names.select(F.col("_run").alias("left_run"))
             .join(names.select(F.col("_run").alias("right_run")), F.col("left_run") < F.col("right_run")))
    wanted = pairs.withColumn("metric", F.explode(F.array(*[F.lit(m) for m in metrics])))

    values = runs.select(F.col(run).alias("_run"), F.stack(
        F.lit(len(metrics)), *[c for m in metrics for c in (F.lit(m), nan_to_null(F.col(m).cast("double")))])
        .alias("metric", "value")).where("_run IS NOT NULL AND value IS NOT NULL")
    counts = kept_table(values.groupBy("_run", "metric", (F.col("value") + F.lit(0.0)).alias("value"))
                        .agg(F.count(F.lit(1)).alias("n")), "run-values")
    sizes = counts.groupBy("_run", "metric").agg(F.sum("n").alias("size"))
    none = F.lit(0).cast("long")
    sides = (pairs.join(counts, F.col("_run") == F.col("left_run"))
             .select("left_run", "right_run", "metric", "value", F.col("n").alias("_l"), none.alias("_r"))
             .unionByName(pairs.join(counts, F.col("_run") == F.col("right_run"))
                          .select("left_run", "right_run", "metric", "value", none.alias("_l"), F.col("n").alias("_r"))))
    keys = ["left_run", "right_run", "metric"]
    merged = sides.groupBy(*keys, "value").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    upto = running_totals(merged, "value", keys, ("_l", "_r"))

    def of(side: str, name: str) -> DataFrame:
        return sizes.select(F.col("_run").alias(side), "metric", F.col("size").alias(name))

    sized = (wanted.join(of("left_run", "left_values"), ["left_run", "metric"], "left")
             .join(of("right_run", "right_values"), ["right_run", "metric"], "left")
             .withColumns({c: F.coalesce(c, none) for c in ("left_values", "right_values")}))
    gap = F.abs((F.col("_before_l") + F.col("_l")) / F.col("left_values")
                - (F.col("_before_r") + F.col("_r")) / F.col("right_values"))
    both = F.col("left_values") * F.col("right_values").cast("double")
    largest = (upto.join(sized.where(both > 0), keys).groupBy(*keys).agg(F.max(gap).alias("statistic")))
    limit = F.sqrt(F.lit(-math.log(alpha / 2) / 2) * (F.col("left_values") + F.col("right_values")) / both)
    return (sized.join(largest, keys, "left").withColumn("threshold", F.when(both > 0, limit))
            .select(*keys, "left_values", "right_values", "statistic", "threshold",
                    (F.col("statistic") > F.col("threshold")).alias("drifted")))


def row_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiset difference over all columns: which side has surplus copies of a row, and how many."""
    cols = [c for c in left.columns if c in right.columns]
    tagged = (left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r"))
              .unionByName(right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))))
    counts = tagged.groupBy(*cols).agg(F.sum("_l").alias("_cl"), F.sum("_r").alias("_cr"))
    return (counts.where(F.col("_cl") != F.col("_cr"))
            .select(F.when(F.col("_cl") > F.col("_cr"), "left_only").otherwise("right_only").alias("side"),
                    *cols, F.abs(F.col("_cl") - F.col("_cr")).cast("bigint").alias("copies")))


NODES = 1 << 16  # digests of one level; as many rows at most are broadcast
FEW_ROWS = 1_000_000


def changed_rows(left: DataFrame, right: DataFrame, nodes: int = NODES, few_rows: int = FEW_ROWS) -> DataFrame:
    """The result of :func:`row_diff`, for tables that are equal but for a few rows.

    Rows are dealt into blocks by hash, and each block has a digest of its rows on either side. Blocks whose digests
    differ are cut into smaller ones, as many as ``nodes`` allows, and compared again, until they hold at most
    ``few_rows`` rows or can't be cut much finer. Only rows of the last differing blocks are shuffled; of equal tables,
    none is. Each level reads both tables once.

    Digests are sums of 64-bit hashes: a changed block looks equal with a chance of about 2**-64.
    """
    cols = [c for c in left.columns if c in right.columns]
    # a hash passes over nulls, so which columns are null goes in too
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in cols], *[F.col(f"`{c}`").isNull() for c in cols])
    sides = [side.select(*cols, row_hash.alias("_hash"), F.lit(0).alias("_node")) for side in (left, right)]
    fan, level = nodes, 0
    while True:
        level += 1
        sides = [side.withColumn("_node", F.col("_node") * fan
                                 + F.pmod(F.xxhash64("_hash", F.lit(level)), F.lit(fan)).cast("int")) for side in sides]
        digests = (sides[0].select("_node", F.lit(1).alias("_side"), "_hash")
                   .unionByName(sides[1].select("_node", F.lit(-1).alias("_side"), "_hash"))
                   .groupBy("_node").agg(F.sum("_side").alias("more"), F.count(F.lit(1)).alias("rows"),
                                         F.sum(F.col("_side") * F.col("_hash").cast("decimal(20,0)")).alias("digest")))
        differing = digests.where("more <> 0 OR digest <> 0").select("_node", "rows").collect()
        if not differing:
            return row_diff(*[side.select(*cols).where(F.lit(False)) for side in sides])
        places = left.sparkSession.createDataFrame(
            [(row["_node"], i) for i, row in enumerate(differing)], "_node int, _place int")
        sides = [side.join(F.broadcast(places), "_node").withColumn("_node", F.col("_place")).drop("_place")
                 for side in sides]
        fan = nodes // len(differing)
        if fan < 4 or sum(row["rows"] for row in differing) <= few_rows:
            return row_diff(*[side.select(*cols) for side in sides])


def drift_by_group(left: DataFrame, right: DataFrame, group: str,
                   metrics=("clicked",) + FEATURE_NAMES) -> DataFrame:
    """Per group value and metric: both sides' means (NaN as null) and their absolute difference.

    One grouping over both tagged sides; groups present on one side only get
    a null mean for the other.
    """
    present = [m for m in metrics if m in left.columns and m in right.columns]
    tagged = _tagged(left, right, [group] + present)
    aggs = []
    for i, m in enumerate(present):
        v = nan_to_null(F.col(m).cast("double"))
        aggs += [F.avg(F.when(F.col("_side") == "left", v)).alias(f"_l{i}"),
                 F.avg(F.when(F.col("_side") == "right", v)).alias(f"_r{i}"),
                 F.count_if(F.col("_side") == "left").alias(f"_nl{i}"),
                 F.count_if(F.col("_side") == "right").alias(f"_nr{i}")]
    wide = tagged.groupBy(group).agg(*aggs)
    parts = []
    for i, m in enumerate(present):
        parts += [F.lit(m), F.col(f"_nl{i}"), F.col(f"_nr{i}"), F.col(f"_l{i}"), F.col(f"_r{i}")]
    long = wide.select(group, F.stack(F.lit(len(present)), *parts).alias(
        "metric", "left_rows", "right_rows", "left_mean", "right_mean"))
    return long.withColumn("abs_diff", F.abs(F.col("left_mean") - F.col("right_mean")))
