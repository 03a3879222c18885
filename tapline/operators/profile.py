"""Profiles of a table: per-column statistics, quality figures, sizes and summaries.

Each profile is one aggregate over the table (all columns at once), reshaped
into one row per column with ``stack``. Statistics follow the column type:
distinct counts for text, mean and sample std for numbers (NaN is missing),
min and max for timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.columns import nan_to_null, safe_ratio
from tapline.operators.ranking import exact_quantiles
from tapline.schemas import FEATURE_NAMES, ITEM, TIME, USER

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# Bytes per value of fixed-width types in the size profile.
FIXED_WIDTH = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8,
               "timestamp_ntz": 8, "timestamp": 8, "date": 4, "boolean": 1}

STAT_FIELDS = [
    ("null_count", "bigint"), ("distinct_count", "bigint"), ("count", "bigint"),
    ("mean", "double"), ("std", "double"), ("min", "double"), ("max", "double"),
    ("min_ts", "timestamp_ntz"), ("max_ts", "timestamp_ntz"), ("bytes", "bigint"),
]


def _is(dtype, kinds) -> bool:
    return isinstance(dtype, kinds)


def _column_aggs(name: str, dtype, i: int, distinct: bool) -> list:
    c = F.col(name)
    missing = c.isNull() | F.isnan(c) if _is(dtype, FLOAT_TYPES) else c.isNull()
    value = nan_to_null(c) if _is(dtype, FLOAT_TYPES) else c
    typed_null = {t: F.lit(None).cast(t) for _, t in STAT_FIELDS}
    is_text = _is(dtype, T.StringType)
    is_num = _is(dtype, NUMERIC_TYPES)
    is_time = _is(dtype, TIME_TYPES)
    width = FIXED_WIDTH.get(dtype.simpleString())
    if is_text:
        size = F.coalesce(F.sum(F.octet_length(c)), F.lit(0))
    elif width is not None:
        size = F.count(c) * F.lit(width)
    else:
        size = F.lit(None)
    stats = {
        "null_count": F.count_if(missing),
        "distinct_count": F.count_distinct(c) if (is_text and distinct) else typed_null["bigint"],
        "count": F.count(value) if is_num else typed_null["bigint"],
        "mean": F.avg(value) if is_num else typed_null["double"],
        "std": F.stddev_samp(value) if is_num else typed_null["double"],
        "min": F.min(value).cast("double") if is_num else typed_null["double"],
        "max": F.max(value).cast("double") if is_num else typed_null["double"],
        "min_ts": F.min(c).cast("timestamp_ntz") if is_time else typed_null["timestamp_ntz"],
        "max_ts": F.max(c).cast("timestamp_ntz") if is_time else typed_null["timestamp_ntz"],
        "bytes": size.cast("bigint"),
    }
    return [stats[k].cast(t).alias(f"_{k}_{i}") for k, t in STAT_FIELDS]


def column_stats(df: DataFrame, group: str | None = None, distinct: bool = True) -> DataFrame:
    """One row per (group, column): type, rows and the statistics of :data:`STAT_FIELDS`."""
    cols = [f for f in df.schema.fields if f.name != group]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(cols):
        aggs += _column_aggs(f.name, f.dataType, i, distinct)
    wide = df.groupBy(group).agg(*aggs) if group else df.agg(*aggs)
    parts = []
    for i, f in enumerate(cols):
        parts += [F.lit(f.name), F.lit(f.dataType.simpleString())] + [F.col(f"_{k}_{i}") for k, _ in STAT_FIELDS]
    ids = [group] if group else []
    names = ["column_name", "data_type"] + [k for k, _ in STAT_FIELDS]
    return wide.select(*ids, F.col("_rows").alias("rows"), F.stack(F.lit(len(cols)), *parts).alias(*names))


def missing_values(df: DataFrame) -> DataFrame:
    """Null (and NaN) count per column with the percentage of rows affected."""
    s = column_stats(df, distinct=False)
    return s.select("column_name", "data_type", "null_count",
                    (F.try_divide(F.col("null_count") * 100.0, F.col("rows"))).alias("null_percent"))


def summary_report(df: DataFrame) -> DataFrame:
    """Per column: type, missing values, distinct count (text), mean and std (numbers), range (times)."""
    s = column_stats(df)
    return s.select("column_name", "data_type", "null_count",
                    F.try_divide(F.col("null_count") * 100.0, F.col("rows")).alias("null_percent"),
                    "distinct_count", "mean", "std",
                    F.when(F.col("data_type") == "timestamp_ntz", F.col("min_ts")).alias("min_ts"),
                    F.when(F.col("data_type") == "timestamp_ntz", F.col("max_ts")).alias("max_ts"))


def numeric_long(df: DataFrame, columns=None, group: str | None = None) -> DataFrame:
    """(group, column_name, value) for the non-null, non-NaN values of numeric columns."""
    cols = [f for f in df.schema.fields if f.name != group and _is(f.dataType, NUMERIC_TYPES)
            and (columns is None or f.name in columns)]
    parts = []
    for f in cols:
        parts += [F.lit(f.name), F.col(f.name).cast("double")]
    ids = [F.col(group)] if group else []
    out = df.select(*ids, F.stack(F.lit(len(cols)), *parts).alias("column_name", "value"))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def numeric_description(df: DataFrame, group: str | None = None) -> DataFrame:
    """Count, mean, std, min, exact interpolated quartiles and max per numeric column."""
    ids = [group] if group else []
    numeric = [f.name for f in df.schema.fields if f.name != group and _is(f.dataType, NUMERIC_TYPES)]
    stats = column_stats(df.select(*ids, *numeric), group, distinct=False)
    q = exact_quantiles(numeric_long(df, numeric, group), ids + ["column_name"], "value", (0.25, 0.5, 0.75))
    return (stats.join(q, ids + ["column_name"], "left")
            .select(*ids, "column_name", "count", "mean", "std", "min",
                    F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max"))


def approx_numeric_description(df: DataFrame, group: str | None = None, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with approximate quartiles (rank error about n / accuracy).

    Every (group, numeric column) gets a row; with no values its count is 0
    and the other statistics are null.
    """
    ids = [group] if group else []
    numeric = [f.name for f in df.schema.fields if f.name != group and _is(f.dataType, NUMERIC_TYPES)]
    long = numeric_long(df, numeric, group)
    stats = long.groupBy(*ids, "column_name").agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"), F.max("value").alias("max"))
    parts = [F.lit(c) for c in numeric]
    groups = df.select(*ids).distinct() if group else df.sparkSession.range(1).select()
    grid = groups.select(*ids, F.explode(F.array(*parts)).alias("column_name"))
    return (grid.join(stats, ids + ["column_name"], "left")
            .select(*ids, "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "min",
                    F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "max"))


def quality_profile(df: DataFrame) -> DataFrame:
    """Rows, columns, missing cells (nulls, plus NaN in floats) and surplus duplicate rows.

    One grouping over all columns gives every figure: equal rows share a
    group (null = null, NaN = NaN), so a group's missing cells are those of
    any of its rows times its size.
    """
    missing = F.lit(0)
    for f in df.schema.fields:
        c = F.col(f.name)
        miss = (c.isNull() | F.isnan(c)) if _is(f.dataType, FLOAT_TYPES) else c.isNull()
        missing = missing + miss.cast("int")
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_miss", missing)
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.coalesce(F.sum(F.col("_n") * F.col("_miss")), F.lit(0)).cast("bigint").alias("missing_cells"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def size_profile(df: DataFrame) -> DataFrame:
    """Logical bytes per column (UTF-8 text, fixed widths otherwise) and per row."""
    s = column_stats(df, distinct=False)
    return s.select("column_name", "bytes",
                    F.coalesce(F.try_divide(F.col("bytes").cast("double"), F.col("rows")), F.lit(0.0))
                    .alias("bytes_per_row"))


def click_statistics(df: DataFrame) -> DataFrame:
    """Click rate (mean of non-null labels), clicks and impressions."""
    return df.agg(F.avg("clicked").alias("click_rate"), F.coalesce(F.sum("clicked"), F.lit(0)).cast("bigint")
                  .alias("clicks"), F.count(F.lit(1)).alias("impressions"))


def audience_statistics(df: DataFrame) -> DataFrame:
    """Distinct users and items (exact text) and rows per user."""
    return df.agg(F.count_distinct(USER).alias("unique_users"), F.count_distinct(ITEM).alias("unique_value_props"),
                  F.count(F.lit(1)).alias("_rows")).select(
        "unique_users", "unique_value_props", safe_ratio("_rows", "unique_users").alias("rows_per_user"))


def time_coverage(df: DataFrame, group: str | None = None) -> DataFrame:
    """First and last timestamp (per group)."""
    g = df.groupBy(group) if group else df.groupBy()
    return g.agg(F.min(TIME).alias("first_ts"), F.max(TIME).alias("last_ts"))


def run_summary(df: DataFrame, group: str | None = None, columns: int = 8, pipeline_type: str | None = None) -> DataFrame:
    """Record and column counts, click rate, distinct users and items (per group)."""
    g = df.groupBy(group) if group else df.groupBy()
    out = g.agg(F.count(F.lit(1)).alias("total_records"), F.lit(columns).alias("total_columns"),
                F.avg("clicked").alias("click_rate"), F.count_distinct(USER).alias("unique_users"),
                F.count_distinct(ITEM).alias("unique_value_props"))
    if pipeline_type is not None:
        out = out.select(F.lit(pipeline_type).alias("pipeline_type"), *out.columns)
    return out


def approx_run_summary(df: DataFrame, group: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows with estimated distinct users and items per group."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"),
                                 F.approx_count_distinct(USER, rsd).alias("approx_users"),
                                 F.approx_count_distinct(ITEM, rsd).alias("approx_value_props"))


def feature_statistics(features: DataFrame, names=FEATURE_NAMES, weight: str | None = None) -> DataFrame:
    """Mean, sample std, min, max and exact median of each feature present, over impressions.

    With ``weight``, each row stands for that many impressions (the feature
    table's keys with their copies), so nothing has to be expanded. The std
    is then computed in two passes (mean first) to stay numerically stable.
    """
    present = [n for n in names if n in features.columns]
    if weight is None:
        stats = column_stats(features.select(*present), distinct=False)
        med = exact_quantiles(numeric_long(features, present), ["column_name"], "value", (0.5,))
        return (stats.join(med, "column_name", "left")
                .select(F.col("column_name").alias("feature"), "mean", "std", "min", "max",
                        F.col("q0").alias("median")))
    long = _weighted_long(features, present, weight)
    means = long.groupBy("column_name").agg(
        (F.sum(F.col("value") * F.col("_w")) / F.sum("_w")).alias("mean"), F.sum("_w").alias("_n"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    spread = long.join(means.select("column_name", F.col("mean").alias("_m")), "column_name").groupBy(
        "column_name").agg(F.sum(F.col("_w") * (F.col("value") - F.col("_m")) ** 2).alias("_ss"))
    med = exact_quantiles(long, ["column_name"], "value", (0.5,), weight="_w")
    names_df = features.sparkSession.createDataFrame([(n,) for n in present], "column_name string")
    return (names_df.join(means, "column_name", "left").join(spread, "column_name", "left")
            .join(med, "column_name", "left")
            .select(F.col("column_name").alias("feature"), "mean",
                    F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("std"),
                    "min", "max", F.col("q0").alias("median")))


def _weighted_long(df: DataFrame, columns, weight: str) -> DataFrame:
    parts = []
    for c in columns:
        parts += [F.lit(c), F.col(c).cast("double")]
    out = df.select(F.col(weight).alias("_w"), F.stack(F.lit(len(columns)), *parts).alias("column_name", "value"))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.col("_w") > 0))


def approx_feature_medians(features: DataFrame, names=FEATURE_NAMES, accuracy: int = 10000) -> DataFrame:
    """Approximate median (rank error about n / accuracy) with exact mean, min and max."""
    present = [n for n in names if n in features.columns]
    stats = column_stats(features.select(*present), distinct=False)
    med = numeric_long(features, present).groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"))
    return (stats.join(med, "column_name", "left")
            .select(F.col("column_name").alias("feature"), "approx_median", "mean", "min", "max"))
