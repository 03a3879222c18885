"""Raw event logs into canonical rows.

Canonical prints and taps carry ``user_id``, ``value_prop_id`` and ``timestamp``;
canonical pays also carry ``amount``. Every reader keeps one output row per input
row (repeats and rows with null keys included) and never trims, case-folds or
normalises text, so ``'LOAN_OFFER'`` and ``' loan_offer'`` stay two items.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.columns import (
    day_to_timestamp,
    item_from_payload,
    item_from_variant,
    nan_to_null,
    with_payload_item,
)
from tapline.schemas import AMOUNT, ITEM, RAW_PAY_SCHEMA, TIME, USER
from tapline.sources.sinks import read_csv

# Raw column names and the canonical names they take.
CANONICAL_RENAMES = {
    "day": TIME,
    "pay_date": TIME,
    "value_prop": ITEM,
    "total": AMOUNT,
}

# Columns that can supply the item key, in order of preference.
ITEM_KEY_PREFERENCE = ("value_prop_id", "value_prop", "event_data")

LOG_NAMES = ("prints", "taps", "pays")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of a data folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def item_key_column(df: DataFrame) -> str:
    """The first column of :data:`ITEM_KEY_PREFERENCE` that the frame has.

    The choice is per table, from the schema alone: a null value never falls
    back to the next column. Raises ``KeyError`` when none exists.
    """
    for name in ITEM_KEY_PREFERENCE:
        if name in df.columns:
            return name
    raise KeyError(f"no item key column among {ITEM_KEY_PREFERENCE}; columns are {df.columns}")


def _item_expression(df: DataFrame, column: str):
    if column != "event_data":
        return F.col(column).cast("string")
    dtype = df.schema["event_data"].dataType
    if isinstance(dtype, T.MapType):
        return F.try_element_at(F.col("event_data"), F.lit("value_prop")).cast("string")
    if isinstance(dtype, T.StructType):
        names = [f.name for f in dtype.fields]
        return F.col("event_data.value_prop").cast("string") if "value_prop" in names else F.lit(None).cast("string")
    if isinstance(dtype, T.VariantType):
        return item_from_variant(F.col("event_data"))
    return item_from_payload(F.col("event_data"))


def resolve_item_key(df: DataFrame) -> DataFrame:
    """Add ``value_prop_id`` from the preferred item column of :func:`item_key_column`."""
    column = item_key_column(df)
    if column == "event_data" and isinstance(df.schema["event_data"].dataType, T.StringType):
        return with_payload_item(df, "event_data", ITEM).drop("event_data")
    out = df.withColumn(ITEM, _item_expression(df, column))
    return out.drop("event_data") if column == "event_data" else out


def _to_timestamp(df: DataFrame, column: str):
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(column)
    if isinstance(dtype, T.StringType):
        return F.col(column).try_cast("timestamp_ntz")
    return day_to_timestamp(column)


def canonical(df: DataFrame) -> DataFrame:
    """Canonical rows of any raw log: rename, resolve the item, promote dates.

    ``day``/``pay_date`` become ``timestamp`` (a date at midnight), ``value_prop``
    becomes ``value_prop_id`` and ``total`` becomes ``amount`` with NaN as null.
    Names that are absent are ignored; extra columns are kept after the
    canonical ones.
    """
    renames = {k: v for k, v in CANONICAL_RENAMES.items() if k in df.columns and v not in df.columns}
    out = df.withColumnsRenamed(renames)
    out = resolve_item_key(out) if ITEM not in out.columns else out
    if TIME in out.columns:
        out = out.withColumn(TIME, _to_timestamp(out, TIME))
    if AMOUNT in out.columns:
        out = out.withColumn(AMOUNT, nan_to_null(F.col(AMOUNT).cast("double")))
    first = [c for c in (USER, ITEM, TIME, AMOUNT) if c in out.columns]
    return out.select(*first, *[c for c in out.columns if c not in first])


def load_canonical(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Canonical rows of the stored log ``name`` (prints, taps or pays)."""
    return canonical(load_table(spark, data_dir, name))


def load_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three canonical logs of a data folder, as lazy frames."""
    return tuple(load_canonical(spark, data_dir, n) for n in LOG_NAMES)


def source_counts(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows per loaded log: one count per log (empty logs report 0), unioned."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("source"), "rows")
             for name, df in logs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


# File layouts of the raw logs as they arrive.
JSON_EVENT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("event_data", T.VariantType()),
    T.StructField("user_id", T.StringType()),
])

CSV_PAY_SCHEMA = T.StructType([f for f in RAW_PAY_SCHEMA.fields if f.name != "received_at"])


def read_event_json(spark: SparkSession, path: str, schema: T.StructType | None = JSON_EVENT_SCHEMA,
                    strict: bool = False) -> DataFrame:
    """JSON-lines impressions or clicks.

    With a declared schema, fields bind by name and absent fields are null;
    ``event_data`` is kept as a VARIANT so that only a real object yields an
    item. With ``schema=None`` the layout is inferred (one extra pass).
    A malformed line gives nulls; with ``strict`` it stops the job, and a
    declared field that no line has is left out of the result.
    """
    reader = spark.read
    if schema is not None:
        if strict:
            schema = T.StructType([f for f in schema if f.name in _json_fields(spark, path, schema.names)])
        reader = reader.schema(schema)
    return reader.option("mode", "FAILFAST" if strict else "PERMISSIVE").json(path)


def _json_fields(spark: SparkSession, path: str, names: list[str]) -> list[str]:
    """Which of ``names`` the JSON lines have. Each search ends at the first line with the field; no lines lack none."""
    lines = spark.read.option("singleVariantColumn", "line").json(path)
    found = [n for n in names if not lines.where(F.try_variant_get("line", f"$.{n}", "variant").isNotNull()).isEmpty()]
    return found or ([] if not lines.isEmpty() else list(names))


def _csv_headers(spark: SparkSession, path: str) -> list[tuple[str, list[str]]]:
    """The different first lines of the files under ``path``, each with the paths of its files."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("place"), "value").where("block = 0"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return [tuple(r) for r in first.groupBy("header").agg(F.collect_list("file")).collect()]


def read_pays_csv(spark: SparkSession, path: str, declared: bool = False) -> DataFrame:
    """Payment CSV files with a header.

    By default every file binds its columns by its own header, so files of
    one folder may order them differently; a column that only some files have
    is null for the others. ``declared=True`` binds the declared schema by
    position and rejects a header that does not match it.
    """
    if declared:
        return (spark.read.option("header", True).option("enforceSchema", False)
                .schema(CSV_PAY_SCHEMA).csv(path))
    parts = []
    for header, files in _csv_headers(spark, path):
        names = next(csv.reader([header.removeprefix("\ufeff").rstrip("\r")]))
        layout = T.StructType([T.StructField(n, T.StringType()) for n in names])
        part = read_csv(spark, path, layout, line_sep="\r\n" if header.endswith("\r") else "\n")
        parts.append(part.where(F.col("_metadata.file_path").isin(files)).select(*[F.col(f"`{n}`") for n in names]))
    if not parts:
        return spark.createDataFrame([], CSV_PAY_SCHEMA)
    raw = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    casts = {
        "pay_date": F.try_to_date(F.col("pay_date"), "yyyy-MM-dd"),
        "total": F.col("total").try_cast("double"),
    }
    return raw.withColumns({k: v for k, v in casts.items() if k in raw.columns})
