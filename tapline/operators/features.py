"""The labelled feature table.

One output row per impression of the recent window (repeats kept), labelled
clicked or not and carrying per-(user, item) history features.

Plan: one grouping of impressions and clicks gives (user, item, time, copies,
clicked). The history join runs on that key table, which a hot user or a
repeated impression cannot inflate, and each key is finally expanded back to
its ``copies`` rows. Keys with very many copies are cut into chunks that are
spread over tasks before they are expanded, so one hot key never becomes one
straggling task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.history import DEFAULT_FEATURES, aggregate_history, attach_history, validate_features
from tapline.operators.labels import labelled_keys
from tapline.operators.windows import (
    HISTORY_DAYS,
    RECENT_DAYS,
    WindowBounds,
    history_events,
    recent_rows,
    resolve_bounds,
)
from tapline.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, ITEM, TIME, USER

# Copies of one key expanded by a single generator row.
EXPAND_CHUNK = 4096


def key_copies(rows: DataFrame, keys=(USER, ITEM, TIME)) -> DataFrame:
    """Distinct keys with their number of rows (null keys grouped as equal)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))


def expand_copies(keyed: DataFrame, chunk: int = EXPAND_CHUNK, spread: int | None = None) -> DataFrame:
    """Turn each row with ``_copies = n`` back into n equal rows.

    Every key is cut into chunks of at most ``chunk`` copies (one chunk for
    almost all keys), the chunk rows are hash-spread over ``spread``
    partitions, and each chunk is expanded where it lands. A hot key with
    millions of copies thus expands in many tasks at once; the shuffle moves
    only the key-level rows, never the expanded ones.
    """
    cols = [c for c in keyed.columns if c != "_copies"]
    n = F.col("_copies")
    spread = spread or keyed.sparkSession.sparkContext.defaultParallelism
    chunks = (keyed.select(*cols, n, F.explode(F.sequence(F.lit(0), ((n - 1) / chunk).cast("long"))).alias("_chunk"))
              .repartition(spread, *[F.col(c) for c in cols], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk)
    return chunks.select(*cols, F.explode(F.array_repeat(F.lit(0), size.cast("int"))).alias("_r")).drop("_r")


def label_recent(prints: DataFrame, taps: DataFrame, bounds: WindowBounds, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Recent impressions with ``clicked``: one row per impression."""
    keys = labelled_keys(recent_rows(prints, bounds), recent_rows(taps, bounds))
    return expand_copies(keys, chunk).select(USER, ITEM, TIME, "clicked")


def feature_keys(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchor=None,
                 recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS,
                 features=DEFAULT_FEATURES, label: bool = True, history_time: str = TIME) -> DataFrame:
    """The feature table before expansion: one row per (user, item, time) key with
    ``_copies``, the number of impressions it stands for.

    History is taken from the rows whose ``history_time`` lies in the history window.
    """
    features = validate_features(features)
    bounds = resolve_bounds(prints, anchor, recent_days, history_days)
    if bounds is None:
        return _empty(prints.sparkSession, features, label).withColumn("_copies", F.lit(0).cast("bigint"))
    recent = recent_rows(prints, bounds)
    keys = labelled_keys(recent, recent_rows(taps, bounds)) if label else key_copies(recent)
    history = aggregate_history(history_events(prints, taps, pays, bounds, history_time), features)
    out_cols = [USER, ITEM, TIME] + (["clicked"] if label else []) + [f.name for f in features]
    return attach_history(keys, history, features).select(*out_cols, "_copies")


def build_features(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchor=None,
                   recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS,
                   features=DEFAULT_FEATURES, label: bool = True, chunk: int = EXPAND_CHUNK,
                   history_time: str = TIME) -> DataFrame:
    """The labelled feature table over canonical prints, taps and pays.

    ``anchor`` defaults to the latest print time; pass one for a backfill.
    Without prints the result is empty but keeps the full schema. Feature
    specs are validated before any job runs. With the time of arrival as
    ``history_time``, history holds only what was known at the window's end.
    """
    keyed = feature_keys(prints, taps, pays, anchor, recent_days, history_days, features, label, history_time)
    return expand_copies(keyed, chunk).select(*[c for c in keyed.columns if c != "_copies"])


def _empty(spark, features, label: bool) -> DataFrame:
    from pyspark.sql import types as T
    fields = [FEATURE_SCHEMA[USER], FEATURE_SCHEMA[ITEM], FEATURE_SCHEMA[TIME]]
    if label:
        fields.append(FEATURE_SCHEMA["clicked"])
    for f in features:
        fields.append(T.StructField(f.name, T.LongType() if f.agg == "count" else T.DoubleType()))
    return spark.createDataFrame([], T.StructType(fields))


def feature_table(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchor=None,
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """The eight-column feature table in its fixed column order."""
    return build_features(prints, taps, pays, anchor=anchor, chunk=chunk).select(*FEATURE_COLUMNS)


def feature_table_all_columns(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchor=None) -> DataFrame:
    """The feature table with every further column of ``prints`` kept as it is.

    Impressions that differ only in such columns stay separate rows. A further
    column that has the name of a label or feature gives way to it.
    """
    bounds = resolve_bounds(prints, anchor)
    others = [c for c in prints.columns if c not in FEATURE_COLUMNS]
    recent = (recent_rows(prints, bounds) if bounds else prints.limit(0)).select(USER, ITEM, TIME, *others)
    keyed = (feature_keys(prints, taps, pays, bounds and bounds.anchor).drop("_copies")
             .withColumnsRenamed({c: f"_k_{c}" for c in (USER, ITEM, TIME)}))
    same = (F.col(USER).eqNullSafe(F.col(f"_k_{USER}")) & F.col(ITEM).eqNullSafe(F.col(f"_k_{ITEM}"))
            & (F.col(TIME) == F.col(f"_k_{TIME}")))
    return recent.join(keyed, same).select(*FEATURE_COLUMNS, *others)
