"""Feature tables for every anchor day of a span, in one plan.

Instead of one build per day, each impression key is sent to the anchors
whose recent window holds it (at most ``recent_days + 1``), and each daily
history aggregate to the anchors whose history window holds it (at most
``history_days - recent_days``). One grouping by (anchor, user, item) then
gives every slice's history at once. Labels do not depend on the anchor: a
click needs the impression's own timestamp, which lies inside every window
that holds the impression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import shift_days, timestamp_literal, to_datetime, wall_clock_micros
from tapline.operators.features import expand_copies
from tapline.operators.history import DEFAULT_FEATURES, validate_features
from tapline.operators.grouping import keyed_groups
from tapline.operators.labels import labelled_keys
from tapline.operators.windows import HISTORY_DAYS, RECENT_DAYS, tagged_events
from tapline.schemas import FEATURE_COLUMNS, ITEM, TIME, USER
from tapline.sources.sinks import kept_table

def _day() -> Column:
    return F.make_dt_interval(F.lit(1))


def days(n: int) -> Column:
    return F.make_dt_interval(F.lit(n))


def floor_day(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz")


def ceil_day(ts: Column) -> Column:
    floor = floor_day(ts)
    return F.when(floor == ts, floor).otherwise(floor + _day())


def anchor_days(lo: Column, hi: Column, first: dt.datetime, last: dt.datetime) -> Column:
    """Midnights in [lo, hi] intersected with [first, last], as an array."""
    start = F.greatest(lo, timestamp_literal(first))
    stop = F.least(hi, timestamp_literal(last))
    return F.when(start <= stop, F.sequence(start, stop, _day())).otherwise(F.array().cast("array<timestamp_ntz>"))


def anchor_span(prints: DataFrame, history_days: int = HISTORY_DAYS):
    """First and last anchor day: earliest print + history_days through the latest print."""
    row = prints.agg(F.min(TIME).alias("lo"), F.max(TIME).alias("hi")).first()
    if row["lo"] is None:
        return None
    first = to_datetime(row["lo"].date()) + dt.timedelta(days=history_days)
    if first != row["lo"] + dt.timedelta(days=history_days):
        first += dt.timedelta(days=1)
    last = to_datetime(row["hi"].date())
    return (first, last) if first <= last else None


def daily_backfill(prints: DataFrame, taps: DataFrame, pays: DataFrame, first=None, last=None,
                   recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS,
                   features=DEFAULT_FEATURES, chunk: int = 4096) -> DataFrame:
    """The feature table for every anchor day in [first, last], with an ``anchor`` column.

    ``first``/``last`` default to :func:`anchor_span`. Each slice follows the
    single-anchor rules: recent window [D - recent_days, D], history
    [D - history_days, D - recent_days), null-safe labels, plain-equality
    history, zero fill and repeated impressions kept.
    """
    features = validate_features(features)
    spark = prints.sparkSession
    if first is None or last is None:
        span = anchor_span(prints, history_days)
        if span is None:
            return spark.createDataFrame([], _schema(features))
        first, last = first or span[0], last or span[1]
    first, last = to_datetime(first), to_datetime(last)
    t = F.col(TIME)

    # only these days can be in a window of the span
    earliest, recent_end = shift_days(first, -history_days), shift_days(last, -recent_days)
    in_recent = (t >= timestamp_literal(shift_days(first, -recent_days))) & (t <= timestamp_literal(last))
    in_history = (t >= timestamp_literal(earliest)) & (t < timestamp_literal(recent_end))
    keys = kept_table(labelled_keys(prints.where(in_recent), taps.where(in_recent)), "labelled-keys")

    logs = {"prints": prints, "taps": taps, "pays": pays}
    events = tagged_events({name: log.where(in_history) for name, log in logs.items()}).where(F.col(USER).isNotNull())
    partials = []
    for i, f in enumerate(features):
        hit = F.col("source") == F.lit(f.source)
        if f.agg == "count":
            partials.append(F.count_if(hit).alias(f"_c{i}"))
        else:
            v = F.when(hit, F.col(f.column).cast("double"))
            partials += [F.sum(v).alias(f"_s{i}"), F.count(v).alias(f"_c{i}")]
    daily = kept_table(keyed_groups(events, (USER, ITEM, TIME), *partials), "daily-events")
    partial_cols = [c for c in daily.columns if c.startswith("_c") or c.startswith("_s")]

    day_us = 86_400 * 1_000_000
    w = (Window.partitionBy(USER, ITEM).orderBy(wall_clock_micros(F.col("_at")))
         .rangeBetween(-history_days * day_us, -recent_days * day_us - 1))
    out_feats = []
    for i, f in enumerate(features):
        if f.agg == "count":
            value = F.col(f"_c{i}").cast("bigint")
        elif f.agg == "sum":
            value = F.col(f"_s{i}")
        else:
            value = F.try_divide(F.col(f"_s{i}"), F.col(f"_c{i}"))
        out_feats.append(F.coalesce(value, f.zero).alias(f.name))

    def slices(keys: DataFrame, daily: DataFrame) -> DataFrame:
        """Each key once per anchor, with its history.

        Keys and daily event rows share one sliding window per (user, item), ordered by microseconds: an anchor D sums
        the events in [D - history_days, D - recent_days). Keys are dealt to their anchors only after the shuffle.
        """
        both = (keys.withColumn("_event", F.lit(False))
                .unionByName(daily.withColumn("_event", F.lit(True)), allowMissingColumns=True).repartition(USER, ITEM))
        anchors = anchor_days(ceil_day(t), floor_day(t + days(recent_days)), first, last)
        placed = both.withColumn("_at", F.explode(F.when(F.col("_event"), F.array(t)).otherwise(anchors)))
        summed = placed.select(*keys.columns, "_at", "_event", *[F.sum(c).over(w).alias(c) for c in partial_cols])
        return summed.where(~F.col("_event")).select(F.col("_at").alias("anchor"), *keys.columns, *out_feats)

    # only keys with very many copies are spread over tasks again before they are expanded
    many = F.col("_copies") > chunk
    hot = keys.where(many)
    few = slices(keys.where(~many), daily).withColumn("_r", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))))
    spread = expand_copies(slices(hot, daily.join(hot.select(USER, ITEM).distinct(), [USER, ITEM], "left_semi")), chunk)
    columns = ["anchor", USER, ITEM, TIME, "clicked", *[f.name for f in features]]
    return few.select(*columns).unionByName(spread.select(*columns))


def keys_by_anchor(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchors, recent_days: int = RECENT_DAYS,
                   history_days: int = HISTORY_DAYS) -> DataFrame:
    """The feature keys of a few ``anchors`` from one pass over the logs: one row per (anchor, user, item, clicked) with
    ``_copies``, the number of impressions it stands for.

    Each slice follows the single-anchor rules. Events are summed per (user, item, time) before all times of a pair meet
    in one task, so a hot pair brings one row per day there. They are dealt to their anchors only after that.
    """
    anchors, t, anchor = [to_datetime(a) for a in anchors], F.col(TIME), F.col("anchor")
    needed = (t >= timestamp_literal(shift_days(min(anchors), -history_days))) & (t <= timestamp_literal(max(anchors)))
    logs = {"prints": prints, "taps": taps, "pays": pays}
    daily = (tagged_events({name: log.where(needed) for name, log in logs.items()}).groupBy(USER, ITEM, TIME)
             .agg(*[f.expression() for f in DEFAULT_FEATURES]))
    slices = prints.sparkSession.createDataFrame([(a,) for a in anchors], "anchor timestamp_ntz")
    dealt = daily.repartition(USER, ITEM).join(F.broadcast(slices), t.between(anchor - days(history_days), anchor))

    # the counts of one time also tell how many impressions it has and whether they are clicked
    recent, impressions, tapped = t >= anchor - days(recent_days), F.col("print_count_3w"), F.col("tap_count_3w") > 0
    summed = dealt.groupBy("anchor", USER, ITEM).agg(
        F.sum(F.when(recent & tapped, impressions)).alias("_clicked"),
        F.sum(F.when(recent & ~tapped, impressions)).alias("_unclicked"),
        *[F.sum(F.when(~recent, F.col(f.name))).alias(f.name) for f in DEFAULT_FEATURES])
    # counts and sums add up over days; a null key has no history
    known = F.col(USER).isNotNull() & F.col(ITEM).isNotNull()
    history = [F.coalesce(F.when(known, F.col(f.name)), f.zero).alias(f.name) for f in DEFAULT_FEATURES]
    labels = F.stack(F.lit(2), F.lit(1), F.col("_clicked"), F.lit(0), F.col("_unclicked")).alias("clicked", "_copies")
    return summed.select("anchor", USER, ITEM, labels, *history).where("_copies > 0")


def _schema(features):
    from pyspark.sql import types as T
    from tapline.schemas import FEATURE_SCHEMA
    fields = [T.StructField("anchor", T.TimestampNTZType())] + [FEATURE_SCHEMA[c] for c in FEATURE_COLUMNS[:4]]
    fields += [T.StructField(f.name, T.LongType() if f.agg == "count" else T.DoubleType()) for f in features]
    return T.StructType(fields)


def write_daily_slices(df: DataFrame, path: str, all_days: bool = False) -> None:
    """One Parquet partition per anchor day. Days missing from ``df`` stay, unless it holds ``all_days``."""
    (df.withColumn("anchor_day", F.to_date("anchor"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static" if all_days else "dynamic")
     .partitionBy("anchor_day").parquet(path))
