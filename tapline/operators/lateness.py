"""What late rows change in the feature table of each anchor day.

The table of a day could be built at its end, from the rows that had arrived by then, or later from all rows. Both are
computed together: events are first counted per (user, item, time, day of arrival). An impression and an event of its history
meet once, for the whole span of anchors whose windows hold both, and are known from the day when both had arrived. Only
the sums per span, of which there are few, are then dealt to the anchors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import timestamp_literal
from tapline.operators.backfill import anchor_days, anchor_span, ceil_day, days, floor_day
from tapline.operators.windows import HISTORY_DAYS, RECENT_DAYS
from tapline.schemas import AMOUNT, FEATURE_NAMES, ITEM, TIME, USER
from tapline.sources.sinks import kept_table

IMPACT_SCHEMA = ("anchor timestamp_ntz, metric string, known_rows bigint, final_rows bigint, known_mean double, "
                 "final_mean double")
METRICS = ("clicked", *FEATURE_NAMES)
VERSIONS = ("known", "final")


def _arrivals(logs: dict[str, DataFrame]) -> DataFrame:
    """Per (user, item, time, day of arrival): the number of rows of each log, and the amount paid."""
    parts = [log.select(F.lit(name).alias("source"), USER, ITEM, TIME, floor_day(F.col("received_at")).alias("arrived"),
                        (F.col(AMOUNT) if AMOUNT in log.columns else F.lit(None)).cast("double").alias(AMOUNT))
             for name, log in logs.items()]
    return (reduce(DataFrame.unionByName, parts).groupBy(USER, ITEM, TIME, "arrived")
            .agg(*[F.count_if(F.col("source") == name).alias(name) for name in logs], F.sum(AMOUNT).alias(AMOUNT)))


def _day_number(ts: Column) -> Column:
    return F.unix_date(F.to_date(ts))


def _known_from(*days_: Column) -> Column:
    """The latest of these days; null if one is, for what has no day of arrival is never known."""
    present = reduce(Column.__and__, [d.isNotNull() for d in days_])
    return F.when(present, F.greatest(*days_))


def _values(rows: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """The sums of ``metrics`` per span of anchors and first anchor that knew them, one row each."""
    sums = rows.groupBy("since", "upto", "known").agg(*[F.sum(c).cast("double").alias(m) for m, c in metrics.items()])
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    return sums.select("since", "upto", "known", each.alias("m")).select("since", "upto", "known", "m.*")


def late_data_impact(prints: DataFrame, taps: DataFrame, pays: DataFrame, recent_days: int = RECENT_DAYS,
                     history_days: int = HISTORY_DAYS) -> DataFrame:
    """Per anchor day and metric: rows and mean of the table known at the day's end, and of the final one.

    The metrics are the label and the history features. A row is known when its ``received_at`` lies before the end of
    the anchor day; one without an arrival time never is. Anchors run from ``history_days`` after the first impression
    to the last one; a shorter span gives an empty result. A mean over no rows is null.
    """
    spark = prints.sparkSession
    span = anchor_span(prints, history_days)
    if span is None:
        return spark.createDataFrame([], IMPACT_SCHEMA)
    first, last = span
    t = F.col(TIME)
    in_span = (t >= timestamp_literal(first) - days(history_days)) & (t <= timestamp_literal(last))
    daily = kept_table(_arrivals({name: log.where(in_span) for name, log in (("prints", prints), ("taps", taps), ("pays", pays))})
                       .withColumn("arrived", F.unix_date(F.to_date("arrived"))), "arrivals")
    begin, end = F.unix_date(F.lit(first.date())), F.unix_date(F.lit(last.date()))
    # the anchors whose recent window holds a row, and those whose history window does
    in_recent = [F.greatest(_day_number(ceil_day(t)), begin).alias("since"), F.least(_day_number(t + days(recent_days)), end).alias("upto")]
    in_history = [F.greatest(_day_number(t + days(recent_days)) + 1, begin).alias("h_since"),
                  F.least(_day_number(t + days(history_days)), end).alias("h_upto")]

    tapped = F.when(F.col("taps") > 0, F.col("arrived"))
    of_key = Window.partitionBy(USER, ITEM, TIME)
    shown = (daily.withColumns({"tap": F.min(tapped).over(of_key), "clicked": F.max((F.col("taps") > 0).cast("int")).over(of_key)})
             .where("prints > 0").select(*in_recent, "arrived", "tap", "clicked", "prints").where("since <= upto"))
    rows = shown.withColumn("known", _known_from(F.col("since"), F.col("arrived")))
    clicks = shown.where("clicked = 1").withColumn("known", _known_from(F.col("since"), F.col("arrived"), F.col("tap")))

    recent = (daily.where("prints > 0").groupBy(USER, ITEM, *in_recent, "arrived").agg(F.sum("prints").alias("rows")))
    past = (daily.groupBy(USER, ITEM, *in_history, F.col("arrived").alias("h_arrived"))
            .agg(*[F.sum(c).alias(c) for c in ("prints", "taps", "pays", AMOUNT)]))
    since, upto = F.greatest("since", "h_since"), F.least("upto", "h_upto")
    met = (recent.join(past, [USER, ITEM]).where(since <= upto)
           .withColumns({"known": _known_from(since, F.col("arrived"), F.col("h_arrived")), "since": since, "upto": upto}))
    history = {m: F.col("rows") * F.col(c) for m, c in zip(FEATURE_NAMES, ("prints", "taps", "pays", AMOUNT))}

    values = (_values(rows, {"rows": F.col("prints")}).unionByName(_values(clicks, {"clicked": F.col("prints")}))
              .unionByName(_values(met, history)).withColumn("anchor", F.explode(F.sequence("since", "upto"))))
    sums = []
    for m in ("rows", *METRICS):
        final = F.when(F.col("metric") == m, F.col("value"))
        sums += [F.sum(F.when(F.col("known") <= F.col("anchor"), final)).alias(f"known_{m}"), F.sum(final).alias(f"final_{m}")]
    totals = values.groupBy(F.date_from_unix_date("anchor").cast("timestamp_ntz").alias("anchor")).agg(*sums)
    rows = {v: F.coalesce(F.col(f"{v}_rows"), F.lit(0)).cast("long") for v in VERSIONS}
    anchors = spark.range(1).select(F.explode(F.sequence(timestamp_literal(first), timestamp_literal(last), days(1)))
                                    .alias("anchor"))
    metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), *[
        F.try_divide(F.when(F.col(f"{v}_rows") > 0, F.coalesce(F.col(f"{v}_{m}"), F.lit(0.0))), F.col(f"{v}_rows")).alias(f"{v}_mean") for v in VERSIONS]) for m in METRICS]))
    return (anchors.join(totals, "anchor", "left").select("anchor", *[rows[v].alias(f"{v}_rows") for v in VERSIONS],
                                                          metric.alias("m"))
            .select("anchor", "m.metric", "known_rows", "final_rows", "m.known_mean", "m.final_mean"))
