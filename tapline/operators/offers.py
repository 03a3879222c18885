"""Offers judged against their card positions and against their own week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import safe_ratio
from tapline.operators.grouping import keyed_groups
from tapline.operators.windows import tagged_events
from tapline.schemas import ITEM, TIME, USER


def position_cells(prints: DataFrame, taps: DataFrame, position: str = "position") -> DataFrame:
    """``impressions`` and ``clicks`` per item and position. Null is a position and an item of its own.

    Impressions shrink to counted (user, item, time, position) rows before clicks meet them.
    """
    keys = (USER, ITEM, TIME)
    shown = prints.where(F.col(TIME).isNotNull()).groupBy(*keys, position).agg(F.count("*").alias("n"))
    tapped = (taps.where(F.col(TIME).isNotNull()).select(*keys).distinct()
              .select(*keys, F.lit(None).cast(shown.schema[position].dataType).alias(position),
                      F.lit(0).cast("long").alias("n")))
    hit = F.max((F.col("n") == 0).cast("int")).over(Window.partitionBy(*keys))
    return (shown.unionByName(tapped).withColumn("hit", hit).where("n > 0").groupBy(ITEM, position)
            .agg(F.sum("n").alias("impressions"), F.sum(F.col("n") * F.col("hit")).alias("clicks")))


def position_adjusted_click_rates(prints: DataFrame, taps: DataFrame, position: str = "position") -> DataFrame:
    """Per item: impressions, clicks, the clicks its positions alone would earn, and the ratio of the two.

    A position earns its click rate over all items.
    """
    cells = position_cells(prints, taps, position)
    rates = cells.groupBy(F.col(position).alias("_at")).agg((F.sum("clicks") / F.sum("impressions")).alias("rate"))
    return (cells.join(rates, F.col(position).eqNullSafe(F.col("_at"))).groupBy(ITEM)
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum(F.col("impressions") * F.col("rate")).alias("expected_clicks"))
            .withColumn("lift", safe_ratio("clicks", "expected_clicks")))


def volume_anomalies(prints: DataFrame, taps: DataFrame, pays: DataFrame) -> DataFrame:
    """Days on which an item's rows in a log differ from the mean of the seven days before by over three deviations.

    Days without rows count as 0. Judged are the days from a week after the first impression to the last one. Each
    daily count is sent to its own day and the seven after it, so an item costs only the days near its events. The
    test is done in whole numbers: exactly three deviations is no anomaly.
    """
    span = prints.agg(F.to_date(F.min(TIME)).alias("first"), F.to_date(F.max(TIME)).alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    day = F.to_date(TIME)
    daily = (tagged_events({"prints": prints, "taps": taps, "pays": pays}).where((day >= first) & (day <= last))
             .groupBy("source", ITEM, day.alias("on")).agg(F.count("*").cast("decimal(14,0)").alias("n")))
    near = (daily.select("source", ITEM, "n", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("ago"), "on")
            .withColumn("day", F.date_add("on", F.col("ago"))))
    now, past = F.col("ago") == 0, F.col("ago") > 0
    none = F.lit(0).cast("decimal(14,0)")
    sums = (keyed_groups(near, ("source", ITEM, "day"),
                         F.sum(F.when(now, F.col("n")).otherwise(none)).cast("decimal(14,0)").alias("events"),
                         F.sum(F.when(past, F.col("n")).otherwise(none)).cast("decimal(15,0)").alias("total"),
                         F.sum(F.when(past, F.col("n") * F.col("n")).otherwise(none)).cast("decimal(30,0)")
                         .alias("squares"))
            .where((F.col("day") >= F.date_add(first, 7)) & (F.col("day") <= last)))
    # 42 times the sample variance of seven counts, and 7 times the distance from their mean
    spread = F.expr("cast(7 * squares - total * total AS decimal(34,0))")
    distance = F.expr("cast(7 * events - total AS decimal(16,0))")
    return (sums.withColumn("spread", spread).withColumn("distance", distance)
            .where("2 * distance * distance > 21 * spread")
            .select("source", ITEM, "day", F.col("events").cast("long").alias("events"),
                    (F.col("total").cast("double") / 7).alias("mean"),
                    F.sqrt(F.col("spread").cast("double") / 42).alias("std")))
