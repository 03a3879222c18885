"""How many users saw an offer in any range of days, and how many came back, from stored daily summaries.

A summary holds the number of impressions and a theta sketch of the users of one offer and day. Sketches of several
days merge into that of the range, and those of two ranges tell how many users both have. The log is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.schemas import ITEM, TIME, USER

SKETCH_BITS = 14  # up to 2**14 users are counted exactly; beyond, the standard error is under 1 %


def daily_reach(prints: DataFrame) -> DataFrame:
    """``value_prop_id, day, impressions, users`` (a sketch) over rows without a null in user, item or time."""
    dated = prints.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
    return (dated.groupBy(ITEM, F.to_date(TIME).alias("day"))
            .agg(F.count(F.lit(1)).alias("impressions"), F.theta_sketch_agg(USER, F.lit(SKETCH_BITS)).alias("users"))
            .where(F.col(ITEM).isNotNull()))


def _ranges(parts: DataFrame, step: int, times: int, last) -> DataFrame:
    """Merge ``times`` parts that end ``step`` days apart into the range that ends with the last of them."""
    ends = F.explode(F.sequence(F.lit(0), F.lit(step * (times - 1)), F.lit(step))) if times > 1 else F.lit(0)
    return (parts.withColumn("_later", ends).withColumn("day", F.date_add("day", F.col("_later"))).where(F.col("day") <= F.lit(last))
            .groupBy(ITEM, "day").agg(F.sum("impressions").alias("impressions"),
                                      F.theta_union_agg("users", F.lit(SKETCH_BITS)).alias("users")))


def reach_by_range(daily: DataFrame, week: int = 7, weeks: int = 4) -> DataFrame:
    """Per offer and day D: impressions, users and returning users of the ``week`` days, and of the ``weeks`` weeks, up to D.

    Returning users also saw the offer in the equally long range just before. Ranges without an impression have no row.
    """
    last = daily.agg(F.max("day")).first()[0]
    short = _ranges(daily, 1, week, last)
    parts = []
    for days, ranges in ((week, short), (week * weeks, _ranges(short, week, weeks, last))):
        before = ranges.select(ITEM, F.date_add("day", days).alias("day"), F.col("users").alias("_before"))
        again = F.theta_sketch_estimate(F.theta_intersection("users", "_before"))
        parts.append(ranges.join(before, [ITEM, "day"], "left").select(
            ITEM, F.col("day").alias("range_end"), F.lit(days).alias("days"), "impressions",
            F.theta_sketch_estimate("users").alias("users"),
            F.when(F.col("_before").isNull(), F.lit(0).cast("long")).otherwise(again).alias("returning_users")))
    return parts[0].unionByName(parts[1])
