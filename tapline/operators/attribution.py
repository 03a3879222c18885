"""Payments traced back to clicks and impressions, and the time since a user's last click or payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import timestamp_literal
from tapline.operators.grouping import keyed_groups
from tapline.operators.windows import latest_time, tagged_events
from tapline.schemas import ITEM, TIME, USER


def attribute_payments(prints: DataFrame, taps: DataFrame, pays: DataFrame) -> DataFrame:
    """Every payment with ``last_tap``, ``last_print`` and ``days_since_tap``.

    ``last_tap`` is the user's latest click on the item up to the payment, ``last_print`` the latest impression up
    to that click. Keys match by plain equality, so a payment with a null user, item or time has neither.

    The search runs on one row per (user, item, time), however many events share it; its result is joined to the
    payments. Payments with a null key never enter the join.
    """
    logs = {name: log.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
            for name, log in (("prints", prints), ("taps", taps), ("pays", pays))}
    seen = [F.max(F.col("source") == name).alias(f"_{name}") for name in logs]
    times = keyed_groups(tagged_events(logs), (USER, ITEM, TIME), *seen)
    so_far = Window.partitionBy(USER, ITEM).orderBy(TIME).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (times.withColumn("last_print", F.max(F.when(F.col("_prints"), F.col(TIME))).over(so_far))
             .withColumn("_click", F.max(F.when(F.col("_taps"), F.struct(F.col(TIME).alias("last_tap"), "last_print")))
                         .over(so_far))
             .where(F.col("_pays") & F.col("_click").isNotNull()).select(USER, ITEM, TIME, "_click"))
    complete = F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & F.col(TIME).isNotNull()
    joined = pays.where(complete).join(found, [USER, ITEM, TIME], "left")
    rest = pays.where(~complete).withColumn("_click", F.lit(None).cast(found.schema["_click"].dataType))
    return (joined.unionByName(rest)
            .select(*pays.columns, "_click.last_tap", "_click.last_print",
                    F.datediff(F.col(TIME), F.col("_click.last_tap")).alias("days_since_tap")))


def user_offer_recency(prints: DataFrame, taps: DataFrame, pays: DataFrame, anchor=None) -> DataFrame:
    """Days from each (user, item)'s latest click and latest payment to the anchor, by default the latest print time.

    Null where the key has no such event up to the anchor; keys with neither are missing.
    """
    anchor = anchor or latest_time(prints)
    end = timestamp_literal(anchor) if anchor else F.lit(None).cast("timestamp_ntz")
    events = tagged_events({"taps": taps, "pays": pays}).where((F.col(TIME) <= end) & F.col(USER).isNotNull())
    latest = keyed_groups(events, (USER, ITEM), F.max(F.when(F.col("source") == "taps", F.col(TIME))).alias("tap"),
                          F.max(F.when(F.col("source") == "pays", F.col(TIME))).alias("pay"))
    return latest.select(USER, ITEM, F.datediff(end, "tap").alias("days_since_tap"),
                         F.datediff(end, "pay").alias("days_since_pay"))
