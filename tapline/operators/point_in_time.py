"""Training rows over a whole span, each with the history of the days before its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.functions.columns import shift_days, timestamp_literal, wall_clock_micros
from tapline.operators.features import expand_copies
from tapline.operators.windows import HISTORY_DAYS, tagged_events
from tapline.schemas import AMOUNT, FEATURE_COLUMNS, ITEM, TIME, USER

DAY_MICROS = 86_400_000_000


def point_in_time_features(prints: DataFrame, taps: DataFrame, pays: DataFrame,
                           history_days: int = HISTORY_DAYS) -> DataFrame:
    """Every impression that has ``history_days`` of log before it, labelled, with its (user, item) history.

    An impression at ``t`` sees the events in [t - history_days, t) only, so nothing from its own time on leaks into
    its features. One grouping by (user, item, time) serves label, copies and daily counts; one sliding window
    per (user, item), with a row per time at most, adds them up. Null users or items have zero history.
    """
    first = prints.agg(F.min(TIME).alias("first")).first()["first"]
    start = timestamp_literal(shift_days(first, history_days)) if first else F.lit(None).cast("timestamp_ntz")
    logs = tagged_events({"prints": prints, "taps": taps, "pays": pays}).where(F.col(TIME).isNotNull())
    counts = {"prints": "print_count_3w", "taps": "tap_count_3w", "pays": "pay_count_3w"}
    times = logs.groupBy(USER, ITEM, TIME).agg(
        *[F.count_if(F.col("source") == source).alias(name) for source, name in counts.items()],
        F.sum(AMOUNT).alias("total_amount_3w"))
    before = (Window.partitionBy(USER, ITEM).orderBy(wall_clock_micros(F.col(TIME)))
              .rangeBetween(-history_days * DAY_MICROS, -1))
    known = F.col(USER).isNotNull() & F.col(ITEM).isNotNull()
    history = [F.coalesce(F.when(known, F.sum(name).over(before)), F.lit(0)).alias(name)
               for name in (*counts.values(), "total_amount_3w")]
    rows = times.select(USER, ITEM, TIME, F.col("print_count_3w").alias("_copies"),
                        (F.col("tap_count_3w") > 0).cast("int").alias("clicked"), *history)
    return expand_copies(rows.where((F.col("_copies") > 0) & (F.col(TIME) >= start))).select(*FEATURE_COLUMNS)
