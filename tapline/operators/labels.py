"""Click labels and cross-log integrity checks.

An impression is clicked when a tap has the same user, item and exact
timestamp. Null matches null in user and item (a null-item impression can be
clicked by a null-item tap); a null timestamp never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.operators.grouping import keyed_groups
from tapline.schemas import ITEM, TIME, USER


def distinct_tap_keys(taps: DataFrame) -> DataFrame:
    """Distinct (user, item, time) keys of the click log; null equals null."""
    return taps.select(USER, ITEM, TIME).dropDuplicates()


def labelled_keys(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Distinct (user, item, time) keys of ``prints`` with ``_copies``, their number of rows, and ``clicked`` (0/1).

    Both logs go through one grouping, which takes null as equal to null; no join is needed. Rows without a time
    are left out.
    """
    both = (prints.select(USER, ITEM, TIME, F.lit(0).alias("_tap"))
            .unionByName(taps.select(USER, ITEM, TIME, F.lit(1).alias("_tap"))).where(F.col(TIME).isNotNull()))
    return (both.groupBy(USER, ITEM, TIME)
            .agg(F.count_if(F.col("_tap") == 0).alias("_copies"), F.max("_tap").alias("clicked"))
            .where("_copies > 0"))


def label_keys(keys: DataFrame, taps: DataFrame) -> DataFrame:
    """Add ``clicked`` (0/1) to rows keyed by (user, item, time).

    The click side is reduced to its distinct keys first, so it is unique on
    the join key and the left row count never changes.
    """
    tapped = (distinct_tap_keys(taps.where(F.col(TIME).isNotNull()))
              .select(F.col(USER).alias("_t_user"), F.col(ITEM).alias("_t_item"),
                      F.col(TIME).alias("_t_time"), F.lit(1).alias("_t_hit")))
    cond = ((F.col(USER).eqNullSafe(F.col("_t_user"))) & (F.col(ITEM).eqNullSafe(F.col("_t_item")))
            & (F.col(TIME) == F.col("_t_time")))
    return (keys.join(tapped, cond, "left")
            .withColumn("clicked", F.col("_t_hit").isNotNull().cast("int"))
            .drop("_t_user", "_t_item", "_t_time", "_t_hit"))


def unmatched_events(events: DataFrame, others: DataFrame) -> DataFrame:
    """Rows of ``events`` (non-null time) with no row of ``others`` on the same
    (user, item, time), null equal to null in user and item. Repeats stay."""
    keys = (others.where(F.col(TIME).isNotNull()).select(USER, ITEM, TIME).dropDuplicates()
            .select(F.col(USER).alias("_o_user"), F.col(ITEM).alias("_o_item"), F.col(TIME).alias("_o_time")))
    cond = ((F.col(USER).eqNullSafe(F.col("_o_user"))) & (F.col(ITEM).eqNullSafe(F.col("_o_item")))
            & (F.col(TIME) == F.col("_o_time")))
    return events.where(F.col(TIME).isNotNull()).join(keys, cond, "left_anti")


def tap_without_print(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Clicks that match no impression of the same user, item and day."""
    return unmatched_events(taps, prints)


def pay_without_tap(taps: DataFrame, pays: DataFrame) -> DataFrame:
    """Payments with no click by the same user on the same item on or before the payment day.

    Plain equality, so a payment with a null user, item or time is always
    listed. The click side shrinks to the earliest tap per (user, item)
    before the join, so each payment meets at most one row.
    """
    first_tap = (keyed_groups(taps.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull()), (USER, ITEM),
                              F.min(TIME).alias("_first_tap"))
                 .select(F.col(USER).alias("_f_user"), F.col(ITEM).alias("_f_item"), "_first_tap"))
    cond = ((F.col(USER) == F.col("_f_user")) & (F.col(ITEM) == F.col("_f_item"))
            & (F.col("_first_tap") <= F.col(TIME)))
    # payments with a null key match nothing; kept out of the join, they can't pile up in one of its tasks
    complete = F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & F.col(TIME).isNotNull()
    return pays.where(complete).join(first_tap, cond, "left_anti").unionByName(pays.where(~complete))
