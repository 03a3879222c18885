"""The anchor and the two time windows every feature of a run uses.

With anchor ``E`` (by default the latest impression time), the recent window
is ``[E - recent_days, E]`` (both ends included) and the history window is
``[E - history_days, E - recent_days)``. With the defaults 7 and 21 the history
covers 14 days, although the feature names say three weeks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.columns import shift_days, timestamp_literal, to_datetime
from tapline.schemas import AMOUNT, ITEM, TIME, USER

RECENT_DAYS = 7
HISTORY_DAYS = 21


@dataclass(frozen=True)
class WindowBounds:
    anchor: dt.datetime
    recent_start: dt.datetime
    history_start: dt.datetime

    @classmethod
    def from_anchor(cls, anchor, recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS) -> "WindowBounds":
        if recent_days < 0 or history_days < recent_days:
            raise ValueError("need 0 <= recent_days <= history_days")
        e = to_datetime(anchor)
        return cls(e, shift_days(e, -recent_days), shift_days(e, -history_days))


def latest_time(df: DataFrame, column: str = TIME) -> dt.datetime | None:
    """The largest non-null value of ``column``: one small aggregate job."""
    return df.agg(F.max(column).alias("m")).first()["m"]


def resolve_bounds(prints: DataFrame, anchor=None, recent_days: int = RECENT_DAYS,
                   history_days: int = HISTORY_DAYS) -> WindowBounds | None:
    """Bounds for an explicit anchor, or for the latest print time; None without prints.

    Only prints set the anchor; taps and pays never move it. The anchor is
    fetched once so that the bounds reach the scans as literal predicates.
    """
    if anchor is None:
        anchor = latest_time(prints)
        if anchor is None:
            return None
    return WindowBounds.from_anchor(anchor, recent_days, history_days)


def window_bounds(prints: DataFrame, recent_days: int = RECENT_DAYS, history_days: int = HISTORY_DAYS) -> DataFrame:
    """One row: anchor, recent_start, history_start; all null without prints."""
    anchor = F.col("anchor")
    return (prints.agg(F.max(TIME).alias("anchor"))
            .select(anchor,
                    (anchor - F.make_dt_interval(F.lit(recent_days))).alias("recent_start"),
                    (anchor - F.make_dt_interval(F.lit(history_days))).alias("history_start")))


def in_recent(bounds: WindowBounds, column: str = TIME):
    t = F.col(column)
    return (t >= timestamp_literal(bounds.recent_start)) & (t <= timestamp_literal(bounds.anchor))


def in_history(bounds: WindowBounds, column: str = TIME):
    t = F.col(column)
    return (t >= timestamp_literal(bounds.history_start)) & (t < timestamp_literal(bounds.recent_start))


def recent_rows(df: DataFrame, bounds: WindowBounds) -> DataFrame:
    """Rows in the recent window, ends included; null times drop out."""
    return df.where(in_recent(bounds))


def history_rows(df: DataFrame, bounds: WindowBounds, column: str = TIME) -> DataFrame:
    """Rows whose ``column`` is in the history window: start included, end excluded."""
    return df.where(in_history(bounds, column))


def tagged_events(logs: dict[str, DataFrame]) -> DataFrame:
    """One narrow event list: source, user, item, time and amount (null unless paid)."""
    parts = []
    for source, df in logs.items():
        amount = F.col(AMOUNT) if AMOUNT in df.columns else F.lit(None)
        parts.append(df.select(F.lit(source).alias("source"), F.col(USER), F.col(ITEM), F.col(TIME),
                               amount.cast("double").alias(AMOUNT)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_events(prints: DataFrame, taps: DataFrame, pays: DataFrame, bounds: WindowBounds,
                   column: str = TIME) -> DataFrame:
    """Impressions, clicks and payments with ``column`` in the history window as one tagged list."""
    logs = {"prints": prints, "taps": taps, "pays": pays}
    return tagged_events({k: history_rows(v, bounds, column) for k, v in logs.items()})
