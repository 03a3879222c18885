"""Feature-table jobs: windows, labels, history aggregates and the table itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import features as feat
from tapline.operators import history as hist
from tapline.operators import labels
from tapline.operators import windows as win
from tapline.plans.sqlparts import BOUNDS, CANONICAL, HISTORY_EVENTS, feature_sql
from tapline.schemas import AMOUNT, ITEM, TIME, USER
from tapline.sources.logs import load_canonical, load_logs

# Anchor of the default backfill and of the early, history-free rebuild.
BACKFILL_ANCHOR = dt.datetime(2025, 3, 16)
EARLY_ANCHOR = dt.datetime(2025, 2, 10)


def canonical_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions as canonical rows (item from payload, day at midnight)."""
    return load_canonical(spark, data_dir, "prints")


def canonical_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks as canonical rows, by the impression rules."""
    return load_canonical(spark, data_dir, "taps")


def canonical_pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments as canonical rows, bound by column name, NaN amounts as null."""
    return load_canonical(spark, data_dir, "pays")


CANONICAL_PRINTS_SQL = f"WITH {CANONICAL} SELECT * FROM canonical_prints"
CANONICAL_TAPS_SQL = f"WITH {CANONICAL} SELECT * FROM canonical_taps"
CANONICAL_PAYS_SQL = f"WITH {CANONICAL} SELECT * FROM canonical_pays"


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchor (latest print time) and the starts of the recent and history windows."""
    return win.window_bounds(canonical_prints(spark, data_dir))


WINDOW_BOUNDS_SQL = f"WITH {CANONICAL}, {BOUNDS} SELECT anchor, recent_start, history_start FROM bounds"


def _bounds(prints: DataFrame, anchor=None) -> win.WindowBounds | None:
    return win.resolve_bounds(prints, anchor)


def recent_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions of the recent week, both ends included."""
    prints = canonical_prints(spark, data_dir)
    bounds = _bounds(prints)
    return win.recent_rows(prints, bounds) if bounds else prints.limit(0)


RECENT_PRINTS_SQL = f"""WITH {CANONICAL}, {BOUNDS}
SELECT p.* FROM canonical_prints p, bounds b WHERE p."timestamp" BETWEEN b.recent_start AND b.anchor"""


def history_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and payments of the history window as one tagged list."""
    prints, taps, pays = load_logs(spark, data_dir)
    bounds = _bounds(prints)
    if bounds is None:
        return win.tagged_events({"prints": prints.limit(0)})
    return win.history_events(prints, taps, pays, bounds)


HISTORY_EVENTS_SQL = f"WITH {CANONICAL}, {BOUNDS}, {HISTORY_EVENTS} SELECT * FROM history_events"


def distinct_tap_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (user, item, day) keys of the click log, null equal to null."""
    return labels.distinct_tap_keys(canonical_taps(spark, data_dir))


DISTINCT_TAP_KEYS_SQL = f'WITH {CANONICAL} SELECT DISTINCT user_id, value_prop_id, "timestamp" FROM canonical_taps'


def click_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent impressions marked clicked when a same-day tap on the same item exists."""
    prints, taps = canonical_prints(spark, data_dir), canonical_taps(spark, data_dir)
    bounds = _bounds(prints)
    if bounds is None:
        return prints.select(USER, ITEM, TIME, F.lit(0).alias("clicked")).limit(0)
    return feat.label_recent(prints, taps, bounds)


CLICK_LABEL_SQL = f"""WITH {CANONICAL}, {BOUNDS}
SELECT p.user_id, p.value_prop_id, p."timestamp",
       CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
                    AND t.user_id IS NOT DISTINCT FROM p.user_id
                    AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked
FROM canonical_prints p, bounds b WHERE p."timestamp" BETWEEN b.recent_start AND b.anchor"""


def _history_aggregate(spark: SparkSession, data_dir: str, features) -> DataFrame:
    prints, taps, pays = load_logs(spark, data_dir)
    bounds = _bounds(prints)
    events = (win.history_events(prints, taps, pays, bounds) if bounds
              else win.tagged_events({"prints": prints.limit(0)}))
    return hist.aggregate_history(events, features)


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and payments per non-null (user, item) in the history window."""
    features = [hist.HistoryFeature("print_count", "count", "prints"),
                hist.HistoryFeature("tap_count", "count", "taps"),
                hist.HistoryFeature("pay_count", "count", "pays")]
    return _history_aggregate(spark, data_dir, features)


HISTORY_COUNTS_SQL = f"""WITH {CANONICAL}, {BOUNDS}, {HISTORY_EVENTS}
SELECT user_id, value_prop_id,
       count(*) FILTER (WHERE source = 'prints') AS print_count,
       count(*) FILTER (WHERE source = 'taps') AS tap_count,
       count(*) FILTER (WHERE source = 'pays') AS pay_count
FROM history_events WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL
GROUP BY user_id, value_prop_id"""


def _pay_history(spark: SparkSession, data_dir: str, agg: str, name: str) -> DataFrame:
    prints, pays = canonical_prints(spark, data_dir), canonical_pays(spark, data_dir)
    bounds = _bounds(prints)
    events = win.tagged_events({"pays": win.history_rows(pays, bounds) if bounds else pays.limit(0)})
    out = hist.aggregate_history(events, [hist.HistoryFeature(name, agg, "pays", AMOUNT)])
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(0.0)))


def history_amount_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of payment amounts per (user, item) with a payment in the history window."""
    return _pay_history(spark, data_dir, "sum", "total_amount")


def history_amount_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean payment amount per (user, item) in the history window; 0 when all are null."""
    return _pay_history(spark, data_dir, "mean", "mean_amount")


HISTORY_AMOUNT_SUM_SQL = f"""WITH {CANONICAL}, {BOUNDS}, {HISTORY_EVENTS}
SELECT user_id, value_prop_id, coalesce(sum(amount), 0) AS total_amount
FROM history_events WHERE source = 'pays' AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
GROUP BY user_id, value_prop_id"""

HISTORY_AMOUNT_MEAN_SQL = HISTORY_AMOUNT_SUM_SQL.replace(
    "coalesce(sum(amount), 0) AS total_amount", "coalesce(avg(amount), 0) AS mean_amount")


# Caller-chosen features over a true three-week history window.
CUSTOM_FEATURES = {
    "print_count": {"agg_func": "count", "source": "prints"},
    "tap_count": {"agg_func": "count", "source": "taps"},
    "pay_count": {"agg_func": "count", "source": "pays"},
    "total_amount": {"agg_func": "sum", "source": "pays", "column": "amount"},
    "mean_amount": {"agg_func": "mean", "source": "pays", "column": "amount"},
}


def history_features_custom(spark: SparkSession, data_dir: str, features=None,
                            recent_days: int = 7, history_days: int = 28) -> DataFrame:
    """Recent impressions with caller-chosen history features and window offsets."""
    spec = hist.validate_features(features or CUSTOM_FEATURES)
    prints, taps, pays = load_logs(spark, data_dir)
    return feat.build_features(prints, taps, pays, recent_days=recent_days, history_days=history_days,
                               features=spec, label=False)


HISTORY_FEATURES_CUSTOM_SQL = f"""WITH {CANONICAL},
b AS (SELECT max("timestamp") AS e FROM canonical_prints),
h AS (
  SELECT user_id, value_prop_id,
         count(*) FILTER (WHERE source = 'prints') AS print_count,
         count(*) FILTER (WHERE source = 'taps') AS tap_count,
         count(*) FILTER (WHERE source = 'pays') AS pay_count,
         sum(amount) FILTER (WHERE source = 'pays') AS total_amount,
         avg(amount) FILTER (WHERE source = 'pays') AS mean_amount
  FROM (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp", NULL::DOUBLE AS amount FROM canonical_prints
        UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
        UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays) ev, b
  WHERE "timestamp" >= e - INTERVAL 28 DAY AND "timestamp" < e - INTERVAL 7 DAY
  GROUP BY user_id, value_prop_id)
SELECT p.user_id, p.value_prop_id, p."timestamp",
       coalesce(print_count, 0) AS print_count, coalesce(tap_count, 0) AS tap_count,
       coalesce(pay_count, 0) AS pay_count, coalesce(total_amount, 0) AS total_amount,
       coalesce(mean_amount, 0) AS mean_amount
FROM canonical_prints p CROSS JOIN b
LEFT JOIN h ON h.user_id = p.user_id AND h.value_prop_id = p.value_prop_id
WHERE p."timestamp" BETWEEN e - INTERVAL 7 DAY AND e"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled impressions of the last week with two weeks of per-(user, item) history."""
    return feat.feature_table(*load_logs(spark, data_dir))


FEATURE_TABLE_SQL = feature_sql()


def feature_table_backfill(spark: SparkSession, data_dir: str, anchor=BACKFILL_ANCHOR) -> DataFrame:
    """The feature table rebuilt for a past anchor given by the caller."""
    return feat.feature_table(*load_logs(spark, data_dir), anchor=anchor)


FEATURE_TABLE_BACKFILL_SQL = feature_sql("TIMESTAMP '2025-03-16 00:00:00'")


def empty_window_features(spark: SparkSession, data_dir: str, anchor=EARLY_ANCHOR) -> DataFrame:
    """Features for an anchor so early that the history window is empty: all zero."""
    return feat.feature_table(*load_logs(spark, data_dir), anchor=anchor)


EMPTY_WINDOW_FEATURES_SQL = feature_sql("TIMESTAMP '2025-02-10 00:00:00'")
