"""Training-set jobs beyond the eight-column feature table: further columns, keys, and points in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import attribution, features, lateness, point_in_time
from tapline.operators.history import DEFAULT_FEATURES, HistoryFeature, aggregate_history, attach_history
from tapline.operators.windows import history_events, resolve_bounds, tagged_events
from tapline.operators.incremental import HistoryStore
from tapline.plans.sqlparts import BOUNDS, CANONICAL, HISTORY_EVENTS, feature_sql
from tapline.plans.streams import work_folders
from tapline.schemas import AMOUNT, FEATURE_COLUMNS, ITEM, TIME, USER
from tapline.sources.logs import LOG_NAMES, canonical, load_logs, load_table

MEAN_AMOUNT = HistoryFeature("mean_amount_3w", "mean", "pays", AMOUNT)


def feature_table_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each impression's payload text and arrival time."""
    _, taps, pays = load_logs(spark, data_dir)
    prints = canonical(load_table(spark, data_dir, "prints").withColumn("payload", F.col("event_data")))
    return (features.feature_table_all_columns(prints, taps, pays)
            .select(*FEATURE_COLUMNS, F.col("payload").alias("event_data"), "received_at"))


FEATURE_TABLE_ALL_COLUMNS_SQL = (feature_sql()
                                 .replace("coalesce(paid, 0) AS total_amount_3w",
                                          "coalesce(paid, 0) AS total_amount_3w, p.event_data, p.received_at")
                                 .replace("SELECT user_id,\n         CASE", "SELECT event_data, user_id,\n         CASE"))


def feature_table_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the mean payment of the history window as a fifth feature."""
    return features.build_features(*load_logs(spark, data_dir), features=(*DEFAULT_FEATURES, MEAN_AMOUNT))


FEATURE_TABLE_MEAN_AMOUNT_SQL = (feature_sql()
                                 .replace("AS paid\n", "AS paid, avg(amount) AS mean_paid\n")
                                 .replace("AS total_amount_3w", "AS total_amount_3w, coalesce(mean_paid, 0) AS mean_amount_3w"))


def feature_table_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with history by time of arrival: only what was known when the recent week began."""
    return features.build_features(*load_logs(spark, data_dir), history_time="received_at").select(*FEATURE_COLUMNS)


FEATURE_TABLE_BY_ARRIVAL_SQL = (feature_sql()
                                .replace('value_prop_id, "timestamp", NULL::DOUBLE AS amount FROM canonical_prints', 'value_prop_id, received_at AS known, NULL::DOUBLE AS amount FROM canonical_prints')
                                .replace('value_prop_id, "timestamp", NULL FROM canonical_taps', 'value_prop_id, received_at, NULL FROM canonical_taps')
                                .replace('value_prop_id, "timestamp", amount FROM canonical_pays', 'value_prop_id, received_at, amount FROM canonical_pays')
                                .replace('WHERE "timestamp" >= e - INTERVAL 21 DAY AND "timestamp" < e', 'WHERE known >= e - INTERVAL 21 DAY AND known < e'))


def user_and_offer_history(spark: SparkSession, data_dir: str, history_time: str = TIME) -> DataFrame:
    """The feature table with the same history for the user over all offers, and for the offer over all users.

    History is taken from the rows whose ``history_time`` lies in the history window.
    """
    prints, taps, pays = load_logs(spark, data_dir)
    bounds = resolve_bounds(prints)
    events = history_events(prints, taps, pays, bounds, history_time) if bounds else tagged_events({"prints": prints.limit(0)})
    keyed = features.feature_keys(prints, taps, pays, anchor=bounds and bounds.anchor, history_time=history_time)
    for prefix, key in (("user", USER), ("offer", ITEM)):
        wide = [HistoryFeature(f"{prefix}_{f.name}", f.agg, f.source, f.column) for f in DEFAULT_FEATURES]
        keyed = attach_history(keyed, aggregate_history(events, wide, (key,)), wide, (key,))
    return features.expand_copies(keyed)


def _wide_sql(prefix: str, key: str) -> str:
    return f"""{prefix} AS (SELECT {key}, count(*) FILTER (WHERE source = 'prints') AS n_print,
  count(*) FILTER (WHERE source = 'taps') AS n_tap, count(*) FILTER (WHERE source = 'pays') AS n_pay,
  sum(amount) AS paid FROM history_events GROUP BY {key})"""


USER_AND_OFFER_HISTORY_SQL = f"""WITH ft AS ({feature_sql()}), {CANONICAL}, {BOUNDS}, {HISTORY_EVENTS},
{_wide_sql("u", "user_id")}, {_wide_sql("o", "value_prop_id")}
SELECT ft.*, """ + ", ".join(
    f"coalesce({table}.{source}, 0) AS {prefix}_{name}" for table, prefix in (("u", "user"), ("o", "offer"))
    for source, name in (("n_print", "print_count_3w"), ("n_tap", "tap_count_3w"), ("n_pay", "pay_count_3w"),
                         ("paid", "total_amount_3w"))) + """
FROM ft LEFT JOIN u ON u.user_id = ft.user_id LEFT JOIN o ON o.value_prop_id = ft.value_prop_id"""


def user_offer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each user's last click and last payment per offer, at the latest impression day."""
    return attribution.user_offer_recency(*load_logs(spark, data_dir))


USER_OFFER_RECENCY_SQL = f"""WITH {CANONICAL}, {BOUNDS},
ev AS (SELECT user_id, value_prop_id, "timestamp" AS tap, NULL AS pay FROM canonical_taps
       UNION ALL SELECT user_id, value_prop_id, NULL, "timestamp" FROM canonical_pays)
SELECT user_id, value_prop_id, date_diff('day', max(tap), any_value(anchor)) AS days_since_tap,
       date_diff('day', max(pay), any_value(anchor)) AS days_since_pay
FROM ev, bounds WHERE coalesce(tap, pay) <= anchor AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
GROUP BY user_id, value_prop_id"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every impression from the 22nd day on, labelled, with the history of the three weeks before its day."""
    return point_in_time.point_in_time_features(*load_logs(spark, data_dir))


POINT_IN_TIME_FEATURES_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp" AS happened, NULL::DOUBLE AS amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays),
days AS (SELECT DISTINCT user_id, value_prop_id, "timestamp" FROM canonical_prints),
hist AS (SELECT d.user_id, d.value_prop_id, d."timestamp", count(*) FILTER (WHERE source = 'prints') AS n_print,
                count(*) FILTER (WHERE source = 'taps') AS n_tap, count(*) FILTER (WHERE source = 'pays') AS n_pay,
                sum(amount) AS paid
         FROM days d JOIN ev ON ev.user_id = d.user_id AND ev.value_prop_id = d.value_prop_id
              AND happened >= d."timestamp" - INTERVAL 21 DAY AND happened < d."timestamp" GROUP BY ALL)
SELECT p.user_id, p.value_prop_id, p."timestamp",
       CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
                    AND t.user_id IS NOT DISTINCT FROM p.user_id
                    AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked,
       coalesce(n_print, 0) AS print_count_3w, coalesce(n_tap, 0) AS tap_count_3w,
       coalesce(n_pay, 0) AS pay_count_3w, coalesce(paid, 0) AS total_amount_3w
FROM canonical_prints p LEFT JOIN hist h USING (user_id, value_prop_id, "timestamp")
WHERE p."timestamp" >= (SELECT min("timestamp") + INTERVAL 21 DAY FROM canonical_prints)"""


def late_data_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anchor day, the label and feature means known at the day's end beside the final ones."""
    return lateness.late_data_impact(*load_logs(spark, data_dir))


_METRICS = {"clicked": "clicked", "print_count_3w": "n_print", "tap_count_3w": "n_tap", "pay_count_3w": "n_pay",
            "total_amount_3w": "paid"}
LATE_DATA_IMPACT_SQL = f"""WITH {CANONICAL},
versions AS (SELECT d, version FROM (SELECT unnest(generate_series(min("timestamp") + INTERVAL 21 DAY, max("timestamp"),
                                                                   INTERVAL 1 DAY)) AS d FROM canonical_prints),
                    (VALUES ('known'), ('final')) v(version)),
ev AS (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp" AS happened, received_at, NULL::DOUBLE AS amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", received_at, NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", received_at, amount FROM canonical_pays),
seen AS (SELECT * FROM ev JOIN versions ON happened BETWEEN d - INTERVAL 21 DAY AND d
                                       AND (version = 'final' OR received_at < d + INTERVAL 1 DAY)),
hist AS (SELECT d, version, user_id, value_prop_id, count(*) FILTER (WHERE source = 'prints') AS n_print,
                count(*) FILTER (WHERE source = 'taps') AS n_tap, count(*) FILTER (WHERE source = 'pays') AS n_pay,
                sum(amount) AS paid
         FROM seen WHERE happened < d - INTERVAL 7 DAY GROUP BY ALL),
tapped AS (SELECT DISTINCT d, version, user_id, value_prop_id, happened, 1 AS hit FROM seen WHERE source = 'taps'),
labelled AS (SELECT s.*, coalesce(hit, 0) AS clicked FROM seen s LEFT JOIN tapped t
             ON t.d = s.d AND t.version = s.version AND t.happened = s.happened AND t.user_id IS NOT DISTINCT FROM s.user_id
             AND t.value_prop_id IS NOT DISTINCT FROM s.value_prop_id
             WHERE source = 'prints' AND s.happened >= s.d - INTERVAL 7 DAY),
means AS (SELECT d, version, count(*) AS n, {", ".join(f"avg(coalesce({c}, 0)) AS {m}" for m, c in _METRICS.items())}
          FROM labelled LEFT JOIN hist USING (d, version, user_id, value_prop_id) GROUP BY d, version)
""" + "\nUNION ALL ".join(
    f"""SELECT v.d AS anchor, '{m}' AS metric, coalesce(k.n, 0) AS known_rows, coalesce(f.n, 0) AS final_rows,
       k.{m} AS known_mean, f.{m} AS final_mean
FROM versions v LEFT JOIN means k ON k.d = v.d AND k.version = 'known' LEFT JOIN means f ON f.d = v.d AND f.version = 'final'
WHERE v.version = 'final'""" for m in _METRICS)


def incremental_feature_history(spark: SparkSession, data_dir: str, step_days: int = 14) -> DataFrame:
    """Every key's history features with the anchor days for which they hold, from the stored history.

    Rows are taken in by arrival, ``step_days`` at a time. What an earlier call took in isn't read again.
    """
    logs = dict(zip(LOG_NAMES, load_logs(spark, data_dir)))
    store = HistoryStore(spark, work_folders(spark, "feature_history", data_dir)[1])
    spans = [log.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first() for log in logs.values()]
    known = [t for span in spans for t in span if t is not None]
    if known:
        final = dt.datetime.combine(max(known).date(), dt.time()) + dt.timedelta(days=1)
        upto = dt.datetime.combine(min(known).date(), dt.time())
        while upto < final:
            upto = min(upto + dt.timedelta(days=step_days), final)
            store.take_in(logs, upto)
    return store.history()


INCREMENTAL_FEATURE_HISTORY_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp" AS t, NULL::DOUBLE AS amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays),
anchors AS (SELECT unnest(generate_series(min("timestamp") + INTERVAL 21 DAY, max("timestamp"), INTERVAL 1 DAY)) AS d
            FROM canonical_prints),
held AS (SELECT user_id, value_prop_id, d, count(*) FILTER (WHERE source = 'prints') AS p,
         count(*) FILTER (WHERE source = 'taps') AS c, count(*) FILTER (WHERE source = 'pays') AS y,
         round(coalesce(sum(amount), 0), 4) AS a
  FROM ev JOIN anchors ON t >= d - INTERVAL 21 DAY AND t < d - INTERVAL 7 DAY
  WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL GROUP BY user_id, value_prop_id, d),
placed AS (SELECT *, date_diff('day', DATE '2000-01-01', d) - row_number() OVER (
             PARTITION BY user_id, value_prop_id, p, c, y, a ORDER BY d) AS island FROM held)
SELECT user_id, value_prop_id, min(d) AS valid_from, max(d) AS valid_to, p AS print_count_3w, c AS tap_count_3w,
       y AS pay_count_3w, a AS total_amount_3w
FROM placed GROUP BY user_id, value_prop_id, p, c, y, a, island"""
