"""Jobs on what offers and clicks earn, and on days whose volumes look wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.columns import number_value, parse_one_value
from tapline.operators import attribution, examination, offers, paths, reach
from tapline.plans.sqlparts import CANONICAL
from tapline.plans.streams import work_folders
from tapline.sources.logs import canonical, load_canonical, load_logs, load_table
from tapline.sources.sinks import folder_exists


def payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with the user's last click on the offer before it, and the impression before that."""
    return attribution.attribute_payments(*load_logs(spark, data_dir))


PAYMENT_ATTRIBUTION_SQL = f"""WITH {CANONICAL},
keys AS (SELECT DISTINCT user_id, value_prop_id, "timestamp" FROM canonical_pays),
clicks AS (SELECT k.user_id, k.value_prop_id, k."timestamp", max(t."timestamp") AS last_tap FROM keys k
           JOIN canonical_taps t ON t.user_id = k.user_id AND t.value_prop_id = k.value_prop_id
                AND t."timestamp" <= k."timestamp" GROUP BY ALL),
shown AS (SELECT c.user_id, c.value_prop_id, c."timestamp", last_tap, max(p."timestamp") AS last_print FROM clicks c
          LEFT JOIN canonical_prints p ON p.user_id = c.user_id AND p.value_prop_id = c.value_prop_id
               AND p."timestamp" <= last_tap GROUP BY ALL)
SELECT y.*, last_tap, last_print, date_diff('day', last_tap, y."timestamp") AS days_since_tap
FROM canonical_pays y LEFT JOIN shown s ON s.user_id = y.user_id AND s.value_prop_id = y.value_prop_id
     AND s."timestamp" = y."timestamp" """


def _placed_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical impressions with the card position from their payload."""
    return canonical(load_table(spark, data_dir, "prints")
                     .withColumn("event_data", parse_one_value(F.col("event_data")))
                     .withColumn("position", number_value(F.try_variant_get("event_data", "$.position", "variant"))))


def position_adjusted_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each offer's clicks against those that its card positions alone would earn."""
    return offers.position_adjusted_click_rates(_placed_prints(spark, data_dir), load_canonical(spark, data_dir, "taps"))


POSITION_ADJUSTED_CLICK_RATES_SQL = f"""WITH {CANONICAL.replace("SELECT user_id,", "SELECT event_data, user_id,", 1)},
shown AS (SELECT p.value_prop_id,
                 CASE WHEN json_valid(event_data) AND json_type(event_data) = 'OBJECT'
                           AND json_type(event_data, '$.position') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                      THEN CAST(json_extract(event_data, '$.position') AS DOUBLE) END AS position,
                 CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
                              AND t.user_id IS NOT DISTINCT FROM p.user_id
                              AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked
          FROM canonical_prints p WHERE p."timestamp" IS NOT NULL),
rated AS (SELECT *, avg(clicked) OVER (PARTITION BY position) AS rate FROM shown)
SELECT value_prop_id, count(*) AS impressions, sum(clicked) AS clicks, sum(rate) AS expected_clicks,
       CASE WHEN sum(rate) > 0 THEN sum(clicked) / sum(rate) END AS lift FROM rated GROUP BY value_prop_id"""


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an offer's impressions, clicks or payments break from the week before."""
    return offers.volume_anomalies(*load_logs(spark, data_dir))


VOLUME_ANOMALIES_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' AS source, value_prop_id, CAST("timestamp" AS DATE) AS day FROM canonical_prints
       UNION ALL SELECT 'taps', value_prop_id, CAST("timestamp" AS DATE) FROM canonical_taps
       UNION ALL SELECT 'pays', value_prop_id, CAST("timestamp" AS DATE) FROM canonical_pays),
span AS (SELECT CAST(min("timestamp") AS DATE) AS f, CAST(max("timestamp") AS DATE) AS l FROM canonical_prints),
grid AS (SELECT source, value_prop_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT source, value_prop_id FROM ev WHERE value_prop_id IS NOT NULL), span),
counts AS (SELECT g.source, g.value_prop_id, g.day, count(ev.day) AS events FROM grid g
           LEFT JOIN ev ON ev.source = g.source AND ev.value_prop_id = g.value_prop_id AND ev.day = g.day GROUP BY ALL),
week AS (SELECT *, sum(events) OVER w AS s, sum(events * events) OVER w AS q, avg(events) OVER w AS mean,
                stddev_samp(events) OVER w AS std
         FROM counts WINDOW w AS (PARTITION BY source, value_prop_id ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT source, value_prop_id, day, events, mean, std FROM week, span
WHERE day >= f + 7 AND 42 * (7 * events - s) * (7 * events - s) > 441 * (7 * q - s * s)"""


def offer_reach_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and returning users of each offer in the 7 and the 28 days up to every day, from stored daily summaries."""
    stored = work_folders(spark, "daily_reach", data_dir)[1]
    if not folder_exists(spark, f"{stored}/_SUCCESS"):
        reach.daily_reach(load_canonical(spark, data_dir, "prints")).write.mode("overwrite").parquet(stored)
    return reach.reach_by_range(spark.read.parquet(stored))


OFFER_REACH_BY_RANGE_SQL = f"""WITH {CANONICAL},
seen AS (SELECT value_prop_id, user_id, CAST("timestamp" AS DATE) AS day, count(*) AS n FROM canonical_prints
         WHERE value_prop_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL),
ends AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS range_end FROM seen),
ranges AS (SELECT range_end, unnest([7, 28]) AS days FROM ends),
hits AS (SELECT value_prop_id, range_end, days, user_id, coalesce(sum(n) FILTER (WHERE day > range_end - days), 0) AS n,
         bool_or(day <= range_end - days) AS before
  FROM seen JOIN ranges ON day > range_end - 2 * days AND day <= range_end GROUP BY ALL)
SELECT value_prop_id, range_end, days, CAST(sum(n) AS BIGINT) AS impressions, count(*) FILTER (WHERE n > 0) AS users,
       count(*) FILTER (WHERE n > 0 AND before) AS returning_users
FROM hits GROUP BY ALL HAVING sum(n) > 0"""


def examination_click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each card position is to be looked at, and how appealing each offer is apart from that."""
    cells = offers.position_cells(_placed_prints(spark, data_dir), load_canonical(spark, data_dir, "taps"))
    return examination.examination_model(cells)


def offer_paths_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in which users commonly see offers in the days before they pay."""
    return paths.paths_to_payment(load_canonical(spark, data_dir, "prints"), load_canonical(spark, data_dir, "pays"))
