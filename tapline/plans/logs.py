"""Jobs over the raw logs: loading, checks before a build, and log analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import activity, cleaning, labels, quality
from tapline.operators.grouping import keyed_groups
from tapline.operators.windows import resolve_bounds
from tapline.plans.sqlparts import BOUNDS, CANONICAL
from tapline.schemas import AMOUNT, ITEM, TIME, USER
from tapline.sources import sinks
from tapline.sources.logs import LOG_NAMES, canonical, item_key_column, load_canonical, load_table, source_counts as count_sources


def _canonical_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_canonical(spark, data_dir, name) for name in LOG_NAMES}


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each raw log, counted in one job."""
    return count_sources({name: load_table(spark, data_dir, name) for name in LOG_NAMES})


SOURCE_COUNTS_SQL = """SELECT 'prints' AS source, count(*) AS rows FROM prints
UNION ALL SELECT 'taps', count(*) FROM taps UNION ALL SELECT 'pays', count(*) FROM pays"""


def item_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column supplies the item key of each raw log (schema only)."""
    rows = [(name, item_key_column(load_table(spark, data_dir, name))) for name in LOG_NAMES]
    return spark.createDataFrame(rows, "source string, key_column string")


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each canonical log has the columns the feature job needs (schema only)."""
    return quality.required_column_findings(spark, _canonical_logs(spark, data_dir))


def raw_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null user, item, time (and amount) counts per canonical log."""
    return quality.null_report(_canonical_logs(spark, data_dir))


RAW_NULL_REPORT_SQL = f"""WITH {CANONICAL}
SELECT 'prints' AS table_name, c AS column_name, n AS null_count, r AS rows FROM (
  SELECT count(*) r, count(*) FILTER (WHERE user_id IS NULL) u, count(*) FILTER (WHERE value_prop_id IS NULL) i,
         count(*) FILTER (WHERE "timestamp" IS NULL) t FROM canonical_prints)
  UNPIVOT (n FOR c IN (u AS 'user_id', i AS 'value_prop_id', t AS 'timestamp'))
UNION ALL
SELECT 'taps', c, n, r FROM (
  SELECT count(*) r, count(*) FILTER (WHERE user_id IS NULL) u, count(*) FILTER (WHERE value_prop_id IS NULL) i,
         count(*) FILTER (WHERE "timestamp" IS NULL) t FROM canonical_taps)
  UNPIVOT (n FOR c IN (u AS 'user_id', i AS 'value_prop_id', t AS 'timestamp'))
UNION ALL
SELECT 'pays', c, n, r FROM (
  SELECT count(*) r, count(*) FILTER (WHERE user_id IS NULL) u, count(*) FILTER (WHERE value_prop_id IS NULL) i,
         count(*) FILTER (WHERE "timestamp" IS NULL) t, count(*) FILTER (WHERE amount IS NULL) a FROM canonical_pays)
  UNPIVOT (n FOR c IN (u AS 'user_id', i AS 'value_prop_id', t AS 'timestamp', a AS 'amount'))"""


def date_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a date, or dated outside the impression span, per log."""
    logs = _canonical_logs(spark, data_dir)
    return quality.date_range_check(logs, logs["prints"])


DATE_RANGE_CHECK_SQL = f"""WITH {CANONICAL},
span AS (SELECT min("timestamp") lo, max("timestamp") hi FROM canonical_prints),
ev AS (SELECT 'prints' t, "timestamp" ts FROM canonical_prints UNION ALL SELECT 'taps', "timestamp" FROM canonical_taps
       UNION ALL SELECT 'pays', "timestamp" FROM canonical_pays)
SELECT t AS table_name, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS null_dates,
       count(*) FILTER (WHERE ts < lo) AS before_span, count(*) FILTER (WHERE ts > hi) AS after_span
FROM ev, span GROUP BY t"""


def amount_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN, negative, zero and largest payment totals, as stored."""
    return quality.amount_range_check(load_table(spark, data_dir, "pays"))


AMOUNT_RANGE_CHECK_SQL = """SELECT count(*) AS rows, count(*) FILTER (WHERE total IS NULL) AS null_amounts,
  count(*) FILTER (WHERE (NOT isfinite(total) AND NOT isinf(total))) AS nan_amounts,
  count(*) FILTER (WHERE total < 0 AND NOT (NOT isfinite(total) AND NOT isinf(total))) AS negative_amounts,
  count(*) FILTER (WHERE total = 0) AS zero_amounts,
  max(total) FILTER (WHERE NOT (NOT isfinite(total) AND NOT isinf(total))) AS max_amount FROM pays"""


def tap_without_print(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks matching no impression of the same user, item and day."""
    return labels.tap_without_print(load_canonical(spark, data_dir, "prints"), load_canonical(spark, data_dir, "taps"))


TAP_WITHOUT_PRINT_SQL = f"""WITH {CANONICAL}
SELECT * FROM canonical_taps t WHERE t."timestamp" IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM canonical_prints p WHERE p."timestamp" = t."timestamp"
    AND p.user_id IS NOT DISTINCT FROM t.user_id AND p.value_prop_id IS NOT DISTINCT FROM t.value_prop_id)"""


def pay_without_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with no earlier or same-day click by the same user on the same item."""
    return labels.pay_without_tap(load_canonical(spark, data_dir, "taps"), load_canonical(spark, data_dir, "pays"))


PAY_WITHOUT_TAP_SQL = f"""WITH {CANONICAL}
SELECT * FROM canonical_pays y WHERE NOT EXISTS (
  SELECT 1 FROM canonical_taps t WHERE t.user_id = y.user_id AND t.value_prop_id = y.value_prop_id
    AND t."timestamp" <= y."timestamp")"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and amount per (log, event day)."""
    return activity.daily_activity(_canonical_logs(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' s, user_id, "timestamp" ts, NULL::DOUBLE amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, "timestamp", NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, "timestamp", amount FROM canonical_pays)
SELECT s AS source, CAST(ts AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       CASE WHEN s = 'pays' THEN coalesce(sum(amount), 0) END AS amount
FROM ev WHERE ts IS NOT NULL GROUP BY s, CAST(ts AS DATE)"""


def user_offer_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, item) over all time: prints, taps, pays, amount and tap rate."""
    return activity.user_offer_funnel(_canonical_logs(spark, data_dir))


USER_OFFER_FUNNEL_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' s, user_id, value_prop_id, NULL::DOUBLE amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, amount FROM canonical_pays)
SELECT user_id, value_prop_id, count(*) FILTER (WHERE s = 'prints') AS prints,
       count(*) FILTER (WHERE s = 'taps') AS taps, count(*) FILTER (WHERE s = 'pays') AS pays,
       coalesce(sum(amount), 0) AS amount,
       CASE WHEN count(*) FILTER (WHERE s = 'prints') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE s = 'taps') / count(*) FILTER (WHERE s = 'prints') END AS tap_rate
FROM ev WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL GROUP BY user_id, value_prop_id"""


def top_users_by_prints(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Users with the most impressions (rank k or better, ties kept) and their share."""
    return activity.top_users_by_prints(load_canonical(spark, data_dir, "prints"), k)


TOP_USERS_BY_PRINTS_SQL = f"""WITH {CANONICAL},
c AS (SELECT user_id, count(*) AS prints FROM canonical_prints WHERE user_id IS NOT NULL GROUP BY user_id),
r AS (SELECT user_id, prints, CAST(rank() OVER (ORDER BY prints DESC) AS INTEGER) AS rank,
             prints / sum(prints) OVER () AS share FROM c)
SELECT * FROM r WHERE rank <= 10"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log: dated rows, rows stored two or more days late, and the worst lag in hours."""
    return activity.late_arrivals(_canonical_logs(spark, data_dir))


LATE_ARRIVALS_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' s, "timestamp" ts, received_at FROM canonical_prints
       UNION ALL SELECT 'taps', "timestamp", received_at FROM canonical_taps
       UNION ALL SELECT 'pays', "timestamp", received_at FROM canonical_pays)
SELECT s AS source, count(*) AS rows, count(*) FILTER (WHERE received_at >= ts + INTERVAL 2 DAY) AS late_rows,
       max(epoch_us(received_at) - epoch_us(ts)) / 3600e6 AS max_lag_hours
FROM ev WHERE ts IS NOT NULL GROUP BY s"""


def value_prop_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct viewers, clickers and payers per item and calendar week."""
    return activity.value_prop_weekly_reach(_canonical_logs(spark, data_dir))


VALUE_PROP_WEEKLY_REACH_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' s, user_id, value_prop_id, "timestamp" ts FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp" FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp" FROM canonical_pays)
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, value_prop_id,
       count(DISTINCT user_id) FILTER (WHERE s = 'prints') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE s = 'taps') AS clickers,
       count(DISTINCT user_id) FILTER (WHERE s = 'pays') AS payers
FROM ev WHERE ts IS NOT NULL AND user_id IS NOT NULL AND value_prop_id IS NOT NULL
GROUP BY 1, 2"""


def value_prop_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click-through per item over the recent week, ranked."""
    prints, taps = load_canonical(spark, data_dir, "prints"), load_canonical(spark, data_dir, "taps")
    bounds = resolve_bounds(prints)
    if bounds is None:
        return spark.createDataFrame([], "value_prop_id string, impressions bigint, clicks bigint, "
                                         "click_rate double, rank int")
    return activity.value_prop_click_rates(prints, taps, bounds)


VALUE_PROP_CLICK_RATES_SQL = f"""WITH {CANONICAL}, {BOUNDS},
l AS (SELECT p.value_prop_id,
        CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
             AND t.user_id IS NOT DISTINCT FROM p.user_id
             AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked
      FROM canonical_prints p, bounds b WHERE p."timestamp" BETWEEN b.recent_start AND b.anchor),
g AS (SELECT value_prop_id, count(*) AS impressions, sum(clicked) AS clicks,
             sum(clicked) / count(*) AS click_rate FROM l GROUP BY value_prop_id)
SELECT *, CAST(rank() OVER (ORDER BY click_rate DESC) AS INTEGER) AS rank FROM g"""


def payload_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per payload shape of the impression and click logs."""
    return activity.payload_shapes({n: load_table(spark, data_dir, n) for n in ("prints", "taps")})


_SHAPE = """CASE WHEN event_data IS NULL THEN 'null_payload'
     WHEN NOT json_valid(event_data) THEN 'unparsable'
     WHEN json_type(event_data) <> 'OBJECT' THEN 'not_object'
     WHEN NOT json_exists(event_data, '$.value_prop') THEN 'no_key'
     WHEN json_type(event_data, '$.value_prop') = 'NULL' THEN 'null_value'
     WHEN json_type(event_data, '$.value_prop') <> 'VARCHAR' THEN 'not_string'
     ELSE 'item' END"""

PAYLOAD_SHAPE_REPORT_SQL = f"""SELECT 'prints' AS source, {_SHAPE} AS shape, count(*) AS rows FROM prints GROUP BY 2
UNION ALL SELECT 'taps', {_SHAPE}, count(*) FROM taps GROUP BY 2"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies of whole rows in each raw log and in the feature exports."""
    parts = [quality.duplicate_rows(load_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"),
                                                                                "duplicate_rows")
             for name in (*LOG_NAMES, "feature_exports")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_ROWS_SQL = """SELECT 'prints' AS table_name, (SELECT count(*) FROM prints) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prints)) AS duplicate_rows
UNION ALL SELECT 'taps', (SELECT count(*) FROM taps) - (SELECT count(*) FROM (SELECT DISTINCT * FROM taps))
UNION ALL SELECT 'pays', (SELECT count(*) FROM pays) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pays))
UNION ALL SELECT 'feature_exports', (SELECT count(*) FROM feature_exports) - (SELECT count(*) FROM (SELECT DISTINCT * FROM feature_exports))"""


def approx_value_prop_reach(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Impressions (exact) and estimated distinct viewers per item over the whole span."""
    prints = load_canonical(spark, data_dir, "prints").where(F.col(USER).isNotNull())
    return keyed_groups(prints, (ITEM,), F.count(F.lit(1)).alias("impressions"),
                        F.approx_count_distinct(USER, rsd).alias("approx_users"))


def daily_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through per impression day over the whole span, labels as in the feature table."""
    return activity.daily_click_rates(load_canonical(spark, data_dir, "prints"), load_canonical(spark, data_dir, "taps"))


DAILY_CLICK_RATES_SQL = f"""WITH {CANONICAL},
l AS (SELECT CAST(p."timestamp" AS DATE) AS day,
        CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
             AND t.user_id IS NOT DISTINCT FROM p.user_id
             AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked
      FROM canonical_prints p WHERE p."timestamp" IS NOT NULL)
SELECT day, count(*) AS impressions, sum(clicked) AS clicks, sum(clicked) / count(*) AS click_rate FROM l GROUP BY day"""


def clean_event_logs(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The three logs with offers' text variants unified, unusable rows set aside and repeated deliveries removed.

    Written under ``out``: ``clean`` (one partition per log), ``quarantine`` (original values and the reason) and
    ``counts`` (rows corrected, quarantined and removed per log). A row counts as corrected if it is usable and its
    user or offer had other text. Returns the clean rows.
    """
    parts = []
    for name in LOG_NAMES:
        log = load_table(spark, data_dir, name)
        payload = F.col("event_data") if "event_data" in log.columns else F.lit(None).cast("string")
        log = canonical(log.withColumn("payload", payload))
        amount = F.col(AMOUNT) if AMOUNT in log.columns else F.lit(None).cast("double")
        parts.append(log.select(F.lit(name).alias("source"), USER, ITEM, TIME, "received_at", amount.alias(AMOUNT), "payload"))
    checked = cleaning.checked_events(parts[0].unionByName(parts[1]).unionByName(parts[2]))
    # kept, so that each payload is parsed and each text unified once; only quarantined rows need their payload
    checked = sinks.kept_table(checked.withColumn("payload", F.when(F.col("reason") != "", F.col("payload"))), "checked-events")
    out = out or sinks.output_path(spark, data_dir, "clean_event_logs")
    found = cleaning.clean_events(checked)
    found.write.mode("overwrite").partitionBy("source").parquet(f"{out}/clean")
    cleaning.quarantined_events(checked).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = spark.read.schema(found.schema).parquet(f"{out}/clean")
    zero = F.lit(0).cast("long")
    counts = (clean.select("source", "corrected", zero.alias("quarantined"), (F.col("copies") - 1).alias("removed"))
              .unionByName(spark.read.parquet(f"{out}/quarantine")
                           .select("source", zero.alias("corrected"), F.lit(1).alias("quarantined"), zero.alias("removed")))
              .groupBy("source").agg(*[F.sum(c).alias(c) for c in ("corrected", "quarantined", "removed")]))
    sinks.write_json_record(counts, f"{out}/counts")
    return clean.select(*cleaning.CLEAN_COLUMNS)


_TRIMMED = "nullif(trim({}, '" + cleaning.WHITE_SPACE + "'), '')"
CLEAN_EVENT_LOGS_SQL = f"""WITH {CANONICAL},
ev AS (SELECT 'prints' AS source, *, NULL::DOUBLE AS amount FROM canonical_prints
       UNION ALL SELECT 'taps', *, NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", received_at, amount FROM canonical_pays),
clean AS (SELECT DISTINCT source, {_TRIMMED.format("user_id")} AS user_id,
                 nfc_normalize(lower({_TRIMMED.format("value_prop_id")})) AS value_prop_id, "timestamp", received_at, amount
          FROM ev)
SELECT * FROM clean WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL AND "timestamp" IS NOT NULL"""
