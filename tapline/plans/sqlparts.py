"""Shared common-table expressions for the reference SQL (DuckDB dialect).

They restate the canonical-log rules over the stored tables: the item is the
string under ``value_prop`` of an object payload, a day becomes midnight and a
NaN amount becomes null.
"""

CANONICAL_PRINTS = """canonical_prints AS (
  SELECT user_id,
         CASE WHEN json_valid(event_data) AND json_type(event_data) = 'OBJECT'
                   AND json_type(event_data, '$.value_prop') = 'VARCHAR'
              THEN json_extract_string(event_data, '$.value_prop') END AS value_prop_id,
         CAST(day AS TIMESTAMP) AS "timestamp", received_at
  FROM prints)"""

CANONICAL_TAPS = CANONICAL_PRINTS.replace("canonical_prints", "canonical_taps").replace("FROM prints", "FROM taps")

CANONICAL_PAYS = """canonical_pays AS (
  SELECT user_id, value_prop AS value_prop_id, CAST(pay_date AS TIMESTAMP) AS "timestamp",
         CASE WHEN (NOT isfinite(total) AND NOT isinf(total)) THEN NULL ELSE total END AS amount, received_at
  FROM pays)"""

CANONICAL = ",\n".join([CANONICAL_PRINTS, CANONICAL_TAPS, CANONICAL_PAYS])

BOUNDS = """bounds AS (
  SELECT max("timestamp") AS anchor,
         max("timestamp") - INTERVAL 7 DAY AS recent_start,
         max("timestamp") - INTERVAL 21 DAY AS history_start
  FROM canonical_prints)"""

HISTORY_EVENTS = """history_events AS (
  SELECT e.* FROM (
    SELECT 'prints' AS source, user_id, value_prop_id, "timestamp", CAST(NULL AS DOUBLE) AS amount FROM canonical_prints
    UNION ALL
    SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
    UNION ALL
    SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays) e, bounds b
  WHERE e."timestamp" >= b.history_start AND e."timestamp" < b.recent_start)"""


def feature_sql(anchor_expr: str = '(SELECT max("timestamp") FROM canonical_prints)',
                recent: int = 7, history: int = 21) -> str:
    """The feature table for an anchor expression over canonical_prints."""
    return f"""WITH {CANONICAL},
b AS (SELECT {anchor_expr} AS e),
hist AS (
  SELECT user_id, value_prop_id,
         count(*) FILTER (WHERE source = 'prints') AS n_print,
         count(*) FILTER (WHERE source = 'taps') AS n_tap,
         count(*) FILTER (WHERE source = 'pays') AS n_pay,
         sum(amount) FILTER (WHERE source = 'pays') AS paid
  FROM (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp", NULL::DOUBLE AS amount FROM canonical_prints
        UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
        UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays) ev, b
  WHERE "timestamp" >= e - INTERVAL {history} DAY AND "timestamp" < e - INTERVAL {recent} DAY
  GROUP BY user_id, value_prop_id)
SELECT p.user_id, p.value_prop_id, p."timestamp",
       CAST(EXISTS (SELECT 1 FROM canonical_taps t
                    WHERE t."timestamp" = p."timestamp"
                      AND t.user_id IS NOT DISTINCT FROM p.user_id
                      AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked,
       coalesce(n_print, 0) AS print_count_3w,
       coalesce(n_tap, 0) AS tap_count_3w,
       coalesce(n_pay, 0) AS pay_count_3w,
       coalesce(paid, 0) AS total_amount_3w
FROM canonical_prints p CROSS JOIN b
LEFT JOIN hist h ON h.user_id = p.user_id AND h.value_prop_id = p.value_prop_id
WHERE p."timestamp" BETWEEN e - INTERVAL {recent} DAY AND e"""
