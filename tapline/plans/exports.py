"""Jobs over exported feature tables: summaries, checks, profiles, comparisons and sinks.

An export is the feature table tagged with ``run_id``. Single-table reports
read one run (with ``run_id`` dropped); per-run reports group by ``run_id``;
comparisons take two runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import compare, dependencies, profile, quality
from tapline.operators.report import report_lines
from tapline.schemas import EXPORT_SCHEMA, FEATURE_COLUMNS
from tapline.sources import sinks
from tapline.sources.logs import load_table

# Default runs: the latest export, and two builds of one earlier table.
LATEST_RUN = "r20250323_batch_a"
LEFT_RUN = "r20250316_batch_a"
RIGHT_RUN = "r20250316_batch_b"


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feature_exports")


def export_run(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """One run's rows without ``run_id``: the eight feature-table columns."""
    return exports(spark, data_dir).where(F.col("run_id") == F.lit(run)).drop("run_id")


def _run_sql(run: str = LATEST_RUN) -> str:
    return f"(SELECT * EXCLUDE (run_id) FROM feature_exports WHERE run_id = '{run}')"


def click_statistics(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Click rate, clicks and impressions of one export run."""
    return profile.click_statistics(export_run(spark, data_dir, run))


CLICK_STATISTICS_SQL = f"""SELECT avg(clicked) AS click_rate, coalesce(sum(clicked), 0) AS clicks, count(*) AS impressions
FROM {_run_sql()}"""


def audience_statistics(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Distinct users and items of one export run, and rows per user."""
    return profile.audience_statistics(export_run(spark, data_dir, run))


AUDIENCE_STATISTICS_SQL = f"""SELECT count(DISTINCT user_id) AS unique_users, count(DISTINCT value_prop_id) AS unique_value_props,
  CASE WHEN count(DISTINCT user_id) = 0 THEN NULL ELSE count(*) / count(DISTINCT user_id) END AS rows_per_user
FROM {_run_sql()}"""


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last impression time of each export run."""
    return profile.time_coverage(exports(spark, data_dir), "run_id")


TIME_COVERAGE_SQL = 'SELECT run_id, min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM feature_exports GROUP BY run_id'


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, columns, click rate, distinct users and items of each export run."""
    return profile.run_summary(exports(spark, data_dir), "run_id", len(FEATURE_COLUMNS))


RUN_SUMMARY_SQL = """SELECT run_id, count(*) AS total_records, 8 AS total_columns, avg(clicked) AS click_rate,
  count(DISTINCT user_id) AS unique_users, count(DISTINCT value_prop_id) AS unique_value_props
FROM feature_exports GROUP BY run_id"""


def approx_audience_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact rows with estimated distinct users and items of each export run."""
    return profile.approx_run_summary(exports(spark, data_dir), "run_id")


def quality_profile(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Rows, columns, missing cells and surplus duplicate rows of one export run."""
    return profile.quality_profile(export_run(spark, data_dir, run))


_MISSING_CELLS = " + ".join(
    f"CAST({c} IS NULL{' OR (NOT isfinite(' + c + ') AND NOT isinf(' + c + '))' if c == 'total_amount_3w' else ''} AS BIGINT)"
    for c in ['user_id', 'value_prop_id', '"timestamp"', 'clicked', 'print_count_3w', 'tap_count_3w',
              'pay_count_3w', 'total_amount_3w'])

QUALITY_PROFILE_SQL = f"""SELECT count(*) AS row_count, 8 AS column_count, coalesce(sum({_MISSING_CELLS}), 0) AS missing_cells,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_run_sql()})) AS duplicate_rows
FROM {_run_sql()}"""


def missing_values(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Missing values per column of one export run, with the percentage of rows."""
    return profile.missing_values(export_run(spark, data_dir, run))


def _per_column_nulls() -> str:
    types = {"user_id": "string", "value_prop_id": "string", "timestamp": "timestamp_ntz", "clicked": "int",
             "print_count_3w": "bigint", "tap_count_3w": "bigint", "pay_count_3w": "bigint",
             "total_amount_3w": "double"}
    parts = []
    for c, t in types.items():
        cond = f'"{c}" IS NULL' + (f' OR (NOT isfinite("{c}") AND NOT isinf("{c}"))' if t == "double" else "")
        parts.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {cond}) AS null_count, "
                     f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {cond}) / count(*) END "
                     f"AS null_percent FROM {_run_sql()}")
    return "\nUNION ALL ".join(parts)


MISSING_VALUES_SQL = _per_column_nulls()


def numeric_description(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of each numeric column of one export run."""
    return profile.numeric_description(export_run(spark, data_dir, run))


NUMERIC_DESCRIPTION_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM {_run_sql()} WHERE {c} IS NOT NULL AND NOT (NOT isfinite({c}) AND NOT isinf({c})))"""
    for c in ("clicked", "print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w"))


def approx_numeric_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, min and max with approximate quartiles per (run, numeric column)."""
    return profile.approx_numeric_description(exports(spark, data_dir), "run_id")


def size_profile(spark: SparkSession, data_dir: str, run: str = LATEST_RUN) -> DataFrame:
    """Logical bytes per column and per row of one export run."""
    return profile.size_profile(export_run(spark, data_dir, run))


_WIDTHS = {"clicked": 4, "print_count_3w": 8, "tap_count_3w": 8, "pay_count_3w": 8, "total_amount_3w": 8,
           '"timestamp"': 8}
SIZE_PROFILE_SQL = "\nUNION ALL ".join(
    [f"SELECT '{c}' AS column_name, coalesce(sum(strlen({c})), 0) AS bytes, "
     f"CASE WHEN count(*) = 0 THEN 0 ELSE coalesce(sum(strlen({c})), 0) / count(*) END AS bytes_per_row "
     f"FROM {_run_sql()}" for c in ("user_id", "value_prop_id")]
    + [f"SELECT '{c.strip(chr(34))}', count({c}) * {w}, CASE WHEN count(*) = 0 THEN 0 ELSE count({c}) * {w} / count(*) END "
       f"FROM {_run_sql()}" for c, w in _WIDTHS.items()])


def schema_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export schema against the expected feature-table types."""
    return quality.schema_contract(spark, exports(spark, data_dir))


def output_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null keys, labels outside {0, 1} and negative features per export run."""
    return quality.output_checks(exports(spark, data_dir), "run_id")


OUTPUT_CHECKS_SQL = "\nUNION ALL ".join(
    [f"""SELECT run_id, 'null_key' AS "check", '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS violations
FROM feature_exports GROUP BY run_id""" for c in ("user_id", "value_prop_id", "timestamp")]
    + ["""SELECT run_id, 'label_domain', 'clicked', count(*) FILTER (WHERE clicked IS NULL OR clicked NOT IN (0, 1))
FROM feature_exports GROUP BY run_id"""]
    + [f"""SELECT run_id, 'negative', '{c}', count(*) FILTER (WHERE {c} < 0 AND NOT (NOT isfinite({c}) AND NOT isinf({c})))
FROM feature_exports GROUP BY run_id""" for c in ("print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w")])


def summary_report(spark: SparkSession, data_dir: str, run: str = LATEST_RUN, out: str | None = None) -> DataFrame:
    """Per-column summary of one export run; also writes the text report."""
    table = export_run(spark, data_dir, run)
    summary = profile.summary_report(table)
    lines = report_lines(summary, profile.click_statistics(table), profile.audience_statistics(table),
                         table.agg(F.count(F.lit(1)).alias("row_count")), len(table.columns))
    sinks.write_text_lines(lines, out or sinks.output_path(spark, data_dir, "summary_report", run))
    return summary


def _summary_sql() -> str:
    types = {"user_id": "string", "value_prop_id": "string", "timestamp": "timestamp_ntz", "clicked": "int",
             "print_count_3w": "bigint", "tap_count_3w": "bigint", "pay_count_3w": "bigint",
             "total_amount_3w": "double"}
    parts = []
    for c, t in types.items():
        miss = f'"{c}" IS NULL' + (f' OR (NOT isfinite("{c}") AND NOT isinf("{c}"))' if t == "double" else "")
        val = f'CASE WHEN NOT (NOT isfinite("{c}") AND NOT isinf("{c}")) THEN "{c}" END' if t == "double" else f'"{c}"'
        distinct = f'count(DISTINCT "{c}")' if t == "string" else "NULL::BIGINT"
        mean = f"avg({val})" if t in ("int", "bigint", "double") else "NULL::DOUBLE"
        std = f"stddev_samp({val})" if t in ("int", "bigint", "double") else "NULL::DOUBLE"
        mn = f'min("{c}")' if t == "timestamp_ntz" else "NULL::TIMESTAMP"
        mx = f'max("{c}")' if t == "timestamp_ntz" else "NULL::TIMESTAMP"
        parts.append(f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) FILTER (WHERE {miss}) AS null_count, "
                     f"CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE {miss}) / count(*) END AS null_percent, "
                     f"{distinct} AS distinct_count, {mean} AS mean, {std} AS std, {mn} AS min_ts, {mx} AS max_ts "
                     f"FROM {_run_sql()}")
    return "\nUNION ALL ".join(parts)


SUMMARY_REPORT_SQL = _summary_sql()


def _sides(spark, data_dir, left_run=LEFT_RUN, right_run=RIGHT_RUN):
    return export_run(spark, data_dir, left_run), export_run(spark, data_dir, right_run)


def compare_shape(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN) -> DataFrame:
    """Rows and columns of two export runs and their row difference."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.compare_shape(left, right, left_run, right_run)


COMPARE_SHAPE_SQL = f"""SELECT '{LEFT_RUN}' AS left_name, '{RIGHT_RUN}' AS right_name,
  count(*) FILTER (WHERE run_id = '{LEFT_RUN}') AS left_rows, count(*) FILTER (WHERE run_id = '{RIGHT_RUN}') AS right_rows,
  8 AS left_columns, 8 AS right_columns,
  abs(count(*) FILTER (WHERE run_id = '{LEFT_RUN}') - count(*) FILTER (WHERE run_id = '{RIGHT_RUN}')) AS row_difference
FROM feature_exports"""


def compare_columns(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN) -> DataFrame:
    """Column names of two export runs and where each exists."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.compare_columns(spark, left, right)


def compare_distributions(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN,
                          right_run: str = RIGHT_RUN) -> DataFrame:
    """Per common column of two export runs: type agreement, distinct counts, means and stds."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.compare_distributions(left, right)


def _distribution_sql() -> str:
    types = {"user_id": "string", "value_prop_id": "string", "timestamp": "timestamp_ntz", "clicked": "int",
             "print_count_3w": "bigint", "tap_count_3w": "bigint", "pay_count_3w": "bigint",
             "total_amount_3w": "double"}
    parts = []
    for c, t in types.items():
        val = f'CASE WHEN NOT (NOT isfinite("{c}") AND NOT isinf("{c}")) THEN "{c}" END' if t == "double" else f'"{c}"'
        sel = []
        for side, run in (("left", LEFT_RUN), ("right", RIGHT_RUN)):
            f = f"FILTER (WHERE run_id = '{run}')"
            sel.append((f'count(DISTINCT "{c}") {f}' if t == "string" else "NULL::BIGINT") + f" AS {side}_distinct")
        for side, run in (("left", LEFT_RUN), ("right", RIGHT_RUN)):
            f = f"FILTER (WHERE run_id = '{run}')"
            num = t in ("int", "bigint", "double")
            sel.append((f"avg({val}) {f}" if num else "NULL::DOUBLE") + f" AS {side}_mean")
        for side, run in (("left", LEFT_RUN), ("right", RIGHT_RUN)):
            f = f"FILTER (WHERE run_id = '{run}')"
            num = t in ("int", "bigint", "double")
            sel.append((f"stddev_samp({val}) {f}" if num else "NULL::DOUBLE") + f" AS {side}_std")
        source = "feature_exports" if t != "timestamp_ntz" else "(SELECT 1) AS one"
        parts.append(f"SELECT '{c}' AS column_name, true AS types_match, {', '.join(sel)} FROM {source}")
    return "\nUNION ALL ".join(parts)


COMPARE_DISTRIBUTIONS_SQL = _distribution_sql()


def run_row_diff(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN) -> DataFrame:
    """Rows whose copy counts differ between two export runs, with the surplus side and count."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.row_diff(left, right)


RUN_ROW_DIFF_SQL = f"""WITH c AS (
  SELECT user_id, value_prop_id, "timestamp", clicked, print_count_3w, tap_count_3w, pay_count_3w, total_amount_3w,
         count(*) FILTER (WHERE run_id = '{LEFT_RUN}') AS cl, count(*) FILTER (WHERE run_id = '{RIGHT_RUN}') AS cr
  FROM feature_exports WHERE run_id IN ('{LEFT_RUN}', '{RIGHT_RUN}')
  GROUP BY ALL)
SELECT CASE WHEN cl > cr THEN 'left_only' ELSE 'right_only' END AS side, user_id, value_prop_id, "timestamp", clicked,
       print_count_3w, tap_count_3w, pay_count_3w, total_amount_3w, abs(cl - cr) AS copies
FROM c WHERE cl <> cr"""


def run_changed_rows(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN) -> DataFrame:
    """The rows of :func:`run_row_diff`, found by digests of blocks, so that rows of equal blocks aren't shuffled."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.changed_rows(left, right)


def metric_drift(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN) -> DataFrame:
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.metric_drift(left, right)


def compare_outputs(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN, right_run: str = RIGHT_RUN,
                    out: str | None = None) -> DataFrame:
    """Compare two export runs: write shape, columns and distributions as a JSON
    record, and return the mean drift of the label and features."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    out = out or sinks.output_path(spark, data_dir, "compare_outputs", f"{left_run}__{right_run}")
    parts = {
        "shape": compare.compare_shape(left, right, left_run, right_run),
        "columns": compare.compare_columns(spark, left, right),
        "distributions": compare.compare_distributions(left, right),
    }
    for name, frame in parts.items():
        sinks.write_json_record(frame.select(F.localtimestamp().alias("created_at"), *frame.columns), f"{out}/{name}")
    return compare.metric_drift(left, right)


METRIC_DRIFT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS metric, avg(CASE WHEN NOT (NOT isfinite(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) THEN {c} END) FILTER (WHERE run_id = '{LEFT_RUN}') AS left_mean,
  avg(CASE WHEN NOT (NOT isfinite(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) THEN {c} END) FILTER (WHERE run_id = '{RIGHT_RUN}') AS right_mean,
  abs(avg(CASE WHEN NOT (NOT isfinite(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) THEN {c} END) FILTER (WHERE run_id = '{LEFT_RUN}')
      - avg(CASE WHEN NOT (NOT isfinite(CAST({c} AS DOUBLE)) AND NOT isinf(CAST({c} AS DOUBLE))) THEN {c} END) FILTER (WHERE run_id = '{RIGHT_RUN}')) AS abs_diff
FROM feature_exports""" for c in ("clicked", "print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w"))

COMPARE_OUTPUTS_SQL = METRIC_DRIFT_SQL


def metadata_export(spark: SparkSession, data_dir: str, run: str = LATEST_RUN, out: str | None = None) -> DataFrame:
    """Write ``{created_at, dataset_info}`` for one export run and read it back as a row."""
    summary = profile.run_summary(export_run(spark, data_dir, run), columns=len(FEATURE_COLUMNS))
    out = out or sinks.output_path(spark, data_dir, "metadata", run)
    sinks.write_json_record(sinks.metadata_record(summary), out)
    schema = ("created_at timestamp_ntz, dataset_info struct<total_records: bigint, total_columns: int, "
              "click_rate: double, unique_users: bigint, unique_value_props: bigint>")
    back = spark.read.schema(schema).option("timestampNTZFormat", sinks.TIMESTAMP_FORMAT).json(out)
    return back.select("created_at", "dataset_info.*")


def result_read_back(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every export row as a CSV folder with a header and read it back typed."""
    out = out or sinks.output_path(spark, data_dir, "feature_exports_csv")
    sinks.write_csv(exports(spark, data_dir), out)
    return sinks.read_csv(spark, out, EXPORT_SCHEMA)


RESULT_READ_BACK_SQL = "SELECT * FROM feature_exports"


def csv_export_single_file(spark: SparkSession, data_dir: str, run: str = LATEST_RUN, out: str | None = None) -> DataFrame:
    """Export one run as a single CSV file with a header and read the file back typed."""
    out = out or sinks.output_path(spark, data_dir, "exports", f"{run}.csv")
    sinks.export_csv_file(export_run(spark, data_dir, run).select(*FEATURE_COLUMNS), out)
    return sinks.read_csv(spark, out)


CSV_EXPORT_SINGLE_FILE_SQL = f"SELECT * FROM {_run_sql()}"


def export_drift_by_offer(spark: SparkSession, data_dir: str, left_run: str = LEFT_RUN,
                          right_run: str = RIGHT_RUN) -> DataFrame:
    """Per offer and metric: rows and means of the label and features in two export runs, and
    their absolute difference, to show which offers a rebuild changed."""
    left, right = _sides(spark, data_dir, left_run, right_run)
    return compare.drift_by_group(left, right, "value_prop_id")


EXPORT_DRIFT_BY_OFFER_SQL = "\nUNION ALL ".join(
    f"""SELECT value_prop_id, '{c}' AS metric,
  count(*) FILTER (WHERE run_id = '{LEFT_RUN}') AS left_rows, count(*) FILTER (WHERE run_id = '{RIGHT_RUN}') AS right_rows,
  avg(CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN {c} END) FILTER (WHERE run_id = '{LEFT_RUN}') AS left_mean,
  avg(CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN {c} END) FILTER (WHERE run_id = '{RIGHT_RUN}') AS right_mean,
  abs(avg(CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN {c} END) FILTER (WHERE run_id = '{LEFT_RUN}')
      - avg(CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN {c} END) FILTER (WHERE run_id = '{RIGHT_RUN}')) AS abs_diff
FROM feature_exports WHERE run_id IN ('{LEFT_RUN}', '{RIGHT_RUN}') GROUP BY value_prop_id"""
    for c in ("clicked", "print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w"))


def feature_drift_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of export runs, which label or feature has changed its distribution."""
    return compare.drift_verdicts(exports(spark, data_dir))


FEATURE_DRIFT_VERDICTS_SQL = """WITH v AS (
  UNPIVOT (SELECT run_id, CAST(clicked AS DOUBLE) AS clicked, CAST(print_count_3w AS DOUBLE) AS print_count_3w,
           CAST(tap_count_3w AS DOUBLE) AS tap_count_3w, CAST(pay_count_3w AS DOUBLE) AS pay_count_3w,
           CASE WHEN isfinite(total_amount_3w) OR isinf(total_amount_3w) THEN total_amount_3w END AS total_amount_3w FROM feature_exports)
  ON clicked, print_count_3w, tap_count_3w, pay_count_3w, total_amount_3w INTO NAME metric VALUE x),
runs AS (SELECT DISTINCT run_id FROM feature_exports WHERE run_id IS NOT NULL),
metrics AS (SELECT unnest(['clicked', 'print_count_3w', 'tap_count_3w', 'pay_count_3w', 'total_amount_3w']) AS metric),
pairs AS (SELECT a.run_id AS left_run, b.run_id AS right_run, metric FROM runs a, runs b, metrics WHERE a.run_id < b.run_id),
sides AS (SELECT p.*, v.x, CAST(v.run_id = p.left_run AS INTEGER) AS l, CAST(v.run_id = p.right_run AS INTEGER) AS r
          FROM pairs p LEFT JOIN v ON v.metric = p.metric AND v.run_id IN (p.left_run, p.right_run)),
upto AS (SELECT left_run, right_run, metric,
  sum(l) OVER (PARTITION BY left_run, right_run, metric ORDER BY x) AS cl,
  sum(r) OVER (PARTITION BY left_run, right_run, metric ORDER BY x) AS cr,
  sum(l) OVER (PARTITION BY left_run, right_run, metric) AS nl,
  sum(r) OVER (PARTITION BY left_run, right_run, metric) AS nr FROM sides),
found AS (SELECT left_run, right_run, metric, coalesce(max(nl), 0) AS left_values, coalesce(max(nr), 0) AS right_values,
  max(CASE WHEN nl > 0 AND nr > 0 THEN abs(cl / nl - cr / nr) END) AS statistic,
  max(CASE WHEN nl > 0 AND nr > 0 THEN sqrt(-ln(0.025) / 2 * (nl + nr) / (nl * nr)) END) AS threshold
  FROM upto GROUP BY left_run, right_run, metric)
SELECT *, statistic > threshold AS drifted FROM found"""


def export_keys_and_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns identify a row of the exports, and which determine others."""
    return dependencies.keys_and_dependencies(exports(spark, data_dir))
