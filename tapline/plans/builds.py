"""End-to-end builds of the feature table: from files, saved, validated, with reports, and daily backfills."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.operators import backfill, profile, quality
from tapline.operators.features import feature_keys as build_keys
from tapline.operators.features import feature_table as build_feature_table
from tapline.operators.report import report_lines
from tapline.plans.sqlparts import CANONICAL, feature_sql
from tapline.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, REQUIRED_COLUMNS
from tapline.sources import sinks
from tapline.sources.logs import (
    LOG_NAMES,
    canonical,
    load_canonical,
    load_table,
    read_event_json,
    read_pays_csv,
    source_counts,
)

log = logging.getLogger(__name__)


def _logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: load_canonical(spark, data_dir, name) for name in LOG_NAMES}


def build_dataset(logs: dict[str, DataFrame], anchor=None) -> DataFrame:
    """Check required columns (schemas only, before any job), then build the
    eight-column feature table. A missing column raises and nothing runs."""
    quality.check_required_columns(logs)
    return build_feature_table(logs["prints"], logs["taps"], logs["pays"], anchor=anchor).select(*FEATURE_COLUMNS)


def feature_keys(logs: dict[str, DataFrame], anchor=None) -> DataFrame:
    """The feature table as keys with copies, after the required-column check."""
    quality.check_required_columns(logs)
    return build_keys(logs["prints"], logs["taps"], logs["pays"], anchor=anchor)


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min, max and exact median of each history feature of the feature table,
    weighted by impression: computed on its keys with their copies, without expanding rows."""
    return profile.feature_statistics(feature_keys(_logs(spark, data_dir)), weight="_copies")


FEATURE_STATISTICS_SQL = f"""WITH ft AS ({feature_sql()})
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({c}) AS mean, stddev_samp({c}) AS std, min({c}) AS min, max({c}) AS max, "
    f"quantile_cont({c}, 0.5) AS median FROM ft"
    for c in ("print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w"))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median with exact mean, min and max of each history feature."""
    return profile.approx_feature_medians(build_dataset(_logs(spark, data_dir)))


def build_from_files(spark: SparkSession, data_dir: str, anchor=None, out: str | None = None) -> DataFrame:
    """Load the three logs, check their columns, build the feature table.

    Side outputs under ``out``: rows per source and feature statistics (JSON).
    """
    out = out or sinks.output_path(spark, data_dir, "build_from_files")
    return _build_with_figures(_logs(spark, data_dir), {n: load_table(spark, data_dir, n) for n in LOG_NAMES}, out, anchor)


def _build_with_figures(logs: dict[str, DataFrame], sources: dict[str, DataFrame], out: str, anchor) -> DataFrame:
    """The feature table; rows per source and feature statistics are written under ``out``."""
    features = build_dataset(logs, anchor)
    sinks.write_json_record(source_counts(sources), f"{out}/source_counts")
    stats = profile.feature_statistics(feature_keys(logs, anchor), weight="_copies")
    sinks.write_json_record(stats, f"{out}/feature_statistics")
    return features


def build_from_raw_files(spark: SparkSession, root: str, out: str, anchor=None) -> DataFrame:
    """The feature table from raw files: JSON lines under ``root/prints`` and ``root/taps``, CSV files under ``root/pays``.

    A malformed line stops the job, and so does a log without a required column, before anything is built. The files
    are parsed once, into typed tables under ``out/logs``; rows per source and feature statistics go under ``out`` too.
    """
    logs = {name: canonical(read_event_json(spark, f"{root}/{name}", strict=True)) for name in ("prints", "taps")}
    logs["pays"] = canonical(read_pays_csv(spark, f"{root}/pays"))
    quality.check_required_columns(logs)
    for name, log in logs.items():
        log.select(*REQUIRED_COLUMNS[name]).write.mode("overwrite").parquet(f"{out}/logs/{name}")
        logs[name] = spark.read.parquet(f"{out}/logs/{name}")
    return _build_with_figures(logs, logs, out, anchor)


BUILD_FROM_FILES_SQL = feature_sql()


def build_and_save(spark: SparkSession, data_dir: str, out: str | None = None, single_file: str | None = None,
                   anchor=None) -> DataFrame:
    """Build the feature table and write it as a CSV folder with a header, replacing
    earlier output; optionally also as one CSV file. Returns the written rows read back."""
    out = out or sinks.output_path(spark, data_dir, "feature_table_csv")
    features = build_dataset(_logs(spark, data_dir), anchor)
    sinks.write_csv(features, out)
    written = sinks.read_csv(spark, out, FEATURE_SCHEMA)
    if single_file:
        sinks.export_csv_file(written, single_file)
    return written


BUILD_AND_SAVE_SQL = feature_sql()


def validated_build(spark: SparkSession, data_dir: str, anchor=None, out: str | None = None) -> DataFrame:
    """Build the feature table, then report null keys, labels outside {0, 1} and
    negative features as warnings. The rows are returned unchanged."""
    logs = _logs(spark, data_dir)
    features = build_dataset(logs, anchor)
    findings = quality.output_checks(feature_keys(logs, anchor), weight="_copies")
    out = out or sinks.output_path(spark, data_dir, "validated_build")
    sinks.write_json_record(findings, f"{out}/findings")
    for row in spark.read.json(f"{out}/findings").where(F.col("violations") > 0).collect():
        log.warning("feature check %s on %s: %d rows", row["check"], row["column_name"], row["violations"])
    return features


VALIDATED_BUILD_SQL = feature_sql()


def build_with_reports(spark: SparkSession, data_dir: str, out: str | None = None, anchor=None) -> DataFrame:
    """Build and write the feature table, then write a summary report, the run summary
    and a metadata record, all computed from the written table. Returns the run summary."""
    out = out or sinks.output_path(spark, data_dir, "build_with_reports")
    written = build_and_save(spark, data_dir, out=f"{out}/feature_table", anchor=anchor)
    summary = profile.run_summary(written, columns=len(written.columns), pipeline_type="spark")
    lines = report_lines(profile.summary_report(written), profile.click_statistics(written),
                         profile.audience_statistics(written), written.agg(F.count(F.lit(1)).alias("row_count")),
                         len(written.columns))
    sinks.write_text_lines(lines, f"{out}/summary_report")
    sinks.write_json_record(summary, f"{out}/run_summary")
    sinks.write_json_record(sinks.metadata_record(summary), f"{out}/metadata")
    return spark.read.schema("pipeline_type string, total_records bigint, total_columns int, click_rate double, "
                             "unique_users bigint, unique_value_props bigint").json(f"{out}/run_summary")


BUILD_WITH_REPORTS_SQL = f"""WITH ft AS ({feature_sql()})
SELECT 'spark' AS pipeline_type, count(*) AS total_records, 8 AS total_columns, avg(clicked) AS click_rate,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT value_prop_id) AS unique_value_props FROM ft"""


def daily_feature_backfill(spark: SparkSession, data_dir: str, out: str | None = None, first=None,
                           last=None) -> DataFrame:
    """Feature tables for every anchor day of the span, written one partition per day.

    Passing ``first``/``last`` rebuilds only those days' partitions.
    """
    logs = _logs(spark, data_dir)
    quality.check_required_columns(logs)
    out = out or sinks.output_path(spark, data_dir, "daily_feature_backfill")
    slices = backfill.daily_backfill(logs["prints"], logs["taps"], logs["pays"], first, last)
    backfill.write_daily_slices(slices, out, all_days=first is None and last is None)
    return spark.read.schema(slices.schema).parquet(out).select("anchor", *FEATURE_COLUMNS)


DAILY_FEATURE_BACKFILL_SQL = f"""WITH {CANONICAL},
span AS (SELECT min("timestamp") + INTERVAL 21 DAY AS f, max("timestamp") AS l FROM canonical_prints),
anchors AS (SELECT unnest(generate_series(f, l, INTERVAL 1 DAY)) AS d FROM span),
ev AS (SELECT 'prints' AS source, user_id, value_prop_id, "timestamp", NULL::DOUBLE AS amount FROM canonical_prints
       UNION ALL SELECT 'taps', user_id, value_prop_id, "timestamp", NULL FROM canonical_taps
       UNION ALL SELECT 'pays', user_id, value_prop_id, "timestamp", amount FROM canonical_pays),
hist AS (
  SELECT d, user_id, value_prop_id,
         count(*) FILTER (WHERE source = 'prints') AS n_print, count(*) FILTER (WHERE source = 'taps') AS n_tap,
         count(*) FILTER (WHERE source = 'pays') AS n_pay, sum(amount) FILTER (WHERE source = 'pays') AS paid
  FROM ev JOIN anchors ON ev."timestamp" >= d - INTERVAL 21 DAY AND ev."timestamp" < d - INTERVAL 7 DAY
  WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL
  GROUP BY d, user_id, value_prop_id)
SELECT a.d AS anchor, p.user_id, p.value_prop_id, p."timestamp",
       CAST(EXISTS (SELECT 1 FROM canonical_taps t WHERE t."timestamp" = p."timestamp"
                    AND t.user_id IS NOT DISTINCT FROM p.user_id
                    AND t.value_prop_id IS NOT DISTINCT FROM p.value_prop_id) AS INTEGER) AS clicked,
       coalesce(n_print, 0) AS print_count_3w, coalesce(n_tap, 0) AS tap_count_3w,
       coalesce(n_pay, 0) AS pay_count_3w, coalesce(paid, 0) AS total_amount_3w
FROM canonical_prints p JOIN anchors a ON p."timestamp" BETWEEN a.d - INTERVAL 7 DAY AND a.d
LEFT JOIN hist h ON h.d = a.d AND h.user_id = p.user_id AND h.value_prop_id = p.value_prop_id"""
