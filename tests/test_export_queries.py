import math

import pytest

from tapline.plans import exports as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("click_statistics", jobs.click_statistics, jobs.CLICK_STATISTICS_SQL),
    ("audience_statistics", jobs.audience_statistics, jobs.AUDIENCE_STATISTICS_SQL),
    ("time_coverage", jobs.time_coverage, jobs.TIME_COVERAGE_SQL),
    ("run_summary", jobs.run_summary, jobs.RUN_SUMMARY_SQL),
    ("quality_profile", jobs.quality_profile, jobs.QUALITY_PROFILE_SQL),
    ("missing_values", jobs.missing_values, jobs.MISSING_VALUES_SQL),
    ("numeric_description", jobs.numeric_description, jobs.NUMERIC_DESCRIPTION_SQL),
    ("size_profile", jobs.size_profile, jobs.SIZE_PROFILE_SQL),
    ("output_checks", jobs.output_checks, jobs.OUTPUT_CHECKS_SQL),
    ("summary_report", jobs.summary_report, jobs.SUMMARY_REPORT_SQL),
    ("compare_shape", jobs.compare_shape, jobs.COMPARE_SHAPE_SQL),
    ("compare_distributions", jobs.compare_distributions, jobs.COMPARE_DISTRIBUTIONS_SQL),
    ("run_row_diff", jobs.run_row_diff, jobs.RUN_ROW_DIFF_SQL),
    ("compare_outputs", jobs.compare_outputs, jobs.COMPARE_OUTPUTS_SQL),
    ("result_read_back", jobs.result_read_back, jobs.RESULT_READ_BACK_SQL),
    ("csv_export_single_file", jobs.csv_export_single_file, jobs.CSV_EXPORT_SINGLE_FILE_SQL),
    ("feature_drift_verdicts", jobs.feature_drift_verdicts, jobs.FEATURE_DRIFT_VERDICTS_SQL),
    ("export_drift_by_offer", jobs.export_drift_by_offer, jobs.EXPORT_DRIFT_BY_OFFER_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data = sf_dir(folder)
    assert_same_rows(job(spark, data), duck(data, sql))


def test_schema_contract(spark):
    rows = {r.column_name: r for r in jobs.schema_contract(spark, sf_dir()).collect()}
    assert rows["run_id"].severity == "ok" and rows["run_id"].expected_type is None
    assert rows["print_count_3w"].actual_type == "bigint" and rows["print_count_3w"].severity == "ok"
    assert rows["timestamp"].actual_type == "timestamp_ntz" and rows["timestamp"].severity == "ok"
    assert all(r.severity == "ok" for r in rows.values())


def test_compare_columns_equal_sets(spark):
    rows = jobs.compare_columns(spark, sf_dir()).collect()
    assert len(rows) == 8 and all(r.in_left and r.in_right for r in rows)


def test_approx_audience_within_error(spark):
    data = sf_dir()
    exact = {r["run_id"]: r for r in duck(data, jobs.RUN_SUMMARY_SQL).to_pylist()}
    for r in jobs.approx_audience_statistics(spark, data).collect():
        e = exact[r.run_id]
        assert r.rows == e["total_records"]
        assert abs(r.approx_users - e["unique_users"]) <= 0.05 * e["unique_users"]
        assert abs(r.approx_value_props - e["unique_value_props"]) <= 0.05 * e["unique_value_props"]


def test_approx_quartiles_within_rank_error(spark):
    data = sf_dir()
    got = jobs.approx_numeric_description(spark, data).collect()
    values = duck(data, "SELECT * FROM feature_exports").to_pylist()
    assert len(got) == 4 * 5
    for r in got:
        col = sorted(v[r.column_name] for v in values if v["run_id"] == r.run_id and v[r.column_name] is not None
                     and not (isinstance(v[r.column_name], float) and math.isnan(v[r.column_name])))
        n = len(col)
        assert r["count"] == n and r.min == col[0] and r.max == col[-1]
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(col) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_metadata_export_matches_summary(spark):
    import datetime as dt

    data = sf_dir()
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = jobs.metadata_export(spark, data).collect()
    end = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert len(row) == 1
    want = [r for r in duck(data, jobs.RUN_SUMMARY_SQL).to_pylist() if r["run_id"] == jobs.LATEST_RUN][0]
    got = row[0]
    assert start - dt.timedelta(seconds=1) <= got.created_at <= end + dt.timedelta(seconds=1)
    assert got.total_records == want["total_records"] and got.unique_users == want["unique_users"]
    assert math.isclose(got.click_rate, want["click_rate"])
