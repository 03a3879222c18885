import pytest

from tapline.operators import cleaning
from tapline.plans import logs as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("source_counts", jobs.source_counts, jobs.SOURCE_COUNTS_SQL),
    ("raw_null_report", jobs.raw_null_report, jobs.RAW_NULL_REPORT_SQL),
    ("date_range_check", jobs.date_range_check, jobs.DATE_RANGE_CHECK_SQL),
    ("amount_range_check", jobs.amount_range_check, jobs.AMOUNT_RANGE_CHECK_SQL),
    ("tap_without_print", jobs.tap_without_print, jobs.TAP_WITHOUT_PRINT_SQL),
    ("pay_without_tap", jobs.pay_without_tap, jobs.PAY_WITHOUT_TAP_SQL),
    ("daily_activity", jobs.daily_activity, jobs.DAILY_ACTIVITY_SQL),
    ("user_offer_funnel", jobs.user_offer_funnel, jobs.USER_OFFER_FUNNEL_SQL),
    ("top_users_by_prints", jobs.top_users_by_prints, jobs.TOP_USERS_BY_PRINTS_SQL),
    ("late_arrivals", jobs.late_arrivals, jobs.LATE_ARRIVALS_SQL),
    ("value_prop_weekly_reach", jobs.value_prop_weekly_reach, jobs.VALUE_PROP_WEEKLY_REACH_SQL),
    ("value_prop_click_rates", jobs.value_prop_click_rates, jobs.VALUE_PROP_CLICK_RATES_SQL),
    ("payload_shape_report", jobs.payload_shape_report, jobs.PAYLOAD_SHAPE_REPORT_SQL),
    ("duplicate_rows", jobs.duplicate_rows, jobs.DUPLICATE_ROWS_SQL),
    ("daily_click_rates", jobs.daily_click_rates, jobs.DAILY_CLICK_RATES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data = sf_dir(folder)
    assert_same_rows(job(spark, data), duck(data, sql))


def test_required_columns_all_present(spark):
    rows = jobs.required_columns(spark, sf_dir()).collect()
    assert len(rows) == 10 and all(r.present for r in rows)


def test_item_key_resolution(spark):
    got = {r.source: r.key_column for r in jobs.item_key_resolution(spark, sf_dir()).collect()}
    assert got == {"prints": "event_data", "taps": "event_data", "pays": "value_prop"}


def test_approx_reach_within_error(spark):
    data = sf_dir()
    table = duck(data, f"""WITH {jobs.CANONICAL}
        SELECT value_prop_id, count(*) AS n, count(DISTINCT user_id) AS u FROM canonical_prints
        WHERE user_id IS NOT NULL AND value_prop_id IS NOT NULL GROUP BY 1""").to_pylist()
    exact = {r["value_prop_id"]: (r["n"], r["u"]) for r in table}
    got = jobs.approx_value_prop_reach(spark, data).collect()
    assert len(got) == len(exact)
    for r in got:
        n, u = exact[r.value_prop_id]
        assert r.impressions == n
        assert abs(r.approx_users - u) <= 0.05 * u


def test_cleaning_parses_payloads_once(spark, new_folder, monkeypatch):
    plans = []
    for name in ("clean_events", "quarantined_events"):
        def noted(checked, own=getattr(cleaning, name)):
            out = own(checked)
            plans.append(out._jdf.queryExecution().optimizedPlan().toString())
            return out
        monkeypatch.setattr(cleaning, name, noted)
    jobs.clean_event_logs(spark, sf_dir("sf0.001"), out=new_folder)
    assert len(plans) == 2 and not any("variant_get" in plan for plan in plans)
    quarantined = spark.read.parquet(f"{new_folder}/quarantine")
    assert quarantined.where("payload IS NOT NULL AND value_prop_id IS NULL").count() > 0
