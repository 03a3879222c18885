import pytest

from tapline.plans import features as jobs
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("canonical_prints", jobs.canonical_prints, jobs.CANONICAL_PRINTS_SQL),
    ("canonical_taps", jobs.canonical_taps, jobs.CANONICAL_TAPS_SQL),
    ("canonical_pays", jobs.canonical_pays, jobs.CANONICAL_PAYS_SQL),
    ("window_bounds", jobs.window_bounds, jobs.WINDOW_BOUNDS_SQL),
    ("recent_prints", jobs.recent_prints, jobs.RECENT_PRINTS_SQL),
    ("history_events", jobs.history_events, jobs.HISTORY_EVENTS_SQL),
    ("distinct_tap_keys", jobs.distinct_tap_keys, jobs.DISTINCT_TAP_KEYS_SQL),
    ("click_label", jobs.click_label, jobs.CLICK_LABEL_SQL),
    ("history_counts", jobs.history_counts, jobs.HISTORY_COUNTS_SQL),
    ("history_amount_sum", jobs.history_amount_sum, jobs.HISTORY_AMOUNT_SUM_SQL),
    ("history_amount_mean", jobs.history_amount_mean, jobs.HISTORY_AMOUNT_MEAN_SQL),
    ("history_features_custom", jobs.history_features_custom, jobs.HISTORY_FEATURES_CUSTOM_SQL),
    ("feature_table", jobs.feature_table, jobs.FEATURE_TABLE_SQL),
    ("feature_table_backfill", jobs.feature_table_backfill, jobs.FEATURE_TABLE_BACKFILL_SQL),
    ("empty_window_features", jobs.empty_window_features, jobs.EMPTY_WINDOW_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data = sf_dir(folder)
    assert_same_rows(job(spark, data), duck(data, sql))
