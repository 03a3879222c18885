import math
import os

import pytest

from tapline.plans import builds as jobs
from tapline.plans.features import FEATURE_TABLE_SQL
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    ("feature_statistics", jobs.feature_statistics, jobs.FEATURE_STATISTICS_SQL),
    ("build_from_files", jobs.build_from_files, jobs.BUILD_FROM_FILES_SQL),
    ("build_and_save", jobs.build_and_save, jobs.BUILD_AND_SAVE_SQL),
    ("validated_build", jobs.validated_build, jobs.VALIDATED_BUILD_SQL),
    ("build_with_reports", jobs.build_with_reports, jobs.BUILD_WITH_REPORTS_SQL),
    ("daily_feature_backfill", jobs.daily_feature_backfill, jobs.DAILY_FEATURE_BACKFILL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data = sf_dir(folder)
    assert_same_rows(job(spark, data), duck(data, sql))


def test_approx_feature_medians_rank_error(spark):
    data = sf_dir()
    rows = duck(data, FEATURE_TABLE_SQL).to_pylist()
    n = len(rows)
    for r in jobs.approx_feature_medians(spark, data).collect():
        col = sorted(x[r.feature] for x in rows)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(col) if v == r.approx_median]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
        assert r.min == col[0] and r.max == col[-1]
        assert math.isclose(r.mean, sum(col) / n, rel_tol=1e-9)


def test_daily_backfill_rerun_replaces_one_day(spark, tmp_path):
    import datetime as dt
    from pyspark.sql import functions as F

    data = sf_dir("sf0.001")
    out = str(tmp_path / "daily")
    full = sorted(map(str, jobs.daily_feature_backfill(spark, data, out=out).collect()))
    days = sorted(r[0] for r in spark.read.parquet(out).select("anchor_day").distinct().collect())
    assert len(days) >= 2
    stamp_before = {d: os.path.getmtime(os.path.join(out, f"anchor_day={d}")) for d in map(str, days)}
    day = dt.datetime.combine(days[1], dt.time())
    again = jobs.daily_feature_backfill(spark, data, out=out, first=day, last=day)
    assert sorted(map(str, again.collect())) == full
    stamp_after = {d: os.path.getmtime(os.path.join(out, f"anchor_day={d}")) for d in map(str, days)}
    changed = [d for d in stamp_before if stamp_after[d] != stamp_before[d]]
    assert changed == [str(days[1])]
    assert again.where(F.col("anchor") == F.lit(day)).count() > 0
