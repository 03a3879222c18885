"""Operators on small hand-built rows, including the edge cases the stored tables may not reach."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tapline.operators import compare, profile
from tapline.operators.features import build_features, expand_copies, feature_table
from tapline.operators.history import HistoryFeature
from tapline.operators.ranking import competition_rank, exact_quantiles, running_counts
from tapline.operators.windows import window_bounds
from tapline.schemas import FEATURE_COLUMNS
from tests.conftest import spark_rows

D = dt.datetime
EV = "user_id string, value_prop_id string, timestamp timestamp_ntz"
PAY = "user_id string, value_prop_id string, timestamp timestamp_ntz, amount double"


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def sorted_rows(df):
    return sorted(spark_rows(df), key=lambda r: tuple("" if x is None else str(x) for x in r))


def test_labels_and_history_of_two_users(spark):
    prints = frame(spark, [("ana", "loan", D(2023, 5, 20)), ("ana", "loan", D(2023, 5, 14)), ("ana", "loan", D(2023, 5, 2)),
                           ("bo", "card", D(2023, 5, 18))], EV)
    taps = frame(spark, [("ana", "loan", D(2023, 5, 14)), ("ana", "loan", D(2023, 5, 3)), ("bo", "loan", D(2023, 5, 18))], EV)
    pays = frame(spark, [("ana", "loan", D(2023, 5, 4), 12.5), ("bo", "card", D(2023, 5, 19), 7.0)], PAY)
    assert sorted_rows(feature_table(prints, taps, pays)) == [
        ("ana", "loan", D(2023, 5, 14), 1, 1, 1, 1, 12.5),
        ("ana", "loan", D(2023, 5, 20), 0, 1, 1, 1, 12.5),
        ("bo", "card", D(2023, 5, 18), 0, 0, 0, 0, 0.0)]


@pytest.fixture
def boundary(spark):
    prints = frame(spark, [
        ("u1", "a", D(2024, 1, 30)), ("u1", "a", D(2024, 1, 30)), ("u1", "a", D(2024, 1, 23)),
        ("u1", "a", D(2024, 1, 22)), ("u1", "a", D(2024, 1, 9)), ("u1", "a", D(2024, 1, 8)),
        ("u1", "b", D(2024, 1, 25)), ("u2", None, D(2024, 1, 26)), ("u2", None, D(2024, 1, 15)),
        ("u3", "a", D(2024, 1, 27)), ("u4", "a", D(2024, 1, 15))], EV)
    taps = frame(spark, [
        ("u1", "a", D(2024, 1, 30)), ("u1", "a", D(2024, 1, 30)), ("u1", "a", D(2024, 1, 22)),
        ("u1", "a", D(2024, 1, 22)), ("u1", "b", D(2024, 1, 26)), ("u2", None, D(2024, 1, 26)),
        ("u3", "a", D(2024, 1, 10))], EV)
    pays = frame(spark, [
        ("u1", "a", D(2024, 1, 8), 100.0), ("u1", "a", D(2024, 1, 9), 10.5), ("u1", "a", D(2024, 1, 15), None),
        ("u1", "a", D(2024, 1, 22), 4.5), ("u1", "a", D(2024, 1, 23), 100.0), ("u1", "a", D(2024, 2, 5), 100.0),
        ("u3", "a", D(2024, 1, 12), None)], PAY)
    return prints, taps, pays


BOUNDARY_EXPECTED = sorted([
    ("u1", "a", D(2024, 1, 30), 1, 2, 2, 3, 15.0),
    ("u1", "a", D(2024, 1, 30), 1, 2, 2, 3, 15.0),
    ("u1", "a", D(2024, 1, 23), 0, 2, 2, 3, 15.0),
    ("u1", "b", D(2024, 1, 25), 0, 0, 0, 0, 0.0),
    ("u2", None, D(2024, 1, 26), 1, 0, 0, 0, 0.0),
    ("u3", "a", D(2024, 1, 27), 0, 0, 1, 1, 0.0),
], key=lambda r: tuple("" if x is None else str(x) for x in r))


@pytest.mark.parametrize("chunk", [4096, 1])
def test_boundary_fixture(spark, boundary, chunk):
    prints, taps, pays = boundary
    assert sorted_rows(feature_table(prints, taps, pays, anchor="2024-01-30", chunk=chunk)) == BOUNDARY_EXPECTED
    # the anchor defaults to the latest print, which payments after it never move
    assert sorted_rows(feature_table(prints, taps, pays, chunk=chunk)) == BOUNDARY_EXPECTED


def test_boundary_mean_amount(spark, boundary):
    prints, taps, pays = boundary
    feats = [HistoryFeature("mean_amount", "mean", "pays", "amount")]
    got = {(r.user_id, r.value_prop_id): r.mean_amount
           for r in build_features(prints, taps, pays, features=feats, label=False).collect()}
    assert got[("u1", "a")] == 7.5 and got[("u1", "b")] == 0.0 and got[("u3", "a")] == 0.0


def test_repeated_taps_do_not_change_labels(spark, boundary):
    prints, taps, pays = boundary
    once = sorted_rows(feature_table(prints, taps.dropDuplicates(), pays).select(*FEATURE_COLUMNS[:4]))
    twice = sorted_rows(feature_table(prints, taps.unionAll(taps), pays).select(*FEATURE_COLUMNS[:4]))
    assert once == twice


def test_rows_after_anchor_change_nothing(spark, boundary):
    prints, taps, pays = boundary
    late = frame(spark, [("u1", "a", D(2024, 2, 1)), ("u9", "z", D(2024, 3, 1))], EV)
    base = sorted_rows(feature_table(prints, taps, pays, anchor="2024-01-30"))
    more = sorted_rows(feature_table(prints.unionAll(late), taps.unionAll(late), pays, anchor="2024-01-30"))
    assert base == more


def test_no_prints_gives_empty_table_with_schema(spark, boundary):
    _, taps, pays = boundary
    empty = frame(spark, [], EV)
    out = feature_table(empty, taps, pays)
    assert out.columns == list(FEATURE_COLUMNS) and out.count() == 0
    assert spark_rows(window_bounds(empty)) == [(None, None, None)]


def test_unknown_aggregate_rejected_before_work(spark, boundary):
    prints, taps, pays = boundary
    with pytest.raises(ValueError):
        build_features(prints, taps, pays, features=[HistoryFeature("x", "median", "pays", "amount")])


def test_expand_copies_splits_hot_keys(spark):
    keyed = frame(spark, [("hot", 10), ("cold", 1), ("warm", 3)], "k string, _copies long")
    rows = expand_copies(keyed, chunk=3, spread=4).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in rows} == {"hot": 10, "cold": 1, "warm": 3}


def test_competition_rank_matches_brute_force(spark):
    rnd = random.Random(7)
    values = [rnd.choice([None, 0.0, 0.5, 1.0, rnd.random()]) for _ in range(300)]
    df = frame(spark, [(i, v) for i, v in enumerate(values)], "id long, v double")
    got = {r.id: r["rank"] for r in competition_rank(df, "v", partitions=5).collect()}
    for i, v in enumerate(values):
        want = None if v is None else 1 + sum(1 for w in values if w is not None and w > v)
        assert got[i] == want


def test_exact_quantiles_match_interpolation(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.choice([1, 2, 2, 3, 10, rnd.randint(0, 50)]))) for g in ("a", "b") for _ in range(101)]
    rows += [("c", 5.0)]
    df = frame(spark, rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", (0.25, 0.5, 0.75)).collect()}
    for g in ("a", "b", "c"):
        xs = sorted(v for k, v in rows if k == g)
        for p, q in zip((0.25, 0.5, 0.75), got[g]):
            pos = (len(xs) - 1) * p
            lo, hi = xs[math.floor(pos)], xs[math.ceil(pos)]
            assert math.isclose(q, lo + (hi - lo) * (pos - math.floor(pos)))


def test_quality_profile_counts_nan_and_duplicates(spark):
    df = frame(spark, [("a", 1.0), ("a", 1.0), ("a", 1.0), (None, float("nan")), (None, float("nan"))],
               "k string, x double")
    row = profile.quality_profile(df).collect()[0]
    assert (row.row_count, row.column_count, row.missing_cells, row.duplicate_rows) == (5, 2, 4, 3)


def test_row_diff_multiset(spark):
    left = frame(spark, [("a", 1.0), ("a", 1.0), ("b", float("nan")), (None, None)], "k string, x double")
    right = frame(spark, [("a", 1.0), ("b", float("nan")), ("c", 2.0)], "k string, x double")
    got = sorted((r.side, r.k or "", r.copies) for r in compare.row_diff(left, right).collect())
    assert got == [("left_only", "", 1), ("left_only", "a", 1), ("right_only", "c", 1)]
    assert compare.row_diff(left, left).count() == 0


def test_time_zone_and_partitioning_change_nothing(spark, boundary):
    prints, taps, pays = boundary
    base = sorted_rows(feature_table(prints, taps, pays))
    tz, parts = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert sorted_rows(feature_table(prints.repartition(5), taps.repartition(2), pays, chunk=1)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_tuning_scales_partitions():
    from tapline.session import tuning

    small = tuning(10 << 20, 8)
    big = tuning(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_weighted_feature_statistics_equal_expanded(spark, boundary):
    from tapline.operators.features import feature_keys

    prints, taps, pays = boundary
    keys = feature_keys(prints, taps, pays)
    rows = feature_table(prints, taps, pays)
    weighted = {r.feature: r for r in profile.feature_statistics(keys, weight="_copies").collect()}
    plain = {r.feature: r for r in profile.feature_statistics(rows).collect()}
    assert set(weighted) == set(plain)
    for name, r in plain.items():
        w = weighted[name]
        for field in ("mean", "std", "min", "max", "median"):
            a, b = r[field], w[field]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12), (name, field, a, b)


def test_reports_keep_rows_for_empty_inputs(spark):
    schema = "run_id string, clicked int, total_amount_3w double, user_id string"
    df = spark.createDataFrame([("r1", None, float("nan"), "u"), ("r1", 1, None, None), ("r2", None, None, "v")], schema)
    rows = {(r.run_id, r.column_name): r for r in profile.approx_numeric_description(df, "run_id").collect()}
    assert set(rows) == {("r1", "clicked"), ("r1", "total_amount_3w"), ("r2", "clicked"), ("r2", "total_amount_3w")}
    assert rows[("r1", "total_amount_3w")]["count"] == 0 and rows[("r1", "total_amount_3w")].q50 is None
    assert rows[("r1", "clicked")]["count"] == 1 and rows[("r1", "clicked")].q50 == 1.0
    empty = df.limit(0).drop("run_id")
    dist = {r.column_name: r for r in compare.compare_distributions(empty, df.drop("run_id")).collect()}
    assert set(dist) == {"clicked", "total_amount_3w", "user_id"}
    assert dist["clicked"].left_mean is None and dist["clicked"].right_mean == 1.0
    assert dist["user_id"].left_distinct is None or dist["user_id"].left_distinct == 0


def test_hot_key_expands_whole_and_spread(spark):
    # one made-up (user, item, day) holds a third of all impressions
    hot = spark.range(30_000).select(F.lit("hot").alias("user_id"), F.lit("a").alias("value_prop_id"),
                                     F.lit(D(2024, 1, 30)).cast("timestamp_ntz").alias("timestamp"))
    rest = spark.range(60_000).select((F.col("id") % 997).cast("string").alias("user_id"),
                                      F.lit("b").alias("value_prop_id"),
                                      F.lit(D(2024, 1, 29)).cast("timestamp_ntz").alias("timestamp"))
    prints = hot.unionByName(rest)
    taps = frame(spark, [("hot", "a", D(2024, 1, 30))], EV)
    pays = frame(spark, [("hot", "a", D(2024, 1, 15), 5.0)], PAY)
    out = feature_table(prints, taps, pays, chunk=1000)
    per_part = (out.where(F.col("user_id") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect())
    assert sum(r["count"] for r in per_part) == 30_000
    assert len(per_part) > 1 and max(r["count"] for r in per_part) < 30_000
    row = out.where(F.col("user_id") == "hot").limit(1).collect()[0]
    assert (row.clicked, row.pay_count_3w, row.total_amount_3w) == (1, 1, 5.0)
    assert out.count() == 90_000


def test_ranks_hold_without_shuffle_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        counts = spark.range(300_000).select((F.hash("id") % 200_000).alias("v")).groupBy("v").agg(F.count("*").alias("_n"))
        rows = sorted(running_counts(counts, "v", partitions=7).collect())
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    seen = 0
    for row in rows:
        assert row._before == seen
        seen += row._n


def test_an_empty_side_has_no_distinct_texts(spark):
    left = spark.createDataFrame([("a", 1)], "name string, n int")
    rows = {r.column_name: r for r in compare.compare_distributions(left, left.limit(0)).collect()}
    assert (rows["name"].left_distinct, rows["name"].right_distinct, rows["n"].right_distinct) == (1, 0, None)


def test_drift_of_equal_shifted_and_empty_runs(spark):
    rows = [(run, float(v + (50 if run == "c" else 0))) for run in "abc" for v in range(200)] + [("d", None), (None, 1.0)]
    runs = spark.createDataFrame(rows, "run_id string, x double")
    found = {(r.left_run, r.right_run): (r.statistic, r.drifted, r.right_values) for r in compare.drift_verdicts(runs, ("x",)).collect()}
    assert found[("a", "b")] == (0.0, False, 200) and found[("a", "c")] == (pytest.approx(0.25), True, 200)
    assert len(found) == 6 and found[("a", "d")] == (None, None, 0)
