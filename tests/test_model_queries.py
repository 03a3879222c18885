import math
import random

import pytest
from pyspark.sql import functions as F

from tapline.operators import model
from tapline.plans import models as jobs
from tapline.plans.features import FEATURE_TABLE_SQL
from tapline.schemas import FEATURE_NAMES
from tests.conftest import duck, sf_dir


def _auc(pairs):
    """Area under the ROC curve by ranks, ties counted half."""
    pairs = sorted(pairs)
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum, i = 0.0, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        avg_rank = (i + 1 + j) / 2
        rank_sum += avg_rank * sum(1 for k in range(i, j) if pairs[k][1] == 1)
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_click_model_scores_quality(spark):
    data = sf_dir()
    scored = jobs.click_model_scores(spark, data)
    rows = scored.collect()
    assert len(rows) == len(duck(data, FEATURE_TABLE_SQL))
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    assert _auc([(r.score, r.clicked) for r in rows]) >= 0.5
    train = duck(data, FEATURE_TABLE_SQL.replace(
        '(SELECT max("timestamp") FROM canonical_prints)', "TIMESTAMP '2025-03-22 00:00:00'")).to_pylist()
    rate = sum(r["clicked"] for r in train) / len(train)
    mean_score = sum(r.score for r in rows) / len(rows)
    assert abs(mean_score - rate) <= 0.3 * rate


def test_equal_inputs_equal_scores(spark):
    scored = jobs.click_model_scores(spark, sf_dir())
    features = jobs.feature_table(*jobs.load_logs(spark, sf_dir())).dropDuplicates(
        ["user_id", "value_prop_id", "timestamp"])
    rows = scored.dropDuplicates().join(features, ["user_id", "value_prop_id", "timestamp", "clicked"], "inner")
    by_inputs = rows.groupBy("print_count_3w", "tap_count_3w", "pay_count_3w", "total_amount_3w").agg(
        F.countDistinct("score").alias("n"))
    assert by_inputs.where("n > 1").count() == 0


def test_offer_ranking_per_user(spark):
    ranked = jobs.offer_ranking_per_user(spark, sf_dir())
    rows = ranked.collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for items in by_user.values():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(1, len(items) + 1))
        assert all(a.score >= b.score for a, b in zip(items, items[1:]))
    assert ranked.select("user_id", "value_prop_id").distinct().count() == len(rows)


def test_ranking_accuracy_equals_all_pairs(spark):
    dice = random.Random(3)
    offers = [(f"u{u}", f"o{o}", dice.randint(0, 1), dice.randint(0, 4) / 4, dice.random()) for u in range(40) for o in range(u % 9)]
    found = model._pair_accuracy(spark.createDataFrame(
        offers, "user_id string, value_prop_id string, clicked int, popularity double, score double"), ["popularity", "score"])
    for at, name in ((3, "popularity"), (4, "score")):
        shares = []
        for user in {o[0] for o in offers}:
            own = [o for o in offers if o[0] == user]
            pairs = [(a[at] > b[at]) + (a[at] == b[at]) / 2 for a in own if a[2] for b in own if not b[2]]
            shares += [sum(pairs) / len(pairs)] if pairs else []
        assert found["users"] == len(shares)
        assert math.isclose(found[name], sum(shares) / len(shares))


def test_ranking_of_weeks_without_labels_or_keys(spark):
    schema = ("user_id string, value_prop_id string, clicked int, print_count_3w long, tap_count_3w long, "
              "pay_count_3w long, total_amount_3w double, _copies long")
    week = spark.createDataFrame([("a", "x", 1, 1, 1, 0, 0.0, 3), ("a", "y", 0, 1, 0, 0, 0.0, 1), (None, "y", 1, 0, 0, 0, 0.0, 9)], schema)
    only_clicks = week.where("clicked = 1")
    assert model.evaluate_ranking(only_clicks, week) == {"users": 1, "model_accuracy": None, "popularity_accuracy": 1.0}
    assert model.evaluate_ranking(week, week) == {"users": 1, "model_accuracy": 1.0, "popularity_accuracy": 1.0}
    assert model.evaluate_ranking(week, week.limit(0)) == {"users": 0, "model_accuracy": None, "popularity_accuracy": None}


def test_ranking_backtest(spark):
    rows = jobs.ranking_backtest(spark, sf_dir()).collect()
    tested = jobs.click_model_backtest(spark, sf_dir()).collect()
    assert [r.anchor for r in rows] == [r.anchor for r in tested]
    users = sum(r.users for r in rows)
    assert users > 0 and sum(r.users * r.model_accuracy for r in rows if r.users) / users >= 0.45


def test_training_rows_are_built_once(spark, monkeypatch):
    plans, train = [], model.train_click_model

    def watched(rows, **options):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return train(rows, **options)

    monkeypatch.setattr(model, "train_click_model", watched)
    jobs.offer_ranking_per_user(spark, sf_dir("sf0.001"))
    assert len(plans) == 1 and "parseJson" not in plans[0] and "Aggregate" not in plans[0]


def test_a_weight_counts_rows(spark):
    schema = "clicked int, print_count_3w long, tap_count_3w long, pay_count_3w long, total_amount_3w double, _copies long"
    merged = spark.createDataFrame([(0, 0, 0, 0, 0.0, 900), (1, 0, 0, 0, 0.0, 50), (0, 3, 1, 0, 0.0, 30), (1, 3, 1, 0, 0.0, 60)], schema)
    single = merged.withColumn("_", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_")
    by_weight, by_rows = ([r.score for r in model.score_rows(m, merged).orderBy("_copies").collect()] for m in (
        model.train_click_model(merged, reg=0.1, weight="_copies"), model.train_click_model(single, reg=0.1)))
    assert all(math.isclose(a, b, rel_tol=1e-3) for a, b in zip(by_weight, by_rows))


@pytest.mark.parametrize("query", [jobs.ranking_backtest, jobs.click_model_backtest])
def test_backtests_read_each_log_once(spark, monkeypatch, query):
    plans, keep = [], jobs.kept_table

    def watched(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return keep(df, *args, **options)

    monkeypatch.setattr(jobs, "kept_table", watched)
    assert query(spark, sf_dir()).count() > 1
    assert sum(p.count("Relation [") for p in plans) == 3


def test_click_backtest_trains_on_distinct_inputs(spark, monkeypatch):
    sizes, train = [], model.train_click_model

    def watched(rows, **options):
        sizes.append((rows.count(), rows.select("clicked", *FEATURE_NAMES).distinct().count()))
        return train(rows, **options)

    monkeypatch.setattr(model, "train_click_model", watched)
    jobs.click_model_backtest(spark, sf_dir())
    assert sizes and all(rows == distinct for rows, distinct in sizes)
