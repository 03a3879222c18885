import datetime as dt
import random

from pyspark.sql import functions as F

from tapline.operators.backfill import daily_backfill, keys_by_anchor
from tapline.operators.features import feature_keys
from tapline.schemas import FEATURE_NAMES, ITEM, USER


def test_impressions_are_dealt_to_anchors_after_the_shuffle(spark):
    day = dt.datetime(2025, 1, 1)
    rows = [("u", "a", day + dt.timedelta(days=d)) for d in (0, 5, 22, 22, 22, 24)]
    prints = spark.createDataFrame(rows, "user_id string, value_prop_id string, timestamp timestamp_ntz")
    pays = prints.selectExpr("*", "1D AS amount").limit(0)
    for chunk in (1, 2, 4096):
        found = daily_backfill(prints, prints.limit(0), pays, chunk=chunk)
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert plan.rindex("RepartitionByExpression") > plan.rindex("Generate explode(")
        assert sorted((r["anchor"].day, r["timestamp"].day, r["print_count_3w"]) for r in found.collect()) == [
            (23, 23, 1), (23, 23, 1), (23, 23, 1), (24, 23, 1), (24, 23, 1), (24, 23, 1),
            (25, 23, 1), (25, 23, 1), (25, 23, 1), (25, 25, 1)]


def test_keys_by_anchor_equal_single_anchors(spark):
    dice, start = random.Random(5), dt.datetime(2025, 1, 1)
    rows = [[(dice.choice(["a", "b", None]), dice.choice(["x", "y", None]), dice.choice([None, *[start + dt.timedelta(days=d) for d in range(45)]]),
              dice.choice([None, 1.5, 2.0])) for _ in range(n)] for n in (600, 150, 100)]
    prints, taps, pays = (spark.createDataFrame(r, "user_id string, value_prop_id string, timestamp timestamp_ntz, amount double") for r in rows)
    logs, anchors = (prints.drop("amount"), taps.drop("amount"), pays), [start + dt.timedelta(days=d) for d in (44, 36, 28, 5)]
    found = keys_by_anchor(*logs, anchors)
    columns = [USER, ITEM, "clicked", *FEATURE_NAMES]
    for anchor in anchors:
        want = feature_keys(*logs, anchor=anchor).groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
        got = found.where(F.col("anchor") == F.lit(anchor).cast("timestamp_ntz")).select(*want.columns)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
