"""Joins with a key that holds a third of all rows."""

import pytest
from pyspark.sql import functions as F

from tapline.operators.skew import frequent_keys, spread_join


def tables(spark):
    left = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 50 == 1, None)
        .otherwise(F.concat(F.lit("k"), F.col("id") % 700)).alias("key"), (F.col("id") % 11).alias("value"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("k4", 3), ("k5", 4), (None, 5), ("other", 6)], "key string, w int")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_equals_the_plain_join(spark, how):
    left, right = tables(spark)
    got = spread_join(left, right, "key", how, pieces=20, min_rows=100)
    want = left.join(right, "key", how)
    assert got.columns == want.columns
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_frequent_key_is_spread_over_many_pieces(spark):
    left, _ = tables(spark)
    assert [tuple(r) for r in frequent_keys(left, ["key"], pieces=20, min_rows=100).collect()] == [("hot", 7)]


def test_other_joins_are_refused(spark):
    left, right = tables(spark)
    with pytest.raises(ValueError):
        spread_join(left, right, "key", "right")
