from pyspark.sql import functions as F

from tapline.operators.compare import changed_rows, row_diff

SCHEMA = "user string, offer string, amount double"


def _sorted(df):
    return sorted(map(str, df.collect()))


def _table(spark, n):
    return spark.range(n).select(F.col("id").cast("string").alias("user"), (F.col("id") % 7).cast("string").alias("offer"),
                                 (F.col("id") % 5).cast("double").alias("amount"))


def test_few_changes_among_many_rows(spark):
    left = _table(spark, 20_000)
    right = (left.where("user <> '77'").withColumn("amount", F.when(F.col("user") == "9000", -1.0).otherwise(F.col("amount")))
             .unionByName(left.where("user = '5'")))
    found = changed_rows(left, right, nodes=64, few_rows=10)
    assert _sorted(found) == _sorted(row_diff(left, right))
    assert found.count() == 4


def test_equal_tables_have_no_rows_to_shuffle(spark):
    left = _table(spark, 5_000)
    found = changed_rows(left, left.orderBy(F.desc("user")))
    assert found.count() == 0
    assert "Exchange" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation")


def test_nulls_nan_and_copies(spark):
    nan = float("nan")
    left = spark.createDataFrame([("a", None, 1.0), (None, None, nan), ("b", "x", 0.0), ("b", "x", 0.0)], SCHEMA)
    right = spark.createDataFrame([(None, "a", 1.0), (None, None, nan), ("b", "x", -0.0)], SCHEMA)
    for one, other in ((left, right), (right, left), (left, left.limit(0)), (left.limit(0), left.limit(0))):
        assert _sorted(changed_rows(one, other, nodes=8, few_rows=0)) == _sorted(row_diff(one, other))
