"""Click model: logistic regression on the history features, trained and scored on Spark.

Inputs are only the four history features, log-scaled so that the heavy
tails of counts and amounts do not dominate. The label is used for training
only; scoring reads the features alone, so equal inputs get equal scores.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapline.schemas import FEATURE_NAMES, ITEM, USER
from tapline.sources.sinks import kept_table

INPUT_COLUMNS = tuple(f"_x_{n}" for n in FEATURE_NAMES)


def _signed_log(c):
    return F.signum(c) * F.log1p(F.abs(c))


def model_inputs(df: DataFrame) -> DataFrame:
    """Log-scaled copies of the history features (nulls and NaN as 0)."""
    cols = {}
    for name, out in zip(FEATURE_NAMES, INPUT_COLUMNS):
        v = F.col(name).cast("double")
        v = F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
        cols[out] = _signed_log(v)
    return df.withColumns(cols)


def merged_inputs(rows: DataFrame, *groups: str, copies: str = "_copies") -> DataFrame:
    """Rows with equal history features and label as one, with the sum of their ``copies``.

    A model is trained and tested on these alike, and they are far fewer than the users and offers behind them.
    """
    return rows.groupBy(*groups, "clicked", *FEATURE_NAMES).agg(F.sum(copies).alias(copies))


def _weighted_parts(data: DataFrame, weight: str, parts: int = 100_000) -> DataFrame:
    """``data`` with heavy rows cut into equal rows of at most the ``parts``-th part of all weight, but not below 1.

    Spark scales inputs as if weights were reliabilities, so a single heavy row would not equal the rows it stands for.
    """
    most = max(1.0, data.agg(F.sum(weight)).first()[0] / parts)
    n = F.ceil(F.col(weight) / most)
    return (data.withColumn("_part", F.explode(F.sequence(F.lit(1).cast("long"), n)))
            .withColumn(weight, F.col(weight) / n).drop("_part"))


def train_click_model(rows: DataFrame, reg: float = 1e-4, max_iter: int = 100,
                      weight: str | None = None) -> PipelineModel:
    """Fit logistic regression of ``clicked`` on the history features; a row counts ``weight`` times."""
    data = model_inputs(rows).where(F.col("clicked").isin(0, 1)).withColumn("_label", F.col("clicked").cast("double"))
    data, weighted = (_weighted_parts(data, weight), {"weightCol": weight}) if weight else (data, {})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(INPUT_COLUMNS), outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="_label", regParam=reg, maxIter=max_iter,
                           probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction", **weighted),
    ])
    return pipeline.fit(data)


def score_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``score``: the predicted click probability in [0, 1]."""
    scored = model.transform(model_inputs(rows))
    return scored.withColumn("score", vector_to_array("_probability")[1]).drop(
        "_features", "_probability", "_raw", "_prediction", *INPUT_COLUMNS)


def rank_offers(scored_keys: DataFrame) -> DataFrame:
    """Rank each user's offers by score (1 = most likely to be clicked).

    Input rows are distinct (user, item) pairs, so a user's window holds at
    most the offers that user was shown, however many impressions they had.
    """
    w = Window.partitionBy(USER).orderBy(F.col("score").desc(), F.col(ITEM))
    return scored_keys.withColumn("rank", F.row_number().over(w))


def _loss(probability: float, clicked: float) -> float:
    """Mean log loss when a share ``clicked`` of the rows is clicked and all get the same ``probability``."""
    return -(clicked * math.log(probability) + (1 - clicked) * math.log(1 - probability))


def evaluate_week(train: DataFrame, test: DataFrame, copies: str = "_copies") -> dict:
    """Train on one week's feature keys, score another's, and compare with the training rows' click rate.

    Both tables hold keys that stand for ``copies`` rows each. The area under the curve and both losses are None
    when the training rows lack a label; the area also when the test rows do.
    """
    counts = [F.coalesce(F.sum(copies), F.lit(0)).alias("rows"),
              F.coalesce(F.sum(F.col(copies) * F.col("clicked")), F.lit(0)).alias("clicks")]
    seen, tried = train.agg(*counts).first(), test.agg(*counts).first()
    out = {"train_rows": seen["rows"], "test_rows": tried["rows"],
           "click_rate": tried["clicks"] / tried["rows"] if tried["rows"] else None,
           "auc": None, "log_loss": None, "baseline_log_loss": None}
    if not tried["rows"] or not 0 < seen["clicks"] < seen["rows"]:
        return out
    scored = (score_rows(train_click_model(train, weight=copies), test)
              .groupBy("score", F.col("clicked").cast("double").alias("clicked"))
              .agg(F.sum(copies).cast("double").alias("rows")))
    given = F.when(F.col("clicked") == 1, F.col("score")).otherwise(1 - F.col("score"))
    out["log_loss"] = scored.agg(F.sum(-F.log(F.greatest(given, F.lit(1e-15))) * F.col("rows")) / F.sum("rows")).first()[0]
    out["baseline_log_loss"] = _loss(seen["clicks"] / seen["rows"], out["click_rate"])
    if 0 < tried["clicks"] < tried["rows"]:
        # without bins every distinct score is a threshold, so that ties count half
        out["auc"] = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="clicked", weightCol="rows",
                                                   numBins=0).evaluate(scored)
    return out


def _pair_accuracy(scored: DataFrame, names: list[str]) -> dict:
    """Users with a clicked and an unclicked offer, and for each score in ``names`` their mean share of such pairs in
    which the clicked offer scores higher, ties counting half.

    ``scored`` has one row per user and offer. They are counted per distinct score first, and a running count of the
    unclicked offers below each score gives its pairs, so pairs are never made.
    """
    clicked = F.col("clicked").cast("long")
    counts = (scored.select(USER, clicked.alias("hit"), (1 - clicked).alias("miss"),
                            F.stack(F.lit(len(names)), *[c for n in names for c in (F.lit(n), F.col(n))]).alias("name", "score"))
              .groupBy(USER, "name", "score").agg(F.sum("hit").alias("hit"), F.sum("miss").alias("miss")))
    upto = Window.partitionBy(USER, "name").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    won = F.col("hit") * (F.col("upto") - F.col("miss") / 2)
    users = (counts.withColumn("upto", F.sum("miss").over(upto)).groupBy(USER, "name")
             .agg((F.sum(won) / F.nullif(F.sum("hit") * F.sum("miss"), F.lit(0))).alias("share")).where("share IS NOT NULL"))
    found = {r["name"]: r for r in users.groupBy("name").agg(F.count(F.lit(1)).alias("users"), F.avg("share").alias("mean")).collect()}
    return {"users": max((r["users"] for r in found.values()), default=0), **{n: found[n]["mean"] if n in found else None for n in names}}


def evaluate_ranking(train: DataFrame, test: DataFrame, copies: str = "_copies") -> dict:
    """How well the click model and plain popularity rank each user's offers of a week, after training on another.

    Both tables hold keys that stand for ``copies`` rows each; keys without a user or offer are left out. Popularity is
    an offer's click rate in the training rows, 0 without any. An accuracy is None where no user has both a clicked and
    an unclicked offer, the model's also where the training rows lack a label.
    """
    train, test = (t.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull()) for t in (train, test))
    popular = train.groupBy(ITEM).agg((F.sum(F.col(copies) * F.col("clicked")) / F.sum(copies)).alias("popularity"))
    offers = (test.repartition(USER).groupBy(USER, ITEM)
              .agg(F.max("clicked").alias("clicked"), *[F.first(n).alias(n) for n in FEATURE_NAMES]))
    # only users with both kinds of offers count, so the others are neither scored nor sorted
    own = Window.partitionBy(USER)
    offers = (offers.withColumn("_both", F.min("clicked").over(own) < F.max("clicked").over(own)).where("_both").drop("_both")
              .join(popular, ITEM, "left").fillna(0.0, ["popularity"]))
    names, inputs = ["popularity"], kept_table(merged_inputs(train, copies=copies), "model-inputs")
    if inputs.select("clicked").distinct().count() == 2:
        offers = score_rows(train_click_model(inputs, weight=copies), offers)
        names.append("score")
    found = _pair_accuracy(offers, names)
    return {"users": found["users"], "model_accuracy": found.get("score"), "popularity_accuracy": found["popularity"]}
