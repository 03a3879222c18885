"""Model jobs: click scores for the latest week and per-user offer rankings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.functions.columns import shift_days, timestamp_literal, to_datetime
from tapline.operators import model
from tapline.operators.backfill import keys_by_anchor
from tapline.operators.features import expand_copies, feature_keys, feature_table
from tapline.operators.windows import HISTORY_DAYS, latest_time
from tapline.schemas import AMOUNT, FEATURE_NAMES, ITEM, TIME, USER
from tapline.sources.logs import load_canonical, load_logs
from tapline.sources.sinks import kept_table

# Anchor of the training week: the week before the latest one.
TRAIN_ANCHOR = dt.datetime(2025, 3, 22)


def _kept_logs(spark: SparkSession, data_dir: str, since: dt.datetime | None = None) -> list[DataFrame]:
    """The columns of the three canonical logs that features need, dated ``since`` or later, written once.

    Several weeks are built from them, and their windows overlap. So no payload is parsed twice.
    """
    kept = []
    for log in load_logs(spark, data_dir):
        dated = log.where(F.col(TIME) >= timestamp_literal(since)) if since else log
        kept.append(kept_table(dated.select(*[c for c in (USER, ITEM, TIME, AMOUNT) if c in log.columns]), "log"))
    return kept


def _trained_and_latest(spark: SparkSession, data_dir: str, train_anchor) -> tuple[PipelineModel, DataFrame]:
    """The click model trained on one week (backfill anchor), and the feature keys of the latest week."""
    latest, trained = latest_time(load_canonical(spark, data_dir, "prints")), to_datetime(train_anchor)
    logs = _kept_logs(spark, data_dir, shift_days(min(latest or trained, trained), -HISTORY_DAYS))
    # training reads its rows more than once
    train = kept_table(feature_table(*logs, anchor=trained), "week")
    return model.train_click_model(train), feature_keys(*logs, anchor=latest)


def click_model_scores(spark: SparkSession, data_dir: str, train_anchor=TRAIN_ANCHOR) -> DataFrame:
    """Train on one week's labelled rows (backfill anchor) and score the latest week's impressions."""
    fitted, latest = _trained_and_latest(spark, data_dir, train_anchor)
    return expand_copies(model.score_rows(fitted, latest).select(USER, ITEM, TIME, "clicked", "score", "_copies"))


def offer_ranking_per_user(spark: SparkSession, data_dir: str, train_anchor=TRAIN_ANCHOR) -> DataFrame:
    """Each user's offers of the latest week ranked by predicted click probability."""
    fitted, latest = _trained_and_latest(spark, data_dir, train_anchor)
    # History features are per (user, item), so one row per pair carries them all.
    pairs = (latest.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
             .groupBy(USER, ITEM).agg(*[F.first(n).alias(n) for n in FEATURE_NAMES]))
    return model.rank_offers(model.score_rows(fitted, pairs)).select(USER, ITEM, "score", "rank")


BACKTEST_SCHEMA = ("anchor timestamp_ntz, train_rows bigint, test_rows bigint, click_rate double, auc double, "
                   "log_loss double, baseline_log_loss double")


def _weeks(spark: SparkSession, data_dir: str, shape: Callable[[DataFrame], DataFrame] = lambda keys: keys
           ) -> Iterator[tuple[dt.datetime, DataFrame, DataFrame]]:
    """Every eighth day back from the latest, with the feature keys of the week before it and of its own week.

    Windows span eight dates, so no impression is tested twice. Each anchor needs 29 days of log before it. The keys of
    all weeks are built in one pass over the logs, brought into ``shape`` and written once.
    """
    logs = load_logs(spark, data_dir)
    span = logs[0].agg(F.min(TIME).alias("first"), F.max(TIME).alias("last")).first()
    week, anchors, anchor = dt.timedelta(days=8), [], span["last"]
    while anchor and anchor - dt.timedelta(days=29) >= span["first"]:
        anchors.append(anchor)
        anchor -= week
    if not anchors:
        return
    keys = kept_table(shape(keys_by_anchor(*logs, [*anchors, anchor])), "weeks", by=("anchor",))
    for anchor in anchors:
        yield anchor, *(keys.where(F.col("anchor") == timestamp_literal(a)).drop("anchor") for a in (anchor - week, anchor))


def click_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the click model week by week: train on the week before and test."""
    weeks = [{"anchor": anchor, **model.evaluate_week(train, test)}
             for anchor, train, test in _weeks(spark, data_dir, lambda keys: model.merged_inputs(keys, "anchor"))]
    return spark.createDataFrame(weeks, BACKTEST_SCHEMA)


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, whether the click model ranks each user's offers better than their overall popularity does."""
    weeks = [{"anchor": anchor, **model.evaluate_ranking(train, test)}
             for anchor, train, test in _weeks(spark, data_dir)]
    return spark.createDataFrame(
        weeks, "anchor timestamp_ntz, users bigint, model_accuracy double, popularity_accuracy double")
