"""Per-(user, item) history features over a time window.

A feature is a name, an aggregate (count, sum or mean), the log it reads and,
for sum and mean, the column it aggregates. All features of a run are computed
by one grouping over one tagged event list, then joined back to the rows that
need them by plain equality on (user, item): a row with a null key gets zeros,
as does a key without history. A mean over no value is 0 as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.operators.grouping import keyed_groups
from tapline.schemas import AMOUNT, ITEM, USER

AGGREGATES = ("count", "sum", "mean")


@dataclass(frozen=True)
class HistoryFeature:
    name: str
    agg: str
    source: str
    column: str | None = None

    def validate(self, sources) -> None:
        if self.agg not in AGGREGATES:
            raise ValueError(f"unknown aggregate {self.agg!r} for feature {self.name!r}; use one of {AGGREGATES}")
        if self.agg != "count" and not self.column:
            raise ValueError(f"feature {self.name!r}: {self.agg} needs a column")
        if self.source not in sources:
            raise ValueError(f"feature {self.name!r}: unknown source {self.source!r}")

    def expression(self) -> Column:
        hit = F.col("source") == F.lit(self.source)
        if self.agg == "count":
            return F.count_if(hit).alias(self.name)
        value = F.when(hit, F.col(self.column).cast("double"))
        if self.agg == "sum":
            return F.sum(value).alias(self.name)
        return F.avg(value).alias(self.name)

    @property
    def zero(self) -> Column:
        return F.lit(0).cast("bigint") if self.agg == "count" else F.lit(0.0)


# The feature table's history features.
DEFAULT_FEATURES = (
    HistoryFeature("print_count_3w", "count", "prints"),
    HistoryFeature("tap_count_3w", "count", "taps"),
    HistoryFeature("pay_count_3w", "count", "pays"),
    HistoryFeature("total_amount_3w", "sum", "pays", AMOUNT),
)


def parse_features(spec) -> tuple[HistoryFeature, ...]:
    """Features from HistoryFeature objects or ``{name: {agg_func, source, column}}``."""
    if isinstance(spec, dict):
        return tuple(HistoryFeature(name, d.get("agg_func") or d.get("agg"), d["source"], d.get("column"))
                     for name, d in spec.items())
    return tuple(spec)


def validate_features(features, sources=("prints", "taps", "pays")) -> tuple[HistoryFeature, ...]:
    features = parse_features(features)
    if not features:
        raise ValueError("no history feature requested")
    names = [f.name for f in features]
    if len(set(names)) != len(names):
        raise ValueError(f"feature names repeat: {names}")
    for f in features:
        f.validate(sources)
    return features


def aggregate_history(events: DataFrame, features, keys=(USER, ITEM)) -> DataFrame:
    """One row per non-null key, by default (user, item), with at least one event; raw aggregates.

    Map-side partial aggregation runs before the shuffle, so a very active
    key is reduced to one row per task before it moves.
    """
    features = validate_features(features)
    if USER in keys:
        events = events.where(F.col(USER).isNotNull())
    return keyed_groups(events, keys, *[f.expression() for f in features])


def attach_history(rows: DataFrame, history: DataFrame, features, keys=(USER, ITEM)) -> DataFrame:
    """Left-join history to rows on plain equality of ``keys``, zero-filled."""
    features = validate_features(features)
    h = history.select(*[F.col(k).alias(f"_h_{k}") for k in keys], *[F.col(f.name) for f in features])
    joined = rows.join(h, [F.col(k) == F.col(f"_h_{k}") for k in keys], "left")
    filled = {f.name: F.coalesce(F.col(f.name), f.zero) for f in features}
    return joined.withColumns(filled).drop(*[f"_h_{k}" for k in keys])
