"""How likely a card position is to be looked at, apart from how appealing each offer is.

An impression is clicked with probability examination(position) * appeal(item). In the logarithms of both, the
likelihood is concave, so there is one maximum. For given positions every item's appeal is found on its own, within the
tasks; what is left is a search over the few positions, by Newton steps from sums that the tasks return.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.schemas import ITEM
from tapline.sources.sinks import kept_table

STEPS = 100
FLOOR = -60.0  # of a logarithm: a chance of zero for all purposes


def _slopes(c: np.ndarray, n: np.ndarray, total: np.ndarray):
    """Log-likelihood of ``c`` clicks in ``n`` impressions at log chance ``total``, and its two derivatives."""
    chance = np.exp(np.minimum(total, -1e-12))
    rest = 1 - chance
    value = np.where(c > 0, c * total, 0) + np.where(n > c, (n - c) * np.log(rest), 0)
    odds = np.where(n > c, (n - c) * chance / rest, 0)
    return value, c - odds, -odds / rest


def item_appeal(c: np.ndarray, n: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The logarithm of each item's best appeal (a row each), at most 0, by bisection on the slope."""
    low, high = np.full(len(c), FLOOR), np.zeros(len(c))
    for _ in range(70):
        middle = (low + high) / 2
        rising = _slopes(c, n, seen + middle[:, None])[1].sum(axis=1) > 0
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    full = _slopes(c, n, np.broadcast_to(seen, c.shape))[1].sum(axis=1) >= 0
    return np.where(full, 0.0, (low + high) / 2)


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.array(rows["c"].tolist(), dtype=float), np.array(rows["n"].tolist(), dtype=float)


def _sums(seen: np.ndarray):
    """Sums over a task's items: log-likelihood, its gradient by position, and its curvature with appeals following."""
    def work(batches):
        size = len(seen)
        total = np.zeros(1 + size + size * size)
        for rows in batches:
            c, n = _arrays(rows)
            appeal = item_appeal(c, n, seen)
            value, first, second = _slopes(c, n, seen + appeal[:, None])
            own = second.sum(axis=1)
            follows = (appeal < 0) & (own < 0)
            turn = second[follows] / np.sqrt(-own[follows])[:, None]
            curve = np.diag(second.sum(axis=0)) + turn.T @ turn
            total += np.concatenate([[value.sum()], first.sum(axis=0), curve.ravel()])
        yield pd.DataFrame({"place": np.arange(len(total)), "total": total})
    return work


def _step(seen: np.ndarray, slope: np.ndarray, bend: np.ndarray, damping: float) -> np.ndarray:
    """A Newton step that leaves no examination above 1. The one that would go furthest beyond is held at 1 first."""
    free, step = np.ones(len(seen), dtype=bool), np.zeros(len(seen))
    while free.any():
        pull = slope[free] - bend[np.ix_(free, ~free)] @ step[~free]
        step[free] = np.linalg.solve(bend[np.ix_(free, free)] + damping * np.eye(free.sum()), pull)
        beyond = np.where(free, seen + step, -np.inf)
        if beyond.max() <= 0:
            break
        furthest = int(beyond.argmax())
        free[furthest], step[furthest] = False, -seen[furthest]
    return np.clip(step, -3, 3)


def examination_model(cells: DataFrame, position: str = "position") -> DataFrame:
    """Examination and appeal that make the clicks of ``cells`` most likely, for each item and position.

    ``cells`` has ``impressions`` and ``clicks`` per item and position; rows with a null in either are left out. The
    largest examination is 1. Positions and items without any click get 0, unless there are no clicks at all.
    """
    known = kept_table(cells.where(F.col(ITEM).isNotNull() & F.col(position).isNotNull()), "position-cells")
    places = known.groupBy(position).agg(F.sum("clicks").alias("clicks")).orderBy(position).collect()
    clicked = [row[position] for row in places if row["clicks"]]
    if not clicked:
        return known.select(ITEM, position, "impressions", "clicks", F.lit(1.0).alias("examination"), F.lit(0.0).alias("appeal"))
    cell = F.struct("impressions", "clicks")
    by_place = F.map_from_entries(F.collect_list(F.struct(position, cell)))
    items = known.groupBy(ITEM).agg(F.sum("clicks").alias("any"), by_place.alias("cells")).where("any > 0")
    none = F.lit(0).cast("long")
    items = kept_table(items.select(ITEM, *[
        F.array(*[F.coalesce(F.try_element_at("cells", F.lit(p))[field], none) for p in clicked]).alias(name)
        for name, field in (("c", "clicks"), ("n", "impressions"))]), "item-cells")

    def sums(seen: np.ndarray):
        found = items.select("c", "n").mapInPandas(_sums(seen), "place int, total double").groupBy("place").agg(F.sum("total"))
        total = np.array([v for _, v in sorted(found.collect())])
        return total[0], total[1:1 + len(seen)], total[1 + len(seen):].reshape(len(seen), -1)

    seen = np.full(len(clicked), -0.5)
    value, slope, curve = sums(seen)
    damping = 1.0  # keeps steps short where the likelihood is flat, as when all examinations grow alike
    for _ in range(STEPS):
        moved = np.clip(seen + _step(seen, slope, -curve, damping), FLOOR, 0)
        gain = slope @ (moved - seen)
        if gain < 1e-5:
            break
        new = sums(moved)
        if new[0] >= value:
            seen, (value, slope, curve), damping = moved, new, max(damping / 10, 1e-2)
        else:
            damping *= 30

    def appeals(batches):
        for rows in batches:
            yield pd.DataFrame({ITEM: rows[ITEM], "log_appeal": item_appeal(*_arrays(rows), seen)})

    # examinations grow until the largest is 1, and appeals shrink by as much
    examined = known.sparkSession.createDataFrame(
        [(p, float(np.exp(v - seen.max()))) for p, v in zip(clicked, seen)],
        f"_position {known.schema[position].dataType.simpleString()}, examination double")
    appealing = items.mapInPandas(appeals, f"{ITEM} string, log_appeal double").select(
        ITEM, F.exp(F.col("log_appeal") + float(seen.max())).alias("appeal"))
    return (known.join(F.broadcast(examined), F.col(position) == F.col("_position"), "left").join(appealing, ITEM, "left")
            .select(ITEM, position, "impressions", "clicks", F.coalesce("examination", F.lit(0.0)).alias("examination"),
                    F.coalesce("appeal", F.lit(0.0)).alias("appeal")))
