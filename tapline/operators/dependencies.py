"""Which columns identify a row of a table, and which determine others.

A set of columns determines a column if adding it makes no further distinct combination. A bounded sample refutes most
sets at once. The smallest sets that hold there are tried on the whole table, and rows that refute one join the sample,
where they refute others too. In the end every set listed has held on all rows, and rows refute each smaller one.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.sinks import kept_table

SAMPLE_ROWS = 10_000
SHARE_ROWS = 1_000_000
KEPT_GROUPS = 64  # of the groups that refute a set, at most so many give rows to the sample


def _comparable(rows: DataFrame, name: str) -> Column:
    """A value as text that is equal for equal values: one NaN, one zero."""
    column = F.col(f"`{name}`")
    return (column + 0 if isinstance(rows.schema[name].dataType, (T.DoubleType, T.FloatType)) else column).cast("string")


def _sampled_counts(sample: list[tuple]):
    """A function from a set of columns to the number of distinct combinations in the sample."""
    codes = [np.unique([repr(v) for v in column], return_inverse=True)[1] for column in zip(*sample)]
    known = {(): np.zeros(len(sample), dtype=np.int64)}

    def groups(columns: tuple[int, ...]) -> np.ndarray:
        if columns not in known:
            both = groups(columns[:-1]) * (codes[columns[-1]].max() + 1) + codes[columns[-1]]
            known[columns] = np.unique(both, return_inverse=True)[1]
        return known[columns]

    return lambda columns: int(groups(columns).max()) + 1


def _refuting_rows(rows: DataFrame, width: int, wanted: list[tuple], share: int = 1) -> dict[int, list[tuple]]:
    """Rows that show which of the ``wanted`` (set, target) pairs don't hold, by the pair's place in the list.

    Rows that agree on a set are found by 128-bit hash. With a ``share``, only every ``share``-th group of them is looked
    at, but these groups are whole. Some groups that differ in the target are kept for each pair, and two rows of each.
    """
    def hashed(columns, part: str) -> Column:
        return reduce(Column.bitwiseXOR, [F.col(f"{part}{i}") for i in columns], F.lit(0).cast("long"))

    def looked_at(places, *others: Column) -> DataFrame:
        # one short scan for each pair: a single one that makes the hashes of all pairs is too long to be compiled
        parts = []
        for place in places:
            columns, target = wanted[place]
            value = hashed(range(width) if target is None else [target], "a")
            parts.append(rows.where(F.pmod(hashed(columns, "a"), F.lit(share)) == 0).select(
                F.lit(place).alias("pair"), hashed(columns, "a").alias("a"), hashed(columns, "b").alias("b"),
                value.alias("value"), *others))
        return reduce(DataFrame.unionByName, parts)

    groups = (looked_at(range(len(wanted))).groupBy("pair", "a", "b")
              .agg(F.min("value").alias("low"), F.max("value").alias("high")).where("low <> high"))
    kept = (groups.groupBy("pair", F.pmod(F.col("b"), F.lit(KEPT_GROUPS)).alias("part"))
            .agg(F.min(F.struct("a", "b")).alias("h")).select("pair", "h.*").collect())
    if not kept:
        return {}
    places = rows.sparkSession.createDataFrame([tuple(r) for r in kept], "pair int, a long, b long")
    row = F.struct(*[F.col(f"c{i}") for i in range(width)]).alias("row")
    shown = looked_at(sorted({r["pair"] for r in kept}), row).join(F.broadcast(places), ["pair", "a", "b"])
    ends = shown.groupBy("pair", "a", "b").agg(F.min_by("row", "value").alias("low"), F.max_by("row", "value").alias("high"))
    found: dict[int, list[tuple]] = {}
    for r in ends.collect():
        found.setdefault(r["pair"], []).extend([tuple(r["low"]), tuple(r["high"])])
    return found


def _smallest_sets(sample: list[tuple], width: int) -> list[tuple]:
    """All (set, target) pairs that hold in the sample while no smaller set does; the target None stands for a key."""
    sampled, everything = _sampled_counts(sample), tuple(range(width))
    found = []
    for target in (None, *everything):
        smallest: list[tuple[int, ...]] = []
        others = [c for c in everything if c != target]
        for columns in (s for n in range(len(others) + 1) for s in combinations(others, n)):
            wider = everything if target is None else tuple(sorted({*columns, target}))
            if not any(set(f) <= set(columns) for f in smallest) and sampled(columns) == sampled(wider):
                smallest.append(columns)
        found += [(columns, target) for columns in smallest]
    return found


def keys_and_dependencies(table: DataFrame, sample_rows: int = SAMPLE_ROWS, share_rows: int = SHARE_ROWS) -> DataFrame:
    """All minimal keys (``dependent`` null) and, for each column, all minimal sets of other columns that determine it.

    Repeated rows count once. Null equals null and NaN equals NaN. Sets are given as names in table order, joined by
    commas; the empty set determines a column that never changes. An empty table gives no rows. The work on the sample
    grows with two to the power of the number of columns. Sets are first tried on about ``share_rows`` rows.
    """
    names = table.columns
    schema = "column_set string, dependent string"
    texts = [F.col(f"c{i}") for i in range(len(names))]
    hashes = [F.xxhash64(F.lit(f"{part}{i}"), text.isNull(), text).alias(f"{part}{i}") for part in "ab" for i, text in enumerate(texts)]
    rows = kept_table(table.select(*[_comparable(table, n).alias(f"c{i}") for i, n in enumerate(names)]).distinct()
                      .select(*texts, *hashes), "distinct-rows")
    size = rows.count()
    if not size:
        return table.sparkSession.createDataFrame([], schema)
    sample = [tuple(r) for r in rows.select(*texts).orderBy(F.xxhash64(*texts), *texts).limit(sample_rows).collect()]
    share = max(1, size // share_rows)
    tried: dict[int, set[tuple]] = {share: set(), 1: set()}
    while True:
        smallest = _smallest_sets(sample, len(names))
        # all rows are read only for sets that a share of them can't refute
        step = next((s for s in tried if not tried[s].issuperset(smallest)), None)
        if step is None:
            break
        wanted = [pair for pair in smallest if pair not in tried[step]]
        refuting = _refuting_rows(rows, len(names), wanted, step)
        tried[step].update(pair for place, pair in enumerate(wanted) if place not in refuting)
        sample += [row for found in refuting.values() for row in found]
    listed = [(",".join(names[c] for c in columns), None if target is None else names[target]) for columns, target in smallest]
    return table.sparkSession.createDataFrame(listed, schema)
