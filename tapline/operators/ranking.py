"""Ranks and exact quantiles over whole tables, without single-partition windows.

All rest on one primitive, :func:`running_totals`: rows are reduced to their
distinct (group, value) pairs with counts, the pairs are range-partitioned and
sorted, each partition computes running counts in one streaming pass, and
per-(partition, group) totals (bounded by partitions x groups) give each
partition its offset. A value shared by a third of all rows is a single pair
after the reduction, so no task sees the hot value's rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.sources.sinks import kept_table


def _prefix_totals(group_cols, totals):
    def run(batches):
        pid = TaskContext.get().partitionId()
        carry = {}
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[group_cols].astype(str).agg("\x1f".join, axis=1).values if group_cols else [""] * len(pdf)
            before = {}
            for c in totals:
                own = pdf[c].astype("int64")
                grouped = own.groupby(keys)
                start = [carry.get((c, k), 0) for k in keys]
                before[f"_before{c}"] = (grouped.cumsum() - own + start).astype("int64").values
                for k, total in grouped.sum().items():
                    carry[c, k] = carry.get((c, k), 0) + int(total)
            yield pdf.assign(_pid=pid, **before)
    return run


def running_totals(rows: DataFrame, value: str, group_cols=(), totals=("_n",), descending: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """For distinct (group, value) rows, add ``_before<column>`` for each whole-number column of ``totals``: its sum
    over the rows of the same group ordered strictly before the value.

    The rows are written once in their ranges. Drawing the ranges again for the offsets could give other borders.
    """
    group_cols, totals = list(group_cols), list(totals)
    parts = partitions or rows.sparkSession.sparkContext.defaultParallelism
    order = [F.col(g).asc() for g in group_cols] + [F.col(value).desc() if descending else F.col(value).asc()]
    ranged = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    schema = T.StructType(rows.schema.fields + [T.StructField("_pid", T.LongType())]
                          + [T.StructField(f"_before{c}", T.LongType()) for c in totals])
    prefixed = kept_table(ranged.mapInPandas(_prefix_totals(group_cols, totals), schema), "running-totals")
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sums = prefixed.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(f"_sum{c}") for c in totals])
    offsets = sums.select(F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group_cols],
                          *[F.coalesce(F.sum(f"_sum{c}").over(w), F.lit(0)).alias(f"_offset{c}") for c in totals])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in group_cols], F.col("_pid") == F.col("_o_pid"))
    return prefixed.join(offsets, same).select(
        *rows.columns, *[(F.col(f"_before{c}") + F.col(f"_offset{c}")).alias(f"_before{c}") for c in totals])


def running_counts(counts: DataFrame, value: str, group_cols=(), descending: bool = False,
                   partitions: int | None = None) -> DataFrame:
    """For distinct (group, value) rows with count ``_n``, add ``_before``: the
    number of rows of the same group ordered strictly before the value."""
    return (running_totals(counts, value, group_cols, descending=descending, partitions=partitions)
            .withColumnRenamed("_before_n", "_before"))


def competition_rank(df: DataFrame, value: str, descending: bool = True, name: str = "rank",
                     partitions: int | None = None) -> DataFrame:
    """Add ``name`` (int): 1 + the number of rows with a strictly better ``value``.

    Rows whose value is null get a null rank.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = (running_counts(counts, value, descending=descending, partitions=partitions)
             .select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).cast("int").alias(name)))
    return df.join(ranks, F.col(value) == F.col("_rank_value"), "left").drop("_rank_value")


def top_k_with_ties(counts: DataFrame, value: str, k: int, name: str = "rank") -> DataFrame:
    """Rows whose competition rank by descending ``value`` is at most ``k``.

    The k-th best value is found with a bounded top-k; every row at or above
    it is kept (ties at the boundary included). At most k distinct values
    qualify, so their rank table is small by construction.
    """
    top = counts.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k).agg(
        F.min(value).alias("t")).first()["t"]
    if top is None:
        return counts.limit(0).withColumn(name, F.lit(None).cast("int"))
    kept = counts.where(F.col(value) >= F.lit(top))
    levels = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).collect()
    levels = sorted(((r[value], r["_n"]) for r in levels), reverse=True)
    ranks, seen = {}, 0
    for v, n in levels:
        ranks[v] = seen + 1
        seen += n
    mapping = F.create_map(*[x for v, r in ranks.items() for x in (F.lit(v), F.lit(r))])
    return kept.withColumn(name, mapping[F.col(value)].cast("int"))


def exact_quantiles(long_values: DataFrame, group_cols, value: str, probs, weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, per group.

    ``long_values`` holds one row per observed value (nulls excluded by the
    caller), or, with ``weight``, a row standing for that many equal values.
    Quantile p sits at 0-based position (n - 1) * p of the sorted
    values, between its two neighbours. Returns one row per group that has
    values, with columns ``q0, q1, ...`` in the order of ``probs``.

    The wanted positions, two per quantile and group, are joined to the
    ranked distinct values, so no group is gathered into one task.
    """
    group_cols = list(group_cols)
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    counts = long_values.groupBy(*group_cols, value).agg(n.alias("_n")).where(F.col("_n") > 0)
    ranked = running_counts(counts, value, group_cols)
    sizes = counts.groupBy(*group_cols).agg(F.sum("_n").alias("_size"))
    points = (sizes.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_size",
                           F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_q", "_p"))
              .withColumn("_pos", (F.col("_size") - 1) * F.col("_p"))
              .withColumn("_k", F.explode(F.array_distinct(F.array(F.floor("_pos"), F.ceil("_pos")))))
              .drop("_size", "_p"))
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group_cols]
    cond.append((F.col("_k") >= F.col("_before")) & (F.col("_k") < F.col("_before") + F.col("_n")))
    match = cond[0]
    for c in cond[1:]:
        match = match & c
    hit = ranked.join(points, match, "inner")
    per_q = hit.groupBy(*group_cols, "_q", "_pos").agg(
        F.min(F.struct(F.col("_k"), F.col(value).cast("double").alias("v"))).alias("lo"),
        F.max(F.struct(F.col("_k"), F.col(value).cast("double").alias("v"))).alias("hi"))
    frac = F.col("_pos") - F.floor("_pos")
    interp = F.col("lo.v") + (F.col("hi.v") - F.col("lo.v")) * frac
    per_q = per_q.select(*group_cols, "_q", F.when(F.col("lo.v") == F.col("hi.v"), F.col("lo.v"))
                         .otherwise(interp).alias("_value"))
    out = per_q.groupBy(*group_cols).pivot("_q", list(range(len(probs)))).agg(F.first("_value"))
    return out.toDF(*group_cols, *[f"q{i}" for i in range(len(probs))])
