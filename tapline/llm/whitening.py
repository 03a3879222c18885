"""Whitening of embeddings: centred, turned to their main directions, and scaled to unit variance.

The fit counts every distinct vector once, so copies don't pull the directions their way. Each task reduces its
centred rows to a triangular factor by QR, and the factors are stacked and reduced again until one is left. Its
singular vectors are the main directions; no covariance matrix is formed, which would square the condition number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapline.llm.bidiagonal import right_singular_vectors
from tapline.llm.storage import stored

BLOCK_ROWS = 4096
FAN_IN = 32  # triangular factors that one task stacks

WHITENED = ("component int, n long, deviation long, distance double, whitened double, explained double, "
            "identity_error double")


def _matrix(column: pa.Array, size: int, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), size)


def _blocks(batches: Iterable[pa.RecordBatch], column: int = 0) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            yield part, part.column(column)


def _totals(size: int):
    """The number of rows and the sum of each dimension, a row per dimension and task."""
    def work(batches):
        count, total = 0, np.zeros(size, dtype=np.int64)
        for _, column in _blocks(batches):
            count += len(column)
            total += _matrix(column, size, np.int64).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(total),
                                              pa.array([count] * size, pa.int64())], ["place", "total", "n"])
    return work


def _triangle(size: int, centre=None):
    """All rows of a task reduced to the rows of one triangular factor; ``centre`` is taken off first."""
    def work(batches):
        factor = np.zeros((0, size))
        for _, column in _blocks(batches):
            rows = _matrix(column, size, np.float64) if centre is None else centre(_matrix(column, size, np.int64))
            factor = np.linalg.qr(np.vstack([factor, rows]), mode="r")
        if len(factor):
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(range(0, factor.size + 1, size), pa.int32()), pa.array(factor.ravel()))],
                ["x"])
    return work


def _products(size: int, centre, directions: np.ndarray):
    """The sums of products of the whitened components over a task's rows."""
    def work(batches):
        total = np.zeros((directions.shape[1],) * 2)
        for _, column in _blocks(batches):
            white = centre(_matrix(column, size, np.int64)) @ directions
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())],
                                         ["place", "total"])
    return work


def _deviation(scaled: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row; null where 64 bits can't hold it."""
    if float(np.abs(scaled).max(initial=0)) ** 2 * scaled.shape[1] < 2 ** 62:
        return pa.array((scaled * scaled).sum(axis=1))
    exact = [sum(int(v) ** 2 for v in row) for row in scaled]
    return pa.array([v if v < 2 ** 63 else None for v in exact], pa.int64())


def _projected(size: int, n: int, total: np.ndarray, directions: np.ndarray, explained: np.ndarray, error: float):
    def work(batches):
        k = directions.shape[1]
        for part, column in _blocks(batches, 1):
            scaled = n * _matrix(column, size, np.int64) - total
            white = (scaled / n) @ directions
            again = pa.array(np.repeat(np.arange(part.num_rows), k))
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(again), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), part.num_rows)),
                pa.array(np.full(len(again), n)), _deviation(scaled).take(again),
                pa.array(np.repeat(np.sqrt(((scaled / n) ** 2).sum(axis=1)), k)), pa.array(white.ravel()),
                pa.array(np.tile(explained, part.num_rows)), pa.array(np.full(len(again), error))],
                ["id", "component", "n", "deviation", "distance", "whitened", "explained", "identity_error"])
    return work


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256, id_column: str = "vec_id",
           vector_column: str = "embedding") -> DataFrame:
    """Each vector's whitened coordinates along the ``components`` directions of largest variance, a row for each.

    Entries are rounded down to multiples of 1 / ``scale``. ``n`` is the number of distinct rounded vectors that the
    fit uses; ``deviation`` is the exact squared distance from their mean times n squared, null where it passes 64
    bits, and ``distance`` is the distance itself, in units of 1 / ``scale``. ``explained`` is a direction's share of
    all variance. ``identity_error`` says how far the covariance of the whitened fit is from the identity at most.

    Left out are null vectors, those with null or non-finite entries, and those of another length than most have.
    Directions without variance are left out too, so a table with fewer than two distinct vectors gives no rows.
    Repeated rows stay and get equal results. Entries beyond 2**53 / ``scale`` lose their last digits.
    """
    spark = vectors.sparkSession
    entry = F.col("v")
    good = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("v")).where(
        entry.isNotNull() & ~F.exists(entry, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    rounded = good.select("id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))
    id_type = rounded.schema["id"].dataType.simpleString()
    out = f"id {id_type}, {WHITENED}"
    fit = stored(rounded.select("x").distinct(), "distinct-vectors")
    sizes = fit.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    if not size:
        return spark.createDataFrame([], out).withColumnRenamed("id", id_column)
    fit, rounded = fit.where(F.size("x") == size), rounded.where(F.size("x") == size)

    sums = (fit.mapInArrow(_totals(size), "place int, total long, n long").groupBy("place")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").collect())
    n, total = sums[0]["n"], np.array([row["total"] for row in sums])

    def centre(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    factors = fit.mapInArrow(_triangle(size, centre), "x array<double>")
    parts = fit.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        factors = factors.repartition(parts).mapInArrow(_triangle(size), "x array<double>")
    factor = np.zeros((size, size))
    rows = np.array([row["x"] for row in factors.collect()])  # at most one row per dimension
    factor[:len(rows)] = rows

    values, directions = right_singular_vectors(factor, components)
    if not len(values):
        return spark.createDataFrame([], out).withColumnRenamed("id", id_column)
    variances = values ** 2 / n
    directions = directions / np.sqrt(variances)
    k = len(values)
    products = (fit.mapInArrow(_products(size, centre, directions), "place int, total double").groupBy("place")
                .agg(F.sum("total").alias("total")).orderBy("place").collect())
    covariance = np.array([row["total"] for row in products]).reshape(k, k) / n
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = variances / ((factor ** 2).sum() / n)
    return (rounded.mapInArrow(_projected(size, n, total, directions, explained, error), out)
            .withColumnRenamed("id", id_column))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings along their four main directions, each with unit variance."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
