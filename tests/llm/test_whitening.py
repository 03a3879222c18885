"""Whitening against a plain eigendecomposition, on vectors made up for the tests."""

import numpy as np
import pytest

from tapline.llm.bidiagonal import bidiagonalise, right_singular_vectors, squared_singular_values
from tapline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, id string, x int, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, i, 1) for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, scale=256, most=4):
    x = np.floor(scale * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = fit - total / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:most], directions[:, ::-1][:, :most]
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ directions / np.sqrt(values), values


def test_rows_match_an_eigendecomposition(spark):
    dice = np.random.default_rng(3)
    vectors = (dice.normal(size=(300, 12)) @ np.diag(np.arange(1, 13))).tolist()
    vectors += vectors[:1] * 150  # one vector holds a third of all rows
    found = whiten(table(spark, vectors).repartition(7)).orderBy("vec_id", "component").collect()
    n, deviation, white, _ = expected(vectors)
    assert len(found) == 4 * len(vectors) and {r.n for r in found} == {n} == {300}
    assert [r.deviation for r in found[::4]] == deviation.tolist()
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.abs(got * np.sign(got[0]) - white * np.sign(white[0])).max() < 1e-9
    assert found[0].identity_error < 1e-9


def test_odd_vectors_are_left_out_and_flat_tables_give_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0], [1.0, None], [nan, 1.0], [1.0, inf], [1.0, 2.0], [1.0, 2.0], [3.0, 2.0]]
    found = whiten(table(spark, odd)).orderBy("vec_id").collect()
    assert [(r.vec_id, r.component, round(abs(r.whitened), 9)) for r in found] == [(6, 1, 1), (7, 1, 1), (8, 1, 1)]
    for flat in ([], [None], [[1.0, 2.0]] * 3):
        assert whiten(table(spark, flat)).count() == 0


def test_a_deviation_beyond_64_bits_is_null(spark):
    found = whiten(table(spark, [[2.0 ** 30, 0.0], [-2.0 ** 30, 0.0], [0.0, 0.0]])).where("component = 1")
    assert [r.deviation for r in found.orderBy("vec_id").collect()] == [None, None, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_singular_values_and_vectors(size):
    dice = np.random.default_rng(size)
    matrix = np.triu(dice.normal(size=(size, size)))
    values, vectors = right_singular_vectors(matrix, 4)
    _, wanted, turned = np.linalg.svd(matrix)
    diagonal, upper, _ = bidiagonalise(matrix)
    assert np.allclose(np.sqrt(squared_singular_values(diagonal, upper)), wanted, rtol=1e-12, atol=1e-14)
    assert np.allclose(values, wanted[:4], rtol=1e-13)
    assert np.allclose(np.abs((turned[:4] * vectors.T).sum(axis=1)), 1, atol=1e-12)


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 1, 0, 0], [3, 3 - 1e-9, 3 - 2e-9, 1, 1, 1, 1, 1], [1e8, 1, 1e-5, 0, 0, 0, 0, 0]])
def test_vectors_of_close_and_zero_values_are_orthogonal(values):
    dice = np.random.default_rng(1)
    left, right = (np.linalg.qr(dice.normal(size=(8, 8)))[0] for _ in range(2))
    matrix = left @ np.diag(values).astype(float) @ right
    found, vectors = right_singular_vectors(matrix, 4)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-13
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * found ** 2).max() < 1e-13 * max(values) ** 2
