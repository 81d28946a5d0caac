"""Whitening of invented integer vectors: exact parts against whole numbers, the rest against its definition."""

from fractions import Fraction

import numpy as np
import pytest

from cadence.llm import whitening


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "id int, v array<bigint>, total string").repartition(3)


def determinant(rows):
    rows, value = [[Fraction(x) for x in row] for row in rows], Fraction(1)
    for k in range(len(rows)):
        pivot = next((i for i in range(k, len(rows)) if rows[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            rows[k], rows[pivot], value = rows[pivot], rows[k], -value
        value *= rows[k][k]
        for i in range(k + 1, len(rows)):
            factor = rows[i][k] / rows[k][k]
            rows[i] = [a - factor * b for a, b in zip(rows[i], rows[k])]
    return value


def test_characteristic_polynomial_is_exact(spark):
    rng = np.random.default_rng(5)
    for d, rank in ((1, 1), (6, 6), (7, 3)):
        x = rng.integers(-10 ** 6, 10 ** 6, (rank, d)).astype(object)
        matrix = (x.T @ x).tolist()
        found = whitening.characteristic_polynomial(spark, matrix)
        for at in (0, 1, -12345, 10 ** 15):
            less = [[(at if i == j else 0) - v for j, v in enumerate(row)] for i, row in enumerate(matrix)]
            assert sum(c * at ** k for k, c in enumerate(found)) == determinant(less)
        assert found[:d - rank] == [0] * (d - rank)


def test_largest_roots_with_repeats_and_zeros():
    polynomial = [1]
    for root in (0, 0, 3, 7, 7, 7, 10 ** 9, 10 ** 9 + 1):
        polynomial = [a - root * b for a, b in zip([0, *polynomial], [*polynomial, 0])]
    roots, shift = whitening.largest_roots(polynomial, 7)
    assert [round(r / 2 ** shift, 9) for r in roots] == [10 ** 9 + 1, 10 ** 9, 7, 7, 7, 3]
    assert whitening.largest_roots([0, 0, 1], 2) == ([], 0)


@pytest.mark.parametrize("spread", [10, 10 ** 9])
def test_whitened_covariance_is_the_identity(spark, spread):
    """Large entries take the exact path for sums beyond floating point and 64 bits."""
    rng = np.random.default_rng(6)
    x = rng.integers(-spread, spread, (300, 5)) @ rng.integers(-3, 4, (5, 8)) + 1_000_000
    vectors = table(spark, x.tolist())
    model = whitening.fit_whitening(vectors, "v", components=4)
    found = whitening.whiten(vectors, "v", model)
    assert found.columns == ["id", "v", "total", "whitened", "deviation"]
    rows = sorted(found.collect())
    y = np.array([r.whitened for r in rows])
    assert np.abs(y.T @ y / 300 - np.eye(4)).max() < 1e-9 and np.abs(y.mean(0)).max() < 1e-9
    assert whitening.identity_error(found) < 1e-9
    away = 300 * x.astype(object) - x.astype(object).sum(0)
    assert [int(r.deviation) for r in rows] == (away ** 2).sum(1).tolist()
    covariance = np.cov(x.T.astype(float), bias=True)
    assert np.allclose(covariance @ model.directions.T, model.directions.T * model.variances, atol=1e-8 * model.variances[0])
    assert np.isclose(model.total_variance, np.trace(covariance)) and (np.diff(model.variances) <= 0).all()


def test_odd_vectors(spark):
    """Invented odd rows: null, null entries, another length, repeats, no variance, no rows."""
    odd = table(spark, [[1, 2], [1, 2], [3, 1], None, [None, 1], [5, 6, 7], []])
    whole = odd.where(whitening.usable(odd, "v"))
    assert sorted(r.id for r in whole.collect()) == [0, 1, 2]
    assert len(whitening.fit_whitening(whole, "v").variances) == 1  # three points on a line
    for rows in (whole.where("id < 2"), whole.where("false")):
        model = whitening.fit_whitening(rows, "v")
        found = whitening.whiten(rows, "v", model)
        assert len(model.variances) == 0 and all(r.whitened == [] for r in found.collect())
        assert whitening.identity_error(found) is None
    assert odd.where("false").where(whitening.usable(odd.where("false"), "v")).count() == 0
