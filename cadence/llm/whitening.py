"""Whitening of integer vectors by their exact characteristic polynomial.

1. The scatter matrix ``n * sum(x x') - S S'`` is summed exactly over all rows.
2. Its characteristic polynomial is found modulo many primes, one small task each, by
   reduction to Hessenberg form; Chinese remaindering joins them into whole numbers.
3. All roots are real, so the sign changes of the coefficients after a shift count the
   roots above it. Halving intervals isolates and refines the largest roots with no rounding.
4. Inverse iteration finds the null space of the matrix less each root, in extended precision.

The driver only ever holds numbers per pair of dimensions. Rows are read in one pass to
fit and one pass to whiten.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits below the sum of all roots to which roots are refined.
ROOT_BITS = 100
#: Factors of the moduli; products of two residues still fit 64 bits.
LARGEST_PRIME = (1 << 31) - 1


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``n`` vectors with sums ``sums``; ``variances`` fall, ``directions`` are unit rows."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, column: str) -> Column:
    """Condition of vectors that take part: not null, no null entries, and of the most frequent length.

    Of equally frequent lengths the longest counts. One malformed vector so never shuts out the others.
    """
    whole = F.col(column).isNotNull() & ~F.exists(column, lambda x: x.isNull()) & (F.size(column) > 0)
    common = (vectors.where(whole).groupBy(F.size(column).alias("length")).count()
              .orderBy(F.desc("count"), F.desc("length")).first())
    return whole & (F.size(column) == (common["length"] if common else -1))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def exact_moments(vectors: DataFrame, column: str) -> tuple[int, list[int], list[list[int]]]:
    """Number of vectors, sums per dimension and sums of products per pair of dimensions, all exact."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0))
            if not len(x):
                continue
            # Around a nearby whole number the products are small enough for exact floating-point sums.
            centre = x[len(x) // 2].astype(object)
            near = x - x[len(x) // 2]
            if float(np.abs(near).max()) ** 2 * len(x) < 2 ** 53:
                y = near.astype(np.float64)
                products, sums = (y.T @ y).astype(np.int64).astype(object), near.sum(0).astype(object)
            else:
                y = x.astype(object) - centre
                products, sums = y.T @ y, y.sum(0)
            cross = np.outer(centre, sums)
            products = products + cross + cross.T + len(x) * np.outer(centre, centre)
            bordered = np.empty((len(centre) + 1,) * 2, object)
            bordered[0, 0], bordered[1:, 1:] = len(x), products
            bordered[0, 1:] = bordered[1:, 0] = sums + len(x) * centre
            total = bordered if total is None else total + bordered
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array([decimal.Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))], ["i", "j", "total"])

    rows = (vectors.select(F.col(column).cast("array<bigint>").alias("x"))
            .mapInArrow(partial, "i int, j int, total decimal(38, 0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    found = {(r["i"], r["j"]): int(r["total"]) for r in rows}
    if not found:
        return 0, [], []
    d = max(j for _, j in found)
    products = [[found[min(i, j), max(i, j)] for j in range(1, d + 1)] for i in range(1, d + 1)]
    return found[0, 0], [found[0, j] for j in range(1, d + 1)], products


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest primes up to ``limit``, for a limit under 2**32."""
    def is_prime(n: int) -> bool:
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 3, 5, 7):  # decides every n below 3,215,031,751
            x = pow(base, odd, n)
            if x not in (1, n - 1) and not any((x := x * x % n) == n - 1 for _ in range(twos - 1)):
                return False
        return True
    found, n = [], limit | 1
    while len(found) < count:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime, constant term first."""
    h = np.array([[v % prime for v in row] for row in matrix], np.int64)
    d = len(h)
    for k in range(d - 2):
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        if pivot != k + 1:
            h[[pivot, k + 1]] = h[[k + 1, pivot]]
            h[:, [pivot, k + 1]] = h[:, [k + 1, pivot]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1]) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % prime).sum(1)) % prime
    # The leading blocks of a Hessenberg matrix give their polynomials one after another.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        blocks[k + 1, 1:] = blocks[k, :-1]
        weights, chain = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[:k + 1] % prime).sum(0)) % prime
    return blocks[d]


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Exact coefficients of ``det(x - matrix)`` of a positive semidefinite matrix, constant term first.

    No coefficient exceeds the one of equal roots with the same sum, which tells how many primes are needed.
    """
    d, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = max(math.comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    primes = primes_below(LARGEST_PRIME, (2 * bound).bit_length() // 30 + 1)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [polynomial_modulo(matrix, p) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))],
                                             ["prime", "residues"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks)
            .mapInArrow(residues, "prime long, residues array<bigint>").collect())
    product = math.prod(primes)
    total = [0] * (d + 1)
    for row in rows:
        others = product // row["prime"]
        part = others * pow(others % row["prime"], -1, row["prime"])
        total = [t + r * part for t, r in zip(total, row["residues"])]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def roots_above(coefficients: list[int], x: int) -> int:
    """How many roots exceed ``x``, repeated ones counted, of a polynomial whose roots are all real."""
    shifted = coefficients[::-1]
    for last in range(len(shifted), 1, -1):
        for k in range(1, last):
            shifted[k] += shifted[k - 1] * x
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling, as whole multiples of ``2**-shift``; and ``shift``.

    All roots are real and none is negative. Repeated roots come repeatedly, zeros are left out.
    """
    degree = len(coefficients) - 1
    total = -coefficients[-2] if degree else 0
    if total <= 0:
        return [], 0
    shift = max(0, ROOT_BITS - total.bit_length())
    scaled = [c << shift * (degree - k) for k, c in enumerate(coefficients)]

    def sign(x: int) -> int:
        value = 0
        for c in reversed(scaled):
            value = value * x + c
        return (value > 0) - (value < 0)

    high = (total << shift) + 1
    wanted = min(count, roots_above(scaled, 0))
    found: list[int] = []
    # Intervals (low, high] with the number of roots above each end, the highest interval last.
    intervals = [(0, high, roots_above(scaled, 0), 0)]
    while intervals and len(found) < wanted:
        low, high, above_low, above_high = intervals.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1 and high - low > 1:
            at_high = sign(high)
            if at_high == 0:
                found.append(high)
                continue
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign(middle) in (at_high, 0) else (middle, high)
            found.append(high)
        elif high - low == 1:
            found += [high] * (above_low - above_high)
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:wanted], shift


def _factored(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors of a nearly singular matrix and the order of its rows; zero pivots become tiny."""
    a, order = a.copy(), np.arange(len(a))
    tiny = np.finfo(a.dtype).eps * max(np.abs(a).max(), np.finfo(a.dtype).tiny)
    for k in range(len(a)):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < tiny:
            a[k, k] = tiny
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    return a, order


def null_directions(matrix: list[list[int]], roots: list[int], shift: int) -> np.ndarray:
    """A unit eigenvector per root by inverse iteration; those of close roots are made orthogonal."""
    scale = sum(matrix[i][i] for i in range(len(matrix)))
    part = lambda value, whole: np.longdouble((value << 80) // whole) / np.longdouble(1 << 80)
    a = np.array([[part(v, scale) for v in row] for row in matrix], np.longdouble)
    rng = np.random.default_rng(1)
    found = np.zeros((len(roots), len(a)), np.longdouble)
    for i, root in enumerate(roots):
        lu, order = _factored(a - part(root, scale << shift) * np.eye(len(a), dtype=np.longdouble))
        v = rng.normal(size=len(a)).astype(np.longdouble)
        for _ in range(4):
            v = v[order]
            for k in range(1, len(v)):
                v[k] -= lu[k, :k] @ v[:k]
            for k in range(len(v) - 1, -1, -1):
                v[k] = (v[k] - lu[k, k + 1:] @ v[k + 1:]) / lu[k, k]
            v /= np.abs(v).max()
            v -= found[:i].T @ (found[:i] @ v)
            v /= np.sqrt(v @ v)
        found[i] = v
    return found.astype(np.float64)


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit the leading components of all rows of an integer array column (see :func:`usable` for odd rows).

    Directions without any variance cannot be scaled to variance one and are left out,
    so an empty table, one vector or equal vectors give no component.
    """
    n, sums, products = exact_moments(vectors, column)
    scatter = [[n * v - a * b for v, b in zip(row, sums)] for row, a in zip(products, sums)]
    trace = sum(scatter[i][i] for i in range(len(scatter)))
    if not trace:
        return Whitening(n, sums, np.zeros(0), np.zeros((0, len(sums))), 0.0)
    roots, shift = largest_roots(characteristic_polynomial(vectors.sparkSession, scatter), components)
    return Whitening(n, sums, np.array([root / (n * n << shift) for root in roots]),
                     null_directions(scatter, roots, shift), trace / (n * n))


def whiten(vectors: DataFrame, column: str, model: Whitening, into: str = "whitened",
           deviation: str = "deviation") -> DataFrame:
    """Add ``into``, the vector's coordinates of variance one, and ``deviation``.

    ``deviation`` is the exact squared length of ``n * x - S`` (``S``: sums of the fitted
    vectors). Columns of these names are replaced, all others stay. The vectors must have the
    fitted length.
    """
    fields = "struct<whitened: array<double>, deviation: decimal(38, 0)>"
    weights = (model.directions / np.sqrt(model.variances)[:, None] / max(model.n, 1)).T

    @F.arrow_udf(fields)
    def coordinates(column: pa.Array) -> pa.Array:
        x = _matrix(column)
        if len(x) and model.n * float(np.abs(x).max()) + max(map(abs, model.sums)) >= 2 ** 62:
            x = x.astype(object)
        away = x * model.n - np.array(model.sums, x.dtype) if len(x) else np.zeros((0, len(model.sums)), np.int64)
        if len(x) and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2 ** 62:
            squares = [int(v) for v in (away.astype(object) ** 2).sum(1)]
        else:
            squares = (away ** 2).sum(1).tolist()
        y = away.astype(np.float64) @ weights
        ends = pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, pa.array(y.ravel())),
             pa.array([decimal.Decimal(v) for v in squares], pa.decimal128(38, 0))], ["whitened", "deviation"])

    found = vectors.withColumn("_found", coordinates(F.col(column).cast("array<bigint>")))
    return found.withColumns({into: F.col("_found.whitened"), deviation: F.col("_found.deviation")}).drop("_found")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float | None:
    """Largest absolute entry of the covariance of whitened vectors less the identity; null without any."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = _matrix(batch.column(0))
            if y.size:
                y = np.hstack([np.ones((len(y), 1)), y])
                total = total + y.T @ y
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"])

    rows = (whitened.select(column).mapInArrow(partial, "i int, j int, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    if not rows:
        return None
    found = {(r["i"], r["j"]): r["total"] for r in rows}
    n = found[0, 0]
    return max(abs(v / n - found[0, i] / n * found[0, j] / n - (i == j)) for (i, j), v in found.items() if i)
