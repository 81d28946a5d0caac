"""Nearest vectors by inner product, through cross-polytope hashing.

Each table turns all vectors by its own pseudo-rotation, three rounds of random signs and a fast
Hadamard transform, and files a vector under the signed axis next to it. A query looks
into the axes nearest to itself in every table, and everything found there is ranked by the exact
inner product of the original vectors.

Vectors of unequal length get one more coordinate that brings all to the same length, so that the
nearest direction is the largest inner product. Large buckets are split into blocks, and so are their
queries; a task scores one block against another and passes on the best of each query only. A query
that finds fewer neighbours than asked for is then compared with all vectors, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.session import cut_lineage

TABLES, PROBES = 12, 8
BLOCK_ROWS = 4096


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalized Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, half = *rows.shape, 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(units: np.ndarray, table: int, count: int) -> np.ndarray:
    """The ``count`` signed axes next to each row after the table's rotation, nearest first."""
    turned = units
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, units.shape[1])):
        turned = hadamard(turned * signs)
    both = np.concatenate([turned, -turned], axis=1)
    if count == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :count]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _buckets(probes: int, longest: float, level: bool, tables: int):
    """Arrow function from (id, vector) to (id, vector, buckets)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1)) / longest
            if not level:
                rest = np.sqrt(np.maximum(0, 1 - (rows ** 2).sum(axis=1)))
                rows = np.column_stack([rows, rest if probes == 1 else np.zeros(len(rows))])
            width = 1 << max(0, rows.shape[1] - 1).bit_length()
            rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
            found = [nearest_axes(rows, t, min(probes, 2 * width)) + 2 * width * t for t in range(tables)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(np.concatenate(found, axis=1).astype(np.int32)),
                                          pa.list_(pa.int32()))], ["id", "vector", "buckets"])
    return run


def _best(k: int):
    """Cogrouped function from a block of queries and one of candidates to each query's best."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if queries.num_rows and candidates.num_rows:
            own, ids = (t.column("id").to_numpy() for t in (queries, candidates))
            order = np.argsort(ids, kind="stable")
            ids = ids[order]
            asked, given = (_matrix(t.column("vector").combine_chunks()) for t in (queries, candidates))
            given, parts = given[order], []
            for first in range(0, len(own), 256):
                part = asked[first:first + 256]
                near = np.round(part @ given.T, 12)
                near[own[first:first + 256, None] == ids] = -np.inf
                if len(ids) > k:
                    least = np.partition(near, len(ids) - k, axis=1)[:, len(ids) - k, None]
                    above, equal = near > least, near == least
                    chosen = above | equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
                else:
                    chosen = np.ones(near.shape, bool)
                row, column = np.nonzero(chosen & np.isfinite(near))
                parts.append((own[first + row], ids[column], (part[row] * given[column]).sum(axis=1)))
            out = [np.concatenate(x) for x in zip(*parts)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], out)))
    return run


def _scored(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each query within each pair of blocks of a bucket."""
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))
    # One row per signed axis and table.
    sizes = F.broadcast(blocks(queries, "_q").join(blocks(candidates, "_c"), "bucket"))
    own = F.pmod(F.xxhash64("id"), F.lit(1 << 30))

    def dealt(rows: DataFrame, split: str, copied: str) -> DataFrame:
        # The aliases tell queries from candidates, which may stem from the same columns.
        return (rows.join(sizes, "bucket").withColumn(split, (own % F.col(split)).cast("int"))
                .withColumn(copied, F.explode(F.sequence(F.lit(0), F.col(copied) - 1)))
                .select(*(F.col(c).alias(c) for c in ("bucket", "_q", "_c", "id", "vector"))))
    key = ["bucket", "_q", "_c"]
    return (dealt(queries, "_q", "_c").groupBy(*key).cogroup(dealt(candidates, "_c", "_q").groupBy(*key))
            .applyInArrow(_best(k), "query_id long, vec_id long, score double"))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding", tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row.

    ``is_query`` marks the rows to search for; every other row of ``vectors`` is a candidate.
    ``score`` is the inner product in double precision; equal scores go by the smaller id. Vectors that
    are null, zero, of another length than most (the longer of equally frequent ones), or hold a null or non-finite value take
    no part. Rows with the same id are not neighbours of each other and fill one place.
    """
    plain = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("asked"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = plain.where(F.col("id").isNotNull() & fine).withColumn("_norm", norm).where("_norm > 0")
    common = usable.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("_norm").alias("longest"), F.min("_norm").alias("shortest")).orderBy(
        F.desc("rows"), F.desc("width")).first()
    width, _, longest, shortest = common or (0, 0, None, None)
    usable = usable.where(F.size("vector") == width).drop("_norm")
    longest = longest or 1.0
    level = (shortest or longest) >= longest * (1 - 1e-6)
    schema = f"id long, vector {usable.schema['vector'].dataType.simpleString()}, buckets array<int>"

    def filed(rows: DataFrame, count: int) -> DataFrame:
        return (rows.select("id", "vector").mapInArrow(_buckets(count, longest, level, tables), schema)
                .select("id", "vector", F.explode("buckets").alias("bucket")))
    queries = usable.where("asked")
    found = cut_lineage(_top(_scored(filed(queries, probes), filed(usable, 1), k), k))
    short = (queries.select("id").distinct().join(
        found.select(F.col("query_id").alias("id"), F.size("best").alias("count")), "id", "left")
        .where(F.coalesce("count", F.lit(0)) < k).select("id"))
    if not short.isEmpty():
        everywhere = F.lit(0).alias("bucket")
        rest = _top(_scored(queries.join(short, "id").select("id", "vector", everywhere),
                            usable.select("id", "vector", everywhere), k), k)
        found = found.join(short.withColumnRenamed("id", "query_id"), "query_id", "left_anti").union(rest)
    return found.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.less")).alias("score"))


def _top(scored: DataFrame, k: int) -> DataFrame:
    """``query_id, best``: up to k neighbours as an array, nearest first."""
    once = scored.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    near = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("less"), "vec_id")))
    return once.groupBy("query_id").agg(F.slice(near, 1, k).alias("best"))
