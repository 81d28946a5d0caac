"""Global order without a single-task sort.

A window with no ``PARTITION BY`` runs in one task, which does not survive a large input.
Running totals here have two levels instead. Rows are range-partitioned on the full order, so
every partition holds one stretch of it. Each partition's totals, one small row, give the
total before it, and a window inside the partition adds the rest. Bounds come from Spark's own
range partitioner, totals stay a DataFrame, and neither groups nor rows have a limit.

Exact quantiles first narrow the search. An approximate sketch has a known rank error, so it
gives a short range of values that must hold the wanted ranks. Values outside all ranges are
only counted, and running totals cover the few inside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.session import cut_lineage
from cadence.sources.warehouse import bounded_broadcast

#: The sketch's ranks are off by at most one in so many.
SKETCH_ACCURACY = 10_000
#: Ranges reach ten times that error to both sides, which covers merged sketches and neighbouring ranks.
RANGE_MARGIN = 10 / SKETCH_ACCURACY
#: Groups of up to so many values are ranked whole; beyond, the margin spans 100 ranks or more.
WHOLE_GROUP = 100_000
#: Ranges (one row per group) sent to every executor; more are joined by a shuffle.
MAX_SENT_GROUPS = 50_000


def running_totals(df: DataFrame, order_col: str, weight_cols: Sequence[str],
                   group_cols: Sequence[str] = (), descending: bool = False,
                   prefix: str = "before_", total_prefix: str | None = None) -> DataFrame:
    """Add ``<prefix><w>``: the sum of ``w`` over earlier rows of the same group.

    Rows are ordered by ``order_col`` (ascending, or descending when asked), which must be
    unique within a group; "earlier" is strict, so the first row of a group gets 0. With
    ``total_prefix``, ``<total_prefix><w>`` is the sum over the whole group. Rows whose group
    is null are left out.
    """
    groups = list(group_cols)
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    # Range bounds are sampled anew whenever a plan runs, so the rows are kept with their stretch.
    dealt = cut_lineage(df.repartitionByRange(*groups, order).withColumn("_stretch", F.spark_partition_id()))
    sums = dealt.groupBy(*groups, "_stretch").agg(*[F.sum(w).alias(w) for w in weight_cols])
    every = Window.partitionBy(*groups)
    stretches_before = every.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(w).over(stretches_before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols]
    if total_prefix is not None:
        known += [F.sum(w).over(every).alias(f"{total_prefix}{w}") for w in weight_cols]
    rows_before = (Window.partitionBy(*groups, "_stretch").orderBy(order)
                   .rowsBetween(Window.unboundedPreceding, -1))
    joined = dealt.join(sums.select(*groups, "_stretch", *known), [*groups, "_stretch"])
    return joined.withColumns({
        f"{prefix}{w}": F.col(f"_off_{w}") + F.coalesce(F.sum(w).over(rows_before), F.lit(0)) for w in weight_cols
    }).drop("_stretch", *[f"_off_{w}" for w in weight_cols])


def with_position(df: DataFrame, order_col: str, position_col: str = "position") -> DataFrame:
    """Add the 0-based position of each row in ``order_col`` order."""
    return global_rank(df, [F.col(order_col).asc()], position_col).withColumn(position_col, F.col(position_col) - 1)


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float],
                    names: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles, as pandas' and DuckDB's ``linear`` method.

    For each probability ``p`` the value at 0-based position ``p·(n-1)`` among
    the sorted non-null values (repeats counted), interpolating between the
    two neighbouring ranks. Returns one row per group with ``n`` and one column
    per name; a group without values is absent. The input is read twice; the result is kept.
    """
    groups = list(group_cols)
    column = F.col(value) if isinstance(value, str) else value
    values = df.select(*groups, column.cast("double").alias("value")).where(F.col("value").isNotNull())
    ends = [min(max(p + side * RANGE_MARGIN, 0.0), 1.0) for p in probs for side in (-1, 1)]
    sketches = cut_lineage(values.groupBy(*groups).agg(
        (F.count(F.lit(1)) <= WHOLE_GROUP).alias("_whole"),
        F.percentile_approx("value", ends, SKETCH_ACCURACY).alias("_ends")))
    ranges = bounded_broadcast(sketches, MAX_SENT_GROUPS)
    near = values.join(ranges, groups) if groups else values.join(ranges)
    v = F.col("value")
    inside = F.col("_whole")
    for i in range(len(probs)):
        inside = inside | v.between(F.col("_ends")[2 * i], F.col("_ends")[2 * i + 1])
    # A value outside is counted right behind the nearest end of a range below it.
    at = F.when(inside, F.struct(v.alias("value"), F.lit(False).alias("outside"))).otherwise(F.struct(
        F.array_max(F.filter("_ends", lambda end: end < v)).alias("value"), F.lit(True).alias("outside")))
    counts = near.groupBy(*groups, at.alias("at")).agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_totals(counts, "at", ["rows"], groups, total_prefix="n_").withColumnRenamed("n_rows", "n")

    start, end = F.col("before_rows"), F.col("before_rows") + F.col("rows")
    aggs = [F.first("n").alias("n")]
    for p, name in zip(probs, names):
        position = F.lit(float(p)) * (F.col("n") - 1).cast("double")
        for side, rank in (("lo", F.floor(position)), ("hi", F.ceil(position))):
            aggs.append(F.max(F.when((start <= rank) & (rank < end), F.col("at"))).alias(f"_{side}_{name}"))
        aggs.append(F.first(position - F.floor(position)).alias(f"_part_{name}"))

    def found(side: str, name: str) -> Column:
        at = F.col(f"_{side}_{name}")
        return F.when(at["outside"], F.raise_error(F.lit("a quantile lies outside its sketched range"))).otherwise(at["value"])

    return cut_lineage(ranked.groupBy(*groups).agg(*aggs).select(*groups, "n", *[
        (found("lo", name) + F.col(f"_part_{name}") * (found("hi", name) - found("lo", name))).alias(name)
        for name in names]))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """1-based rank in a total order over several columns, computed distributedly.

    Rows are range-partitioned on the full order (so even a value shared by
    many rows is split by the later columns), sorted within partitions and
    numbered; the numbered rows are checkpointed once so that every later use
    sees the same partitioning, and the per-partition row counts (one row per
    partition) become offsets. ``order`` must be a total order.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                          F.min("_mid").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(rank_col, F.col("_off") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_off"))
