"""Connected components of a graph whose edges stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component_id`` of every vertex of ``links(a, b)`` but the smallest of each component.

    ``component_id`` is the component's smallest vertex. Alternates two steps until
    every component is a star around it. The first hangs the larger neighbours of
    each vertex on its smallest neighbour, the second its smaller ones; both keep
    the components. A vertex with very many neighbours is only pre-aggregated and
    joined, never gathered. Repeated edges, loops and an empty table are fine; null
    ends are left out.
    """
    edges = stored(links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    while not _only_stars(edges):
        both = _both_ways(edges)
        least = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
        large = (both.join(least, "x").where("y > x and y != m")
                 .select(F.col("y").alias("v"), F.col("m").alias("u")))
        hung = large.join(large.groupBy("v").agg(F.min("u").alias("m")), "v")
        edges = stored(hung.select("v", F.col("m").alias("u")).union(
            hung.where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))).distinct())
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component_id"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("u", "v")).toDF("x", "y")


def _only_stars(edges: DataFrame) -> bool:
    """Whether every vertex has either one smaller neighbour or only larger ones."""
    sides = _both_ways(edges).groupBy("x").agg(F.count_if(F.expr("y < x")).alias("smaller"), F.count(F.lit(1)).alias("n"))
    return sides.where("smaller > 0 and n > 1").count() == 0
