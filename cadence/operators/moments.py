"""Per-column statistics over many columns as one grouped aggregate.

An aggregate with one set of buffers per column grows past the width that
whole-stage code generation accepts once a table has a few dozen features,
and then runs interpreted. Here each row is turned into one (name, value)
row per column and aggregated by name instead. The partial aggregate
runs map-side with one group per column, so only a handful of rows per task
cross the shuffle, whatever the table size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import pearson_r


def pair_rows(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(feature_a, feature_b, x, y): one row per input row and column pair."""
    structs = [F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                        F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
               for a, b in pairs]
    return df.select(F.inline(F.array(*structs)))


def pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """(feature_a, feature_b, r) for each pair; r is null for a constant side."""
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "feature_a string, feature_b string, r double")
    return (pair_rows(df, pairs).groupBy("feature_a", "feature_b")
            .agg(pearson_r(F.col("x"), F.col("y")).alias("r")))


def column_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(*keep, feature, value): every column's value as a double, one row per column."""
    return (df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot(list(keep), list(cols), "feature", "value"))


def column_moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Per column: (mean, population sd, population variance) of the non-null values.

    One small row per column comes back to the driver; a column without
    values maps to ``(None, None, None)``.
    """
    if not cols:
        return {}
    rows = (column_values(df, cols).groupBy("feature")
            .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"),
                 F.var_pop("value").alias("var"))
            .collect())
    found = {r["feature"]: (r["mean"], r["sd"], r["var"]) for r in rows}
    return {c: found.get(c, (None, None, None)) for c in cols}


@dataclass(frozen=True)
class PairMoments:
    """Centred moments of a column and a label over the rows where the column has a value; two add up."""

    n: int
    mean: float
    label_mean: float
    squares: float
    label_squares: float
    products: float

    def __add__(self, other: "PairMoments") -> "PairMoments":
        n = self.n + other.n
        x, y = other.mean - self.mean, other.label_mean - self.label_mean
        weight = self.n * other.n / n
        return PairMoments(n, self.mean + x * other.n / n, self.label_mean + y * other.n / n,
                           self.squares + other.squares + weight * x * x,
                           self.label_squares + other.label_squares + weight * y * y,
                           self.products + other.products + weight * x * y)

    @property
    def sd(self) -> float:
        """Population standard deviation of the column."""
        return math.sqrt(self.squares / self.n)

    @property
    def r(self) -> float | None:
        """Pearson correlation with the label, null if either is constant."""
        spread = math.sqrt(self.squares * self.label_squares)
        return self.products / spread if spread > 0 else None


def nested_moments(df: DataFrame, cols: Sequence[str], label: str, part: str) -> dict[int, dict[str, PairMoments]]:
    """Moments of every column over all rows with ``part`` up to each value, from one pass.

    Parts are few whole numbers. Each is aggregated once, one small row per part and column, and
    the moments of a longer window add those of the next part to the shorter one's.
    """
    x, y = F.col("value"), F.col("_y")
    rows = (column_values(df.withColumn("_y", F.col(label).cast("double")), cols, [part, "_y"]).where(x.isNotNull())
            .groupBy(part, "feature").agg(
                F.count(x).alias("n"), F.avg(x).alias("mean"), F.avg(y).alias("label_mean"), F.var_pop(x).alias("x2"),
                F.var_pop(y).alias("y2"), F.covar_pop(x, y).alias("xy")).collect())
    found, window = {}, {}
    for k in sorted({r[part] for r in rows}):
        for r in (r for r in rows if r[part] == k):
            own = PairMoments(r["n"], r["mean"], r["label_mean"], r["n"] * r["x2"], r["n"] * r["y2"], r["n"] * r["xy"])
            window[r["feature"]] = window[r["feature"]] + own if r["feature"] in window else own
        found[k] = dict(window)
    return found
