"""Market-basket analysis by season: baskets, frequent item sets and rules.

A basket is one (season, order) and holds the products whose summed quantity
in it is positive; a basket emptied by a return still counts in the support
denominator. Item sets are mined with MLlib's parallel FP-growth in a single
run for all seasons (items carry their season, so no set mixes seasons), and
rules are every split of a frequent set into antecedent and consequent,
including consequents of several items.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import SEASONS, season_of_month
from cadence.session import cut_lineage
from cadence.sources.warehouse import bounded_broadcast

MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.3
LABEL_SEPARATOR = ", "
#: Frequent item sets per season are few (the threshold is relative); their
#: table is broadcast to the rule joins behind this row check.
MAX_ITEMSETS = 50_000


def with_season(lines: DataFrame, date_col: str = "order_day") -> DataFrame:
    """Add ``season`` from the month of ``date_col``; undated lines drop out."""
    return (lines.where(F.col(date_col).isNotNull())
            .withColumn("season", season_of_month(F.month(F.col(date_col)))))


def seasonal_baskets(lines: DataFrame, item_col: str = "product_name") -> DataFrame:
    """(season, order_id, items): items with positive net quantity, sorted.

    Quantities are first summed per (season, order, item), partially
    combined before the shuffle; the list per basket is then bounded by the
    number of distinct products.
    """
    net = (with_season(lines)
           .groupBy("season", "order_id", F.col(item_col).alias("item"))
           .agg(F.sum("quantity").alias("q")))
    return (net.groupBy("season", "order_id")
            .agg(F.array_sort(F.collect_set(F.when(F.col("q") > 0, F.col("item"))))
                 .alias("items")))


def basket_stats(lines: DataFrame, item_col: str = "product_name") -> DataFrame:
    """Baskets, distinct items (any quantity) and lines per season, plus ``All``.

    Lines are first counted per season and order and per season and item, combined map-side;
    all figures come from these two smaller tables.
    """
    seasoned = with_season(lines).withColumn("item", F.col(item_col))
    orders = seasoned.groupBy("season", "order_id").agg(F.count(F.lit(1)).alias("lines"))
    items = seasoned.where("item is not null").select("season", "item").distinct()
    per_season = orders.groupBy("season").agg(F.count("order_id").alias("baskets"), F.sum("lines").alias("lines")).join(
        items.groupBy("season").agg(F.count(F.lit(1)).alias("items")), "season", "left")
    # An order with a return in another season counts once overall.
    overall = orders.groupBy("order_id").agg(F.sum("lines").alias("lines")).agg(
        F.count("order_id").alias("baskets"), F.sum("lines").alias("lines")).join(
        items.select("item").distinct().agg(F.count(F.lit(1)).alias("items")))
    return per_season.unionByName(overall.withColumn("season", F.lit("All"))).select(
        "season", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("baskets", "items", "lines")])


def _season_sizes(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("season").agg(F.count(F.lit(1)).alias("n"))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT,
                      num_partitions: int | None = None) -> DataFrame:
    """(season, items, size, support, count) with ``support >= min_support``.

    Support is the share of the season's baskets, empty ones included. Each season is mined
    at its own threshold, slightly lowered so that float rounding cannot drop a set
    sitting exactly on it; the share is then checked exactly. A season with few
    baskets so never lowers the threshold of the others.
    """
    schema = "season string, items array<string>, size int, support double, count long"
    result = baskets.sparkSession.createDataFrame([], schema)
    for row in _season_sizes(baskets).collect():
        miner = FPGrowth(itemsCol="items", minSupport=max(min_support - 1e-9, 0.0), minConfidence=1.0)
        if num_partitions:
            miner = miner.setNumPartitions(num_partitions)
        own = baskets.where(F.col("season").eqNullSafe(F.lit(row["season"]))).select("items")
        support = F.col("freq") / F.lit(row["n"])
        result = result.union(
            miner.fit(own).freqItemsets.where(support >= min_support)
            .select(F.lit(row["season"]).alias("season"), F.array_sort("items").alias("items"),
                    F.size("items").cast("int").alias("size"), support.alias("support"),
                    F.col("freq").cast("long").alias("count")))
    # The miner's output is an uncached lineage; keep one reliable copy so
    # that rule generation and reports do not mine again.
    return cut_lineage(result)


RULE_COLUMNS = ["season", "antecedents", "consequents", "antecedent_support", "consequent_support",
                "support", "confidence", "lift"]


def association_rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE
                      ) -> DataFrame:
    """Every rule A -> C from a frequent set S = A ∪ C, with confidence filter."""
    return counted_rules(itemsets, min_confidence).select(RULE_COLUMNS)


def counted_rules(itemsets: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules with the basket counts behind their measures (``count``, ``antecedent_count``, ``consequent_count``).

    Each set of size k yields its 2^k - 2 splits; the supports of both sides
    come from the item-set table itself (subsets of frequent sets are
    frequent), joined back on (season, items).
    """
    sets = itemsets.where(F.col("size") >= 2)
    masks = F.sequence(F.lit(1), F.expr("CAST(pow(2, size) AS INT) - 2"))
    split = sets.select("season", F.col("items").alias("_all"), "support", "count",
                        F.explode(masks).alias("_mask"))

    def side(bit: int) -> Column:
        return F.expr(f"filter(_all, (x, i) -> ((_mask >> i) & 1) = {bit})")

    split = split.select("season", "support", "count", side(1).alias("antecedents"),
                         side(0).alias("consequents"))
    lookup = bounded_broadcast(itemsets.select("season", "items", "support", "count"), MAX_ITEMSETS)

    def known(name: str) -> DataFrame:
        return lookup.select("season", F.col("items").alias(f"{name}s"), F.col("support").alias(f"{name}_support"),
                             F.col("count").alias(f"{name}_count"))

    rules = (split.join(known("antecedent"), ["season", "antecedents"])
             .join(known("consequent"), ["season", "consequents"]))
    s, a, c = F.col("support"), F.col("antecedent_support"), F.col("consequent_support")
    return (rules.withColumn("confidence", s / a)
            .where(F.col("confidence") >= min_confidence)
            .withColumn("lift", s / (a * c))
            .select(*RULE_COLUMNS, "count", "antecedent_count", "consequent_count"))


def rule_metrics(rules: DataFrame) -> DataFrame:
    """The further interest measures written alongside each rule."""
    s, a, c = F.col("support"), F.col("antecedent_support"), F.col("consequent_support")
    conf = F.col("confidence")
    leverage = s - a * c
    zhang_den = F.greatest(s * (1 - a), a * (c - s))
    return rules.select(
        "season", "antecedents", "consequents",
        leverage.alias("leverage"),
        F.when(conf != 1, (1 - c) / (1 - conf)).alias("conviction"),
        F.when(zhang_den != 0, leverage / zhang_den).otherwise(0.0).alias("zhangs_metric"),
        F.when(c != 1, (conf - c) / (1 - c)).otherwise(0.0).alias("certainty"),
        (s / (a + c - s)).alias("jaccard"),
        ((s / a + s / c) / 2).alias("kulczynski"),
        F.lit(1.0).alias("representativity"))


def _labelled(rules: DataFrame) -> DataFrame:
    return (rules.withColumn("_ante", F.array_join("antecedents", LABEL_SEPARATOR))
            .withColumn("_cons", F.array_join("consequents", LABEL_SEPARATOR)))


def _rule_order() -> Window:
    return Window.partitionBy("season").orderBy(
        F.col("lift").desc(), F.col("confidence").desc(),
        F.col("_ante").asc(), F.col("_cons").asc())


def top_rules(rules: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rules of each season by lift, then confidence, then labels."""
    ranked = _labelled(rules).withColumn("rank", F.row_number().over(_rule_order()))
    return ranked.where(F.col("rank") <= n).select(
        "season", F.col("rank").cast("int"),
        F.concat("_ante", F.lit(" -> "), "_cons").alias("rule_label"),
        "support", "confidence", "lift")


def rule_edges(rules: DataFrame, min_confidence: float = 0.5, n: int = 20) -> DataFrame:
    """Edges antecedent -> consequent weighted by lift: confident rules, first ``n``."""
    ranked = (_labelled(rules.where(F.col("confidence") >= min_confidence))
              .withColumn("_rank", F.row_number().over(_rule_order())))
    return ranked.where(F.col("_rank") <= n).select(
        "season", F.col("_ante").alias("source"), F.col("_cons").alias("target"),
        F.col("lift").alias("weight"), "confidence")


def seasonal_rule_summary(rules: DataFrame) -> DataFrame:
    """Rule count and mean confidence, lift and support for each of the four seasons."""
    spark = rules.sparkSession
    seasons = spark.createDataFrame([(s,) for s in SEASONS], "season string")
    per = rules.groupBy("season").agg(
        F.count(F.lit(1)).alias("rules"), F.avg("confidence").alias("mean_confidence"),
        F.avg("lift").alias("mean_lift"), F.avg("support").alias("mean_support"))
    return seasons.join(per, "season", "left").select(
        "season", F.coalesce("rules", F.lit(0)).cast("long").alias("rules"),
        "mean_confidence", "mean_lift", "mean_support")


def item_correlation(baskets: DataFrame, lines: DataFrame, top: int = 20,
                     item_col: str = "product_name") -> DataFrame:
    """Phi coefficient of presence between each season's ``top`` most frequent items.

    Each basket becomes a bitmask over the season's top items; masks are
    counted (partially combined) and every pair count is read off the mask
    table, so no pairs are generated inside baskets.
    """
    if top > 62:
        raise ValueError("top must be at most 62 (one bit per item in a long)")
    universe = with_season(lines).select("season", F.col(item_col).alias("item")).distinct()
    present = (baskets.select("season", "order_id", F.explode("items").alias("item"))
               .groupBy("season", "item").agg(F.count(F.lit(1)).alias("n_x")))
    counted = (universe.join(present, ["season", "item"], "left")
               .withColumn("n_x", F.coalesce("n_x", F.lit(0))))
    w = Window.partitionBy("season").orderBy(F.col("n_x").desc(), F.col("item").asc())
    ranked = counted.withColumn("idx", F.row_number().over(w) - 1).where(F.col("idx") < top)
    # At most ``top`` rows per season: read once and reused by three joins.
    ranked = F.broadcast(baskets.sparkSession.createDataFrame(
        [(r["season"], r["item"], r["n_x"], r["idx"]) for r in ranked.collect()],
        "season string, item string, n_x long, idx int"))
    masks = (baskets.select("season", "order_id", F.explode("items").alias("item"))
             .join(ranked.select("season", "item", "idx"), ["season", "item"])
             .groupBy("season", "order_id")
             .agg(F.sum(F.expr("shiftleft(CAST(1 AS BIGINT), idx)")).alias("mask"))
             .groupBy("season", "mask").agg(F.count(F.lit(1)).alias("baskets")))
    pair_cols = []
    for i in range(top):
        for j in range(i + 1, top):
            both = (1 << i) | (1 << j)
            pair_cols.append(F.sum(F.when(F.col("mask").bitwiseAND(both) == both,
                                          F.col("baskets")).otherwise(0))
                             .alias(f"p_{i}_{j}"))
    pair_counts = masks.groupBy("season").agg(*pair_cols)
    names = [f"p_{i}_{j}" for i in range(top) for j in range(i + 1, top)]
    long = (pair_counts.unpivot(["season"], names, "pair", "n_ab")
            .withColumn("i", F.split("pair", "_")[1].cast("int"))
            .withColumn("j", F.split("pair", "_")[2].cast("int")))
    sizes = _season_sizes(baskets)
    xi = ranked.select("season", F.col("idx").alias("i"), F.col("item").alias("item_i"),
                       F.col("n_x").alias("n_i"))
    xj = ranked.select("season", F.col("idx").alias("j"), F.col("item").alias("item_j"),
                       F.col("n_x").alias("n_j"))
    joined = (xi.join(xj, "season").where(F.col("i") < F.col("j"))
              .join(long.select("season", "i", "j", "n_ab"), ["season", "i", "j"], "left")
              .join(F.broadcast(sizes), "season")
              .withColumn("n_ab", F.coalesce("n_ab", F.lit(0))))
    n = F.col("n").cast("double")
    na, nb = F.col("n_i").cast("double"), F.col("n_j").cast("double")
    den = F.sqrt(na * (n - na) * nb * (n - nb))
    phi = F.when(den != 0, (n * F.col("n_ab") - na * nb) / den)
    first = F.col("item_i") < F.col("item_j")
    return joined.select(
        "season",
        F.when(first, F.col("item_i")).otherwise(F.col("item_j")).alias("item_a"),
        F.when(first, F.col("item_j")).otherwise(F.col("item_i")).alias("item_b"),
        phi.alias("phi"))
