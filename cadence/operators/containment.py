"""Which of many given item sets does each holder contain? A join without holder × set pairs.

A holder that contains a set also holds the set's rarest item. Sets are therefore looked up
by that item alone, and the few that meet are compared in full. Both uses here, offers for
customers and item sets counted in other baskets, only differ in what they keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import SEASONS, exact_ratio
from cadence.sources.warehouse import bounded_broadcast

#: Given sets sent to every executor; more are joined by a shuffle.
MAX_SENT_SETS = 50_000


def contained_sets(holders: DataFrame, sets: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``holders`` joined with every row of ``sets`` whose ``given`` items it holds.

    ``holders`` has an array ``items`` of distinct items, ``sets`` a non-empty array ``given``;
    ``keys`` are columns that must agree as well. All columns of both are kept.
    """
    held = holders.select(*keys, F.explode("items").alias("item")).groupBy(*keys, "item").agg(
        F.count(F.lit(1)).alias("holders"))
    numbered = sets.withColumn("_set", F.struct(*[F.col(k) for k in keys], "given"))
    # An item that nobody holds makes its set impossible, so no holder may find it: it counts as rarest.
    items = numbered.select("_set", *keys, F.explode("given").alias("item")).distinct().join(held, [*keys, "item"], "left")
    rarest = items.groupBy("_set").agg(F.min(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "item")).alias("rarest"))
    looked_up = bounded_broadcast(numbered.join(rarest, "_set").select(
        *sets.columns, F.col("rarest.item").alias("_item")), MAX_SENT_SETS)
    return (holders.withColumn("_item", F.explode("items")).join(looked_up, [*keys, "_item"])
            .where(F.size(F.array_except("given", "items")) == 0).drop("_item"))


def contained_counts(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    """``season, given, count``: baskets of the season holding each distinct given set; 0 if none does."""
    wanted = sets.select("season", "given").distinct()
    found = (contained_sets(baskets.select("season", "items"), wanted, ("season",))
             .groupBy("season", "given").agg(F.count(F.lit(1)).alias("count")))
    return wanted.join(found, ["season", "given"], "left").select(
        "season", "given", F.coalesce("count", F.lit(0)).alias("count"))


def seasonal_bundles(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Frequent sets of two or more items with their share in all other seasons, and how clear the difference is.

    ``itemsets`` comes from :func:`baskets.frequent_itemsets`. Sets are counted in other seasons even
    where they are rare there. ``z_score`` is that of two pooled proportions.
    """
    bundles = itemsets.where("size >= 2").select("season", F.col("items").alias("given"), "count")
    seasons = F.array(*map(F.lit, SEASONS))
    elsewhere = contained_counts(baskets, bundles.select("given").distinct().withColumn("season", F.explode(seasons)))
    sizes = F.broadcast(baskets.groupBy("season").agg(F.count(F.lit(1)).alias("n")))  # at most four rows
    totals = sizes.agg(F.sum("n").alias("_all"))
    counted = elsewhere.groupBy("given").agg(F.sum("count").alias("everywhere"))
    found = bundles.join(counted, "given").join(sizes, "season").join(F.broadcast(totals))
    n, m = F.col("n").cast("double"), (F.col("_all") - F.col("n")).cast("double")
    s, o = F.col("count") / n, F.try_divide(F.col("everywhere") - F.col("count"), m)
    p = F.col("everywhere") / F.col("_all")
    spread = F.sqrt(p * (1 - p) * (1 / n + F.try_divide(F.lit(1.0), m)))
    return found.select("season", F.col("given").alias("items"), s.alias("support"), o.alias("other_support"),
                        F.try_divide(s, o).alias("ratio"), F.try_divide(s - o, spread).alias("z_score"))


def recommendations(owned: DataFrame, rules: DataFrame, most: int = 3) -> DataFrame:
    """At most ``most`` products per customer that go with what they own.

    ``owned`` has one row per customer with the array ``items``; ``rules`` come from
    :func:`baskets.counted_rules` for one season and count if they have a single consequent.
    A product's strongest applying rule speaks for it: highest lift, then highest confidence
    (compared as exact fractions), then the lowest label of its antecedents.
    """
    single = rules.where(F.size("consequents") == 1)
    sides = F.col("antecedent_count").cast("decimal(19, 0)") * F.col("consequent_count").cast("decimal(19, 0)")
    offers = single.select(
        F.col("antecedents").alias("given"), F.col("consequents")[0].alias("product"), "lift", "confidence",
        exact_ratio(F.col("count"), sides).alias("by_lift"),
        exact_ratio(F.col("count"), F.col("antecedent_count")).alias("by_confidence"),
        F.array_join("antecedents", ", ").alias("label"))
    applying = contained_sets(owned, offers).where(~F.array_contains("items", F.col("product")))
    falling = [(-F.col(f"{by}.part{i}")).alias(f"{by}{i}") for by in ("by_lift", "by_confidence") for i in range(3)]
    strongest = applying.groupBy("customer_key", "product").agg(F.min(F.struct(
        *falling, "label", F.col("given").alias("because"), "lift", "confidence")).alias("best"))
    # A customer has at most one row per product, so the ranking needs no more than a customer's rows.
    order = F.struct(*[F.col(f"best.{by}{i}") for by in ("by_lift", "by_confidence") for i in range(3)], F.col("product"))
    ranked = strongest.groupBy("customer_key").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        order.alias("order"), "product", "best.because", "best.lift", "best.confidence"))), 1, most).alias("offers"))
    return (ranked.select("customer_key", F.posexplode("offers").alias("pos", "offer"))
            .select("customer_key", (F.col("pos") + 1).cast("int").alias("rank"), "offer.product", "offer.because",
                    "offer.lift", "offer.confidence"))
