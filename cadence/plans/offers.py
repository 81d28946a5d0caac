"""Seasonal product rules put to use: offers per customer, and a check of old rules on new orders."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.columns import season_of_month
from cadence.operators import baskets as bk
from cadence.operators import containment, joins
from cadence.session import checkpoint_dir, cut_lineage
from cadence.sources.sinks import write_table
from cadence.sources.warehouse import Warehouse


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _newest_day(fact: DataFrame) -> dt.date | None:
    return fact.agg(F.max(F.to_date("order_date"))).first()[0]


def owned_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer the sorted product names whose quantities, over all their lines, sum above zero."""
    names = products.select(F.col("product_key").cast("long").alias("product_key"), F.col("english_product_name").alias("item"))
    bought = (fact.select(F.col("customer_key").cast("long").alias("customer_key"),
                          F.col("product_key").cast("long").alias("product_key"), "order_quantity")
              .join(names, "product_key").groupBy("customer_key", "item").agg(F.sum("order_quantity").alias("quantity")))
    return (bought.where("quantity > 0").groupBy("customer_key")
            .agg(F.array_sort(F.collect_list("item")).alias("items")))


def customer_recommendations_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to three products per customer, from the rules of the season that comes next.

    That is the season of the day after the newest order. Writes ``<out>/recommendations``;
    without ``out_dir`` in a new folder below the cluster's checkpoint folder.
    """
    out = out_dir or _new_folder(spark, "recommendations")
    warehouse = Warehouse(spark, base_dir)
    newest = _newest_day(warehouse.sales)
    tomorrow = F.lit(newest + dt.timedelta(days=1) if newest else None).cast("date")
    lines = joins.basket_lines(warehouse.sales, warehouse.products, warehouse.dates)
    coming = lines.where(season_of_month(F.month("order_day")) == season_of_month(F.month(tomorrow)))
    rules = cut_lineage(bk.counted_rules(bk.frequent_itemsets(bk.seasonal_baskets(coming))))
    owned = cut_lineage(owned_products(warehouse.sales, warehouse.products))
    found = cut_lineage(containment.recommendations(owned, rules))
    write_table(found, f"{out}/recommendations")
    return found


def rule_backtest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      min_support: float = bk.MIN_SUPPORT, min_confidence: float = bk.MIN_CONFIDENCE,
                      judged_days: int = 365) -> DataFrame:
    """Rules of earlier years with their measures in the last ``judged_days`` days of orders.

    ``later_support`` is null for a season without later baskets, and a later ratio is null
    where its divisor never occurs. Writes the rules that still hold to ``<out>/rules``, one
    folder per season.
    """
    out = out_dir or _new_folder(spark, "rule-backtest")
    warehouse = Warehouse(spark, base_dir)
    newest = _newest_day(warehouse.sales)
    lines = joins.basket_lines(warehouse.sales, warehouse.products, warehouse.dates)
    judged = F.col("order_day") > F.lit(newest - dt.timedelta(days=judged_days) if newest else None).cast("date")
    rules = cut_lineage(bk.association_rules(
        bk.frequent_itemsets(bk.seasonal_baskets(lines.where(~judged)), min_support), min_confidence))
    later = cut_lineage(bk.seasonal_baskets(lines.where(judged)))

    whole = F.array_sort(F.concat("antecedents", "consequents"))
    sides = rules.withColumn("together", whole)
    sets = sides.select("season", F.explode(F.array("antecedents", "consequents", "together")).alias("given"))
    counts = cut_lineage(containment.contained_counts(later, sets))

    def counted(side: str) -> DataFrame:
        return counts.select("season", F.col("given").alias(side), F.col("count").alias(f"{side}_count"))

    sizes = later.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    found = sides.join(F.broadcast(sizes), "season", "left")  # at most four seasons
    for side in ("antecedents", "consequents", "together"):
        found = found.join(counted(side), ["season", side], "left")
    n, a, c, both = (F.col(x).cast("double") for x in ("n", "antecedents_count", "consequents_count", "together_count"))
    found = found.select(
        "season", "antecedents", "consequents", "support", "confidence", "lift",
        F.try_divide(both, n).alias("later_support"), F.when(n.isNotNull(), F.try_divide(both, a)).alias("later_confidence"),
        F.try_divide(both * n, a * c).alias("later_lift"))
    holds = (F.col("later_support") >= min_support) & (F.col("later_confidence") >= min_confidence)
    found = cut_lineage(found.withColumn("holds", F.coalesce(holds, F.lit(False))))
    write_table(found.where("holds"), f"{out}/rules", partition_by=("season",))
    return found
