"""Seasonal association rules: queries over one warehouse and the batch job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import baskets as bk
from cadence.operators import containment, joins
from cadence.session import checkpoint_dir, cut_lineage
from cadence.sources.sinks import write_table
from cadence.sources.warehouse import Warehouse


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return joins.basket_lines(wh.sales, wh.products, wh.dates)


def seasonal_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.seasonal_baskets(_lines(spark, base_dir))


def basket_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.basket_stats(_lines(spark, base_dir))


def frequent_itemsets(spark: SparkSession, base_dir: str,
                      min_support: float = bk.MIN_SUPPORT) -> DataFrame:
    sets = bk.frequent_itemsets(seasonal_baskets(spark, base_dir), min_support)
    return sets.select("season", "items", "size", "support")


def seasonal_rules(spark: SparkSession, base_dir: str, min_support: float = bk.MIN_SUPPORT,
                   min_confidence: float = bk.MIN_CONFIDENCE) -> DataFrame:
    """All rules of every season (no files written)."""
    sets = bk.frequent_itemsets(seasonal_baskets(spark, base_dir), min_support)
    return bk.association_rules(sets, min_confidence)


def seasonal_rules_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       min_support: float = bk.MIN_SUPPORT,
                       min_confidence: float = bk.MIN_CONFIDENCE) -> DataFrame:
    """Mine the rules of each season and write them, with basket counts.

    Writes ``<out>/rules/season=<S>/`` (one CSV per season, item sets joined
    as text, all interest measures) and ``<out>/basket_stats/``. Without
    ``out_dir`` the outputs go to a new folder under the cluster's checkpoint
    folder. Returns the rules table.
    """
    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/seasonal-rules-{uuid.uuid4().hex}"
    lines = _lines(spark, base_dir)
    baskets = bk.seasonal_baskets(lines).persist()
    rules = bk.association_rules(bk.frequent_itemsets(baskets, min_support),
                                 min_confidence).persist()
    metrics = bk.rule_metrics(rules)
    full = rules.join(metrics, ["season", "antecedents", "consequents"])
    write_table(full.repartition("season"), f"{out}/rules", partition_by=("season",))
    write_table(bk.basket_stats(lines), f"{out}/basket_stats")
    baskets.unpersist()
    return rules


def rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.rule_metrics(seasonal_rules(spark, base_dir))


def top_rules(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    return bk.top_rules(seasonal_rules(spark, base_dir), n)


def rule_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.rule_edges(seasonal_rules(spark, base_dir))


def seasonal_rule_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bk.seasonal_rule_summary(seasonal_rules(spark, base_dir))


def item_correlation(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    lines = _lines(spark, base_dir)
    return bk.item_correlation(bk.seasonal_baskets(lines).persist(), lines, top)


def subcategory_rules(spark: SparkSession, base_dir: str, min_support: float = bk.MIN_SUPPORT,
                      min_confidence: float = bk.MIN_CONFIDENCE) -> DataFrame:
    """Seasonal rules with product subcategories as items.

    A basket holds the subcategories whose net quantity in the order is
    positive. Rules between subcategories ("Tires and Tubes -> Bottles and
    Cages") stay stable while products are renamed or get new versions, and
    they expose bundles spread over several similar products.
    """
    wh = Warehouse(spark, base_dir)
    lines = joins.subcategory_basket_lines(wh.sales, wh.products, wh.subcategories, wh.dates)
    baskets = bk.seasonal_baskets(lines, item_col="subcategory_name")
    return bk.association_rules(bk.frequent_itemsets(baskets, min_support), min_confidence)


def season_specific_bundles(spark: SparkSession, base_dir: str, min_support: float = bk.MIN_SUPPORT) -> DataFrame:
    """Product bundles of each season with their share in the rest of the year."""
    baskets = cut_lineage(seasonal_baskets(spark, base_dir))
    return containment.seasonal_bundles(baskets, bk.frequent_itemsets(baskets, min_support))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

BASKET_CTES = """
_lines AS (
  SELECT f.sales_order_number AS order_id, CAST(f.order_date AS DATE) AS d,
         f.order_quantity AS q, p.english_product_name AS item
  FROM fact_internet_sales f
  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_date dd ON f.order_date_key = dd.date_key
  WHERE f.order_date IS NOT NULL),
sl AS (
  SELECT *, CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
                 WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
  FROM _lines),
net AS (SELECT season, order_id, item, sum(q) AS q FROM sl GROUP BY season, order_id, item),
baskets AS (
  SELECT season, order_id, list_sort(coalesce(list(item) FILTER (WHERE q > 0), [])) AS items
  FROM net GROUP BY season, order_id),
bi AS (SELECT season, order_id, item FROM net WHERE q > 0),
nb AS (SELECT season, count(*) AS n FROM baskets GROUP BY season)
"""

ITEMSET_CTES = """
s1 AS (SELECT season, [item] AS items, count(*) AS cnt FROM bi GROUP BY season, item),
fi AS (SELECT bi.* FROM bi JOIN s1 ON bi.season = s1.season AND s1.items = [bi.item]
       JOIN nb ON nb.season = s1.season WHERE s1.cnt / nb.n >= 0.02),
s2 AS (SELECT a.season, [a.item, b.item] AS items, count(*) AS cnt
       FROM fi a JOIN fi b ON a.season = b.season AND a.order_id = b.order_id AND a.item < b.item
       GROUP BY ALL),
s3 AS (SELECT a.season, [a.item, b.item, c.item] AS items, count(*) AS cnt
       FROM fi a JOIN fi b ON a.season = b.season AND a.order_id = b.order_id AND a.item < b.item
       JOIN fi c ON c.season = a.season AND c.order_id = a.order_id AND b.item < c.item
       GROUP BY ALL),
s4 AS (SELECT a.season, [a.item, b.item, c.item, e.item] AS items, count(*) AS cnt
       FROM fi a JOIN fi b ON a.season = b.season AND a.order_id = b.order_id AND a.item < b.item
       JOIN fi c ON c.season = a.season AND c.order_id = a.order_id AND b.item < c.item
       JOIN fi e ON e.season = a.season AND e.order_id = a.order_id AND c.item < e.item
       GROUP BY ALL),
freq AS (
  SELECT season, items, CAST(len(items) AS INTEGER) AS size, cnt / n AS support
  FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3
        UNION ALL SELECT * FROM s4) JOIN nb USING (season)
  WHERE cnt / n >= 0.02),
splits AS (
  SELECT season, items, support, unnest(range(1, CAST(pow(2, size) AS BIGINT) - 1)) AS m
  FROM freq WHERE size >= 2),
r0 AS (
  SELECT season, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedents,
         list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequents, support
  FROM splits),
rules AS (
  SELECT r0.season, r0.antecedents, r0.consequents, a.support AS antecedent_support,
         c.support AS consequent_support, r0.support, r0.support / a.support AS confidence,
         r0.support / (a.support * c.support) AS lift,
         array_to_string(r0.antecedents, ', ') AS al, array_to_string(r0.consequents, ', ') AS cl
  FROM r0 JOIN freq a ON a.season = r0.season AND a.items = r0.antecedents
          JOIN freq c ON c.season = r0.season AND c.items = r0.consequents
  WHERE r0.support / a.support >= 0.3)
"""

_WITH = "WITH " + BASKET_CTES + "," + ITEMSET_CTES

SEASONAL_BASKETS_SQL = "WITH " + BASKET_CTES + " SELECT season, order_id, items FROM baskets"

BASKET_STATS_SQL = "WITH " + BASKET_CTES + """
SELECT season, count(DISTINCT order_id) AS baskets, count(DISTINCT item) AS items,
       count(*) AS lines FROM sl GROUP BY season
UNION ALL
SELECT 'All', count(DISTINCT order_id), count(DISTINCT item), count(*) FROM sl
"""

FREQUENT_ITEMSETS_SQL = _WITH + " SELECT season, items, size, support FROM freq"

SEASONAL_RULES_SQL = _WITH + """
SELECT season, antecedents, consequents, antecedent_support, consequent_support, support,
       confidence, lift FROM rules"""

RULE_METRICS_SQL = _WITH + """
SELECT season, antecedents, consequents,
       support - antecedent_support * consequent_support AS leverage,
       CASE WHEN confidence <> 1 THEN (1 - consequent_support) / (1 - confidence) END AS conviction,
       CASE WHEN greatest(support * (1 - antecedent_support),
                          antecedent_support * (consequent_support - support)) <> 0
            THEN (support - antecedent_support * consequent_support)
                 / greatest(support * (1 - antecedent_support),
                            antecedent_support * (consequent_support - support))
            ELSE 0 END AS zhangs_metric,
       CASE WHEN consequent_support <> 1
            THEN (confidence - consequent_support) / (1 - consequent_support) ELSE 0 END AS certainty,
       support / (antecedent_support + consequent_support - support) AS jaccard,
       (support / antecedent_support + support / consequent_support) / 2 AS kulczynski,
       1.0 AS representativity
FROM rules"""

TOP_RULES_SQL = _WITH + """
SELECT season, CAST(rank AS INTEGER) AS rank, al || ' -> ' || cl AS rule_label, support,
       confidence, lift
FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY lift DESC, confidence DESC,
                                   al, cl) AS rank FROM rules)
WHERE rank <= 10"""

RULE_EDGES_SQL = _WITH + """
SELECT season, al AS source, cl AS target, lift AS weight, confidence
FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY lift DESC, confidence DESC,
                                   al, cl) AS rank FROM rules WHERE confidence >= 0.5)
WHERE rank <= 20"""

SEASONAL_RULE_SUMMARY_SQL = _WITH + """
SELECT s.season, count(r.season) AS rules, avg(r.confidence) AS mean_confidence,
       avg(r.lift) AS mean_lift, avg(r.support) AS mean_support
FROM (SELECT unnest(['Winter', 'Spring', 'Summer', 'Autumn']) AS season) s
LEFT JOIN rules r USING (season) GROUP BY s.season"""

SEASON_SPECIFIC_BUNDLES_SQL = _WITH + """,
c AS (SELECT f.season, f.items, b.season AS other, count(*) AS k
      FROM freq f JOIN baskets b ON list_has_all(b.items, f.items) WHERE f.size >= 2 GROUP BY ALL),
t AS (SELECT season, items, CAST(sum(k) FILTER (WHERE other = season) AS DOUBLE) AS a,
             CAST(coalesce(sum(k) FILTER (WHERE other <> season), 0) AS DOUBLE) AS b FROM c GROUP BY ALL),
r AS (SELECT t.*, CAST(n AS DOUBLE) AS n, CAST((SELECT sum(n) FROM nb) - n AS DOUBLE) AS m FROM t JOIN nb USING (season))
SELECT season, items, a / n AS support, b / nullif(m, 0) AS other_support, a / n / nullif(b / nullif(m, 0), 0) AS ratio,
       (a / n - b / m) / nullif(sqrt((a + b) / (n + m) * (1 - (a + b) / (n + m)) * (1 / n + 1 / m)), 0) AS z_score
FROM r"""

ITEM_CORRELATION_SQL = "WITH " + BASKET_CTES + """,
universe AS (SELECT DISTINCT season, item FROM sl),
nx AS (SELECT u.season, u.item, count(bi.order_id) AS n_x
       FROM universe u LEFT JOIN bi ON bi.season = u.season AND bi.item = u.item GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY season ORDER BY n_x DESC, item)
                       AS r FROM nx) WHERE r <= 20),
pairs AS (SELECT a.season, a.item AS item_a, b.item AS item_b, a.n_x AS na, b.n_x AS nb_
          FROM top a JOIN top b ON a.season = b.season AND a.item < b.item),
nab AS (SELECT x.season, x.item AS item_a, y.item AS item_b, count(*) AS n_ab
        FROM bi x JOIN bi y ON x.season = y.season AND x.order_id = y.order_id AND x.item < y.item
        GROUP BY ALL)
SELECT p.season, p.item_a, p.item_b,
       CASE WHEN sqrt(CAST(p.na AS DOUBLE) * (nb.n - p.na) * p.nb_ * (nb.n - p.nb_)) <> 0
            THEN (CAST(nb.n AS DOUBLE) * coalesce(nab.n_ab, 0) - CAST(p.na AS DOUBLE) * p.nb_)
                 / sqrt(CAST(p.na AS DOUBLE) * (nb.n - p.na) * p.nb_ * (nb.n - p.nb_)) END AS phi
FROM pairs p JOIN nb USING (season)
LEFT JOIN nab ON nab.season = p.season AND nab.item_a = p.item_a AND nab.item_b = p.item_b
"""


def _level_cte(k: int) -> str:
    """Item sets of size ``k`` counted by a self-join of frequent single items."""
    names = [f"t{i}" for i in range(k)]
    joins_ = " ".join(
        f"JOIN fi {n} ON {n}.season = t0.season AND {n}.order_id = t0.order_id "
        f"AND {prev}.item < {n}.item" for prev, n in zip(names, names[1:]))
    items = ", ".join(f"{n}.item" for n in names)
    return f"s{k} AS (SELECT t0.season, [{items}] AS items, count(*) AS cnt FROM fi t0 {joins_} GROUP BY ALL)"


#: Subcategory baskets: the same rule definition as above, with the lines'
#: subcategory as the item and item sets counted up to six items.
SUBCATEGORY_MAX_SET = 6

SUBCATEGORY_RULES_SQL = "WITH " + BASKET_CTES.replace(
    """  JOIN dim_product p ON f.product_key = p.product_key
""", """  JOIN dim_product p ON f.product_key = p.product_key
  JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
""").replace("p.english_product_name AS item", "s.english_product_subcategory_name AS item") + """,
s1 AS (SELECT season, [item] AS items, count(*) AS cnt FROM bi GROUP BY season, item),
fi AS (SELECT bi.* FROM bi JOIN s1 ON bi.season = s1.season AND s1.items = [bi.item]
       JOIN nb ON nb.season = s1.season WHERE s1.cnt / nb.n >= 0.02),
""" + ",\n".join(_level_cte(k) for k in range(2, SUBCATEGORY_MAX_SET + 1)) + """,
""" + ITEMSET_CTES[ITEMSET_CTES.index("freq AS ("):].replace(
    "FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3\n"
    "        UNION ALL SELECT * FROM s4)",
    "FROM (" + " UNION ALL ".join(f"SELECT * FROM s{k}"
                                  for k in range(1, SUBCATEGORY_MAX_SET + 1)) + ")") + """
SELECT season, antecedents, consequents, antecedent_support, consequent_support, support,
       confidence, lift FROM rules"""
