"""Cohort retention and repeat-purchase timing over one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import cohorts
from cadence.sources.warehouse import Warehouse


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy N months later."""
    return cohorts.cohort_retention(Warehouse(spark, base_dir).sales)


COHORT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM fact_internet_sales WHERE order_date IS NOT NULL),
c AS (SELECT customer_key, min(month) AS cohort FROM m GROUP BY customer_key),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort)
SELECT c.cohort AS cohort_month,
       CAST((year(m.month) * 12 + month(m.month)) - (year(c.cohort) * 12 + month(c.cohort))
            AS INTEGER) AS months_since,
       s.n AS cohort_customers, count(*) AS active_customers,
       count(*) / s.n AS retention
FROM m JOIN c USING (customer_key) JOIN s USING (cohort)
GROUP BY c.cohort, m.month, s.n
"""


def purchase_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of days between a customer's consecutive order days."""
    return cohorts.purchase_gaps(Warehouse(spark, base_dir).sales)


PURCHASE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT customer_key, CAST(order_date AS DATE) AS d
           FROM fact_internet_sales WHERE order_date IS NOT NULL),
g AS (SELECT date_diff('day', lag(d) OVER (PARTITION BY customer_key ORDER BY d), d) AS gap
      FROM d),
h AS (SELECT CAST(gap AS INTEGER) AS gap_days, count(*) AS gaps FROM g
      WHERE gap IS NOT NULL GROUP BY 1)
SELECT gap_days, gaps, gaps / sum(gaps) OVER () AS share,
       sum(gaps) OVER (ORDER BY gap_days) / sum(gaps) OVER () AS cumulative_share
FROM h
"""
