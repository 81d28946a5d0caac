"""Trusted order lines: cleaning with named reasons, and how settled past months are."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import order_lines as ol
from cadence.session import checkpoint_dir, cut_lineage
from cadence.sources.sinks import write_table
from cadence.sources.warehouse import Warehouse


def clean_sales_lines_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the raw lines into current lines to work with and rejected ones with their reasons.

    Writes ``<out>/accepted`` and ``<out>/rejected`` with all columns (Parquet) and
    ``<out>/reasons``, the number of rejected lines per reason. Returns one row per order line.
    """
    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/clean-lines-{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, base_dir)
    judged = cut_lineage(ol.judged_lines(warehouse.sales, warehouse.customers, warehouse.products))
    write_table(judged.where("accepted").select(ol.LINE_COLUMNS), f"{out}/accepted", fmt="parquet")
    write_table(judged.where("not accepted").select(*ol.LINE_COLUMNS, "reasons"), f"{out}/rejected", fmt="parquet")
    write_table(judged.select(F.explode("reasons").alias("reason")).groupBy("reason")
                .agg(F.count(F.lit(1)).alias("lines")), f"{out}/reasons")
    return judged.select(*ol.KEY, "accepted", "reasons", "versions", "repeats")


def sales_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month start, order month and currency: the sales known by then, and their share of the latest figure."""
    return ol.sales_revisions(Warehouse(spark, base_dir).sales)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)
# --------------------------------------------------------------------------

_DECIDING = ", ".join(f"{c} DESC NULLS LAST" for c in ol.DECIDING)

CLEAN_SALES_LINES_SQL = f"""
WITH d AS (SELECT {", ".join(ol.LINE_COLUMNS)}, count(*) AS copies FROM fact_internet_sales GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number ORDER BY {_DECIDING}) AS rn,
             count(*) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS versions,
             sum(copies) OVER (PARTITION BY sales_order_number, sales_order_line_number) AS rows_
      FROM d),
k AS (SELECT *, list_filter([
        CASE WHEN sales_amount IS NULL THEN 'missing_amount' END, CASE WHEN order_date IS NULL THEN 'missing_date' END,
        CASE WHEN customer_key NOT IN (SELECT customer_key FROM dim_customer) THEN 'unknown_customer' END,
        CASE WHEN product_key NOT IN (SELECT product_key FROM dim_product) THEN 'unknown_product' END],
        lambda x: x IS NOT NULL) AS reasons
      FROM r WHERE rn = 1)
SELECT sales_order_number, sales_order_line_number, len(reasons) = 0 AS accepted, reasons, versions,
       CAST(rows_ - versions AS BIGINT) AS repeats
FROM k
"""

SALES_REVISIONS_SQL = f"""
WITH m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                             date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH,
                                             INTERVAL 1 MONTH)) AS DATE) AS as_of FROM fact_internet_sales),
v AS (SELECT m.as_of, f.*, row_number() OVER (PARTITION BY m.as_of, sales_order_number, sales_order_line_number
                                              ORDER BY {_DECIDING}) AS rn
      FROM m JOIN fact_internet_sales f ON f.loaded_at < m.as_of),
s AS (SELECT as_of, CAST(date_trunc('month', order_date) AS DATE) AS order_month, currency_key, count(*) AS lines,
             CAST(coalesce(sum(sales_amount), 0) AS DOUBLE) AS sales
      FROM v WHERE rn = 1 AND order_date IS NOT NULL GROUP BY ALL)
SELECT s.*, s.sales / nullif(l.sales, 0) AS settled
FROM s LEFT JOIN s l ON l.as_of = (SELECT max(as_of) FROM m) AND l.order_month = s.order_month
                    AND l.currency_key = s.currency_key
"""
