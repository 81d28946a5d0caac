"""Named queries for loading and profiling the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import joins, quality
from cadence.sources import warehouse as wh_mod
from cadence.sources.warehouse import Warehouse


def load_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines; fails on a missing or mistyped required column."""
    return wh_mod.load_sales_lines(spark, base_dir)


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifteen analysed customer attributes; fails on a bad required column."""
    return wh_mod.load_customers(spark, base_dir)


def customer_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return joins.customer_sales(wh.customers, wh.sales)


def product_hierarchy(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return joins.product_hierarchy(wh.products, wh.subcategories, wh.categories)


def basket_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return joins.basket_lines(wh.sales, wh.products, wh.dates)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_counts(customer_sales(spark, base_dir))


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_rows(customer_sales(spark, base_dir))


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.iqr_outliers(customer_sales(spark, base_dir))


def approx_line_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_outliers(Warehouse(spark, base_dir).sales)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dataset_summary(customer_sales(spark, base_dir))


def monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.monthly_volume(customer_sales(spark, base_dir))


def customer_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = Warehouse(spark, base_dir)
    return quality.customer_activity(wh.customers, wh.sales)


def activity_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closing figures of the data-quality report: how active customers are overall."""
    return quality.activity_overview(customer_activity(spark, base_dir))


LOAD_SALES_LINES_SQL = """
SELECT sales_order_number AS order_id, sales_order_line_number AS line_number, customer_key,
       product_key, currency_key, CAST(order_date AS DATE) AS order_day, order_date_key AS date_key,
       order_quantity AS quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       CAST(extended_amount AS DOUBLE) AS extended_amount, CAST(sales_amount AS DOUBLE) AS amount
FROM fact_internet_sales
"""

LOAD_CUSTOMERS_SQL = """
SELECT customer_key, first_name, last_name, birth_date, gender, email_address,
       CAST(yearly_income AS DOUBLE) AS yearly_income, total_children, number_children_at_home,
       english_education, english_occupation, house_owner_flag, number_cars_owned,
       date_first_purchase, commute_distance
FROM dim_customer
"""

CUSTOMER_SALES_CTE = """
cs AS (
  SELECT c.customer_key, c.first_name, c.last_name, c.birth_date, c.gender, c.email_address,
         CAST(c.yearly_income AS DOUBLE) AS yearly_income, c.total_children,
         c.number_children_at_home, c.english_education, c.english_occupation,
         c.house_owner_flag, c.number_cars_owned, c.date_first_purchase, c.commute_distance,
         CAST(f.order_date AS DATE) AS order_date, CAST(f.sales_amount AS DOUBLE) AS sales_amount,
         f.order_quantity, CAST(f.unit_price AS DOUBLE) AS unit_price,
         CAST(f.extended_amount AS DOUBLE) AS extended_amount
  FROM dim_customer c LEFT JOIN fact_internet_sales f ON c.customer_key = f.customer_key)
"""

CUSTOMER_SALES_SQL = "WITH " + CUSTOMER_SALES_CTE + " SELECT * FROM cs"

PRODUCT_HIERARCHY_SQL = """
SELECT p.product_key, p.english_product_name AS product_name,
       s.english_product_subcategory_name AS subcategory_name,
       c.english_product_category_name AS category_name
FROM dim_product p
JOIN dim_product_subcategory s ON p.product_subcategory_key = s.product_subcategory_key
JOIN dim_product_category c ON s.product_category_key = c.product_category_key
"""

BASKET_LINES_SQL = """
SELECT f.sales_order_number AS order_id, CAST(f.order_date AS DATE) AS order_day,
       f.order_quantity AS quantity, p.english_product_name AS product_name,
       d.month_number_of_year AS month_of_year
FROM fact_internet_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_date d ON f.order_date_key = d.date_key
"""

NULL_COUNTS_SQL = "WITH " + CUSTOMER_SALES_CTE + """
SELECT column_name, nulls FROM (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE customer_key IS NULL) AS customer_key,
    count(*) FILTER (WHERE first_name IS NULL) AS first_name,
    count(*) FILTER (WHERE last_name IS NULL) AS last_name,
    count(*) FILTER (WHERE birth_date IS NULL) AS birth_date,
    count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE email_address IS NULL) AS email_address,
    count(*) FILTER (WHERE yearly_income IS NULL) AS yearly_income,
    count(*) FILTER (WHERE total_children IS NULL) AS total_children,
    count(*) FILTER (WHERE number_children_at_home IS NULL) AS number_children_at_home,
    count(*) FILTER (WHERE english_education IS NULL) AS english_education,
    count(*) FILTER (WHERE english_occupation IS NULL) AS english_occupation,
    count(*) FILTER (WHERE house_owner_flag IS NULL) AS house_owner_flag,
    count(*) FILTER (WHERE number_cars_owned IS NULL) AS number_cars_owned,
    count(*) FILTER (WHERE date_first_purchase IS NULL) AS date_first_purchase,
    count(*) FILTER (WHERE commute_distance IS NULL) AS commute_distance,
    count(*) FILTER (WHERE order_date IS NULL) AS order_date,
    count(*) FILTER (WHERE sales_amount IS NULL) AS sales_amount,
    count(*) FILTER (WHERE order_quantity IS NULL) AS order_quantity,
    count(*) FILTER (WHERE unit_price IS NULL) AS unit_price,
    count(*) FILTER (WHERE extended_amount IS NULL) AS extended_amount
  FROM cs) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
"""

DUPLICATE_ROWS_SQL = "WITH " + CUSTOMER_SALES_CTE + """
SELECT (SELECT count(*) FROM cs) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM cs)) AS distinct_rows,
       (SELECT count(*) FROM cs) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cs)) AS duplicates
"""

IQR_OUTLIERS_SQL = "WITH " + CUSTOMER_SALES_CTE + """,
v AS (UNPIVOT (SELECT sales_amount, CAST(order_quantity AS DOUBLE) AS order_quantity, unit_price,
                      extended_amount, yearly_income FROM cs)
      ON COLUMNS(*) INTO NAME column_name VALUE value),
names AS (SELECT unnest(['sales_amount', 'order_quantity', 'unit_price', 'extended_amount',
                          'yearly_income']) AS column_name),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT n.column_name, f.q1, f.q3, f.lower, f.upper,
       coalesce((SELECT count(*) FROM v WHERE v.column_name = n.column_name
                 AND (v.value < f.lower OR v.value > f.upper)), 0) AS outliers
FROM names n LEFT JOIN f USING (column_name)
"""

DATASET_SUMMARY_SQL = "WITH " + CUSTOMER_SALES_CTE + """
SELECT min(order_date) AS first_date, max(order_date) AS last_date,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS span_days,
       count(DISTINCT customer_key) AS customers, count(*) AS rows,
       date_diff('day', min(order_date), max(order_date)) < 365 AS short_span
FROM cs
"""

MONTHLY_VOLUME_SQL = "WITH " + CUSTOMER_SALES_CTE + """,
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines
      FROM cs WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT min(lines) AS min_lines, max(lines) AS max_lines,
             stddev_samp(lines) / avg(lines) AS cv FROM m)
SELECT month, lines, min_lines, max_lines, cv, coalesce(cv > 0.5, false) AS uneven FROM m, s
"""

CUSTOMER_ACTIVITY_SQL = "WITH " + CUSTOMER_SALES_CTE + """
SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order,
       count(order_date) AS lines,
       CAST(round_even(coalesce(sum(CAST(sales_amount AS DECIMAL(38, 4))), 0), 2) AS DOUBLE) AS amount_sum,
       CAST(round_even(CAST(sum(CAST(sales_amount AS DECIMAL(38, 4))) / count(sales_amount) AS DECIMAL(38, 8)), 2) AS DOUBLE) AS amount_mean,
       round_even(stddev_samp(sales_amount), 2) AS amount_std
FROM cs GROUP BY customer_key
"""

ACTIVITY_OVERVIEW_SQL = "WITH activity AS (" + CUSTOMER_ACTIVITY_SQL + """)
SELECT count(*) AS customers, avg(lines) AS mean_lines, max(lines) AS max_lines,
       avg(amount_sum) AS mean_amount, max(amount_sum) AS max_amount
FROM activity
"""
