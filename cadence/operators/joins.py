"""Joins, filters and projections that shape the inputs of the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.sources.warehouse import CUSTOMER_COLUMNS, customers_from

#: Line columns carried by :func:`customer_sales` (money as double).
CUSTOMER_SALES_LINE_COLUMNS = [
    "order_date", "sales_amount", "order_quantity", "unit_price", "extended_amount",
]


def customer_sales(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with each of their order lines; non-buyers padded once.

    Semantically ``customers LEFT JOIN lines``. It is planned as an inner join
    plus the customers with no line: in an inner join adaptive execution can
    split a customer who owns a large share of all lines across tasks, which a
    left join with the skew on its right side cannot. Lines whose customer is
    not in the dimension drop out.
    """
    customers = customers_from(dim_customer)
    lines = fact.select(
        F.col("customer_key").cast("long").alias("customer_key"),
        F.to_date("order_date").alias("order_date"),
        F.col("sales_amount").cast("double").alias("sales_amount"),
        F.col("order_quantity").cast("int").alias("order_quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("extended_amount").cast("double").alias("extended_amount"),
    )
    matched = lines.join(customers, "customer_key", "inner")
    buyers = lines.select("customer_key").distinct()
    padded = customers.join(buyers, "customer_key", "left_anti")
    for c in CUSTOMER_SALES_LINE_COLUMNS:
        padded = padded.withColumn(c, F.lit(None).cast(matched.schema[c].dataType))
    cols = CUSTOMER_COLUMNS + CUSTOMER_SALES_LINE_COLUMNS
    return matched.select(cols).unionByName(padded.select(cols))


def currency_sales(fact: DataFrame, currency_key: int = 6) -> DataFrame:
    """Lines in one currency as (customer, day, amount, product).

    The equality filter reaches the Parquet scan as a pushed filter.
    """
    return fact.where(F.col("currency_key") == currency_key).select(
        F.col("customer_key").cast("long").alias("customer_key"),
        F.to_date("order_date").alias("order_day"),
        F.col("sales_amount").cast("double").alias("amount"),
        F.col("product_key").cast("long").alias("product_key"),
    )


def basket_lines(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Order lines with product name and month of year (star join).

    Both dimensions are fixed in size; callers pass them through
    ``bounded_broadcast`` so the fact table is never shuffled here.
    """
    prod = products.select(F.col("product_key").cast("long").alias("product_key"),
                           F.col("english_product_name").alias("product_name"))
    cal = dates.select(F.col("date_key").cast("int").alias("order_date_key"),
                       F.col("month_number_of_year").cast("int").alias("month_of_year"))
    lines = fact.select(
        F.col("sales_order_number").alias("order_id"),
        F.to_date("order_date").alias("order_day"),
        F.col("order_quantity").cast("int").alias("quantity"),
        F.col("product_key").cast("long").alias("product_key"),
        F.col("order_date_key").cast("int").alias("order_date_key"),
    )
    return (lines.join(prod, "product_key", "inner")
            .join(cal, "order_date_key", "inner")
            .select("order_id", "order_day", "quantity", "product_name", "month_of_year"))


def subcategory_basket_lines(fact: DataFrame, products: DataFrame, subcategories: DataFrame,
                             dates: DataFrame) -> DataFrame:
    """Order lines with the product's subcategory name and month of year.

    Products are first joined to their subcategory on the dimension side; the
    result has at most one row per product, so it stays as small as the
    product dimension and is broadcast. Products without a subcategory drop
    out.
    """
    sub = subcategories.select(
        "product_subcategory_key",
        F.col("english_product_subcategory_name").alias("subcategory_name"))
    prod = (products.select(F.col("product_key").cast("long").alias("product_key"),
                            "product_subcategory_key")
            .join(sub, "product_subcategory_key", "inner")
            .select("product_key", "subcategory_name"))
    cal = dates.select(F.col("date_key").cast("int").alias("order_date_key"),
                       F.col("month_number_of_year").cast("int").alias("month_of_year"))
    lines = fact.select(
        F.col("sales_order_number").alias("order_id"),
        F.to_date("order_date").alias("order_day"),
        F.col("order_quantity").cast("int").alias("quantity"),
        F.col("product_key").cast("long").alias("product_key"),
        F.col("order_date_key").cast("int").alias("order_date_key"),
    )
    return (lines.join(F.broadcast(prod), "product_key", "inner")
            .join(cal, "order_date_key", "inner")
            .select("order_id", "order_day", "quantity", "subcategory_name", "month_of_year"))


def product_hierarchy(products: DataFrame, subcategories: DataFrame,
                      categories: DataFrame) -> DataFrame:
    """Products with subcategory and category names; unclassified products drop out."""
    prod = products.select(F.col("product_key").cast("long").alias("product_key"),
                           F.col("english_product_name").alias("product_name"),
                           "product_subcategory_key")
    sub = subcategories.select("product_subcategory_key",
                               F.col("english_product_subcategory_name").alias("subcategory_name"),
                               "product_category_key")
    cat = categories.select("product_category_key",
                            F.col("english_product_category_name").alias("category_name"))
    return (prod.join(sub, "product_subcategory_key", "inner")
            .join(cat, "product_category_key", "inner")
            .select("product_key", "product_name", "subcategory_name", "category_name"))
