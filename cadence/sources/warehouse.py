"""The order warehouse: one fact table of order lines and its dimensions.

Every analysis starts from :class:`Warehouse`, which knows the table names and
reads them lazily from Parquet (or any table the caller registers), so that
Catalyst pushes filters and column choices into the scan. The typed loaders
check the columns the analyses depend on and fail early, before any job runs,
when one is missing or has another type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.session import table_path

FACT_SALES = "fact_internet_sales"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_SUBCATEGORY = "dim_product_subcategory"
DIM_CATEGORY = "dim_product_category"
DIM_CURRENCY = "dim_currency"
DIM_DATE = "dim_date"

#: Upper bounds on the fixed-size dimensions. A dimension is broadcast only
#: after its row count is checked against these (see ``bounded_broadcast``).
DIMENSION_ROW_LIMITS = {
    DIM_PRODUCT: 1_000_000,
    DIM_SUBCATEGORY: 100_000,
    DIM_CATEGORY: 100_000,
    DIM_CURRENCY: 10_000,
    DIM_DATE: 1_000_000,
}


class SchemaError(ValueError):
    """A required input column is missing or has an unexpected type."""


_FAMILIES = {
    "string": (T.StringType, T.VarcharType, T.CharType),
    "integral": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "numeric": (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DecimalType),
    "temporal": (T.DateType, T.TimestampType, T.TimestampNTZType),
    "date": (T.DateType,),
}


def require_columns(df: DataFrame, required: dict[str, str], what: str) -> None:
    """Raise :class:`SchemaError` unless every column has a type of its family.

    ``required`` maps a column name to one of ``string``, ``integral``,
    ``numeric``, ``temporal`` or ``date``. Checking the schema is free: it
    runs no job.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, family in required.items():
        if name not in fields:
            problems.append(f"missing column {name!r}")
        elif not isinstance(fields[name], _FAMILIES[family]):
            problems.append(
                f"column {name!r} is {fields[name].simpleString()}, expected {family}")
    if problems:
        raise SchemaError(f"{what}: " + "; ".join(problems))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only if it holds at most ``max_rows`` rows.

    The count runs on the (small) dimension itself. Beyond the bound the frame
    is returned unhinted and adaptive execution picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


@dataclass(frozen=True)
class Warehouse:
    """Lazy access to the warehouse tables stored under one folder or URI."""

    spark: SparkSession
    base_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.base_dir, name))

    @property
    def sales(self) -> DataFrame:
        return self.table(FACT_SALES)

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    def dimension(self, name: str) -> DataFrame:
        """A fixed-size dimension, broadcast behind a row-count check."""
        return bounded_broadcast(self.table(name), DIMENSION_ROW_LIMITS[name])

    @property
    def products(self) -> DataFrame:
        return self.dimension(DIM_PRODUCT)

    @property
    def subcategories(self) -> DataFrame:
        return self.dimension(DIM_SUBCATEGORY)

    @property
    def categories(self) -> DataFrame:
        return self.dimension(DIM_CATEGORY)

    @property
    def dates(self) -> DataFrame:
        return self.dimension(DIM_DATE)

    @property
    def currencies(self) -> DataFrame:
        return self.dimension(DIM_CURRENCY)


# --------------------------------------------------------------------------
# Typed loaders
# --------------------------------------------------------------------------

SALES_REQUIRED = {
    "sales_order_number": "string",
    "customer_key": "integral",
    "product_key": "integral",
    "order_date": "temporal",
    "sales_amount": "numeric",
}

SALES_LINE_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("currency_key", T.IntegerType()),
    T.StructField("order_day", T.DateType()),
    T.StructField("date_key", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("extended_amount", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])


def sales_lines_from(fact: DataFrame) -> DataFrame:
    """Typed order lines from raw fact rows; nothing is filtered or trimmed.

    Repeated rows, restated lines, returns and nulls all pass through; the
    order timestamp becomes a day and money becomes double.
    """
    require_columns(fact, SALES_REQUIRED, FACT_SALES)
    return fact.select(
        F.col("sales_order_number").cast("string").alias("order_id"),
        F.col("sales_order_line_number").cast("int").alias("line_number"),
        F.col("customer_key").cast("long").alias("customer_key"),
        F.col("product_key").cast("long").alias("product_key"),
        F.col("currency_key").cast("int").alias("currency_key"),
        F.to_date("order_date").alias("order_day"),
        F.col("order_date_key").cast("int").alias("date_key"),
        F.col("order_quantity").cast("int").alias("quantity"),
        F.col("unit_price").cast("double").alias("unit_price"),
        F.col("extended_amount").cast("double").alias("extended_amount"),
        F.col("sales_amount").cast("double").alias("amount"),
    )


def load_sales_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the fact table and return typed order lines (see ``sales_lines_from``)."""
    return sales_lines_from(Warehouse(spark, base_dir).sales)


CUSTOMER_REQUIRED = {
    "customer_key": "integral",
    "birth_date": "date",
    "date_first_purchase": "date",
    "yearly_income": "numeric",
}

#: The fifteen customer attributes the analyses use, in their output order.
CUSTOMER_COLUMNS = [
    "customer_key", "first_name", "last_name", "birth_date", "gender",
    "email_address", "yearly_income", "total_children", "number_children_at_home",
    "english_education", "english_occupation", "house_owner_flag",
    "number_cars_owned", "date_first_purchase", "commute_distance",
]


def customers_from(dim_customer: DataFrame) -> DataFrame:
    """The fifteen customer attributes, values unchanged, income as double."""
    require_columns(dim_customer, CUSTOMER_REQUIRED, DIM_CUSTOMER)
    casts = {"customer_key": "long", "yearly_income": "double",
             "total_children": "int", "number_children_at_home": "int",
             "number_cars_owned": "int"}
    return dim_customer.select([
        F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c)
        for c in CUSTOMER_COLUMNS
    ])


def load_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the customer dimension and return its fifteen analysed attributes."""
    return customers_from(Warehouse(spark, base_dir).customers)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int = 1,
              required: dict[str, str] | None = None) -> DataFrame:
    """Read a warehouse table over JDBC, split into parallel range reads.

    ``table`` may be a table name or a parenthesised query with an alias. With
    ``partition_column`` and bounds, Spark issues ``num_partitions`` range
    queries in parallel instead of pulling the whole result through one
    connection. ``required`` names columns that the table must have, with
    their type family (see :func:`require_columns`).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions)))
    table_rows = reader.load()
    require_columns(table_rows, required or {}, table)
    return table_rows
