"""Data-quality profiles of the customer-with-lines table and the fact table.

They report and never change the data. Each profile is one or two
aggregates; nothing is collected row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import half_even, money_sum
from cadence.operators.ordering import exact_quantiles
from cadence.session import cut_lineage
from cadence.sources.warehouse import bounded_broadcast

#: Columns checked for outliers at order-line grain.
IQR_COLUMNS = ["sales_amount", "order_quantity", "unit_price", "extended_amount",
               "yearly_income"]
#: Fact-table columns checked with approximate fences.
APPROX_IQR_COLUMNS = ["sales_amount", "order_quantity", "unit_price", "extended_amount"]


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``nulls``. Blanks are values."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "nulls")


def duplicate_rows(df: DataFrame) -> DataFrame:
    """``rows``, ``distinct_rows`` and ``duplicates`` (all columns, nulls equal).

    One aggregate by every column (partially combined before the shuffle),
    then a global sum of the group sizes.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.sum("_n").cast("long").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long")
                .alias("duplicates"))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .unpivot([], list(cols), "column_name", "value"))


def _column_list(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    return spark.createDataFrame([(c,) for c in cols], "column_name string")


def iqr_outliers(df: DataFrame, cols: Sequence[str] = IQR_COLUMNS, k: float = 1.5) -> DataFrame:
    """Values strictly outside ``[q1 - k·iqr, q3 + k·iqr]`` per column.

    Quartiles are exact and interpolated (position ``p·(n-1)``), computed by
    the distributed quantile helper rather than one in-memory sort. A column
    with no values keeps a row with null statistics and 0 outliers.
    """
    # Read three times from here on, so the join behind the rows runs once.
    values = _long_values(cut_lineage(df.select(*cols)), cols)
    quart = exact_quantiles(values, "value", [0.25, 0.75], ["q1", "q3"], ["column_name"])
    fences = quart.select(
        "column_name", "q1", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))
    outside = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    counted = (values.join(F.broadcast(fences), "column_name")  # one row per column
               .groupBy("column_name").agg(F.count_if(outside).alias("outliers")))
    return (_column_list(df, cols)
            .join(fences, "column_name", "left")
            .join(counted, "column_name", "left")
            .select("column_name", "q1", "q3", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers")))


def approx_outliers(df: DataFrame, cols: Sequence[str] = APPROX_IQR_COLUMNS,
                    k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Outlier counts with quartiles from one ``percentile_approx`` pass.

    For very large tables: the quartile ranks are within ``n / accuracy`` of
    the exact ones, and the whole profile is two scans with bounded memory.
    Adds ``non_null`` and ``share`` (outliers over non-null rows).
    """
    long = _long_values(df, cols).where(F.col("value").isNotNull())
    quart = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("_q"))
    fences = quart.select(
        "column_name", "non_null",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3")).select(
        "column_name", "non_null", "q1", "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"))
    counted = (long.join(bounded_broadcast(fences, 10_000), "column_name")
               .groupBy("column_name")
               .agg(F.count_if((F.col("value") < F.col("lower")) |
                               (F.col("value") > F.col("upper"))).alias("outliers")))
    return (_column_list(df, cols)
            .join(fences, "column_name", "left")
            .join(counted, "column_name", "left")
            .select("column_name",
                    F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
                    "q1", "q3", "lower", "upper",
                    F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
            .withColumn("share", F.try_divide(F.col("outliers").cast("double"),
                                              F.col("non_null").cast("double"))))


def dataset_summary(df: DataFrame, date_col: str = "order_date",
                    key_col: str = "customer_key", min_span_days: int = 365) -> DataFrame:
    """First and last date, span in days, distinct customers, rows; short-span flag."""
    s = df.agg(F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
               F.count_distinct(key_col).alias("customers"),
               F.count(F.lit(1)).alias("rows"))
    span = F.datediff("last_date", "first_date")
    return s.select("first_date", "last_date", span.cast("int").alias("span_days"),
                    F.col("customers").cast("long"), F.col("rows").cast("long"),
                    (span < min_span_days).alias("short_span"))


def monthly_volume(df: DataFrame, date_col: str = "order_date",
                   cv_limit: float = 0.5) -> DataFrame:
    """Lines per observed calendar month, with min, max, cv and an unevenness flag.

    The per-month table has one row per calendar month, so the closing
    statistics run over a table bounded by the calendar, not by the data.
    """
    monthly = (df.where(F.col(date_col).isNotNull())
               .groupBy(F.trunc(F.col(date_col), "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("lines")))
    everything = Window.partitionBy()
    cv = F.try_divide(F.stddev_samp("lines").over(everything),
                      F.avg("lines").over(everything))
    return monthly.select(
        F.col("month").cast("date").alias("month"), F.col("lines").cast("long"),
        F.min("lines").over(everything).cast("long").alias("min_lines"),
        F.max("lines").over(everything).cast("long").alias("max_lines"),
        cv.alias("cv")).withColumn("uneven", F.coalesce(F.col("cv") > cv_limit, F.lit(False)))


def customer_activity(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer: first/last order day, lines, amount sum / mean / sample std.

    Money is summed exactly as decimal and rounded half-even to cents;
    customers without lines get 0 lines and a 0 sum. Lines are summed per customer
    before they meet the dimension, so only one row per customer is joined.
    """
    amount, day = F.col("sales_amount").cast("double"), F.to_date("order_date")
    sums = fact.groupBy(F.col("customer_key").cast("long").alias("customer_key")).agg(
        F.min(day).alias("first_order"),
        F.max(day).alias("last_order"),
        F.count(day).alias("lines"),
        money_sum(amount).alias("_sum"),
        F.count(amount).alias("_n"),
        F.stddev_samp(amount).alias("_std"))
    agg = dim_customer.select(F.col("customer_key").cast("long").alias("customer_key")).join(sums, "customer_key", "left")
    # Both casts leave the quotient enough places to be rounded only once.
    mean = F.when(F.col("_n") > 0, F.col("_sum").cast("decimal(24,4)") / F.col("_n").cast("decimal(13,0)"))
    return agg.select(
        "customer_key", "first_order", "last_order", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce(half_even(F.col("_sum")), F.lit(0.0)).alias("amount_sum"),
        half_even(mean).alias("amount_mean"),
        half_even(F.col("_std")).alias("amount_std"))


def activity_overview(activity: DataFrame) -> DataFrame:
    """One row: customers, and mean and maximum of their line counts and amounts."""
    return activity.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("lines").alias("mean_lines"), F.max("lines").alias("max_lines"),
        F.avg("amount_sum").alias("mean_amount"), F.max("amount_sum").alias("max_amount"))
