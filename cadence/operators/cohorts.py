"""Monthly cohort retention of buying customers.

A customer's cohort is the calendar month of their first dated order line;
they are active in every month in which they have a dated line. For each
cohort and number of months since it, the table counts the active
customers and their share of the cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _month_index(month):
    return F.year(month) * 12 + F.month(month)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """(cohort_month, months_since, cohort_customers, active_customers, retention).

    Each customer's active months are gathered by one aggregate by customer.
    The set is combined map-side and bounded by the calendar (one entry per
    month), so a customer with a large share of all lines is still a short
    list, and the lines cross the shuffle once. The cohort is the smallest
    month in the set. The cohort size is the count at month 0 of the
    (cohort, months) table, which the calendar also bounds, so no join is
    needed.
    """
    per_customer = (fact.where(F.col("order_date").isNotNull())
                    .groupBy(F.col("customer_key").cast("long").alias("customer_key"))
                    .agg(F.collect_set(F.trunc(F.to_date("order_date"), "month"))
                         .alias("months")))
    tagged = per_customer.select(F.array_min("months").alias("cohort_month"),
                                 F.explode("months").alias("month"))
    counts = (tagged.groupBy("cohort_month",
                             (_month_index(F.col("month")) - _month_index(F.col("cohort_month")))
                             .cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", size.cast("long").alias("cohort_customers"),
        F.col("active_customers").cast("long"),
        (F.col("active_customers") / size).alias("retention"))


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """(gap_days, gaps, share, cumulative_share): days between consecutive order days.

    For every customer, the distinct days with a dated line are sorted, and
    each day after the first gives the gap to the previous one. The table
    shows what share of repeat purchases come within a given number of days,
    which is how long a churn outcome window has to be. Days are gathered per
    customer in one aggregate (combined map-side, bounded by the calendar);
    the result has one row per gap length, so the closing running share runs
    over a table the calendar bounds.
    """
    days = (fact.where(F.col("order_date").isNotNull())
            .groupBy(F.col("customer_key").cast("long").alias("customer_key"))
            .agg(F.array_sort(F.collect_set(F.to_date("order_date"))).alias("d")))
    gaps = days.select(F.explode(F.zip_with(
        F.slice("d", 2, F.greatest(F.size("d") - 1, F.lit(1))), "d",
        lambda later, earlier: F.datediff(later, earlier))).alias("gap_days"))
    hist = (gaps.where(F.col("gap_days").isNotNull())
            .groupBy(F.col("gap_days").cast("int").alias("gap_days"))
            .agg(F.count(F.lit(1)).alias("gaps")))
    total = F.sum("gaps").over(Window.partitionBy())
    upto = Window.orderBy("gap_days").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select("gap_days", F.col("gaps").cast("long"),
                       (F.col("gaps") / total).alias("share"),
                       (F.sum("gaps").over(upto) / total).alias("cumulative_share"))
