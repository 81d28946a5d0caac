"""The current version of each order line, and which lines can be trusted.

Loads repeat lines and restate them. One total order over whole rows decides between rows of
a line: later load, then larger sales amount, then larger tax, then the other columns in table
order; null is lowest. The winner is a maximum, so neither the order of rows nor the way they
are cut into batches changes it, and rows combine before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["sales_order_number", "sales_order_line_number"]

LINE_COLUMNS = [
    "sales_order_number", "sales_order_line_number", "customer_key", "product_key",
    "currency_key", "order_date_key", "order_date", "ship_date", "order_quantity",
    "unit_price", "extended_amount", "discount_amount", "sales_amount", "tax_amt",
    "freight", "carrier_tracking_number", "loaded_at",
]
_FIRST = ["loaded_at", "sales_amount", "tax_amt"]
#: Columns in the order in which they decide between two versions of a line.
DECIDING = _FIRST + [c for c in LINE_COLUMNS if c not in KEY + _FIRST]

REASONS = ("missing_amount", "missing_date", "unknown_customer", "unknown_product")


def _winner() -> Column:
    return F.max(F.struct(*DECIDING)).alias("_row")


def _columns() -> list[Column]:
    return [F.col(c) if c in KEY else F.col(f"_row.{c}") for c in LINE_COLUMNS]


def current_lines(lines: DataFrame) -> DataFrame:
    """One row per order line: its current version, with every column of that row."""
    return lines.groupBy(*KEY).agg(_winner()).select(_columns())


def counted_lines(lines: DataFrame) -> DataFrame:
    """:func:`current_lines` with ``versions`` (different rows of the line) and ``repeats`` (further copies).

    Rows are dealt by line first, so that copies and versions are both found in one shuffle.
    """
    different = lines.repartition(*KEY).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (different.groupBy(*KEY).agg(_winner(), F.count(F.lit(1)).alias("versions"), F.sum("_copies").alias("_rows"))
            .select(*_columns(), "versions", (F.col("_rows") - F.col("versions")).alias("repeats")))


def judged_lines(lines: DataFrame, dim_customer: DataFrame, products: DataFrame) -> DataFrame:
    """:func:`counted_lines` with ``reasons`` why a line cannot be used, sorted, and ``accepted`` if there is none.

    Only the current version is judged; an older one never takes the place of a rejected line.
    """
    customers = dim_customer.select(F.col("customer_key").cast("long").alias("customer_key"), F.lit(True).alias("_customer"))
    known = products.select(F.col("product_key").cast("long").alias("product_key"), F.lit(True).alias("_product"))
    found = {"missing_amount": F.col("sales_amount").isNull(), "missing_date": F.col("order_date").isNull(),
             "unknown_customer": F.col("_customer").isNull(), "unknown_product": F.col("_product").isNull()}
    reasons = F.array_compact(F.array(*[F.when(found[reason], F.lit(reason)) for reason in REASONS]))
    return (counted_lines(lines).join(customers, "customer_key", "left").join(known, "product_key", "left")
            .select(*LINE_COLUMNS, "versions", "repeats", reasons.alias("reasons"))
            .withColumn("accepted", F.size("reasons") == 0))


def month_starts(lines: DataFrame) -> list:
    """First days of months from the month after the earliest load to the month after the latest."""
    row = lines.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).select(
        F.sequence(F.add_months(F.trunc("first", "month"), 1), F.add_months(F.trunc("last", "month"), 1),
                   F.expr("interval 1 month")).alias("months")).first()
    return row["months"] or []


def sales_revisions(lines: DataFrame) -> DataFrame:
    """Lines and sales of each order month and currency as they were known on the first of every month.

    Each version of a line counts from the first month start after its load until a later
    version replaces it. So versions are compared once, whatever the number of dates: every
    version adds its amount to its own month and takes back the one it replaces. Running sums of
    these changes, a few per month and currency, give the known sales of every date.
    """
    as_of = F.add_months(F.trunc("loaded_at", "month"), 1)
    # The best version loaded within a month beats all earlier ones, as later loads always win.
    versions = lines.groupBy(*KEY, as_of.alias("as_of")).agg(_winner()).select(
        *KEY, "as_of", F.struct(F.trunc("_row.order_date", "month").alias("order_month"), "_row.currency_key",
                                F.col("_row.sales_amount").alias("amount")).alias("new"))
    replaced = versions.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("as_of", "new"))).alias("_all"))
    changes = replaced.select(F.explode(F.expr("""flatten(transform(_all, (x, i) -> array(
        struct(x.as_of as as_of, x.new as row, 1 as lines),
        struct(x.as_of as as_of, if(i > 0, _all[greatest(i - 1, 0)].new, null) as row, -1 as lines))))""")).alias("c"))
    months = lines.sparkSession.createDataFrame([(m,) for m in month_starts(lines)], "as_of date")
    summed = (changes.where("c.row.order_month is not null")
              .groupBy("c.as_of", "c.row.order_month", "c.row.currency_key").agg(
                  F.sum("c.lines").alias("lines"),
                  F.sum((F.col("c.lines") * F.col("c.row.amount")).cast("decimal(38, 4)")).alias("sales")))
    # From here on there is one row per date, order month and currency at most.
    known = (summed.withColumnRenamed("as_of", "changed").join(F.broadcast(months), F.expr("changed <= as_of"))
             .groupBy("as_of", "order_month", "currency_key").agg(
                 F.sum("lines").cast("long").alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
             .where("lines > 0"))
    last = known.groupBy("order_month", "currency_key").agg(F.max_by("sales", "as_of").alias("last"), F.max("as_of").alias("last_as_of"))
    newest = months.agg(F.max("as_of").alias("newest"))
    return (known.join(last, ["order_month", "currency_key"]).join(F.broadcast(newest))
            .select("as_of", "order_month", "currency_key", "lines", F.col("sales").cast("double").alias("sales"),
                    F.when(F.col("last_as_of") == F.col("newest"), F.try_divide(
                        F.col("sales").cast("double"), F.col("last").cast("double"))).alias("settled")))
