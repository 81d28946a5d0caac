"""Per-customer recency, frequency and monetary value of one currency, kept current.

State is one row per customer (last order day, line count with an amount,
exact amount sum); late rows simply update it. Recency is computed when the
table is read, against the latest order day seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cadence.streaming.common import latest_rows, newest_rows, run_updates

CUSTOMER_STATE_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("last_order_day", T.DateType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("monetary", T.DecimalType(38, 4)),
])


def customer_updates(lines: DataFrame, currency_key: int = 6) -> DataFrame:
    """Streaming per-customer state for one currency (update mode)."""
    return (lines.where((F.col("currency_key") == currency_key) &
                        F.col("order_date").isNotNull())
            .groupBy(F.col("customer_key").cast("long").alias("customer_key"))
            .agg(F.max(F.to_date("order_date")).alias("last_order_day"),
                 F.count("sales_amount").alias("frequency"),
                 F.sum(F.col("sales_amount").cast("decimal(38,4)")).alias("monetary")))


def start(lines: DataFrame, out_dir: str, checkpoint: str, currency_key: int = 6,
          available_now: bool = True) -> StreamingQuery:
    return run_updates(customer_updates(lines, currency_key), out_dir, checkpoint,
                       newest_rows(["customer_key"]), available_now)


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """Customer RFM as of the last committed micro-batch."""
    state = latest_rows(spark, out_dir, ["customer_key"], CUSTOMER_STATE_SCHEMA)
    last = state.agg(F.max("last_order_day").alias("d")).first()["d"]
    snapshot = F.date_add(F.lit(last), 1) if last is not None else F.lit(None).cast("date")
    return state.select(
        "customer_key", "last_order_day",
        F.datediff(snapshot, "last_order_day").cast("int").alias("recency"),
        F.col("frequency").cast("long"),
        F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)).alias("monetary"))
