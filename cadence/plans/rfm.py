"""Value segmentation of one currency's customers: queries and job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import joins, segmentation as seg
from cadence.operators.distributions import histogram
from cadence.sources.warehouse import Warehouse

#: The currency the segmentation runs on (the shop's Australian-dollar market).
DEFAULT_CURRENCY = 6


def currency_sales(spark: SparkSession, base_dir: str,
                   currency_key: int = DEFAULT_CURRENCY) -> DataFrame:
    """Lines of one currency as (customer, day, amount, product)."""
    return joins.currency_sales(Warehouse(spark, base_dir).sales, currency_key)


CURRENCY_SALES_SQL = """
SELECT customer_key, CAST(order_date AS DATE) AS order_day,
       CAST(sales_amount AS DOUBLE) AS amount, product_key
FROM fact_internet_sales WHERE currency_key = 6
"""


def rfm_values(spark: SparkSession, base_dir: str,
               currency_key: int = DEFAULT_CURRENCY) -> DataFrame:
    """Recency, frequency and monetary value per customer of one currency."""
    return seg.rfm_values(currency_sales(spark, base_dir, currency_key))


def customer_value_histogram(spark: SparkSession, base_dir: str,
                             currency_key: int = DEFAULT_CURRENCY, bins: int = 50) -> DataFrame:
    """Customers per equal-width bin of monetary value, empty bins included."""
    values = rfm_values(spark, base_dir, currency_key)
    return histogram(values, ["monetary"], bins).select("bin", "lo", "hi", F.col("rows").alias("customers"))


RFM_VALUES_SQL = """
WITH l AS (
  SELECT customer_key, CAST(order_date AS DATE) AS d, sales_amount AS amount
  FROM fact_internet_sales WHERE currency_key = 6 AND order_date IS NOT NULL)
SELECT customer_key,
       CAST(date_diff('day', max(d), (SELECT max(d) FROM l) + INTERVAL 1 DAY) AS INTEGER) AS recency,
       count(amount) AS frequency,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS monetary
FROM l GROUP BY customer_key
"""


def rfm_quintile_scores(spark: SparkSession, base_dir: str,
                        currency_key: int = DEFAULT_CURRENCY) -> DataFrame:
    """1-5 scores by quintile and the three-digit RFM code per customer."""
    return seg.rfm_quintile_scores(rfm_values(spark, base_dir, currency_key))


RFM_QUINTILE_SCORES_SQL = "WITH v AS (" + RFM_VALUES_SQL + """),
q AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS r,
             quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS f,
             quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS m FROM v),
b AS (SELECT customer_key,
             1 + (recency > r[1])::INT + (recency > r[2])::INT + (recency > r[3])::INT + (recency > r[4])::INT AS rb,
             1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT + (frequency > f[4])::INT AS fb,
             1 + (monetary > m[1])::INT + (monetary > m[2])::INT + (monetary > m[3])::INT + (monetary > m[4])::INT AS mb
      FROM v, q)
SELECT customer_key, 6 - rb AS r_score, fb AS f_score, mb AS m_score,
       CAST(6 - rb AS VARCHAR) || CAST(fb AS VARCHAR) || CAST(mb AS VARCHAR) AS rfm_code FROM b
"""


def _kmeans_segments(spark: SparkSession, base_dir: str, currency_key: int, k: int,
                     seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The currency's lines, each customer's values and segment (persisted), and names."""
    lines = joins.currency_sales(Warehouse(spark, base_dir).sales, currency_key)
    clustered = seg.kmeans_segments(seg.rfm_values(lines), k=k, seed=seed)
    segments = clustered.select("customer_key", "recency", "frequency", "monetary",
                                "segment").persist()
    return lines, segments, seg.segment_names(segments)


def kmeans_segment_profile(spark: SparkSession, base_dir: str,
                           currency_key: int = DEFAULT_CURRENCY, k: int = 4,
                           seed: int = 42) -> DataFrame:
    """Size, R/F/M statistics, name and action of each k-means segment.

    The same table the segmentation job writes as ``segment_profile``,
    returned without writing files.
    """
    _, segments, names = _kmeans_segments(spark, base_dir, currency_key, k, seed)
    return seg.segment_profile(segments).join(
        F.broadcast(names.select("segment", "segment_name", "action")), "segment")


def rfm_segmentation_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         currency_key: int = DEFAULT_CURRENCY, k: int = 4,
                         seed: int = 42) -> DataFrame:
    """Segment one currency's customers into ``k`` named k-means clusters.

    Writes four tables under ``out_dir`` (default: a new folder under the
    cluster's checkpoint folder): ``segment_profile``,
    ``segment_product_preferences``, ``segment_seasonality`` and
    ``customer_lifecycle``. Returns one row per customer with its values,
    segment and segment name.
    """
    import uuid

    from cadence.session import checkpoint_dir
    from cadence.sources.sinks import write_table

    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/rfm-segments-{uuid.uuid4().hex}"
    wh = Warehouse(spark, base_dir)
    lines, segments, names = _kmeans_segments(spark, base_dir, currency_key, k, seed)
    result = segments.join(F.broadcast(names.select("segment", "segment_name")), "segment") \
        .select("customer_key", "recency", "frequency", "monetary", "segment", "segment_name")
    hierarchy = joins.product_hierarchy(wh.products, wh.subcategories, wh.categories)
    write_table(seg.segment_profile(segments).join(
        names.select("segment", "segment_name", "action"), "segment"), f"{out}/segment_profile")
    write_table(seg.segment_product_preferences(lines, segments, hierarchy),
                f"{out}/segment_product_preferences")
    write_table(seg.segment_seasonality(lines, segments), f"{out}/segment_seasonality")
    write_table(seg.customer_lifecycle(lines, segments), f"{out}/customer_lifecycle")
    return result

CUSTOMER_VALUE_HISTOGRAM_SQL = "WITH v AS (" + RFM_VALUES_SQL + """),
r AS (SELECT CASE WHEN min(monetary) = max(monetary) THEN min(monetary) - 0.5 ELSE min(monetary) END AS lo,
             CASE WHEN min(monetary) = max(monetary) THEN max(monetary) + 0.5 ELSE max(monetary) END AS hi
      FROM v HAVING count(*) > 0),
b AS (SELECT CAST(i AS INTEGER) AS bin, r.lo + (i - 1) * ((r.hi - r.lo) / 50) AS lo,
             r.lo + i * ((r.hi - r.lo) / 50) AS hi
      FROM r, range(1, 51) t(i))
SELECT bin, b.lo, b.hi, count(v.monetary) AS customers
FROM b LEFT JOIN v ON (v.monetary >= b.lo OR bin = 1) AND (v.monetary < b.hi OR bin = 50)
GROUP BY bin, b.lo, b.hi
"""
