"""Named queries for the churn inputs: cutoff, features, labels, training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import features as fe
from cadence.sources.warehouse import Warehouse


def _inputs(spark: SparkSession, base_dir: str):
    wh = Warehouse(spark, base_dir)
    fact, customers = wh.sales, wh.customers
    return fact, customers, fe.resolve_cutoff(fact)


def churn_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The churn cutoff date and which rule chose it."""
    return fe.churn_cutoff(Warehouse(spark, base_dir).sales)


def static_features(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, customers, cutoff = _inputs(spark, base_dir)
    return fe.static_features(customers, fact, cutoff)


def purchase_features(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, _, cutoff = _inputs(spark, base_dir)
    return fe.purchase_features(fact, cutoff)


def recent_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, _, cutoff = _inputs(spark, base_dir)
    return fe.recent_activity(fact, cutoff)


def rfm_tertile_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, _, cutoff = _inputs(spark, base_dir)
    return fe.rfm_tertile_scores(fe.behaviour_features(fact, cutoff))


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, customers, cutoff = _inputs(spark, base_dir)
    encoded = fe.encode_categories(fe.static_features(customers, fact, cutoff))
    return encoded.select("customer_key", *[f"{c}_encoded" for c in fe.CATEGORY_COLUMNS])


def churn_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, customers, cutoff = _inputs(spark, base_dir)
    return fe.feature_table(customers, fact, cutoff)


def churn_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, customers, cutoff = _inputs(spark, base_dir)
    return fe.churn_labels(customers, fact, cutoff)


def churn_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return fe.churn_rate(churn_labels(spark, base_dir))


def churn_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    fact, customers, cutoff = _inputs(spark, base_dir)
    return fe.training_set(fe.feature_table(customers, fact, cutoff),
                           fe.churn_labels(customers, fact, cutoff))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), composed from shared common table expressions
# --------------------------------------------------------------------------

CUTOFF_CTES = """
_d AS (SELECT CAST(order_date AS DATE) AS d FROM fact_internet_sales WHERE order_date IS NOT NULL),
_st AS (SELECT min(d) AS first_date, max(d) AS last_date, count(*) AS n FROM _d),
_pos AS (SELECT d, row_number() OVER (ORDER BY d) - 1 AS p FROM _d),
cut AS (
  SELECT CASE WHEN date_diff('day', first_date, last_date) >= 545
              THEN CAST(last_date - INTERVAL 180 DAY AS DATE)
              ELSE (SELECT min(d) FROM _pos WHERE p = (SELECT CAST(floor(0.8 * n) AS BIGINT) FROM _st))
         END AS cutoff,
         first_date, last_date, date_diff('day', first_date, last_date) >= 545 AS long_span
  FROM _st)
"""

HISTORY_CTE = """
hist AS (
  SELECT f.customer_key, CAST(f.order_date AS DATE) AS d, f.sales_amount AS amount, cut.cutoff,
         CAST(cut.cutoff - INTERVAL 6 MONTH AS DATE) AS s6,
         CAST(cut.cutoff - INTERVAL 12 MONTH AS DATE) AS s12
  FROM fact_internet_sales f, cut WHERE CAST(f.order_date AS DATE) < cut.cutoff)
"""

BEHAVIOUR_CTE = """
behaviour AS (
  SELECT customer_key,
         count(*) AS total_orders,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) AS total_amount,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(*) AS avg_order_value,
         CAST(date_diff('day', max(d), any_value(cutoff)) AS INTEGER) AS last_order_days,
         CAST(date_diff('day', min(d), any_value(cutoff)) AS INTEGER) AS first_order_days,
         coalesce(stddev_samp(CAST(amount AS DOUBLE)), 0) AS amount_std,
         count(*) FILTER (WHERE d >= s6) AS o6,
         CAST(coalesce(sum(amount) FILTER (WHERE d >= s6), 0) AS DOUBLE) AS a6,
         count(*) FILTER (WHERE d >= s12) AS o12,
         CAST(coalesce(sum(amount) FILTER (WHERE d >= s12), 0) AS DOUBLE) AS a12
  FROM hist GROUP BY customer_key),
purchase AS (
  SELECT customer_key, total_orders, total_amount, avg_order_value, last_order_days,
         first_order_days,
         CASE WHEN last_order_days <> 0 THEN total_orders / (CAST(last_order_days AS DOUBLE) / 365.0) ELSE 0 END AS order_frequency,
         amount_std,
         CASE WHEN amount_std > 0 AND avg_order_value > 0 THEN least(amount_std / avg_order_value, 10.0) ELSE 0 END AS amount_cv
  FROM behaviour),
recent AS (
  SELECT customer_key, o6 AS recent_6m_orders, a6 AS recent_6m_amount,
         o12 AS recent_12m_orders, a12 AS recent_12m_amount,
         CASE WHEN o12 > 0 THEN least((o6 / 6.0) / (o12 / 12.0), 5.0) ELSE 0 END AS trend_6m_vs_12m_orders,
         CASE WHEN a12 > 0 THEN least((a6 / 6.0) / (a12 / 12.0), 5.0) ELSE 0 END AS trend_6m_vs_12m_amount
  FROM behaviour),
_q AS (
  SELECT quantile_cont(CAST(last_order_days AS DOUBLE), 0.33) AS r33,
         quantile_cont(CAST(last_order_days AS DOUBLE), 0.67) AS r67,
         quantile_cont(CAST(total_orders AS DOUBLE), 0.33) AS f33,
         quantile_cont(CAST(total_orders AS DOUBLE), 0.67) AS f67,
         quantile_cont(total_amount, 0.33) AS m33, quantile_cont(total_amount, 0.67) AS m67
  FROM behaviour),
tertiles AS (
  SELECT customer_key,
         CASE WHEN last_order_days <= r33 THEN 3 WHEN last_order_days <= r67 THEN 2 ELSE 1 END AS r_score,
         CASE WHEN total_orders >= f67 THEN 3 WHEN total_orders >= f33 THEN 2 ELSE 1 END AS f_score,
         CASE WHEN total_amount >= m67 THEN 3 WHEN total_amount >= m33 THEN 2 ELSE 1 END AS m_score
  FROM behaviour, _q)
"""

STATIC_CTE = """
static AS (
  SELECT c.customer_key, CAST(c.yearly_income AS DOUBLE) AS yearly_income, c.total_children,
         c.number_children_at_home, c.number_cars_owned, c.gender, c.english_education,
         c.english_occupation, c.house_owner_flag, c.commute_distance,
         CAST(date_diff('day', c.date_first_purchase, cut.cutoff) AS INTEGER) AS days_since_first_purchase,
         CAST(date_diff('day', c.birth_date, cut.cutoff) AS INTEGER) AS customer_age_days
  FROM dim_customer c, cut WHERE c.customer_key IN (SELECT customer_key FROM hist)),
encoded AS (
  SELECT customer_key,
         CAST(dense_rank() OVER (ORDER BY coalesce(gender, 'None')) - 1 AS INTEGER) AS gender_encoded,
         CAST(dense_rank() OVER (ORDER BY coalesce(english_education, 'None')) - 1 AS INTEGER) AS english_education_encoded,
         CAST(dense_rank() OVER (ORDER BY coalesce(english_occupation, 'None')) - 1 AS INTEGER) AS english_occupation_encoded,
         CAST(dense_rank() OVER (ORDER BY coalesce(house_owner_flag, 'None')) - 1 AS INTEGER) AS house_owner_flag_encoded,
         CAST(dense_rank() OVER (ORDER BY coalesce(commute_distance, 'None')) - 1 AS INTEGER) AS commute_distance_encoded
  FROM static)
"""

FEATURES_CTE = """
features AS (
  SELECT s.customer_key, s.yearly_income, s.total_children, s.number_children_at_home,
         s.number_cars_owned, s.days_since_first_purchase, s.customer_age_days,
         p.total_orders, p.total_amount, p.avg_order_value, p.last_order_days,
         p.first_order_days, p.order_frequency, p.amount_std, p.amount_cv,
         p.last_order_days AS rfm_recency, p.total_orders AS rfm_frequency,
         p.total_amount AS rfm_monetary, t.r_score + t.f_score + t.m_score AS rfm_score,
         r.recent_6m_orders, r.recent_6m_amount, r.recent_12m_orders, r.recent_12m_amount,
         r.trend_6m_vs_12m_orders, r.trend_6m_vs_12m_amount,
         0 AS is_new_customer, coalesce(s.days_since_first_purchase, 0) AS customer_lifetime_days,
         e.gender_encoded, e.english_education_encoded, e.english_occupation_encoded,
         e.house_owner_flag_encoded, e.commute_distance_encoded
  FROM static s JOIN purchase p USING (customer_key) JOIN recent r USING (customer_key)
       JOIN tertiles t USING (customer_key) JOIN encoded e USING (customer_key)),
labels AS (
  SELECT c.customer_key,
         CASE WHEN a.customer_key IS NULL THEN 1 ELSE 0 END AS churn
  FROM dim_customer c LEFT JOIN (
    SELECT DISTINCT f.customer_key FROM fact_internet_sales f, cut
    WHERE CAST(f.order_date AS DATE) >= cut.cutoff
      AND CAST(f.order_date AS DATE) < CAST(cut.cutoff + INTERVAL 180 DAY AS DATE)) a
  USING (customer_key)),
training AS (SELECT * FROM features JOIN labels USING (customer_key))
"""

_ALL = "WITH " + ",".join([CUTOFF_CTES, HISTORY_CTE, BEHAVIOUR_CTE, STATIC_CTE, FEATURES_CTE])

CHURN_CUTOFF_SQL = ("WITH " + CUTOFF_CTES +
                    " SELECT cutoff, 180 AS horizon_days, first_date, last_date, long_span FROM cut")
STATIC_FEATURES_SQL = _ALL + " SELECT * FROM static"
PURCHASE_FEATURES_SQL = _ALL + " SELECT * FROM purchase"
RECENT_ACTIVITY_SQL = _ALL + " SELECT * FROM recent"
RFM_TERTILE_SCORES_SQL = _ALL + (" SELECT customer_key, r_score, f_score, m_score,"
                                 " r_score + f_score + m_score AS rfm_score FROM tertiles")
ENCODE_CATEGORIES_SQL = _ALL + " SELECT * FROM encoded"
CHURN_FEATURE_TABLE_SQL = _ALL + " SELECT * FROM features"
CHURN_LABELS_SQL = _ALL + " SELECT * FROM labels"
CHURN_RATE_SQL = _ALL + """
SELECT count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 0) AS retained,
       100.0 * count(*) FILTER (WHERE churn = 1) / count(*) AS churn_pct
FROM labels"""
CHURN_TRAINING_SET_SQL = _ALL + " SELECT * FROM training"
