"""Point-in-time churn features and labels.

*History* is every order line dated before the cutoff ``C``; the label looks
at ``[C, C + horizon)``. Behaviour is aggregated by customer in one pass over
the history (one shuffle, partially combined map-side), and every later step
works at customer grain. The cutoff is resolved once to a literal date so
that the date predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import money_sum
from cadence.operators.ordering import exact_quantiles
from cadence.session import cut_lineage
from cadence.sources.warehouse import customers_from

#: Category codes sent to every executor; more are joined by a shuffle.
MAX_SENT_CODES = 100_000

HORIZON_DAYS = 180
MIN_HISTORY_DAYS = 365

#: The five text attributes turned into integer codes.
CATEGORY_COLUMNS = ["gender", "english_education", "english_occupation",
                    "house_owner_flag", "commute_distance"]

#: Customer attributes that features take over unchanged.
STATIC_COLUMNS = ["yearly_income", "total_children", "number_children_at_home", "number_cars_owned",
                  *CATEGORY_COLUMNS]

#: The 31 churn features, in the order the feature table lays them out.
FEATURE_COLUMNS = [
    "yearly_income", "total_children", "number_children_at_home", "number_cars_owned",
    "days_since_first_purchase", "customer_age_days",
    "total_orders", "total_amount", "avg_order_value", "last_order_days",
    "first_order_days", "order_frequency", "amount_std", "amount_cv",
    "rfm_recency", "rfm_frequency", "rfm_monetary", "rfm_score",
    "recent_6m_orders", "recent_6m_amount", "recent_12m_orders", "recent_12m_amount",
    "trend_6m_vs_12m_orders", "trend_6m_vs_12m_amount",
    "is_new_customer", "customer_lifetime_days",
    "gender_encoded", "english_education_encoded", "english_occupation_encoded",
    "house_owner_flag_encoded", "commute_distance_encoded",
]


def _day(fact: DataFrame) -> Column:
    return F.to_date(F.col("order_date"))


def _before(cutoff: dt.date) -> Column:
    """``order_date < cutoff`` on the raw timestamp, so the scan can push it."""
    return F.col("order_date") < F.lit(cutoff).cast("timestamp_ntz")


def _on_or_after(day: dt.date) -> Column:
    return F.col("order_date") >= F.lit(day).cast("timestamp_ntz")


# --------------------------------------------------------------------------
# Cutoff
# --------------------------------------------------------------------------

def churn_cutoff(fact: DataFrame, horizon_days: int = HORIZON_DAYS,
                 min_history_days: int = MIN_HISTORY_DAYS,
                 fallback_share: float = 0.8) -> DataFrame:
    """One row: ``cutoff``, ``horizon_days``, ``first_date``, ``last_date``, ``long_span``.

    With at least ``min_history_days + horizon_days`` between the first and
    last order day, the cutoff leaves a full outcome window before the last
    day. Otherwise it is the order day at 0-based position
    ``floor(fallback_share · n)`` of all dated lines (repeats counted).
    Lines are first counted per day, so the running count runs over a table
    bounded by the calendar.
    """
    daily = (fact.select(_day(fact).alias("d")).where(F.col("d").isNotNull())
             .groupBy("d").agg(F.count(F.lit(1)).alias("lines")))
    everything = Window.partitionBy()
    upto = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    ranked = daily.select(
        "d", "lines",
        F.sum("lines").over(upto).alias("through"),
        F.sum("lines").over(everything).alias("n"),
        F.min("d").over(everything).alias("first_date"),
        F.max("d").over(everything).alias("last_date"))
    target = F.floor(F.lit(fallback_share) * F.col("n"))
    summary = ranked.groupBy().agg(
        F.first("first_date").alias("first_date"),
        F.first("last_date").alias("last_date"),
        F.min(F.when(F.col("through") > target, F.col("d"))).alias("fallback"))
    long_span = F.datediff("last_date", "first_date") >= (min_history_days + horizon_days)
    return summary.select(
        F.when(long_span, F.date_sub("last_date", horizon_days))
        .otherwise(F.col("fallback")).alias("cutoff"),
        F.lit(horizon_days).cast("int").alias("horizon_days"),
        "first_date", "last_date", long_span.alias("long_span"))


def resolve_cutoff(fact: DataFrame, **kwargs) -> dt.date:
    """The cutoff as a Python date (one scalar through the driver)."""
    row = churn_cutoff(fact, **kwargs).first()
    if row is None or row["cutoff"] is None:
        raise ValueError("no dated order lines: cannot choose a churn cutoff")
    return row["cutoff"]


# --------------------------------------------------------------------------
# Customer-grain features
# --------------------------------------------------------------------------

def history_keys(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Distinct customers with a line before the cutoff (deduplicated map-side)."""
    return fact.where(_before(cutoff)).select(
        F.col("customer_key").cast("long").alias("customer_key")).distinct()


def static_features(dim_customer: DataFrame, fact: DataFrame, cutoff: dt.date,
                    history: DataFrame | None = None) -> DataFrame:
    """Demographics and tenure of customers with history, values unchanged.

    ``history`` may pass the customers with history when the caller already
    has them at customer grain (one distinct key per row), which saves a
    pass over the order lines.
    """
    cust = customers_from(dim_customer)
    keys = history if history is not None else history_keys(fact, cutoff)
    with_history = cust.join(keys, "customer_key", "left_semi")
    return with_history.select("customer_key", *static_measures(F.lit(cutoff)))


def static_measures(cutoff: Column) -> list[Column]:
    """Demographic attributes, days since the first purchase and age, as of ``cutoff``."""
    return [*[F.col(c) for c in STATIC_COLUMNS],
            F.datediff(cutoff, "date_first_purchase").cast("int").alias("days_since_first_purchase"),
            F.datediff(cutoff, "birth_date").cast("int").alias("customer_age_days")]


def behaviour_features(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Purchase and recent-activity features in a single aggregate by customer.

    Counts are of *lines*, not distinct orders: repeats, restatements and
    returns each count. The 6- and 12-month windows start on the cutoff minus
    that many calendar months, clamped to the month's last day.
    """
    c = F.lit(cutoff)
    start6, start12 = F.add_months(c, -6), F.add_months(c, -12)
    hist = fact.where(_before(cutoff)).select(
        F.col("customer_key").cast("long").alias("customer_key"),
        _day(fact).alias("d"), F.col("sales_amount").alias("amount"))
    in6, in12 = F.col("d") >= start6, F.col("d") >= start12
    agg = hist.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("amount")).alias("_sum"),
        F.max("d").alias("_last"), F.min("d").alias("_first"),
        F.stddev_samp(F.col("amount").cast("double")).alias("_std"),
        F.count_if(in6).alias("recent_6m_orders"),
        money_sum(F.when(in6, F.col("amount"))).alias("_sum6"),
        F.count_if(in12).alias("recent_12m_orders"),
        money_sum(F.when(in12, F.col("amount"))).alias("_sum12"))
    return behaviour_measures(agg, c)


def behaviour_measures(sums: DataFrame, cutoff: Column, keys: tuple[str, ...] = ("customer_key",)
                       ) -> DataFrame:
    """Purchase and recent-activity features from per-customer counts, sums and dates.

    ``cutoff`` is a literal or a column, so the sums of several cutoffs can be turned at once.
    """
    total = F.coalesce(F.col("_sum").cast("double"), F.lit(0.0))
    a6 = F.coalesce(F.col("_sum6").cast("double"), F.lit(0.0))
    a12 = F.coalesce(F.col("_sum12").cast("double"), F.lit(0.0))
    o6, o12 = F.col("recent_6m_orders"), F.col("recent_12m_orders")
    out = sums.select(
        *keys, F.col("total_orders").cast("long").alias("total_orders"),
        total.alias("total_amount"),
        (total / F.col("total_orders")).alias("avg_order_value"),
        F.datediff(cutoff, "_last").cast("int").alias("last_order_days"),
        F.datediff(cutoff, "_first").cast("int").alias("first_order_days"),
        F.coalesce(F.col("_std"), F.lit(0.0)).alias("amount_std"),
        o6.cast("long").alias("recent_6m_orders"), a6.alias("recent_6m_amount"),
        o12.cast("long").alias("recent_12m_orders"), a12.alias("recent_12m_amount"),
        F.when(o12 > 0, F.least((o6 / 6.0) / (o12 / 12.0), F.lit(5.0)))
        .otherwise(0.0).alias("trend_6m_vs_12m_orders"),
        F.when(a12 > 0, F.least((a6 / 6.0) / (a12 / 12.0), F.lit(5.0)))
        .otherwise(0.0).alias("trend_6m_vs_12m_amount"))
    days = F.col("last_order_days")
    out = out.withColumn(
        "order_frequency",
        F.when(days != 0, F.col("total_orders") / (days / 365.0)).otherwise(0.0))
    std, avg = F.col("amount_std"), F.col("avg_order_value")
    return out.withColumn(
        "amount_cv", F.when((std > 0) & (avg > 0), F.least(std / avg, F.lit(10.0)))
        .otherwise(0.0))


PURCHASE_COLUMNS = ["customer_key", "total_orders", "total_amount", "avg_order_value",
                    "last_order_days", "first_order_days", "order_frequency",
                    "amount_std", "amount_cv"]
RECENT_COLUMNS = ["customer_key", "recent_6m_orders", "recent_6m_amount",
                  "recent_12m_orders", "recent_12m_amount",
                  "trend_6m_vs_12m_orders", "trend_6m_vs_12m_amount"]


def purchase_features(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Counts, amounts, recency, frequency and amount spread before the cutoff."""
    return behaviour_features(fact, cutoff).select(PURCHASE_COLUMNS)


def recent_activity(fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """Line counts and amounts in the last 6 and 12 months, and their trend."""
    return behaviour_features(fact, cutoff).select(RECENT_COLUMNS)


def tertile_cuts(behaviour: DataFrame) -> dict[str, tuple[float, float]]:
    """The 0.33 and 0.67 quantiles of recency, frequency and monetary value.

    Six numbers, computed by the distributed exact-quantile helper.
    """
    long = behaviour.select(
        F.col("last_order_days").cast("double").alias("recency"),
        F.col("total_orders").cast("double").alias("frequency"),
        F.col("total_amount").cast("double").alias("monetary"),
    ).unpivot([], ["recency", "frequency", "monetary"], "measure", "value")
    rows = exact_quantiles(long, "value", [0.33, 0.67], ["p33", "p67"], ["measure"]).collect()
    return {r["measure"]: (r["p33"], r["p67"]) for r in rows}


def rfm_tertile_scores(behaviour: DataFrame, cuts: dict | None = None) -> DataFrame:
    """Score recency (low is good), frequency and monetary value 1-3 and sum them."""
    cuts = cuts if cuts is not None else tertile_cuts(behaviour)

    def high_is_good(col: str, measure: str) -> Column:
        p33, p67 = cuts.get(measure, (None, None))
        if p33 is None:
            return F.lit(None).cast("int")
        return (F.when(F.col(col) >= p67, 3).when(F.col(col) >= p33, 2).otherwise(1))

    p33, p67 = cuts.get("recency", (None, None))
    r = (F.when(F.col("last_order_days") <= p33, 3)
         .when(F.col("last_order_days") <= p67, 2).otherwise(1)) if p33 is not None \
        else F.lit(None).cast("int")
    scored = behaviour.select(
        "customer_key", r.cast("int").alias("r_score"),
        high_is_good("total_orders", "frequency").cast("int").alias("f_score"),
        high_is_good("total_amount", "monetary").cast("int").alias("m_score"))
    return scored.withColumn(
        "rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def category_codes(static: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column_name, value, code): 0-based rank of each distinct value.

    Nulls become the text ``None``; values are ranked by code point, not
    trimmed or case-folded. The table is one row per distinct category value.
    """
    values = (static.select(*[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in cols])
              .unpivot([], cols, "column_name", "value").distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value",
                         (F.dense_rank().over(w) - 1).cast("int").alias("code"))


def encode_categories(static: DataFrame, cols: list[str] = CATEGORY_COLUMNS,
                      codes: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_encoded`` for each text attribute (see :func:`category_codes`).

    Each column is joined to its part of the code table, which is broadcast if it is small
    and shuffled otherwise, so any number of values can be encoded. A value without a code
    gets null.
    """
    codes = cut_lineage(codes if codes is not None else category_codes(static, cols))
    few = codes.count() <= MAX_SENT_CODES
    out = static
    for c in cols:
        own = codes.where(F.col("column_name") == c).select(
            F.col("value").alias("_value"), F.col("code").alias(f"{c}_encoded"))
        out = (out.join(F.broadcast(own) if few else own,
                        F.coalesce(F.col(c), F.lit("None")) == F.col("_value"), "left").drop("_value"))
    return out


def feature_table(dim_customer: DataFrame, fact: DataFrame, cutoff: dt.date) -> DataFrame:
    """The 31 point-in-time churn features per customer with history.

    Customers without history are never scored, so ``is_new_customer`` is 0
    throughout; ``customer_lifetime_days`` repeats the tenure with 0 for an
    unknown first purchase. The RFM copies repeat recency, line count and
    total amount under their RFM names.
    """
    # Read three times (history keys, tertile cuts, the join): cached rather
    # than re-aggregated, so the order lines are aggregated once.
    behaviour = behaviour_features(fact, cutoff).persist()
    static = static_features(dim_customer, fact, cutoff,
                             history=behaviour.select("customer_key"))
    scores = rfm_tertile_scores(behaviour)
    encoded = encode_categories(static)
    joined = (encoded.join(behaviour, "customer_key", "inner")
              .join(scores.select("customer_key", "rfm_score"), "customer_key", "inner"))
    return joined.select("customer_key", *feature_columns())


def feature_columns() -> list[Column]:
    """The 31 features in order, from encoded static attributes, behaviour and the RFM score."""
    derived = {
        "rfm_recency": F.col("last_order_days"), "rfm_frequency": F.col("total_orders"),
        "rfm_monetary": F.col("total_amount"), "is_new_customer": F.lit(0).cast("int"),
        "customer_lifetime_days": F.coalesce(F.col("days_since_first_purchase"), F.lit(0)).cast("int")}
    return [derived.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS]


def churn_labels(dim_customer: DataFrame, fact: DataFrame, cutoff: dt.date,
                 horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Every customer: ``churn`` 0 if they bought in ``[C, C + horizon)``, else 1."""
    end = cutoff + dt.timedelta(days=horizon_days)
    active = (fact.where(_on_or_after(cutoff) & ~_on_or_after(end))
              .select(F.col("customer_key").cast("long").alias("customer_key"))
              .distinct().withColumn("_active", F.lit(True)))
    cust = dim_customer.select(F.col("customer_key").cast("long").alias("customer_key"))
    return cust.join(active, "customer_key", "left").select(
        "customer_key", F.when(F.col("_active"), 0).otherwise(1).cast("int").alias("churn"))


def churn_rate(labels: DataFrame) -> DataFrame:
    """Customers, churned, retained and the churn percentage."""
    return labels.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("churn") == 1).alias("churned"),
        F.count_if(F.col("churn") == 0).alias("retained"),
    ).select(F.col("customers").cast("long"), F.col("churned").cast("long"),
             F.col("retained").cast("long"),
             F.try_divide(100.0 * F.col("churned"), F.col("customers").cast("double"))
             .alias("churn_pct"))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Features with the churn label, for customers present in both."""
    return features.join(labels, "customer_key", "inner")
