"""Churn features and labels as of several dates, from one pass over the order lines.

All windows of all cutoffs (history, last 6 and 12 months, outcome) begin and end on a few
dates. Between two of these dates every line counts for the same windows, so lines are first
added up per customer and interval, combined map-side. Each window of each cutoff is then a
sum over whole intervals. The lines are scanned and shuffled once, however many cutoffs
there are.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.columns import money_sum
from cadence.operators import features as fe
from cadence.operators.ordering import exact_quantiles
from cadence.sources.warehouse import customers_from

#: Money has four decimals; squares are summed as whole ten-thousandths.
MONEY_UNITS = 10_000


def spaced_cutoffs(first: dt.date, last: dt.date, horizon_days: int = fe.HORIZON_DAYS,
                   min_history_days: int = fe.MIN_HISTORY_DAYS) -> list[dt.date]:
    """Dates ``horizon_days`` apart, oldest first, the newest that far before ``last``.

    Each leaves ``min_history_days`` of history after ``first``.
    """
    found, cutoff = [], last - dt.timedelta(days=horizon_days)
    while cutoff >= first + dt.timedelta(days=min_history_days):
        found.append(cutoff)
        cutoff -= dt.timedelta(days=horizon_days)
    return found[::-1]


def months_before(day: dt.date, months: int) -> dt.date:
    """The same day ``months`` earlier, or that month's last day if it is shorter."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def interval_sums(fact: DataFrame, bounds: Sequence[dt.date]) -> DataFrame:
    """Mergeable sums per customer and interval between two neighbouring ``bounds``.

    Lines before the first and from the last bound on form intervals of their own; undated
    lines are left out.
    """
    day = F.to_date("order_date")
    interval = reduce(lambda n, b: n + (day >= F.lit(b)).cast("int"), sorted(bounds), F.lit(0))
    units = (F.col("sales_amount") * MONEY_UNITS).cast("decimal(19, 0)")
    return (fact.where(F.col("order_date").isNotNull())
            .select(F.col("customer_key").cast("long").alias("customer_key"), day.alias("day"),
                    interval.alias("interval"), "sales_amount", units.alias("units"))
            .groupBy("customer_key", "interval").agg(
                F.count(F.lit(1)).alias("lines"), F.count("units").alias("amounts"),
                money_sum(F.col("sales_amount")).alias("amount"),
                F.sum((F.col("units") * F.col("units")).cast("decimal(38, 0)")).alias("squares"),
                F.min("day").alias("first"), F.max("day").alias("last")))


def snapshot_behaviour(fact: DataFrame, cutoffs: Sequence[dt.date],
                       horizon_days: int = fe.HORIZON_DAYS) -> DataFrame:
    """Behaviour features and ``churn`` per cutoff and customer with a line before it.

    Equal to :func:`features.behaviour_features` and :func:`features.churn_labels` at each
    cutoff. ``churn`` is 0 if the customer has a line within ``horizon_days`` from the cutoff.
    """
    windows = [(c, months_before(c, 6), months_before(c, 12), c + dt.timedelta(days=horizon_days)) for c in cutoffs]
    sums = interval_sums(fact, sorted({day for window in windows for day in window}))
    # All lines of an interval lie in the same windows, so its first day decides.
    dates = F.array(*[F.struct(*[F.lit(day).alias(name) for name, day in
                                 zip(("cutoff", "since6", "since12", "until"), window)]) for window in windows])
    parts = (sums.withColumn("window", F.explode(dates)).where("first < window.until")
             .select("*", F.col("window.cutoff").alias("cutoff")).withColumns({
                 "before": F.col("first") < F.col("cutoff"),
                 "in6": F.expr("first >= window.since6 and first < cutoff"),
                 "in12": F.expr("first >= window.since12 and first < cutoff")}))

    def total(value: str, window: str) -> Column:
        return F.sum(F.when(F.col(window), F.col(value)))

    merged = parts.groupBy("cutoff", "customer_key").agg(
        total("lines", "before").alias("total_orders"), total("amounts", "before").alias("_n"),
        total("amount", "before").alias("_sum"), total("squares", "before").alias("_squares"),
        F.max(F.when(F.col("before"), F.col("last"))).alias("_last"), F.min("first").alias("_first"),
        F.coalesce(total("lines", "in6"), F.lit(0)).alias("recent_6m_orders"), total("amount", "in6").alias("_sum6"),
        F.coalesce(total("lines", "in12"), F.lit(0)).alias("recent_12m_orders"), total("amount", "in12").alias("_sum12"),
        F.min(F.col("before").cast("int")).alias("churn")).where("total_orders > 0")
    # Whole numbers keep the spread exact: equal amounts have none.
    units = (F.col("_sum") * MONEY_UNITS).cast("decimal(19, 0)")
    n = F.col("_n").cast("decimal(10, 0)")
    spread = (F.col("_squares").cast("decimal(27, 0)") * n - units * units).cast("double")
    deviation = F.when(F.col("_n") > 1, F.sqrt(spread / (F.col("_n").cast("double") * (F.col("_n") - 1))) / MONEY_UNITS)
    return fe.behaviour_measures(merged.withColumn("_std", deviation), F.col("cutoff"),
                                 keys=("cutoff", "customer_key", "churn"))


def _rfm_score(behaviour: DataFrame) -> DataFrame:
    """Add ``rfm_score`` against the tertile cuts of each cutoff's own customers."""
    measures = {"recency": "last_order_days", "frequency": "total_orders", "monetary": "total_amount"}
    values = behaviour.select("cutoff", *[F.col(c).cast("double").alias(m) for m, c in measures.items()]).unpivot(
        ["cutoff"], list(measures), "measure", "value")
    cuts = exact_quantiles(values, "value", [0.33, 0.67], ["p33", "p67"], ["cutoff", "measure"])
    wide = cuts.groupBy("cutoff").agg(*[F.max(F.when(F.col("measure") == m, F.col(p))).alias(f"_{m}_{p}")
                                        for m in measures for p in ("p33", "p67")])
    recency = F.expr("case when last_order_days <= _recency_p33 then 3 when last_order_days <= _recency_p67 then 2 else 1 end")
    high = [F.expr(f"case when {measures[m]} >= _{m}_p67 then 3 when {measures[m]} >= _{m}_p33 then 2 else 1 end")
            for m in ("frequency", "monetary")]
    # One row per cutoff.
    return (behaviour.join(F.broadcast(wide), "cutoff")
            .withColumn("rfm_score", (recency + high[0] + high[1]).cast("int"))
            .drop(*[c for c in wide.columns if c != "cutoff"]))


def known_customers(dim_customer: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Behaviour rows of customers in the dimension, with their static attributes as of the cutoff."""
    joined = customers_from(dim_customer).join(behaviour, "customer_key")
    measured = [c for c in behaviour.columns if c != "customer_key"]
    return joined.select("customer_key", *measured, *fe.static_measures(F.col("cutoff")))


def snapshot_features(dim_customer: DataFrame, behaviour: DataFrame, codes: DataFrame) -> DataFrame:
    """``cutoff, customer_key, churn`` and the 31 features, for every cutoff in ``behaviour``.

    ``codes`` are the category codes in use (see :func:`features.category_codes`), for example
    those a model was trained with. A value without a code gets null; its customer stays.
    """
    encoded = fe.encode_categories(known_customers(dim_customer, _rfm_score(behaviour)), codes=codes)
    return encoded.select("cutoff", "customer_key", "churn", *fe.feature_columns())
