"""Recency / frequency / monetary values, scores and customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.columns import half_even, money_sum
from cadence.operators.distributions import box_stats
from cadence.operators.moments import column_moments
from cadence.operators.ordering import exact_quantiles


def rfm_values(lines: DataFrame) -> DataFrame:
    """Per customer: recency, frequency and monetary value.

    ``lines`` has ``customer_key``, ``order_day`` and ``amount`` (for example
    :func:`cadence.operators.joins.currency_sales`). Lines without a day are
    left out. The snapshot is the latest day in the input plus one, so
    recency is at least 1. Frequency counts *lines* with an amount, not
    distinct orders; monetary is their sum (0 if none).

    One ``groupBy(customer)`` with map-side partial aggregation; a customer
    holding a large share of the lines is pre-aggregated in every map task
    before the shuffle. The snapshot is a single scalar.
    """
    dated = lines.where(F.col("order_day").isNotNull())
    per_customer = dated.groupBy("customer_key").agg(
        F.max("order_day").alias("last_day"),
        F.count("amount").alias("frequency"),
        money_sum(F.col("amount")).alias("monetary"),
    )
    last = dated.agg(F.max("order_day").alias("d")).first()["d"]
    snap = F.date_add(F.lit(last), 1) if last is not None else F.lit(None).cast("date")
    return per_customer.select(
        F.col("customer_key").cast("long").alias("customer_key"),
        F.datediff(snap, F.col("last_day")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)).alias("monetary"),
    )


MEASURES = ("recency", "frequency", "monetary")


def quantile_cuts(rfm: DataFrame, probs, names) -> dict[str, dict[str, float]]:
    """Exact interpolated quantiles of each RFM measure (a handful of scalars)."""
    long = rfm.select(*[F.col(m).cast("double").alias(m) for m in MEASURES]).unpivot(
        [], list(MEASURES), "measure", "value")
    kept = rfm.is_cached
    rfm.persist()
    rows = exact_quantiles(long, "value", probs, names, ["measure"]).collect()
    if not kept:
        rfm.unpersist()
    return {r["measure"]: {n: r[n] for n in names} for r in rows}


def _bin(col: str, edges: list[float]) -> Column:
    """1 + number of inner edges strictly below the value (right-closed bins)."""
    out = F.lit(1)
    for e in edges:
        out = out + F.when(F.col(col) > F.lit(e), 1).otherwise(0)
    return out


def rfm_quintile_scores(rfm: DataFrame) -> DataFrame:
    """Scores 1-5 from quintile edges; recency reversed; digits joined as a code.

    Repeated edges (common for frequency) merge bins instead of failing.
    """
    names = ["e20", "e40", "e60", "e80"]
    cuts = quantile_cuts(rfm, [0.2, 0.4, 0.6, 0.8], names)

    def score(measure: str) -> Column:
        if measure not in cuts:
            return F.lit(None).cast("int")
        return _bin(measure, [cuts[measure][n] for n in names])

    scored = rfm.select(
        "customer_key",
        (F.lit(6) - score("recency")).cast("int").alias("r_score"),
        score("frequency").cast("int").alias("f_score"),
        score("monetary").cast("int").alias("m_score"))
    return scored.withColumn("rfm_code", F.concat(
        F.col("r_score").cast("string"), F.col("f_score").cast("string"),
        F.col("m_score").cast("string")))


def standardize(df: DataFrame, cols, fit_on: DataFrame | None = None,
                suffix: str = "_z") -> DataFrame:
    """``(x - mean) / sd`` with population statistics from ``fit_on`` (default ``df``).

    A constant column (sd 0) is only centred. Nulls stay null. The statistics
    are one small row per column, applied as literals.
    """
    return scale(df, column_moments(fit_on if fit_on is not None else df, list(cols)), suffix)


def scale(df: DataFrame, moments: dict[str, tuple], suffix: str = "_z") -> DataFrame:
    """Standardize the columns named in ``moments``, a map to mean, population sd and more."""
    def z(c: str) -> Column:
        mean, sd = moments[c][:2]
        if mean is None:
            return F.lit(None).cast("double")
        return (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd or 1.0)
    return df.withColumns({f"{c}{suffix}": z(c) for c in moments})


def kmeans_segments(rfm: DataFrame, k: int = 4, seed: int = 42, max_iter: int = 300,
                    tol: float = 1e-9) -> DataFrame:
    """Standardize R, F and M and assign each customer a k-means cluster.

    Clusters are renumbered 0..k-1 by their centre (recency, then frequency,
    then monetary), so numbering does not depend on MLlib's internal order.
    The standardized table is persisted for the iterative fit; the fit runs
    until the centres stop moving, so every customer ends nearest to its
    own cluster's centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    z = standardize(rfm, MEASURES)
    zcols = [f"{m}_z" for m in MEASURES]
    vec = (VectorAssembler(inputCols=zcols, outputCol="features")
           .transform(z).persist())
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol,
                   featuresCol="features", predictionCol="cluster").fit(vec)
    centres = [(i, *map(float, c)) for i, c in enumerate(model.clusterCenters())]
    order = sorted(centres, key=lambda t: (t[1], t[2], t[3], t[0]))
    renumber = {old[0]: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in renumber.items()
                             for x in (F.lit(old), F.lit(new))])
    assigned = model.transform(vec)
    return assigned.select(*rfm.columns, *zcols,
                           mapping[F.col("cluster")].cast("int").alias("segment"))


#: Segment names and recommended actions, in rule order.
SEGMENT_ACTIONS = {
    "high_value": "retain",
    "high_potential": "prompt_repeat_purchase",
    "at_risk": "win_back",
    "general": "routine_contact",
}


def segment_means(segments: DataFrame) -> DataFrame:
    return segments.groupBy("segment").agg(
        *[F.avg(F.col(m).cast("double")).alias(f"{m}_mean") for m in MEASURES])


def segment_names(segments: DataFrame) -> DataFrame:
    """Name each segment by comparing its means with the median of segment means.

    The per-segment table has one row per segment, so the medians run over a
    handful of rows.
    """
    means = segment_means(segments)
    everything = Window.partitionBy()
    med = {m: F.median(f"{m}_mean").over(everything) for m in MEASURES}
    r, f_, m_ = (F.col(f"{m}_mean") for m in MEASURES)
    name = (F.when((r < med["recency"]) & (f_ > med["frequency"]) & (m_ > med["monetary"]),
                   "high_value")
            .when((r < med["recency"]) & (f_ > med["frequency"]), "high_potential")
            .when((r > med["recency"]) & (m_ < med["monetary"]), "at_risk")
            .otherwise("general"))
    actions = F.create_map(*[F.lit(x) for kv in SEGMENT_ACTIONS.items() for x in kv])
    named = means.withColumn("segment_name", name)
    return named.select(F.col("segment").cast("int"), "recency_mean", "frequency_mean",
                        "monetary_mean", "segment_name",
                        actions[F.col("segment_name")].alias("action"))


def segment_profile(segments: DataFrame) -> DataFrame:
    """Size and mean / sample std / min / max of R, F and M, rounded half-even to 2."""
    aggs = [F.count(F.lit(1)).alias("customers")]
    for m in MEASURES:
        x = F.col(m).cast("double")
        aggs += [half_even(F.avg(x)).alias(f"{m}_mean"),
                 half_even(F.stddev_samp(x)).alias(f"{m}_std"),
                 half_even(F.min(x)).alias(f"{m}_min"),
                 half_even(F.max(x)).alias(f"{m}_max")]
    return segments.groupBy(F.col("segment").cast("int").alias("segment")).agg(*aggs) \
        .withColumn("customers", F.col("customers").cast("long"))


def segment_zscores(segments: DataFrame) -> DataFrame:
    """Segment means standardized across segments (unweighted, population sd)."""
    means = segment_means(segments)
    everything = Window.partitionBy()
    cols = []
    for m in MEASURES:
        x = F.col(f"{m}_mean")
        mu, sd = F.avg(x).over(everything), F.stddev_pop(x).over(everything)
        cols.append(F.when(sd != 0, (x - mu) / sd).otherwise(x - mu).alias(f"{m[0]}_z"))
    return means.select(F.col("segment").cast("int"), *cols).withColumnsRenamed(
        {"r_z": "recency_z", "f_z": "frequency_z", "m_z": "monetary_z"})


def segment_product_preferences(lines: DataFrame, segments: DataFrame,
                                hierarchy: DataFrame) -> DataFrame:
    """Per segment and category: amount sum / mean / count and distinct products.

    Lines are pre-aggregated per (customer, product) before the join to the
    customer-grain segments, so a heavy customer is one row per product.
    """
    per_product = lines.groupBy("customer_key", "product_key").agg(
        money_sum(F.col("amount")).alias("_sum"), F.count("amount").alias("_n"))
    joined = (per_product.join(segments.select("customer_key", "segment"), "customer_key")
              .join(hierarchy.select("product_key", "category_name"), "product_key"))
    agg = joined.groupBy("segment", "category_name").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("amount_count"),
        F.count_distinct("product_key").alias("products"))
    return agg.select(
        F.col("segment").cast("int"), "category_name",
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("amount_sum"),
        F.when(F.col("amount_count") > 0,
               F.col("_sum").cast("double") / F.col("amount_count")).alias("amount_mean"),
        F.col("amount_count").cast("long"), F.col("products").cast("long"))


def segment_seasonality(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment and month of year (years pooled): amount sum, mean and count."""
    per_month = (lines.where(F.col("order_day").isNotNull())
                 .groupBy("customer_key", F.month("order_day").alias("month"))
                 .agg(money_sum(F.col("amount")).alias("_sum"), F.count("amount").alias("_n")))
    agg = (per_month.join(segments.select("customer_key", "segment"), "customer_key")
           .groupBy("segment", "month")
           .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("amount_count")))
    return agg.select(
        F.col("segment").cast("int"), F.col("month").cast("int"),
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("amount_sum"),
        F.when(F.col("amount_count") > 0,
               F.col("_sum").cast("double") / F.col("amount_count")).alias("amount_mean"),
        F.col("amount_count").cast("long"))


def customer_lifecycle(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segmented customer: first/last purchase, count, totals, lifetime days."""
    per = lines.groupBy("customer_key").agg(
        F.min("order_day").alias("first_purchase"), F.max("order_day").alias("last_purchase"),
        F.count("order_day").alias("purchase_count"),
        money_sum(F.col("amount")).alias("_sum"), F.count("amount").alias("_n"))
    return per.join(segments.select("customer_key", "segment"), "customer_key").select(
        F.col("customer_key").cast("long"), F.col("segment").cast("int"),
        "first_purchase", "last_purchase", F.col("purchase_count").cast("long"),
        F.coalesce(F.col("_sum").cast("double"), F.lit(0.0)).alias("total_amount"),
        F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n"))
        .alias("average_amount"),
        F.datediff("last_purchase", "first_purchase").cast("int").alias("lifecycle_days"))


def segment_box_stats(segments: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Box statistics of monetary value and lifetime days per segment.

    ``segments`` holds customer_key, segment and monetary; ``lifecycle`` the
    lifecycle_days of the same customers. Customers without a value don't count.
    """
    measures = segments.select("customer_key", "segment", "monetary").join(
        lifecycle.select("customer_key", "lifecycle_days"), "customer_key", "left")
    return (box_stats(measures, ["monetary", "lifecycle_days"], "segment")
            .withColumnsRenamed({"feature": "measure", "rows": "customers"}))


def segment_migration(before: DataFrame, after: DataFrame, spent: DataFrame) -> DataFrame:
    """Customers who moved between each pair of segments, and what they bought in between.

    ``before`` and ``after`` hold ``customer_key, segment`` at two dates; customers new since then
    come from segment -1. ``spent`` holds ``customer_key, amount`` between the dates.
    """
    moves = (after.select("customer_key", F.col("segment").alias("to_segment"))
             .join(before.select("customer_key", F.col("segment").alias("from_segment")), "customer_key", "left")
             .join(spent, "customer_key", "left")
             .groupBy(F.coalesce("from_segment", F.lit(-1)).alias("from_segment"), "to_segment")
             .agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("amount_between")))
    start = Window.partitionBy("from_segment")
    return moves.select("from_segment", "to_segment", "customers",
                        (F.col("customers") / F.sum("customers").over(start)).alias("share"), "amount_between")
