"""Churn models in use: scores as of today, and how long a model stays good.

Both jobs take the features of all their dates from one pass over the order lines
(:mod:`cadence.operators.snapshots`), and score with models that carry their own scaling and
category codes (:mod:`cadence.operators.model_store`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import evaluation as ev
from cadence.operators import features as fe
from cadence.operators import model_store
from cadence.operators import models as ml
from cadence.operators import risk, snapshots
from cadence.operators.segmentation import scale
from cadence.plans.churn import compare_candidates
from cadence.session import checkpoint_dir, cut_lineage
from cadence.sources.sinks import write_table
from cadence.sources.warehouse import Warehouse

#: Short names of the candidate classifiers in reports over time.
REPORTED_NAMES = {"random_forest": "random_forest", "logistic_regression": "logistic", "kernel_svm": "svm"}


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _codes_at(customers: DataFrame, behaviour: DataFrame, cutoff: dt.date) -> DataFrame:
    """Category codes of the customers with history at one cutoff."""
    known = snapshots.known_customers(customers, behaviour.where(F.col("cutoff") == F.lit(cutoff)))
    return cut_lineage(fe.category_codes(known))


@dataclass(frozen=True)
class LatestFeatures:
    """Features to learn from (with labels) and to score today, under the same category codes."""

    training: DataFrame
    today: DataFrame
    codes: DataFrame


def latest_features(spark: SparkSession, base_dir: str) -> LatestFeatures:
    """Features at the last cutoff with a full outcome window, and on the day after the newest order."""
    warehouse = Warehouse(spark, base_dir)
    fact, customers = warehouse.sales, warehouse.customers
    dates = fe.churn_cutoff(fact).first()
    if dates is None or dates["cutoff"] is None:
        raise ValueError("no dated order lines: nobody can be scored")
    cutoff, today = dates["cutoff"], dates["last_date"] + dt.timedelta(days=1)
    behaviour = cut_lineage(snapshots.snapshot_behaviour(fact, [cutoff, today]))
    codes = _codes_at(customers, behaviour, cutoff)
    features = cut_lineage(snapshots.snapshot_features(customers, behaviour, codes))
    return LatestFeatures(features.where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff"),
                          features.where(F.col("cutoff") == F.lit(today)), codes)


def current_churn_scores_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every customer as of the day after the newest order, for retention calls.

    The best of the three classifiers is chosen at the last cutoff with a full outcome window,
    saved under ``<out>/model`` and loaded again before it scores, as a later run would do.
    Writes ``<out>/scores`` and ``<out>/call_list``, the customers at or above the high-risk
    threshold, highest first. Without ``out_dir`` a new folder below the cluster's checkpoint
    folder is used.
    """
    out = out_dir or _new_folder(spark, "current-scores")
    latest = latest_features(spark, base_dir)
    codes = latest.codes
    design = ml.prepare(cut_lineage(ml.ordered_split(latest.training)), fe.FEATURE_COLUMNS)
    fitted = ml.fit_candidates(design)
    winner = compare_candidates(design, fitted).where("winner").first()["model"]
    path = model_store.save(model_store.ChurnModel.of(winner, fitted[winner][0], design, codes), f"{out}/model")
    design.rows.unpersist()

    scored = model_store.load(spark, path).score(latest.today)
    scores = cut_lineage(scored.select(
        "customer_key", F.col("cutoff").alias("as_of"), "last_order_days", "total_orders", "total_amount",
        "churn_probability", risk.risk_level(F.col("churn_probability")).alias("risk_level")))
    write_table(scores, f"{out}/scores")
    calls = risk.high_risk_customers(scored.withColumnRenamed("churn_probability", "probability"))
    write_table(calls.orderBy("rank"), f"{out}/call_list")
    return scores


#: Features that repeat others under a second name; a reason would be split between both.
COPIED_FEATURES = ("rfm_recency", "rfm_frequency", "rfm_monetary", "customer_lifetime_days")


def churn_reasons_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, reasons: int = 3) -> DataFrame:
    """How much each feature raises or lowers every customer's current churn score.

    The score is that of the logistic model, whose log odds are a sum: an intercept (``base``) and
    one ``contribution`` per feature, 0 where the value is missing. Writes ``<out>/reasons``, the
    strongest ones of each customer at or above the high-risk threshold.
    """
    out = out_dir or _new_folder(spark, "churn-reasons")
    latest = latest_features(spark, base_dir)
    design = ml.prepare(cut_lineage(ml.ordered_split(latest.training)),
                        [c for c in fe.FEATURE_COLUMNS if c not in COPIED_FEATURES])
    model = ml.fit_logistic(design)
    weights = dict(zip(design.features, map(float, model.coefficients.toArray())))
    scaled = scale(latest.today, {c: design.scaling[c] for c in weights})
    design.rows.unpersist()
    parts = {c: F.coalesce(F.lit(w) * F.col(f"{c}_z"), F.lit(0.0)) for c, w in weights.items()}
    odds = reduce(lambda total, part: total + part, parts.values(), F.lit(model.intercept))
    # A customer's features are ranked within their own row.
    ranked = F.array_sort(F.array(*[F.struct((-part).alias("lowers"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                                    for c, part in parts.items()]))
    found = cut_lineage(scaled.select("customer_key", (1 / (1 + F.exp(-odds))).alias("churn_probability"),
                                      F.posexplode(ranked).alias("place", "part")).select(
        "customer_key", "part.feature", "part.value", (0.0 - F.col("part.lowers")).alias("contribution"),
        (F.col("place") + 1).cast("int").alias("rank"), F.lit(float(model.intercept)).alias("base"), "churn_probability"))
    strongest = (F.col("churn_probability") >= risk.HIGH_RISK_THRESHOLD) & (F.col("rank") <= reasons)
    write_table(found.where(strongest), f"{out}/reasons")
    return found


BACKTEST_SCHEMA = ("cutoff date, model string, customers long, churned long, churn_rate double, "
                   "mean_probability double, auc double")


def churn_backtest_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the three classifiers at the oldest cutoff and judge them, unchanged, at all later ones.

    Cutoffs lie one outcome window apart, so training sees no line from the second one on.
    Writes ``<out>/scores`` (per cutoff, model and customer) and ``<out>/risk_levels`` (churn
    rate per risk level). With fewer than two cutoffs there is nothing to judge and the result
    is empty.
    """
    out = out_dir or _new_folder(spark, "churn-backtest")
    warehouse = Warehouse(spark, base_dir)
    dates = fe.churn_cutoff(warehouse.sales).first()
    cutoffs = snapshots.spaced_cutoffs(dates["first_date"], dates["last_date"]) if dates and dates["last_date"] else []
    if len(cutoffs) < 2:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    behaviour = cut_lineage(snapshots.snapshot_behaviour(warehouse.sales, cutoffs))
    codes = _codes_at(warehouse.customers, behaviour, cutoffs[0])
    features = cut_lineage(snapshots.snapshot_features(warehouse.customers, behaviour, codes))

    oldest = F.col("cutoff") == F.lit(cutoffs[0])
    training = features.where(oldest).drop("cutoff").withColumns({"split": F.lit("train"), "position": F.lit(0)})
    design = ml.prepare(training, fe.FEATURE_COLUMNS)
    later = features.where(~oldest)
    scored = [model_store.ChurnModel.of(name, model, design, codes).score(later).select(
        "cutoff", F.lit(REPORTED_NAMES[name]).alias("model"), "customer_key", "churn", "churn_probability")
        for name, (model, _) in ml.fit_candidates(design).items()]
    scores = cut_lineage(reduce(DataFrame.unionByName, scored))
    design.rows.unpersist()
    write_table(scores, f"{out}/scores", fmt="parquet")

    def counted(*keys: str) -> DataFrame:
        return scores.withColumn("level", risk.risk_level(F.col("churn_probability"))).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("customers"), F.sum("churn").cast("long").alias("churned"),
            F.avg(F.col("churn").cast("double")).alias("churn_rate"), F.avg("churn_probability").alias("mean_probability"))

    write_table(counted("cutoff", "model", "level"), f"{out}/risk_levels")
    area = ev.roc_auc(scores, ["cutoff", "model"], label="churn", score="churn_probability")
    return counted("cutoff", "model").join(area, ["cutoff", "model"]).select(
        "cutoff", "model", "customers", "churned", "churn_rate", "mean_probability", "auc")
