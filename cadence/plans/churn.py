"""Churn prediction: the end-to-end job, its one-row summary and per-model queries.

The job runs: cutoff → customer features and labels (one aggregation of the
order lines by customer) → training rows, checkpointed → ordered split →
selection and scaling on training rows → three classifiers → the best test
AUC scores every customer → risk levels and the high-risk list.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import evaluation as ev
from cadence.operators import features as fe
from cadence.operators import models as ml
from cadence.operators import risk
from cadence.operators.segmentation import standardize
from cadence.session import checkpoint_dir, cut_lineage
from cadence.sources.sinks import write_table
from cadence.sources.warehouse import Warehouse


def _labelled_rows(spark: SparkSession, base_dir: str):
    """Checkpointed training rows, the cutoff, and every customer's label (persisted)."""
    wh = Warehouse(spark, base_dir)
    fact, customers = wh.sales, wh.customers
    cutoff = fe.resolve_cutoff(fact)
    labels = fe.churn_labels(customers, fact, cutoff).persist()
    training = fe.training_set(fe.feature_table(customers, fact, cutoff), labels)
    return cut_lineage(training), cutoff, labels


def training_rows(spark: SparkSession, base_dir: str):
    """Checkpointed training rows and the cutoff they were built for."""
    training, cutoff, labels = _labelled_rows(spark, base_dir)
    labels.unpersist()
    return training, cutoff


def _split(spark: SparkSession, base_dir: str) -> DataFrame:
    training, _ = training_rows(spark, base_dir)
    return cut_lineage(ml.ordered_split(training))


def ordered_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position by customer key and train/test split of the training rows."""
    return _split(spark, base_dir).select(
        "customer_key", F.col("position").cast("long"), "split", "churn")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature of every customer, raw and scaled with training statistics."""
    split = _split(spark, base_dir)
    cols = fe.FEATURE_COLUMNS
    scaled = standardize(split, cols, fit_on=split.where(F.col("split") == "train"))
    raw = scaled.select("customer_key", "split", *[F.col(c).cast("double") for c in cols]) \
        .unpivot(["customer_key", "split"], cols, "feature", "raw")
    z = scaled.select("customer_key", *[F.col(f"{c}_z").alias(c) for c in cols]) \
        .unpivot(["customer_key"], cols, "feature", "scaled")
    return raw.join(z, ["customer_key", "feature"]).select(
        "customer_key", "feature", "split", "raw", "scaled")


def _design(spark: SparkSession, base_dir: str) -> ml.Design:
    return ml.prepare(_split(spark, base_dir), fe.FEATURE_COLUMNS)


def random_forest_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    design = _design(spark, base_dir)
    return ml.test_predictions(ml.fit_random_forest(design), design)


def logistic_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    design = _design(spark, base_dir)
    return ml.test_predictions(ml.fit_logistic(design), design)


def svm_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    design = _design(spark, base_dir)
    return ml.test_predictions(ml.fit_kernel_svm(design), design)


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    design = _design(spark, base_dir)
    return ml.feature_importance(ml.fit_random_forest(design), ml.fit_logistic(design),
                                 design.features, spark=spark)


def expanding_window_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    return ml.expanding_window_cv(_split(spark, base_dir), fe.FEATURE_COLUMNS)


def compare_candidates(design: ml.Design, fitted: dict[str, tuple[object, float]]) -> DataFrame:
    """Test metrics of each fitted candidate, the winner marked; every model scores the test rows once."""
    test = design.rows.where(F.col("split") == "test")
    scored = [ml.score(model, design, test).select(
        F.lit(name).alias("model"), F.col("churn").alias("label"), F.col("probability").alias("score"), "prediction")
        for name, (model, _) in fitted.items()]
    fits = test.sparkSession.createDataFrame(
        [(name, float(seconds), i) for i, (name, (_, seconds)) in enumerate(fitted.items())],
        "model string, fit_seconds double, candidate int")
    return cut_lineage(ev.compare_models(cut_lineage(reduce(DataFrame.unionByName, scored)), fits))


@dataclass
class ChurnRun:
    """Everything one churn run produced (tables are lazy or persisted)."""

    predictions: DataFrame
    high_risk: DataFrame
    selection: DataFrame
    comparison: DataFrame
    cv: DataFrame
    gains: DataFrame
    summary: DataFrame
    out_dir: str


def run_churn(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> ChurnRun:
    """Run the churn pipeline and write its seven output tables under ``out_dir``."""
    out = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/churn-{uuid.uuid4().hex}"
    # Labels cover every customer; they are built once for training and counts.
    training, cutoff, labels = _labelled_rows(spark, base_dir)
    split = cut_lineage(ml.ordered_split(training))
    design = ml.prepare(split, fe.FEATURE_COLUMNS)
    fitted = ml.fit_candidates(design)

    comparison = compare_candidates(design, fitted)
    best = comparison.where("winner").select("model", "auc").first()
    winner, best_auc = best["model"], best["auc"]

    scored = ml.score(fitted[winner][0], design)
    predictions = cut_lineage(scored.select(
        "customer_key", "churn", "split", F.lit(winner).alias("model"),
        F.col("probability").alias("churn_probability"), "prediction",
        risk.risk_level(F.col("probability")).alias("risk_level"),
        (F.col("probability") >= risk.HIGH_RISK_THRESHOLD).alias("high_risk")))
    high_risk = risk.high_risk_customers(
        predictions.withColumnRenamed("churn_probability", "probability"))
    selection = design.scores
    gains = ev.gains_table(predictions.where(F.col("split") == "test").select(
        "customer_key", F.col("churn").alias("label"),
        F.col("churn_probability").alias("score")))
    stability = ev.score_stability(predictions.select(
        "split", F.col("churn_probability").alias("score")))
    cv = cut_lineage(ml.expanding_window_cv(split, fe.FEATURE_COLUMNS))

    write_table(predictions, f"{out}/predictions")
    write_table(high_risk.orderBy("rank"), f"{out}/high_risk_customers")
    write_table(selection, f"{out}/selected_features")
    write_table(comparison, f"{out}/model_comparison")
    write_table(cv, f"{out}/cross_validation")
    write_table(gains, f"{out}/gains_table")
    write_table(stability, f"{out}/score_stability")

    counts = labels.agg(F.count(F.lit(1)).alias("customers"),
                        F.count_if(F.col("churn") == 1).alias("churned"))
    risk_counts = predictions.agg(F.count_if("high_risk").alias("high_risk_count"),
                                  F.count(F.lit(1)).alias("_scored"))
    cv_row = cv.select("mean_accuracy", "std_accuracy").first()
    kept = len(design.features)
    c_row, r_row = counts.first(), risk_counts.first()
    labels.unpersist()
    summary = spark.createDataFrame([(
        cutoff, fe.HORIZON_DAYS, c_row["customers"], c_row["churned"],
        c_row["churned"] / c_row["customers"] if c_row["customers"] else None,
        len(fe.FEATURE_COLUMNS), kept, cv_row["mean_accuracy"], cv_row["std_accuracy"],
        r_row["high_risk_count"],
        r_row["high_risk_count"] / r_row["_scored"] if r_row["_scored"] else None,
        winner, best_auc)],
        "cutoff date, horizon_days int, customers long, churned long, churn_rate double, "
        "features_total int, features_selected int, cv_accuracy_mean double, "
        "cv_accuracy_std double, high_risk_count long, high_risk_share double, "
        "best_model string, best_auc double")
    return ChurnRun(predictions, high_risk, selection, comparison, cv, gains, summary, out)


def churn_prediction_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    """Per customer with history: label, split, winning model's probability and risk."""
    return run_churn(spark, base_dir, out_dir).predictions


def churn_run_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """One row: cutoff, churn counts, features kept, CV accuracy, high risk, winner."""
    return run_churn(spark, base_dir, out_dir).summary
