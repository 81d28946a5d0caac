"""Features at several dates, stored models, and the jobs that use both."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import features as fe
from cadence.operators import snapshots
from cadence.plans import monitoring
from cadence.session import cut_lineage
from cadence.sources.warehouse import Warehouse


def test_cutoffs_and_months():
    day = dt.date
    assert snapshots.spaced_cutoffs(day(2022, 1, 1), day(2023, 12, 31)) == [day(2023, 1, 5), day(2023, 7, 4)]
    assert snapshots.spaced_cutoffs(day(2022, 1, 1), day(2022, 12, 31)) == []
    assert snapshots.months_before(day(2024, 8, 31), 6) == day(2024, 2, 29)
    assert snapshots.months_before(day(2024, 1, 15), 12) == day(2023, 1, 15)


def test_features_at_every_cutoff_equal_separate_runs(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    cutoffs = [dt.date(2023, 8, 31), dt.date(2024, 2, 29), dt.date(2025, 7, 1)]
    behaviour = snapshots.snapshot_behaviour(wh.sales, cutoffs)
    plan = behaviour._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 1  # the order lines are read once
    behaviour = cut_lineage(behaviour)
    for cutoff in cutoffs:
        own = behaviour.where(F.col("cutoff") == F.lit(cutoff))
        codes = fe.category_codes(fe.static_features(wh.customers, wh.sales, cutoff))
        got = snapshots.snapshot_features(wh.customers, own, codes).orderBy("customer_key")
        expected = fe.training_set(fe.feature_table(wh.customers, wh.sales, cutoff),
                                   fe.churn_labels(wh.customers, wh.sales, cutoff)).orderBy("customer_key")
        columns = ["customer_key", "churn", *fe.FEATURE_COLUMNS]
        a, b = (df.select(*[F.col(c).cast("double") for c in columns]).toPandas().to_numpy(float) for df in (got, expected))
        assert a.shape == b.shape and len(a) > 50
        assert np.allclose(a, b, rtol=1e-12, atol=1e-12, equal_nan=True)


@pytest.fixture(scope="module")
def invented(spark):
    """Invented customers whose churn follows two features; one feature has gaps."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3))
    churn = (x[:, 0] - x[:, 1] + rng.normal(size=400) > 0).astype(int)
    rows = [(i, *map(float, r[:2]), None if i % 7 == 0 else float(r[2]), int(c)) for i, (r, c) in enumerate(zip(x, churn))]
    return spark.createDataFrame(rows, "customer_key long, a double, b double, c double, churn int")


def test_current_scores_keep_customers_with_unseen_values(spark, medium_dir, tmp_path, monkeypatch):
    """One customer who first bought after the training cutoff gets an invented occupation."""
    wh = Warehouse(spark, medium_dir)
    fact = wh.sales.where("order_date is not null")
    cutoff = fe.resolve_cutoff(wh.sales)
    late = (fact.groupBy("customer_key").agg(F.min("order_date").alias("first")).where(F.col("first") >= F.lit(cutoff))
            .join(wh.customers, "customer_key").agg(F.min("customer_key")).first()[0])
    occupation = F.when(F.col("customer_key") == late, "Lighthouse Keeper").otherwise(F.col("english_occupation"))
    changed = wh.customers.withColumn("english_occupation", occupation)
    monkeypatch.setattr(Warehouse, "customers", property(lambda self: changed))
    scores = monitoring.current_churn_scores_job(spark, medium_dir, str(tmp_path)).toPandas().set_index("customer_key")
    expected = fact.join(wh.customers, "customer_key", "left_semi").groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("amount")).toPandas()
    expected = expected.set_index("customer_key").loc[scores.index]
    assert late in scores.index and scores.index.is_unique and len(scores) == len(expected)
    assert (scores.total_orders == expected.n).all() and np.allclose(scores.total_amount, expected.amount)
    assert scores.churn_probability.between(0, 1).all()
    stale, active = scores.last_order_days > 365, scores.last_order_days <= 90
    assert scores.churn_probability[stale].mean() > scores.churn_probability[active].mean()
    calls = spark.read.option("header", True).csv(f"{tmp_path}/call_list").count()
    assert calls == (scores.churn_probability >= 0.7).sum()


def test_backtest_judges_later_cutoffs_only(spark, medium_dir, tmp_path):
    found = monitoring.churn_backtest_job(spark, medium_dir, str(tmp_path)).toPandas()
    fact = Warehouse(spark, medium_dir).sales
    first, last = fact.agg(F.to_date(F.min("order_date")), F.to_date(F.max("order_date"))).first()
    later = snapshots.spaced_cutoffs(first, last)[1:]
    assert sorted(zip(found.cutoff, found.model)) == [(c, m) for c in later for m in ("logistic", "random_forest", "svm")]
    for cutoff, rows in found.groupby("cutoff"):
        labels = fe.churn_labels(Warehouse(spark, medium_dir).customers, fact, cutoff)
        known = labels.join(fe.history_keys(fact, cutoff), "customer_key").agg(F.count("*"), F.sum("churn")).first()
        assert set(zip(rows.customers, rows.churned)) == {tuple(known)}
        assert rows.auc.max() > 0.6
    levels = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/risk_levels")
    assert levels.agg(F.sum("customers")).first()[0] == found.customers.sum()


def test_reasons_add_up_to_the_score(spark, medium_dir, tmp_path):
    rows = monitoring.churn_reasons_job(spark, medium_dir, str(tmp_path)).toPandas()
    assert not set(rows.feature) & set(monitoring.COPIED_FEATURES) and not rows.duplicated(["customer_key", "feature"]).any()
    by_customer = rows.groupby("customer_key")
    odds = by_customer.contribution.sum() + rows.base.iloc[0]
    assert rows.base.nunique() == 1 and np.allclose(by_customer.churn_probability.first(), 1 / (1 + np.exp(-odds)), atol=1e-12)
    assert (rows.contribution[rows.value.isna()] == 0).all()
    ordered = rows.sort_values(["customer_key", "contribution", "feature"], ascending=[True, False, True])
    assert (ordered["rank"] == ordered.groupby("customer_key").cumcount() + 1).all()
    for _, own in rows.dropna(subset="value").groupby("feature"):  # one linear function of the value
        if own.value.nunique() > 1:
            line = np.polyfit(own.value, own.contribution, 1)
            assert np.allclose(np.polyval(line, own.value), own.contribution, atol=1e-6)
    listed = spark.read.option("header", True).csv(f"{tmp_path}/reasons").count()
    assert listed == 3 * (by_customer.churn_probability.first() >= 0.7).sum()
