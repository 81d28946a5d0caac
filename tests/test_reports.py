"""Queries without reference SQL, against plain computations on collected rows."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import features as fe
from cadence.operators import quality
from cadence.operators.moments import nested_moments
from cadence.plans import churn, rfm
from cadence.sources.warehouse import Warehouse


def test_standardized_features_use_training_statistics(spark, small_dir):
    rows = churn.standardize_features(spark, small_dir).toPandas()
    assert set(rows.feature) == set(fe.FEATURE_COLUMNS)
    for _, own in rows.groupby("feature"):
        train = own.raw[own.split == "train"].dropna()
        expected = (own.raw - train.mean()) / (train.std(ddof=0) or 1.0)
        assert np.allclose(own.scaled.astype(float), expected.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)


def test_nested_moments_equal_separate_windows(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(1e6, 1, (200, 2)), rng.integers(0, 2, 200)
    rows = [(int(i // 50), int(b), float(a[0]), None if i % 3 else float(a[1]), 2.0) for i, (a, b) in enumerate(zip(x, y))]
    found = nested_moments(spark.createDataFrame(rows, "part int, y int, a double, b double, c double"), ["a", "b", "c"], "y", "part")
    for k in range(4):
        for c, values, kept in (("a", x[:, 0], np.ones(200, bool)), ("b", x[:, 1], np.arange(200) % 3 == 0)):
            own = kept & (np.arange(200) // 50 <= k)
            m = found[k][c]
            assert (m.n, m.mean) == (own.sum(), pytest.approx(values[own].mean(), rel=1e-12))
            assert m.sd == pytest.approx(values[own].std(), rel=1e-8)
            assert m.r == pytest.approx(np.corrcoef(values[own], y[own])[0, 1], rel=1e-6)
        assert found[k]["c"].r is None and found[k]["c"].sd == 0


def test_approximate_outliers_of_a_small_table_are_exact(spark, small_dir):
    fact = Warehouse(spark, small_dir).sales
    found = {r.column_name: r for r in quality.approx_outliers(fact).collect()}
    table = fact.select(*[F.col(c).cast("double") for c in quality.APPROX_IQR_COLUMNS]).toPandas()
    for name, values in table.items():
        v = np.sort(values.dropna())
        q1, q3 = (v[math.ceil(p * len(v)) - 1] for p in (0.25, 0.75))
        outside = ((v < q1 - 1.5 * (q3 - q1)) | (v > q3 + 1.5 * (q3 - q1))).sum()
        r = found[name]
        assert (r.q1, r.q3, r.non_null, r.outliers) == (q1, q3, len(v), outside) and r.share == pytest.approx(outside / len(v))


def test_segmentation_job_covers_every_customer(spark, medium_dir, tmp_path):
    found = rfm.rfm_segmentation_job(spark, medium_dir, str(tmp_path)).toPandas()
    values = rfm.rfm_values(spark, medium_dir).toPandas()
    assert sorted(found.customer_key) == sorted(values.customer_key) and found.customer_key.is_unique
    assert len(os.listdir(tmp_path)) > 0


def test_churn_run_is_consistent(spark, medium_dir, tmp_path):
    run = churn.run_churn(spark, medium_dir, str(tmp_path))
    summary, rows = run.summary.first(), run.predictions.toPandas()
    labels = fe.churn_rate(fe.churn_labels(Warehouse(spark, medium_dir).customers, Warehouse(spark, medium_dir).sales,
                                           summary.cutoff)).first()
    assert (summary.customers, summary.churned) == (labels.customers, labels.churned)
    assert summary.churn_rate == pytest.approx(labels.churned / labels.customers)
    assert rows.customer_key.is_unique and (rows.split == "train").sum() == math.floor(0.8 * len(rows))
    assert (rows.prediction == (rows.churn_probability > 0.5)).all() and (rows.high_risk == (rows.churn_probability >= 0.7)).all()
    assert summary.high_risk_count == rows.high_risk.sum() == run.high_risk.count()
    assert summary.high_risk_share == pytest.approx(rows.high_risk.mean())
    assert set(rows.model) == {summary.best_model} and summary.best_auc > 0.6
    assert summary.best_auc == pytest.approx(run.comparison.agg(F.max("auc")).first()[0])
    assert summary.features_selected == run.selection.where("selected").count() <= summary.features_total == 31
    folds = run.cv.toPandas()
    assert len(folds) == 5 and summary.cv_accuracy_mean == pytest.approx(folds.accuracy.mean())
    assert summary.cv_accuracy_std == pytest.approx(folds.accuracy.std(ddof=0)) and folds.accuracy.mean() > 0.6
    test = rows[rows.split == "test"]
    pairs = (test.churn_probability[test.churn == 1].to_numpy()[:, None] - test.churn_probability[test.churn == 0].to_numpy())
    assert summary.best_auc == pytest.approx((np.sign(pairs) / 2 + 0.5).mean(), abs=1e-9)
