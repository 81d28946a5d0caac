"""Fitted churn models with all that scoring needs, kept as one folder.

A model is worth little without the choices made on its training rows: the features it
keeps, their scaling, and the codes of the text attributes. :class:`ChurnModel` holds them
together, and :func:`save` and :func:`load` move them to and from shared storage.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (LinearSVCModel, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cadence.operators.models import Design, KernelSVM
from cadence.operators.segmentation import scale

_CLASSES = {c.__name__: c for c in (LogisticRegressionModel, RandomForestClassificationModel)}


@dataclass(frozen=True)
class ChurnModel:
    """A classifier, the mean and spread of each feature it takes (in order), and the category codes."""

    name: str
    classifier: object
    scaling: dict[str, tuple]
    codes: DataFrame

    @classmethod
    def of(cls, name: str, classifier, design: Design, codes: DataFrame) -> "ChurnModel":
        return cls(name, classifier, {c: design.scaling[c][:2] for c in design.features}, codes)

    def score(self, features: DataFrame, into: str = "churn_probability") -> DataFrame:
        """Add the churn probability; features that are missing count as average."""
        inputs = [f"{c}_z" for c in self.scaling]
        scaled = scale(features, self.scaling).fillna(0.0, subset=inputs)
        rows = VectorAssembler(inputCols=inputs, outputCol="features").transform(scaled).drop(*inputs)
        scored = self.classifier.transform(rows)
        return scored.select(*features.columns, vector_to_array("probability")[1].alias(into))


def save(model: ChurnModel, path: str) -> str:
    """Write ``model`` as a new folder ``path``; an existing one is never replaced.

    The list of features is written last, so that a folder left by a failed run does not load.
    """
    spark = model.codes.sparkSession
    model.codes.write.parquet(f"{path}/codes")
    kind = type(model.classifier).__name__
    if isinstance(model.classifier, KernelSVM):
        svm = model.classifier
        rows = [(i, [float(w) for w in weights]) for i, weights in enumerate([*svm.weights, svm.offsets])]
        spark.createDataFrame(rows, "place int, weights array<double>").write.parquet(f"{path}/map")
        svm.svm.save(f"{path}/classifier")
        svm.platt.save(f"{path}/calibration")
    else:
        model.classifier.save(f"{path}/classifier")
    rows = [(model.name, kind, i, c, mean, sd) for i, (c, (mean, sd)) in enumerate(model.scaling.items())]
    spark.createDataFrame(rows, "model string, kind string, place int, feature string, mean double, sd double") \
        .coalesce(1).write.parquet(f"{path}/features")
    return path


def load(spark: SparkSession, path: str) -> ChurnModel:
    """Read a model written by :func:`save`."""
    rows = spark.read.parquet(f"{path}/features").orderBy("place").collect()
    kind = rows[0]["kind"]
    if kind == KernelSVM.__name__:
        parts = [r["weights"] for r in spark.read.parquet(f"{path}/map").orderBy("place").collect()]
        classifier = KernelSVM(np.array(parts[:-1]), np.array(parts[-1]), LinearSVCModel.load(f"{path}/classifier"),
                               LogisticRegressionModel.load(f"{path}/calibration"))
    else:
        classifier = _CLASSES[kind].load(f"{path}/classifier")
    return ChurnModel(rows[0]["model"], classifier, {r["feature"]: (r["mean"], r["sd"]) for r in rows},
                      spark.read.parquet(f"{path}/codes"))
