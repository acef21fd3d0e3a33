"""Classifiers trained on Spark: trees and forests (MLlib) and a Gaussian-kernel SVM
approximated by random Fourier features.

Every trainer returns a fitted model object with ``transform(df)`` adding
``prediction`` (int) and ``score`` (attack probability, binary) or
``probabilities`` (array<double>, multiclass), and ``save``/``load``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LinearSVCModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from flowlab.operators.calibration import apply_platt, fit_platt

SEED = 42


class SparkPipelineClassifier:
    """A fitted assembler + MLlib classifier pipeline."""

    def __init__(self, model: PipelineModel, features: Sequence[str], n_classes: int):
        self.model = model
        self.features = list(features)
        self.n_classes = n_classes

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(df)
        probs = vector_to_array(F.col("probability"))
        out = out.withColumn("prediction", F.col("prediction").cast("int"))
        if self.n_classes == 2:
            out = out.withColumn("score", probs[1])
        else:
            out = out.withColumn("probabilities", probs)
        return out.drop("features", "rawPrediction", "probability")

    def importances(self) -> list[float]:
        stage = self.model.stages[-1]
        return [float(v) for v in stage.featureImportances.toArray()]

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(path + "/pipeline")
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(json.dumps({"features": self.features, "n_classes": self.n_classes}),)],
                              "meta string").coalesce(1).write.mode("overwrite").parquet(path + "/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SparkPipelineClassifier":
        meta = json.loads(spark.read.parquet(path + "/meta").first()["meta"])
        return cls(PipelineModel.load(path + "/pipeline"), meta["features"], meta["n_classes"])


def _assembler(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def train_decision_tree(train: DataFrame, features: Sequence[str], label: str, max_depth: int = 15,
                        min_leaf: int = 5, max_bins: int = 256, seed: int = SEED) -> SparkPipelineClassifier:
    """Gini tree. A leaf minimum of 5 rows implies the split minimum of 10."""
    tree = DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=max_depth,
                                  minInstancesPerNode=min_leaf, maxBins=max_bins, impurity="gini", seed=seed)
    model = Pipeline(stages=[_assembler(features), tree]).fit(train)
    return SparkPipelineClassifier(model, features, 2)


def train_random_forest(train: DataFrame, features: Sequence[str], label: str, n_classes: int = 2,
                        trees: int = 120, max_depth: int = 20, min_leaf: int = 2, max_bins: int = 256,
                        weight_col: str | None = None, seed: int = SEED) -> SparkPipelineClassifier:
    """Bootstrap Gini forest, square root of the feature count tried per split."""
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=max_depth,
                                minInstancesPerNode=min_leaf, maxBins=max_bins, impurity="gini",
                                featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, seed=seed)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    model = Pipeline(stages=[_assembler(features), rf]).fit(train)
    return SparkPipelineClassifier(model, features, n_classes)


def balanced_weights(sizes: dict) -> dict:
    """Row weight n / (K * n_c) per class, so every class carries equal total weight."""
    n, k = sum(sizes.values()), len(sizes)
    return {c: n / (k * v) for c, v in sizes.items()}


def _pooled_variance(df: DataFrame, features: Sequence[str]) -> float:
    """Population variance of all feature values taken together."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(features)],
                 *[F.sum(F.col(c) * F.col(c)).alias(f"q{i}") for i, c in enumerate(features)]).first()
    total = row["n"] * len(features)
    s = sum(row[f"s{i}"] or 0.0 for i in range(len(features)))
    q = sum(row[f"q{i}"] or 0.0 for i in range(len(features)))
    mean = s / total
    return max(q / total - mean * mean, 0.0)


class KernelSvmModel:
    """Gaussian-kernel maximum-margin classifier on random Fourier features.

    ``z(x) = sqrt(2/D) cos(W x + b)`` with ``W ~ N(0, 2 gamma)`` and
    ``b ~ U(0, 2 pi)`` approximates the kernel ``exp(-gamma |x - y|^2)``
    (Rahimi and Recht, 2007); a linear SVM on ``z`` approximates the kernel SVM.
    The class is the sign of the margin; the attack probability comes from a
    Platt fit of margins of rows held out of the SVM fit.
    """

    def __init__(self, features, w, b, svm: LinearSVCModel, platt=(0.0, 0.0), gamma: float = 0.0):
        self.features = list(features)
        self.w = np.asarray(w, dtype=float)
        self.b = np.asarray(b, dtype=float)
        self.svm = svm
        self.platt = tuple(platt)
        self.gamma = gamma

    def _fourier(self, df: DataFrame) -> DataFrame:
        w, b = self.w, self.b
        scale = math.sqrt(2.0 / len(b))

        @F.pandas_udf(ArrayType(DoubleType()))
        def fourier(x: pd.DataFrame) -> pd.Series:
            z = scale * np.cos(x.to_numpy(dtype=float) @ w.T + b)
            return pd.Series(list(z))

        return df.withColumn("features", array_to_vector(fourier(F.struct(*[F.col(c) for c in self.features]))))

    def margins(self, df: DataFrame) -> DataFrame:
        out = self.svm.transform(self._fourier(df))
        return out.withColumn("margin", vector_to_array(F.col("rawPrediction"))[1]) \
            .drop("features", "rawPrediction", "prediction")

    def transform(self, df: DataFrame) -> DataFrame:
        m = self.margins(df)
        a, b = self.platt
        return m.withColumn("prediction", (F.col("margin") > 0).cast("int")) \
            .withColumn("score", apply_platt(F.col("margin"), a, b))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        self.svm.write().overwrite().save(path + "/svm")
        meta = {"features": self.features, "w": self.w.tolist(), "b": self.b.tolist(),
                "platt": list(self.platt), "gamma": self.gamma}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").parquet(path + "/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KernelSvmModel":
        meta = json.loads(spark.read.parquet(path + "/meta").first()["meta"])
        return cls(meta["features"], meta["w"], meta["b"], LinearSVCModel.load(path + "/svm"),
                   meta["platt"], meta["gamma"])


def train_kernel_svm(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                     n_features: int = 2048, calibration: DataFrame | None = None,
                     seed: int = SEED, max_iter: int = 300) -> KernelSvmModel:
    """Fit the approximate Gaussian-kernel SVM (gamma = 1 / (d * pooled variance)).

    With ``calibration`` rows, the Platt curve is fitted on their margins; otherwise
    on the training margins.
    """
    d = len(features)
    var = _pooled_variance(train, features)
    gamma = 1.0 / (d * var) if var > 0 else 1.0
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(n_features, d))
    b = rng.uniform(0.0, 2.0 * math.pi, size=n_features)
    n = train.count()
    svc = LinearSVC(labelCol=label, featuresCol="features", regParam=1.0 / (c * n), standardization=False,
                    maxIter=max_iter, fitIntercept=True)
    shell = KernelSvmModel(features, w, b, None, gamma=gamma)
    svm = svc.fit(shell._fourier(train))
    model = KernelSvmModel(features, w, b, svm, gamma=gamma)
    held = calibration if calibration is not None else train
    model.platt = fit_platt(model.margins(held), "margin", label)
    return model


def train_linear_svm(train: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                     max_iter: int = 200) -> PipelineModel:
    """Plain linear SVM on the raw features, as a control for the kernel model."""
    n = train.count()
    svc = LinearSVC(labelCol=label, featuresCol="features", regParam=1.0 / (c * n), standardization=False,
                    maxIter=max_iter)
    return Pipeline(stages=[_assembler(features), svc]).fit(train)
