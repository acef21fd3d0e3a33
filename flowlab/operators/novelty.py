"""Detect rows unlike the ones a model learned from, without any labelled example of what is unusual."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.operators.features import PcaModel, StandardScalerModel

# Below this variance, in units of a scaled feature's, a direction counts as if it varied this much.
LEAST_VARIANCE = 1e-6


def log_scaled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace each feature by its signed logarithm, as flow measures spread over many orders of magnitude."""
    return df.withColumns({c: F.signum(c) * F.log1p(F.abs(F.col(c))) for c in features})


class NoveltyModel:
    """Squared Mahalanobis distance from the learned rows, on log-scaled features."""

    def __init__(self, scaler: StandardScalerModel, axes: PcaModel):
        self.scaler = scaler
        self.axes = axes

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "NoveltyModel":
        """One pass for means and deviations, one for the covariance; only those reach the driver."""
        logs = log_scaled(df, features)
        scaler = StandardScalerModel.fit(logs, features)
        return cls(scaler, PcaModel.fit(scaler.transform(logs), features, len(features)))

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus ``anomaly_score``. A feature that never varied in the learned rows has no say."""
        variances = np.maximum(self.axes.eigenvalues, LEAST_VARIANCE)
        projected = self.axes.project(self.scaler.transform(log_scaled(df, self.scaler.features)), keep)
        terms = F.zip_with("_proj", F.lit([float(v) for v in variances]), lambda p, v: p * p / v)
        return projected.select(*keep, F.aggregate(terms, F.lit(0.0), lambda a, b: a + b).alias("anomaly_score"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.scaler.save(spark, f"{path}/scaler")
        self.axes.save(spark, f"{path}/axes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NoveltyModel":
        return cls(StandardScalerModel.load(spark, f"{path}/scaler"), PcaModel.load(spark, f"{path}/axes"))


def upper_bound(scores: DataFrame, share: float, column: str = "anomaly_score") -> float | None:
    """A value that at most ``share`` of the rows exceed; null without rows.

    The quantile sketch errs by at most one rank in 10,000, so asking for one rank more keeps the promise.
    """
    return scores.agg(F.percentile_approx(column, min(1.0, 1 - share + 1e-4), 10_000)).first()[0]
