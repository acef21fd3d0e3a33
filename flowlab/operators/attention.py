"""A multiclass network that picks its features by learned attention, row by row.

The network decides in several steps. In each step a row gets a mask, weights that sum to 1 over the
features, and the step reads only the masked features. Masks come from a projection onto the simplex
(sparsemax), so most weights are exactly zero. A feature used in one step is less available in the
next. The masks say which features a prediction rests on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from flowlab.operators.neural import fit_weights, matrices, softmax

REUSE = 1.5  # a feature with mask m keeps the share REUSE - m of its availability in later steps


def sparsemax(z: np.ndarray) -> np.ndarray:
    """Nearest point of the simplex to each row of ``z``."""
    falling = -np.sort(-z, axis=1)
    excess = np.cumsum(falling, axis=1) - 1.0
    size = (falling * np.arange(1, z.shape[1] + 1) > excess).sum(axis=1)
    return np.maximum(z - (excess[np.arange(len(z)), size - 1] / size)[:, None], 0.0)


class AttentiveNetwork:
    """The layers of the network; its weights are one flat array."""

    def __init__(self, features: int, hidden: int, steps: int, classes: int):
        self.steps = steps
        self.shapes = [s for i in range(steps) for s in ((hidden if i else features, features), (features, hidden))]
        self.shapes.append((hidden, classes))

    def start(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        return np.concatenate([np.r_[rng.normal(0.0, np.sqrt(1.0 / a), a * b), np.zeros(b)] for a, b in self.shapes])

    def _forward(self, weights: np.ndarray, x: np.ndarray):
        layers = matrices(weights, self.shapes)
        free, seen, total, trace = np.ones_like(x), x, 0.0, []
        for i in range(self.steps):
            (wa, ba), (wf, bf) = layers[2 * i], layers[2 * i + 1]
            wish = seen @ wa + ba
            mask = sparsemax(free * wish)
            # Masks sum to 1; the number of features restores the usual size of the inputs.
            out = np.maximum((mask * x * x.shape[1]) @ wf + bf, 0.0)
            trace.append((seen, free, wish, mask, out))
            free, seen, total = free * (REUSE - mask), out, total + out
        w, b = layers[-1]
        return trace, total, softmax(total @ w + b)

    def probabilities(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self._forward(weights, x)[2]

    def masks(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """One mask per row and step: rows x steps x features."""
        return np.stack([t[3] for t in self._forward(weights, x)[0]], axis=1)

    def gradient(self, weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient of the mean cross-entropy over one mini-batch."""
        trace, total, delta = self._forward(weights, x)
        grad = np.empty_like(weights)
        layers, parts = matrices(weights, self.shapes), matrices(grad, self.shapes)
        delta[np.arange(len(y)), y] -= 1.0
        delta /= len(y)
        parts[-1][0][:], parts[-1][1][:] = total.T @ delta, delta.sum(axis=0)
        to_total = delta @ layers[-1][0].T
        to_next, to_free = 0.0, np.zeros_like(x)
        for i in reversed(range(self.steps)):
            seen, free, wish, mask, out = trace[i]
            d = (to_total + to_next) * (out > 0)
            read = mask * x * x.shape[1]
            parts[2 * i + 1][0][:], parts[2 * i + 1][1][:] = read.T @ d, d.sum(axis=0)
            to_mask = (d @ layers[2 * i + 1][0].T) * x * x.shape[1] - to_free * free
            chosen = mask > 0
            inner = np.where(chosen, to_mask - (to_mask * chosen).sum(axis=1, keepdims=True) / chosen.sum(axis=1, keepdims=True), 0.0)
            to_free = to_free * (REUSE - mask) + inner * wish
            d = inner * free
            parts[2 * i][0][:], parts[2 * i][1][:] = seen.T @ d, d.sum(axis=0)
            to_next = d @ layers[2 * i][0].T
        return grad


class AttentiveModel:
    """The network of the best validation epoch, with the scaling of its inputs."""

    def __init__(self, features, hidden, steps, classes, weights, means, sds, history=()):
        self.features, self.hidden, self.steps, self.classes = list(features), hidden, steps, classes
        self.weights, self.means, self.sds = (np.asarray(a, dtype=float) for a in (weights, means, sds))
        self.history = list(history)
        self.network = AttentiveNetwork(len(self.features), hidden, steps, classes)

    def _apply(self, function):
        weights, means, sds = self.weights, self.means, self.sds

        def run(x: pd.DataFrame) -> pd.Series:
            found = function(weights, (x.to_numpy(dtype=float) - means) / sds)
            return pd.Series(list(found.reshape(len(x), -1)), dtype=object)

        return F.pandas_udf(run, ArrayType(DoubleType()))(F.struct(*[F.col(c).cast("double") for c in self.features]))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` (one per class) and ``prediction`` (the first most likely class)."""
        out = df.withColumn("probabilities", self._apply(self.network.probabilities))
        return out.withColumn("prediction", F.array_position("probabilities", F.array_max("probabilities")).cast("int") - 1)

    def masks(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns, ``step`` (from 1) and ``mask``, the weights of all features, per row and step."""
        n = len(self.features)
        steps = F.transform(F.sequence(F.lit(0), F.lit(self.steps - 1)), lambda i: F.slice("_masks", i * n + 1, F.lit(n)))
        return df.select(*keep, self._apply(self.network.masks).alias("_masks")) \
            .select(*keep, F.posexplode(steps).alias("step", "mask")).withColumn("step", F.col("step") + 1)

    def save(self, path: str) -> None:
        meta = {"features": self.features, "hidden": self.hidden, "steps": self.steps, "classes": self.classes, "history": self.history,
                "weights": self.weights.tolist(), "means": self.means.tolist(), "sds": self.sds.tolist()}
        SparkSession.getActiveSession().createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").parquet(path + "/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AttentiveModel":
        return cls(**json.loads(spark.read.parquet(path + "/meta").first()["meta"]))


def mean_masks(masks: DataFrame, features: Sequence[str]) -> DataFrame:
    """``step``, ``feature`` and ``weight``, the mean of a step's masks over all rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            step = b.column("step").to_numpy()
            mask = b.column("mask").flatten().to_numpy().reshape(len(step), -1)
            for s in np.unique(step):
                rows = mask[step == s]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(features), s, np.int32)), pa.array(list(features)), pa.array(rows.sum(axis=0)),
                                                  pa.array(np.full(len(features), len(rows)))], names=["step", "feature", "total", "n"])

    sums = masks.select("step", "mask").mapInArrow(add_up, "step int, feature string, total double, n long")
    return sums.groupBy("step", "feature").agg((F.sum("total") / F.sum("n")).alias("weight"))


def train_attentive(train: DataFrame, validation: DataFrame, features: Sequence[str], label: str, n_classes: int, steps: int = 5,
                    hidden: int = 32, batch_rows: int = 256, max_epochs: int = 100, patience: int = 10, rate: float = 0.01,
                    seed: int = 42, key: str = "row_id") -> AttentiveModel:
    """Train in epochs of mini-batches and keep the epoch with the best validation accuracy; stop
    after ``patience`` epochs without a better one. ``key`` identifies a row."""
    network = AttentiveNetwork(len(features), hidden, steps, n_classes)
    fitted = fit_weights(train, validation, features, label, network.start(seed), network.gradient, network.probabilities,
                         batch_rows, max_epochs, patience, rate, seed, key)
    return AttentiveModel(features, hidden, steps, n_classes, *fitted)
