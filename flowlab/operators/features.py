"""Fitted feature transforms: standardizer, principal components, k-means clusters.

Each fit reads the data in one or two distributed passes and brings only
model-sized results (means, a d x d matrix, k centroids) to the driver. Each
fitted model transforms with built-in column expressions, so scoring stays in
generated code, and saves to / loads from a small parquet table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType


def feature_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Every column not in ``exclude``, in table order."""
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def column_stats(df: DataFrame, cols: Sequence[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and population standard deviations of ``cols`` (one pass)."""
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    d = len(cols)
    means = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(d)], dtype=float)
    sds = np.array([row[f"s{i}"] if row[f"s{i}"] is not None else 0.0 for i in range(d)], dtype=float)
    return int(row["n"]), means, sds


def centered_gram(df: DataFrame, cols: Sequence[str], means: np.ndarray) -> np.ndarray:
    """sum over rows of (x - means)(x - means)^T, a d x d matrix.

    Each Arrow batch contributes its partial matrix, computed with NumPy and
    emitted as (i, j, value) rows; Spark sums those per cell. The work is linear
    in rows and nothing row-level reaches the driver.
    """
    d = len(cols)
    mu = means.astype(float)

    def partial(batches):
        acc = np.zeros((d, d))
        seen = False
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(d)])
            x -= mu
            acc += x.T @ x
            seen = True
        if seen:
            ii, jj = np.triu_indices(d)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ii.astype(np.int32)), pa.array(jj.astype(np.int32)), pa.array(acc[ii, jj])],
                names=["i", "j", "v"])

    parts = df.select(*[F.col(c).cast("double") for c in cols]).mapInArrow(partial, "i int, j int, v double")
    cells = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    g = np.zeros((d, d))
    for r in cells:
        g[r["i"], r["j"]] = r["v"]
        g[r["j"], r["i"]] = r["v"]
    return g


def _save_table(spark: SparkSession, path: str, kind: str, names: Sequence[str], matrix: np.ndarray,
                extra: np.ndarray | None = None) -> None:
    """Save a fitted model as rows (kind, position, name, values[, extra])."""
    rows = [(kind, i, n, [float(v) for v in matrix[i]], float(extra[i]) if extra is not None else None)
            for i, n in enumerate(names)]
    spark.createDataFrame(rows, "kind string, position int, name string, values array<double>, extra double") \
        .coalesce(1).write.mode("overwrite").parquet(path)


def _load_table(spark: SparkSession, path: str) -> tuple[str, list[str], np.ndarray, np.ndarray]:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    names = [r["name"] for r in rows]
    mat = np.array([r["values"] for r in rows], dtype=float)
    extra = np.array([r["extra"] if r["extra"] is not None else np.nan for r in rows], dtype=float)
    return rows[0]["kind"] if rows else "", names, mat, extra


class StandardScalerModel:
    """(x - mean) / sd per feature with the population sd; a constant feature becomes 0."""

    def __init__(self, features: Sequence[str], means: np.ndarray, sds: np.ndarray):
        self.features = list(features)
        self.means = np.asarray(means, dtype=float)
        self.sds = np.asarray(sds, dtype=float)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "StandardScalerModel":
        _, means, sds = column_stats(df, features)
        return cls(features, means, sds)

    def scaled(self, name: str) -> Column:
        i = self.features.index(name)
        m, s = float(self.means[i]), float(self.sds[i])
        x = F.col(name).cast("double")
        return (x - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)

    def transform(self, df: DataFrame) -> DataFrame:
        wanted = set(self.features)
        return df.select(*[self.scaled(c).alias(c) if c in wanted else F.col(c) for c in df.columns])

    def save(self, spark: SparkSession, path: str) -> None:
        _save_table(spark, path, "scaler", self.features, self.means.reshape(-1, 1), self.sds)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StandardScalerModel":
        _, names, mat, extra = _load_table(spark, path)
        return cls(names, mat[:, 0], extra)


def sign_components(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry (first on ties) is positive."""
    out = vectors.copy()
    for j in range(out.shape[1]):
        i = int(np.argmax(np.abs(out[:, j])))
        if out[i, j] < 0:
            out[:, j] = -out[:, j]
    return out


class PcaModel:
    """Projection of centred rows onto the top-k eigenvectors of the population covariance."""

    def __init__(self, features: Sequence[str], means: np.ndarray, components: np.ndarray,
                 eigenvalues: np.ndarray):
        self.features = list(features)
        self.means = np.asarray(means, dtype=float)
        self.components = np.asarray(components, dtype=float)  # d x k
        self.eigenvalues = np.asarray(eigenvalues, dtype=float)  # all d, descending

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], k: int) -> "PcaModel":
        n, means, _ = column_stats(df, features)
        cov = centered_gram(df, features, means) / max(n, 1)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(-vals, kind="stable")
        vals, vecs = vals[order], vecs[:, order]
        k = min(k, len(features))
        return cls(features, means, sign_components(vecs[:, :k]), np.clip(vals, 0.0, None))

    @property
    def k(self) -> int:
        return self.components.shape[1]

    def explained_variance_ratio(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues[: self.k] / total if total > 0 else np.zeros(self.k)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), prefix: str = "pc") -> DataFrame:
        """``keep`` columns plus one column per component, projected with NumPy on
        Arrow batches (one matrix product per batch)."""
        return self.project(df, keep).select(
            *keep, *[F.col("_proj")[j].alias(f"{prefix}{j + 1}") for j in range(self.k)])

    def project(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus ``_proj``, the array of component values."""
        means, comp = self.means, self.components

        @F.pandas_udf(ArrayType(DoubleType()))
        def proj(x: pd.DataFrame) -> pd.Series:
            return pd.Series(list((x.to_numpy(dtype=float) - means) @ comp))

        return df.select(*keep, proj(F.struct(*[F.col(c).cast("double") for c in self.features])).alias("_proj"))

    def save(self, spark: SparkSession, path: str) -> None:
        mat = np.column_stack([self.means.reshape(-1, 1), self.components])
        _save_table(spark, path, "pca", self.features, mat, self.eigenvalues)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PcaModel":
        _, names, mat, extra = _load_table(spark, path)
        return cls(names, mat[:, 0], mat[:, 1:], extra)


def nearest_center(features: Sequence[str], centers: np.ndarray) -> Column:
    """Index of the nearest centre by squared Euclidean distance (lowest index on
    ties), computed with NumPy on Arrow batches."""
    c = np.asarray(centers, dtype=float)

    @F.pandas_udf(IntegerType())
    def nearest(x: pd.DataFrame) -> pd.Series:
        return pd.Series(_nearest(x.to_numpy(dtype=float), c), dtype="int32")

    return nearest(F.struct(*[F.col(f).cast("double") for f in features]))


def _nearest(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    return d.argmin(axis=1).astype(np.int32)


def cluster_sums(df: DataFrame, features: Sequence[str], centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and feature sums per nearest centre (one pass).

    Each Arrow batch assigns its rows and emits (cluster, feature, sum) partial
    sums; Spark adds them. Only k x d sums reach the driver.
    """
    c = np.asarray(centers, dtype=float)
    k, d = c.shape

    def partial(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            x = np.column_stack([b.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(d)])
            near = _nearest(x, c)
            counts = np.bincount(near, minlength=k).astype(float)
            sums = np.zeros((k, d))
            np.add.at(sums, near, x)
            cl = np.repeat(np.arange(k), d + 1).astype(np.int32)
            j = np.tile(np.arange(-1, d), k).astype(np.int32)
            v = np.column_stack([counts, sums]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(cl), pa.array(j), pa.array(v)], names=["c", "j", "v"])

    parts = df.select(*[F.col(f).cast("double") for f in features]).mapInArrow(partial, "c int, j int, v double")
    tab = parts.groupBy("c", "j").agg(F.sum("v").alias("v")).toArrow()
    counts, sums = np.zeros(k), np.zeros((k, d))
    for ci, ji, v in zip(tab.column("c").to_pylist(), tab.column("j").to_pylist(), tab.column("v").to_pylist()):
        if ji < 0:
            counts[ci] = v
        else:
            sums[ci, ji] = v
    return counts, sums


class KMeansModel:
    """k-means centroids, numbered by ascending centroid (coordinate by coordinate)."""

    def __init__(self, features: Sequence[str], centers: np.ndarray):
        self.features = list(features)
        self.centers = np.asarray(centers, dtype=float)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], k: int, seed: int = 42,
            max_iter: int = 300) -> "KMeansModel":
        """MLlib k-means (k-means|| start, seed), then Lloyd steps until no centroid moves by more
        than rounding, so each centroid is the mean of the rows nearest to it. Both together
        take at most ``max_iter`` steps."""
        from pyspark.ml.clustering import KMeans
        from pyspark.ml.feature import VectorAssembler

        pts = df.select(*[F.col(c).cast("double") for c in features]).persist()
        vec = VectorAssembler(inputCols=list(features), outputCol="_v").transform(pts)
        km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_v", tol=1e-9).fit(vec)
        centers = np.array([c for c in km.clusterCenters()], dtype=float)
        scale = np.abs(centers).max(initial=0.0)
        for _ in range(max_iter - km.summary.numIter):
            counts, sums = cluster_sums(pts, features, centers)
            live = counts > 0
            new = sums[live] / counts[live, None]
            # Sums vary in their last digits with the order in which tasks end.
            settled = new.shape == centers.shape and np.allclose(new, centers, rtol=0, atol=1e-12 * scale)
            centers = new
            if settled:
                break
        pts.unpersist()
        order = sorted(range(len(centers)), key=lambda j: tuple(centers[j]))
        return cls(features, centers[order])

    def transform(self, df: DataFrame, out: str = "cluster") -> DataFrame:
        return df.withColumn(out, nearest_center(self.features, self.centers))

    def save(self, spark: SparkSession, path: str) -> None:
        _save_table(spark, path, "kmeans", [str(j) for j in range(len(self.centers))], self.centers)
        spark.createDataFrame([(i, c) for i, c in enumerate(self.features)], "position int, feature string") \
            .coalesce(1).write.mode("overwrite").parquet(path + "_features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KMeansModel":
        _, _, mat, _ = _load_table(spark, path)
        feats = [r["feature"] for r in sorted(spark.read.parquet(path + "_features").collect(),
                                              key=lambda r: r["position"])]
        return cls(feats, mat)


def quantile_boundaries(df: DataFrame, features: Sequence[str], bins: int = 256,
                        accuracy: int = 10_000) -> DataFrame:
    """Approximate quantile boundaries (bins - 1 per feature) in one pass.

    ``percentile_approx`` keeps a mergeable sketch per feature whose rank error is
    at most n / accuracy, so the pass is linear and the sketches are small.
    """
    # One parsed expression: a column object per share and feature would take longer to build than the pass runs.
    probs = F.expr(f"array({', '.join(f'{i / bins!r}D' for i in range(1, bins))})")
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"q{i}")
                   for i, c in enumerate(features)])
    recs = [F.struct(F.lit(c).alias("feature"), F.col(f"q{i}").alias("b")) for i, c in enumerate(features)]
    return (row.select(F.explode(F.array(*recs)).alias("r"))
            .select("r.feature", F.posexplode("r.b").alias("pos", "boundary"))
            .select("feature", (F.col("pos") + 1).cast("int").alias("bin"), "boundary"))
