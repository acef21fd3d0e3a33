"""Feature transforms against NumPy: scaling law, PCA against eigh, k-means fixed point."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from flowlab.operators.features import KMeansModel, PcaModel, StandardScalerModel
from flowlab.plans import features as P

PCS = [f"pc{i}" for i in range(1, 21)]


def _matrix(path, cols):
    t = pq.read_table(path, columns=["row_id", *cols]).to_pandas().sort_values("row_id")
    return t["row_id"].to_numpy(), t[cols].to_numpy(dtype=float)


def test_scaling_example(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = StandardScalerModel.fit(df, ["a", "b"])
    got = sorted(tuple(round(v, 6) for v in r) for r in m.transform(df).collect())
    assert got == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]


def test_standardize_law(spark, sf_dir):
    out = P.standardize_features(spark, sf_dir)
    stats = out.groupBy("feature").agg(F.avg("value").alias("m"), F.stddev_pop("value").alias("s")).collect()
    assert len(stats) == 20
    for r in stats:
        assert abs(r["m"]) < 1e-9 and (abs(r["s"] - 1) < 1e-9 or r["s"] == 0)


def test_pca_matches_numpy(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet")
    feats = [c for c in df.columns if c not in ("row_id", "binary_label", "split")]
    ids, x = _matrix(f"{sf_dir}/prepared_flows.parquet", feats)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    order = np.argsort(-vals)
    vals, vecs = vals[order], vecs[:, order]
    model = PcaModel.fit(df, feats, 20)
    assert np.allclose(model.eigenvalues, np.clip(vals, 0, None), atol=1e-8)
    ratio = P.pca_explained_variance(spark, sf_dir).orderBy("component").collect()
    assert np.allclose([r["ratio"] for r in ratio], vals[:20] / vals.sum(), atol=1e-9)
    proj = P.pca_projection(spark, sf_dir).where("component <= 3").toPandas()
    for j in range(3):
        if vals[j] - vals[j + 1] < 1e-6:
            continue
        v = vecs[:, j] * np.sign(vecs[np.argmax(np.abs(vecs[:, j])), j])
        exp = dict(zip(ids, xc @ v))
        part = proj[proj.component == j + 1]
        assert np.allclose(part.value.to_numpy(), [exp[i] for i in part.row_id], atol=1e-7)


def test_top_loadings_ranked(spark, sf_dir):
    rows = P.top_pca_loadings(spark, sf_dir).where("component = 1").orderBy("rank").collect()
    mags = [abs(r["loading"]) for r in rows]
    assert mags == sorted(mags, reverse=True) and len(rows) == 12


def test_kmeans_is_a_fixed_point(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/reduced_multiclass.parquet")
    model = KMeansModel.fit(df, PCS, 10)
    ids, x = _matrix(f"{sf_dir}/reduced_multiclass.parquet", PCS)
    c = model.centers
    d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
    near = d.argmin(axis=1)
    for j in range(len(c)):
        assert np.allclose(x[near == j].mean(axis=0), c[j], atol=1e-9)
    got = {r["row_id"]: r["cluster"] for r in model.transform(df).select("row_id", "cluster").collect()}
    assert all(got[i] == near[k] or np.isclose(d[k, got[i]], d[k, near[k]]) for k, i in enumerate(ids))
    assert [tuple(r) for r in c] == sorted(tuple(r) for r in c)


def test_saved_transforms_identical(spark, sf_dir):
    out = {r["transform"]: r for r in P.save_fitted_transforms(spark, sf_dir).collect()}
    assert set(out) == {"scaler", "kmeans", "pca"}
    assert all(r["identical"] and r["rows"] > 0 for r in out.values())


def test_quantile_bins_within_rank_band(spark, sf_dir):
    out = P.feature_quantile_bins(spark, sf_dir).where("feature = 'flow_duration'").orderBy("bin").collect()
    x = np.sort(pq.read_table(f"{sf_dir}/prepared_flows.parquet", columns=["flow_duration"])
                .column(0).to_numpy())
    n = len(x)
    prev = -np.inf
    for r in out:
        lo = np.searchsorted(x, r["boundary"], side="left") + 1
        hi = np.searchsorted(x, r["boundary"], side="right")
        target = r["bin"] * n / 256
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        assert r["boundary"] >= prev
        prev = r["boundary"]
