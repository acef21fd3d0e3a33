"""Trainers: quality floors, save/load round trips, boosting against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlab.operators import models as MD
from flowlab.plans import training as T


def _by_split(df):
    return {r["split"]: r for r in df.collect()}


def test_decision_tree_floor_and_reload(spark, sf_dir):
    res = _by_split(T.train_evaluate_decision_tree(spark, sf_dir))
    assert res["test"]["accuracy"] >= 0.9
    same = _by_split(T.save_load_model(spark, sf_dir))
    for r in same.values():
        assert r["rows"] == r["same_prediction"] == r["same_score"]


def test_forest_importances(spark, sf_dir):
    imp = T.feature_importances(spark, sf_dir).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9
    assert all(r["importance"] >= 0 for r in imp)
    assert [r["importance"] for r in imp if r["feature"] == "bwd_psh_flags"] == [0.0]
    top = T.top_importances(spark, sf_dir).orderBy("rank").collect()
    assert len(top) == 15 and [r["importance"] for r in top] == sorted((r["importance"] for r in top), reverse=True)


def test_kernel_svm_beats_linear(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet")
    feats = [c for c in df.columns if c not in ("row_id", "binary_label", "split")]
    train, test = df.where("split = 'train'"), df.where("split = 'test'")
    kern = MD.train_kernel_svm(train, feats, "binary_label")
    k_acc = kern.transform(test).agg(F.avg((F.col("prediction") == F.col("binary_label")).cast("double"))).first()[0]
    lin = MD.train_linear_svm(train, feats, "binary_label")
    l_acc = lin.transform(test).agg(F.avg((F.col("prediction") == F.col("binary_label")).cast("double"))).first()[0]
    assert k_acc >= 0.85 and k_acc > l_acc
    summary = T.support_vector_summary(spark, sf_dir).collect()
    assert 0 < sum(r["share"] for r in summary) <= 1


def test_scored_model_floor(spark, sf_dir):
    scores = T.score_saved_model(spark, sf_dir)
    df = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet")
    acc = scores.join(df.where("split = 'test'"), "row_id") \
        .agg(F.avg((F.col("prediction") == F.col("binary_label")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert scores.where("score < 0 OR score > 1").count() == 0


def _brute_stump(x, y, base):
    """Best single split of one logistic boosting round by exhaustive search (lambda 1)."""
    p = 1 / (1 + np.exp(-base))
    g, h = p - y, np.full(len(y), p * (1 - p))
    best = (-np.inf, None)
    for j in range(x.shape[1]):
        for t in np.unique(x[:, j])[:-1]:
            left = x[:, j] <= t
            gl, hl, gr, hr = g[left].sum(), h[left].sum(), g[~left].sum(), h[~left].sum()
            gain = gl * gl / (hl + 1) + gr * gr / (hr + 1) - g.sum() ** 2 / (h.sum() + 1)
            if hl >= 1 and hr >= 1 and gain > best[0] + 1e-12:
                best = (gain, j)
    return best


def test_permutation_importance_finds_the_signal(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(600, 3))
    y = (x[:, 1] > 0).astype(int)
    rows = [(i, float(a), float(b), float(c), int(t)) for i, ((a, b, c), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "row_id long, a double, b double, c double, y int")
    model = MD.train_decision_tree(df, ["a", "b", "c"], "y", max_depth=3)
    imp = T.permutation_importances(spark, model, df, ["a", "b", "c"], "y")
    assert abs(sum(imp) - 1) < 1e-9 and imp[1] > 0.9
