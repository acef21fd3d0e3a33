"""The attention network: exact gradients, masks on the simplex, and a planted signal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowlab.operators.attention import AttentiveModel, AttentiveNetwork, mean_masks, sparsemax, train_attentive
from flowlab.plans.training import train_attention_classifier


def test_sparsemax_is_the_nearest_point_of_the_simplex():
    z = np.random.default_rng(1).normal(size=(50, 6)) * 2
    p = sparsemax(z)
    assert np.allclose(p.sum(axis=1), 1) and (p >= 0).all()
    others = np.random.default_rng(2).dirichlet(np.ones(6), 2000)
    assert all(((z[i] - p[i]) ** 2).sum() <= ((z[i] - others) ** 2).sum(axis=1).min() for i in range(50))


def test_gradient_matches_differences():
    rng = np.random.default_rng(3)
    net, x, y = AttentiveNetwork(4, 5, 3, 3), rng.normal(size=(20, 4)), rng.integers(0, 3, 20)
    w = net.start(0)
    loss = lambda v: -np.log(net.probabilities(v, x)[np.arange(20), y]).mean()
    found = net.gradient(w, x, y)
    for i in range(0, len(w), 3):
        step = np.zeros_like(w)
        step[i] = 1e-6
        assert abs((loss(w + step) - loss(w - step)) / 2e-6 - found[i]) < 1e-5


def test_planted_signal_gets_the_largest_weight(spark, tmp_path):
    noise = [F.randn(i).alias(f"noise{i}") for i in range(5)]
    df = spark.range(3000).select(F.col("id").alias("row_id"), (F.xxhash64("id") % 3 + 3).cast("int").alias("y"), *noise) \
        .withColumn("y", F.col("y") % 3).withColumn("signal", F.col("y").cast("double")).persist()
    features = ["noise0", "noise1", "signal", "noise2", "noise3", "noise4"]
    model = train_attentive(df.where("row_id % 5 > 0"), df.where("row_id % 5 = 0"), features, "y", 3, max_epochs=15)
    assert max(model.history) > 0.95
    model.save(str(tmp_path / "m"))
    masks = AttentiveModel.load(spark, str(tmp_path / "m")).masks(df, ["row_id"])
    weights = {(r.step, r.feature): r.weight for r in mean_masks(masks, features).collect()}
    assert len(weights) == 30
    assert all(abs(sum(weights[s, f] for f in features) - 1) < 1e-9 for s in range(1, 6))
    total = {f: sum(weights[s, f] for s in range(1, 6)) for f in features}
    assert max(total, key=total.get) == "signal"


def test_job(spark, sf_dir, tmp_path):
    out = str(tmp_path / "attention")
    got = train_attention_classifier(spark, sf_dir, out).collect()
    assert len(got) == 100 and {r.step for r in got} == {1, 2, 3, 4, 5}
    report = spark.read.parquet(f"{out}/report").first()
    assert report.rows * 5 == spark.read.parquet(f"{out}/masks").count()
    assert report.accuracy >= 0.85
