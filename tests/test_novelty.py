"""Novelty scores against NumPy, and attacks found by a model that saw only benign flows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from flowlab.operators import clean as C
from flowlab.operators.novelty import NoveltyModel, upper_bound
from flowlab.plans.novelty import detect_novel_attacks


def test_scores_are_mahalanobis_distances(spark, tmp_path):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3)) @ np.array([[1, 2, 0], [0, 1, 1], [0, 0, 3.0]])
    rows = [(i, *map(float, r), 7.0) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, same double")
    model = NoveltyModel.fit(df, ["a", "b", "c", "same"])
    model.save(spark, f"{tmp_path}/model")
    got = NoveltyModel.load(spark, f"{tmp_path}/model").transform(df, ["id"]).orderBy("id").toPandas().anomaly_score
    logs = np.sign(x) * np.log1p(np.abs(x))
    off = logs - logs.mean(0)
    expected = np.einsum("ij,jk,ik->i", off, np.linalg.inv(off.T @ off / len(x)), off)
    assert np.allclose(got, expected)


def test_threshold_keeps_its_promise(spark):
    for n in (1, 19, 1000, 30_000):
        scores = spark.range(n).select(F.col("id").cast("double").alias("anomaly_score"))
        assert scores.where(F.col("anomaly_score") > upper_bound(scores, 0.05)).count() <= 0.05 * n
    assert upper_bound(spark.createDataFrame([], "anomaly_score double"), 0.05) is None


def test_attacks_stand_out(spark, sf_dir, tmp_path):
    rows = {r.label: r for r in detect_novel_attacks(spark, sf_dir, str(tmp_path)).collect()}
    clean = C.clean_rows(spark.read.parquet(f"{sf_dir}/flow_records.parquet"))
    sizes = {r.label: r["count"] for r in clean.groupBy("label").count().collect()}
    benign = rows.pop("BENIGN")
    assert benign.rows == sizes.pop("BENIGN") // 5 and benign.flagged <= 0.1 * benign.rows
    assert {k: r.rows for k, r in rows.items()} == sizes
    assert sum(r.flagged for r in rows.values()) >= 0.75 * sum(sizes.values())
    fitted = spark.read.parquet(f"{tmp_path}/scores").where("fitted")
    threshold = spark.read.parquet(f"{tmp_path}/threshold").first().threshold
    assert fitted.where(F.col("anomaly_score") > threshold).count() <= 0.05 * fitted.count()
