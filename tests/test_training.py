"""Training jobs: split sizes, metrics against a recount with the saved model, written reports."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from flowlab.operators.models import SparkPipelineClassifier
from flowlab.operators.splitting import stratified_quotas
from flowlab.plans import training as T

FEW_BINARY = replace(T.BINARY_BOOST, rounds=3, max_depth=3, learning_rate=0.5)
FEW_MULTI = replace(T.MULTI_BOOST, rounds=2, max_depth=3, learning_rate=0.5)


def _recount(spark, rows, model, label, reported):
    right = model.transform(rows).where(F.col("prediction") == F.col(label)).count()
    assert np.isclose(right / rows.count(), reported)


@pytest.mark.parametrize("job, kind, settings", [
    (T.train_evaluate_random_forest, SparkPipelineClassifier, {}),
    ])
def test_binary_jobs(spark, sf_dir, tmp_path, job, kind, settings):
    out = str(tmp_path)
    res = {r["split"]: r for r in job(spark, sf_dir, out, **settings).collect()}
    df = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet")
    test = df.where("split = 'test'")
    assert res["test"]["rows"] == test.count() and res["test"]["accuracy"] >= 0.85
    _recount(spark, test, kind.load(spark, f"{out}/model"), "binary_label", res["test"]["accuracy"])
    assert spark.read.parquet(f"{out}/top_importances").count() == 15
    times = spark.read.parquet(f"{out}/times").first()
    assert times["train_rows"] + times["test_rows"] == df.count() and times["fit_seconds"] > 0


@pytest.mark.parametrize("job, kind, settings, floor", [
    (T.train_evaluate_forest_multiclass, SparkPipelineClassifier, {}, 0.85)
    ])
def test_multiclass_jobs(spark, sf_dir, tmp_path, job, kind, settings, floor):
    out = str(tmp_path)
    res = {r["split"]: r for r in job(spark, sf_dir, out, **settings).collect()}
    n = spark.read.parquet(f"{sf_dir}/reduced_multiclass.parquet").count()
    assert res["test"]["rows"] == -(-n // 5) and sum(r["rows"] for r in res.values()) == n
    assert res["test"]["accuracy"] >= floor
    cells = spark.read.parquet(f"{out}/confusion_matrix")
    assert cells.count() > 0 and spark.read.parquet(f"{out}/auc_one_vs_rest").count() > 0
    test = T._reduced_multiclass(spark, sf_dir, 0.2).where("split = 'test'")
    _recount(spark, test, kind.load(spark, f"{out}/model"), "class_id", res["test"]["accuracy"])


@pytest.mark.parametrize("job, settings", [(T.train_evaluate_reduced_binary, FEW_BINARY),
                                           (T.train_evaluate_reduced_multiclass, FEW_MULTI)])
def test_reduced_jobs(spark, sf_dir, tmp_path, job, settings):
    res = {r["split"]: r for r in job(spark, sf_dir, str(tmp_path), params=settings).collect()}
    n = sum(r["rows"] for r in res.values())
    assert res["test"]["rows"] == -(-n // 4) and res["test"]["accuracy"] >= 0.7


def test_boosted_importances(spark, sf_dir):
    rows = T.boosted_importances(spark, sf_dir, FEW_BINARY, FEW_MULTI).collect()
    for task, width in (("binary", 24), ("multiclass", 20)):
        got = {r["feature"]: r["importance"] for r in rows if r["task"] == task}
        assert len(got) == width and min(got.values()) >= 0 and np.isclose(sum(got.values()), 1)
        assert got.get("bwd_psh_flags", 0) == 0


def test_single_row_class_stays_in_train():
    assert stratified_quotas({0: 10, 1: 1}, 0.2, keep_single=True) == {0: 3, 1: 0}
    with pytest.raises(ValueError):
        stratified_quotas({0: 10, 1: 1}, 0.2)
