"""Jobs from raw flows to a trained model, and preparation chained to training."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from flowlab.operators.features import StandardScalerModel
from flowlab.operators.models import SparkPipelineClassifier
from flowlab.plans import preparation, training
from flowlab.sources.tables import read_table


def _write_captures(folder):
    """Made-up exports: two usable files with different column order, one without labels."""
    folder.mkdir()
    head = "Flow ID, Source IP, Flow Duration,Flow Bytes/s,Fwd Header Length,Fwd Header Length, Label"
    rows = [f"f{i},10.0.0.1,{100 * (i % 2) + i % 7},{i}.5,1,{i % 3},{'DDoS' if i % 2 else ' BENIGN '}" for i in range(100)]
    rows += ["f,10.0.0.1,5,Infinity,1,2,BENIGN", "f,10.0.0.1,five,1,1,2,DDoS", ",,,,,,"]
    (folder / "a.csv").write_text("\n".join([head, *rows, ""]))
    head = "Label,Flow Duration,Fwd Header Length,Fwd Header Length,Flow Bytes/s"
    (folder / "b.csv").write_text("\n".join([head, *["BENIGN,3,1,1,2"] * 20, ",103,1,1,2", ""]))
    (folder / "c.csv").write_text("Flow Duration\n1\n")


def test_prepared_set_feeds_a_trainer(spark, sf_dir, tmp_path):
    out = str(tmp_path / "binary")
    preparation.prepare_binary(spark, sf_dir, n=250, out_dir=out, fit_on="train")
    train = spark.read.parquet(f"{out}/splits/split=train")
    scaler = StandardScalerModel.load(spark, f"{out}/scaler")
    means = train.agg(*[F.avg(c).alias(c) for c in scaler.features]).first()
    assert all(abs(m) < 1e-9 for m in means)
    res = {r["split"]: r for r in training.train_evaluate_decision_tree(
        spark, sf_dir, str(tmp_path / "tree"), table=f"{out}/full").collect()}
    assert res["train"]["rows"] == 400 and res["test"]["rows"] == 100 and res["test"]["accuracy"] > 0.85
    with pytest.raises(ValueError):
        preparation.prepare_binary(spark, sf_dir, n=250, fit_on="test")
