"""End-to-end preparation jobs: sizes, the scaling law, written tables and manifests."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from flowlab.plans import preparation as P


def test_prepare_binary(spark, sf_dir, tmp_path):
    out = str(tmp_path / "binary")
    n = 100
    res = {(r["split"], r["binary_label"]): r["rows"] for r in P.prepare_binary(spark, sf_dir, n=n, out_dir=out).collect()}
    n_test = math.ceil(0.4 * n)
    assert res[("test", 0)] == n_test - n_test // 2 and res[("test", 1)] == n_test // 2
    assert res[("train", 0)] + res[("test", 0)] == n and res[("train", 1)] + res[("test", 1)] == n
    full = spark.read.parquet(f"{out}/full")
    assert full.columns[-1] == "binary_label"
    manifest = [r["feature"] for r in spark.read.parquet(f"{out}/feature_manifest").orderBy("position").collect()]
    assert full.columns[:len(manifest)] == manifest
    means = full.agg(*[F.avg(c).alias(c) for c in manifest]).first()
    assert all(abs(means[c]) < 1e-9 for c in manifest)
    assert spark.read.parquet(f"{out}/splits/split=test").count() == n_test


def test_prepare_binary_fails_when_short(spark, sf_dir, tmp_path):
    import pytest
    with pytest.raises(ValueError):
        P.prepare_binary(spark, sf_dir, n=10**6, out_dir=str(tmp_path / "x"))


def test_prepare_multiclass(spark, sf_dir, tmp_path):
    out = str(tmp_path / "multi")
    res = P.prepare_multiclass(spark, sf_dir, total=1000, out_dir=out).collect()
    mapping = spark.read.parquet(f"{out}/class_mapping").collect()
    k = len(mapping)
    t = 1000 // k
    per = {}
    for r in res:
        per.setdefault(r["class_id"], 0)
        per[r["class_id"]] += r["rows"]
        assert r["class_name"] != "BENIGN"
    assert len(per) == k and set(per.values()) == {t}
    test_rows = sum(r["rows"] for r in res if r["split"] == "test")
    assert test_rows == math.ceil(0.2 * k * t)
    names = [r["class_name"] for r in sorted(mapping, key=lambda r: r["class_id"])]
    assert names == sorted(names)


def test_write_splits_round_trip(spark, sf_dir, tmp_path):
    res = {r["table_name"]: r for r in P.write_splits(spark, sf_dir, out_dir=str(tmp_path / "w")).collect()}
    assert set(res) == {"train", "test", "full"}
    assert all(r["equal"] and r["rows_source"] == r["rows_read"] for r in res.values())


def test_prepare_reduced(spark, sf_dir, tmp_path):
    out = str(tmp_path / "reduced")
    res = P.prepare_reduced(spark, sf_dir, out_dir=out).collect()
    binary = {}
    for r in res:
        if r["dataset"] == "binary":
            binary[r["label"]] = binary.get(r["label"], 0) + r["rows"]
    assert len(binary) == 2 and len(set(binary.values())) == 1
    table = spark.read.parquet(f"{out}/binary")
    assert [c for c in table.columns if c.startswith("pc")] == [f"pc{i}" for i in range(1, 21)]
    n = table.count()
    assert table.where("split = 'test'").count() == math.ceil(0.2 * n)
