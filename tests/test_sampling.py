"""Sampling and split invariants: exact sizes, seeded repeatability, quota rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from flowlab.operators import sampling as S
from flowlab.operators import splitting as SP
from flowlab.plans import sampling as P


def test_quota_rule():
    assert SP.stratified_quotas({"a": 7, "b": 5, "c": 3}, 0.25) == {"a": 2, "b": 1, "c": 1}
    with pytest.raises(ValueError):
        SP.stratified_quotas({"a": 7, "b": 1}, 0.2)


def test_balance_binary_exact_and_repeatable(spark, sf_dir):
    out = P.balance_binary(spark, sf_dir, n=100)
    counts = {r["binary_label"]: r["count"] for r in out.groupBy("binary_label").count().collect()}
    assert counts == {0: 100, 1: 100}
    assert out.select("row_id").distinct().count() == 200
    df = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet").select("row_id", "binary_label")
    again = S.balance_binary(df.repartition(5), 100, keys=["row_id"])
    assert sorted(r.row_id for r in out.collect()) == sorted(r.row_id for r in again.collect())


def test_balance_binary_fails_when_short(spark, sf_dir):
    with pytest.raises(ValueError, match="label"):
        P.balance_binary(spark, sf_dir, n=10**6).count()


def test_balance_classes_counts(spark, sf_dir):
    out = P.balance_classes(spark, sf_dir, total=1000)
    src = spark.read.parquet(f"{sf_dir}/reduced_multiclass.parquet")
    k = src.select("multiclass_label").distinct().count()
    t = 1000 // k
    per = out.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("draw_no").alias("d"),
                                      F.countDistinct("row_id").alias("u")).collect()
    sizes = {int(r["multiclass_label"]): r["count"] for r in src.groupBy("multiclass_label").count().collect()}
    assert len(per) == k
    for r in per:
        assert r["n"] == t and r["d"] == t
        if sizes[r["class_id"]] >= t:
            assert r["u"] == t
    # Every drawn row belongs to its class.
    bad = out.join(src.select("row_id", F.col("multiclass_label").cast("int").alias("c")), "row_id") \
        .where(F.col("c") != F.col("class_id")).count()
    assert bad == 0


def test_oversample_and_cap(spark, sf_dir):
    df = spark.read.parquet(f"{sf_dir}/reduced_binary.parquet")
    out = S.oversample_minority(df, "binary_label", keys=["row_id"])
    sizes = {r[0]: r[1] for r in out.groupBy("binary_label").count().collect()}
    assert len(set(sizes.values())) == 1
    assert out.where("copy_no = 0").count() == df.count()
    capped = S.cap_per_class(df, "binary_label", 100, keys=["row_id"])
    assert {r[1] for r in capped.groupBy("binary_label").count().collect()} == {100}


def test_shuffle_positions_are_a_permutation(spark, sf_dir):
    out = P.shuffle_rows(spark, sf_dir)
    n = out.count()
    agg = out.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(agg) == (1, n, n)


def test_split_stratified_quotas(spark, sf_dir):
    out = P.split_stratified(spark, sf_dir)
    sizes = {r[0]: r[1] for r in out.groupBy("binary_label").count().collect()}
    quotas = SP.stratified_quotas(sizes, 0.2)
    got = {r[0]: r[1] for r in out.where("split = 'test'").groupBy("binary_label").count().collect()}
    assert got == quotas
    assert sum(quotas.values()) == math.ceil(0.2 * sum(sizes.values()))


def test_split_random_and_validation(spark, sf_dir):
    out = P.split_random(spark, sf_dir)
    n = out.count()
    assert out.where("split = 'test'").count() == math.ceil(0.2 * n)
    val = P.split_validation(spark, sf_dir)
    src = spark.read.parquet(f"{sf_dir}/prepared_flows.parquet")
    assert val.where("split = 'test'").count() == src.where("split = 'test'").count()
    train_sizes = {r[0]: r[1] for r in src.where("split = 'train'").groupBy("binary_label").count().collect()}
    got = {r[0]: r[1] for r in val.where("split = 'validation'").groupBy("binary_label").count().collect()}
    assert got == SP.stratified_quotas(train_sizes, 0.2)


def test_downsample_benign(spark, sf_dir):
    out = {r["binary_label"]: r for r in P.downsample_benign(spark, sf_dir).collect()}
    assert out[1]["rows_after"] == out[1]["rows_before"]
    assert out[0]["rows_after"] == int(1.2 * out[1]["rows_before"])


def test_tiny_class_drawn_often_beside_a_large_one(spark):
    # Made-up rows: class a has 2, class b has 5,000.
    df = spark.range(5_002).select("id", F.when(F.col("id") < 2, "a").otherwise("b").alias("kind"))
    drawn = S.draw_with_replacement(df, "kind", {"a": 50_000, "b": 6_000}, ["id"])
    counts = {r["kind"]: (r["n"], r["rows"], r["draws"]) for r in drawn.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("rows"), F.countDistinct("draw_no").alias("draws")).collect()}
    assert counts["a"] == (50_000, 2, 50_000)
    assert counts["b"][0] == counts["b"][2] == 6_000 and counts["b"][1] > 3_000


def test_copies_stay_on_one_side(spark):
    """Groups of very unequal size, with features that are null, NaN or a negative zero."""
    rows = [(float(i % 37), None if i % 37 == 5 else 1.0, i % 2) for i in range(600)]
    rows += [(float("nan"), 0.0, 1), (float("nan"), -0.0, 1)] * 20 + [(1000.0 + i, 1.0, 1) for i in range(300)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, a double, b double, label int")
    got = SP.split_keeping_copies(df.repartition(7), ["a", "b"], "label").collect()
    groups = {}
    for r in got:
        groups.setdefault((str(r.a), str(abs(r.b)) if r.b is not None else None), []).append(r)
    assert len(got) == len(rows)
    for group in groups.values():
        assert {(r.copies, r.split) for r in group} == {(len(group), group[0].split)}
    for label in (0, 1):
        own = [g for g in groups.values() if min(r.label for r in g) == label]
        total, test = sum(map(len, own)), sum(len(g) for g in own if g[0].split == "test")
        assert abs(test - 0.2 * total) < max(map(len, own))
    again = SP.split_keeping_copies(df.orderBy(F.desc("row_id")).coalesce(1), ["a", "b"], "label").collect()
    assert {(r.row_id, r.split) for r in got} == {(r.row_id, r.split) for r in again}


def test_split_keeping_copies_job(spark, sf_dir):
    got = {r.row_id: r for r in P.split_keeping_copies(spark, sf_dir).collect()}
    df = spark.read.parquet(f"{sf_dir}/reduced_binary.parquet").toPandas()
    size = df.groupby([f"pc{i}" for i in range(1, 21)])["row_id"].transform("size")
    assert {i: r.copies for i, r in got.items()} == dict(zip(df.row_id, size))
