"""Targets and readings of mixed sources."""

from __future__ import annotations

import random
from collections import defaultdict

from flowlab.llm import mixing
from flowlab.llm.mixing import mix_documents, mix_to_targets, plan_mix, source_targets, word_count
from pyspark.sql import functions as F


def _targets(sizes, weights=(1, 2, 3), repeats=3):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(order), sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > repeats * sizes[s]}
        for s in full or free:
            target[s] = repeats * sizes[s] if full else level * weight[s]
        rest -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def test_targets_match_repeated_sharing(spark):
    rng = random.Random(7)
    for _ in range(3):
        sizes = {s: rng.choice([0, 5, 50, 5000, 90_000]) + rng.randint(1, 9) for s in [None, *map(str, range(11))]}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = _targets(sizes)
        assert all(abs(r.target - expected[r.source]) < 1e-6 * max(1, r.target) for r in got) and len(got) == 12


def test_readings_meet_targets(docs, workspace):
    rng = random.Random(8)
    table = docs(["w " * rng.randint(0, 60) for _ in range(900)], sources=("a", "b", "b", "c", None))
    rows = table.select(F.col("doc_id").alias("key"), "source", word_count(F.col("text")).alias("size"), F.lit(1).alias("copies"))
    plan = plan_mix(rows, workspace).collect()
    taken = defaultdict(int)
    for r in plan:
        assert 0 <= r.readings <= 3 and len(r.positions) == r.readings and all(0 <= p <= 1.001 for p in r.positions)
        taken[r.source, r.target] += r.size * r.readings
    assert len(taken) == 4 and all(abs(n - target) <= 60 for (_, target), n in taken.items())


def test_taken_words_are_those_of_the_written_mix(spark, docs, odd_docs, tmp_path, monkeypatch):
    saved, save = {}, mixing.Workspace.save
    monkeypatch.setattr(mixing.Workspace, "save", lambda self, df, name, *a: saved.setdefault(name, save(self, df, name, *a)))
    odd_docs.union(docs(["w " * (i % 50) for i in range(400)], sources=("a", "b", "c"))).write.parquet(str(tmp_path / "documents.parquet"))
    rows = mix_to_targets(spark, str(tmp_path)).collect()
    written = saved["mixed"].select("doc_id", "source", word_count(F.col("text")).alias("size")).collect()
    assert len(rows) == odd_docs.count() + 400
    assert sum(r.taken for r in rows) == sum(r.size for r in written)
    assert all(r.taken == r.size * r.readings and len(r.positions) == r.readings for r in rows)


def test_odd_rows(odd_docs, docs, workspace):
    mixed = mix_documents(odd_docs, workspace)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0
    assert mix_documents(docs([]), workspace).count() == 0
