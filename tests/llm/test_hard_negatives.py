"""Mined negatives against every score, computed one by one with Python's whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlab.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, window string, piece int"


def expected(rows, anchors):
    whole = {i: [math.floor(256 * x) for x in v] for i, v, *_ in rows}
    label = {i: l for i, _, l, *_ in rows}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a], whole[b]))
    out = set()
    for a in anchors:
        ranked = sorted((-score(a, b), b) for b in whole if b != a)
        for p, positive in [r for r in ranked if label[r[1]] == label[a]][:5]:
            fits = [(n, b) for n, b in ranked if label[b] != label[a] and 30 * -p <= 100 * -n <= 90 * -p][:10]
            out |= {(a, positive, k, b, -p, -n) for k, (n, b) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("piece, anchors", [(8192, 4096), (16, 3)])
def test_matches_all_scores(spark, workspace, monkeypatch, piece, anchors):
    monkeypatch.setattr(hard_negatives, "PIECE", piece)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 8))
    x = np.round(centres[rng.integers(0, 12, 400)] + 0.4 * rng.standard_normal((400, 8)), 1)  # rounding makes ties
    x[:60] = x[0]  # one common vector
    x[60] = 0
    x[61] *= 1e12  # scores past 2^53
    rows = [(i, v.tolist(), int(i % 7 % 3) if i != 70 else 99, "x", 1) for i, v in enumerate(x)]
    odd = [(1000, None, 1, None, None), (1010, [math.nan] * 8, 1, None, None), (1020, [None] * 8, 1, None, None),
           (1030, [1.0] * 8, None, None, None), (None, [1.0] * 8, 1, None, None), (1040, [math.inf] * 8, 1, None, None)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, workspace)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected(rows, range(0, 400, 10))


def test_narrow_windows_leave_most_rows_unscored(spark, workspace):
    """Anchors in tight groups need no look at groups in other directions."""
    rng = np.random.default_rng(4)
    x = np.repeat(10 * np.eye(8), 50, 0) + 0.05 * rng.standard_normal((400, 8))
    rows = [(i, v.tolist(), i % 2, "x", 1) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, SCHEMA).withColumns({"anchor": F.lit(True), "label": F.col("label").cast("long")})
    filed = hard_negatives._file_rows(hard_negatives.whole_vectors(table), np.eye(8))
    windows = hard_negatives.Windows(filed, 8)
    anchor = filed.first()
    low, high = windows.bounds(anchor.norm, np.array(anchor.angles))
    best = anchor.norm**2 * 0.9
    assert 0 < (high >= best).sum() <= 2 < len(high)


def test_empty_table(spark, workspace):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True), workspace).count() == 0
