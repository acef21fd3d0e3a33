"""Links between vectors against all exact cosines."""

from __future__ import annotations

import numpy as np

from flowlab.llm.embeddings import near_duplicate_vectors


def test_links_match_brute_force(spark, workspace):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([centres + s * rng.standard_normal((40, 16)) for s in (0, 0.1, 0.2, 0.3)] + [centres[:1]] * 5)
    odd = [None, [], [0.0] * 16, [1.0, None] + [0.0] * 14, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1e300] * 16]
    rows = [(i, v.tolist(), "x", 1, 5) for i, v in enumerate(x)] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string, copies int, component_id long")
    got = {r.vec_id: r for r in near_duplicate_vectors(table, workspace, missed=1e-6).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.minimum(label, np.where(linked, label, len(x)).min(1))
    assert len(got) == len(rows)
    for i in range(len(x)):
        assert (got[i].n_links, got[i].component_id) == (linked[i].sum(), label[i])
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(1000, 1007))


def test_empty_table(spark, workspace):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), workspace).count() == 0
