"""The Hilbert curve and the shards cut from it."""

from __future__ import annotations

import itertools

import numpy as np

from flowlab.llm.sharding import document_dimensions, document_size, hilbert_index, hilbert_shards


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
        index = hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        path = cells[np.argsort(index)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_shards_are_even_and_gapless(docs, workspace):
    table = docs(["x" * (i * 37 % 100) for i in range(2000)], sources=("a", "a", "a", "b", "c")).drop("shard")
    rows = hilbert_shards(table, document_dimensions(), document_size(), 8, "doc_id", workspace).collect()
    sizes = [sum(len(r.text) + 1 for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == 2000 and max(sizes) - min(sizes) <= 200
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))


def test_long_names_with_a_common_start_are_told_apart(docs, workspace):
    table = docs(["same text"] * 400, sources=("common_crawl_2023", "common_crawl_2024")).drop("shard")
    rows = hilbert_shards(table, document_dimensions(), document_size(), 2, "doc_id", workspace).collect()
    assert len({(r.shard, r.source) for r in rows}) == 2


def test_odd_rows(odd_docs, docs, workspace):
    rows = hilbert_shards(odd_docs, document_dimensions(), document_size(), 4, "doc_id", workspace).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.shard < 4 for r in rows)
    assert hilbert_shards(docs([]), document_dimensions(), document_size(), 4, "doc_id", workspace).count() == 0
