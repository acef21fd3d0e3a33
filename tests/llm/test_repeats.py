"""Removed bytes against a search for every string of the given length."""

from __future__ import annotations

import random

import numpy as np
import pytest

from flowlab.llm import repeats


def expected(texts, length):
    """For each text, the bytes that a string starting at two places covers."""
    places = {}
    texts = [(t or "").encode() for t in texts]
    for t, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((t, i))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for t, i in found:
                gone[t].update(range(i, i + length))
    return [bytes(b for i, b in enumerate(text) if i not in g) for text, g in zip(texts, gone)]


def corpus(seed):
    """Made-up texts with shared passages, near copies, text that repeats itself, and a passage in every tenth text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghéß", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages = [text(rng.randint(5, 60)) for _ in range(12)]
    texts = [" ".join(x for _ in range(rng.randint(1, 3)) for x in (text(rng.randint(0, 40)), rng.choice(passages)[rng.randint(0, 20):])) for _ in range(90)]
    base = text(120)
    texts += [base[:cut] + "#" + str(cut) + base[cut:] for cut in range(0, 700, 14)]
    texts += [texts[0], texts[0], "a" * 900, "ab c" * 400, "", None, "short", "a" * 99, "b" * 100, "b" * 100, "c" * 101]
    return texts


@pytest.mark.parametrize("most, shard, block", [(1024, 2048, 1_000_000), (6, 10, 300)])
def test_kept_bytes_match_search(spark, docs, workspace, monkeypatch, most, shard, block):
    for name, value in (("MOST", most), ("SHARD", shard), ("BLOCK", block), ("GRAM", 40)):
        monkeypatch.setattr(repeats, name, value)
    texts = corpus(most)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs(texts).repartition(5), workspace, length=100).collect()}
    for i, kept in enumerate(expected(texts, 100)):
        size = len((texts[i] or "").encode())
        assert bytes(got[i].kept) == kept, i
        assert (got[i].n_bytes, got[i].n_removed) == (size, size - len(kept))
        assert sum(r.end - r.begin for r in got[i].removed) == got[i].n_removed


def test_blocks_do_not_change_anchors(monkeypatch):
    data = np.random.default_rng(4).integers(97, 123, 5000).astype(np.uint8)
    wanted = np.arange(len(data)) <= len(data) - 100
    anchors = repeats.Anchors(40, 100)
    at, grams = anchors.find(data, wanted)
    monkeypatch.setattr(repeats, "BLOCK", 300)
    in_blocks = anchors.find(data, wanted)
    assert in_blocks[0].tolist() == at.tolist() and in_blocks[1].tolist() == grams.tolist()


def test_odd_rows(spark, odd_docs, workspace):
    rows = repeats.remove_repeats(odd_docs, workspace).collect()
    assert len(rows) == odd_docs.count()
    assert [r.n_removed for r in rows if r.n_bytes > 1000] == [150_000]  # one long text that repeats itself


def test_empty_table(spark, docs, workspace):
    assert repeats.remove_repeats(docs([]), workspace).count() == 0
