"""Scores of the automaton against the same model written out word by word."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlab.llm.language_model import _chunks, _score, _send, _send_followers, _total, score_texts


def _sequence(text):
    return ["END", *(text or "").encode().lower().split(), "END"]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(odd_docs, workspace, order):
    held_out = F.col("doc_id") % 3 == 1
    grams = Counter()
    rows = odd_docs.select("doc_id", "text").collect()
    for r in rows:
        if r.doc_id is None or r.doc_id % 3 != 1:
            s = _sequence(r.text)
            grams.update(tuple(s[i - n : i + 1]) for i in range(1, len(s)) for n in range(order) if i >= n)
    followers = Counter(g[:-1] for g in grams)
    words = {g: c for g, c in grams.items() if len(g) == 1}
    total, vocabulary = sum(words.values()), len(words)

    def chance(history, word):
        if not history:
            return (grams[(word,)] + 1) / (total + vocabulary + 1)
        seen = grams[history]
        if not seen:
            return chance(history[1:], word)
        return (grams[(*history, word)] + followers[history] * chance(history[1:], word)) / (seen + followers[history])

    def score(text, n):
        s = _sequence(text)
        return round(sum(math.log10(chance(tuple(s[max(0, i - n + 1) : i]), s[i])) for i in range(1, len(s))), 4)

    got = score_texts(odd_docs, held_out, workspace, order).collect()
    assert {r.train_tokens for r in got} == {total}
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4), round(r.score, 4)) for r in got) == Counter(
        (r.doc_id, len(_sequence(r.text)) - 1, score(r.text, 1), score(r.text, order)) for r in rows)


def test_frequent_histories_count_more(docs, workspace):
    """A word that always follows another is the surer, the more often both were seen."""
    scores = []
    for n in (10, 3000):
        got = score_texts(docs(["salt pepper"] * n), F.col("doc_id") == 0, workspace).where("held_out").first()
        scores.append(got.score)
    assert scores[0] < scores[1] and scores[1] > 3 * math.log10(0.99)


def test_empty_table(docs, workspace):
    assert score_texts(docs([]), F.lit(False), workspace).count() == 0


def test_a_chunk_takes_little_memory(docs):
    """Several chunks are scored at once on a machine, so the arrays of each must stay small: 150 bytes a word in all."""
    words = 200_000
    text = " ".join(f"w{i}" for i in np.random.default_rng(1).zipf(1.3, words) % 50_000)
    chunk = _chunks(docs([text]).withColumn("held_out", F.lit(False))).toArrow()
    totals = [_total(pa.Table.from_batches(_send(n, 1)(iter(chunk.to_batches())))) for n in (1, 2, 3)]
    sent = _send_followers(3, 1)(chunk, pa.concat_tables(totals[1:]))
    followers = [_total(sent.slice(i, 1)).set_column(0, "n", pa.array([i + 4], pa.int32())) for i in (0, 1)]
    tracemalloc.start()
    _score(3, words, 50_000)(chunk, pa.concat_tables(totals + followers))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150 * words
