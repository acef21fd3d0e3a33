"""Aligned tokens against a text-by-text model that works on bytes alone."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

import pytest

from flowlab.llm import alignment

# Made up: text that imitates special tokens and byte tokens, odd blanks, characters outside both vocabularies.
TEXTS = ["Hello world, it's 2024!", "", None, " leading", "two  blanks and   three ", "tab\tand\n newline \n\n end\n", "é à ü 　 x  y",
         "日本語 テキスト 🫠🫠 ok", "<|endoftext|> <s> <0x41> </s>", "has ▁ mark", " ", "   ", "x" * 3000, "naïve café déjà-vu " * 50,
         "Hello world, it's 2024!", "ﬁne ａｂ ①", "a \x00b\x1c c\x85 d", "   x  y"]


@pytest.fixture
def paths():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_groups(aligner, text):
    """Tokens of the whole text, cut where the bytes they stand for end together."""
    if not text:
        return []
    sides = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    spelt = [[table[i] for i in ids] for table, ids in zip((aligner.bytes_a, aligner.bytes_b), sides)]
    if {b"".join(s) for s in spelt} != {(" " + text).encode()}:
        return []
    ends = [list(accumulate(map(len, s))) for s in spelt]
    cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
    return [tuple([i for i, e in zip(ids, at) if low < e <= high] for ids, at in zip(sides, ends)) for low, high in zip(cuts, cuts[1:])]


def test_texts_match_plain_model(spark, docs, workspace, paths, monkeypatch):
    aligner = alignment.Aligner(*paths)
    expected = [plain_groups(aligner, t) for t in TEXTS]
    count = Counter((x[-1], y[-1]) for g in expected for x, y in g)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    texts, pairs = alignment.align_tokens(docs(TEXTS).repartition(3), *paths, workspace)
    got = {r.doc_id: r for r in texts.collect()}
    assert len(got) == len(TEXTS)
    for i, groups in enumerate(expected):
        links = [(x[-1], y[-1]) for x, y in groups]
        assert got[i].groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups), TEXTS[i]
        assert (got[i].n_a, got[i].n_b) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups))
        assert (got[i].n_links, got[i].count_sum) == (len(links), sum(count[p] for p in links))
        assert got[i].n_best == sum(count[p] == most[p[1]] for p in links)
    assert {(r.a_id, r.b_id): r["count"] for r in pairs.collect()} == dict(count)


def test_small_chunks_and_odd_rows(spark, odd_docs, workspace, paths):
    whole = align_rows(odd_docs, paths, workspace)
    assert len(whole) == odd_docs.count()
    assert align_rows(odd_docs.repartition(5), paths, workspace) == whole


def align_rows(docs, paths, workspace):
    return sorted(map(str, alignment.align_tokens(docs, *paths, workspace)[0].collect()))


def test_empty_table(spark, docs, workspace, paths):
    texts, pairs = alignment.align_tokens(docs([]), *paths, workspace)
    assert texts.count() == pairs.count() == 0


def test_job_over_documents(spark, small_dir):
    rows = alignment.align_documents(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(len(r.groups_sha256) == (64 if r.n_a else 0) and r.n_best <= r.n_links == r.n_groups for r in rows)
