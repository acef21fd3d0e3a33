"""Token files against the tokenizer itself, and codes against an exact round trip."""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flowlab.llm import tokens


def _huffman_cost(counts):
    heap = [int(c) for c in counts]
    heapq.heapify(heap)
    cost = 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        cost += both
        heapq.heappush(heap, both)
    return cost


def test_code_lengths_are_optimal_and_limited():
    counts = np.random.default_rng(1).integers(1, 500, 300)
    assert (tokens.code_lengths(counts) * counts).sum() == _huffman_cost(counts)
    steep = 2 ** np.arange(40)
    lengths = tokens.code_lengths(steep, 8)
    assert lengths.max() == 8 and (2.0 ** -lengths).sum() <= 1
    assert tokens.code_lengths(np.array([5])).tolist() == [1] and len(tokens.code_lengths(np.zeros(0, int))) == 0


def test_ids_survive_coding():
    rng = np.random.default_rng(2)
    symbols = np.unique(rng.integers(0, 60_000, 20_000))
    counts = rng.zipf(1.3, len(symbols)).clip(1, 10**9)
    book = tokens.Codebook(symbols, tokens.code_lengths(counts))
    for n in (0, 1, 63, 64, 65, 10_000):
        ids = rng.choice(symbols, n)
        bits, offsets = book.encode(ids)
        assert (book.decode(bits, offsets, n) == ids).all()


def test_file_matches_tokenizer(spark, odd_docs, workspace):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_token_file(odd_docs, f"{workspace.root}/file", path, 1, workspace)
    got = sorted(tokens.read_token_file(spark, f"{workspace.root}/file").collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, tuple(plain.encode(r.text or "", add_special_tokens=False).ids + [1])) for r in odd_docs.collect())
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == expected
    start = 0
    for r in got:
        assert r.start == start and r.n_tokens == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)


def test_empty_table_gives_an_empty_file(spark, docs, workspace):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_token_file(docs([]), f"{workspace.root}/file", path, 1, workspace)
    assert tokens.read_token_file(spark, f"{workspace.root}/file").count() == 0


def test_case_counts_in_special_tokens():
    """Made-up texts with special tokens in either case, alone and inside words, after each other had been seen."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|endoftext|> end", "<|ENDOFTEXT|> end", "plain End", None, "x<|EndOfText|>y <|startoftext|>", "", "<|endoftext|>"]
    ids, lengths = tokens.WordTokenizer(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == expected
