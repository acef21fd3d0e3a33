"""Find test items of benchmarks inside training documents.

Test items are indexed by word with BM25 weights. Every document is cut into overlapping
passages, long enough that any item lies whole inside one, and every passage is a query. As in
block-max WAND, upper bounds come first: a passage whose words cannot reach the threshold in any
item is skipped, then blocks of items that it cannot reach, and only the rest is scored. Items
retrieved this way are confirmed on their own runs of words, and on the words of their question
and of their answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.near_duplicates import shingle_set
from flowlab.llm.words import text_bytes, text_slices, within, word_hashes
from flowlab.sources.tables import read_table

SHINGLE = 5  # words per run; an item of fewer words is one run
INDEX_ITEMS = 512  # items per index
ITEM_BLOCK = 16  # items that share one upper bound
SHORTEST_STRIDE = 32  # words between the starts of two passages, where all items are shorter
PASS_BYTES = 16_000_000  # text of the items that one pass over the documents searches for; an index takes about twice that


@dataclass
class Item:
    item_id: int
    run: int  # words per run
    shingles: np.ndarray
    parts: list[np.ndarray]  # distinct words of the question and of the answer


def _hashes(text: str) -> np.ndarray:
    return word_hashes(*text_bytes(pa.array([text])))[0]


def question_and_answer(text: str) -> list[str]:
    """The answer is the last line, or without lines the last sentence; what precedes it is the question."""
    cut = max(text.rstrip().rfind("\n"), 0) or max((m.end() for m in re.finditer(r"[.?!]\s+(?=\S)", text.rstrip())), default=0)
    return [p for p in (text[:cut], text[cut:]) if p.strip()]


class Postings:
    """For each term, the places where it has a weight; as large as the number of such places."""

    def __init__(self, terms: int, term: np.ndarray, place: np.ndarray, weight: np.ndarray):
        self.ends = np.r_[0, np.cumsum(np.bincount(term, minlength=terms))]
        order = np.argsort(term, kind="stable")
        self.place, self.weight = place[order].astype(np.int32), weight[order].astype(np.float32)

    def scores(self, terms: np.ndarray, places: int) -> np.ndarray:
        """Sum of the weights of ``terms`` at every place."""
        n = self.ends[terms + 1] - self.ends[terms]
        at = np.repeat(self.ends[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.place[at], self.weight[at], places)


class ItemIndex:
    """Inverted index of up to ``INDEX_ITEMS`` items by BM25, each scaled so that the item itself scores 1."""

    def __init__(self, texts: list[tuple[int, str]], k1: float = 1.2, b: float = 0.75):
        # Items that start alike stand together, which keeps the bounds of their blocks low.
        texts = sorted(texts, key=lambda t: t[1])
        words = [_hashes(t) for _, t in texts]
        lengths = np.array([len(w) for w in words])
        self.longest = max(int(lengths.max()), SHORTEST_STRIDE)
        self.items = [Item(i, min(SHINGLE, len(w)), shingle_set(w, SHINGLE), [np.unique(_hashes(p)) for p in question_and_answer(t)])
                      for (i, t), w in zip(texts, words)]
        self.terms, term = np.unique(np.concatenate(words), return_inverse=True)
        n = len(words)
        key, count = np.unique(term * n + np.repeat(np.arange(n), lengths), return_counts=True)
        term, item = key // n, key % n
        found = np.bincount(term)[term]
        weight = np.log1p((n - found + 0.5) / (found + 0.5)) * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[item] / lengths.mean()))
        weight /= np.bincount(item, weight)[item]
        self.postings = Postings(len(self.terms), term, item, weight)
        self.blocks = -(-n // ITEM_BLOCK)
        key, own = np.unique(term * self.blocks + item // ITEM_BLOCK, return_inverse=True)
        highest = np.zeros(len(key))
        np.maximum.at(highest, own, weight)
        self.block_bounds = Postings(len(self.terms), key // self.blocks, key % self.blocks, highest)
        self.bound = np.zeros(len(self.terms))
        np.maximum.at(self.bound, term, weight)

    def search(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
        """(passage, item) pairs that score at least ``threshold``; passage i is words[starts[i]:ends[i]]."""
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[term] == words
        reach = np.r_[0, np.cumsum(np.where(known, self.bound[term], 0))]
        least = threshold - 1e-5  # weights are rounded
        for p in np.flatnonzero(reach[ends] - reach[starts] >= least):
            own = np.unique(term[starts[p] : ends[p]][known[starts[p] : ends[p]]])
            if self.bound[own].sum() < least:
                continue
            open_blocks = self.block_bounds.scores(own, self.blocks) >= least
            if open_blocks.any():
                score = self.postings.scores(own, len(self.items))
                yield from ((int(p), int(i)) for i in np.flatnonzero(score >= least) if open_blocks[i // ITEM_BLOCK])


def _indexes(benchmark: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes of about ``PASS_BYTES`` of items at a time, so that their size is bounded."""
    items = benchmark.where(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")) > 0).select("item_id", "text")
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    for n in range(passes):
        part = [tuple(r) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()]
        part.sort(key=lambda r: r[1])
        yield [ItemIndex(part[a : a + INDEX_ITEMS]) for a in range(0, len(part), INDEX_ITEMS)]


def _leaks(texts: pa.Array, indexes: list[ItemIndex], threshold: float, overlap: float) -> Iterator[tuple[int, int, float]]:
    """(row, item_id, share of the item's word runs found) for each item that a text contains."""
    for a, to in text_slices(texts):
        words, bounds = word_hashes(*text_bytes(texts.slice(a, to - a)))
        for index in indexes:
            stride = index.longest
            pieces = np.maximum(-(-np.diff(bounds) // stride), 1)
            owner = within(np.r_[0, np.cumsum(pieces)])
            starts = bounds[owner] + (np.arange(len(owner)) - (np.cumsum(pieces) - pieces)[owner]) * stride
            ends = np.minimum(starts + 2 * stride, bounds[owner + 1])
            best: dict[tuple[int, int], float] = {}
            last, shingles = -1, {}
            for p, i in index.search(words, starts, ends, threshold):
                passage = words[starts[p] : ends[p]]
                item = index.items[i]
                if p != last:
                    last, shingles = p, {}
                if item.run not in shingles:
                    shingles[item.run] = shingle_set(passage, item.run)
                share = np.isin(item.shingles, shingles[item.run]).mean()
                if share >= overlap and all(np.isin(part, passage).mean() >= 0.5 for part in item.parts):
                    key = (a + int(owner[p]), item.item_id)
                    best[key] = max(best.get(key, 0), float(share))
            yield from ((row, item_id, share) for (row, item_id), share in best.items())


def find_contamination(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """doc_id, item_id and ``overlap`` for every test item that a document contains.

    An item is retrieved when a passage reaches ``threshold`` of the BM25 score that the item has
    with itself. It counts as contained when ``overlap`` of its five-word runs stand in the passage,
    and half of the words of both its question and its answer. An item of fewer than five words is
    contained when all its words stand in a row. Null texts and items without words match nothing;
    repeated rows are reported each.
    """
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, overlap double")
    for indexes in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                leaks = list(_leaks(b.column("text"), shared.value, threshold, overlap))
                rows, items, shares = zip(*leaks) if leaks else ((), (), ())
                yield pa.RecordBatch.from_arrays([b.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(shares, pa.float64())],
                                                 names=["doc_id", "item_id", "overlap"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, found.schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """The documents that contain no test item, with the columns of ``docs``."""
    for indexes in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(indexes)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[row for row, _, _ in _leaks(b.column("text"), shared.value, threshold, overlap)]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents and all items."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
