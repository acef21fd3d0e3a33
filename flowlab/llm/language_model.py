"""Score texts with an n-gram language model that may be larger than any worker's memory.

The model is a weighted automaton. Its states are word histories seen in training; a state has
an arc for each word that followed it, and a failure arc, with a weight, to the state of the
next shorter history. One pass from left to right carries the state and adds up log10
probabilities.

Nobody holds the whole automaton. Texts are packed into chunks; a chunk sends each of its
distinct n-grams once, with its training count, to the range of the key space that owns it, and
gets the corpus total back. How many distinct words follow a history is counted likewise: each
n-gram counts in the first chunk that sent it. From these numbers a chunk builds just the arcs
that its own texts can take.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.words import mix, text_bytes, text_slices, within, word_hashes
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

END = np.uint64(0x5DEECE66D1CE4E5B)  # stands before and after every text
CHUNK_BYTES = 8_000_000
RANGE_WORDS = 1_000_000  # words of the corpus per range of n-gram keys
SEGMENT = 512  # words that one lane of the traversal reads


def pack(values: np.ndarray) -> bytes:
    """Non-negative numbers in as few bytes each as the largest needs, compressed."""
    values = values.astype("<u8")
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    planes = values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return bytes([width]) + len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    width, n = data[0], int.from_bytes(data[1:9], "little")
    out = np.zeros((n, 8), np.uint8)
    if n:
        out[:, :width] = np.frombuffer(pa.decompress(data[9:], n * width, "zstd", asbytes=True), np.uint8).reshape(width, n).T
    return out.view("<u8").ravel()


class Ngrams:
    """The n-grams, of ``least`` to ``order`` words, that end at each position of a chunk's sequence ``END words END`` per text."""

    def __init__(self, vocabulary: np.ndarray, codes: np.ndarray, lengths: np.ndarray, order: int, least: int = 1):
        ends = np.cumsum(lengths)
        self.place = (np.arange(len(codes)) - np.repeat(ends - lengths, lengths)).astype(np.int32)
        self.codes, words = codes, vocabulary[codes]
        key, self.keys, self.index = words, [], []
        for n in range(1, order + 1):
            if n > 1:
                key = np.r_[np.uint64(0), mix(key[:-1] * np.uint64(3) + words[1:])]
            if n < least:
                continue
            there = self.place >= max(1, n - 1)
            distinct, inverse = np.unique(key[there], return_inverse=True)
            index = np.full(len(codes), -1, np.int32)
            index[there] = inverse
            self.keys.append(distinct)
            self.index.append(index)

    def example(self, n: int) -> np.ndarray:
        """A position where each distinct n-gram ends."""
        index = self.index[n - 1]
        at = np.zeros(len(self.keys[n - 1]), np.int64)
        at[index[index >= 0]] = np.flatnonzero(index >= 0)
        return at

    def history(self, n: int) -> np.ndarray:
        """The history of each distinct n-gram, as a number of an (n - 1)-gram."""
        before = self.example(n) - 1
        if n > 2:
            return self.index[n - 2][before]
        # A history that is END alone was counted where texts end, which is as often.
        by_word = np.full(int(self.codes.max()) + 1, -1)
        by_word[self.codes[self.example(1)]] = np.arange(len(self.keys[0]))
        return by_word[self.codes[before]]


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as word codes, a few megabytes to a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            for a, to in text_slices(b.column("text"), CHUNK_BYTES):
                part = b.slice(a, to - a)
                words, bounds = word_hashes(*text_bytes(part.column("text")))
                counts = np.diff(bounds)
                lengths = counts + 2
                sequence = np.full(int(lengths.sum()), END)
                starts = np.cumsum(lengths) - lengths
                sequence[np.arange(len(words)) - np.repeat(bounds[:-1], counts) + np.repeat(starts + 1, counts)] = words
                vocabulary, codes = np.unique(sequence, return_inverse=True)
                values = [number, len(sequence), part.column("doc_id").to_pylist(), part.column("held_out").to_pylist(), lengths,
                          pack(np.diff(vocabulary, prepend=np.uint64(0))), pack(codes)]
                types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                                 names=["chunk", "words", "doc_ids", "held_out", "lengths", "vocabulary", "codes"])
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(
        run, "chunk long, words long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, vocabulary binary, codes binary")


def _opened(row: dict, order: int, least: int = 1) -> tuple[Ngrams, np.ndarray]:
    lengths = np.array(row["lengths"], np.int64)
    vocabulary = np.cumsum(unpack(row["vocabulary"]), dtype=np.uint64)
    return Ngrams(vocabulary, unpack(row["codes"]).astype(np.int32), lengths, order, least), lengths


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)


_SENT = pa.schema([("n", pa.int32()), ("range", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def _by_range(n: int, keys: np.ndarray, counts: np.ndarray, chunk: int, ranges: int) -> list[dict]:
    where = _range_of(keys, ranges)
    cuts = np.flatnonzero(np.r_[True, np.diff(where) > 0, True]) if len(keys) else []
    return [{"n": n, "range": int(where[x]), "chunk": chunk, "keys": pack(np.diff(keys[x:y], prepend=np.uint64(0))), "counts": pack(counts[x:y])}
            for x, y in zip(cuts[:-1], cuts[1:])]


def _send(n: int, ranges: int):
    """Each chunk's distinct n-grams of ``n`` words and their training counts, one row per range of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in b.to_pylist():
                grams, lengths = _opened(row, n, n)
                train = np.repeat(~np.array(row["held_out"], bool), lengths)
                keys, index = grams.keys[0], grams.index[0]
                counts = np.bincount(index[train & (index >= 0)], minlength=len(keys))
                yield pa.RecordBatch.from_pylist(_by_range(n, keys, counts, row["chunk"], ranges), _SENT)

    return run


def _send_followers(order: int, ranges: int):
    """Each chunk's histories, with the followers that it was the first to send."""

    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        grams, _ = _opened(row, order)
        rows = []
        for n, first in enumerate(_received(totals, "first", order)[1:], 2):
            counts = np.bincount(grams.history(n)[first > 0], minlength=len(grams.keys[n - 2]))
            rows += _by_range(n - 1, grams.keys[n - 2], counts, row["chunk"], ranges)
        return pa.Table.from_pylist(rows, _SENT)

    return run


def _received(totals: pa.Table, column: str, levels: int) -> list[np.ndarray]:
    """What a chunk got back for its n-grams of each length, in the order of their keys."""
    parts = sorted(zip(*(totals.column(c).to_pylist() for c in ("n", "range", column))), key=lambda p: p[:2])
    none = np.zeros(0, np.uint64)  # short texts may hold no n-gram of the full order
    return [np.concatenate([none, *(unpack(t) for m, _, t in parts if m == n)]).astype(np.int64) for n in range(1, levels + 1)]


def _total(table: pa.Table) -> pa.Table:
    """Corpus totals of one range of keys, in the order in which each chunk sent its keys.

    ``first`` marks each key with a total in just one of the chunks that sent it.
    """
    keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    counts = np.concatenate([unpack(c) for c in table.column("counts").to_pylist()])
    _, at, inverse = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    first = np.zeros(len(inverse), np.int64)
    first[at[totals > 0]] = 1
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"n": table.column("n"), "range": table.column("range"), "chunk": table.column("chunk"),
                     "totals": pa.array([pack(p) for p in np.split(totals[inverse], cuts)], pa.binary()),
                     "first": pa.array([pack(p) for p in np.split(first, cuts)], pa.binary()),
                     "known": pa.array([int((totals > 0).sum())] * len(keys), pa.int64()), "sum": pa.array([int(totals.sum())] * len(keys), pa.int64())})


class BackoffAutomaton:
    """States 0 (no history) and one per seen n-gram shorter than the order."""

    def __init__(self, grams: Ngrams, totals: list[np.ndarray], followers: list[np.ndarray], tokens: int, vocabulary: int):
        order = len(totals)
        example = [grams.example(n) for n in range(1, order + 1)]
        self.words = int(grams.codes.max()) + 1
        chance = (totals[0] + 1) / (tokens + vocabulary + 1)
        self.unigram = np.full(self.words, np.log10(1 / (tokens + vocabulary + 1)))
        self.unigram[grams.codes[example[0]]] = np.log10(chance)
        state_of, used = [], 1
        for n in range(1, order):
            seen = totals[n - 1] > 0
            state_of.append(np.where(seen, used + np.cumsum(seen) - 1, -1))
            used += int(seen.sum())
        self.fail, self.weight = np.zeros(used, np.int64), np.zeros(used)
        self.first = np.zeros(self.words, np.int64)  # state after a word read without history
        if order > 1:
            self.first[grams.codes[example[0]]] = np.maximum(state_of[0], 0)
        self.start = int(self.first[grams.codes[0]])  # every text starts after END
        arcs, values, targets = [], [], []
        for n in range(2, order + 1):
            at, total = example[n - 1], totals[n - 1]
            before = grams.history(n)
            spread = followers[n - 2][before]
            shorter = grams.index[n - 2][at]
            chance = (total + spread * chance[shorter]) / np.maximum(totals[n - 2][before] + spread, 1)
            seen = total > 0
            target = state_of[n - 1] if n < order else state_of[n - 2][shorter]
            arcs.append(state_of[n - 2][before[seen]] * self.words + grams.codes[at[seen]])
            values.append(np.log10(chance[seen]))
            targets.append(target[seen].astype(np.int32))
            if n < order:
                self.fail[state_of[n - 1][seen]] = state_of[n - 2][shorter][seen]
            del at, total, before, spread, shorter, seen, target  # as long as the chunk each
        for states, total, distinct in zip(state_of, totals, followers):
            seen = total > 0
            spread = np.maximum(distinct[seen], 1)  # nothing follows the end of a text
            self.weight[states[seen]] = np.log10(spread / (total[seen] + spread))
        arcs = np.concatenate(arcs) if arcs else np.zeros(0, np.int64)
        by = np.argsort(arcs)
        self.arcs = np.r_[arcs[by], np.iinfo(np.int64).max]
        self.value = np.r_[np.concatenate(values)[by] if values else [], 0.0]
        self.target = np.r_[np.concatenate(targets)[by] if targets else np.zeros(0, np.int32), np.int32(0)]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in every lane: the new states and the log10 probabilities."""
        score = np.zeros(len(state))
        new = np.zeros(len(state), np.int64)
        lanes = np.arange(len(state))
        while len(lanes):
            root = state[lanes] == 0
            out = lanes[root]
            score[out] += self.unigram[word[out]]
            new[out] = self.first[word[out]]
            lanes = lanes[~root]
            wanted = state[lanes] * self.words + word[lanes]
            at = np.searchsorted(self.arcs, wanted)
            found = self.arcs[at] == wanted
            out = lanes[found]
            score[out] += self.value[at[found]]
            new[out] = self.target[at[found]]
            lanes = lanes[~found]
            score[lanes] += self.weight[state[lanes]]
            state[lanes] = self.fail[state[lanes]]
        return new, score

    def score(self, codes: np.ndarray, lengths: np.ndarray, order: int) -> np.ndarray:
        """log10 probability of each text. Long texts are read by several lanes; a lane that starts
        inside a text first reads the words of its history, which leads to the same state."""
        tokens = lengths - 1
        pieces = -(-tokens // SEGMENT)
        owner = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = (np.cumsum(lengths) - lengths)[owner] + 1 + piece * SEGMENT
        end = np.minimum(begin + SEGMENT, np.cumsum(lengths)[owner])
        warm = np.where(piece > 0, order - 1, 0)
        state = np.where(piece > 0, 0, self.start)
        total = np.zeros(len(owner))
        for k in range(int((end - begin + warm).max(initial=0))):
            lanes = np.flatnonzero(begin - warm + k < end)
            at = (begin - warm + k)[lanes]
            state[lanes], score = self.step(state[lanes], codes[at])
            total[lanes] += np.where(at >= begin[lanes], score, 0)
        return np.bincount(owner, total, len(lengths))


def _base(grams: Ngrams, lengths: np.ndarray, counts: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each text from its words' own counts, and how many of its tokens training holds."""
    scored = grams.place > 0
    owner = within(np.r_[0, np.cumsum(lengths)])[scored]
    seen = counts[grams.index[0][scored]]
    return np.bincount(owner, np.log10((seen + 1) / total), len(lengths)), np.bincount(owner, seen > 0, len(lengths)).astype(np.int64)


def _score(order: int, tokens: int, vocabulary: int):
    def run(chunks: pa.Table, totals: pa.Table) -> pa.Table:
        row = chunks.to_pylist()[0]
        grams, lengths = _opened(row, order)
        received = _received(totals, "totals", 2 * order - 1)
        counts, followers = received[:order], received[order:]
        base, known = _base(grams, lengths, counts[0], tokens + vocabulary + 1)
        score = BackoffAutomaton(grams, counts, followers, tokens, vocabulary).score(grams.codes, lengths, order)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": lengths - 1,
                         "n_known": known,
                         "train_tokens": np.full(len(lengths), tokens), "base_score": base, "score": score})

    return run


def score_texts(docs: DataFrame, held_out: Column, workspace: Workspace, order: int = 3) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) that are not ``held_out``, and score every row.

    A text's tokens are its words and one end; a null text is empty. A word's chance after a
    history seen c times mixes its share there with its chance after the shorter history, which
    weighs as much as the history had distinct followers, against c (Witten and Bell, 1991). So
    the more often a history is seen, the more its own followers count. A word that training
    lacks has the chance of a word seen once less. Repeated rows are scored each.
    """
    chunks = workspace.save(_chunks(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))), "chunks")
    words = chunks.agg(F.sum("words")).first()[0] or 0
    ranges = max(1, -(-words // RANGE_WORDS))
    sent_schema = "n int, range long, chunk long, keys binary, counts binary"
    schema = "n int, range long, chunk long, totals binary, first binary, known long, sum long"
    # One length at a time, so that the keys of only one are on disk at once.
    by_length = [workspace.save(chunks.mapInArrow(_send(n, ranges), sent_schema).groupBy("n", "range").applyInArrow(_total, schema), "totals")
                 for n in range(1, order + 1)]
    totals = reduce(DataFrame.union, by_length)
    sums = by_length[0].groupBy("range").agg(F.first("known").alias("known"), F.first("sum").alias("sum"))
    vocabulary, tokens = (x or 0 for x in sums.agg(F.sum("known"), F.sum("sum")).first())
    columns = ["n", "range", "chunk", "totals"]
    firsts = totals.where("n > 1").select("n", "range", "chunk", "first")
    sent = chunks.groupBy("chunk").cogroup(firsts.groupBy("chunk")).applyInArrow(_send_followers(order, ranges), sent_schema)
    # Follower counts travel as further levels after those of the n-grams.
    followers = sent.groupBy("n", "range").applyInArrow(_total, schema).withColumn("n", F.col("n") + order)
    received = totals.select(columns).union(workspace.save(followers.select(columns), "followers"))
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return chunks.groupBy("chunk").cogroup(received.groupBy("chunk")).applyInArrow(_score(order, tokens, vocabulary), schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables_dir, "documents"), held_out, Workspace(spark, "language-model"))
