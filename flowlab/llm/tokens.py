"""Token ids of a corpus in compact files: canonical Huffman codes in independent blocks.

Ids are counted over the whole corpus, and each gets a prefix code of at most ``LIMIT`` bits.
Documents are written in ascending order as blocks of about ``BLOCK_IDS`` ids. A block can be
read alone: besides its bits it lists its documents, their lengths, and the bit offset of every
``STRIDE``-th id. Decoding starts at all these offsets at once and looks codes up in one table.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.llm.words import text_bytes, text_slices, word_ends, word_hashes, word_starts
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

LIMIT = 16
STRIDE = 64
BLOCK_IDS = 1 << 16

FILE_SCHEMA = ("part int, block long, first long, doc_ids array<long>, lengths array<int>, "
               "offsets array<int>, bits binary")


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code length of each symbol, at most ``limit`` bits (package-merge). All counts are above 0."""
    n = len(counts)
    if n > 1 << limit:
        raise ValueError(f"{n} symbols do not fit codes of {limit} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, packed = leaves, [np.zeros(n, bool)]
    for _ in range(limit - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        by = np.argsort(both, kind="stable")
        level = both[by]
        packed.append(by >= n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_pair in reversed(packed):
        pairs = int(is_pair[:take].sum())
        lengths[: take - pairs] += 1
        take = 2 * pairs
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


@dataclass
class Codebook:
    """Canonical codes: symbols sorted by code length, then by id, take consecutive codes."""

    symbols: np.ndarray
    lengths: np.ndarray

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        by = np.lexsort((self.symbols, self.lengths))
        symbols, lengths = self.symbols[by], self.lengths[by]
        return symbols, lengths, 1 << (LIMIT - lengths)

    @cached_property
    def encoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Code and code length by id."""
        symbols, lengths, room = self._sorted
        codes = np.zeros(int(symbols.max(initial=0)) + 1, np.uint64)
        sizes = np.zeros(len(codes), np.int64)
        codes[symbols] = (np.cumsum(room) - room) >> (LIMIT - lengths)
        sizes[symbols] = lengths
        return codes, sizes

    @cached_property
    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length by the next ``LIMIT`` bits."""
        symbols, lengths, room = self._sorted
        ids, sizes = np.zeros(1 << LIMIT, np.uint32), np.ones(1 << LIMIT, np.int64)
        ids[: room.sum()], sizes[: room.sum()] = np.repeat(symbols, room), np.repeat(lengths, room)
        return ids, sizes

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` and the bit offset of every ``STRIDE``-th id."""
        codes, sizes = self.encoder
        code, size = codes[ids], sizes[ids]
        ends = np.cumsum(size)
        at = ends - size
        word, room = at >> 6, 64 - (at & 63) - size
        left, right = np.maximum(room, 0).astype(np.uint64), np.maximum(-room, 0).astype(np.uint64)
        out = np.zeros((int(ends[-1]) >> 6) + 2 if len(ids) else 1, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        if len(ids):
            out[word[first]] = np.bitwise_or.reduceat((code << left) >> right, first)
            over = np.flatnonzero(room < 0)  # codes that run into the next word, one per word at most
            out[word[over] + 1] |= code[over] << (64 - right[over])
        bits = out.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8 if len(ids) else 0]
        return bits, at[::STRIDE].astype(np.int32)

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        ids, sizes = self.decoder
        data = np.frombuffer(bits + b"\0" * 8, np.uint8).astype(np.uint32)
        window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
        at, last = offsets.astype(np.int64), len(window) - 1
        out = np.empty((len(at), STRIDE), np.uint32)
        for k in range(STRIDE):
            head = (window[np.minimum(at >> 3, last)] >> (32 - LIMIT - (at & 7)).astype(np.uint32)) & ((1 << LIMIT) - 1)
            out[:, k] = ids[head]
            at += sizes[head]
        return out.ravel()[:count]


SEPARATOR = "\x01"


class WordTokenizer:
    """Encodes each distinct word once, for tokenizers that ignore case and drop white space.

    Any other tokenizer encodes whole texts. The memory of words is emptied when it is full.
    """

    def __init__(self, path: str, most_words: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        first, second, both, self.separator = (self._ids(t) for t in ("a", "b", "A \n b", SEPARATOR))
        self.by_word = list(both) == [*first, *second] and len(self.separator) == 1
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        # These strings are matched before letters are lower-cased, so that case matters in them.
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self._clear()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)

    def _clear(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, self.dtype), 0

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Encode new words in one go, as a text in which a separator of one id stands between them."""
        texts = [w.decode() for w in words]
        odd = [i for i, t in enumerate(texts) if SEPARATOR in t]
        found = self._ids(f" {SEPARATOR} ".join("" if SEPARATOR in t else t for t in texts))
        if odd:
            parts = np.split(found, np.flatnonzero(found == self.separator[0]))
            parts = [parts[0], *(p[1:] for p in parts[1:])]
            for i in odd:
                parts[i] = self._ids(texts[i])
            lengths, found = np.array([len(p) for p in parts]), np.concatenate(parts)
        else:
            at = np.r_[-1, np.flatnonzero(found == self.separator[0]), len(found)]
            lengths, found = np.diff(at) - 1, found[found != self.separator[0]]
        n, end = len(self.known), self.used + len(found)
        while len(self.starts) <= n + len(words):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while len(self.ids) < end:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : end] = found
        self.starts[n + 1 : n + 1 + len(words)] = self.used + np.cumsum(lengths)
        self.used = end
        self.known.update(zip(hashes, range(n, n + len(words))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of ids of each text."""
        if not self.by_word:
            found = [self._ids(t or "") for t in texts.to_pylist()]
            return np.concatenate(found).astype(self.dtype), np.array([len(x) for x in found], np.int64)
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= pc.fill_null(pc.match_substring(texts, token, ignore_case=True), False).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._encode_words(texts)
        ids, lengths = self._encode_words(pc.if_else(pa.array(special), "", texts))
        at = np.flatnonzero(special)
        whole = [self._ids(texts[i].as_py()).astype(self.dtype) for i in at.tolist()]
        first, *rest = np.split(ids, np.cumsum(lengths)[at])
        lengths[at] = [len(w) for w in whole]
        return np.concatenate([first, *(x for pair in zip(whole, rest) for x in pair)]), lengths

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        words, bounds = word_hashes(data, offsets)
        distinct, example, inverse = np.unique(words, return_index=True, return_inverse=True)
        distinct = distinct.tolist()
        at = list(map(self.known.get, distinct))
        if None in at:
            new = [i for i, a in enumerate(at) if a is None]
            if len(self.known) + len(new) > self.most_words:
                self._clear()
                new = range(len(distinct))
            starts, ends = word_starts(data, offsets)[0], word_ends(data, offsets)
            spans = example[np.array(new)]
            raw = data.tobytes()
            self._learn([distinct[i] for i in new], [raw[a:b] for a, b in zip(starts[spans].tolist(), ends[spans].tolist())])
            at = list(map(self.known.get, distinct))
        at = np.array(at, np.int64)[inverse]
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        ends = np.r_[0, np.cumsum(lengths)]
        ids = self.ids[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return ids, np.diff(ends[bounds])


@lru_cache(1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process, so that its memory of words serves all tasks."""
    return WordTokenizer(path)


def token_ids(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``wide`` (whether an id takes four bytes, not two) and ``ids``, the packed ids of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer)
        for b in batches:
            for a, to in text_slices(b.column("text")):
                part = b.slice(a, to - a)
                ids, lengths = words.encode(part.column("text"))
                ends = np.r_[0, np.cumsum(lengths)].astype(np.int64) * ids.itemsize
                packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                wide = pa.array(np.full(len(lengths), ids.itemsize == 4))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), wide, packed.cast(pa.binary())], names=["doc_id", "wide", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, wide boolean, ids binary")


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    for doc_id, wide, ids in zip(*(batch.column(n) for n in ("doc_id", "wide", "ids"))):
        yield doc_id.as_py(), np.frombuffer(ids.as_buffer(), np.uint32 if wide.as_py() else np.uint16)


def count_ids(ids: DataFrame, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the corpus and its count; at most one row per vocabulary entry reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(end_id + 1, np.int64)
        for b in batches:
            for a in range(0, b.num_rows, 500):
                own = [x for _, x in _unpack(b.slice(a, 500))]
                found = np.bincount(np.concatenate(own), minlength=len(counts))
                found[: len(counts)] += counts
                found[end_id] += len(own)
                counts = found
        present = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(counts[present])], names=["id", "n"])

    counted = ids.mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return counted.column("id").to_numpy(), counted.column("n").to_numpy()


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int, workspace: Workspace) -> Codebook:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of doc_id.

    A null text is empty; rows of one doc_id stay separate documents; null ids come first. An
    empty table gives a file without blocks. The folder ``path`` must not exist.
    """
    unordered = workspace.save(token_ids(docs, tokenizer), "ids")
    symbols, counts = count_ids(unordered, end_id)
    book = Codebook(symbols, code_lengths(counts))
    ordered = unordered.withColumn("_tie", F.xxhash64("ids"))
    ordered = ordered.repartitionByRange("doc_id", "_tie").sortWithinPartitions("doc_id", "_tie").drop("_tie")
    ordered = ordered.withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], np.uint32)
        part = block = first = held = 0
        ids, doc_ids, lengths = [], [], []

        def row() -> pa.RecordBatch:
            bits, offsets = book.encode(np.concatenate(ids))
            values = [part, block, first, doc_ids, lengths, offsets, bits]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)],
                                              names=["part", "block", "first", "doc_ids", "lengths", "offsets", "bits"])

        for b in batches:
            part = b.column("part")[0].as_py() if b.num_rows else part
            for doc_id, own in _unpack(b):
                ids += [own, end]
                doc_ids.append(doc_id)
                lengths.append(len(own) + 1)
                held += len(own) + 1
                if held >= BLOCK_IDS:
                    yield row()
                    block, first, held = block + 1, first + held, 0
                    ids, doc_ids, lengths = [], [], []
        if doc_ids:
            yield row()

    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(f"{path}/blocks")
    codes = pa.table({"id": symbols, "length": book.lengths})
    docs.sparkSession.createDataFrame(codes).coalesce(1).write.parquet(f"{path}/codes")
    workspace.remove("ids")
    return book


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token file: doc_id, start (ids before it), n_tokens, ids_crc32 and ``ids``."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()  # one row per vocabulary entry
    book = Codebook(codes.column("id").to_numpy(), codes.column("length").to_numpy())
    blocks = spark.read.schema(FILE_SCHEMA).parquet(f"{path}/blocks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k in range(b.num_rows):
                part, _, first, doc_ids, lengths, offsets, bits = (c[k] for c in b.columns)
                lengths = lengths.values.to_numpy()
                ends = np.cumsum(lengths, dtype=np.int64)
                ids = book.decode(bits.as_py(), offsets.values.to_numpy(), int(ends[-1])).astype("<u4")
                view = memoryview(ids).cast("B")
                sums = [zlib.crc32(view[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                columns = {"doc_id": doc_ids.values, "part": pa.array(np.full(len(ends), part.as_py(), np.int32)),
                           "start": pa.array(ends - lengths + first.as_py()), "n_tokens": pa.array(lengths.astype(np.int64)),
                           "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, part int, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    docs = blocks.mapInArrow(run, schema)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.select("part", size.alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return docs.join(parts, "part").withColumn("start", F.col("start") + F.col("_before")).drop("part", "_before")


def token_file_round_trip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token file of all documents, read it back, and give each document's place and checksum.

    ``tokenizer`` is the path of a tokenizer file; it defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    workspace = Workspace(spark, "tokens")
    path = f"{workspace.root}/file"
    write_token_file(read_table(spark, tables_dir, "documents"), path, tokenizer, end_id, workspace)
    return read_token_file(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")
