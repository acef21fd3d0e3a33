"""Find and remove long strings that occur more than once in a corpus, exactly.

A string of LENGTH bytes that occurs twice shares every shorter string inside it. Of all strings of
GRAM bytes in a LENGTH-byte window, the one with the least hash is its anchor, so equal windows have
equal anchors. Anchors that occur once are put aside. Text around the others goes to shards, equal
anchors together, where a suffix array by induced sorting and its common prefixes show which bytes
repeat.

Surroundings that are equal as a whole repeat by definition; one of them represents them all. An
anchor with too many different surroundings for one task is looked at again with longer anchors,
which split it, up to anchors as long as the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.suffix_array import SEPARATOR, repeated
from flowlab.llm.words import mix, text_bytes, text_slices
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

GRAM = 128
MOST = 1024  # different surroundings of an anchor that one task compares
SHARD = 2048  # surroundings in a shard, on average
BLOCK = 1_000_000  # bytes whose windows are hashed at once; with a window, less than 2 ** 20

_BASE = 0x9E3779B97F4A7C15
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_KEY = ["id", "print"]


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full((1 << 20) - 1, base, np.uint64)])


class Anchors:
    """Finds the least-hashed string of ``gram`` bytes in each window of ``length`` bytes."""

    def __init__(self, gram: int, length: int):
        self.gram, self.length, self.span = gram, length, length - gram + 1
        self.up, self.down = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))

    def _block(self, data: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.r_[np.uint64(0), np.cumsum(_VALUE[data] * self.up[: len(data)])]
        grams = mix((sums[self.gram :] - sums[: -self.gram]) * self.down[: len(sums) - self.gram])
        # The place in the low bits breaks ties, alike in equal windows.
        key = (grams & ~np.uint64((1 << 20) - 1)) | np.arange(len(grams), dtype=np.uint64)
        room = -(-len(key) // self.span) * self.span
        rows = np.r_[key, np.full(room - len(key), ~np.uint64(0))].reshape(-1, self.span)
        ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(rows, axis=1).ravel()
        least = np.minimum(ahead[: len(wanted)], behind[self.span - 1 : self.span - 1 + len(wanted)])[wanted]
        at = np.unique((least & np.uint64((1 << 20) - 1)).astype(np.int64))
        return at, grams[at]

    def find(self, data: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors of all windows whose start is ``wanted``."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for start in range(0, len(data) - self.length + 1, BLOCK):
            part = wanted[start : start + BLOCK][: len(data) - self.length + 1 - start]
            if part.any():
                at, grams = self._block(data[start : start + len(part) + self.length - 1], part)
                found.append((at + start, grams))
        at, grams = map(np.concatenate, zip(*found))
        at, first = np.unique(at, return_index=True)  # windows of two blocks can share an anchor
        return self._thinned(at, grams[first])

    def _thinned(self, at: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text that repeats itself has one anchor per period; keep as few as leave none of its windows without."""
        keep = np.ones(len(at), bool)
        again = np.r_[False, grams[1:] == grams[:-1]] & np.r_[grams[1:] == grams[:-1], False]
        last, last_at = -1, 0
        for i in np.flatnonzero(again).tolist():
            if last != i - 1:
                last_at = at[i - 1]
            if at[i + 1] - last_at <= self.span:
                keep[i] = False
            else:
                last_at = at[i]
            last = i
        return at[keep], grams[keep]


def _anchors(texts: DataFrame, gram: int, length: int) -> DataFrame:
    """One row per anchor: its place, its hash, and a hash of all text that a window with it can hold."""
    before = length - gram
    partial = "starts" in texts.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(gram, length)
        for b in batches:
            for first, to in text_slices(b.column("text")):
                part = b.slice(first, to - first)
                data, offsets = text_bytes(part.column("text"))
                ends = np.repeat(offsets[1:], np.diff(offsets))
                wanted = ends - np.arange(len(data)) >= length
                if partial:
                    asked = np.zeros(len(data) + 1, np.int64)
                    for begin, places in zip(offsets.tolist(), part.column("starts")):
                        at = places.values.to_numpy().astype(np.int64)
                        np.add.at(asked, begin + np.maximum(at[::2], 0), 1)
                        np.add.at(asked, begin + at[1::2], -1)
                    wanted &= np.cumsum(asked[:-1]) > 0
                at, grams = anchors.find(data, wanted)
                owner = np.searchsorted(offsets, at, "right") - 1
                raw, begin = data.tobytes(), offsets[owner]
                around = zip(np.maximum(at - before, begin).tolist(), np.minimum(at + length, offsets[owner + 1]).tolist())
                around = np.frombuffer(b"".join([blake2b(raw[x:y], digest_size=8).digest() for x, y in around]), np.int64)
                keys = part.select(_KEY).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(at - begin), pa.array(grams.view(np.int64)), pa.array(around)],
                                                 names=[*_KEY, "at", "gram", "around"])

    return texts.mapInArrow(run, "id long, print long, at long, gram long, around long")


def _surroundings(texts: DataFrame, before: int, length: int) -> DataFrame:
    """Text around the asked places of each document; places of one shard that overlap become one stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for doc_id, mark, text, places in zip(*(b.column(c) for c in (*_KEY, "text", "places"))):
                raw = memoryview(text.as_buffer())
                places = places.values
                at, shards = (places.field(c).to_numpy() for c in ("at", "shard"))
                by = np.lexsort((at, shards))
                at, shards = at[by], shards[by]
                begin, end = np.maximum(at - before, 0), np.minimum(at + length, len(raw))
                new = np.r_[True, (shards[1:] != shards[:-1]) | (begin[1:] > end[:-1])]
                begin, end = begin[new], end[np.r_[new[1:], True]]
                rows = [doc_id.as_py()] * len(begin), [mark.as_py()] * len(begin), shards[new], begin, [raw[x:y] for x, y in zip(begin, end)]
                types = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(rows, types)], names=[*_KEY, "shard", "begin", "piece"])

    return texts.mapInArrow(run, "id long, print long, shard long, begin long, piece binary")


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False]))
    return edges[::2], edges[1::2]


def _compare(length: int):
    def run(table: pa.Table) -> pa.Table:
        pieces = [p.as_py() for p in table.column("piece")]
        data = np.frombuffer(bytes([SEPARATOR]).join(pieces), np.uint8)
        starts = np.cumsum([0] + [len(p) + 1 for p in pieces[:-1]])
        begin, end = _runs(repeated(data, length))
        owner = np.searchsorted(starts, begin, "right") - 1
        shift = table.column("begin").to_numpy()[owner] - starts[owner]
        return pa.table({**{c: table.column(c).to_numpy()[owner] for c in _KEY}, "begin": begin + shift, "end": end + shift})

    return run


def repeated_spans(texts: DataFrame, workspace: Workspace, length: int = 400) -> DataFrame:
    """Spans (id, print, begin, end) of ``texts`` (id, print, text) that strings found elsewhere cover; they may overlap.

    Rows with the same id and print must have the same text.
    """
    gram, level, asked, found = min(GRAM, length), 0, texts, None
    while True:
        before = length - gram
        anchors = workspace.save(_anchors(asked, gram, length), f"anchors-{level}")
        again = anchors.groupBy("gram").count().where("count > 1").select("gram")
        twice = workspace.save(anchors.join(again, "gram"), f"twice-{level}")
        workspace.remove(f"anchors-{level}")
        kinds = workspace.save(twice.groupBy("gram", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_KEY, "at")).alias("own")), f"kinds-{level}")
        equal = twice.join(kinds.where("copies > 1").select("gram", "around"), ["gram", "around"])
        spans = equal.select(*_KEY, F.greatest(F.col("at") - before, F.lit(0)).alias("begin"), (F.col("at") + length).alias("end"))
        spans = workspace.save(spans, f"equal-{level}")
        found = found.union(spans) if found else spans
        variants = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
        mixed = workspace.save(kinds.join(variants, "gram").select("gram", "variants", "own.*"), f"mixed-{level}")
        compared, crowded = mixed.agg(F.count_if(F.col("variants") <= MOST), F.count_if(F.col("variants") > MOST)).first()
        if compared:
            shard = F.pmod(F.xxhash64("gram"), F.lit(-(-compared // SHARD)))
            places = mixed.where(F.col("variants") <= MOST).groupBy(*_KEY).agg(F.collect_list(F.struct("at", shard.alias("shard"))).alias("places"))
            pieces = _surroundings(texts.join(places, _KEY).select(*_KEY, "text", "places"), before, length)
            spans = pieces.groupBy("shard").applyInArrow(_compare(length), "id long, print long, begin long, end long")
            found = found.union(workspace.save(spans, f"compared-{level}"))
        if not crowded:
            return found
        # Windows with a crowded anchor start at most ``before`` bytes ahead of it.
        starts = F.flatten(F.collect_list(F.array(F.col("at") - before, F.col("at") + 1)))
        starts = mixed.where(F.col("variants") > MOST).groupBy(*_KEY).agg(starts.alias("starts"))
        asked = texts.join(starts, _KEY).select(*_KEY, "text", "starts")
        gram, level = (gram + length + 1) // 2, level + 1


def _remove(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(b.column("text"), b.column("spans")):
                raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_py()) else np.zeros(0, np.uint8)
                marked = np.zeros(len(raw) + 1, np.int64)
                if spans.is_valid:
                    for column, step in (("begin", 1), ("end", -1)):
                        np.add.at(marked, np.minimum(spans.values.field(column).to_numpy(), len(raw)), step)
                marked = np.cumsum(marked[:-1]) > 0
                begin, end = _runs(marked)
                sizes.append(len(raw))
                removed.append(int(marked.sum()))
                runs.append([{"begin": x, "end": y} for x, y in zip(begin.tolist(), end.tolist())])
                kept.append(raw[~marked].tobytes() if len(begin) else raw.tobytes())
            spans = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, spans),
                                              pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "removed", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, removed array<struct<begin: long, end: long>>, kept binary")


def remove_repeats(docs: DataFrame, workspace: Workspace, length: int = 400) -> DataFrame:
    """Remove every byte of ``docs`` (doc_id, text) that lies in a string of ``length`` bytes found elsewhere too.

    Elsewhere is any other place in the table, the same text included; both may overlap. Strings
    are judged before anything is removed, and none runs from one text into the next. Returns per
    row: doc_id, n_bytes and n_removed of the UTF-8 text, the ``removed`` spans, and the ``kept``
    bytes, which may cut a character. A null text is empty. Repeated rows are texts of their own,
    so both lose what they share.
    """
    # Rows of equal id and text have equal results, so this pair can stand for a row.
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("print"))
    found = repeated_spans(keyed.select(*_KEY, "text"), workspace, length)
    spans = found.groupBy(*_KEY).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return _remove(keyed.join(spans, _KEY, "left").select("doc_id", "text", "spans"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of 400 bytes or more from all documents; a checksum stands for what is left."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"), Workspace(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
