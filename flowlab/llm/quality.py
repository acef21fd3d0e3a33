"""Text quality from boosted trees over document statistics.

Every document becomes a short vector of statistics (lengths, shares of character classes,
repetition of words). Gradient-boosted trees on histograms of these statistics learn the
quality label from a bounded sample of labelled documents. The fitted trees are complete binary
trees in flat arrays, so that a whole batch walks down all trees at once in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.words import text_bytes, text_slices, within, word_hashes
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

# Character classes whose shares of a text are statistics; other ASCII characters share the last class.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"()-", "!", "|", "#$%&*@^~=+<>/\\_{}[]`")
_CLASS = np.full(256, len(CLASSES), np.int64)
for _i, _chars in enumerate(CLASSES):
    _CLASS[[ord(c) for c in _chars]] = _i
_CLASS[128:] = len(CLASSES) + 1
_KINDS = len(CLASSES) + 2


def _statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    docs, size = len(texts), np.diff(offsets)
    kinds = np.bincount(within(offsets) * _KINDS + _CLASS[data], minlength=docs * _KINDS).reshape(docs, _KINDS)
    words, bounds = word_hashes(data, offsets)
    owner, count = within(bounds), np.diff(bounds)
    # The text's number leads the key, so that one sort groups equal words of a text.
    keys = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (words >> np.uint64(20)))
    new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    of = (keys[new] >> np.uint64(44)).astype(np.int64)
    distinct, most = np.bincount(of, minlength=docs), np.zeros(docs)
    np.maximum.at(most, of, np.diff(new, append=len(keys)))
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=docs)
    per = lambda a, b: a / np.maximum(b, 1)
    columns = [np.log1p(size), np.log1p(count), per(size, count), per(distinct, count), per(most, count), per(again, count),
               per(distinct, np.sqrt(count)), per(kinds[:, 4], count)]
    return np.column_stack([*columns, per(kinds, size[:, None])]).astype(np.float32)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text, over its whole length; a null or empty text gives zeros."""
    parts = [_statistics(texts.slice(a, b - a)) for a, b in text_slices(texts)]
    return np.concatenate(parts) if parts else np.zeros((0, 8 + _KINDS), np.float32)


@dataclass
class BoostedTrees:
    """Complete binary trees: node i has children 2i+1 and 2i+2; the last level holds values."""

    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(x: np.ndarray, y: np.ndarray, rounds: int = 80, depth: int = 4, rate: float = 0.15,
                      bins: int = 64, smallest: float = 1.0, penalty: float = 1.0) -> BoostedTrees:
    """Boost trees on the logistic loss, choosing splits from histograms of gradients.

    With no rows or a single class, the model is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = (1 << depth) - 1, 1 << depth
    if len(y) == 0 or y.min() == y.max():
        return BoostedTrees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(c, np.arange(1, bins) / bins, method="lower")) for c in x.T]
    coded = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
    margin = np.full(len(y), base)
    features, thresholds, values = [], [], []
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            width, first = 1 << level, (1 << level) - 1
            best = np.full(width, 1e-9)
            code = np.zeros(width, np.int64)
            for f in range(x.shape[1]):
                slot = (node - first) * bins + coded[:, f]
                g = np.bincount(slot, gradient, width * bins).reshape(width, bins).cumsum(1)
                h = np.bincount(slot, weight, width * bins).reshape(width, bins).cumsum(1)
                score = lambda a, b: a * a / (b + penalty)
                gain = score(g, h) + score(g[:, -1:] - g, h[:, -1:] - h) - score(g[:, -1:], h[:, -1:])
                gain[(h < smallest) | (h[:, -1:] - h < smallest)] = 0
                gain[:, len(cuts[f]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best[better] = gain[np.arange(width), at][better]
                feature[first : first + width][better] = f
                threshold[first : first + width][better] = cuts[f][np.minimum(at, len(cuts[f]) - 1)][better]
                code[better] = at[better]
            still = np.isinf(threshold[node])
            right = coded[np.arange(len(y)), feature[node]] > code[node - first]
            node = 2 * node + 1 + (right & ~still)
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + penalty)
        margin += value[leaf]
        features.append(feature), thresholds.append(threshold), values.append(value)
    return BoostedTrees(base, np.array(features), np.array(thresholds), np.array(values))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id: never used for learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every document's whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = text_statistics(b.column("text"))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), lists], names=["doc_id", "statistics"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, statistics array<float>")


def fit_quality(statistics: DataFrame, labels: DataFrame, sample_rows: int = 50_000) -> BoostedTrees:
    """Learn ``labels.quality`` from about ``sample_rows`` labelled documents that are not held out.

    ``sample_rows`` bounds what reaches the driver; above it, a hash of the id picks the rows.
    Labels that are null are ignored.
    """
    labels = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    total = labels.count()
    if total > sample_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < sample_rows)
    rows = labels.join(statistics, "doc_id").select("doc_id", "quality", "statistics").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    if not rows.num_rows:
        return fit_boosted_trees(np.zeros((0, 1)), np.zeros(0))
    x = np.stack(rows.column("statistics").to_numpy())
    return fit_boosted_trees(x, (rows.column("quality").to_numpy() == 1).astype(float))


def keep_good(docs: DataFrame, labels: DataFrame, workspace: Workspace, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with the columns of ``docs``."""
    model = fit_quality(workspace.save(with_statistics(docs), "statistics"), labels)
    workspace.remove("statistics")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.probability(text_statistics(b.column("text"))) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def score_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learned from the labels of those not held out."""
    workspace = Workspace(spark, "quality")
    statistics = workspace.save(with_statistics(read_table(spark, tables_dir, "documents")), "statistics")
    model = fit_quality(statistics, read_table(spark, tables_dir, "labels"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column("statistics")
            x = x.flatten().to_numpy().reshape(len(x), -1) if len(x) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(model.probability(x))], names=["doc_id", "score"])

    scored = statistics.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
