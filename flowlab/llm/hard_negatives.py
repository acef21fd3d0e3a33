"""Hard negatives for training embeddings: rows of other labels that score just below a positive.

Scores are inner products of whole-number vectors. Each row stores its angles to a few reference
directions. By the triangle inequality, the angle between two rows lies between the difference and
the sum of their angles to any reference; the cosines of these limits, times both norms, bound
their score. Rows are filed in windows by nearest reference and angle, and an anchor meets only the
windows whose bounds overlap the scores it asks for. There, scores are computed exactly.

An anchor first looks through the part of its own window where it lies. The best rows there raise
the least score that other windows must offer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.llm.workspace import Workspace

DIRECTIONS = 16  # reference directions
SLICES = 16  # of the angle to the nearest reference, up to pi
PIECE = 8192  # rows of a window that meet in one task
ANCHORS = 4096  # anchors that meet them
LONG = np.iinfo(np.int64)


def _matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims))
    for i, v in enumerate(vectors):
        x = np.frombuffer(v.as_buffer(), np.float64)
        out[i, : len(x)] = x
    return out


def _units(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length 1 (zero rows stay zero), and the lengths."""
    top = np.maximum(np.abs(x).max(1, initial=0), 1)[:, None]  # keeps squares of extreme values finite
    norms = np.linalg.norm(x / top, axis=1) * top[:, 0]
    return np.where(norms[:, None] > 0, x / np.maximum(norms, 1)[:, None], 0), norms


def _file_rows(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Whole-number vectors with their norm, angles to the references, and window."""
    dims = references.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                units, norms = _units(_matrix(b.column("vector"), dims))
                angles = np.arccos(np.clip(units @ references.T, -1, 1))
                near = angles.argmin(1)
                cut = np.minimum((angles.min(1) * SLICES / math.pi).astype(np.int64), SLICES - 1)
                ends = np.arange(len(angles) + 1, dtype=np.int32) * angles.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*b.columns, pa.array(norms), pa.ListArray.from_arrays(ends, angles.ravel()), pa.array(near * SLICES + cut)],
                    names=[*b.schema.names, "norm", "angles", "window"])

    return rows.mapInArrow(run, "vec_id long, label long, anchor boolean, vector binary, norm double, angles array<double>, window long")


def whole_vectors(df: DataFrame) -> DataFrame:
    """``embedding`` as floor(256 * x) in packed doubles, which hold whole numbers exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = []
            for v in b.column("embedding"):
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                packed.append(np.floor(np.clip(256 * np.clip(x, -1e300, 1e300), -1e300, 1e300)).tobytes())
            yield pa.RecordBatch.from_arrays([b.column("vec_id"), b.column("label"), b.column("anchor"), pa.array(packed, pa.binary())],
                                             names=["vec_id", "label", "anchor", "vector"])

    return df.mapInArrow(run, "vec_id long, label long, anchor boolean, vector binary")


class Windows:
    """Ranges of norms and of angles to every reference, for each window, and its number of pieces."""

    def __init__(self, rows: DataFrame, directions: int):
        limits = [f(F.element_at("angles", r + 1)).alias(f"{f.__name__}{r}") for f in (F.min, F.max) for r in range(directions)]
        # At most DIRECTIONS * SLICES rows reach the driver.
        found = rows.groupBy("window").agg(F.count(F.lit(1)).alias("n"), F.min("norm"), F.max("norm"), *limits).collect()
        self.number = np.array([w[0] for w in found], np.int64)
        self.pieces = np.array([-(-w[1] // PIECE) for w in found], np.int64)
        table = np.array([w[2:] for w in found], np.float64).reshape(len(found), 2 + 2 * directions)
        self.norms, self.angles = table[:, :2].T, table[:, 2:].reshape(len(found), 2, directions)

    def bounds(self, norm: float, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that rows of each window can have with one anchor, rounded outwards."""
        least, most = self.angles[:, 0], self.angles[:, 1]
        near = np.maximum(least - angles, angles - most).max(1, initial=0) - 1e-6
        far = np.minimum(angles + most, 2 * math.pi - angles - least).min(1, initial=math.pi) + 1e-6
        near, far = np.cos(np.maximum(near, 0)), np.cos(np.minimum(far, math.pi))
        small, large = self.norms * norm
        slack = 1 + 1e-6 * large
        return np.where(far > 0, small, large) * far - slack, np.where(near > 0, large, small) * near + slack


def _targets(windows: Windows, home: bool):
    """Send each anchor to its own piece, or to all pieces of the windows that can hold what it asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if home:
                yield b
                continue
            for i in range(b.num_rows):
                low, high = windows.bounds(b.column("norm")[i].as_py(), b.column("angles")[i].values.to_numpy())
                asked = b.column("ranges")[i].as_py()
                # Past 2^53 a double cannot tell neighbouring whole numbers apart; the slack covers that.
                meets = np.any([(high >= r["low"]) & (low <= r["high"]) for r in asked], axis=0)
                pieces = windows.pieces[meets]
                n = int(pieces.sum())
                if n:
                    place = np.arange(n) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                    same = b.take(pa.array(np.full(n, i)))
                    sent = {"window": pa.array(np.repeat(windows.number[meets], pieces)), "piece": pa.array(place)}
                    yield pa.RecordBatch.from_arrays([sent.get(c, same.column(c)) for c in b.schema.names], names=b.schema.names)

    return run


def exact_scores(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers. Those beyond 64 bits become the nearest 64-bit number."""
    size = np.abs(a).max(initial=0) * np.abs(x).max(initial=0) * max(a.shape[1], 1)
    if size < 2**53:
        return (a @ x.T).astype(np.int64)
    whole = [np.array([[int(v) for v in row] for row in m], object).reshape(m.shape) for m in (a, x)]
    return np.clip(whole[0] @ whole[1].T, LONG.min, LONG.max).astype(np.int64)


def _best(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest wanted scores; among ties the first columns count."""
    room = scores.shape[1]
    if np.abs(scores).max(initial=0) < 2**62 // max(room, 1):
        key = np.where(wanted, scores * room - np.arange(room), LONG.min)
        at = np.argpartition(key, max(room - k, 0), axis=1)[:, max(room - k, 0) :]
    else:
        at = np.stack([np.lexsort((np.arange(room), -np.maximum(s, -LONG.max), ~w))[:k] for s, w in zip(scores, wanted)])
    keep = np.take_along_axis(wanted, at, 1)
    return np.nonzero(keep)[0], at[keep]


def _score(dims: int, same_label: bool, k: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        x, ids, labels = _matrix(rows.column("vector"), dims), rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        found = [[np.zeros(0, np.int64)] * 4]
        for start in range(0, anchors.num_rows if len(x) else 0, 256):
            part = anchors.slice(start, 256)
            own, label = (part.column(c).to_numpy()[:, None] for c in ("vec_id", "label"))
            scores = exact_scores(_matrix(part.column("vector"), dims), x)
            allowed = ((label == labels) == same_label) & (own != ids)
            asked = part.column("ranges").to_pylist()
            for n in range(max(map(len, asked))):
                key, low, high = np.array([[r[n]["key"], r[n]["low"], r[n]["high"]] if n < len(r) else [0, 1, 0] for r in asked], np.int64).T
                i, j = _best(scores, allowed & (scores >= low[:, None]) & (scores <= high[:, None]), k)
                found.append([own[i, 0], key[i], ids[j], scores[i, j]])
        return pa.table(dict(zip(("anchor_id", "key", "found_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def _search(asked: DataFrame, rows: DataFrame, windows: Windows, dims: int, blocks: int, same_label: bool, k: int, home: bool) -> DataFrame:
    """The ``k`` best rows for every anchor and range of scores in ``asked``."""
    sent = asked.mapInArrow(_targets(windows, home), asked.schema).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    place = ["window", "piece", "block"]
    met = rows.join(sent.select(*place).distinct(), ["window", "piece"]).select("vec_id", "label", "vector", *(F.col(c).alias(f"{c}_of") for c in place))
    found = sent.groupBy(*place).cogroup(met.groupBy(*(f"{c}_of" for c in place))).applyInArrow(
        _score(dims, same_label, k), "anchor_id long, key long, found_id long, score long")
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _raised(asked: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """Raise each range's least score to that of the ``k``-th row found nearby."""
    near = near.where(F.col("rank") == k).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.map_from_entries(F.collect_list(F.struct("key", "score"))).alias("near"))  # one entry per range
    low = lambda r: F.greatest(r["low"], F.element_at("near", r["key"]))
    ranges = F.transform("ranges", lambda r: F.struct(r["key"].alias("key"), low(r).alias("low"), r["high"].alias("high")))
    return asked.join(near, "vec_id", "left").select(*(c for c in asked.columns if c != "ranges"),
                                                     F.when(F.col("near").isNull(), F.col("ranges")).otherwise(ranges).alias("ranges"))


def hard_negatives(vectors: DataFrame, anchor: Column, workspace: Workspace, positives: int = 5, negatives: int = 10,
                   low: int = 3, high: int = 9) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, embedding) where ``anchor`` holds.

    A component x counts as floor(256 * x), a pair's score is the inner product of these whole
    numbers, and higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of its label. For each, the first ``negatives`` rows of other labels are
    returned that score at least ``low`` and at most ``high`` tenths of the positive's score:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. A
    shorter vector counts as filled up with zeros. A repeated id is one anchor, by its smallest
    label and vector; as a found row, each repeat counts. Scores past 64 bits count as the nearest
    64-bit number.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)
    rows = vectors.where(usable).select("vec_id", F.col("label").cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), "embedding")
    rows = workspace.save(whole_vectors(rows), "whole")
    size, anchors = rows.agg(F.max(F.length("vector")), F.count_if("anchor")).first()
    dims, blocks = max((size or 0) // 8, 1), max(1, -(-anchors // ANCHORS))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(DIRECTIONS).select("vector").toArrow()
    references = _units(_matrix(chosen.column("vector"), dims))[0] if chosen.num_rows else np.zeros((1, dims))
    filed = workspace.save(_file_rows(rows, references), "filed")
    windows = Windows(filed, len(references))
    pieces = F.create_map(*(F.lit(int(v)) for pair in zip(windows.number, windows.pieces) for v in pair)) if len(windows.number) else None
    piece = F.pmod(F.xxhash64("vec_id", "vector"), F.element_at(pieces, F.col("window")).cast("long")) if pieces is not None else F.lit(0)
    filed = filed.withColumn("piece", piece.cast("long"))
    asking = filed.where("anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector", "norm", "angles", "window", "piece")).alias("own"))
    asking = asking.select("vec_id", "own.*")

    def find(asked: DataFrame, same_label: bool, k: int, name: str) -> DataFrame:
        search = lambda asked, home: _search(asked, filed, windows, dims, blocks, same_label, k, home)
        asked = workspace.save(asked, f"{name}-asked")
        near = workspace.save(search(asked, True), f"{name}-near")
        return workspace.save(search(_raised(asked, near, k), False), name)

    whole = F.array(F.struct(F.col("vec_id").alias("key"), F.lit(int(LONG.min)).alias("low"), F.lit(int(LONG.max)).alias("high")))
    found = find(asking.withColumn("ranges", whole), True, positives, "positives")
    tens, ones = F.expr("score div 10 - if(score % 10 < 0, 1, 0)"), F.pmod("score", F.lit(10))
    least, most = tens * low + F.ceil(ones * low / 10), tens * high + F.floor(ones * high / 10)
    ranges = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct(
        F.col("found_id").alias("key"), least.alias("low"), most.alias("high"))).alias("ranges"))
    missed = find(asking.join(ranges, "vec_id"), False, negatives, "negatives")
    found = found.select("anchor_id", F.col("found_id").alias("key"), F.col("score").alias("positive_score")).distinct()
    return missed.join(found, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
