"""Near-duplicate documents by MinHash, with every link confirmed on the full shingle sets.

A document is the set of its word shingles. Circulant MinHash (Li and Li, 2022) permutes the
shingles once, then takes each signature coordinate from a second permutation read at a growing
circular shift. Bands of coordinates put similar documents into shared buckets.

A bucket of n documents is not expanded into n * n pairs. Equal sets are joined first. Then each
member is compared with one centre of its bucket, the same for most buckets of a group, which
joins most of a group of copies. What may be missing are links of documents that stayed apart.
Members of one bucket in different neighbourhoods are compared by their signatures, and likely
copies put their neighbourhoods together. Then documents that stayed apart from their
neighbourhood are compared with all of it, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.components import connected_components
from flowlab.llm.words import mix, text_bytes, text_slices, word_hashes
from flowlab.llm.workspace import Workspace
from flowlab.session import sql_conf
from flowlab.sources.tables import read_table

BANDS, ROWS = 40, 5  # at a similarity of 0.8, a pair shares no bucket once in ten million times
BLOCK = 2048  # documents of a neighbourhood compared in one task
NEIGHBOURS = 50  # percent of similarity to a bucket's centre that puts a document in its neighbourhood
MARGIN = 20  # percent by which signatures may agree less than linked sets do; at 0.8, one pair in a billion goes below
SHARE = 20_000  # members of mixed buckets whose signatures are compared in one task

# Spark drops most documents without a candidate before it shuffles texts, by a Bloom filter of 1 MB.
# With many millions of candidates the filter lets most documents pass; results stay the same.
BLOOM_FILTER = {"applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1PB"}


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    count = max(1, len(words) - size + 1)
    run = words[:count]
    for i in range(1, min(size, len(words))):
        run = mix(run * np.uint64(3) + words[i : i + count])
    return np.unique(run)


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for a, to in text_slices(texts):
        words, bounds = word_hashes(*text_bytes(texts.slice(a, to - a)))
        for x, y in zip(bounds[:-1], bounds[1:]):
            yield shingle_set(words[x:y], size)


_SHIFTS = np.arange(BANDS * ROWS, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the second permutation at each shift, over the permuted shingles."""
    permuted = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    for a in range(0, len(permuted), 2048):
        h = permuted[a : a + 2048] + _SHIFTS
        h ^= h >> np.uint32(16)
        h *= np.uint32(0x85EBCA6B)
        h ^= h >> np.uint32(13)
        h *= np.uint32(0xC2B2AE35)
        h ^= h >> np.uint32(16)
        np.minimum(lowest, h.min(1), out=lowest)
    return lowest


def _buckets(signature: np.ndarray) -> np.ndarray:
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for i in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
    return key.view(np.int64)


def fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, number of shingles, two checksums of the set, its buckets (none for an empty set) and
    a sketch, the last byte of each signature coordinate."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            counts, sums, keys, sketches = [], [], [], []
            for s in _shingle_sets(b.column("text"), size):
                counts.append(len(s))
                sums.append((int(s.sum().view(np.int64)), int(mix(s).sum().view(np.int64))) if len(s) else (0, 0))
                lowest = signature(s)
                keys.append(_buckets(lowest) if len(s) else np.zeros(0, np.int64))
                sketches.append(lowest.astype(np.uint8).tobytes())
            ends = np.cumsum([0, *map(len, keys)])
            first, second = zip(*sums) if sums else ((), ())
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), pa.array(counts, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                 pa.ListArray.from_arrays(ends.astype(np.int32), np.concatenate(keys) if keys else np.zeros(0, np.int64)),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "sum", "sum2", "buckets", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, sum long, sum2 long, buckets array<long>, sketch binary")


def _with_similarity(pairs: DataFrame, size: int) -> DataFrame:
    """Replace the texts of each pair by the exact ``common`` and ``total`` shingles of their sets.

    Texts travel, not shingle sets: they are shorter and compress well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            common, total = [], []
            for x, y in zip(_shingle_sets(b.column("text_a"), size), _shingle_sets(b.column("text_b"), size)):
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - common[-1])
            yield pa.RecordBatch.from_arrays([b.column("a"), b.column("b"), pa.array(common, pa.int64()), pa.array(total, pa.int64())],
                                             names=["a", "b", "common", "total"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, common long, total long")


def _blocks(rows: DataFrame, group: str, part: str, workspace: Workspace, name: str) -> DataFrame:
    """The rows (node, group, part) of each group with several parts, dealt into blocks (i, j).

    Rows outside the ``main``, largest part of their group come once more, as ``stray``. Every
    stray shares one block with every row of its group.
    """
    parts = rows.groupBy(group, part).agg(F.count(F.lit(1)).alias("n"))
    largest = F.max(F.struct("n", part))
    apart = workspace.save(parts.groupBy(group).agg(F.sum("n").alias("all"), largest.alias("largest")).where("all > largest.n")
                           .select(group, F.col(f"largest.{part}").alias("main"), F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks")), name)
    rows = rows.join(apart, group).withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    index = rows.select("node", group, part, "main", F.lit(False).alias("stray"), F.col("block").alias("i"), others.alias("j"))
    strays = rows.where(F.col(part) != F.col("main")).select("node", group, part, "main", F.lit(True).alias("stray"), others.alias("i"), F.col("block").alias("j"))
    return index.union(strays)


def _likely_across(agreement: int):
    """Pairs of neighbourhoods with members of one bucket whose sketches agree in ``agreement`` percent."""

    def run(table: pa.Table) -> pa.Table:
        bucket, node, coarse, main, stray = (table.column(c).to_numpy() for c in ("bucket", "node", "coarse", "main", "stray"))
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(node), -1)
        index, strays = np.flatnonzero(~stray), np.flatnonzero(stray)
        index = index[np.argsort(bucket[index], kind="stable")]
        low, high = (np.searchsorted(bucket[index], bucket[strays], side) for side in ("left", "right"))
        found = [np.zeros((0, 2), np.int64)]
        cuts = np.flatnonzero(np.diff(np.cumsum(high - low) // 50_000, prepend=-1, append=-1)) if len(strays) else []
        for x, y in zip(cuts[:-1], cuts[1:]):
            n = (high - low)[x:y]
            a = np.repeat(strays[x:y], n)
            b = index[np.repeat(low[x:y] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            once = (coarse[a] != coarse[b]) & ((coarse[b] == main[b]) | (node[a] < node[b]))
            a, b = a[once], b[once]
            # Eight coordinates are added up at a time, as the bytes of one number.
            equal = (sketch[a] == sketch[b]).view(np.uint64).sum(1, dtype=np.uint64)
            likely = 100 * equal.view(np.uint8).reshape(-1, 8).sum(1) >= agreement * sketch.shape[1]
            found.append(np.unique(np.stack([coarse[a[likely]], coarse[b[likely]]], 1), axis=0))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _links_across(similarity: int, size: int):
    """Compare the stray documents of a block with all its documents; one link per stray and component."""

    def run(table: pa.Table) -> pa.Table:
        fine, nodes, stray = (table.column(c).to_numpy() for c in ("fine", "node", "stray"))
        sets = [s for texts in table.column("text").chunks for s in _shingle_sets(texts, size)]
        index, strays = np.flatnonzero(~stray), np.flatnonzero(stray)
        found = []
        if len(index) and len(strays):
            owner = np.repeat(index, [len(sets[i]) for i in index])
            values = np.concatenate([sets[i] for i in index])
            by = np.argsort(values, kind="stable")
            values, owner = values[by], owner[by]
            sizes = np.array([len(s) for s in sets])
            for i in strays:
                low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
                n = high - low
                hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owner[hits], minlength=len(sets))
                linked = np.flatnonzero((100 * common >= similarity * (sizes + sizes[i] - common)) & (common > 0) & (fine != fine[i]))
                _, one = np.unique(fine[linked], return_index=True)
                found += [(int(nodes[i]), int(nodes[j])) for j in linked[one]]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def near_duplicates(docs: DataFrame, workspace: Workspace, shingle_words: int = 5, similarity: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (smallest id reachable through links) of every row.

    Two documents are linked if their shingle sets share ``similarity`` percent of their union.
    A text without words is linked with nothing. Rows with one id count as one document, which
    links where any of its texts does. A row with a null id takes no part; its component is null.
    """
    marks = workspace.save(fingerprints(docs, shingle_words), "marks")
    full = marks.where("n_shingles > 0 and doc_id is not null")
    same = ["n_shingles", "sum", "sum2"]
    firsts = workspace.save(full.groupBy(*same).agg(F.min(F.struct("doc_id", "buckets", "sketch")).alias("first"))
                            .select(*same, F.col("first.doc_id").alias("node"), "first.buckets", "first.sketch"), "firsts")
    copies = full.select("doc_id", *same).join(firsts.drop("buckets", "sketch"), same).select(F.col("doc_id").alias("a"), F.col("node").alias("b"))

    members = firsts.select("node", F.explode("buckets").alias("bucket"))
    lead = F.min(F.struct(F.xxhash64("node"), "node"))["node"]
    centres = workspace.save(members.groupBy("bucket").agg(lead.alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "centres")
    seats = workspace.save(members.join(centres, "bucket").where("node <> centre"), "seats")
    workspace.remove("centres")
    pairs = workspace.save(seats.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct(), "pairs")
    involved = workspace.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count(F.lit(1)).alias("pairs")), "involved")
    with ExitStack() as settings:
        for key, value in BLOOM_FILTER.items():
            settings.enter_context(sql_conf(workspace.spark, f"spark.sql.optimizer.runtime.bloomFilter.{key}", value))
        # Spark builds the filter only behind a condition; this one holds for every row.
        texts = workspace.save(docs.select(F.col("doc_id").cast("long"), "text").join(involved.where("pairs > 0"), "doc_id", "left_semi"), "texts")
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
    compared = workspace.save(_with_similarity(pairs.join(side("a"), "a").join(side("b"), "b"), shingle_words), "compared") \
        .where("common > 0")
    workspace.remove("pairs", "involved")
    links = compared.where(F.col("common") * 100 >= F.col("total") * similarity).select("a", "b")
    near = compared.where(F.col("common") * 100 >= F.col("total") * NEIGHBOURS).select("a", "b")

    coarse = connected_components(near, workspace, "coarse").withColumnRenamed("component", "coarse")
    fine = connected_components(links, workspace, "fine").withColumnRenamed("component", "fine")
    coarse = workspace.save(texts.select(F.col("doc_id").alias("node")).distinct().join(coarse, "node", "left")
                            .withColumn("coarse", F.coalesce("coarse", "node")), "coarse")
    seated = seats.select("node", "bucket").join(coarse, "node")
    mixed = workspace.save(_blocks(seated, "bucket", "coarse", workspace, "mixed"), "blocks")
    shares = F.pmod(F.xxhash64("bucket"), F.lit(1 + mixed.count() // SHARE)).alias("share")
    likely = mixed.join(firsts.select("node", "sketch"), "node").groupBy(shares, "i", "j").applyInArrow(
        _likely_across(similarity - MARGIN), "a long, b long")
    wider = connected_components(likely, workspace, "wider").select(F.col("node").alias("coarse"), "component")
    coarse = coarse.join(wider, "coarse", "left").select("node", F.coalesce("component", "coarse").alias("coarse"))

    placed = workspace.save(coarse.join(fine, "node", "left").withColumn("fine", F.coalesce("fine", "node")), "placed")
    blocks = _blocks(placed, "coarse", "fine", workspace, "apart").drop("main").join(texts.withColumnRenamed("doc_id", "node"), "node")
    across = blocks.groupBy("coarse", "i", "j").applyInArrow(_links_across(similarity, shingle_words), "a long, b long")

    found = connected_components(copies.union(links).union(across), workspace, "all")
    result = marks.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    result = workspace.save(result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "result")
    workspace.remove("marks", "firsts", "seats", "texts", "compared", "coarse", "mixed", "blocks", "placed", "apart")
    return result


def keep_one_of_each(docs: DataFrame, workspace: Workspace, **settings) -> DataFrame:
    """The documents without near duplicates of a smaller id, and without repeated rows; columns of ``docs``.

    Rows with a null id stay.
    """
    found = near_duplicates(docs, workspace, **settings)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(dropped, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_text"]).drop("_text")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose two-word shingle sets are at least 80 percent alike."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), Workspace(spark, "near-duplicates"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
