"""Near-duplicate embeddings by random-hyperplane sign hashing, confirmed by exact cosine.

The signs of a vector's products with random directions form a bucket code; vectors at a small
angle mostly share signs. Several tables of codes are drawn, enough for the wanted share of all
links. Inside a bucket every pair is compared exactly; a pair that shares buckets in several
tables counts in the first of them, so links are counted once without listing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.components import connected_components
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

BUCKET = 256  # unrelated vectors expected in a bucket
BLOCK = 1024  # larger buckets are compared in pairs of blocks


def table_plan(vectors: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits of a code and number of tables, so that at most ``missed`` of the links at ``cosine`` share no bucket."""
    bits = max(1, math.ceil(math.log2(max(vectors, 2) / BUCKET)))
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - shared)))


def _with_codes(classes: DataFrame, bits: int, tables: int, dims: int, seed: int) -> DataFrame:
    planes = np.random.default_rng(seed).standard_normal((dims, tables * bits))
    powers = 1 << np.arange(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            codes, vectors = [], []
            for v in b.column("embedding"):
                x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
                codes.append(((x @ planes[: len(x)] > 0).reshape(tables, bits) @ powers))
                vectors.append(v.values.to_numpy(zero_copy_only=False).tobytes())
            ends = np.arange(len(codes) + 1, dtype=np.int32) * tables
            flat = np.concatenate(codes) if codes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([b.column("node"), b.column("copies"), pa.ListArray.from_arrays(ends, flat), pa.array(vectors, pa.binary())],
                                             names=["node", "copies", "codes", "vector"])

    return classes.select("node", "copies", "embedding").mapInArrow(run, "node long, copies long, codes array<long>, vector binary")


def _compare(cosine: float, dtype: type):
    """Links inside one bucket, or between two blocks of a large one: counts per vector and a spanning forest."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        number, _, _, i, j = (k.as_py() for k in key)
        x = np.stack([np.frombuffer(v.as_buffer(), dtype) for v in table.column("vector")]).astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)  # keeps the squares of extreme values finite
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        nodes, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
        linked = x @ x.T >= cosine
        np.fill_diagonal(linked, False)
        if i != j:
            linked &= block[:, None] != block[None, :]
        a, b = np.nonzero(linked)
        codes = np.stack([c.values.to_numpy() for c in table.column("codes")])
        for start in range(0, len(a), 100_000):
            s = slice(start, start + 100_000)
            linked[a[s], b[s]] = (codes[a[s]] == codes[b[s]]).argmax(1) == number
        n_links = linked @ copies
        label, old = np.arange(len(nodes)), None
        while old is None or (label != old).any():
            old = label
            label = np.minimum(label, np.where(linked, label[None, :], len(nodes)).min(1))
            label = label[label]
        keep = linked.any(1)
        return pa.table({"a": nodes[keep], "b": nodes[label[keep]], "n_links": n_links[keep].astype(np.int64)})

    return run


def near_duplicate_vectors(vectors: DataFrame, workspace: Workspace, cosine: float = 0.9, missed: float = 0.005, seed: int = 11) -> DataFrame:
    """vec_id, n_links and component_id of every row of ``vectors`` (vec_id, embedding).

    Equal vectors are one class and are compared once. Vectors that are null, zero, or hold a
    null or non-finite component are linked with nothing, as are vectors of different lengths.
    """
    vectors = vectors.select("vec_id", "embedding")  # other columns may have any name
    kind = vectors.schema["embedding"].dataType.elementType.simpleString()
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0)
    valid = vectors.select("vec_id", "embedding").where(usable & F.col("vec_id").isNotNull())
    classes = workspace.save(valid.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "classes")
    total, dims = classes.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    bits, tables = table_plan(total, cosine, missed)
    coded = workspace.save(_with_codes(classes, bits, tables, dims or 1, seed), "coded")
    members = coded.select("*", F.length("vector").alias("width"), F.posexplode("codes").alias("number", "code"))
    key = ["number", "code", "width"]
    large = workspace.save(members.groupBy(*key).count().where(F.col("count") > BLOCK)
                           .select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "large")
    members = members.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    members = members.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks")
    compare = _compare(cosine, np.float32 if kind == "float" else np.float64)
    links = workspace.save(members.groupBy(*key, "i", "j").applyInArrow(compare, "a long, b long, n_links long"), "links")
    found = connected_components(links.select("a", "b"), workspace, "vectors").withColumnRenamed("component", "component_id")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("linked"))
    classes = classes.join(counts, "node", "left").join(found, "node", "left").select(
        F.col("embedding").alias("_same"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"))
    same = usable & vectors["vec_id"].isNotNull() & (vectors["embedding"] == F.col("_same"))
    return vectors.join(classes, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def link_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings with a cosine of at least 0.9."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), Workspace(spark, "near-vectors"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
