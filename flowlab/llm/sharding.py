"""Shards along a Hilbert curve, so that a shard covers a small box of the metadata space.

Each metadata dimension is cut into cells of about equal row counts. The cells of all
dimensions are numbered along a Hilbert curve, rows are sorted by that number, and runs of
about equal bytes become shards. A reader that filters on any of the dimensions can then
skip most shards by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from flowlab.llm.ordering import running_totals
from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (rows x dimensions, values below 2**bits).

    Skilling's method: undo the curve's rotations and reflections from the top bit down,
    Gray-encode, then interleave the bits of the dimensions.
    """
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(dims):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> b) & 1)
    return index


def text_cell(df: DataFrame, name: str, cells: int, workspace: Workspace) -> Column:
    """Cell (from 0, fewer than ``cells``) of text column ``name``, whose whole values are cut into
    runs of about equal row counts. Only the first value of each cell reaches the driver."""
    values = df.groupBy(name).agg(F.count(F.lit(1)).alias("_n"))
    placed = running_totals(values, [F.col(name)], "_n", workspace, name=f"values{name}")
    middle = (F.col("total_before") + F.col("_n") / 2) / df.count()
    firsts = placed.groupBy(F.floor(middle * cells)).agg(F.min(name).alias("first")).collect()
    return sum(((F.col(name) >= first).cast("int") for first in sorted(r["first"] for r in firsts)[1:]), F.lit(0))


def hilbert_shards(df: DataFrame, dimensions: Mapping[str, Column], size: Column, shards: int, key: str,
                   workspace: Workspace, bits: int = 4) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, of near equal total ``size``) and ``slot`` (gapless from 0).

    ``dimensions`` are numbers or texts. Nulls count as 0 or empty; rows of one cell
    are ordered by a hash of ``key``, so a large cell spreads over tasks and shards. Every row
    is placed, also repeated ones. An empty table gives no rows.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    valued = df.withColumns(dict(zip(names, dimensions.values()))).withColumn("_size", size.cast("long"))
    texts = [n for n in names if isinstance(valued.schema[n].dataType, StringType)]
    valued = valued.withColumns({n: F.coalesce(n, F.lit("")) if n in texts else F.coalesce(F.col(n).cast("double"), F.lit(0.0))
                                 for n in names})
    valued = valued.withColumns({n: text_cell(valued, n, 1 << bits, workspace) for n in texts})
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    first = valued.agg(F.sum("_size").alias("total"),
                       *[F.percentile_approx(n, steps, 10_000).alias(n) for n in names if n not in texts]).first()
    cuts = [range(1, 1 << bits) if n in texts else sorted(set(first[n] or [])) for n in names]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(c, v.to_numpy(), "right") for c, v in zip(cuts, columns)]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    placed = valued.withColumn("_curve", curve(*names)).drop(*names)
    order = [F.col("_curve"), F.xxhash64(key), F.col(key)]
    placed = running_totals(placed, order, "_size", workspace, name="curve")
    middle = F.col("total_before") + F.col("_size") / 2
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards / max(first["total"] or 1, 1))).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("rows_before").alias("_start"))
    return (placed.join(F.broadcast(starts), "shard")  # one row per shard
            .withColumn("slot", F.col("rows_before") - F.col("_start"))
            .drop("_start", "_size", "_curve", "rows_before", "total_before"))


def document_size() -> Column:
    """UTF-8 bytes of the text plus one for its separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def document_dimensions() -> dict[str, Column]:
    """The metadata that readers of a corpus filter on: language, source and length."""
    return {"lang": F.col("lang").cast("string"), "source": F.col("source").cast("string"), "size": document_size()}


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Place every document in one of ``shards`` shards of near equal bytes, along a Hilbert
    curve over language, source and length."""
    docs = read_table(spark, tables_dir, "documents")
    slim = docs.select("doc_id", document_size().alias("size"),
                       F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       *[c.alias(f"by_{n}") for n, c in document_dimensions().items()])
    placed = hilbert_shards(slim, {n: F.col(f"by_{n}") for n in document_dimensions()}, F.col("size"), shards,
                            "doc_id", Workspace(spark, "shards"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
