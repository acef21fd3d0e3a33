"""Running totals over all rows in one global order, without a task that sees them all."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlab.llm.workspace import Workspace


def running_totals(df: DataFrame, order: Sequence[Column], value: str, workspace: Workspace,
                   group: str | None = None, name: str = "ordered") -> DataFrame:
    """Add ``rows_before`` and ``total_before``: the rows, and their sum of ``value``, that
    precede each row in ``order`` (within ``group``, which must lead the order).

    Rows are range-partitioned by ``order`` and numbered inside each partition; the totals of
    whole partitions, a table of one row per partition and group, supply the rest. Include a
    key in ``order`` that tells rows of a large tie apart, else they share a partition.
    """
    spark = df.sparkSession
    keyed = df.withColumns({f"_o{i}": c for i, c in enumerate(order)})
    keys = [f"_o{i}" for i in range(len(order))]
    keyed = keyed.withColumn("_group", F.col(group).cast("long") if group else F.lit(0).cast("long"))
    # The group leads the range and the order, so that each partition meets a group once.
    ranged = keyed.repartitionByRange("_group", *keys).sortWithinPartitions("_group", *keys)
    ranged = ranged.drop(*keys).withColumn("_part", F.spark_partition_id())
    schema = T.StructType([*ranged.schema.fields, T.StructField("_rows", T.LongType()), T.StructField("_sum", T.LongType())])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows, total = None, 0, 0
        for b in batches:
            if not b.num_rows:
                continue
            groups = b.column("_group").to_numpy(zero_copy_only=False)
            values = b.column(value).to_numpy(zero_copy_only=False).astype(np.int64)
            new = np.r_[groups[0] != last, groups[1:] != groups[:-1]]
            first = np.maximum.accumulate(np.where(new, np.arange(len(groups)), -1))
            before = np.cumsum(values) - values
            place = np.arange(len(groups))
            counted = np.where(first < 0, place + rows, place - first)
            summed = np.where(first < 0, before + total, before - before[first])
            last, rows, total = groups[-1], int(counted[-1]) + 1, int(summed[-1] + values[-1])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(counted), pa.array(summed)],
                                             names=[*b.schema.names, "_rows", "_sum"])

    saved = workspace.save(ranged.mapInArrow(number, schema), name)
    parts = saved.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_group", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                         F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"))
    return (saved.join(parts, ["_group", "_part"])
            .withColumn("rows_before", F.col("_rows") + F.col("_n0"))
            .withColumn("total_before", F.col("_sum") + F.col("_s0"))
            .drop("_group", "_part", "_rows", "_sum", "_n0", "_s0"))
