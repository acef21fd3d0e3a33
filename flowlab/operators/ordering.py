"""Exact, repeatable row numbers and running sums that stay distributed under skew.

A plain ``Window.partitionBy(cls).orderBy(...)`` sends a whole class to one task; a
class that holds a third of all rows would then be sorted by a single core. Here the
order is cut into buckets whose value never decreases along the order (the top bits
of a seeded hash, or a score range). Rows are counted per (group, bucket), those
counts are accumulated on that small table, and the window runs within
(group, bucket) only. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlab.functions.hashing import seeded_hash
from flowlab.operators.joins import join_null_safe, sized_broadcast

# Hash buckets per group: 2^16, so a class of 3e11 rows still ranks in
# tasks of about 5e6 rows.
HASH_BUCKET_BITS = 16


def hash_bucket(h: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash; non-decreasing in the hash."""
    return F.shiftright(h, 64 - bits)


def running_index(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    first_key: Column,
    bucket: Column,
    sums: Sequence[str] = (),
    nexts: Sequence[str] = (),
    prune: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``_idx`` (1-based row number within ``group`` in ``order``), ``<c>_cum``
    (inclusive running sum) for each of ``sums`` and ``<c>_next`` (value on the next
    row in order, null on the last) for each of ``nexts``.

    ``first_key`` is a sortable value whose minimum marks a bucket's first row in
    ``order``; ``bucket`` must never decrease along ``order``. ``prune`` may filter
    rows after bucket offsets (``_boff``, ``_bn``) are attached and before the
    window's shuffle.
    """
    group = list(group)
    d = df.withColumn("_b", bucket)
    aggs = [F.count(F.lit(1)).alias("_bn")]
    aggs += [F.sum(c).alias(f"_bs_{c}") for c in sums]
    if nexts:
        aggs.append(F.min_by(F.struct(*[F.col(c) for c in nexts]), first_key).alias("_bfirst"))
    stats = d.groupBy(*group, "_b").agg(*aggs)
    w = Window.partitionBy(*group).orderBy("_b")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*group, "_b", "_bn", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_boff")]
    cols += [F.coalesce(F.sum(f"_bs_{c}").over(before), F.lit(0)).alias(f"_boff_{c}") for c in sums]
    if nexts:
        cols.append(F.lead("_bfirst").over(w).alias("_bnext"))
    stats = sized_broadcast(stats.select(*cols))
    d = join_null_safe(d, stats, [*group, "_b"])
    if prune is not None:
        d = prune(d)
    w2 = Window.partitionBy(*group, "_b").orderBy(*order)
    run = w2.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_rn", F.row_number().over(w2))
    d = d.withColumn("_idx", F.col("_rn") + F.col("_boff"))
    for c in sums:
        d = d.withColumn(f"{c}_cum", F.sum(c).over(run) + F.col(f"_boff_{c}"))
    for c in nexts:
        d = d.withColumn(
            f"{c}_next",
            F.when(F.col("_rn") == F.col("_bn"), F.col("_bnext")[c]).otherwise(F.lead(c).over(w2)),
        )
    drop = ["_b", "_bn", "_boff", "_rn", *[f"_boff_{c}" for c in sums]]
    if nexts:
        drop.append("_bnext")
    return d.drop(*drop)


def seeded_rank(df: DataFrame, by: Sequence[str], keys: Sequence[str], seed: int, salt: str,
                out: str = "_rank") -> DataFrame:
    """Add ``out``: 1-based rank within ``by`` in a seeded pseudo-random order.

    The order is a seeded hash of ``keys``, ties broken by the keys, so it does not
    depend on partitioning. Rows equal on every key are interchangeable.
    """
    h = seeded_hash(seed, salt, *keys)
    d = df.withColumn("_h", h)
    ranked = running_index(
        d, by,
        order=[F.col("_h"), *[F.col(k) for k in keys]],
        first_key=F.struct(F.col("_h"), *[F.col(k) for k in keys]),
        bucket=hash_bucket(F.col("_h")),
    )
    return ranked.withColumnRenamed("_idx", out).drop("_h")


def seeded_select(df: DataFrame, by: Sequence[str], keys: Sequence[str], seed: int, salt: str,
                  quotas: DataFrame, out: str = "_selected", keep_unselected: bool = True) -> DataFrame:
    """Mark (``out``) the first ``quota`` rows of each ``by`` group in seeded order.

    ``quotas`` has the ``by`` columns and an integer ``quota``. Buckets wholly
    inside or outside the quota are decided from bucket counts alone; only the
    bucket that straddles the quota is sorted, so almost no row is shuffled.
    With ``keep_unselected=False`` rows past the quota are dropped early.
    """
    by = list(by)
    h = seeded_hash(seed, salt, *keys)
    d = df.withColumn("_h", h).withColumn("_b", hash_bucket(F.col("_h")))
    stats = d.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(*by, "_b", "_bn", F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_boff"))
    stats = join_null_safe(stats, quotas.select(*by, F.col("quota").cast("long").alias("_q")), by, "left")
    stats = sized_broadcast(stats.fillna(0, subset=["_q"]))
    d = join_null_safe(d, stats, [*by, "_b"])
    inside = F.col("_boff") + F.col("_bn") <= F.col("_q")
    outside = F.col("_boff") >= F.col("_q")
    clear = d.where(inside | outside).withColumn(out, inside)
    straddle = d.where(~inside & ~outside)
    w2 = Window.partitionBy(*by, "_b").orderBy(F.col("_h"), *[F.col(k) for k in keys])
    straddle = straddle.withColumn(out, F.row_number().over(w2) + F.col("_boff") <= F.col("_q"))
    res = clear.unionByName(straddle)
    if not keep_unselected:
        res = res.where(F.col(out))
    return res.drop("_h", "_b", "_bn", "_boff", "_q")
