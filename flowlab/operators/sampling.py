"""Exact-size, seeded sampling: balancing, capping, oversampling, shuffling.

Sizes are exact (unlike Bernoulli ``sample``/``sampleBy``), and which rows are
drawn depends only on the seed and the rows' values, never on partitioning.
Per-class sizes are counted first (a K-row table on the driver); the draws are
then made by the bucketed ranking of :mod:`flowlab.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.hashing import seeded_hash
from flowlab.operators.joins import join_null_safe
from flowlab.operators.ordering import running_index, seeded_rank, seeded_select, hash_bucket

SEED = 42
# Rows per partition of generated draw tables.
DRAWS_PER_PARTITION = 1_000_000
# Draws that share one copy of their source row.
DRAWS_PER_COPY = 10_000


def class_sizes(df: DataFrame, by: str) -> dict:
    """Rows per value of ``by``, as a small dict on the driver (one row per class)."""
    return {r[by]: r["n"] for r in df.groupBy(by).agg(F.count(F.lit(1)).alias("n")).collect()}


def _quota_frame(spark: SparkSession, by: str, quotas: dict, dtype: str) -> DataFrame:
    rows = [(k, int(v)) for k, v in quotas.items()]
    return spark.createDataFrame(rows, f"{by} {dtype}, quota long")


def _dtype(df: DataFrame, col: str) -> str:
    return df.schema[col].dataType.simpleString()


def take_per_class(df: DataFrame, by: str, quotas: dict, keys: Sequence[str],
                   seed: int = SEED, salt: str = "sample") -> DataFrame:
    """The first ``quotas[c]`` rows of each class ``c`` in seeded order (no replacement)."""
    q = _quota_frame(df.sparkSession, by, quotas, _dtype(df, by))
    return seeded_select(df, [by], keys, seed, salt, q, keep_unselected=False).drop("_selected")


def balance_binary(df: DataFrame, n: int, label: str = "binary_label", keys: Sequence[str] | None = None,
                   seed: int = SEED) -> DataFrame:
    """Exactly ``n`` rows of label 0 and ``n`` of label 1, without replacement.

    Fails, naming the short side, when a side has fewer than ``n`` rows.
    """
    keys = list(keys) if keys else list(df.columns)
    sizes = class_sizes(df, label)
    for side in (0, 1):
        have = sizes.get(side, 0)
        if have < n:
            raise ValueError(f"label {side} has {have} rows, fewer than the {n} requested")
    return take_per_class(df.where(F.col(label).isin(0, 1)), label, {0: n, 1: n}, keys, seed, "balance")


def cap_per_class(df: DataFrame, by: str, cap: int, keys: Sequence[str] | None = None,
                  seed: int = SEED) -> DataFrame:
    """At most ``cap`` rows per class, drawn without replacement; smaller classes whole."""
    keys = list(keys) if keys else list(df.columns)
    sizes = class_sizes(df, by)
    return take_per_class(df, by, {k: min(v, cap) for k, v in sizes.items()}, keys, seed, "cap")


def downsample_majority(df: DataFrame, label: str = "binary_label", ratio: float = 1.2,
                        keys: Sequence[str] | None = None, seed: int = SEED) -> DataFrame:
    """Keep every label-1 row and ``floor(ratio * attacks)`` label-0 rows.

    Fails when label 0 has fewer rows than that.
    """
    keys = list(keys) if keys else list(df.columns)
    sizes = class_sizes(df, label)
    attacks = sizes.get(1, 0)
    target = int(ratio * attacks)
    if sizes.get(0, 0) < target:
        raise ValueError(f"label 0 has {sizes.get(0, 0)} rows, fewer than the {target} requested")
    return take_per_class(df, label, {0: target, 1: attacks}, keys, seed, "downsample")


def _draw_table(spark: SparkSession, by: str, dtype: str, draws: dict) -> DataFrame:
    """``(by, draw_no)`` for draw_no 1..draws[c], generated in parallel from a range.

    Each id of ``spark.range(total)`` is mapped to its class by the cumulative
    draw counts (a K-branch CASE), so no class's draws are built in one task.
    """
    total = sum(draws.values())
    parts = max(1, -(-total // DRAWS_PER_PARTITION))
    starts, acc = [], 0
    for k, v in sorted(draws.items(), key=lambda kv: str(kv[0])):
        if v > 0:
            starts.append((k, acc, v))
            acc += v
    if not starts:
        return spark.createDataFrame([], f"{by} {dtype}, draw_no long")
    cls = None
    start = None
    for k, s, v in starts:
        cond = F.col("id") < F.lit(s + v)
        cls = F.when(cond, F.lit(k)) if cls is None else cls.when(cond, F.lit(k))
        start = F.when(cond, F.lit(s)) if start is None else start.when(cond, F.lit(s))
    ids = spark.range(0, total, 1, parts)
    return ids.select(cls.cast(dtype).alias(by), (F.col("id") - start + 1).alias("draw_no"))


def draw_with_replacement(df: DataFrame, by: str, draws: dict, keys: Sequence[str],
                          seed: int = SEED, salt: str = "draw") -> DataFrame:
    """``draws[c]`` rows drawn with replacement from class ``c``; adds ``draw_no``.

    Rows of each class are ranked 1..n_c in seeded order; draw ``j`` of class ``c``
    takes the row at rank ``hash(seed, c, j) mod n_c + 1``. A row drawn very often is
    joined through several copies, so a tiny class drawn many times is not one hot
    join key, whatever the sizes of the other classes.
    """
    spark = df.sparkSession
    dtype = _dtype(df, by)
    wanted = [k for k, v in draws.items() if v > 0]
    if not wanted:
        return df.limit(0).withColumn("draw_no", F.lit(0).cast("long"))
    src = df.where(F.col(by).isin(*wanted))
    ranked = seeded_rank(src, [by], keys, seed, salt + ":rank")
    sizes = class_sizes(src, by)
    size_map = F.create_map(*[x for k in wanted for x in (F.lit(k).cast(dtype), F.lit(sizes[k]))])
    picks = _draw_table(spark, by, dtype, {k: draws[k] for k in wanted})
    picks = picks.withColumn(
        "_rank", F.pmod(seeded_hash(seed, salt, F.col(by), F.col("draw_no")), size_map[F.col(by)]) + 1)
    copies = F.create_map(*[x for k in wanted for x in (
        F.lit(k).cast(dtype), F.lit(-(-draws[k] // (sizes[k] * DRAWS_PER_COPY))))])[F.col(by)]
    picks = picks.withColumn("_copy", F.pmod(F.col("draw_no"), copies).cast("int"))
    ranked = ranked.withColumn("_copy", F.explode(F.sequence(F.lit(0), copies.cast("int") - 1)))
    return join_null_safe(picks, ranked, [by, "_rank", "_copy"]).drop("_rank", "_copy")


def balance_classes(df: DataFrame, by: str, total: int, keys: Sequence[str] | str, seed: int = SEED) -> DataFrame:
    """``total // K`` draws per class: distinct rows for classes with at least that
    many rows, draws with replacement for smaller ones. Adds ``draw_no`` 1..t."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    sizes = class_sizes(df, by)
    k = len(sizes)
    t = total // k if k else 0
    large = {c: t for c, n in sizes.items() if n >= t}
    small = {c: t for c, n in sizes.items() if n < t}
    spark = df.sparkSession
    parts = []
    if large:
        q = _quota_frame(spark, by, large, _dtype(df, by))
        d = join_null_safe(df, F.broadcast(q), [by])
        d = d.withColumn("_h", seeded_hash(seed, "balance", *keys))
        ranked = running_index(
            d, [by], order=[F.col("_h"), *[F.col(x) for x in keys]],
            first_key=F.struct("_h", *keys), bucket=hash_bucket(F.col("_h")),
            prune=lambda x: x.where(F.col("_boff") < F.col("quota")),
        )
        parts.append(ranked.where(F.col("_idx") <= F.col("quota"))
                     .withColumn("draw_no", F.col("_idx").cast("long")).drop("_idx", "_h", "quota"))
    if small:
        parts.append(draw_with_replacement(df.where(F.col(by).isin(*small.keys())), by, small, keys, seed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def oversample_minority(df: DataFrame, by: str, keys: Sequence[str] | None = None,
                        seed: int = SEED) -> DataFrame:
    """Keep every row (``copy_no`` 0) and add draws with replacement (``copy_no`` 1..)
    from each class smaller than the largest, until all classes are equal.
    """
    keys = list(keys) if keys else list(df.columns)
    sizes = class_sizes(df, by)
    m = max(sizes.values()) if sizes else 0
    need = {c: m - n for c, n in sizes.items() if n < m}
    originals = df.withColumn("copy_no", F.lit(0).cast("long"))
    if not need:
        return originals
    added = draw_with_replacement(df.where(F.col(by).isin(*need.keys())), by, need, keys, seed, "oversample")
    return originals.unionByName(added.withColumnRenamed("draw_no", "copy_no"))


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int = SEED, out: str = "position") -> DataFrame:
    """Every row with ``out``: its place 1..n in a seeded permutation."""
    return seeded_rank(df, [], keys, seed, "shuffle", out)
