"""Train/test/validation splits with exact per-class quotas."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlab.functions.hashing import seeded_hash
from flowlab.operators.joins import join_null_safe
from flowlab.operators.ordering import hash_bucket, running_index, seeded_select
from flowlab.operators.sampling import SEED, _dtype, _quota_frame, class_sizes


def stratified_quotas(sizes: dict, fraction: float, keep_single: bool = False) -> dict:
    """Rows per class for the held-out side.

    ``n_test = ceil(fraction * n)``; class ``c`` gets ``floor(n_test * n_c / n)``;
    leftover rows go one each to the largest remainders, ties to the lower class.
    A class of one row cannot be split and raises; with ``keep_single`` it stays on
    the kept side.
    """
    n = sum(sizes.values())
    for c, v in sizes.items():
        if v < 2 and not keep_single:
            raise ValueError(f"class {c!r} has {v} row(s); at least 2 are needed to stratify")
    n_test = math.ceil(fraction * n)
    base = {c: (n_test * v) // n for c, v in sizes.items()}
    left = n_test - sum(base.values())
    order = sorted((c for c in sizes if sizes[c] > 1), key=lambda c: (-(n_test * sizes[c] - base[c] * n), c))
    for i in range(left if order else 0):
        base[order[i % len(order)]] += 1
    return base


def split_stratified(df: DataFrame, by: str, keys: Sequence[str], fraction: float = 0.2,
                     seed: int = SEED, out: str = "split", held_out: str = "test",
                     kept: str = "train", salt: str = "split", keep_single: bool = False) -> DataFrame:
    """Add ``out``: ``held_out`` for each class's quota of rows, ``kept`` otherwise."""
    quotas = stratified_quotas(class_sizes(df, by), fraction, keep_single)
    q = _quota_frame(df.sparkSession, by, quotas, _dtype(df, by))
    marked = seeded_select(df, [by], keys, seed, salt, q, out="_held")
    return marked.withColumn(out, F.when(F.col("_held"), F.lit(held_out)).otherwise(F.lit(kept))).drop("_held")


def split_random(df: DataFrame, keys: Sequence[str], fraction: float = 0.2, seed: int = SEED,
                 out: str = "split", salt: str = "split") -> DataFrame:
    """Add ``out``: exactly ``ceil(fraction * n)`` rows 'test', the rest 'train'."""
    n = df.count()
    q = df.sparkSession.createDataFrame([(1, math.ceil(fraction * n))], "_all int, quota long")
    marked = seeded_select(df.withColumn("_all", F.lit(1)), ["_all"], keys, seed, salt, q, out="_held")
    return marked.withColumn(out, F.when(F.col("_held"), "test").otherwise("train")).drop("_held", "_all")


def split_validation(df: DataFrame, by: str, keys: Sequence[str], fraction: float = 0.2,
                     seed: int = SEED, split: str = "split", keep_single: bool = False) -> DataFrame:
    """Relabel a stratified ``fraction`` of the 'train' rows as 'validation'; test stays."""
    train = df.where(F.col(split) == "train")
    rest = df.where(F.col(split) != "train")
    carved = split_stratified(train.drop(split), by, keys, fraction, seed, out=split,
                              held_out="validation", kept="train", salt="validation",
                              keep_single=keep_single)
    return carved.unionByName(rest)


def split_keeping_copies(df: DataFrame, features: Sequence[str], by: str, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Add ``copies`` (rows equal in all ``features``, itself included) and ``split``, the same for all copies of a row.

    A group of copies counts for its lowest ``by``. Within each class, groups go to 'test' in a
    seeded order as long as they fit into ``fraction`` of the class's rows, so the test share is
    short of it by less than the largest group. NaN equals NaN, -0.0 equals 0.0 and null equals null.
    """
    features = list(features)
    groups = df.groupBy(*features).agg(F.count(F.lit(1)).alias("copies"), F.min(by).alias("_class"))
    groups = groups.withColumn("_h", seeded_hash(seed, "copies", *features))
    # Distinct rows only: however many copies a group has, it is one row here.
    ordered = running_index(groups, ["_class"], order=[F.col("_h"), *(F.col(c) for c in features)],
                            first_key=F.struct("_h", *features), bucket=hash_bucket(F.col("_h")), sums=["copies"])
    sizes = groups.groupBy("_class").agg(F.sum("copies").alias("_rows"))  # one row per class
    ordered = join_null_safe(ordered, sizes, ["_class"])
    split = F.when(F.col("copies_cum") <= F.col("_rows") * fraction, "test").otherwise("train")
    return join_null_safe(df, ordered.select(*features, "copies", split.alias("split")), features)
