"""Joins against small, derived tables (quotas, statistics, dictionaries)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest small side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def sized_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``small`` marked for broadcast when it has at most ``max_rows`` rows.

    The size is counted, not estimated; above the bound the table is left to a
    shuffle join. The table is persisted so counting does not compute it twice.
    """
    small = small.persist()
    return F.broadcast(small) if small.count() <= max_rows else small


def join_null_safe(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null keys match each other; keeps ``big``'s key columns."""
    if not on:
        # No key: attach the (small) right side's columns to every row through a
        # constant key, an ordinary equi-join.
        out = big.withColumn("__k", F.lit(0)).join(small.withColumn("__k", F.lit(0)), "__k", how)
        return out.drop("__k")
    renamed = small.select(*[F.col(c).alias(f"__r_{c}") for c in on],
                           *[c for c in small.columns if c not in on])
    cond = None
    for c in on:
        term = big[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    out = big.join(renamed, cond, how)
    return out.drop(*[f"__r_{c}" for c in on])
