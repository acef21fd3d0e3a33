"""Seeded hashes that give a repeatable pseudo-random order.

The order depends only on the seed, a per-operator salt and the row's own values,
never on partitioning, so a sample or split is the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of ``cols`` under ``seed`` and ``salt`` (a signed long).

    Different operators use different salts, so that, for example, a split does not
    correlate with the sample drawn before it.
    """
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[F.col(c) if isinstance(c, str) else c for c in cols])
