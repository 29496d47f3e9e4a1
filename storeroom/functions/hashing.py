"""Repeatable pseudo-random values derived from a key and a seed.

``rand(seed)`` depends on how rows are split into partitions, so sampling and
generated values hash the row's key with the seed instead: the same seed and
table always give the same result on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_hash(key: Column | str, seed: int | str) -> Column:
    """Hex MD5 of '<seed>:<key>', a uniform sort key for sampling."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def unit_interval(key: Column | str, seed: int | str) -> Column:
    """A value in [0, 1) from the first 32 bits of the sample hash."""
    head = F.substring(sample_hash(key, seed), 1, 8)
    return F.conv(head, 16, 10).cast("double") / F.lit(float(2**32))


def random_int(key: Column | str, n: int, seed: int | str) -> Column:
    """Uniform integer in 1..n for each key."""
    return (F.floor(unit_interval(key, seed) * F.lit(n)) + 1).cast("int")
