"""Exact-size repeatable samples and key-based updates."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.hashing import sample_hash
from storeroom.operators.identity import rank_rows


def sample_keys(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """Exactly min(n, rows) distinct keys without replacement, each equally likely.

    Keys are ordered by MD5('<seed>:<key>'), so the choice depends only on the
    seed and the keys, never on partitioning. Keys must be unique.

    The first 32 bits of the hash are uniform, so the rows whose hash prefix
    lies below a threshold are a prefix of the full order. One aggregation
    pass counts the rows below every power-of-two threshold; the smallest
    threshold holding at least ``n`` rows keeps about ``n`` to ``2n`` rows,
    and the sample is their first ``n``, exactly as if the whole table were
    sorted. Only that small prefix is ordered.
    """
    prefix = F.conv(F.substring(sample_hash(key, seed), 1, 8), 16, 10).cast("bigint")
    hashed = df.select(F.col(key), sample_hash(key, seed).alias("_h"), prefix.alias("_p"))
    if n <= 0:
        return hashed.select(key).where(F.lit(False))
    cuts = [2 ** (32 - k) for k in range(33)]
    counts = hashed.agg(*[F.count_if(F.col("_p") < F.lit(c)).alias(f"c{k}") for k, c in enumerate(cuts)]).first()
    if counts["c0"] <= n:
        return df.select(key)
    k = max(i for i in range(33) if counts[f"c{i}"] >= n)
    candidates = hashed.where(F.col("_p") < F.lit(cuts[k]))
    ranked = rank_rows(candidates.select(key, "_h"), [F.col("_h"), F.col(key)], "_rank")
    return ranked.where(F.col("_rank") <= n).select(key)


def match_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` value appears in ``keys``."""
    return df.join(keys.select(on), on, "left_semi")


def update_rows(df: DataFrame, keys: DataFrame, on: str, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows whose ``on`` is in ``keys``; other rows are unchanged.

    No row is added or lost: ``keys`` is made distinct and joined with a match
    flag. Spark broadcasts the keys if they are few enough.
    """
    hits = keys.select(F.col(on).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(hits, F.col(on) == F.col("_k"), "left")
    hit = F.col("_hit").isNotNull()
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(hit, assignments[c].cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def sample_exact(df: DataFrame, key: str, n: int, seed: int | str) -> DataFrame:
    """The rows of an exact-size repeatable random sample (see :func:`sample_keys`)."""
    return df.join(sample_keys(df, key, n, seed), key, "left_semi")


def update_sample(df: DataFrame, key: str, n: int, seed: int | str, assignments: dict[str, Column]) -> DataFrame:
    """Apply ``assignments`` to an exact-size repeatable random sample of rows;
    every other row is unchanged and no row is added or lost."""
    return update_rows(df, sample_keys(df, key, n, seed), key, assignments)
