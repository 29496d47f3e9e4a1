"""Scalar lookups: fetch one value per row from another table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_value(df: DataFrame, dim: DataFrame, left: str, key: str, value: str, name: str) -> DataFrame:
    """Add ``name`` = ``dim.value`` of the ``dim`` row whose ``key`` equals ``df.left``.

    No match (or a NULL ``left``) gives NULL. Several ``dim`` rows with the
    same key make the job fail rather than pick one. The lookup side is first
    reduced to one row per key, so the join itself never multiplies rows.
    """
    per_key = dim.groupBy(F.col(key).alias("_lk")).agg(
        F.count(F.lit(1)).alias("_n"), F.first(value).alias("_v")
    )
    joined = df.join(per_key, F.col(left) == F.col("_lk"), "left")
    # A filter, so the check runs even when the looked-up column is not used.
    single = F.when(F.col("_n").isNull() | (F.col("_n") <= 1), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit(f"more than one {key} row for "), F.col("_lk").cast("string")))
    )
    return (
        joined.where(single)
        .withColumn(name, F.col("_v").cast(dim.schema[value].dataType))
        .drop("_lk", "_n", "_v")
    )
