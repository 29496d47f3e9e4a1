"""Row sources that are not stored tables: literal rows and integer series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def values_table(spark: SparkSession, rows: Sequence[tuple], schema: str, position: str | None = None) -> DataFrame:
    """A small relation from literal rows (NULLs allowed).

    With ``position``, each row also gets its 1-based place in the list, so
    later steps can keep the caller's order.
    """
    if position:
        rows = [(i + 1, *r) for i, r in enumerate(rows)]
        schema = f"{position} int, {schema}"
    return spark.createDataFrame(list(rows), schema)


def series(spark: SparkSession, first: int, last: int, name: str = "n") -> DataFrame:
    """Integers ``first``..``last``, both ends included; empty when ``last < first``."""
    if last < first:
        return spark.range(0).select(F.col("id").alias(name))
    return spark.range(first, last + 1).select(F.col("id").alias(name))
