"""Per-partition first, last and position of rows.

``by`` and ``order`` are lists of column names or Columns. The full frame
(unbounded on both sides) is what makes ``last_value`` see the partition's
true last row; the default frame would stop at the current row's peers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence, order: Sequence):
    return Window.partitionBy(*by).orderBy(*order)


def _full(by: Sequence, order: Sequence):
    return _window(by, order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_first_value(df: DataFrame, value: str | Column, by: Sequence, order: Sequence,
                     name: str = "first_value") -> DataFrame:
    """Put each partition's earliest ``value`` on every row."""
    return df.withColumn(name, F.first_value(value).over(_full(by, order)))


def with_last_value(df: DataFrame, value: str | Column, by: Sequence, order: Sequence,
                    name: str = "last_value") -> DataFrame:
    """Put each partition's latest ``value`` on every row."""
    return df.withColumn(name, F.last_value(value).over(_full(by, order)))


def with_row_number(df: DataFrame, by: Sequence, order: Sequence,
                    name: str = "row_number") -> DataFrame:
    """Number rows 1..n within each partition in ``order``."""
    return df.withColumn(name, F.row_number().over(_window(by, order)))


def first_per_group(df: DataFrame, by: Sequence, order: Sequence) -> DataFrame:
    """Keep the first row of each partition in ``order``."""
    return with_row_number(df, by, order, "_rn").where(F.col("_rn") == 1).drop("_rn")
