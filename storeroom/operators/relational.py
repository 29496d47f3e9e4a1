"""Projections, filters, staged queries, totals, batch unions and query appends."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.time import in_period, to_instant


def project(df: DataFrame, cols: Sequence[str | Column] | None = None) -> DataFrame:
    """All columns, or the named ones; unused columns are never read from Parquet."""
    return df if not cols else df.select(*cols)


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace computed and constant columns."""
    return df.withColumns(dict(exprs))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value``; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_period(df: DataFrame, ts: str, start: datetime | str, end: datetime | str) -> DataFrame:
    """Rows with ``start <= ts < end``, so an instant on a boundary belongs to one period only."""
    return df.where(in_period(ts, to_instant(start), to_instant(end)))


def staged_query(spark: SparkSession, stages: Mapping[str, DataFrame], final: str, args: Mapping | None = None) -> DataFrame:
    """Run SQL whose ``{name}`` placeholders refer to the given DataFrames (as a
    WITH clause would), with ``:name`` parameters bound from ``args``."""
    return spark.sql(final, args=dict(args or {}), **dict(stages))


def total(df: DataFrame, expr: Column | str, name: str = "total") -> DataFrame:
    """One row with the exact sum of ``expr``; NULL when there are no rows."""
    return df.agg(F.sum(expr).alias(name))


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Stack batches by column name; a column missing from a batch becomes NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def insert_select(spark: SparkSession, sql: str, target: str, args: Mapping | None = None,
                  stages: Mapping[str, DataFrame] | None = None, spec=None) -> DataFrame:
    """Append the result of a (parameterised) query to the Parquet table at ``target``.

    With a table ``spec`` the rows get the table's defaults for omitted
    columns and the whole result is checked first (keys against the stored
    table, NOT NULL, labels); a violation writes nothing.
    """
    rows = staged_query(spark, stages or {}, sql, args)
    if spec is None:
        rows.write.mode("append").parquet(target)
        return rows
    from storeroom.operators.integrity import apply_defaults
    from storeroom.sources.sinks import append_rows

    return append_rows(apply_defaults(rows, spec), spec, target)
