"""Integrity rules applied to whole tables or incoming batches.

Each ``check_*`` returns the violating rows (or keys); an empty result means
the rule holds. Every check is a filter, an aggregation with map-side
partial aggregation, or an anti join, so a hot key never lands whole in one
task before it has been reduced.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.time import run_time, ts_lit
from storeroom.sources.specs import NOW, TableSpec


def check_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL in any of ``cols``, with the offending column names."""
    if not cols:
        return df.where(F.lit(False)).withColumn("null_columns", F.array().cast("array<string>"))
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    cond = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    return df.where(cond).withColumn("null_columns", F.array_compact(flags))


def null_counts(df: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, n_null), zero counts included.

    A single pass over the table computes every count.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("n_null")) for c in cols])
    return counts.select(F.explode(pairs).alias("p")).select(
        F.lit(table).alias("table_name"), "p.column_name", "p.n_null"
    )


def check_primary_key(df: DataFrame, key: str, existing: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL or occur more than once.

    ``existing`` holds keys already stored; a new key equal to a stored one
    is a violation, while repeats among stored keys alone are not reported.
    Returns (key, n_rows, n_existing), one row per offending value; all NULL
    keys form one row.
    """
    new = df.select(F.col(key).alias(key), F.lit(1).alias("_new"), F.lit(0).alias("_old"))
    if existing is not None:
        new = new.unionByName(existing.select(F.col(key).alias(key), F.lit(0).alias("_new"), F.lit(1).alias("_old")))
    counts = new.groupBy(key).agg(
        F.sum("_new").cast("bigint").alias("n_rows"), F.sum("_old").cast("bigint").alias("n_existing")
    )
    bad = (F.col("n_rows") >= 1) & (F.col(key).isNull() | ((F.col("n_rows") + F.col("n_existing")) >= 2))
    return counts.where(bad)


def check_foreign_key(child: DataFrame, col: str, parent: DataFrame, parent_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent_key``; NULL references pass."""
    keys = parent.select(F.col(parent_key).alias("_parent_key"))
    return child.where(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_enum(df: DataFrame, col: str, labels: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``labels`` (case and spaces matter)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(labels)))


def default_value(spec: TableSpec, column: str, as_of: datetime | None) -> Column:
    dtype = spec.type_of(column)
    if column not in spec.defaults:
        return F.lit(None).cast(dtype)
    value = spec.defaults[column]
    if value == NOW:
        return ts_lit(run_time(as_of)).cast(dtype)
    return F.lit(value).cast(dtype)


def apply_defaults(df: DataFrame, spec: TableSpec, as_of: datetime | None = None,
                   skip: Sequence[str] = ()) -> DataFrame:
    """Give columns the batch omits their declared default (or NULL), in declared order.

    Only missing columns are filled: a column the batch supplies keeps its
    values, explicit NULLs included. Columns in ``skip`` (for example a
    generated id) are left out of the result when the batch omits them.
    """
    present = set(df.columns)
    cols = []
    for col, dtype in spec.columns:
        if col in present:
            c = F.col(col)
            cols.append((c if df.schema[col].dataType == dtype else c.cast(dtype)).alias(col))
        elif col not in skip:
            cols.append(default_value(spec, col, as_of).alias(col))
    return df.select(*cols)


def row_violations(df: DataFrame, spec: TableSpec, parents: dict | None = None) -> DataFrame:
    """Rows of a batch that break their table's own rules, with one reason each.

    Rules: NULL or repeated key (every row sharing a repeated key), NULL in a
    NOT NULL column, a label outside its set, and a non-NULL reference to an
    id absent from ``parents[table]``. Returns the batch's columns plus
    ``reason``; rows breaking several rules appear once per rule.
    """
    parts = []
    if spec.key:
        dup = check_primary_key(df, spec.key).where(F.col(spec.key).isNotNull()).select(spec.key)
        parts.append(df.join(dup, spec.key, "left_semi").withColumn("reason", F.lit(f"duplicate {spec.key}")))
    for c in spec.not_null_all:
        parts.append(df.where(F.col(c).isNull()).withColumn("reason", F.lit(f"null {c}")))
    for c, labels in spec.labels.items():
        parts.append(check_enum(df, c, labels).withColumn("reason", F.lit(f"bad label {c}")))
    for c, parent in spec.references:
        if parents and parent in parents:
            parts.append(
                check_foreign_key(df, c, parents[parent]).withColumn("reason", F.lit(f"unknown {parent} {c}"))
            )
    if not parts:
        return df.where(F.lit(False)).withColumn("reason", F.lit(None).cast("string"))
    return reduce(DataFrame.unionByName, parts)


def bad_row_flag(df: DataFrame, spec: TableSpec, parents: dict | None = None) -> DataFrame:
    """The batch with ``reasons`` (array of broken rules; empty when the row is good).

    Evaluated per row with joins against key counts and parent ids, so good
    and bad rows come out of one pass and always add up to the input.
    """
    out = df
    reasons = []
    if spec.key:
        counts = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_key_rows"))
        out = out.join(counts, spec.key, "left")
        reasons.append(F.when(F.col(spec.key).isNull(), F.lit(f"null {spec.key}"))
                       .when(F.col("_key_rows") > 1, F.lit(f"duplicate {spec.key}")))
    for c in spec.not_null_all:
        if c != spec.key:
            reasons.append(F.when(F.col(c).isNull(), F.lit(f"null {c}")))
    for c, labels in spec.labels.items():
        reasons.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(labels)), F.lit(f"bad label {c}")))
    for i, (c, parent) in enumerate(spec.references):
        if parents and parent in parents:
            flag = f"_known_{i}"
            known = parents[parent].select(F.col("id").alias(f"_pk_{i}")).distinct().withColumn(flag, F.lit(True))
            out = out.join(known, F.col(c) == F.col(f"_pk_{i}"), "left").drop(f"_pk_{i}")
            reasons.append(F.when(F.col(c).isNotNull() & F.col(flag).isNull(), F.lit(f"unknown {parent} {c}")))
    out = out.withColumn("reasons", F.array_compact(F.array(*reasons)) if reasons else F.array().cast("array<string>"))
    helpers = [c for c in out.columns if c.startswith("_known_") or c == "_key_rows"]
    return out.drop(*helpers)
