"""Keys and references found from the data alone, for tables that came without their constraints."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeroom.session import scratch_path
from storeroom.sources.specs import TABLES
from storeroom.sources.tables import scan_table

STORED_TABLES = (*TABLES, "branches", "invoice_imports")


EXACT_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType, T.BooleanType, T.DecimalType)
BITS = 63  # columns that one long marks


def _value(name: str, kind: T.DataType) -> tuple[str, Column]:
    """(kind, value) as compared: whole numbers of any width are alike; texts and all that is long or rare go by a digest."""
    column = F.col(f"`{name}`")
    if isinstance(kind, T.IntegralType):
        return "integer", column.cast("long")
    if isinstance(kind, EXACT_TYPES):
        return kind.simpleString(), column
    return kind.simpleString(), F.unhex(F.md5(column if isinstance(kind, T.BinaryType) else column.cast("string")))


def shared_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(columns, n): the number ``n`` of distinct values that occur in exactly these ``columns``, NULLs left out.

    Each kind of value is one shuffle, in which a value carries a bit for every column that holds it. Each task sends
    a value once, whatever the number of its rows and columns. What is left is one row for each set of columns.
    """
    kinds: dict[str, list[tuple[str, str, Column]]] = {}
    for table, rows in tables.items():
        for field in rows.schema.fields:
            kind, value = _value(field.name, field.dataType)
            kinds.setdefault(kind, []).append((table, field.name, value))
    found = None
    for columns in kinds.values():
        marks = [f"mark{i}" for i in range(-(-len(columns) // BITS))]
        cells = None
        for table in dict.fromkeys(table for table, *_ in columns):
            own = [
                F.struct(value.alias("value"), *(F.lit(1 << place % BITS if place // BITS == i else 0).cast("long").alias(mark) for i, mark in enumerate(marks)))
                for place, (holder, _, value) in enumerate(columns)
                if holder == table
            ]
            some = tables[table].select(F.inline(F.array(*own)))
            cells = some if cells is None else cells.unionByName(some)
        values = cells.where("value IS NOT NULL").groupBy("value").agg(*(F.bit_or(mark).alias(mark) for mark in marks))
        held = [
            F.when(F.col(marks[place // BITS]).bitwiseAND(F.lit(1 << place % BITS)) != 0, F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name")))
            for place, (table, name, _) in enumerate(columns)
        ]
        sets = values.groupBy(*marks).agg(F.count("*").alias("n")).select(F.array_compact(F.array(*held)).alias("columns"), "n")
        found = sets if found is None else found.unionByName(sets)
    return found


def discover_references(tables: dict[str, DataFrame], keys_target: str, least: float = 0.95) -> DataFrame:
    """Columns of which at least the share ``least`` of distinct values occurs in a key, with that key.

    A key is a column without NULLs and repeated values. Values are compared by kind: whole numbers as numbers, others
    exactly and within their type. The keys found are written to ``keys_target``.
    """
    spark = next(iter(tables.values())).sparkSession
    path = scratch_path(spark, "shared-values")
    shared_values(tables).write.parquet(path)
    sets = spark.read.parquet(path)
    place = ["table_name", "column_name"]
    sizes = sets.select(F.explode("columns").alias("column"), "n").groupBy("column").agg(F.sum("n").alias("n_values")).select("column.*", "n_values")
    lengths = None
    for table, rows in tables.items():
        some = rows.agg(F.lit(table).alias("table_name"), F.count("*").alias("n_rows"))
        lengths = some if lengths is None else lengths.unionByName(some)
    # With as many distinct values as rows, a column has no NULLs and no repeated values.
    sizes.join(F.broadcast(lengths), "table_name").where("n_values = n_rows").select(*place, "n_values").write.parquet(keys_target)
    keys = spark.read.parquet(keys_target)
    key = keys.select(F.struct(*place).alias("key"), F.col("n_values").alias("_key_values"))
    pairs = sets.select("columns", F.explode("columns").alias("key"), "n").join(F.broadcast(key), "key")
    pairs = pairs.select(F.explode("columns").alias("column"), "key", "_key_values", "n").where("column != key")
    found = pairs.groupBy("column", "key", "_key_values").agg(F.sum("n").alias("n_found"))
    found = found.select("column.*", F.col("key.table_name").alias("key_table"), F.col("key.column_name").alias("key_column"), "_key_values", "n_found")
    return (
        found.join(F.broadcast(sizes), place)
        .where(F.col("n_found") >= F.lit(Decimal(str(least))) * F.col("n_values"))
        .select(*place, "key_table", "key_column", "n_values", "n_found", (F.col("n_found") / F.col("_key_values")).alias("key_share"))
    )


def discover_references_job(spark: SparkSession, root: str, names: Sequence[str] = STORED_TABLES) -> DataFrame:
    """Find keys and references of the stored tables. Reads the tables under ``root``."""
    return discover_references({name: scan_table(spark, root, name) for name in names}, scratch_path(spark, "keys-found"))
