"""Reading stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.session import prepare_session, table_path
from storeroom.sources.specs import spec


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row and column of a stored table, as stored."""
    prepare_session(spark)
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table held to its declared columns, order and types.

    Columns are selected by name and cast, so the parquet scan reads only what
    later steps use and filters on stored columns still push down.
    """
    return conform(scan_table(spark, root, name), name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in declared order with declared types.

    Missing columns become typed NULLs; undeclared columns are dropped.
    """
    s = spec(name)
    present = set(df.columns)
    cols = []
    for col, dtype in s.columns:
        if col in present:
            c = F.col(col)
            if df.schema[col].dataType != dtype:
                c = c.cast(dtype)
            cols.append(c.alias(col))
        else:
            cols.append(F.lit(None).cast(dtype).alias(col))
    return df.select(*cols)
