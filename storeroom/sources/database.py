"""Parallel extraction of a table from a relational database into Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.sources.tables import conform


def read_database(spark: SparkSession, url: str, table: str, split_by: str, lower: int, upper: int,
                  slices: int, fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``slices`` parallel range queries on ``split_by``.

    The bounds only decide how the id range is cut: the first and last slice
    are open-ended, so rows outside [lower, upper] are still read, each once.
    ``fetch_size`` rows are fetched per round trip.
    """
    props = dict(properties or {})
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(url, table, column=split_by, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=props)


def extract_table(spark: SparkSession, url: str, table: str, name: str, target: str, split_by: str = "id",
                  slices: int = 8, fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Copy a database table into Parquet files at ``target``, held to the declared
    schema of table ``name``, and return the copy as read back.

    The slices cut the range from the smallest to the largest ``split_by`` that the table holds.
    """
    ends = f"(SELECT min({split_by}) AS low, max({split_by}) AS high FROM {table}) ends"
    lower, upper = (int(value or 0) for value in spark.read.jdbc(url, ends, properties=dict(properties or {})).first())
    rows = conform(read_database(spark, url, table, split_by, lower, upper + 1, slices, fetch_size, properties), name)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
