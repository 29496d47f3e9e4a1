"""Writing tables: appends after checks, clustered layouts, and buckets for joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from storeroom.operators.integrity import row_violations
from storeroom.session import checkpoint_root
from storeroom.sources.specs import TableSpec


class BatchRefused(ValueError):
    """A batch broke a table rule, so nothing was written."""


def append_rows(df: DataFrame, spec: TableSpec, target: str, parents: dict | None = None) -> DataFrame:
    """Append a batch to the table at ``target`` only if no row breaks the table's rules.

    ``df`` must already hold the declared columns. Keys are checked against
    the batch and the stored table, so a new key equal to a stored one is
    refused too. Returns the batch.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    batch = df.select(*spec.names).checkpoint(eager=True)
    bad = row_violations(batch, spec, parents)
    if spec.key:
        stored = spark.read.parquet(target).select(spec.key)
        clash = batch.join(stored, spec.key, "left_semi")
        if clash.limit(1).count():
            raise BatchRefused(f"{spec.name}: {spec.key} already stored")
    first = bad.select("reason").limit(1).collect()
    if first:
        raise BatchRefused(f"{spec.name}: {first[0]['reason']}")
    batch.write.mode("append").parquet(target)
    return batch


def write_clustered(df: DataFrame, target: str, by: Sequence[str], partition_by: Sequence[str] = (),
                    lookup: Sequence[str] = ()) -> str:
    """Write ``df`` range-partitioned and sorted on ``by`` so range and point lookups on
    those columns skip most files and row groups; optionally in directories by
    ``partition_by`` for partition pruning.

    Columns in ``lookup`` get a bloom filter in every row group. A search for single values
    then skips row groups without them, although the rows aren't sorted on those columns.
    """
    order = [*partition_by, *by]
    writer = df.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for column in lookup:
        # The filter's size follows the values that a row group really has, up to Parquet's limit of 1 MB.
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(target)
    return target


def write_bucketed(df: DataFrame, table: str, target: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to the folder ``target`` in ``buckets`` by ``key``, registered as ``table``; return the stored rows.

    Tables with the same number of buckets join on their keys, and are grouped by them, without a shuffle. The rows
    are shuffled once here, so that each bucket is one file.
    """
    spark = df.sparkSession
    dealt = df.repartition(buckets, key)
    dealt.write.mode("errorifexists").option("path", target).bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return spark.table(table)
