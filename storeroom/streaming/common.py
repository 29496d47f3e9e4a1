"""Stream sources, update-table sinks and running a query to the end of its input.

Aggregates are kept in Spark's state store under the query's checkpoint, so
a stopped query resumes from its last committed batch without counting a
row twice. Each micro-batch's changed rows are written to their own folder
``batch_id=<n>`` (overwritten if the batch is replayed, so replays are
idempotent); readers take the latest version of every key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storeroom.session import path_kind, prepare_session
from storeroom.sources.specs import spec
from storeroom.sources.versions import TableFolder, VersionConflict


def table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, whole: bool = False) -> DataFrame:
    """Read a table's files as a stream, in file order, with the declared schema.

    ``whole`` keeps columns that the files omit, as NULL.
    """
    prepare_session(spark)
    declared = spec(name).schema.fields
    try:
        supplied = spark.read.parquet(path).columns
        # A column that the files omit stays absent, so that it gets its default and not NULL.
        declared = [field for field in declared if whole or field.name in supplied]
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):  # no file has arrived yet
            raise
    reader = spark.readStream.schema(StructType(declared))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_kind(path) == "file":
        # A table stored as one file: watch its folder for files of that name only.
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume its input, surfacing failures."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def write_updates(updates: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Start an update-mode query writing each batch's changed rows under ``target``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    # An empty version 0 gives readers the table's schema before any data arrives.
    spark = updates.sparkSession
    spark.createDataFrame([], updates.schema).write.mode("ignore").parquet(f"{target}/batch_id=0")
    return (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_rows(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Current contents of an update table: for each key, the row from the latest batch."""
    stored = spark.read.parquet(target)
    values = [c for c in columns if c not in keys]
    latest = stored.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values]).select(*columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


class UpdateTable:
    """A table kept up to date by a stream, as changes that ``combine`` turns into its current rows.

    Each micro-batch adds its changes in one version of the folder, which readers see whole or not at all; a batch repeated
    after a stop is known by its number and adds nothing. ``combine`` must give the same rows when it is
    applied to some changes first and to its own result with the others later.
    """

    MERGED = "merged"

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.schema, self.combine = spark, root, schema, combine

    def _publish(self, files: dict[str, list[str] | None]) -> None:
        """Publish on top of whatever version is the latest; changes and merged rows of others are kept."""
        for _ in range(20):
            try:
                TableFolder(self.spark, self.root).publish(files)
                return
            except VersionConflict:
                continue
        raise VersionConflict(f"{self.root} changes too often to be updated")

    def add_batch(self, changes: DataFrame, batch_id: int) -> None:
        folder = TableFolder(self.spark, self.root)
        if f"batch-{batch_id}" not in folder.files:
            self._publish({f"batch-{batch_id}": folder.write("changes", changes)})

    def rows(self) -> DataFrame:
        """The current rows. Updates that follow don't change what is read."""
        folder = TableFolder(self.spark, self.root)
        paths = [f"{self.root}/{file}" for files in folder.files.values() for file in files]
        reader = self.spark.read.schema(self.schema)
        return self.combine(reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema))

    def compact(self) -> None:
        """Merge the changes of all batches so far into one set of rows. Readers see the same rows before, meanwhile and after.

        The last batch's number stays, as that batch may be repeated. Old files stay too, for those who still read them.
        """
        folder = TableFolder(self.spark, self.root)
        batches = sorted((name for name in folder.files if name != self.MERGED), key=lambda name: int(name.removeprefix("batch-")))
        if batches:
            self._publish({self.MERGED: folder.write("changes", self.rows()), **dict.fromkeys(batches[:-1]), batches[-1]: []})
