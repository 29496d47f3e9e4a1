"""Streaming ingestion of meter readings and streaming daily usage."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.time import utc_date
from storeroom.plans.loading import READINGS_WITH_DATE, fill_omitted, readings_flagged
from storeroom.plans.metering import USAGE
from storeroom.session import scratch_path, table_path
from storeroom.streaming.common import latest_rows, read_or_empty, run_available, table_stream, write_updates


def stream_energy_readings(spark: SparkSession, source: str, target: str, quarantine: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest arriving readings: good rows to ``target`` partitioned by UTC reading
    date, rows with a NULL required value to ``quarantine``.

    Each batch reads the source once and writes both sides to folders
    ``batch_id=<n>``. A batch that is repeated after a stop overwrites its own
    folders, so restarting neither loses nor repeats rows. Rows are dealt to
    tasks by time, so a task writes few dates and a busy day is still split.
    Late rows are written like any other. Returns the readings table as
    written so far.
    """
    rows = table_stream(spark, source, "energy_usage", max_files_per_trigger, whole=True)
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.persist(StorageLevel.DISK_ONLY)
        batch = readings_flagged(fill_omitted(arrived, "energy_usage").drop("_file"))
        good = batch.where(F.col("reason").isNull()).drop("reason").withColumn("reading_date", utc_date("reading_time"))
        (
            good.repartitionByRange("reading_date", "reading_time")
            .sortWithinPartitions("reading_date", "reading_time")
            .write.mode("overwrite")
            .partitionBy("reading_date")
            .parquet(f"{target}/batch_id={batch_id}")
        )
        batch.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        arrived.unpersist()

    run_available(
        rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    written = read_or_empty(spark, target, READINGS_WITH_DATE)
    return written.select("branch_id", "reading_time", "reading", "unit", "reading_date")


BRANCH_DAY_COLUMNS = ("branch_id", "usage_date", "first_reading", "last_reading", "usage", "n_readings")


def streaming_daily_energy_usage(spark: SparkSession, source: str, target: str, checkpoint: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-branch daily usage kept up to date from a stream of readings.

    The state holds each (branch, UTC day)'s first and last reading and row
    count; a late reading updates its own day however late it arrives.
    Returns the current per-day table.
    """
    readings = table_stream(spark, source, "energy_usage", max_files_per_trigger)
    key = F.struct(F.col("reading_time").alias("t"), F.col("reading").alias("v"))
    per_day = readings.groupBy("branch_id", utc_date("reading_time").alias("usage_date")).agg(
        F.min(key).alias("f"), F.max(key).alias("l"), F.count(F.lit(1)).alias("n")
    ).select(
        "branch_id", "usage_date",
        F.col("f.v").alias("first_reading"), F.col("l.v").alias("last_reading"),
        (F.col("l.v") - F.col("f.v")).cast(USAGE).alias("usage"),
        F.col("n").cast("bigint").alias("n_readings"),
    )
    run_available(write_updates(per_day, target, checkpoint))
    return latest_rows(spark, target, ["branch_id", "usage_date"], BRANCH_DAY_COLUMNS)


def stream_energy_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest arriving readings: good rows to ``target`` partitioned by UTC reading date, rows with a
    NULL required value to ``quarantine``.

    Reads the tables under ``root``.
    """
    base = scratch_path(spark, "readings-stream")
    return stream_energy_readings(spark, table_path(root, "energy_usage"), f"{base}/readings",
                                  f"{base}/quarantine", f"{base}/checkpoint")


def streaming_daily_energy_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-branch daily usage kept up to date from a stream of readings. Reads the tables under ``root``."""
    base = scratch_path(spark, "daily-usage-stream")
    return streaming_daily_energy_usage(spark, table_path(root, "energy_usage"), f"{base}/usage", f"{base}/checkpoint")
