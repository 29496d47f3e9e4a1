"""Meter resets found in a stream of readings, and corrected when late readings change the picture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.functions.time import utc_date
from storeroom.session import scratch_path, table_path
from storeroom.streaming.common import UpdateTable, run_available, table_stream

READING = "struct<t: timestamp, v: decimal(20,6)>"
SCHEMA = f"branch_id int, day date, first {READING}, last {READING}, drops array<struct<before: {READING}, after: {READING}>>, batch bigint"
COLUMNS = ["branch_id", "prev_time", "prev_reading", "reset_time", "reading", "drop"]


def _latest(changes: DataFrame) -> DataFrame:
    values = [c for c in changes.columns if c not in ("branch_id", "day")]
    latest = changes.groupBy("branch_id", "day").agg(F.max_by(F.struct(*values), "batch").alias("r"))
    return latest.select("branch_id", "day", "r.*")


def reset_table(spark: SparkSession, root: str) -> UpdateTable:
    """One row per branch and day with readings: its first and last one and the drops between. Later batches replace earlier ones."""
    return UpdateTable(spark, root, SCHEMA, _latest)


def _reset(before: str, after: str) -> list:
    return [F.col(f"{before}.t").alias("prev_time"), F.col(f"{before}.v").alias("prev_reading"), F.col(f"{after}.t").alias("reset_time"),
            F.col(f"{after}.v").alias("reading"), (F.col(f"{before}.v") - F.col(f"{after}.v")).cast("decimal(21,6)").alias("drop")]


def current_resets(table: UpdateTable) -> DataFrame:
    """Every reset known so far: those within a day, and those between a branch's successive days with readings."""
    days = table.rows()
    within = days.select("branch_id", F.explode("drops").alias("d")).select("branch_id", *_reset("d.before", "d.after"))
    # One row per day: a branch's days fit in one task.
    over_night = days.withColumn("before", F.lag("last").over(Window.partitionBy("branch_id").orderBy("day"))).where("before.v > first.v")
    return within.unionByName(over_night.select("branch_id", *_reset("before", "first"))).select(*COLUMNS)


def stream_meter_resets(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all readings that have arrived and return the resets known so far.

    The state holds the different readings of each branch and UTC day, so a branch with many readings is spread over its days. A
    late reading, however late, has its day judged anew; the day's new row replaces the old one, which withdraws resets that
    don't hold any more. Readings of one instant are never a reset.
    """
    readings = table_stream(spark, source, "energy_usage", max_files_per_trigger)
    days = readings.groupBy("branch_id", utc_date("reading_time").alias("day")).agg(
        F.collect_set(F.struct(F.col("reading_time").alias("t"), F.col("reading").alias("v"))).alias("readings")
    )
    table = reset_table(spark, target)

    def add(batch: DataFrame, number: int) -> None:
        ordered = batch.select("branch_id", "day", F.array_sort("readings").alias("r"))
        pairs = F.zip_with("r", F.slice("r", F.lit(2), F.size("r")), lambda before, after: F.struct(before.alias("before"), after.alias("after")))
        drops = F.filter(pairs, lambda pair: (pair["before"]["t"] != pair["after"]["t"]) & (pair["before"]["v"] > pair["after"]["v"]))
        rows = ordered.select("branch_id", "day", F.element_at("r", 1).alias("first"), F.element_at("r", -1).alias("last"), drops.alias("drops"))
        table.add_batch(rows.withColumn("batch", F.lit(number).cast("bigint")), number)

    run_available(
        days.writeStream.outputMode("update").foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    return current_resets(table)


def stream_meter_resets_job(spark: SparkSession, root: str) -> DataFrame:
    """Meter resets from a stream of all readings, with the batches' changes merged. Reads the tables under ``root``."""
    base = scratch_path(spark, "meter-resets")
    stream_meter_resets(spark, table_path(root, "energy_usage"), f"{base}/resets", f"{base}/checkpoint")
    table = reset_table(spark, f"{base}/resets")
    table.compact()
    return current_resets(table)
