"""Energy used in every hour, from cumulative meter readings taken at any time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.operators.identity import previous_row
from storeroom.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds
WEEK = 7 * 24 * HOUR


def readings_in_kwh(readings: DataFrame) -> DataFrame:
    """(branch_id, at, kwh): the largest reading of each branch and instant, ``at`` in microseconds.

    Readings in units other than kWh and Wh, or dated before 2000 or after 2090, are left out.
    """
    unit = F.lower(F.trim("unit"))
    kwh = F.col("reading").cast("decimal(29,9)")
    kwh = F.when(unit == "kwh", kwh).when(unit == "wh", (kwh / 1000).cast("decimal(29,9)"))
    dated = readings.where("reading_time >= TIMESTAMP '2000-01-01 00:00:00' AND reading_time < TIMESTAMP '2091-01-01 00:00:00'")
    usable = dated.select("branch_id", F.unix_micros("reading_time").alias("at"), kwh.alias("kwh")).where("kwh IS NOT NULL")
    return usable.groupBy("branch_id", "at").agg(F.max("kwh").alias("kwh"))


def hourly_energy_load(readings: DataFrame) -> DataFrame:
    """(branch_id, hour_start, kwh) for every UTC hour from a branch's first to its last good reading.

    A reading that falls below or rises above both of its neighbours, while these are in order, is a fault and is left out. What
    was used between two readings is spread evenly over the time between them, so it counts in full across midnights
    and gaps; after a meter reset it is 0. Neighbours are found within a week of a branch, and by rank over the whole
    table, so a branch with a large share of all readings is spread over many tasks.
    """
    usable = readings_in_kwh(readings).withColumn("week", F.expr(f"at div {WEEK}"))
    after = previous_row(usable, ["branch_id"], [F.desc("at")], ["kwh"], span="week").withColumnRenamed("prev_kwh", "next_kwh")
    around = previous_row(after, ["branch_id"], ["at"], ["kwh"], span="week")
    fault = (F.col("next_kwh") >= F.col("prev_kwh")) & ~F.col("kwh").between(F.col("prev_kwh"), F.col("next_kwh"))
    good = around.where(~F.coalesce(fault, F.lit(False))).select("branch_id", "at", "kwh")
    spans = previous_row(good, ["branch_id"], ["at"], ["at", "kwh"]).where("prev_at IS NOT NULL")
    used = F.greatest((F.col("kwh") - F.col("prev_kwh")).cast("double"), F.lit(0.0))
    hours = spans.select("branch_id", "prev_at", "at", used.alias("used"), F.explode(F.expr(f"sequence(prev_at div {HOUR}, (at - 1) div {HOUR})")).alias("hour"))
    shared = F.least("at", (F.col("hour") + 1) * HOUR) - F.greatest("prev_at", F.col("hour") * HOUR)
    part = F.col("used") * shared / (F.col("at") - F.col("prev_at"))
    summed = hours.groupBy("branch_id", "hour").agg(F.sum(part).alias("kwh"))
    return summed.select("branch_id", F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "kwh")


def hourly_energy_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Energy used by every branch in every hour. Reads the tables under ``root``."""
    return hourly_energy_load(read_table(spark, root, "energy_usage"))


# Reference SQL (DuckDB).
HOURLY_ENERGY_LOAD_SQL = """
WITH usable AS (
    SELECT branch_id, reading_time AS t, max(CASE lower(trim(unit)) WHEN 'kwh' THEN reading::DECIMAL(29,9) ELSE reading::DECIMAL(29,9) * 0.001 END) AS v
    FROM energy_usage
    WHERE lower(trim(unit)) IN ('kwh', 'wh') AND reading_time >= TIMESTAMPTZ '2000-01-01 00:00:00+00' AND reading_time < TIMESTAMPTZ '2091-01-01 00:00:00+00'
    GROUP BY ALL
), around AS (SELECT *, lag(v) OVER w AS below, lead(v) OVER w AS above FROM usable WINDOW w AS (PARTITION BY branch_id ORDER BY t)),
good AS (SELECT branch_id, t, v FROM around WHERE below IS NULL OR above IS NULL OR above < below OR v BETWEEN below AND above),
spans AS (SELECT branch_id, epoch_us(lag(t) OVER w) AS a, epoch_us(t) AS b, greatest((v - lag(v) OVER w)::DOUBLE, 0) AS used FROM good WINDOW w AS (PARTITION BY branch_id ORDER BY t)),
hours AS (SELECT *, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) AS h FROM spans WHERE a IS NOT NULL)
SELECT branch_id, make_timestamp(h * 3600000000) AS hour_start, sum(used * (least(b, (h + 1) * 3600000000) - greatest(a, h * 3600000000)) / (b - a)) AS kwh
FROM hours GROUP BY branch_id, h
"""
