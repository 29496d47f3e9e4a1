"""Daily energy use with days as each branch's own clocks show them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.plans.metering import readings_table, usage_by_branch_and
from storeroom.sources.tables import scan_table

# Time zone names that Java's own list leaves out, and what they stand for.
OLD_ZONES = {"EST": "-05:00", "HST": "-10:00", "MST": "-07:00", "ROC": "Asia/Taipei"}


def known_zone(spark: SparkSession, zone: Column) -> Column:
    """``zone`` where it is exactly an IANA time zone name, else 'UTC'."""
    names = [str(name) for name in spark._jvm.java.time.ZoneId.getAvailableZoneIds().toArray()]
    names = [name for name in names if not name.startswith("SystemV/")]
    return F.when(zone.isin(*names, *OLD_ZONES), zone).otherwise("UTC")


def energy_usage_by_branch_day_local(readings: DataFrame, branches: DataFrame) -> DataFrame:
    """Daily use of every branch, with days taken in the branch's time zone, daylight saving included.

    Branches without a row or without a valid zone name count in UTC. Each task reduces its readings to one first
    and last reading per branch and day before they are shuffled.
    """
    zones = branches.select("branch_id", known_zone(readings.sparkSession, F.col("time_zone")).alias("time_zone"))
    zone = F.coalesce("time_zone", F.lit("UTC"))
    clock = F.coalesce(*[F.when(zone == name, meaning) for name, meaning in OLD_ZONES.items()], zone)
    placed = readings.join(zones, "branch_id", "left")
    per_day = usage_by_branch_and(placed, F.from_utc_timestamp("reading_time", clock).cast("date"))
    return per_day.join(zones, "branch_id", "left").select(
        "branch_id", "usage_date", zone.alias("time_zone"), "first_reading", "last_reading", "usage", "n_readings"
    )


def energy_usage_by_branch_day_local_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily use of every branch by its own calendar. Reads the tables under ``root``."""
    return energy_usage_by_branch_day_local(readings_table(spark, root), scan_table(spark, root, "branches"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ENERGY_USAGE_BY_BRANCH_DAY_LOCAL_SQL = """
WITH placed AS (
    SELECT e.*, coalesce(z.name, 'UTC') AS time_zone
    FROM energy_usage e LEFT JOIN branches b USING (branch_id) LEFT JOIN pg_timezone_names() z ON z.name = b.time_zone
), days AS (SELECT *, CAST(timezone(time_zone, reading_time) AS DATE) AS usage_date FROM placed)
SELECT branch_id, usage_date, time_zone,
       first(reading ORDER BY reading_time, reading) AS first_reading,
       first(reading ORDER BY reading_time DESC, reading DESC) AS last_reading,
       CAST(first(reading ORDER BY reading_time DESC, reading DESC) - first(reading ORDER BY reading_time, reading)
            AS DECIMAL(21,6)) AS usage,
       count(*) AS n_readings
FROM days GROUP BY branch_id, usage_date, time_zone
"""
