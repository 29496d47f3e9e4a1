"""Energy meter analytics.

Branch meters are cumulative, so a branch's use on a day is its last reading
of the day minus its first. At equal reading times the smaller reading counts
as first and the larger as last, which makes the result independent of row
order; exact repeated rows change nothing and ``unit`` is not consulted. Use
between one day's last reading and the next day's first is not counted, a
single reading gives 0 and a meter reset gives a negative value: that is the
metric, kept as defined.

All per-branch work is a grouped aggregation with map-side partial
aggregation, so a branch holding a large share of the readings is reduced
on every input partition before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.functions.formatting import usage_message
from storeroom.functions.time import (
    DEFAULT_AS_OF,
    day_bounds,
    in_period,
    local_date_of,
    month_start,
    report_day,
    run_time,
    to_date,
    to_instant,
    utc_date,
)
from storeroom.operators.identity import number_within_groups, previous_row
from storeroom.session import scratch_path
from storeroom.sources.sinks import write_clustered
from storeroom.sources.tables import read_table

TOTAL = "decimal(38,6)"
USAGE = "decimal(21,6)"
WEEK = 7 * 24 * 3600  # seconds


def _first_last(order_time: str = "reading_time", value: str = "reading") -> list[Column]:
    """Aggregates for the first and last reading of a group.

    Ordering by the (time, reading) pair puts the smaller reading first and the
    larger last when times are equal.
    """
    key = F.struct(F.col(order_time).alias("t"), F.col(value).alias("v"))
    return [F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("n_readings")]


def usage_by_branch_and(readings: DataFrame, day: Column) -> DataFrame:
    """One row per (branch_id, usage_date) with first and last reading and usage."""
    return (
        readings.groupBy("branch_id", day.alias("usage_date"))
        .agg(*_first_last())
        .select(
            "branch_id",
            "usage_date",
            F.col("_first.t").alias("first_time"),
            F.col("_last.t").alias("last_time"),
            F.col("_first.v").alias("first_reading"),
            F.col("_last.v").alias("last_reading"),
            (F.col("_last.v") - F.col("_first.v")).cast(USAGE).alias("usage"),
            F.col("n_readings").cast("bigint").alias("n_readings"),
        )
    )


def daily_energy_usage_by_branch(readings: DataFrame, as_of: datetime | None = None,
                                 tz: str = "UTC") -> DataFrame:
    """Per-branch use on the local day before ``as_of``: the terms of the daily total."""
    day = report_day(as_of, tz)
    start, end = day_bounds(day, tz)
    in_day = readings.where(in_period("reading_time", start, end))
    return usage_by_branch_and(in_day, F.lit(day)).select(
        "branch_id", "usage_date", "first_time", "last_time", "first_reading",
        "last_reading", "usage", "n_readings",
    )


def daily_energy_usage(readings: DataFrame, as_of: datetime | None = None,
                       tz: str = "UTC") -> DataFrame:
    """Total use over all branches on the local day before ``as_of``.

    Always one row; ``total`` is NULL when the day has no readings.
    """
    day = report_day(as_of, tz)
    per_branch = daily_energy_usage_by_branch(readings, as_of, tz)
    return per_branch.agg(F.sum("usage").cast(TOTAL).alias("total")).select(
        F.lit(day).alias("usage_date"), "total"
    )


def daily_energy_usage_local_time(readings: DataFrame, days: Sequence,
                                  tz: str = "Europe/London") -> DataFrame:
    """Daily totals for the listed local dates, with each day's bounds as instants.

    Each reading gets its local date once; the requested days form a small
    parameter table, so every requested date appears even without readings.
    """
    spark = readings.sparkSession
    wanted = sorted({to_date(d) for d in days})
    bounds = [(d, *day_bounds(d, tz)) for d in wanted]
    requested = spark.createDataFrame(bounds, "usage_date date, day_start timestamp, day_end timestamp")
    # Adjacent days are one time range for the scan.
    ranges: list[list[datetime]] = []
    for _, start, end in bounds:
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    window = F.lit(False)
    for start, end in ranges:
        window = window | in_period("reading_time", start, end)
    candidates = readings.where(window)
    per_branch = usage_by_branch_and(candidates, local_date_of("reading_time", tz))
    totals = per_branch.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("n_branches"), F.sum("usage").cast(TOTAL).alias("total")
    )
    return (
        requested.join(F.broadcast(totals), "usage_date", "left")
        .select(
            "usage_date", "day_start", "day_end",
            F.coalesce("n_branches", F.lit(0)).cast("bigint").alias("n_branches"),
            "total",
        )
    )


def energy_usage_by_branch_day(readings: DataFrame) -> DataFrame:
    """Use of every branch on every UTC day that has readings, over the whole table."""
    return usage_by_branch_and(readings, utc_date("reading_time")).select(
        "branch_id", "usage_date", "first_reading", "last_reading", "usage", "n_readings"
    )


def branch_day_first_last(readings: DataFrame, as_of: datetime | None = None,
                          tz: str = "UTC") -> DataFrame:
    """Every reading of the report day with its branch's first and last reading and position.

    The first and last readings come from a per-branch aggregation joined back
    to the rows, and positions from a numbering over the whole day, so a
    branch holding most of the day's readings is never gathered into one
    task. The rows with ``row_number = 1`` carry the same per-branch usage as
    the daily total.
    """
    day = report_day(as_of, tz)
    start, end = day_bounds(day, tz)
    rows = readings.where(in_period("reading_time", start, end)).select(
        "branch_id", "reading_time", "reading", "unit"
    )
    ends = rows.groupBy("branch_id").agg(*_first_last()[:2]).select(
        "branch_id", F.col("_first.v").alias("first_value"), F.col("_last.v").alias("last_value")
    )
    numbered = number_within_groups(rows, ["branch_id"], ["reading_time", "reading", "unit"])
    return numbered.join(ends, "branch_id").select(
        "branch_id", "reading_time", "reading", "unit", "first_value", "last_value",
        F.col("row_number").cast("int").alias("row_number"),
    )


def meter_resets(readings: DataFrame) -> DataFrame:
    """Consecutive readings of a branch where the reading drops: a reset, replacement or error.

    Rows are ordered by time, then reading. Two readings at one time are never
    a reset, so each time is first reduced to its smallest and largest
    reading; the pair (previous, current) then compares the previous time's
    largest with the current time's smallest. Neighbours are found within a
    branch's week and, from one week to the next, by rank over the whole table,
    so no branch's history is ever held by one task.
    """
    points = readings.groupBy("branch_id", "reading_time").agg(
        F.min("reading").alias("lo"), F.max("reading").alias("hi")
    )
    points = points.withColumn("week", F.floor(F.unix_seconds("reading_time") / WEEK))
    paired = previous_row(points, ["branch_id"], [F.col("reading_time")], ["reading_time", "hi"], span="week")
    return paired.where(F.col("lo") < F.col("prev_hi")).select(
        "branch_id",
        F.col("prev_reading_time").alias("prev_time"),
        F.col("prev_hi").alias("prev_reading"),
        F.col("reading_time").alias("reset_time"),
        F.col("lo").alias("reading"),
        (F.col("prev_hi") - F.col("lo")).cast(USAGE).alias("drop"),
    )


# Readings dated outside these years are clock errors and are ignored by the gap report.
PLAUSIBLE_FROM = date(2000, 1, 1)
PLAUSIBLE_TO = date(2090, 12, 31)


def missing_reading_days(readings: DataFrame, plausible_from: date = PLAUSIBLE_FROM,
                         plausible_to: date = PLAUSIBLE_TO) -> DataFrame:
    """Branch-days without readings between a branch's first and last reading day.

    Each missing date carries the first date and length of its run of missing days.
    """
    start, _ = day_bounds(plausible_from)
    _, end = day_bounds(plausible_to)
    days = (
        readings.where(in_period("reading_time", start, end))
        .select("branch_id", utc_date("reading_time").alias("day"))
        .distinct()
    )
    w = Window.partitionBy("branch_id").orderBy("day")
    gaps = (
        days.select("branch_id", "day", F.lag("day").over(w).alias("prev"))
        .where(F.datediff("day", "prev") > 1)
        .select(
            "branch_id",
            F.date_add("prev", 1).alias("gap_start"),
            (F.datediff("day", "prev") - 1).cast("int").alias("gap_days"),
            F.date_sub("day", 1).alias("gap_end"),
        )
    )
    return gaps.select(
        "branch_id",
        F.explode(F.sequence("gap_start", "gap_end")).alias("missing_date"),
        "gap_start",
        "gap_days",
    )


def monthly_energy_usage(readings: DataFrame) -> DataFrame:
    """Per branch and month, the sum of the branch's daily usages and the days with readings."""
    daily = energy_usage_by_branch_day(readings)
    return daily.groupBy("branch_id", month_start("usage_date").alias("month")).agg(
        F.sum("usage").cast(TOTAL).alias("usage"),
        F.count(F.lit(1)).cast("bigint").alias("days_with_readings"),
    )


def energy_unit_violations(readings: DataFrame, expected: str = "kWh") -> DataFrame:
    """Readings whose unit is not byte-for-byte ``expected``, per branch and unit."""
    return (
        readings.where(F.col("unit") != F.lit(expected))
        .groupBy("branch_id", "unit")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.min("reading_time").alias("first_time"),
            F.max("reading_time").alias("last_time"),
        )
    )


def energy_readings_in_period(readings: DataFrame, start, end) -> DataFrame:
    """Readings with ``start <= reading_time < end``, repeats kept."""
    return readings.where(in_period("reading_time", to_instant(start), to_instant(end))).select(
        "branch_id", "reading_time", "reading", "unit"
    )


def dedupe_energy_readings(readings: DataFrame) -> DataFrame:
    """Exact repeated readings kept once with their copy count, and a flag on
    times where the same branch reports different readings.

    Each task first adds up its own repeats, so a reading repeated many times is
    shuffled once a task. Only distinct readings meet in the conflict test.
    """
    keys = ["branch_id", "reading_time"]
    distinct_rows = (
        readings.groupBy("branch_id", "reading_time", "reading", "unit")
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
    )
    w = Window.partitionBy(*keys)
    return distinct_rows.select(
        "branch_id", "reading_time", "reading", "unit", "copies",
        (F.min("reading").over(w) != F.max("reading").over(w)).alias("conflict"),
    )


def energy_usage_message(readings: DataFrame, unit: str = "kWh") -> DataFrame:
    """Audit text for every UTC day's total use over the whole readings table."""
    totals = (
        energy_usage_by_branch_day(readings)
        .groupBy("usage_date")
        .agg(F.sum("usage").cast(TOTAL).alias("total"))
    )
    return totals.select("usage_date", "total", usage_message("usage_date", "total", unit).alias("message"))


def top_energy_branches(readings: DataFrame, first_day, last_day, k: int = 10) -> DataFrame:
    """The ``k`` branches with the largest summed daily use over an inclusive UTC date range."""
    start, _ = day_bounds(to_date(first_day))
    _, end = day_bounds(to_date(last_day))
    daily = energy_usage_by_branch_day(readings.where(in_period("reading_time", start, end)))
    totals = daily.groupBy("branch_id").agg(F.sum("usage").cast(TOTAL).alias("usage"))
    top = totals.orderBy(F.col("usage").desc(), F.col("branch_id").asc()).limit(k)
    w = Window.orderBy(F.col("usage").desc(), F.col("branch_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "branch_id", "usage")


# Quantiles reported for the distribution of daily branch use.
USAGE_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def branch_usage_quantiles(readings: DataFrame, quantiles: Sequence[float] = USAGE_QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of daily branch use across all branch-days.

    One mergeable sketch per partition, combined once; the rank error is at
    most 1/``accuracy`` of the number of branch-days.
    """
    daily = energy_usage_by_branch_day(readings)
    qs = [float(q) for q in quantiles]
    summary = daily.agg(
        F.percentile_approx(F.col("usage").cast("double"), qs, accuracy).alias("values"),
        F.count(F.lit(1)).cast("bigint").alias("n_branch_days"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
    return summary.select(F.explode(pairs).alias("p"), "n_branch_days").select(
        F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("double").alias("value"), "n_branch_days"
    )


def branch_usage_forecast(readings: DataFrame, as_of: datetime | None = None,
                          history_days: int = 28) -> DataFrame:
    """Next-day use per branch: the mean daily use over the last ``history_days`` days.

    The forecast day is the UTC date of ``as_of``. Days with negative use
    (resets, replacements) are left out of the basis; branches with no usable
    day in the window are absent.
    """
    target = run_time(as_of).date()
    first = target - timedelta(days=history_days)
    start, _ = day_bounds(first)
    end, _ = day_bounds(target)
    daily = energy_usage_by_branch_day(readings.where(in_period("reading_time", start, end)))
    basis = daily.where(F.col("usage") >= 0)
    return basis.groupBy("branch_id").agg(
        F.lit(target).alias("forecast_date"),
        F.avg("usage").cast("decimal(38,6)").alias("forecast_usage"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.max("usage_date").alias("last_usage_date"),
    )


def cluster_readings_by_time(readings: DataFrame, target: str, day) -> DataFrame:
    """Rewrite the readings laid out by reading time, then read back one UTC day.

    The copy is range-partitioned and sorted on (reading date, reading time)
    in folders per date, so reading one day prunes to one folder and its row
    groups. Every row is written, repeats included.
    """
    spark = readings.sparkSession
    d = to_date(day)
    write_clustered(readings.withColumn("reading_date", utc_date("reading_time")), target,
                    by=["reading_time"], partition_by=["reading_date"])
    start, end = day_bounds(d)
    copy = spark.read.parquet(target)
    return copy.where((F.col("reading_date") == F.lit(d)) & in_period("reading_time", start, end)).select(
        "branch_id", "reading_time", "reading", "unit"
    )


# Meter units as written after trimming and lower-casing, and their factor to kWh.
UNIT_TO_KWH = {"kwh": "1", "wh": "0.001"}


def energy_usage_kwh_by_branch_day(readings: DataFrame) -> DataFrame:
    """Daily use per branch in kWh, whatever unit each meter reports in.

    Units are compared after trimming and lower-casing ('kWh', 'kwh ', 'KWH'
    are one unit; 'Wh' readings are divided by 1,000). Readings in any other
    unit are left out of the use and counted in ``n_unknown_unit``. First and
    last readings follow the daily metric: earliest and latest time, the
    smaller reading first and the larger last on a tie.
    """
    unit = F.lower(F.trim("unit"))
    factor = F.lit(None).cast("decimal(10,3)")
    for name, value in UNIT_TO_KWH.items():
        factor = F.when(unit == name, F.lit(value).cast("decimal(10,3)")).otherwise(factor)
    known = readings.select(
        "branch_id", "reading_time", (F.col("reading") * factor).cast("decimal(24,9)").alias("kwh"),
        factor.isNull().alias("_unknown"),
    )
    key = F.struct(F.col("reading_time").alias("t"), F.col("kwh").alias("v"))
    valid = F.when(~F.col("_unknown"), key)
    return (
        known.groupBy("branch_id", utc_date("reading_time").alias("usage_date"))
        .agg(F.min(valid).alias("f"), F.max(valid).alias("l"), F.count_if("_unknown").cast("bigint").alias("n_unknown_unit"),
             F.count_if(~F.col("_unknown")).cast("bigint").alias("n_readings"))
        .select(
            "branch_id", "usage_date",
            (F.col("l.v") - F.col("f.v")).cast("decimal(25,9)").alias("usage_kwh"),
            "n_readings", "n_unknown_unit",
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a table root. Parameters default to a fixed run instant so reruns
# over the same tables repeat; production callers pass their own.

EXAMPLE_LOCAL_DAYS = (date(2023, 10, 29), date(2024, 1, 15), date(2024, 3, 31))


def readings_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "energy_usage")


def daily_energy_usage_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Total use over all branches on the local day before ``as_of``. Reads the tables under ``root``."""
    return daily_energy_usage(readings_table(spark, root), to_instant(as_of), tz)


def daily_energy_usage_by_branch_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                                     tz: str = "UTC") -> DataFrame:
    """Per-branch use on the local day before ``as_of``: the terms of the daily total.

    Reads the tables under ``root``.
    """
    return daily_energy_usage_by_branch(readings_table(spark, root), to_instant(as_of), tz)


def daily_energy_usage_local_time_job(spark: SparkSession, root: str, days=EXAMPLE_LOCAL_DAYS,
                                      tz: str = "Europe/London") -> DataFrame:
    """Daily totals for the listed local dates, with each day's bounds as instants.

    Reads the tables under ``root``.
    """
    return daily_energy_usage_local_time(readings_table(spark, root), days, tz)


def energy_usage_by_branch_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Use of every branch on every UTC day that has readings, over the whole table.

    Reads the tables under ``root``.
    """
    return energy_usage_by_branch_day(readings_table(spark, root))


def branch_day_first_last_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, tz: str = "UTC") -> DataFrame:
    """Every reading of the report day with its branch's first and last reading and position.

    Reads the tables under ``root``.
    """
    return branch_day_first_last(readings_table(spark, root), to_instant(as_of), tz)


def meter_resets_job(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive readings of a branch where the reading drops: a reset, replacement or error.

    Reads the tables under ``root``.
    """
    return meter_resets(readings_table(spark, root))


def missing_reading_days_job(spark: SparkSession, root: str) -> DataFrame:
    """Branch-days without readings between a branch's first and last reading day. Reads the tables
    under ``root``.
    """
    return missing_reading_days(readings_table(spark, root))


def monthly_energy_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Per branch and month, the sum of the branch's daily usages and the days with readings.

    Reads the tables under ``root``.
    """
    return monthly_energy_usage(readings_table(spark, root))


def energy_unit_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose unit is not byte-for-byte ``expected``, per branch and unit. Reads the tables
    under ``root``.
    """
    return energy_unit_violations(readings_table(spark, root))


def energy_readings_in_period_job(spark: SparkSession, root: str, start="2024-01-15T00:00:00+00:00",
                                  end="2024-01-22T00:00:00+00:00") -> DataFrame:
    """Readings with ``start <= reading_time < end``, repeats kept. Reads the tables under ``root``."""
    return energy_readings_in_period(readings_table(spark, root), start, end)


def cluster_readings_by_time_job(spark: SparkSession, root: str, day="2024-01-15") -> DataFrame:
    """Rewrite the readings laid out by reading time, then read back one UTC day. Reads the tables
    under ``root``.
    """
    return cluster_readings_by_time(readings_table(spark, root), scratch_path(spark, "readings-by-time"), day)


def dedupe_energy_readings_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated readings kept once with their copy count, and a flag on times where the same
    branch reports different readings.

    Reads the tables under ``root``.
    """
    return dedupe_energy_readings(readings_table(spark, root))


def energy_usage_kwh_by_branch_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily use per branch in kWh, whatever unit each meter reports in. Reads the tables under ``root``."""
    return energy_usage_kwh_by_branch_day(readings_table(spark, root))


def energy_usage_message_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit text for every UTC day's total use over the whole readings table. Reads the tables under
    ``root``.
    """
    return energy_usage_message(readings_table(spark, root))


def top_energy_branches_job(spark: SparkSession, root: str, first_day="2024-01-01",
                            last_day="2024-01-31", k: int = 10) -> DataFrame:
    """The ``k`` branches with the largest summed daily use over an inclusive UTC date range.

    Reads the tables under ``root``.
    """
    return top_energy_branches(readings_table(spark, root), first_day, last_day, k)


def branch_usage_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of daily branch use across all branch-days. Reads the tables under ``root``."""
    return branch_usage_quantiles(readings_table(spark, root))


def branch_usage_forecast_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Next-day use per branch: the mean daily use over the last ``history_days`` days.

    Reads the tables under ``root``.
    """
    return branch_usage_forecast(readings_table(spark, root), to_instant(as_of))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what the jobs above return with their default parameters. Written with window
# functions, independently of the aggregate formulation used by the jobs.

_BRANCH_DAY_WINDOW_SQL = """
    SELECT branch_id, reading_time, reading, unit, {day} AS usage_date,
           first_value(reading) OVER w AS first_reading,
           last_value(reading) OVER w AS last_reading,
           first_value(reading_time) OVER w AS first_time,
           last_value(reading_time) OVER w AS last_time,
           row_number() OVER w AS rn,
           count(*) OVER w AS n_readings
    FROM {source}
    WINDOW w AS (PARTITION BY branch_id, {day} ORDER BY reading_time, reading
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

_REPORT_DAY_SQL = """(SELECT * FROM energy_usage
    WHERE reading_time >= TIMESTAMPTZ '2024-03-10 00:00:00+00'
      AND reading_time < TIMESTAMPTZ '2024-03-11 00:00:00+00')"""

_ALL_DAYS_SQL = _BRANCH_DAY_WINDOW_SQL.format(
    day="CAST(timezone('UTC', reading_time) AS DATE)", source="energy_usage")

DAILY_ENERGY_USAGE_BY_BRANCH_SQL = f"""
SELECT branch_id, DATE '2024-03-10' AS usage_date, first_time, last_time,
       first_reading, last_reading, CAST(last_reading - first_reading AS DECIMAL(21,6)) AS usage,
       n_readings
FROM ({_BRANCH_DAY_WINDOW_SQL.format(day="DATE '2024-03-10'", source=_REPORT_DAY_SQL)})
WHERE rn = 1
"""

DAILY_ENERGY_USAGE_SQL = f"""
SELECT DATE '2024-03-10' AS usage_date, CAST(sum(usage) AS DECIMAL(38,6)) AS total
FROM ({DAILY_ENERGY_USAGE_BY_BRANCH_SQL})
"""

DAILY_ENERGY_USAGE_LOCAL_TIME_SQL = """
WITH days AS (
    SELECT d AS usage_date,
           timezone('Europe/London', CAST(d AS TIMESTAMP)) AS day_start,
           timezone('Europe/London', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)) AS day_end
    FROM (VALUES (DATE '2023-10-29'), (DATE '2024-01-15'), (DATE '2024-03-31')) t(d)
),
rows AS (
    SELECT d.usage_date, e.branch_id, e.reading_time, e.reading
    FROM energy_usage e JOIN days d
      ON e.reading_time >= d.day_start AND e.reading_time < d.day_end
),
per_branch AS (
    SELECT usage_date, branch_id,
           last_value(reading) OVER w - first_value(reading) OVER w AS usage,
           row_number() OVER w AS rn
    FROM rows
    WINDOW w AS (PARTITION BY usage_date, branch_id ORDER BY reading_time, reading
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT d.usage_date, d.day_start, d.day_end,
       CAST(count(p.branch_id) AS BIGINT) AS n_branches,
       CAST(sum(p.usage) AS DECIMAL(38,6)) AS total
FROM days d LEFT JOIN (SELECT * FROM per_branch WHERE rn = 1) p USING (usage_date)
GROUP BY d.usage_date, d.day_start, d.day_end
"""

ENERGY_USAGE_BY_BRANCH_DAY_SQL = f"""
SELECT branch_id, usage_date, first_reading, last_reading,
       CAST(last_reading - first_reading AS DECIMAL(21,6)) AS usage, n_readings
FROM ({_ALL_DAYS_SQL}) WHERE rn = 1
"""

BRANCH_DAY_FIRST_LAST_SQL = f"""
SELECT branch_id, reading_time, reading, unit, first_reading AS first_value,
       last_reading AS last_value, CAST(rn AS INTEGER) AS row_number
FROM ({_BRANCH_DAY_WINDOW_SQL.format(day="DATE '2024-03-10'", source=_REPORT_DAY_SQL)})
"""

METER_RESETS_SQL = """
WITH pts AS (SELECT DISTINCT branch_id, reading_time, reading FROM energy_usage),
seq AS (
    SELECT branch_id, reading_time, reading,
           lag(reading_time) OVER w AS prev_time, lag(reading) OVER w AS prev_reading
    FROM pts WINDOW w AS (PARTITION BY branch_id ORDER BY reading_time, reading)
)
SELECT branch_id, prev_time, prev_reading, reading_time AS reset_time, reading,
       CAST(prev_reading - reading AS DECIMAL(21,6)) AS "drop"
FROM seq
WHERE prev_time IS NOT NULL AND reading < prev_reading AND reading_time <> prev_time
"""

MISSING_READING_DAYS_SQL = """
WITH days AS (
    SELECT DISTINCT branch_id, CAST(timezone('UTC', reading_time) AS DATE) AS d
    FROM energy_usage
    WHERE CAST(timezone('UTC', reading_time) AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2090-12-31'
),
bounds AS (SELECT branch_id, min(d) AS lo, max(d) AS hi FROM days GROUP BY branch_id),
cal AS (
    SELECT branch_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds
),
missing AS (SELECT c.branch_id, c.d FROM cal c ANTI JOIN days x ON c.branch_id = x.branch_id AND c.d = x.d),
runs AS (
    SELECT branch_id, d, d - CAST(row_number() OVER (PARTITION BY branch_id ORDER BY d) AS INTEGER) AS grp
    FROM missing
)
SELECT branch_id, d AS missing_date,
       min(d) OVER (PARTITION BY branch_id, grp) AS gap_start,
       CAST(count(*) OVER (PARTITION BY branch_id, grp) AS INTEGER) AS gap_days
FROM runs
"""

MONTHLY_ENERGY_USAGE_SQL = f"""
SELECT branch_id, CAST(date_trunc('month', usage_date) AS DATE) AS month,
       CAST(sum(usage) AS DECIMAL(38,6)) AS usage, CAST(count(*) AS BIGINT) AS days_with_readings
FROM ({ENERGY_USAGE_BY_BRANCH_DAY_SQL})
GROUP BY 1, 2
"""

ENERGY_UNIT_VIOLATIONS_SQL = """
SELECT branch_id, unit, CAST(count(*) AS BIGINT) AS n_rows,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM energy_usage WHERE unit <> 'kWh' GROUP BY branch_id, unit
"""

ENERGY_READINGS_IN_PERIOD_SQL = """
SELECT branch_id, reading_time, reading, unit FROM energy_usage
WHERE reading_time >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND reading_time < TIMESTAMPTZ '2024-01-22 00:00:00+00'
"""

DEDUPE_ENERGY_READINGS_SQL = """
SELECT branch_id, reading_time, reading, unit, CAST(count(*) AS BIGINT) AS copies,
       (SELECT count(DISTINCT x.reading) FROM energy_usage x
         WHERE x.branch_id = e.branch_id AND x.reading_time = e.reading_time) > 1 AS conflict
FROM energy_usage e
GROUP BY branch_id, reading_time, reading, unit
"""

ENERGY_USAGE_MESSAGE_SQL = f"""
SELECT usage_date, total,
       'Energy usage for ' || strftime(usage_date, '%Y-%m-%d') || ': ' || CAST(total AS VARCHAR) || ' kWh' AS message
FROM (SELECT usage_date, CAST(sum(usage) AS DECIMAL(38,6)) AS total
      FROM ({ENERGY_USAGE_BY_BRANCH_DAY_SQL}) GROUP BY usage_date)
"""

TOP_ENERGY_BRANCHES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY usage DESC, branch_id) AS INTEGER) AS rank, branch_id, usage
FROM (SELECT branch_id, CAST(sum(usage) AS DECIMAL(38,6)) AS usage
      FROM ({ENERGY_USAGE_BY_BRANCH_DAY_SQL})
      WHERE usage_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
      GROUP BY branch_id)
QUALIFY rank <= 10
"""

CLUSTER_READINGS_BY_TIME_SQL = """
SELECT branch_id, reading_time, reading, unit FROM energy_usage
WHERE reading_time >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
  AND reading_time < TIMESTAMPTZ '2024-01-16 00:00:00+00'
"""

ENERGY_USAGE_KWH_BY_BRANCH_DAY_SQL = """
WITH r AS (
    SELECT branch_id, reading_time, CAST(timezone('UTC', reading_time) AS DATE) AS usage_date,
           CASE lower(trim(unit)) WHEN 'kwh' THEN reading WHEN 'wh' THEN reading * 0.001 END AS kwh
    FROM energy_usage
), w AS (
    SELECT branch_id, usage_date,
           first_value(kwh) OVER x AS f, last_value(kwh) OVER x AS l, row_number() OVER x AS rn
    FROM r WHERE kwh IS NOT NULL
    WINDOW x AS (PARTITION BY branch_id, usage_date ORDER BY reading_time, kwh
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), c AS (
    SELECT branch_id, usage_date, count(kwh) AS n_readings, count(*) - count(kwh) AS n_unknown_unit
    FROM r GROUP BY branch_id, usage_date
)
SELECT c.branch_id, c.usage_date, CAST(w.l - w.f AS DECIMAL(25,9)) AS usage_kwh, c.n_readings, c.n_unknown_unit
FROM c LEFT JOIN (SELECT * FROM w WHERE rn = 1) w USING (branch_id, usage_date)
"""

BRANCH_USAGE_FORECAST_SQL = f"""
SELECT branch_id, DATE '2024-03-11' AS forecast_date, CAST(avg(usage) AS DECIMAL(38,6)) AS forecast_usage,
       count(*) AS n_days, max(usage_date) AS last_usage_date
FROM ({ENERGY_USAGE_BY_BRANCH_DAY_SQL})
WHERE usage_date >= DATE '2024-02-12' AND usage_date < DATE '2024-03-11' AND usage >= 0
GROUP BY branch_id
"""
