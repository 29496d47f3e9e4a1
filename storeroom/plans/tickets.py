"""Support-ticket queries and ticket loading.

Status 10 is open and 20 is closed; other codes are rare and NULL occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.functions.time import hours_between, month_start, run_time, utc_date
from storeroom.operators.batches import filter_rows, map_batches
from storeroom.operators.identity import assign_identity, max_id
from storeroom.operators.integrity import apply_defaults, check_not_null, check_primary_key
from storeroom.operators.quantiles import exact_quantiles
from storeroom.sources.specs import spec
from storeroom.sources.tables import read_table

OPEN, CLOSED = 10, 20


def open_tickets_all_columns(tickets: DataFrame, status: int = OPEN) -> DataFrame:
    """Every column of the tickets in ``status``; NULL status never matches."""
    return tickets.where(F.col("status") == F.lit(status))


def open_ticket_ids(tickets: DataFrame, status: int = OPEN) -> DataFrame:
    """Ids of the tickets in ``status``: only the two columns needed are read."""
    return open_tickets_all_columns(tickets, status).select("id")


def open_ticket_ids_batch_filter(tickets: DataFrame, status: int = OPEN, batch_size: int = 10_000,
                                 row_test: Callable[[dict], bool] | None = None) -> DataFrame:
    """Ids of the tickets passing a caller-supplied per-row test, applied to
    every batch of the whole table on the executors.

    The default test is ``row['status'] == status``. Matches from every batch
    are kept. Prefer :func:`open_ticket_ids`, whose filter reaches the scan.
    """
    test = row_test or (lambda row: row["status"] == status)
    rows = tickets.select("id", "status")
    return map_batches(rows, filter_rows(test, ["id"]), "id bigint", batch_size)


def ticket_time_anomalies(tickets: DataFrame) -> DataFrame:
    """Tickets whose status and times disagree, with the problems in a fixed order."""
    status, opened, closed = F.col("status"), F.col("opened_at"), F.col("closed_at")
    problems = F.array_compact(
        F.array(
            F.when(closed < opened, F.lit("closed_before_opened")),
            F.when((status == CLOSED) & closed.isNull(), F.lit("closed_without_time")),
            F.when((status == OPEN) & closed.isNotNull(), F.lit("open_with_close_time")),
            F.when(status.isNull() | ~status.isin(OPEN, CLOSED), F.lit("unknown_status")),
        )
    )
    return (
        tickets.select("id", "status", "opened_at", "closed_at", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def ticket_backlog_by_day(tickets: DataFrame) -> DataFrame:
    """Per UTC day from the first to the last opening: opened, closed, and open at day end.

    A close before its opening counts as never closed. Daily counts are
    aggregated first; the running totals then run over one row per day.
    """
    opened = tickets.groupBy(utc_date("opened_at").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    valid_close = F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at"))
    closed = (
        tickets.where(valid_close)
        .groupBy(utc_date("closed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    calendar = opened.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("day")
    )
    daily = (
        calendar.join(opened, "day", "left")
        .join(closed, "day", "left")
        .select("day", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed"))
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.col("opened").cast("bigint").alias("opened"),
        F.col("closed").cast("bigint").alias("closed"),
        (F.sum("opened").over(running) - F.sum("closed").over(running)).cast("bigint").alias("open_at_end"),
    )


def ticket_resolution_summary(tickets: DataFrame) -> DataFrame:
    """Resolution hours of closed tickets per month opened, and the closed tickets left out.

    A closed ticket is measured when it has a close time not before its
    opening; otherwise it is counted in ``n_excluded``. The median is the
    lower middle value.
    """
    closed = tickets.where(F.col("status") == CLOSED)
    valid = F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("opened_at"))
    hours = F.when(valid, hours_between("opened_at", "closed_at"))
    durations = closed.select(month_start("opened_at").alias("month"), hours.alias("_hours"))
    summary = durations.groupBy("month").agg(
        F.count("_hours").cast("bigint").alias("n_closed"),
        F.avg("_hours").alias("mean_hours"),
        F.max("_hours").alias("max_hours"),
        F.count_if(F.col("_hours").isNull()).cast("bigint").alias("n_excluded"),
    )
    middle = exact_quantiles(durations, ["month"], "_hours", {"median_hours": 0.5})
    return summary.join(middle, "month", "left").select(
        "month", "n_closed", "mean_hours", "median_hours", "max_hours", "n_excluded"
    )


def load_tickets(batches: Sequence[DataFrame], target: str, as_of: datetime | None = None) -> DataFrame:
    """Append ticket batches to the tickets table at ``target``; returns the appended rows.

    Each batch gets defaults for the columns it omits (opened_at = as_of,
    closed_at NULL); explicit NULLs stay. Batches are combined by column name
    and numbered with the consecutive block after the table's largest id. A
    NULL ``opened_at`` or a clash with an existing id refuses the whole load,
    and nothing is written.
    """
    s = spec("tickets")
    spark = batches[0].sparkSession
    filled = [apply_defaults(b, s, run_time(as_of), skip=("id",)) for b in batches]
    combined = filled[0]
    for b in filled[1:]:
        combined = combined.unionByName(b)
    missing = check_not_null(combined, ["opened_at"]).limit(1).count()
    if missing:
        raise ValueError("ticket batch refused: opened_at is NULL in at least one row")
    existing = spark.read.parquet(target)
    start = max_id(existing)
    numbered = assign_identity(combined, [], start).select(*s.names)
    clashes = check_primary_key(numbered, "id", existing.select("id")).limit(1).count()
    if clashes:
        raise ValueError("ticket batch refused: generated ids clash with stored ids")
    numbered.write.mode("append").parquet(target)
    return numbered


# ---------------------------------------------------------------------------
# Jobs over a table root.


def tickets_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tickets")


def open_ticket_ids_job(spark: SparkSession, root: str, status: int = OPEN) -> DataFrame:
    """Ids of the tickets in ``status``: only the two columns needed are read. Reads the tables under
    ``root``.
    """
    return open_ticket_ids(tickets_table(spark, root), status)


def open_tickets_all_columns_job(spark: SparkSession, root: str, status: int = OPEN) -> DataFrame:
    """Every column of the tickets in ``status``; NULL status never matches. Reads the tables under
    ``root``.
    """
    return open_tickets_all_columns(tickets_table(spark, root), status)


def open_ticket_ids_batch_filter_job(spark: SparkSession, root: str, status: int = OPEN,
                                     batch_size: int = 10_000) -> DataFrame:
    """Ids of the tickets passing a caller-supplied per-row test, applied to every batch of the whole
    table on the executors.

    Reads the tables under ``root``.
    """
    return open_ticket_ids_batch_filter(tickets_table(spark, root), status, batch_size)


def ticket_time_anomalies_job(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose status and times disagree, with the problems in a fixed order.

    Reads the tables under ``root``.
    """
    return ticket_time_anomalies(tickets_table(spark, root))


def ticket_backlog_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day from the first to the last opening: opened, closed, and open at day end.

    Reads the tables under ``root``.
    """
    return ticket_backlog_by_day(tickets_table(spark, root))


def ticket_resolution_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Resolution hours of closed tickets per month opened, and the closed tickets left out.

    Reads the tables under ``root``.
    """
    return ticket_resolution_summary(tickets_table(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with default parameters.

OPEN_TICKET_IDS_SQL = "SELECT id FROM tickets WHERE status = 10"

OPEN_TICKETS_ALL_COLUMNS_SQL = "SELECT id, content, status, opened_at, closed_at FROM tickets WHERE status = 10"

TICKET_TIME_ANOMALIES_SQL = """
SELECT * FROM (
    SELECT id, status, opened_at, closed_at,
           list_filter([
               CASE WHEN closed_at < opened_at THEN 'closed_before_opened' END,
               CASE WHEN status = 20 AND closed_at IS NULL THEN 'closed_without_time' END,
               CASE WHEN status = 10 AND closed_at IS NOT NULL THEN 'open_with_close_time' END,
               CASE WHEN status IS NULL OR status NOT IN (10, 20) THEN 'unknown_status' END
           ], lambda x: x IS NOT NULL) AS problems
    FROM tickets)
WHERE len(problems) > 0
"""

TICKET_BACKLOG_BY_DAY_SQL = """
WITH t AS (
    SELECT CAST(timezone('UTC', opened_at) AS DATE) AS od, opened_at, closed_at FROM tickets
),
cal AS (
    SELECT CAST(unnest(generate_series(min(od), max(od), INTERVAL 1 DAY)) AS DATE) AS day FROM t
)
SELECT c.day,
       (SELECT count(*) FROM t WHERE t.od = c.day) AS opened,
       (SELECT count(*) FROM t WHERE closed_at >= opened_at
          AND CAST(timezone('UTC', closed_at) AS DATE) = c.day) AS closed,
       (SELECT count(*) FROM t
         WHERE timezone('UTC', opened_at) < CAST(c.day + 1 AS TIMESTAMP)
           AND (closed_at IS NULL OR closed_at < opened_at
                OR timezone('UTC', closed_at) >= CAST(c.day + 1 AS TIMESTAMP))) AS open_at_end
FROM cal c
"""

TICKET_RESOLUTION_SUMMARY_SQL = """
WITH c AS (
    SELECT CAST(date_trunc('month', timezone('UTC', opened_at)) AS DATE) AS month,
           CASE WHEN closed_at IS NOT NULL AND closed_at >= opened_at
                THEN (epoch_us(closed_at) - epoch_us(opened_at)) / 3600000000.0 END AS h
    FROM tickets WHERE status = 20
)
SELECT month, count(h) AS n_closed, avg(h) AS mean_hours, quantile_disc(h, 0.5) AS median_hours,
       max(h) AS max_hours, count(*) - count(h) AS n_excluded
FROM c GROUP BY month
"""
