"""Running ticket counts per status from a stream of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.session import scratch_path, table_path
from storeroom.streaming.common import latest_rows, run_available, table_stream, write_updates


def stream_ticket_backlog(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Tickets per status (NULL status is its own row) and the latest opening time.

    The per-status counts are partially aggregated in every micro-batch before
    they reach the state store, so the dominant status costs no more than a rare one.
    """
    tickets = table_stream(spark, source, "tickets", max_files_per_trigger).select("status", "opened_at")
    counts = tickets.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tickets"), F.max("opened_at").alias("latest_opened_at")
    )
    run_available(write_updates(counts, target, checkpoint))
    return latest_rows(spark, target, ["status"], ["status", "n_tickets", "latest_opened_at"])


def stream_ticket_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Tickets per status (NULL status is its own row) and the latest opening time.

    Reads the tables under ``root``.
    """
    base = scratch_path(spark, "ticket-backlog")
    return stream_ticket_backlog(spark, table_path(root, "tickets"), f"{base}/counts", f"{base}/checkpoint")


# Reference SQL (DuckDB) for the final state once the whole table is consumed.
STREAM_TICKET_BACKLOG_SQL = "SELECT status, count(*) AS n_tickets, max(opened_at) AS latest_opened_at FROM tickets GROUP BY status"
