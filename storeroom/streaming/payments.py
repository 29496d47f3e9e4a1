"""Running payment aggregates from a stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.time import hour_start
from storeroom.session import scratch_path, table_path
from storeroom.streaming.common import latest_rows, run_available, table_stream, write_updates

TOTAL = "decimal(38,6)"


def stream_payment_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count, exact total and latest time of payments per invoice.

    Payments without an invoice are not counted. Returns the current totals.
    """
    payments = table_stream(spark, source, "payments", max_files_per_trigger)
    totals = payments.where(F.col("invoice").isNotNull()).groupBy("invoice").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_payments"),
        F.sum("amount").cast(TOTAL).alias("total_paid"),
        F.max("tstamp").alias("last_tstamp"),
    )
    run_available(write_updates(totals, target, checkpoint))
    return latest_rows(spark, target, ["invoice"], ["invoice", "n_payments", "total_paid", "last_tstamp"])


def payment_arrivals_stream_by_hour(spark: SparkSession, source: str, target: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments and amount received per UTC hour, late arrivals added to their own hour.

    No watermark is set, because no payment may be dropped for lateness; the
    state holds one small row per hour.
    """
    payments = table_stream(spark, source, "payments", max_files_per_trigger)
    hourly = payments.groupBy(hour_start("tstamp").alias("hour_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_payments"), F.sum("amount").cast(TOTAL).alias("received")
    )
    run_available(write_updates(hourly, target, checkpoint))
    return latest_rows(spark, target, ["hour_start"], ["hour_start", "n_payments", "received"])


def stream_payment_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Running count, exact total and latest time of payments per invoice. Reads the tables under ``root``."""
    base = scratch_path(spark, "payment-totals")
    return stream_payment_totals(spark, table_path(root, "payments"), f"{base}/totals", f"{base}/checkpoint")


def payment_arrivals_stream_by_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments and amount received per UTC hour, late arrivals added to their own hour.

    Reads the tables under ``root``.
    """
    base = scratch_path(spark, "payments-by-hour")
    return payment_arrivals_stream_by_hour(spark, table_path(root, "payments"), f"{base}/hours", f"{base}/checkpoint")


# Reference SQL (DuckDB) for the final state once the whole table is consumed.
STREAM_PAYMENT_TOTALS_SQL = """
SELECT invoice, count(*) AS n_payments, CAST(sum(amount) AS DECIMAL(38,6)) AS total_paid, max(tstamp) AS last_tstamp
FROM payments WHERE invoice IS NOT NULL GROUP BY invoice
"""

PAYMENT_ARRIVALS_BY_HOUR_SQL = """
SELECT date_trunc('hour', timezone('UTC', tstamp)) AS hour_start, count(*) AS n_payments,
       CAST(sum(amount) AS DECIMAL(38,6)) AS received
FROM payments GROUP BY 1
"""
