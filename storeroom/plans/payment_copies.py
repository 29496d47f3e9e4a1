"""Copies of invoices and payments laid out for the questions asked most: one payment, and invoices with their payments."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.plans.billing import PAYMENT_RECONCILIATION_SQL, payment_reconciliation, write_payments_by_time
from storeroom.session import scratch_path
from storeroom.sources.sinks import write_bucketed
from storeroom.sources.tables import read_table

BUCKETS = 64  # choose it so that one bucket of payments, some hundred MB, fits a task


def find_payments(spark: SparkSession, payments_by_time: str, ids: Sequence[int]) -> DataFrame:
    """Payments with one of the few ``ids``, from the copy that ``write_payments_by_time`` wrote.

    Row groups whose bloom filters hold none of the ids are not read. Unknown ids have no row.
    """
    return spark.read.parquet(payments_by_time).where(F.col("id").isin([int(i) for i in ids]))


def reconcile_in_buckets(invoices: DataFrame, payments: DataFrame, target: str, buckets: int = BUCKETS) -> DataFrame:
    """``payment_reconciliation`` over copies under ``target`` that are bucketed by invoice.

    The copies are shuffled once, when written. Every later join or sum by invoice needs no shuffle, however often it
    runs. Payments without an invoice settle nothing and are not copied, or they would all share a bucket.
    """
    run = uuid.uuid4().hex[:12]
    invoices = write_bucketed(invoices, f"invoices_{run}", f"{target}/invoices", "id", buckets)
    named = payments.where(F.col("invoice").isNotNull())
    return payment_reconciliation(invoices, write_bucketed(named, f"payments_{run}", f"{target}/payments", "invoice", buckets))


def latest_payment_job(spark: SparkSession, root: str) -> DataFrame:
    """Lay payments out by time and find the one with the largest id in that copy. Reads the tables under ``root``."""
    payments = read_table(spark, root, "payments")
    latest = payments.agg(F.max("id")).first()[0]
    path = write_payments_by_time(payments, scratch_path(spark, "payments-by-time"))
    return find_payments(spark, path, [] if latest is None else [latest])


def reconcile_in_buckets_job(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """Every invoice against its payments, from copies bucketed by invoice. Reads the tables under ``root``."""
    target = scratch_path(spark, "by-invoice")
    return reconcile_in_buckets(read_table(spark, root, "invoices"), read_table(spark, root, "payments"), target, buckets)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LATEST_PAYMENT_SQL = "SELECT * FROM payments WHERE id = (SELECT max(id) FROM payments)"
RECONCILE_IN_BUCKETS_SQL = PAYMENT_RECONCILIATION_SQL
