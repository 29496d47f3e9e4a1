"""Payments without an invoice, matched with the open invoices they most probably settle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.operators.identity import previous_row, running_total
from storeroom.sources.tables import read_table


def match_unassigned_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per payment that names no existing invoice, with the open invoice it is matched to, or NULL.

    Open are invoices that no payment names. A payment fits one of the same amount created no later. Of all fitting
    pairs the closest in time is taken first, then by payment id and invoice id, and each invoice and payment once.

    Within one amount that is how brackets pair up: going by time, an invoice opens a bracket and a payment closes the
    latest one open. So the running count of open brackets, its depth, is computed over the whole table in ranges,
    and a payment's invoice is the row before it at the same depth. No amount has to fit in one task, and no
    pairs are formed that are then thrown away.
    """
    ids = invoices.select(F.col("id").alias("invoice"))
    loose = payments.join(ids, "invoice", "left_anti").select("id", "tstamp", "amount", F.col("invoice").alias("stored_invoice"))
    unpaid = invoices.where("created_at IS NOT NULL").join(payments.select(F.col("invoice").alias("id")), "id", "left_anti")
    opened = unpaid.select(
        "amount", F.col("created_at").alias("at"), F.lit(0).alias("closes"), (-F.col("id")).alias("tie"), "id",
        F.lit(None).cast("bigint").alias("stored_invoice"), F.lit(1).alias("step"),
    )
    closed = loose.select(
        "amount", F.col("tstamp").alias("at"), F.lit(1).alias("closes"), F.col("id").alias("tie"), "id", "stored_invoice", F.lit(-1).alias("step")
    )
    order = ["at", "closes", "tie"]
    events = running_total(opened.unionByName(closed), ["amount", *order], "step", "open_now")
    events = events.withColumn("depth", F.col("open_now") + F.col("closes")).drop("open_now", "step")
    pairs = previous_row(events, ["amount", "depth"], order, ["id", "closes"])
    return pairs.where("closes = 1").select(
        "id", F.col("at").alias("tstamp"), "amount", "stored_invoice", F.when(F.col("prev_closes") == 0, F.col("prev_id")).alias("matched_invoice")
    )


def match_unassigned_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Match payments that name no existing invoice. Reads the tables under ``root``."""
    return match_unassigned_payments(read_table(spark, root, "payments"), read_table(spark, root, "invoices"))
