"""What every customer owes, kept up to date from streams of invoices and payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.session import scratch_path, table_path
from storeroom.streaming.common import UpdateTable, run_available, table_stream

TOTAL = "decimal(38,6)"
SCHEMA = f"customer bigint, n_invoices bigint, invoiced {TOTAL}, n_payments bigint, received {TOTAL}"


def _sums(changes: DataFrame) -> DataFrame:
    return changes.groupBy("customer").agg(
        F.sum("n_invoices").alias("n_invoices"), F.sum("invoiced").cast(TOTAL).alias("invoiced"),
        F.sum("n_payments").alias("n_payments"), F.sum("received").cast(TOTAL).alias("received"),
    )


def balance_table(spark: SparkSession, root: str) -> UpdateTable:
    """The stored sums per customer; each batch adds what it changes."""
    return UpdateTable(spark, root, SCHEMA, _sums)


def customer_balances(table: UpdateTable) -> DataFrame:
    """Invoices, payments and balance of every customer so far."""
    return table.rows().withColumn("balance", (F.col("invoiced") - F.col("received")).cast(TOTAL))


def stream_customer_balances(spark: SparkSession, invoices: str, payments: str, target: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all invoices and payments that have arrived and return every customer's balance.

    The streams are joined on the invoice, which gives each payment its customer exactly once, whichever of the two comes first.
    No watermark is set, because a payment may come at any time, so the state holds both streams' few columns. Invoices
    without a customer and payments without a known invoice count for nobody. Invoice ids must be unique.
    """
    billed = table_stream(spark, invoices, "invoices", max_files_per_trigger).where("customer IS NOT NULL").select("id", "customer", "amount")
    paid = table_stream(spark, payments, "payments", max_files_per_trigger).where("invoice IS NOT NULL").select("invoice", F.col("amount").alias("paid"))

    def entry(n_invoices: int, invoiced: Column, n_payments: int, received: Column) -> list[Column]:
        return [
            F.col("customer"), F.lit(n_invoices).cast("bigint").alias("n_invoices"), invoiced.cast(TOTAL).alias("invoiced"),
            F.lit(n_payments).cast("bigint").alias("n_payments"), received.cast(TOTAL).alias("received"),
        ]

    settled = billed.join(paid, F.col("id") == F.col("invoice")).select(*entry(0, F.lit(0), 1, F.col("paid")))
    entries = billed.select(*entry(1, F.col("amount"), 0, F.lit(0))).unionByName(settled)
    table = balance_table(spark, target)
    run_available(
        entries.writeStream.foreachBatch(lambda batch, number: table.add_batch(_sums(batch), number))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    return customer_balances(table)


def stream_customer_balances_job(spark: SparkSession, root: str) -> DataFrame:
    """Balances of all customers from streams of invoices and payments, with the batches' changes merged. Reads the tables under ``root``."""
    base = scratch_path(spark, "balances")
    stream_customer_balances(spark, table_path(root, "invoices"), table_path(root, "payments"), f"{base}/balances", f"{base}/checkpoint")
    table = balance_table(spark, f"{base}/balances")
    table.compact()
    return customer_balances(table)


# Reference SQL (DuckDB) for the balances once both tables are consumed.
CUSTOMER_BALANCES_SQL = """
WITH paid AS (SELECT invoice, count(*) AS n, sum(amount) AS total FROM payments GROUP BY invoice)
SELECT customer, count(*) AS n_invoices, sum(amount) AS invoiced, coalesce(sum(n), 0) AS n_payments, coalesce(sum(total), 0) AS received,
       sum(amount) - coalesce(sum(total), 0) AS balance
FROM invoices LEFT JOIN paid ON invoice = id WHERE customer IS NOT NULL GROUP BY customer
"""
