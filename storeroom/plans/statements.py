"""Account statements: what each customer was invoiced and paid, with the balance after every entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.operators.identity import rank_rows
from storeroom.sources.tables import read_table

TOTAL = "decimal(38,6)"


def customer_account_statement(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice and payment of every customer in order of time, with the balance owed after it.

    A payment belongs to the customer of its invoice and lowers the balance; a refund raises it. Entries without a
    time come first, then invoices before payments of the same time. Entries are dealt over ranges of
    (customer, time), so a customer with a large share of all entries is still spread over many tasks: each
    range adds up its own entries, and its totals are carried over to the customer's next range.
    """
    owed = invoices.where(F.col("customer").isNotNull())
    billed = owed.select("customer", F.lit("invoice").alias("kind"), F.col("id").alias("source_id"),
                         F.col("created_at").alias("entry_time"), "amount")
    paid = payments.join(owed.select(F.col("id").alias("invoice"), "customer"), "invoice").select(
        "customer", F.lit("payment").alias("kind"), F.col("id").alias("source_id"),
        F.col("tstamp").alias("entry_time"), (-F.col("amount")).cast("decimal(20,6)").alias("amount"),
    )
    ranked = rank_rows(billed.unionByName(paid), ["customer", "entry_time", "kind", "source_id"], "_rank", keep_bucket=True)
    part = ["customer", "_bucket"]
    earlier = Window.partitionBy("customer").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranked.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_sum")).select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_entries"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).cast(TOTAL).alias("_balance"),
    )
    so_far = Window.partitionBy(*part).orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranked.withColumn("_no", F.row_number().over(so_far))
        .withColumn("_sum", F.sum("amount").over(so_far))
        .join(carried, part)
        .select(
            F.col("customer").cast("bigint").alias("customer"),
            (F.col("_entries") + F.col("_no")).cast("bigint").alias("entry_no"),
            "kind",
            F.col("source_id").cast("bigint").alias("source_id"),
            "entry_time",
            "amount",
            (F.col("_balance") + F.col("_sum")).cast(TOTAL).alias("balance"),
        )
    )


def customer_account_statement_job(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's invoices and payments with the balance owed after each. Reads the tables under ``root``."""
    return customer_account_statement(read_table(spark, root, "invoices"), read_table(spark, root, "payments"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

CUSTOMER_ACCOUNT_STATEMENT_SQL = """
WITH entries AS (
    SELECT customer, 'invoice' AS kind, id AS source_id, created_at AS entry_time, amount
    FROM invoices WHERE customer IS NOT NULL
    UNION ALL
    SELECT i.customer, 'payment', p.id, p.tstamp, -p.amount
    FROM payments p JOIN invoices i ON p.invoice = i.id WHERE i.customer IS NOT NULL
)
SELECT customer, row_number() OVER w AS entry_no, kind, source_id, entry_time, CAST(amount AS DECIMAL(20,6)) AS amount,
       CAST(sum(amount) OVER w AS DECIMAL(38,6)) AS balance
FROM entries
WINDOW w AS (PARTITION BY customer ORDER BY entry_time NULLS FIRST, kind, source_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
