"""Order groups followed from order to invoice to payment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.sources.tables import read_table

TOTAL = "decimal(38,6)"


def order_to_cash(order_groups: DataFrame, shop_orders: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every order group with the number, sum and time of its orders, invoices and payments, and the balance owed.

    Payments are summed per invoice and invoices per group before each join, so nothing is counted twice and a group
    with very many rows is no hot key. Counts and sums are 0 and times NULL where there is nothing.
    """
    received = payments.where("invoice IS NOT NULL").groupBy(F.col("invoice").alias("id")).agg(
        F.count("*").alias("n_payments"), F.sum("amount").alias("received"), F.max("tstamp").alias("last_payment_at")
    )
    billed = invoices.where("order_group IS NOT NULL").join(received, "id", "left").groupBy("order_group").agg(
        F.count("*").alias("n_invoices"), F.sum("amount").alias("invoiced"), F.min("created_at").alias("first_invoice_at"),
        F.sum("n_payments").alias("n_payments"), F.sum("received").alias("received"), F.max("last_payment_at").alias("last_payment_at"),
    )
    ordered = shop_orders.where("order_group IS NOT NULL").groupBy("order_group").agg(F.count("*").alias("n_orders"))
    stages = order_groups.withColumn("order_group", F.col("id")).join(ordered, "order_group", "left").join(billed, "order_group", "left")

    def number(name: str):
        return F.coalesce(name, F.lit(0)).cast("bigint").alias(name)

    def amount(name: str):
        return F.coalesce(F.col(name).cast(TOTAL), F.lit(0).cast(TOTAL))

    return stages.select(
        "id", "customer", "status", "placed_at", number("n_orders"), number("n_invoices"), amount("invoiced").alias("invoiced"), "first_invoice_at",
        number("n_payments"), amount("received").alias("received"), "last_payment_at", (amount("invoiced") - amount("received")).cast(TOTAL).alias("balance"),
    )


def order_to_cash_job(spark: SparkSession, root: str) -> DataFrame:
    """Follow every order group from order to payment. Reads the tables under ``root``."""
    return order_to_cash(*[read_table(spark, root, name) for name in ("order_groups", "shop_orders", "invoices", "payments")])


# Reference SQL (DuckDB).
ORDER_TO_CASH_SQL = """
SELECT g.id, g.customer, g.status, g.placed_at,
       (SELECT count(*) FROM shop_orders o WHERE o.order_group = g.id) AS n_orders,
       coalesce(i.n, 0) AS n_invoices, coalesce(i.total, 0) AS invoiced, i.first_at AS first_invoice_at,
       coalesce(p.n, 0) AS n_payments, coalesce(p.total, 0) AS received, p.last_at AS last_payment_at,
       coalesce(i.total, 0) - coalesce(p.total, 0) AS balance
FROM order_groups g
LEFT JOIN (SELECT order_group, count(*) AS n, sum(amount) AS total, min(created_at) AS first_at FROM invoices GROUP BY ALL) i ON i.order_group = g.id
LEFT JOIN (SELECT order_group, count(*) AS n, sum(p.amount) AS total, max(tstamp) AS last_at
           FROM payments p JOIN invoices i ON p.invoice = i.id GROUP BY ALL) p ON p.order_group = g.id
"""
