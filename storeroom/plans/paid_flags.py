"""Correcting the paid flags of stored invoices from the payments received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.session import checkpoint_root
from storeroom.sources.versions import TableFolder

TOTAL = "decimal(38,6)"


def with_right_flag(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """``invoices`` with ``total_paid``, the sum of all payments that name the invoice, and ``right_flag``.

    An invoice marked paid is so if its payments cover the amount. One marked unpaid stays so while no payment names it.
    """
    totals = payments.where("invoice IS NOT NULL").groupBy(F.col("invoice").alias("id")).agg(F.sum("amount").cast(TOTAL).alias("_paid"))
    joined = invoices.join(totals, "id", "left").withColumn("total_paid", F.coalesce("_paid", F.lit(0).cast(TOTAL)))
    covered = F.col("total_paid") >= F.col("amount")
    return joined.withColumn("right_flag", covered & (F.col("paid") | F.col("_paid").isNotNull())).select(*invoices.columns, "total_paid", "right_flag")


def correct_paid_flags(tables: TableFolder, payments: DataFrame) -> DataFrame:
    """Reverse every wrong paid flag of the invoices in ``tables`` and publish that as one version.

    Files without a wrong flag are taken over as they are; no other column changes. Returned: the corrected
    invoices with their total paid and new flag. A second run corrects nothing.
    """
    checkpoint_root(tables.spark)
    wrong = with_right_flag(tables.read("invoices"), payments).where("paid != right_flag")
    wrong = wrong.select("id", "amount", "total_paid", F.col("right_flag").alias("paid")).checkpoint()

    def corrected(rows: DataFrame) -> DataFrame:
        flagged = with_right_flag(rows, payments.join(wrong.select(F.col("id").alias("invoice")), "invoice", "left_semi"))
        # Only payments of wrong invoices are read again, so other flags are kept and not judged anew.
        hit = wrong.select("id", F.lit(True).alias("_hit")).distinct()
        paid = F.when(F.col("_hit"), F.col("right_flag")).otherwise(F.col("paid")).alias("paid")
        return flagged.join(hit, "id", "left").select(*[paid if c == "paid" else F.col(c) for c in rows.columns])

    tables.publish({"invoices": tables.rewrite("invoices", wrong, "id", corrected)})
    return wrong
