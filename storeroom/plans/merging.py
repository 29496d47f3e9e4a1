"""Merging customers who were registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.session import checkpoint_root
from storeroom.sources.versions import TableFolder

# Tables whose column ``customer`` refers to a customer, and the name of their count in the result.
REFERRING = {"order_groups": "n_order_groups", "invoices": "n_invoices", "sent_emails": "n_emails"}


def _compared(column: str) -> Column:
    return F.nullif(F.lower(F.trim(column)), F.lit(""))


def duplicate_customers(customers: DataFrame, contact_details: DataFrame) -> DataFrame:
    """(id, merged_into) for every customer who is registered under a smaller id too.

    Two customers are the same person if first name, last name and e-mail are equal without surrounding spaces and in
    lower case. A customer who lacks any of the three is nobody else. Rows repeated under one id count as the
    first of them in order of their names, so that each customer belongs to one person.
    """
    names = customers.groupBy("id").agg(F.min(F.struct(_compared("first_name").alias("first"), _compared("last_name").alias("last"))).alias("name"))
    emails = contact_details.groupBy("id").agg(F.min(_compared("email")).alias("email"))
    people = names.join(emails, "id").select("id", "name.first", "name.last", "email").dropna()
    person = ["first", "last", "email"]
    kept = people.groupBy(*person).agg(F.min("id").alias("merged_into"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    return people.join(kept, person).where("id > merged_into").select("id", "merged_into")


def merge_duplicate_customers(tables: TableFolder) -> DataFrame:
    """Merge duplicate customers into the one with the smallest id and point all that refers to them there.

    Customers and contact details lose the merged rows; order groups, invoices and e-mails sent name the customer who
    stays. The five tables change in one version, and only files with such a row are written anew. Returned: one row
    per merged customer, with the rows of each table that changed.
    """
    checkpoint_root(tables.spark)
    merged = duplicate_customers(tables.read("customers"), tables.read("contact_details")).checkpoint()
    files = {name: tables.rewrite(name, merged, "id", lambda rows: rows.join(merged, "id", "left_anti")) for name in ("customers", "contact_details")}
    moves = merged.withColumnRenamed("id", "customer")

    def repoint(rows: DataFrame) -> DataFrame:
        staying = F.coalesce("merged_into", "customer").alias("customer")
        return rows.join(moves, "customer", "left").select(*[staying if c == "customer" else F.col(c) for c in rows.columns])

    result = merged
    for name, count in REFERRING.items():
        files[name] = tables.rewrite(name, moves, "customer", repoint)
        # Counted before the join, so a customer with very many rows is no hot key.
        moved = tables.read(name).groupBy(F.col("customer").alias("id")).agg(F.count("*").alias(count))
        result = result.join(moved, "id", "left").fillna(0, [count])
    tables.publish(files)
    return result
