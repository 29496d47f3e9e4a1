"""Invoices delivered as text: read strictly, check, and append with new ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.operators.identity import assign_identity, max_id
from storeroom.session import checkpoint_root
from storeroom.sources.specs import spec

AMOUNT = r"^[+-]?[0-9]{1,14}(\.[0-9]{1,6})?\z"
TRUE, FALSE = ("t", "true", "y", "yes", "on", "1"), ("f", "false", "n", "no", "off", "0")
CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
TIME = rf"^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?: ({CLOCK})(?:([+-])([0-9]{{1,2}})(?::([0-5][0-9]))?)?)?\z"


def given(name: str) -> Column:
    """A text column without surrounding spaces; NULL if nothing is left."""
    return F.nullif(F.trim(name), F.lit(""))


def read_amount(text: Column) -> Column:
    """A decimal number; NULL if the text isn't one of at most 14 digits and 6 decimals."""
    return F.when(text.rlike(AMOUNT), text).try_cast("decimal(20,6)")


def read_flag(text: Column) -> Column:
    """A yes or no in any usual spelling, NULL for anything else."""
    return F.when(F.lower(text).isin(*TRUE), True).when(F.lower(text).isin(*FALSE), False)


def read_time(text: Column) -> Column:
    """An instant from a date or a date and time, in UTC unless an offset follows; NULL if it is none."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME, i)

    def number(i: int) -> Column:
        return F.coalesce(part(i).try_cast("int"), F.lit(0))

    day = part(1).try_cast("date")
    local = F.concat(day.cast("string"), F.lit(" "), F.coalesce(F.nullif(part(2), F.lit("")), F.lit("00:00:00"))).try_cast("timestamp")
    offset = F.make_dt_interval(F.lit(0), number(4), number(5))
    return F.when(text.rlike(TIME), F.when(part(3) == "-", local + offset).otherwise(local - offset))


def load_invoice_imports(lines: DataFrame, invoices: DataFrame, customers: DataFrame, order_groups: DataFrame,
                         target: str, quarantine: str) -> DataFrame:
    """Append readable lines to the invoices table at ``target``, others as delivered to ``quarantine`` with the reason.

    A line is set aside if a text can't be read, its amount or paid flag is missing, or it names a customer or order
    group that doesn't exist. New ids follow the largest of ``invoices`` without gaps. Returns the appended
    invoices with the ``line_id`` each came from.
    """
    readers = {"amount": read_amount, "paid": read_flag, "updated_at": read_time, "created_at": read_time}
    reasons = [F.when(given(c).isNotNull() & read(given(c)).isNull(), f"unreadable {c}") for c, read in readers.items()]
    reasons += [F.when(given(c).isNull(), f"null {c}") for c in ("amount", "paid")]
    checked = lines
    for column, parent in (("customer", customers), ("order_group", order_groups)):
        known = parent.select(F.col("id").alias(column), F.lit(True).alias(f"_{column}")).distinct()
        checked = checked.join(known, column, "left")
        reasons.append(F.when(F.col(column).isNotNull() & F.col(f"_{column}").isNull(), f"unknown {column}"))
    checkpoint_root(lines.sparkSession)
    checked = checked.select(*lines.columns, F.array_join(F.array_compact(F.array(*reasons)), "; ").alias("reason")).checkpoint()
    checked.where("reason != ''").write.mode("append").parquet(quarantine)
    good = checked.where("reason = ''").select(
        "line_id", "customer", "order_group", *[read(given(c)).alias(c) for c, read in readers.items()]
    )
    numbered = assign_identity(good, [], max_id(invoices))
    numbered.select(*[F.col(c).cast(kind).alias(c) for c, kind in spec("invoices").columns]).write.mode("append").parquet(target)
    return numbered.select("line_id", "id", "amount", "customer", "paid", "order_group", "updated_at", "created_at")
