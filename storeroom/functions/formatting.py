"""Formatting of report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def decimal_text(col: Column | str, scale: int = 6) -> Column:
    """Plain decimal text with exactly ``scale`` decimals, a leading minus, no separators."""
    return _c(col).cast(f"decimal(38,{scale})").cast("string")


def timestamp_text(col: Column | str) -> Column:
    """UTC instant as 'YYYY-MM-DD HH:MM:SS.ffffff'."""
    return F.date_format(_c(col), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def usage_message(day: Column | str, total: Column | str, unit: str = "kWh") -> Column:
    """Audit text for a day's energy total, e.g.
    'Energy usage for 2024-03-10: -874.750000 kWh'; a day without readings says
    'no readings' rather than printing a missing number."""
    head = F.concat(F.lit("Energy usage for "), F.date_format(_c(day), "yyyy-MM-dd"), F.lit(": "))
    amount = F.concat(decimal_text(total), F.lit(f" {unit}"))
    return F.concat(head, F.when(_c(total).isNull(), F.lit("no readings")).otherwise(amount))


def exact_difference(a: Column | str, b: Column | str) -> Column:
    """``a - b`` on decimals: exact, with the scale kept."""
    return _c(a) - _c(b)
