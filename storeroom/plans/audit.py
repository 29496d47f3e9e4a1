"""Recording the daily energy total in the audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.formatting import usage_message
from storeroom.functions.time import run_time, ts_lit
from storeroom.operators.identity import max_id
from storeroom.plans.metering import daily_energy_usage


def daily_usage_audit_row(readings: DataFrame, who: str, as_of: datetime | None = None,
                          tz: str = "UTC") -> DataFrame:
    """The (what, who, tstamp) row describing yesterday's total energy use."""
    now = run_time(as_of)
    total = daily_energy_usage(readings, now, tz)
    return total.select(
        usage_message("usage_date", "total").alias("what"), F.lit(who).alias("who"), ts_lit(now).alias("tstamp")
    )


def record_daily_energy_usage(readings: DataFrame, audit_log: str, who: str = "energy-report",
                              as_of: datetime | None = None, tz: str = "UTC") -> DataFrame:
    """Compute yesterday's total and append it as one line to the audit log at ``audit_log``.

    The line is computed completely before anything is written, so a failed
    computation writes nothing. A rerun whose (what, who) is already logged
    adds nothing, so the job can be retried freely. Returns the audit log
    after the run.
    """
    spark = readings.sparkSession
    row = daily_usage_audit_row(readings, who, as_of, tz).first()
    log = spark.read.parquet(audit_log)
    already = log.where((F.col("what") == row["what"]) & (F.col("who") == row["who"])).limit(1).count()
    if not already:
        new_id = max_id(log) + 1
        entry = spark.createDataFrame(
            [(new_id, row["what"], row["who"], run_time(as_of))], "id bigint, what string, who string, tstamp timestamp"
        )
        entry.write.mode("append").parquet(audit_log)
    return spark.read.parquet(audit_log).select("id", "what", "who", "tstamp")
