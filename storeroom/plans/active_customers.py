"""Customers who ordered in the week, month and quarter up to each day, from summaries stored per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.time import utc_date
from storeroom.session import scratch_path
from storeroom.sources.tables import read_table

PERIODS = (7, 30, 90)
PRECISION = 14  # a sketch has 2**PRECISION registers; its estimate is off by less than 1 % in most cases


def write_daily_customers(order_groups: DataFrame, target: str) -> DataFrame:
    """Write one row per day on which order groups were placed: their number and a sketch of their customers.

    New days can be appended later without reading old orders again.
    """
    days = order_groups.where("placed_at IS NOT NULL").groupBy(utc_date("placed_at").alias("day"))
    days.agg(F.count("*").alias("n_groups"), F.hll_sketch_agg("customer", PRECISION).alias("customers")).write.parquet(target)
    return order_groups.sparkSession.read.parquet(target)


def active_customers_by_period(days: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Order groups and approximate distinct customers in the ``periods`` days ending with each day.

    Reads daily summaries only. Each one counts for every day whose period it lies in, up to the last day stored; a
    customer who orders on several days counts once. Days without any order in the period have no row.
    """
    last = days.agg(F.max("day").alias("last"))
    lengths = F.explode(F.array(*[F.lit(n) for n in periods])).alias("period_days")
    # The last day is one row.
    spread = days.select("*", lengths).join(F.broadcast(last)).withColumn(
        "day", F.explode(F.sequence("day", F.least(F.date_add("day", F.col("period_days") - 1), "last")))
    )
    return spread.groupBy("day", "period_days").agg(
        F.sum("n_groups").alias("n_groups"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers")
    )


def active_customers_by_period_job(spark: SparkSession, root: str) -> DataFrame:
    """Store a summary per day and report the customers of each period from them. Reads the tables under ``root``."""
    return active_customers_by_period(write_daily_customers(read_table(spark, root, "order_groups"), scratch_path(spark, "daily-customers")))
