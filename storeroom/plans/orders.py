"""Order groups and the orders in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.functions.time import hours_between, month_start, utc_date
from storeroom.operators.identity import link_generated_keys
from storeroom.operators.quantiles import exact_quantiles
from storeroom.operators.sampling import sample_keys, update_rows
from storeroom.plans.billing import _write_snapshot
from storeroom.sources.tables import read_table

SERVICE_CODE = 21


def top_items(shop_orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most ordered items by order rows, with distinct order groups; ties to the smaller item.

    Distinct groups are counted by first reducing to (item, order_group)
    pairs, so a very popular item is spread over many tasks.
    """
    rows = shop_orders.where(F.col("item").isNotNull())
    per_item = rows.groupBy("item").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_orders"),
        F.count_distinct("order_group").cast("bigint").alias("n_groups"),
    )
    top = per_item.orderBy(F.col("n_orders").desc(), F.col("item").asc()).limit(k)
    w = Window.orderBy(F.col("n_orders").desc(), F.col("item").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item", "n_orders", "n_groups")


def daily_order_summary(order_groups: DataFrame) -> DataFrame:
    """Order groups placed per UTC day by exact status label, with distinct customers."""
    status = F.col("status")
    return (
        order_groups.where(F.col("placed_at").isNotNull())
        .groupBy(utc_date("placed_at").alias("day"))
        .agg(
            F.count_if(status == "Placed").cast("bigint").alias("n_placed"),
            F.count_if(status == "Fulfilled").cast("bigint").alias("n_fulfilled"),
            F.count_if(status == "Cancelled").cast("bigint").alias("n_cancelled"),
            F.count_if(status.isNull() | ~status.isin("Placed", "Fulfilled", "Cancelled")).cast("bigint").alias("n_other"),
            F.count_distinct("customer").cast("bigint").alias("n_customers"),
        )
    )


def approx_daily_customers(order_groups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Order groups per UTC day and an estimate of distinct customers (HyperLogLog++).

    Sketches merge across partitions, so the estimate costs one aggregation
    pass regardless of how many customers a day has.
    """
    return (
        order_groups.where(F.col("placed_at").isNotNull())
        .groupBy(utc_date("placed_at").alias("day"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_groups"),
            F.approx_count_distinct("customer", rsd).cast("bigint").alias("approx_customers"),
        )
    )


def fulfilment_lag(order_groups: DataFrame) -> DataFrame:
    """Hours from placing to last update of fulfilled groups, per UTC month placed.

    Median and 90th percentile are exact values from the data: the lower
    middle value, and the smallest value with at least 90% at or below it.
    """
    fulfilled = order_groups.where(
        (F.col("status") == "Fulfilled")
        & F.col("placed_at").isNotNull()
        & F.col("updated_at").isNotNull()
        & (F.col("updated_at") >= F.col("placed_at"))
    )
    lags = fulfilled.select(month_start("placed_at").alias("month"), hours_between("placed_at", "updated_at").alias("_h"))
    summary = lags.groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_groups"), F.avg("_h").alias("mean_hours")
    )
    middle = exact_quantiles(lags, ["month"], "_h", {"median_hours": 0.5, "p90_hours": 0.9})
    return summary.join(middle, "month").select("month", "n_groups", "mean_hours", "median_hours", "p90_hours")


def order_status_mismatches(shop_orders: DataFrame, order_groups: DataFrame) -> DataFrame:
    """Orders whose status differs from their group's; NULL on exactly one side differs."""
    groups = order_groups.select(F.col("id").alias("order_group"), F.col("status").alias("group_status"))
    return (
        shop_orders.where(F.col("order_group").isNotNull())
        .join(groups, "order_group")
        .where(~F.col("status").eqNullSafe(F.col("group_status")))
        .select("id", "order_group", F.col("status").alias("order_status"), "group_status")
    )


def order_kind_mix(shop_orders: DataFrame) -> DataFrame:
    """Per UTC month placed: orders for an item, a service, both, or neither."""
    item, service = F.col("item").isNotNull(), F.col("service").isNotNull()
    return (
        shop_orders.where(F.col("placed_at").isNotNull())
        .groupBy(month_start("placed_at").alias("month"))
        .agg(
            F.count_if(item & ~service).cast("bigint").alias("n_item"),
            F.count_if(service & ~item).cast("bigint").alias("n_service"),
            F.count_if(item & service).cast("bigint").alias("n_both"),
            F.count_if(~item & ~service).cast("bigint").alias("n_neither"),
        )
    )


def sample_service_orders(shop_orders: DataFrame, n: int = 1350, seed: int = 21, target: str | None = None) -> DataFrame:
    """Turn an exact-size repeatable random sample of orders into service orders
    (item NULL, service 21) and write the new snapshot to a new location."""
    chosen = sample_keys(shop_orders, "id", n, seed)
    updated = update_rows(shop_orders, chosen, "id", {"item": F.lit(None), "service": F.lit(SERVICE_CODE)})
    return _write_snapshot(updated, target)


def link_new_order_groups(new_groups: DataFrame, new_orders: DataFrame, existing_max: int) -> DataFrame:
    """Give a batch of new order groups ids after ``existing_max`` and pass each
    group's new id to its orders.

    Groups are identified by ``ext_ref``; orders refer to it through
    ``order_group``. Returns (id, ext_ref, new_group) per order.
    """
    _, linked = link_generated_keys(new_groups, new_orders, "ext_ref", "order_group", existing_max, "new_group")
    return linked.select("id", F.col("order_group").alias("ext_ref"), "new_group")


# ---------------------------------------------------------------------------
# Jobs over a table root.


def top_items_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most ordered items by order rows, with distinct order groups; ties to the smaller item.

    Reads the tables under ``root``.
    """
    return top_items(read_table(spark, root, "shop_orders"), k)


def daily_order_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Order groups placed per UTC day by exact status label, with distinct customers.

    Reads the tables under ``root``.
    """
    return daily_order_summary(read_table(spark, root, "order_groups"))


def approx_daily_customers_job(spark: SparkSession, root: str) -> DataFrame:
    """Order groups per UTC day and an estimate of distinct customers (HyperLogLog++).

    Reads the tables under ``root``.
    """
    return approx_daily_customers(read_table(spark, root, "order_groups"))


def fulfilment_lag_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours from placing to last update of fulfilled groups, per UTC month placed.

    Reads the tables under ``root``.
    """
    return fulfilment_lag(read_table(spark, root, "order_groups"))


def order_status_mismatches_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose status differs from their group's; NULL on exactly one side differs.

    Reads the tables under ``root``.
    """
    return order_status_mismatches(read_table(spark, root, "shop_orders"), read_table(spark, root, "order_groups"))


def order_kind_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC month placed: orders for an item, a service, both, or neither. Reads the tables under
    ``root``.
    """
    return order_kind_mix(read_table(spark, root, "shop_orders"))


def sample_service_orders_job(spark: SparkSession, root: str, n: int = 1350, seed: int = 21) -> DataFrame:
    """Turn an exact-size repeatable random sample of orders into service orders (item NULL, service
    21) and write the new snapshot to a new location.

    Reads the tables under ``root``.
    """
    return sample_service_orders(read_table(spark, root, "shop_orders"), n, seed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with default parameters.

TOP_ITEMS_SQL = """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, item) AS INTEGER) AS rank, item,
           count(*) AS n_orders, count(DISTINCT order_group) AS n_groups
    FROM shop_orders WHERE item IS NOT NULL GROUP BY item)
WHERE rank <= 20
"""

DAILY_ORDER_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', placed_at) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'Placed') AS n_placed,
       count(*) FILTER (WHERE status = 'Fulfilled') AS n_fulfilled,
       count(*) FILTER (WHERE status = 'Cancelled') AS n_cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Placed', 'Fulfilled', 'Cancelled')) AS n_other,
       count(DISTINCT customer) AS n_customers
FROM order_groups WHERE placed_at IS NOT NULL GROUP BY 1
"""

FULFILMENT_LAG_SQL = """
WITH f AS (
    SELECT CAST(date_trunc('month', timezone('UTC', placed_at)) AS DATE) AS month,
           (epoch_us(updated_at) - epoch_us(placed_at)) / 3600000000.0 AS h
    FROM order_groups
    WHERE status = 'Fulfilled' AND placed_at IS NOT NULL AND updated_at IS NOT NULL AND updated_at >= placed_at
)
SELECT month, count(*) AS n_groups, avg(h) AS mean_hours, quantile_disc(h, 0.5) AS median_hours,
       quantile_disc(h, 0.9) AS p90_hours
FROM f GROUP BY month
"""

ORDER_STATUS_MISMATCHES_SQL = """
SELECT o.id, o.order_group, o.status AS order_status, g.status AS group_status
FROM shop_orders o JOIN order_groups g ON g.id = o.order_group
WHERE o.status IS DISTINCT FROM g.status
"""

ORDER_KIND_MIX_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', placed_at)) AS DATE) AS month,
       count(*) FILTER (WHERE item IS NOT NULL AND service IS NULL) AS n_item,
       count(*) FILTER (WHERE service IS NOT NULL AND item IS NULL) AS n_service,
       count(*) FILTER (WHERE item IS NOT NULL AND service IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE item IS NULL AND service IS NULL) AS n_neither
FROM shop_orders WHERE placed_at IS NOT NULL GROUP BY 1
"""

SAMPLE_SERVICE_ORDERS_SQL = """
WITH chosen AS (SELECT id FROM shop_orders ORDER BY md5('21:' || CAST(id AS VARCHAR)), id LIMIT 1350)
SELECT o.id, o.order_group, o.status, o.placed_at, o.updated_at,
       CASE WHEN c.id IS NULL THEN o.item END AS item,
       CASE WHEN c.id IS NULL THEN o.service ELSE 21 END AS service
FROM shop_orders o LEFT JOIN chosen c ON c.id = o.id
"""
