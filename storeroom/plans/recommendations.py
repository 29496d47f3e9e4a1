"""Which items customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.session import checkpoint_root
from storeroom.sources.tables import read_table

LARGE_GROUP = 1_000  # items; the pairs of larger order groups are formed by several tasks


def items_ordered_together(shop_orders: DataFrame) -> DataFrame:
    """Pairs of items ordered in one order group, how often that happens and how far it exceeds chance (``lift``).

    Repeated items of a group are dropped first, so the pairs made are those that the result counts, and each task
    adds up its own pairs before they are shuffled. A large group is dealt out: each part of it meets the whole group.
    """
    checkpoint_root(shop_orders.sparkSession)
    baskets = shop_orders.where(F.col("item").isNotNull() & F.col("order_group").isNotNull()).select("order_group", "item").distinct().checkpoint()
    total = baskets.select(F.count_distinct("order_group")).first()[0]
    large = baskets.groupBy("order_group").agg(F.ceil(F.count(F.lit(1)) / LARGE_GROUP).alias("parts")).where("parts > 1")
    dealt = baskets.join(large, "order_group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    a = dealt.select("order_group", F.col("item").alias("item_a"), F.pmod(F.xxhash64("item"), "parts").alias("part"))
    b = dealt.select("order_group", F.col("item").alias("item_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    pairs = a.join(b, ["order_group", "part"]).where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_groups"))
    single = baskets.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(single.select(F.col("item").alias("item_a"), F.col("n").alias("n_groups_a")), "item_a")
        .join(single.select(F.col("item").alias("item_b"), F.col("n").alias("n_groups_b")), "item_b")
        .select(
            "item_a", "item_b", "n_groups", "n_groups_a", "n_groups_b",
            (F.col("n_groups").cast("double") * total / (F.col("n_groups_a").cast("double") * F.col("n_groups_b"))).alias("lift"),
        )
    )


def items_ordered_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of items ordered together, with their lift. Reads the tables under ``root``."""
    return items_ordered_together(read_table(spark, root, "shop_orders"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

ITEMS_ORDERED_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_group, item FROM shop_orders WHERE item IS NOT NULL AND order_group IS NOT NULL),
     single AS (SELECT item, count(*) AS n FROM baskets GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_groups, any_value(x.n) AS n_groups_a, any_value(y.n) AS n_groups_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_group) FROM baskets)
       / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_group = b.order_group AND a.item < b.item
JOIN single x ON x.item = a.item JOIN single y ON y.item = b.item
GROUP BY a.item, b.item
"""
