"""Connected components of an undirected graph given as an edge table.

Edges are rewritten in two alternating steps until nothing changes: every node
links its larger neighbours to its smallest neighbour (large star), then its
smaller neighbours and itself to the smallest of them (small star). That leaves
one star around each component's smallest node, after a number of rounds that
grows with the logarithm of the graph's size, whatever its shape. Groups of equal
keys are turned into edges by linking each member to the group's smallest
member, so no group ever emits all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.session import checkpoint_root


def star_edges(df: DataFrame, node: str, key) -> DataFrame:
    """Edges (src, dst) from each row's ``node`` to the smallest ``node`` sharing its ``key``.

    Rows with a NULL key link to nothing.
    """
    keyed = df.select(F.col(node).alias("src"), key.alias("_key")).where(F.col("_key").isNotNull())
    hubs = keyed.groupBy("_key").agg(F.min("src").alias("dst"))
    return keyed.join(hubs, "_key").where(F.col("src") != F.col("dst")).select("src", "dst")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    larger = both.where(F.col("dst") > F.col("src")).join(lowest, "src")
    return larger.select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these. Edges lead from larger to smaller nodes."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node in ``edges``; component = smallest node id in it.

    Runs until the edges no longer change; each round is checkpointed, so lost executors don't undo earlier rounds.
    """
    checkpoint_root(edges.sparkSession)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _digest(links)
    while now != before:
        links = _small_star(_large_star(links)).checkpoint()
        before, now = now, _digest(links)
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
