"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.session import snapshot


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns ``node`` and ``root``, its smallest node.

    ``links`` has the columns ``a`` and ``b`` (bigint, never null). Links are rewired to ever smaller
    neighbours, in turn above and below each node (large star, small star), until nothing changes. A
    round is two aggregations and two joins on the node, which combine before the shuffle and split hot
    keys, and ends in the shared checkpoint folder, so a lost executor costs no earlier round.
    """
    edges = snapshot(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .filter("u != v").distinct())
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = snapshot(_small_star(_large_star(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    moved = edges.join(low, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low).distinct()
