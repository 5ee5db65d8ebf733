"""Connected components of a graph given as a table of links, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelink.plans.physical import stage


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them and the node itself.

    ``larger``: only the neighbours above the node move; otherwise only those below it, and the node.
    The least neighbour is a grouped minimum joined back, so a node with very many links can be split.
    """
    if larger:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) of every node in ``links`` (``a``, ``b``).

    Two steps alternate until nothing moves: larger neighbours are linked to a node's least neighbour, then
    smaller ones. Each keeps the graph connected and makes it flatter, until every node hangs on its least one.
    The passes grow with the logarithm of the longest chain. Links with a null end or from a node to itself add
    nothing; nodes without a link are not returned.
    """
    current = stage(links.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = state
        current = stage(_star(_star(current, larger=True), larger=False))
