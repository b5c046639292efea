"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import staged


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links`` with the least ``b`` of every ``a``; aggregated first, so a node may have any number of links."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, component)``: for every node of ``links`` (a, b), the smallest node it reaches.

    Distributed union-find: each round hangs the larger neighbours of a node on its least one, then
    the smaller ones, and stops when nothing moves. Trees flatten in a logarithmic number of rounds.
    Nodes are longs; links of a node to itself are ignored, and so are nodes with no others.
    """
    order = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    now = staged(order(links), "links")
    seen = state(now)
    while seen[0]:
        both = now.union(now.select("b", "a"))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        down = order(larger)
        smaller = _least_neighbour(down).select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        now = staged(order(smaller.select("l.a", "l.b")), "links")
        before, seen = seen, state(now)
        if seen == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
