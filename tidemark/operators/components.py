"""Connected components of a graph given as a table of links.

Alternating star contraction: a large step points every larger neighbour of a
node at the smallest node it is linked to, a small step does the same for the
node and its smaller neighbours. The links shrink to one star per component
around its smallest node in a number of rounds that grows with the logarithm
of the component size, so a long chain is no worse than a hub. Each round is
one grouped minimum and one join on a staged table, whose hot hubs adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.staging import stage


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over links (a, b) with a > b; the result has the same form."""
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = stage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")))
        moved = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        lowest = stage(links.groupBy("a").agg(F.min("b").alias("low")))
        moved = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return stage(moved.where("a <> b").distinct())


def _digest(links: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal sets of links."""
    parts = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count("*"), F.sum(parts)).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (node, component) for every node of `links` that is linked to
    another one; component is the smallest node reachable from it.

    Links may repeat, run in either direction or join a node to itself; a link
    with a NULL end is no link. Nodes need a total order (numbers or text).
    """
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"), F.col(left).isNotNull().alias("l"), F.col(right).isNotNull().alias("r"))
    links = stage(links.where("l and r and a <> b").select("a", "b").distinct())
    before, now = None, _digest(links)
    while now != before and now[0]:
        links = _star(_star(links, large=True), large=False)
        before, now = now, _digest(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
