"""Connected components of a graph given as a table of links.

Alternating star contractions: each step points the neighbours of every node at
the smallest node it knows, until every node points at the smallest of its
component. A step is one aggregation and one join; links are never gathered in
a task or on the driver, and the number of steps grows with the logarithm of
the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.llm.staged import staged


def _contract(links: DataFrame, larger_neighbours: bool) -> DataFrame:
    """One star step over links (a, b) with a > b."""
    seen = links
    if larger_neighbours:
        seen = links.union(links.select("b", "a"))
    smallest = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = seen.join(smallest, "a")
    if larger_neighbours:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
    return moved.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (bigint columns a and b): the
    smallest node that can be reached from it. Repeated links, links both ways
    and links of a node to itself change nothing."""
    now = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(),
                 "links")
    before = None
    while True:
        count, mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not count or (count, mark) == before:
            break
        before = (count, mark)
        now = staged(_contract(_contract(now, True), False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        now.select("b", F.col("b").alias("root")).distinct())
