"""Connected groups of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """Group of every linked node: (node, group), the group being its smallest node.

    ``links`` holds pairs (a, b) of numbers. Alternates two steps until
    nothing changes: every node hands its smallest neighbour to its larger
    neighbours, then to its smaller ones. Each step keeps at most as many
    links as there were, and ends with stars around the smallest nodes.
    The group's own smallest node is not listed.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).filter("node > low").distinct()

    def mark(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())

    now = stored(ordered(links), "links")
    before, seen = None, mark(now)
    while seen != before:
        both = now.union(now.select("low", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("to"))
        larger = both.join(lowest, "node").filter("low > node").select(F.col("low").alias("a"), F.col("to").alias("b"))
        larger = ordered(larger)
        lowest = larger.groupBy("node").agg(F.min("low").alias("to"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "low")).alias("a"), F.col("to").alias("b"))
        now = stored(ordered(smaller), "links")
        before, seen = seen, mark(now)
    return now.select("node", F.col("low").alias("group"))
