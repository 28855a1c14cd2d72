"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slidewise.llm.common import stored


def _hang_below(links: DataFrame, name: str) -> DataFrame:
    """Links every ``hi`` and its other ``lo`` neighbours to the smallest of them."""
    lowest = stored(links.groupBy("hi").agg(F.min("lo").alias("low")), name)
    others = links.join(lowest, "hi").where("lo > low").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return others.union(lowest.select("hi", F.col("low").alias("lo"))).distinct()


def _raise_above(links: DataFrame, name: str) -> DataFrame:
    """Links the larger neighbours of every node to the smallest node next to it (or the node itself)."""
    both = links.union(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    lowest = stored(both.groupBy("hi").agg(F.least(F.col("hi"), F.min("lo")).alias("low")), name)
    return both.join(lowest, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has a link; component is its smallest reachable node.

    Alternates two steps that keep components as they are and shorten paths
    until every node hangs directly below its component's smallest node, in a
    number of rounds that grows with the logarithm of the longest path. Only
    two numbers per round reach the driver. A much-linked node is joined with a
    stored table, so that Spark can split its links over several tasks. Links
    with a null end and links of a node with itself are ignored; an empty table
    gives an empty result.
    """
    a, b = F.col(left), F.col(right)
    links = stored(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct(),
                   "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                links.select("lo", "lo").distinct())
        before = state
        links = stored(_hang_below(_raise_above(links, "components"), "components"), "components")
