"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the least node of each linked node's component.

    links: two columns of one type, the ends of each link, in any order.
    Links with a null end or equal ends say nothing and are ignored.

    Each round replaces the links by stars around smaller nodes: first every
    node's larger neighbours, then its smaller ones, are linked to its least
    neighbour. The number of rounds grows with the logarithm of a component's
    size, however long its chains are, and the work ends when only stars are
    left. The links are written anew every round, so a lost executor costs
    a part of one round.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    ends = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    edges = stage(ends.distinct(), "links")
    while not _all_stars(edges):
        edges = stage(_contract(edges), "links")
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select("node", F.col("low").alias("component")).unionByName(centres)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node has one link and none is another one's centre."""
    roles = edges.select("node", F.lit(1).alias("links")).unionByName(edges.select(F.col("low").alias("node"), F.lit(0).alias("links")))
    seen = roles.groupBy("node").agg(F.sum("links").alias("links"), F.min("links").alias("least"))
    return seen.where((F.col("links") > 1) | ((F.col("links") == 1) & (F.col("least") == 0))).isEmpty()


def _contract(edges: DataFrame) -> DataFrame:
    """One round. Both sides of its joins are written tables: adaptive
    execution can then split the links of a hub over tasks."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = stage(both.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("least")), "least")
    larger = stage(both.where("low > node").join(least, "node").select(F.col("low").alias("node"), F.col("least").alias("low")), "larger")
    least = stage(larger.groupBy("node").agg(F.min("low").alias("least")), "least")
    # A link to the least neighbour stays; the other ends are linked to it.
    moved = F.when(F.col("low") == F.col("least"), F.col("node")).otherwise(F.col("low"))
    return larger.join(least, "node").select(moved.alias("node"), F.col("least").alias("low")).distinct()
