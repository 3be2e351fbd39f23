"""Identity clusters: cards, accounts, persons and households joined through
shared cards, found as connected components of the identity graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import connected_components
from ..sources.sinks import stage


def identity_edges(card_holders: DataFrame, card_links: DataFrame) -> DataFrame:
    """Links (a, b) between prefixed node names, with a self loop on every
    node. A register row links its card to its account, person and household;
    a link row joins a person and a card."""

    def node(prefix: str, c: str):
        return F.when(F.col(c).isNotNull(), F.concat(F.lit(prefix), F.col(c)))

    holders = card_holders.select(
        node("card:", "loyaltyCardKey").alias("card"),
        node("account:", "loyaltyAccountKey").alias("account"),
        node("person:", "individualKey").alias("person"),
        node("household:", "householdKey").alias("household"),
    )
    links = card_links.select(
        node("person:", "individualKey").alias("a"), node("card:", "loyaltyCardKey").alias("b")
    )
    pairs = holders.select(
        F.explode(
            F.array(
                F.struct(F.col("card").alias("a"), F.col("card").alias("b")),
                F.struct(F.col("card").alias("a"), F.col("account").alias("b")),
                F.struct(F.col("card").alias("a"), F.col("person").alias("b")),
                F.struct(F.col("card").alias("a"), F.col("household").alias("b")),
            )
        ).alias("e")
    ).select("e.a", "e.b").unionByName(links)
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("a"))
    return pairs.unionByName(nodes.select("a", F.col("a").alias("b"))).distinct()


def household_identity_components(card_holders: DataFrame, card_links: DataFrame) -> DataFrame:
    """Every identity node with its component, the component's node count
    and its number of household nodes."""
    edges = identity_edges(card_holders, card_links)
    nodes = edges.where("a = b").select(F.col("a").alias("node"))
    joined = nodes.join(connected_components(edges), "node", "left")
    comps = stage(joined.select("node", F.coalesce("component", "node").alias("component")), "identity")
    stats = comps.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("node").startswith("household:")).alias("households"),
    )
    return comps.join(stats, "component").select("node", "component", "size", "households")
