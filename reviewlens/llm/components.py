"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a long, b long): root is the
    smallest node of its component.

    Each round links every node's larger neighbours to its smallest neighbour,
    then its smaller ones, until only stars around the smallest nodes are left.
    Rows stay at most as many as the links; each round is written to the
    checkpoint folder, so a lost executor repeats one round at most. So are the
    smallest neighbours before they are joined: Spark can then split the links of
    a node that has very many.
    """
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = links.filter("a <> b").select(larger, smaller).distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        low = low.checkpoint()
        links = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = links.distinct()
        low = links.groupBy("u").agg(F.min("v").alias("low")).checkpoint()
        links = (
            links.join(low, "u").filter("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(low)
            .distinct()
            .checkpoint()
        )
        before, state = state, _state(links)
        if state == before:
            break
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, to see whether a round changed anything."""
    digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
