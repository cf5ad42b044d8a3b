"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the component's smallest node.

    Each round ties every node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones. Links never grow in number, and long chains
    shorten by a constant factor a round, until each component is a star.
    """
    links = _tidy(links.select("a", "b")).checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = _tidy(both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = _tidy(larger.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    hashes = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(hashes)).first())
