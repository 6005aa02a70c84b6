"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.store import stored


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is named by its smallest node.

    Each round hangs the larger neighbours of a node on the smallest node it
    sees, then the smaller ones, until every edge points at its component's
    smallest node. Rounds grow with the logarithm of the longest path. A hot
    node's neighbours are never gathered: its minimum is a partial aggregate.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v")
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        ends = F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))
        links = stored(large.join(least, "u").select(F.explode(ends).alias("e")).select("e.*").where("u != v").distinct(), "links")
        # Done when no node hangs on one that hangs on another, and none on two.
        nodes = links.groupBy("u").agg(F.count("*").alias("n"))
        deep = links.select(F.col("v").alias("u"), F.lit(2).alias("n")).join(nodes.select("u"), "u", "left_semi")
        if nodes.where("n > 1").union(deep).isEmpty():
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
