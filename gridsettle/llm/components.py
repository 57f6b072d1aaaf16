"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsettle.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b: long) can reach: node, root.

    Each round hangs all larger neighbours of a node on its smallest neighbour, then
    all smaller ones, until every component is a star around its smallest node.
    Edges are written out between rounds, so no round repeats an earlier one. Loops,
    repeated edges and either direction are fine; roots themselves are not returned.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "edges"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(edges.where("a > b").distinct(), "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = stored(hung.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
