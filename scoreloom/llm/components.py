"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it is connected to.

    Alternates large-star and small-star steps, which need a number of passes
    that grows with the logarithm of a component's size, also for long chains.
    Returns (node, label). Self-links and repeated links are allowed; a node
    with self-links only is left out.
    """
    edges = cut_lineage(edges.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        mark = now

        # Large star: link every larger neighbour to the smallest node around.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(smallest, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())

        # Small star: link a node and its smaller neighbours to the smallest of them.
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct())
