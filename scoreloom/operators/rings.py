"""Counting the nodes one and two steps away from every node.

Two steps through a node with few links are listed as pairs. Through a hub they
would be as many as the square of its links, so they are never listed. Instead,
nodes are grouped by the hubs that they are linked to. All nodes of a group
reach the same others through hubs, namely the groups that share a hub with
theirs, and these are counted once per group. What a node reaches both ways, or
in one step already, is taken off again. All counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .skew import salted_join

# A node with more links than this is a hub.
HUB_LINKS = 300

COUNTS = ["nodes", "known", "bad"]


def _sums(where) -> list:
    """Of the nodes that meet ``where``: how many, with a known label, and with label 1."""
    return [F.count_if(where), F.count_if(where & F.col("y").isNotNull()), F.count_if(where & (F.col("y") == 1))]


def ring_counts(edges: DataFrame, labels: DataFrame, hub_links: int = HUB_LINKS) -> DataFrame:
    """(node, nodes_1, known_1, bad_1, nodes_2, known_2, bad_2) of every node that ``edges`` (a, b) links to another.

    Ring 1 has the linked nodes, ring 2 those linked to ring 1 that are neither
    in it nor the node itself. ``labels`` (node, y) has each known label once.
    """
    apart = edges.where("a <> b")
    links = cut_lineage(apart.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        apart.select(F.col("b").alias("node"), F.col("a").alias("other"))).distinct())
    degrees = links.groupBy("node").agg((F.count("*") > hub_links).alias("is_hub"))
    hubs = degrees.where("is_hub").select(F.col("node").alias("other"))
    to_hubs = links.join(hubs, "other").groupBy("node").agg(F.array_sort(F.collect_list("other")).alias("hubs"))
    nodes = cut_lineage(degrees.join(to_hubs, "node", "left").join(labels, "node", "left").select("node", "is_hub", "hubs", "y"))

    groups = cut_lineage(nodes.where("hubs IS NOT NULL").groupBy("hubs").agg(
        *[c.alias(name) for c, name in zip(_sums(F.lit(True)), COUNTS)]))
    by_hub = groups.select("hubs", F.explode("hubs").alias("hub"))
    sharing = by_hub.join(by_hub.withColumnRenamed("hubs", "others"), "hub").select("hubs", "others").distinct()
    reached = sharing.join(groups.withColumnRenamed("hubs", "others"), "others").groupBy("hubs").agg(
        *[F.sum(c).alias(f"hub_{c}") for c in COUNTS])

    through = links.join(nodes.where("NOT is_hub").select(F.col("node").alias("other")), "other")
    steps = through.join(through.withColumnRenamed("node", "end"), "other").where("node <> end").select(
        "node", F.col("end").alias("other"), F.lit(2).alias("ring"))
    pairs = links.withColumn("ring", F.lit(1)).unionByName(steps).groupBy("node", "other").agg(F.min("ring").alias("ring"))
    ends = nodes.select(F.col("node").alias("other"), F.col("hubs").alias("other_hubs"), "y")
    described = salted_join(salted_join(pairs, ends, ["other"], spread_by=["node"]), nodes.select("node", "hubs"), ["node"],
                            spread_by=["other"])
    by_hubs = F.coalesce(F.arrays_overlap("hubs", "other_hubs"), F.lit(False))
    near, far = F.col("ring") == 1, F.col("ring") == 2
    counted = described.groupBy("node").agg(
        *[c.alias(f"{name}_1") for c, name in zip(_sums(near), COUNTS)],
        *[c.alias(f"listed_{name}") for c, name in zip(_sums(far & ~by_hubs), COUNTS)],
        *[c.alias(f"double_{name}") for c, name in zip(_sums(near & by_hubs), COUNTS)])
    own = {"nodes": F.lit(1), "known": F.col("y").isNotNull().cast("int"), "bad": F.coalesce(F.col("y") == 1, F.lit(False)).cast("int")}
    by_group = nodes.join(reached, "hubs").select("node", *[(F.col(f"hub_{c}") - own[c]).alias(f"hub_{c}") for c in COUNTS])
    return counted.join(by_group, "node", "left").select(
        "node", *[f"{c}_1" for c in COUNTS],
        *[(F.col(f"listed_{c}") + F.coalesce(F.col(f"hub_{c}") - F.col(f"double_{c}"), F.lit(0))).alias(f"{c}_2") for c in COUNTS])
