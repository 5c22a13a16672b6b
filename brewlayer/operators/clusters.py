"""Connected components over shared keys, and near-duplicate brewery ids.

Links are given as (node, group) memberships rather than node pairs, so a group
shared by many nodes (a phone number on a third of all rows) costs one row per
member, never one row per pair.  Components are found by alternating star steps:
each node's neighbours are linked to the smallest of them, first the larger
neighbours, then the smaller ones.  Paths shrink fast, so the number of steps grows
with the logarithm of the longest chain.  Links are written to shared storage after
every step, which keeps the lineage short and lets adaptive execution split hot nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import PROFILE_PLACE, alnum_key, clean_text
from ..staging import stage


def linked_components(links: DataFrame, a: str, b: str, node: str = "node") -> DataFrame:
    """(node, component) of every node in ``links``; component is its smallest reachable node."""
    edges = stage(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while True:
        # Large star: neighbours above a node go to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).where("u != v")
        least = both.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("low", "u"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            edges.where("u = v")).distinct()
        # Small star: a node and its neighbours below it go to the smallest of these.
        edges = stage(edges, "links")
        least = edges.groupBy("u").agg(F.min("v").alias("low"))
        moved = edges.join(least, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stage(least.select("u", F.col("low").alias("v")).unionByName(moved).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    nodes = edges.unionByName(edges.select(F.col("v").alias("u"), "v"))
    return nodes.groupBy("u").agg(F.min("v").alias("component")).select(F.col("u").alias(node), "component")


def connected_components(members: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component) where component is the smallest node that shared groups lead to."""
    members = stage(members.select(F.col(node).alias("node"), F.col(group).alias("grp")).distinct(), "members")
    hubs = members.groupBy("grp").agg(F.min("node").alias("hub"))
    return linked_components(members.join(hubs, "grp"), "node", "hub", node)


def near_duplicate_ids(raw: DataFrame) -> DataFrame:
    """id, cluster_id (smallest id) and cluster_size for ids that look like one brewery.

    Two ids are linked when rows share a non-empty folded name key with a
    non-empty cleaned city and equal cleaned country, or share a phone number.
    """
    r = raw.where(F.col("id").isNotNull())
    name_key = alnum_key("name")
    city_key = clean_text("city", **PROFILE_PLACE)
    country_key = clean_text("country", **PROFILE_PLACE)
    by_name = (r.where((name_key != "") & city_key.isNotNull() & (city_key != "") & country_key.isNotNull())
               .select("id", F.concat_ws("\u0001", F.lit("n"), name_key, city_key, country_key).alias("grp")))
    by_phone = r.where(F.col("phone").isNotNull()).select("id", F.concat(F.lit("p\u0001"), F.col("phone")).alias("grp"))
    members = by_name.unionByName(by_phone)
    comp = connected_components(members, "id", "grp")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comp.join(sizes, "component").where(F.col("cluster_size") >= 2)
    return out.select("id", F.col("component").alias("cluster_id"),
                      F.col("cluster_size").cast("bigint").alias("cluster_size"))
