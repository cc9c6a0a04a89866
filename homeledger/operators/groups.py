"""Listings that are probably the same property: connected through shared photos or addresses.

The relation starts as a bipartite graph of links and tokens (a photo URL, or an address key).
Each token is turned into a star on its smallest link, so a photo shared by many listings costs
one edge per listing, never one per pair. ``operators/components.py`` then finds the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import address_key
from homeledger.operators.components import connected_components
from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.session import cut_lineage


def listing_tokens(latest: DataFrame) -> DataFrame:
    """(link, token) edges: each distinct picture URL and the non-empty address key."""
    pictures = F.transform(F.coalesce("pictures", F.array().cast("array<string>")), lambda url: F.concat(F.lit("p:"), url))
    address = F.concat(F.lit("a:"), address_key(F.col("address")))
    tokens = F.array_distinct(F.concat(pictures, F.array(address)))
    rows = latest.select("link", F.explode(tokens).alias("token"))
    return rows.where(F.col("token").isNotNull() & (F.col("token") != "a:")).distinct()


def connected_links(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(link, group_id): group_id is the smallest link of the link's component."""
    edges = cut_lineage(edges)
    hubs = edges.groupBy("token").agg(F.min("link").alias("b"), F.count(F.lit(1)).alias("n"))
    stars = join_hot_keys_apart(edges, hubs, "token", "n", edges.count()).select(F.col("link").alias("a"), "b")
    groups = connected_components(stars, max_rounds)
    links = edges.select("link").distinct()
    return links.join(groups, links["link"] == groups["node"], "left").select(
        "link", F.coalesce("component", "link").alias("group_id")
    )


def picture_linked_listing_groups(latest: DataFrame) -> DataFrame:
    """Links in components of two or more, with the group's smallest link and its size."""
    groups = connected_links(listing_tokens(latest))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").where(F.col("group_size") >= 2).select("link", "group_id", "group_size")
