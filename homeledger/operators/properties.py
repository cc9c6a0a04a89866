"""One record per property, merged from all links under which it is listed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.text import price_value
from homeledger.operators.audit import is_missing
from homeledger.operators.extract import detail_pages
from homeledger.operators.groups import connected_links, listing_tokens
from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.operators.messages import ORDER_FIELDS, RECORD_FIELDS
from homeledger.operators.ranks import values_at_ranks
from homeledger.schemas import STORED_FIELDS
from homeledger.session import cut_lineage

# These facts describe one lease, so they are taken together from one listing.
LEASE_FACTS = ["tenure", "time_remaining_on_lease", "service_charge", "ground_rent", "ground_rent_review"]
OWN_FIELDS = [f for f in RECORD_FIELDS if f not in LEASE_FACTS]


def listings_with_lifetimes(accepted: DataFrame) -> DataFrame:
    """The latest record of every link with the times of its first and last message, in one aggregation."""
    order = F.struct(*ORDER_FIELDS)
    return (
        accepted.groupBy("link")
        .agg(
            F.max_by(F.struct(*ORDER_FIELDS, *RECORD_FIELDS), order).alias("latest"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .select("link", "latest.*", "first_seen", "last_seen")
    )


def property_links(listings: DataFrame) -> DataFrame:
    """(link, property_id): links that share photos or an address, directly or over others, are one property.

    ``property_id`` is the smallest of its links. A link that shares nothing is a property of its own.
    """
    groups = connected_links(listing_tokens(listings))
    return listings.select("link").join(groups, "link", "left").select(
        "link", F.coalesce("group_id", "link").alias("property_id")
    )


def merge_properties(listings: DataFrame, links: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per property from its current ``listings`` (:func:`listings_with_lifetimes`) and :func:`property_links`.

    A field comes from the latest listing that has it. The lease facts come together from the latest listing
    with a tenure, or from the latest one if none has. ``area`` is the search location of the latest detail fetch
    of any of its links that has one. All are partial aggregates, so a property with very many links is
    combined before the shuffle.
    """
    order = F.struct(*ORDER_FIELDS)

    def newest(field: str) -> Column:
        return F.max_by(field, F.when(~is_missing(field, F.col(field)), order)).alias(field)

    has_tenure = ~is_missing("tenure", F.col("tenure"))
    lease = F.max_by(F.struct(*LEASE_FACTS), F.struct(has_tenure.alias("has_tenure"), order.alias("order"))).alias("lease")
    merged = (
        listings.join(links, "link")
        .groupBy("property_id")
        .agg(
            F.count(F.lit(1)).alias("links"), lease, *[newest(f) for f in OWN_FIELDS],
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        )
    )
    place = F.max(F.struct("fetched_at", "page_id", "search_location"))
    located = detail_pages(pages).where("search_location IS NOT NULL").groupBy(F.col("url").alias("link")).agg(place.alias("place"))
    areas = located.join(links, "link").groupBy("property_id").agg(F.max("place").alias("place"))
    fields = [F.col(f"lease.{f}") if f in LEASE_FACTS else F.col(f) for f in STORED_FIELDS if f != "link"]
    return merged.join(areas, "property_id", "left").select(
        "property_id", "links", F.col("place.search_location").alias("area"), *fields, "first_seen", "last_seen"
    )


def compare_property_prices(properties: DataFrame) -> DataFrame:
    """Every priced property against the median of the others in its area with as many bedrooms.

    Taking one value out of a group shifts the order only behind it, so the median of the others follows from
    the group's middle values and whether the own price is below them. One lookup per group replaces a
    self join.
    """
    priced = properties.select("property_id", "area", "bedrooms", price_value(F.col("price")).alias("price_value")).where(
        "area IS NOT NULL AND bedrooms IS NOT NULL AND price_value IS NOT NULL"
    )
    priced = cut_lineage(priced.withColumn("peer_group", F.struct("area", "bedrooms")))
    n = F.col("n")
    # With n - 1 peers, their middle ranks are (n - 2) / 2 and (n - 1) / 2; behind the own price, the next ones.
    low, high = F.floor((n - 2) / 2), F.floor((n - 1) / 2)
    middle = values_at_ranks(priced, "peer_group", "price_value", {"low": low, "low_next": low + 1, "high": high, "high_next": high + 1})
    joined = join_hot_keys_apart(priced, middle.withColumn("rows", n), "peer_group", "rows", priced.count())

    def without_own(name: str) -> Column:
        return F.when(F.col(name) < F.col("price_value"), F.col(name)).otherwise(F.col(f"{name}_next"))

    median = F.when(n > 1, (without_own("low") + without_own("high")) / F.lit(2.0))
    return joined.select(
        "property_id", "area", "bedrooms", "price_value", (n - 1).alias("peers"), median.alias("peer_median")
    ).withColumn("price_ratio", F.when(F.col("peer_median") != 0, F.col("price_value") / F.col("peer_median")))
