"""Extraction jobs over fetched pages: search cards, gallery, price, rooms, tenure, floor plans.

The raw parts come from the single Arrow pass of :mod:`homeledger.operators.html_pass`; this
module turns them into listing fields with built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.tenure import tenure_facts
from homeledger.functions.text import collapse_ws, first_token
from homeledger.operators.html_pass import read_page_parts
from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.operators.ranks import values_at_ranks
from homeledger.operators.sequences import with_previous
from homeledger.schemas import TENURE_FACTS
from homeledger.session import cut_lineage

# Size markers of the image sources the listing keeps.
GALLERY_SIZE = "1024"
FLOOR_PLAN_SIZE = "1200w"
FLOOR_PLAN_SUFFIX = ":p"


def results_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "results")


def detail_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("kind") == "detail")


# ---------------------------------------------------------------------------------------------
# Column rules


def gallery_pictures(srcsets: Column) -> Column:
    """First URL of each source, kept when it contains the gallery size, first-seen order."""
    firsts = F.transform(srcsets, first_token)
    return F.array_distinct(F.filter(firsts, lambda u: u.contains(GALLERY_SIZE)))


def floor_plan_urls(srcsets: Column) -> Column:
    """Sources whose whole srcset has the plan size: first URL, size suffix removed, no repeats."""
    kept = F.filter(srcsets, lambda s: s.contains(FLOOR_PLAN_SIZE))
    urls = F.transform(kept, lambda s: F.replace(first_token(s), F.lit(FLOOR_PLAN_SUFFIX), F.lit("")))
    return F.coalesce(F.array_distinct(urls), F.array().cast("array<string>"))


def room_counts(items: Column) -> list[Column]:
    """Bedrooms, bathrooms, receptions from feature items, as the producer classifies them.

    Items are lower-cased; one containing 'bed' is a bedroom item, else 'bath' a bathroom item,
    else 'reception' a reception item. The value is the item's first token; the last item of
    each class wins.
    """
    low = F.transform(items, F.lower)
    beds = F.filter(low, lambda x: x.contains("bed"))
    baths = F.filter(low, lambda x: ~x.contains("bed") & x.contains("bath"))
    recs = F.filter(low, lambda x: ~x.contains("bed") & ~x.contains("bath") & x.contains("reception"))

    def last_token(a: Column) -> Column:
        return first_token(F.try_element_at(a, F.lit(-1)))

    return [
        last_token(beds).alias("bedrooms"),
        last_token(baths).alias("bathrooms"),
        last_token(recs).alias("receptions"),
    ]


def tenure_block_text(raw: Column) -> Column:
    """The tenure list's raw text with outer U+0020 spaces removed; newlines inside stay."""
    return F.trim(raw)


def readable_text(has_container: Column, parts: Column) -> Column:
    """Readable container text with white space runs made one space; '' without a container."""
    return F.when(has_container, collapse_ws(parts)).otherwise(F.lit(""))


# ---------------------------------------------------------------------------------------------
# Jobs


def result_cards(parts: DataFrame) -> DataFrame:
    """One row per search card of parsed results pages, in page order (pos from 0)."""
    return parts.select(
        "page_id", "search_location", "fetched_at", F.posexplode("cards").alias("pos", "card")
    ).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "card.address", "card.description", "card.href",
        "search_location", "fetched_at",
    )


def extract_result_cards(pages: DataFrame, selectors: dict, min_partitions: int | None = None) -> DataFrame:
    parts = read_page_parts(results_pages(pages).drop("url"), selectors, min_partitions)
    return result_cards(parts).select("page_id", "pos", "address", "description", "href")


def first_cards_per_page(cards: DataFrame, n: int | None = 1) -> DataFrame:
    """The first ``n`` cards of each page by position (all cards when ``n`` is None)."""
    return cards if n is None else cards.where(F.col("pos") < n)


def detail_fields(parts: DataFrame) -> DataFrame:
    """Listing fields of parsed detail pages, with flags for the elements a record needs."""
    tenure_text = tenure_block_text(F.col("tenure_text"))
    return parts.select(
        "page_id", "url", "search_location", "fetched_at",
        "has_container",
        F.col("gallery").isNotNull().alias("has_gallery"),
        F.col("price_text").isNotNull().alias("has_price"),
        F.col("tenure_text").isNotNull().alias("has_tenure_block"),
        gallery_pictures(F.col("gallery")).alias("pictures"),
        "price_text",
        *room_counts(F.col("room_items")),
        tenure_text.alias("tenure_text"),
        floor_plan_urls(F.col("floor_plan_srcsets")).alias("floor_plans"),
        readable_text(F.col("has_container"), F.col("clean_parts")).alias("text"),
    ).select("*", *tenure_facts(F.col("tenure_text")))


def read_detail_fields(pages: DataFrame, selectors: dict, min_partitions: int | None = None) -> DataFrame:
    return detail_fields(read_page_parts(detail_pages(pages), selectors, min_partitions))


def is_complete() -> Column:
    """Whether a detail page has every element that a record needs."""
    return F.col("has_container") & F.col("has_gallery") & F.col("has_price") & F.col("has_tenure_block")


def extract_detail_records(details: DataFrame) -> DataFrame:
    """One combined row per detail page that has the listing container."""
    return details.where("has_container").select(
        "page_id", "url", "fetched_at", "pictures", "price_text", "bedrooms", "bathrooms", "receptions",
        *TENURE_FACTS, "floor_plans", "text",
    )


def page_extraction_failures(details: DataFrame) -> DataFrame:
    """(page, element) for each required element a detail fetch lacks."""
    missing = F.when(~F.col("has_container"), F.array(F.lit("container"))).otherwise(
        F.filter(
            F.array(
                F.when(~F.col("has_gallery"), F.lit("gallery")),
                F.when(~F.col("has_price"), F.lit("price")),
                F.when(~F.col("has_tenure_block"), F.lit("tenure_block")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return details.select("page_id", F.explode(missing).alias("element"), "url", "fetched_at")


def latest_detail_pages(pages: DataFrame) -> DataFrame:
    """Per detail URL (exact), its latest fetch (fetched_at, then page_id) and the fetch count."""
    d = detail_pages(pages).select("url", "page_id", "fetched_at")
    latest = F.max(F.struct("fetched_at", "page_id")).alias("latest")
    return d.groupBy("url").agg(latest, F.count(F.lit(1)).alias("fetches")).select(
        "url", "latest.page_id", "latest.fetched_at", "fetches"
    )


def detail_price_changes(details: DataFrame, ranges: int | None = None) -> DataFrame:
    """Refetches whose price text differs from the previous fetch of the same URL.

    A heavily refetched URL is handled like a hot link: its fetches are split into ranges, so no
    task holds all of them.
    """
    fetches = details.select("url", "page_id", "fetched_at", "price_text")
    hist = with_previous(fetches, "url", ["price_text"], ["fetched_at", "page_id"], ranges)
    return hist.where(F.col("has_prev") & ~F.col("price_text").eqNullSafe(F.col("prev_price_text"))).select(
        "url", "page_id", "fetched_at", "price_text", F.col("prev_price_text").alias("previous_price_text")
    )


def area_refetch_intervals(pages: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per search area, the intervals between successive fetches of the same detail URL and their exact median in hours.

    A URL's area is the search location of its latest fetch that has one.
    """
    fetches = detail_pages(pages).select("url", "page_id", "fetched_at", "search_location")
    gaps = with_previous(fetches, "url", ["fetched_at"], ["fetched_at", "page_id"], ranges).where("has_prev")
    place = F.max(F.when(F.col("search_location").isNotNull(), F.struct("fetched_at", "page_id", "search_location")))
    areas = fetches.groupBy("url").agg(place.alias("place"), F.count(F.lit(1)).alias("rows"))
    micros = F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")
    gaps = cut_lineage(gaps.select("url", micros.alias("micros")))
    located = join_hot_keys_apart(gaps, areas, "url", "rows", gaps.count())
    located = located.select(F.struct(F.col("place.search_location").alias("area")).alias("area"), "micros")
    n = F.col("n")
    middle = values_at_ranks(located, "area", "micros", {"low": F.floor((n - 1) / 2), "high": F.floor(n / 2)})
    return middle.select(
        "area.area", n.alias("intervals"), ((F.col("low") + F.col("high")) / F.lit(2 * 3600e6)).alias("median_hours")
    )
