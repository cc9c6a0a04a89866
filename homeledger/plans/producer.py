"""The producer job: fetched results and detail pages in, listing records and messages out.

Cards come from the results pages of one search location; each card follows its link to the
latest fetch of that detail page. Both page kinds go through the Arrow pass once, before any
join, so only narrow extracted rows are shuffled, never HTML.

A card becomes a listing record when it has address, description and href and its detail page
has the listing container, gallery, price and tenure list. Other cards are rejected with reason
``missing_element`` or ``missing_detail``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.json import encode_record
from homeledger.functions.text import DEFAULT_BASE_URL, absolute_link
from homeledger.operators.extract import (
    first_cards_per_page,
    is_complete,
    latest_detail_pages,
    read_detail_fields,
    result_cards,
    results_pages,
)
from homeledger.operators.html_pass import read_page_parts
from homeledger.operators.messages import clean_fields, latest_by
from homeledger.plans import store
from homeledger.schemas import (
    CARD_REJECT_SCHEMA,
    MISSING_DETAIL,
    MISSING_ELEMENT,
    STORED_FIELDS,
    TENURE_FACTS,
)
from homeledger.session import cut_lineage

DEFAULT_LOCATION = "Ambersea"
LOG_PARTITIONS = 6
# More than any results page has; places on a page follow each other in message offsets.
MAX_CARDS = 100_000


def filter_location_pages(pages: DataFrame, location: str | None = DEFAULT_LOCATION) -> DataFrame:
    """Results pages fetched for ``location``, compared exactly (None keeps every location)."""
    results = results_pages(pages)
    return results if location is None else results.where(F.col("search_location") == location)


def area_bases(areas: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """(name, base_url) of the configured search areas, broadcast after a size check."""
    bases = areas.select("name", "base_url").dropDuplicates(["name"])
    n = bases.count()
    return F.broadcast(bases) if n <= max_rows else bases


def absolute_card_links(cards: DataFrame, areas: DataFrame) -> DataFrame:
    """Cards with ``link``: their area's base URL (default portal root) followed by the href."""
    bases = area_bases(areas)
    joined = cards.join(bases, cards["search_location"] == bases["name"], "left")
    base = F.coalesce(F.col("base_url"), F.lit(DEFAULT_BASE_URL))
    return joined.withColumn("link", absolute_link(base, F.col("href"))).drop("name", "base_url")


def card_links(
    pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    location: str | None = None,
    n: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Cards of the selected results pages with their absolute links."""
    results = filter_location_pages(pages, location).drop("url")
    cards = first_cards_per_page(result_cards(read_page_parts(results, selectors, min_partitions)), n)
    return absolute_card_links(cards, areas)


def join_cards_details(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Cards with ``detail_page_id``: the latest fetch of the detail page whose url is the link."""
    latest = latest_detail_pages(pages).select(F.col("url"), F.col("page_id").alias("detail_page_id"))
    return cards.join(latest, cards["link"] == latest["url"], "left").drop("url")


def card_outcomes(cards_with_details: DataFrame, details: DataFrame) -> DataFrame:
    """Cards with their detail fields and ``outcome``: 'published' or a reject reason."""
    d = details.select(
        F.col("page_id").alias("detail_page_id"),
        is_complete().alias("_complete"),
        "pictures", F.col("price_text").alias("price"), "bedrooms", "bathrooms", "receptions", *TENURE_FACTS,
    )
    # Cards without a detail page match nothing. A second key spreads them over all tasks.
    page = F.col("detail_page_id")
    spread = F.when(page.isNull(), F.xxhash64("page_id", "pos")).otherwise(F.xxhash64(page))
    j = cards_with_details.withColumn("_spread", spread).join(
        d.withColumn("_spread", F.xxhash64(page)), ["detail_page_id", "_spread"], "left"
    ).drop("_spread")
    card_ok = F.col("address").isNotNull() & F.col("description").isNotNull() & F.col("href").isNotNull()
    outcome = (
        F.when(~card_ok, F.lit(MISSING_ELEMENT))
        .when(F.col("detail_page_id").isNull(), F.lit(MISSING_DETAIL))
        .when(~F.coalesce(F.col("_complete"), F.lit(False)), F.lit(MISSING_ELEMENT))
        .otherwise(F.lit("published"))
    )
    return j.withColumn("outcome", outcome).drop("_complete")


def plan_detail_fetches(
    cards: DataFrame, pages: DataFrame, selectors: dict, min_partitions: int | None = None
) -> DataFrame:
    """(link, reason, last_seen, last_fetched) of every listed link whose detail page has to be fetched.

    ``cards`` have their absolute link and the fetch time of their results page. The reason is never_fetched,
    incomplete (the latest fetch lacks an element that a record needs) or outdated (the link was seen since).
    Once every link has a complete fetch no older than its last sight, there are no rows.
    """
    seen = cards.where("link IS NOT NULL").groupBy("link").agg(F.max("fetched_at").alias("last_seen"))
    latest = latest_detail_pages(pages).select(F.col("url").alias("link"), "page_id", F.col("fetched_at").alias("last_fetched"))
    seen = cut_lineage(seen.join(latest, "link", "left"))
    wanted = seen.select("page_id").where("page_id IS NOT NULL")
    details = read_detail_fields(pages.join(wanted, "page_id", "left_semi"), selectors, min_partitions)
    reason = (
        F.when(F.col("page_id").isNull(), "never_fetched")
        .when(~F.col("complete"), "incomplete")
        .when(F.col("last_seen") > F.col("last_fetched"), "outdated")
    )
    joined = seen.join(details.select("page_id", is_complete().alias("complete")), "page_id", "left")
    return joined.select("link", reason.alias("reason"), "last_seen", "last_fetched").where("reason IS NOT NULL")


def listing_records(
    pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    location: str | None = DEFAULT_LOCATION,
    n: int | None = None,
    details: DataFrame | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Every selected card with ``outcome`` and, when published, its raw listing fields.

    Unless ``details`` are given, only the detail pages that the selected cards lead to are parsed.
    """
    cards = join_cards_details(card_links(pages, areas, selectors, location, n, min_partitions), pages)
    if details is None:
        cards = cut_lineage(cards)
        wanted = cards.select(F.col("detail_page_id").alias("page_id")).where("page_id IS NOT NULL").distinct()
        details = read_detail_fields(pages.join(wanted, "page_id", "left_semi"), selectors, min_partitions)
    return card_outcomes(cards, details)


def published(records: DataFrame) -> DataFrame:
    return records.where(F.col("outcome") == "published").select("page_id", "pos", *STORED_FIELDS)


def card_rejects(records: DataFrame) -> DataFrame:
    return records.where(F.col("outcome") != "published").select(
        "page_id", "pos", "link", "search_location", F.col("outcome").alias("reason")
    )


def message_rows(listings: DataFrame, topic: str = "properties", *keep: str) -> DataFrame:
    """Kafka-shaped rows: key = link bytes, value = UTF-8 JSON under the wire key names, and the columns ``keep``."""
    value = encode_record({f: F.col(f) for f in STORED_FIELDS})
    return listings.select(
        F.col("link").cast("binary").alias("key"), value.cast("binary").alias("value"), F.lit(topic).alias("topic"), *keep
    )


def positioned_messages(listings: DataFrame, topic: str = "properties", partitions: int = LOG_PARTITIONS) -> DataFrame:
    """:func:`message_rows` as rows of a stored log, with a place that depends on the card alone.

    ``listings`` also has fetched_at, page_id and pos. All messages of a link are in one partition. Time and
    offset grow with the results page's fetch time, its id and the card's place on it, so the latest message of
    a link is that of its latest card, however cards are grouped into writes.
    """
    place = F.struct(
        F.pmod(F.hash("link"), F.lit(partitions)).alias("partition"),
        (F.col("page_id") * MAX_CARDS + F.col("pos")).alias("offset"),
        F.col("fetched_at").alias("timestamp"),
    )
    messages = message_rows(listings.withColumn("_place", place), topic, "_place")
    return messages.select("key", "value", "topic", "_place.*")


def write_messages(messages: DataFrame, target: str, kafka_servers: str | None = None, topic: str = "properties") -> None:
    """Publish messages to Kafka when ``kafka_servers`` is given, else append them as Parquet."""
    if kafka_servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        messages.write.mode("append").parquet(target)


def publish_listing_messages(
    spark: SparkSession,
    pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    out_root: str,
    location: str | None = DEFAULT_LOCATION,
    n: int | None = None,
    kafka_servers: str | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Producer: publish one message per complete card, record card rejects; return records.

    Records are computed once, for the two writes and the returned view. The returned rows keep the
    card's (page_id, pos) so a run can be checked against its messages.
    """
    records = cut_lineage(listing_records(pages, areas, selectors, location, n, min_partitions=min_partitions))
    rows = published(records)
    write_messages(message_rows(rows), f"{out_root}/messages", kafka_servers)
    store.ensure_rejects_table(spark, f"{out_root}/card_rejects", CARD_REJECT_SCHEMA)
    store.append_rejects(card_rejects(records), f"{out_root}/card_rejects", schema=CARD_REJECT_SCHEMA)
    return rows


def pages_to_listings(records: DataFrame) -> DataFrame:
    """Published records cleaned as the consumer does, reduced to one row per link.

    The row kept for a link is the one whose results page has the latest fetched_at, then the
    greatest page_id, then the greatest position.
    """
    rows = clean_fields(records.where(F.col("outcome") == "published")).where(F.col("link") != "")
    order = [F.col("fetched_at").desc(), F.col("page_id").desc(), F.col("pos").desc()]
    return latest_by(rows, "link", order).select(*STORED_FIELDS)
