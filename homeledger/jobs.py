"""Runnable jobs over a folder of input tables: one function per job, ``(spark, base_dir)``.

``base_dir`` holds the pipeline's Parquet tables (``listing_pages``, ``listing_messages``,
``listing_store``, ``model_replies``, ``search_areas``, ``page_selectors``). Jobs that write
(the consumer, producer, streaming and export jobs) keep their tables in a new folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import extract as X
from homeledger.operators import audit, enrich, groups, listings, model, properties, reports, sequences, sketches
from homeledger.operators import messages as M
from homeledger.operators.html_pass import read_selectors
from homeledger.plans import consumer, export, producer, store
from homeledger.schemas import (
    CARD_REJECT_SCHEMA,
    PUBLISHED_SCHEMA,
    STORED_FIELDS,
    TENURE_FACTS,
)
from homeledger.session import cut_lineage, fresh_dir, min_input_tasks
from homeledger.sources import keyed_store
from homeledger.sources.tables import read_messages, read_messages_stream, read_pages, read_pages_stream, read_table
from homeledger.streaming.consumer import run_stream_ingest
from homeledger.streaming.pages_to_listings import run_pages_to_listings
from homeledger.streaming.producer import run_stream_publish


# ---------------------------------------------------------------------------------------------
# Inputs


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, base_dir, min_partitions=_parallelism(spark))


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_pages(spark, base_dir)


def _selectors(spark: SparkSession, base_dir: str) -> dict:
    return read_selectors(read_table(spark, base_dir, "page_selectors"))


def _areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_areas")


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.latest_listings(_log(spark, base_dir))


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.accepted_messages(_log(spark, base_dir))


def _parallelism(spark: SparkSession) -> int | None:
    """Least number of tasks to spread inputs over, by the setting ``spark.homeledger.minInputTasks``.

    Unset, inputs keep the splits they are read in.
    """
    return min_input_tasks(spark)


def _details(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.read_detail_fields(_pages(spark, base_dir), _selectors(spark, base_dir), _parallelism(spark))


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listing_store")


# ---------------------------------------------------------------------------------------------
# Consumer: messages


def parse_listing_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.parse_listing_messages(_log(spark, base_dir))


def normalize_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.normalize_prices(_log(spark, base_dir))


def normalize_tenures(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.normalize_tenures(_log(spark, base_dir))


def require_link(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.require_link(M.parse_listing_messages(_log(spark, base_dir)))


def latest_listing_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    return _latest(spark, base_dir)


def quarantine_rejected_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every message the consumer cannot store to a rejects table; return that table."""
    root = f"{fresh_dir(spark, 'quarantine')}/rejects"
    store.ensure_rejects_table(spark, root)
    store.append_rejects(M.rejected_messages(M.classify_messages(_log(spark, base_dir))), root)
    return store.read_rejects(spark, root)


def fill_listing_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.fill_listing_defaults(_latest(spark, base_dir)).select(*STORED_FIELDS).select(
        "link", *[f for f in STORED_FIELDS if f != "link"]
    )


def stamp_ingest_time(spark: SparkSession, base_dir: str, write_time: str | None = None) -> DataFrame:
    """Current listings with the time of writing: ``write_time`` (UTC text), or the time the job runs."""
    return listings.stamp_ingest_time(_latest(spark, base_dir), write_time).select("link", "price", "inserted_at")


def encode_listing_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.encode_listing_json(_latest(spark, base_dir))


def listings_as_of(spark: SparkSession, base_dir: str, as_of: str = "2026-05-01 00:00:00") -> DataFrame:
    return listings.listings_as_of(_accepted(spark, base_dir), as_of)


# ---------------------------------------------------------------------------------------------
# Consumer: writing jobs


def ingest_listing_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "ingest")
    return consumer.ingest_listing_messages(spark, _log(spark, base_dir), f"{root}/listings", f"{root}/rejects")


def merge_messages_into_store(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "merge")
    return consumer.merge_messages_into_store(
        spark, _stored(spark, base_dir), _log(spark, base_dir), f"{root}/listings", f"{root}/rejects"
    )


def ensure_listing_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare a catalog table over an existing snapshot twice; its rows must stay as they were."""
    root = fresh_dir(spark, "ensure")
    table = f"{root.rpartition('/')[2].replace('-', '_')}.listings"
    _stored(spark, base_dir).write.parquet(f"{root}/listings")
    for _ in range(2):
        store.ensure_catalog_table(spark, table, root)
    return spark.table(table)


def stream_ingest_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-ingest")
    return run_stream_ingest(
        spark, read_messages_stream(spark, base_dir), f"{root}/listings", f"{root}/rejects", f"{root}/checkpoint"
    )


def stream_quarantine_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-rejects")
    run_stream_ingest(
        spark, read_messages_stream(spark, base_dir), f"{root}/listings", f"{root}/rejects", f"{root}/checkpoint"
    )
    return store.read_rejects(spark, f"{root}/rejects")


def stream_replay_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill a table with one run, then replay the whole log into it with a new checkpoint."""
    root = fresh_dir(spark, "stream-replay")
    table, rejects = f"{root}/listings", f"{root}/rejects"
    consumer.ingest_listing_messages(spark, _log(spark, base_dir), table, rejects)
    return run_stream_ingest(spark, read_messages_stream(spark, base_dir), table, rejects, f"{root}/checkpoint-replay")


def export_listings_to_keyed_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the consumer's table to a keyed store twice (a retry) and read the store back."""
    root = fresh_dir(spark, "export")
    table = consumer.ingest_listing_messages(spark, _log(spark, base_dir), f"{root}/listings", f"{root}/rejects")
    path = f"{root}/keyed-store.sqlite".removeprefix("file:")
    connect = keyed_store.sqlite_connector(path)
    refusals = f"{root}/export_rejects"
    store.ensure_keyed_rows(spark, refusals, export.EXPORT_REJECT_SCHEMA)
    for _ in range(2):
        store.append_rows(export.export_listings(table, connect), refusals, export.EXPORT_REJECT_SCHEMA)
    return keyed_store.read_sqlite_store(spark, path)


# ---------------------------------------------------------------------------------------------
# Consumer: reports over current listings


def listings_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listings_per_area(_latest(spark, base_dir), _pages(spark, base_dir))


def price_per_bedroom_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_per_bedroom_by_area(_latest(spark, base_dir), _pages(spark, base_dir))


def top_priced_listings_per_area(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return reports.top_priced_listings_per_area(_latest(spark, base_dir), _pages(spark, base_dir), k)


def price_stats_by_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.price_stats_by_bedrooms(_latest(spark, base_dir))


def listing_counts_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listing_counts_by_tenure(_latest(spark, base_dir))


def tax_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tax_band_distribution(_latest(spark, base_dir))


def short_lease_listings(spark: SparkSession, base_dir: str, threshold: int = 80) -> DataFrame:
    return reports.short_lease_listings(_latest(spark, base_dir), threshold)


def leasehold_costs_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.leasehold_costs_by_tenure(_latest(spark, base_dir))


def room_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.room_mix(_latest(spark, base_dir))


def stale_listings(spark: SparkSession, base_dir: str, cutoff: str = "2026-06-01 00:00:00") -> DataFrame:
    return reports.stale_listings(_latest(spark, base_dir), cutoff)


def relisted_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.relisted_addresses(_latest(spark, base_dir))


def shared_pictures_across_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.shared_pictures_across_links(_latest(spark, base_dir))


def listing_field_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listing_field_completeness(_latest(spark, base_dir))


def store_vs_log_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.store_vs_log_diff(_stored(spark, base_dir), _latest(spark, base_dir))


def picture_linked_listing_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return groups.picture_linked_listing_groups(_latest(spark, base_dir))


def approx_price_quantiles_by_bedrooms(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_price_quantiles_by_bedrooms(_latest(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Consumer: reports over the message log


def daily_message_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_message_volume(_log(spark, base_dir))


def top_republished_links(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return reports.top_republished_links(_log(spark, base_dir), k)


def duplicate_message_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.duplicate_message_deliveries(_log(spark, base_dir))


def offset_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.offset_gap_report(_log(spark, base_dir))


def new_listings_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.new_listings_per_day(_accepted(spark, base_dir))


def approx_distinct_links_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_links_per_day(_accepted(spark, base_dir))


def approx_top_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_links(_accepted(spark, base_dir))


def listing_lifetimes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listing_lifetimes(_accepted(spark, base_dir))


def price_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.price_change_summary(_log(spark, base_dir))


def area_month_price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.area_month_price_summary(_latest(spark, base_dir), _pages(spark, base_dir))


def listing_price_index_by_area_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.listing_price_index_by_area_month(_latest(spark, base_dir), _pages(spark, base_dir))


def weekly_area_supply(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weekly_area_supply(_accepted(spark, base_dir), _pages(spark, base_dir))


def days_to_first_price_cut(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.days_to_first_price_cut(_log(spark, base_dir))


def relisting_price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.relisting_price_change(_accepted(spark, base_dir))


def floor_plan_coverage_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.floor_plan_coverage_by_area(
        _latest(spark, base_dir), _pages(spark, base_dir), _details(spark, base_dir)
    )


def price_history_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.price_history_per_link(_log(spark, base_dir))


def daily_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.daily_price_changes(_log(spark, base_dir))


def listing_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.listing_change_events(_log(spark, base_dir))


def price_drop_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.price_drop_alerts(_log(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return sequences.late_messages(_log(spark, base_dir))


def build_listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the table of all versions of every listing with their periods of validity; return it."""
    table = f"{fresh_dir(spark, 'history')}/listing_history"
    sequences.listing_versions(_accepted(spark, base_dir)).write.parquet(table)
    return spark.read.parquet(table)


def audit_messages_against_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field, how often published messages agree with the page they were made from."""
    return audit.audit_messages_against_pages(_accepted(spark, base_dir), _details(spark, base_dir))


def build_property_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one merged record per property, and the property of every link; return the records."""
    root = fresh_dir(spark, "properties")
    current = cut_lineage(properties.listings_with_lifetimes(_accepted(spark, base_dir)))
    properties.property_links(current).write.parquet(f"{root}/property_links")
    links = spark.read.parquet(f"{root}/property_links")
    properties.merge_properties(current, links, _pages(spark, base_dir)).write.parquet(f"{root}/properties")
    return spark.read.parquet(f"{root}/properties")


def compare_property_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each property's price against the median of its peers in the same area."""
    return properties.compare_property_prices(build_property_table(spark, base_dir))


def area_refetch_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search area, how often detail pages are fetched again."""
    return X.area_refetch_intervals(_pages(spark, base_dir))


def plan_detail_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the list of detail pages to fetch next; return it."""
    table = f"{fresh_dir(spark, 'fetch-plan')}/detail_fetches"
    cards, pages = _all_card_links(spark, base_dir), _pages(spark, base_dir)
    producer.plan_detail_fetches(cards, pages, _selectors(spark, base_dir), _parallelism(spark)).write.parquet(table)
    return spark.read.parquet(table)


def enrich_current_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write current listings completed with model values and floor plans; return them."""
    table = f"{fresh_dir(spark, 'enriched')}/listings"
    replies = read_table(spark, base_dir, "model_replies")
    enrich.enrich_listings(_latest(spark, base_dir), replies, _details(spark, base_dir)).write.parquet(table)
    return spark.read.parquet(table)


# ---------------------------------------------------------------------------------------------
# Model replies


def parse_model_replies(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.parse_model_replies(read_table(spark, base_dir, "model_replies"))


def model_reply_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.model_reply_failure_rates(read_table(spark, base_dir, "model_replies"))


def model_rule_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return model.model_rule_agreement(read_table(spark, base_dir, "model_replies"), _latest(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Producer: page extraction


def extract_result_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_result_cards(_pages(spark, base_dir), _selectors(spark, base_dir), _parallelism(spark))


def first_cards_per_page(spark: SparkSession, base_dir: str, n: int = 1) -> DataFrame:
    return X.first_cards_per_page(extract_result_cards(spark, base_dir), n)


def filter_location_pages(spark: SparkSession, base_dir: str, location: str = producer.DEFAULT_LOCATION) -> DataFrame:
    return producer.filter_location_pages(_pages(spark, base_dir), location).select(
        "page_id", "url", "search_location", "fetched_at"
    )


def _all_card_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return producer.card_links(
        _pages(spark, base_dir), _areas(spark, base_dir), _selectors(spark, base_dir), None, None, _parallelism(spark)
    )


def absolute_card_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _all_card_links(spark, base_dir).select("page_id", "pos", "href", "link")


def join_cards_details(spark: SparkSession, base_dir: str) -> DataFrame:
    cards = _all_card_links(spark, base_dir)
    return producer.join_cards_details(cards, _pages(spark, base_dir)).select("page_id", "pos", "link", "detail_page_id")


def missing_detail_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    cards = producer.join_cards_details(_all_card_links(spark, base_dir), _pages(spark, base_dir))
    return cards.where(F.col("detail_page_id").isNull()).select("page_id", "pos", "link", "search_location")


def search_exposure_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    cards = _all_card_links(spark, base_dir).where(F.col("link").isNotNull())
    return cards.groupBy("link").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.countDistinct("page_id").alias("pages"),
        F.countDistinct("search_location").alias("locations"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def card_outcomes_by_location(spark: SparkSession, base_dir: str) -> DataFrame:
    records = producer.listing_records(
        _pages(spark, base_dir), _areas(spark, base_dir), _selectors(spark, base_dir), None, None,
        min_partitions=_parallelism(spark),
    )
    return records.groupBy("search_location", "outcome").agg(F.count(F.lit(1)).alias("cards"))


def latest_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.latest_detail_pages(_pages(spark, base_dir))


def extract_gallery_pictures(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "pictures")


def extract_price_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "price_text")


def extract_room_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "bedrooms", "bathrooms", "receptions")


def extract_tenure_block(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "tenure_text")


def extract_tenure_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).where(F.col("tenure_text").isNotNull()).select("page_id", *TENURE_FACTS)


def clean_detail_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "text")


def extract_floor_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    return _details(spark, base_dir).select("page_id", "floor_plans")


def extract_detail_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.extract_detail_records(_details(spark, base_dir))


def page_extraction_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.page_extraction_failures(_details(spark, base_dir))


def detail_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return X.detail_price_changes(_details(spark, base_dir))


def daily_page_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_page_fetches(_pages(spark, base_dir))


def unmatched_search_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.unmatched_search_locations(_pages(spark, base_dir), _areas(spark, base_dir))


# ---------------------------------------------------------------------------------------------
# Producer: writing jobs


def publish_listing_messages(
    spark: SparkSession, base_dir: str, location: str = producer.DEFAULT_LOCATION, n: int | None = None
) -> DataFrame:
    return producer.publish_listing_messages(
        spark, _pages(spark, base_dir), _areas(spark, base_dir), _selectors(spark, base_dir),
        fresh_dir(spark, "publish"), location, n, min_partitions=_parallelism(spark),
    )


def pages_to_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages straight to the cleaned listing table; card rejects and the table are written."""
    root = fresh_dir(spark, "pages-to-listings")
    records = cut_lineage(
        producer.listing_records(
            _pages(spark, base_dir), _areas(spark, base_dir), _selectors(spark, base_dir),
            min_partitions=_parallelism(spark),
        )
    )
    store.ensure_rejects_table(spark, f"{root}/card_rejects", CARD_REJECT_SCHEMA)
    store.append_rejects(producer.card_rejects(records), f"{root}/card_rejects", schema=CARD_REJECT_SCHEMA)
    table = producer.pages_to_listings(records)
    store.ensure_listing_table(spark, f"{root}/listings")
    positioned = table.join(
        records.where(F.col("outcome") == "published").select("link", "fetched_at").groupBy("link").agg(
            F.max("fetched_at").alias("timestamp")
        ),
        "link",
    ).withColumns({"partition": F.lit(None).cast("int"), "offset": F.lit(None).cast("bigint")})
    store.upsert_latest(positioned, f"{root}/listings")
    return store.current_listings(spark, f"{root}/listings").select(*STORED_FIELDS)


def stream_pages_to_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream-publish")
    out = run_stream_publish(
        spark,
        read_pages_stream(spark, base_dir),
        _pages(spark, base_dir),
        _areas(spark, base_dir),
        _selectors(spark, base_dir),
        root,
        f"{root}/checkpoint",
    )
    return out.select(*PUBLISHED_SCHEMA.fieldNames())


def stream_pages_to_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Results pages of all active areas to published messages to the listing table, as two chained streams."""
    return run_pages_to_listings(
        spark, read_pages_stream(spark, base_dir), _pages(spark, base_dir), _areas(spark, base_dir),
        _selectors(spark, base_dir), fresh_dir(spark, "stream-pages-to-listings"),
    )


def area_days_on_market(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.area_days_on_market(_accepted(spark, base_dir), _pages(spark, base_dir))


def area_price_cut_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    accepted = cut_lineage(_accepted(spark, base_dir).select("link", *M.ORDER_FIELDS, "price"))
    latest = M.latest_by(accepted, "link", M.order_desc())
    return reports.area_price_cut_rate(latest, sequences.first_price_cuts(accepted), _pages(spark, base_dir))


def tenure_price_gap_by_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tenure_price_gap_by_area(_latest(spark, base_dir), _pages(spark, base_dir))


def area_bedroom_price_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.area_bedroom_price_ladder(_latest(spark, base_dir), _pages(spark, base_dir))


def service_charge_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.service_charge_per_area(_latest(spark, base_dir), _pages(spark, base_dir))
