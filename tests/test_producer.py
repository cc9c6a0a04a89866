"""The producer: every selected card ends as one record or one reject, and messages decode back."""

import pytest
from pyspark.sql import functions as F

from homeledger.operators import messages as M
from homeledger.operators.extract import read_detail_fields
from homeledger.operators.html_pass import read_selectors
from homeledger.plans import producer, store
from homeledger.schemas import STORED_FIELDS
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_pages, read_pages_stream, read_table
from homeledger.streaming.producer import run_stream_publish
from tests.helpers import bag


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    pages = read_pages(spark, sf001)
    areas = read_table(spark, sf001, "search_areas")
    selectors = read_selectors(read_table(spark, sf001, "page_selectors"))
    details = read_detail_fields(pages, selectors, 8).cache()
    return pages, areas, selectors, details


def test_every_card_is_one_record_or_one_reject(spark, inputs):
    pages, areas, selectors, details = inputs
    records = producer.listing_records(pages, areas, selectors, None, None, details).cache()
    cards = producer.card_links(pages, areas, selectors)
    assert records.count() == cards.count() == records.select("page_id", "pos").distinct().count()
    outcomes = {r["outcome"] for r in records.select("outcome").distinct().collect()}
    assert outcomes <= {"published", "missing_element", "missing_detail"} and "published" in outcomes


def test_first_cards_and_location(spark, inputs):
    pages, areas, selectors, details = inputs
    first = producer.card_links(pages, areas, selectors, "Ambersea", 1)
    assert first.where("pos > 0").count() == 0
    assert first.where(F.col("search_location") != "Ambersea").count() == 0
    assert first.count() == producer.filter_location_pages(pages, "Ambersea").count()


def test_published_messages_decode_to_the_records(spark, inputs):
    pages, areas, selectors, details = inputs
    out = fresh_dir(spark, "t-publish")
    rows = producer.publish_listing_messages(spark, pages, areas, selectors, out)
    msgs = spark.read.parquet(f"{out}/messages").select(
        "key", "value", "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    back = M.raw_listing_messages(msgs).select(*STORED_FIELDS)
    assert bag(back.collect()) == bag(rows.select(*STORED_FIELDS).collect())
    rejects = store.read_card_rejects(spark, f"{out}/card_rejects")
    all_cards = producer.card_links(pages, areas, selectors, "Ambersea")
    assert rows.count() + rejects.count() == all_cards.count()


def test_pages_to_listings_has_one_row_per_link(spark, inputs):
    pages, areas, selectors, details = inputs
    records = producer.listing_records(pages, areas, selectors, details=details)
    table = producer.pages_to_listings(records)
    assert table.count() == table.select("link").distinct().count() > 0
    assert table.where(F.col("price").rlike("[^0-9]")).count() == 0


def test_stream_publish_equals_batch(spark, inputs, sf001):
    pages, areas, selectors, details = inputs
    root = fresh_dir(spark, "t-stream-publish")
    streamed = run_stream_publish(spark, read_pages_stream(spark, sf001), pages, areas, selectors, root, f"{root}/cp")
    batch = producer.published(producer.listing_records(pages, areas, selectors, details=details))
    assert bag(streamed.collect()) == bag(batch.collect())
