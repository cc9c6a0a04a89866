"""Jobs over search cards and detail fetches, on a few pages made up for the test.

The expected rows are written by hand.
"""

import datetime as dt

import pytest

from homeledger import jobs
from homeledger.plans import store
from homeledger.schemas import MESSAGE_LOG_SCHEMA, PAGE_SCHEMA, STORED_SCHEMA
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_table

PORTAL, OTHER = "https://www.homefinder.example", "https://other.example"


def _at(hour):
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)


def _card(href, address="1 High St"):
    link = f'<a href="{href}">View</a>' if href else ""
    place = f"<address>{address}</address>" if address else ""
    return f'<div class="lc-card">{link}<p class="lc-summary">Flat</p>{place}</div>'


def _results(*cards):
    return f'<div data-testid="search-results-main">{"".join(cards)}</div>'


def _detail(gallery=True, price=True, tenure=True):
    return (
        '<div class="pd-main">'
        + '<ol aria-label="Property photos"><li><source srcset="/1024/a.jpg"></li></ol>' * gallery
        + '<p class="pd-price pd-price--large">£5</p>' * price
        + '<ul class="pd-tenure"><li>Tenure: Freehold</li></ul>' * tenure
        + "</div>"
    )


@pytest.fixture(scope="module")
def folder(spark, sf001):
    root = fresh_dir(spark, "t-cards")
    pages = [
        (1, "s1", _results(_card("/d/1/"), _card("/d/2/"), _card(None)), "results", "Ambersea", _at(1)),
        (2, "s2", _results(_card("/d/1/"), _card("/d/1/?q=1", None)), "results", "Elsewhere", _at(2)),
        (3, "s3", _results(_card("/d/1/"), _card("/d/3/")), "results", None, _at(3)),
        (10, f"{OTHER}/d/1/", _detail(price=False), "detail", None, _at(4)),
        (11, f"{OTHER}/d/1/", _detail(), "detail", None, _at(5)),
        (12, f"{PORTAL}/d/1/", _detail(), "detail", None, _at(6)),
        (13, f"{PORTAL}/d/1/", _detail(gallery=False, tenure=False), "detail", None, _at(6)),
        (14, f"{PORTAL}/d/3/", "<p>Are you a robot?</p>", "detail", None, _at(7)),
    ]
    areas = [(1, "Ambersea", "ambersea", OTHER, True)]
    spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{root}/listing_pages.parquet")
    spark.createDataFrame(areas, read_table(spark, sf001, "search_areas").schema).write.parquet(f"{root}/search_areas.parquet")
    read_table(spark, sf001, "page_selectors").write.parquet(f"{root}/page_selectors.parquet")
    log = [
        (None, b'{"link":"a","price":"\xc2\xa31"}', "properties", 0, 1, _at(1)),
        (None, b'{"link":"a","price":"\xc2\xa32"}', "properties", 0, 2, _at(2)),
        (None, b'{"link":"b"}', "properties", 0, 3, _at(1)),
    ]
    spark.createDataFrame(log, MESSAGE_LOG_SCHEMA).write.parquet(f"{root}/listing_messages.parquet")
    return root


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_links_start_with_the_base_of_their_area(spark, folder):
    assert _rows(jobs.absolute_card_links(spark, folder)) == {
        (1, 0, "/d/1/", f"{OTHER}/d/1/"),
        (1, 1, "/d/2/", f"{OTHER}/d/2/"),
        (1, 2, None, None),
        (2, 0, "/d/1/", f"{PORTAL}/d/1/"),
        (2, 1, "/d/1/?q=1", f"{PORTAL}/d/1/?q=1"),
        (3, 0, "/d/1/", f"{PORTAL}/d/1/"),
        (3, 1, "/d/3/", f"{PORTAL}/d/3/"),
    }


def test_cards_lead_to_the_latest_fetch(spark, folder):
    # Fetches 12 and 13 have the same time, so the greater page id counts as later.
    found = {r[:2]: r[3] for r in _rows(jobs.join_cards_details(spark, folder))}
    assert found == {(1, 0): 11, (1, 1): None, (1, 2): None, (2, 0): 13, (2, 1): None, (3, 0): 13, (3, 1): 14}


def test_cards_without_a_fetch_are_reported(spark, folder):
    assert _rows(jobs.missing_detail_cards(spark, folder)) == {
        (1, 1, f"{OTHER}/d/2/", "Ambersea"),
        (1, 2, None, "Ambersea"),
        (2, 1, f"{PORTAL}/d/1/?q=1", "Elsewhere"),
    }


def test_missing_elements_are_named(spark, folder):
    found = {r[:2] for r in _rows(jobs.page_extraction_failures(spark, folder))}
    assert found == {(10, "price"), (13, "gallery"), (13, "tenure_block"), (14, "container")}


def test_exposure_counts_cards_pages_and_locations(spark, folder):
    rows = {r["link"]: r for r in jobs.search_exposure_per_link(spark, folder).collect()}
    assert len(rows) == 5
    twice = rows[f"{PORTAL}/d/1/"]
    assert (twice["appearances"], twice["pages"], twice["locations"]) == (2, 2, 1)
    assert [twice[c].astimezone(dt.timezone.utc) for c in ("first_seen", "last_seen")] == [_at(2), _at(3)]


def test_outcomes_per_location(spark, folder):
    assert _rows(jobs.card_outcomes_by_location(spark, folder)) == {
        ("Ambersea", "published", 1),
        ("Ambersea", "missing_detail", 1),
        ("Ambersea", "missing_element", 1),
        ("Elsewhere", "missing_element", 2),
        (None, "missing_element", 2),
    }


def test_write_time_is_the_one_given(spark, folder):
    rows = jobs.stamp_ingest_time(spark, folder, "2026-07-01 12:00:00").collect()
    stamp = dt.datetime(2026, 7, 1, 12, tzinfo=dt.timezone.utc)
    assert {(r["link"], r["price"], r["inserted_at"].astimezone(dt.timezone.utc)) for r in rows} == {("a", "2", stamp), ("b", None, stamp)}


def test_catalog_table_is_created_once_and_keeps_its_rows(spark):
    root = fresh_dir(spark, "t-catalog")
    table = f"{root.rpartition('/')[2].replace('-', '_')}.listings"
    store.ensure_catalog_table(spark, table, root)
    assert spark.table(table).count() == 0 and spark.table(table).columns == STORED_SCHEMA.fieldNames()
    spark.createDataFrame([("a",)], "link string").createOrReplaceTempView("one_listing")
    spark.sql(f"INSERT INTO {table} (link) SELECT link FROM one_listing")
    store.ensure_catalog_table(spark, table, root)
    assert [r["link"] for r in spark.table(table).collect()] == ["a"]
