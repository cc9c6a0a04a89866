"""Medians without the own price, refetch intervals, the fetch plan and filled gaps, on rows made up for the test."""

import datetime as dt
import json
import random
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from homeledger import jobs
from homeledger.operators import enrich, extract, properties
from homeledger.operators.ranks import values_at_ranks
from homeledger.schemas import LISTING_SCHEMA, PAGE_SCHEMA, STORED_FIELDS
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_table
from tests.test_card_jobs import _card, _detail, _results

T0 = dt.datetime(2026, 3, 1)
PORTAL = "https://www.homefinder.example"


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_peer_medians_equal_leaving_each_row_out(spark):
    r = random.Random(1)
    rows = [(f"p{i}", r.choice(["A", "B", None]), r.choice(["1", "2", "10", None]), r.choice(["", None, "0", "5", "7", "70000", "9" * 17, str(r.randrange(10**6))])) for i in range(400)]
    rows += [("solo", "C", "1", "5"), ("zero1", "D", "1", "0"), ("zero2", "D", "1", "0")]
    groups = defaultdict(list)
    for name, area, beds, price in rows:
        if area and beds and price:
            groups[area, beds].append((name, int(price)))
    expected = {}
    for (area, beds), members in groups.items():
        for name, price in members:
            peers = [p for other, p in members if other != name]
            middle = float(median(peers)) if peers else None
            expected[name] = (area, beds, price, len(peers), middle, price / middle if middle else None)
    got = properties.compare_property_prices(spark.createDataFrame(rows, "property_id string, area string, bedrooms string, price string"))
    assert {row[0]: tuple(row)[1:] for row in got.collect()} == expected


def test_ranks_outside_a_group_give_null(spark):
    df = spark.createDataFrame([(1, 5), (1, 2**59), (2, 7)], "g int, v long")
    got = values_at_ranks(df, "g", "v", {"first": F.lit(0), "second": F.lit(1), "none": F.col("n")})
    assert {tuple(r) for r in got.collect()} == {(1, 2, 5, 2**59, None), (2, 1, 7, None, None)}


def test_refetch_intervals_belong_to_the_latest_known_area(spark):
    pages = [
        (1, "a", "", "detail", "Ambersea", _at(0)),
        (2, "a", "", "detail", "Northcliff", _at(3)),
        (3, "a", "", "detail", None, _at(4)),
        (4, "b", "", "detail", "Northcliff", _at(0)),
        (5, "b", "", "detail", "Northcliff", _at(0)),
        (6, "b", "", "detail", "Northcliff", _at(8)),
        (7, "c", "", "detail", "Ambersea", _at(1)),
        (8, "d", "", "detail", None, _at(1)),
        (9, "d", "", "detail", None, _at(2.5)),
        (10, "d", "", "results", "Ambersea", _at(3)),
    ]
    frame = spark.createDataFrame(pages, PAGE_SCHEMA)
    for ranges in (1, 20):
        got = {tuple(r) for r in extract.area_refetch_intervals(frame, ranges).collect()}
        assert got == {("Northcliff", 4, 2.0), (None, 1, 1.5)}


def test_fetch_plan_is_empty_once_all_is_up_to_date(spark, sf001):
    def plan(pages):
        root = fresh_dir(spark, "t-plan")
        spark.createDataFrame(pages, PAGE_SCHEMA).write.parquet(f"{root}/listing_pages.parquet")
        for table in ("search_areas", "page_selectors"):
            read_table(spark, sf001, table).write.parquet(f"{root}/{table}.parquet")
        return {tuple(r) for r in jobs.plan_detail_fetches(spark, root).collect()}

    pages = [
        (1, "s1", _results(_card("/d/1/"), _card("/d/2/"), _card("/d/3/"), _card("/d/4/"), _card(None)), "results", "Elsewhere", _at(1)),
        (2, "s2", _results(_card("/d/1/"), _card("/d/4/")), "results", "Elsewhere", _at(5)),
        (11, f"{PORTAL}/d/1/", _detail(), "detail", None, _at(2)),
        (12, f"{PORTAL}/d/2/", _detail(), "detail", None, _at(2)),
        (13, f"{PORTAL}/d/2/", "<p>Are you a robot?</p>", "detail", None, _at(3)),
        (14, f"{PORTAL}/d/4/", _detail(), "detail", None, _at(5)),
    ]
    assert plan(pages) == {
        (f"{PORTAL}/d/1/", "outdated", _at(5), _at(2)),
        (f"{PORTAL}/d/2/", "incomplete", _at(1), _at(3)),
        (f"{PORTAL}/d/3/", "never_fetched", _at(1), None),
    }
    assert plan(pages + [(20 + i, f"{PORTAL}/d/{i}/", _detail(), "detail", None, _at(6)) for i in (1, 2, 3)]) == set()


def test_gaps_are_filled_from_the_latest_usable_model_value(spark):
    listing = lambda link, **values: tuple(link if f == "link" else values.get(f) for f in STORED_FIELDS)
    listings = spark.createDataFrame([listing("a", price="", address="1 High St", tenure=None), listing("b", price="5")], LISTING_SCHEMA)
    reply = lambda **values: json.dumps(values)
    replies = [
        (1, "a", "", reply(price="£10", address="other", tenure="FreeholdCouncil", **{"EPC Rating": "C"}), "m", _at(1)),
        (2, "a", "", reply(price="£20", bedrooms=3, tenure=""), "m", _at(2)),
        (3, "a", "", reply(price="POA"), "m", _at(3)),
        (4, "a", "", "sorry, price £99", "m", _at(4)),
        (5, "c", "", reply(price="1"), "m", _at(4)),
    ]
    frame = spark.createDataFrame(replies, "reply_id long, link string, input_text string, reply string, model string, replied_at timestamp")
    details = spark.createDataFrame(
        [(1, "a", _at(1), True, ["old"]), (2, "a", _at(2), True, ["plan"]), (3, "a", _at(3), False, [])],
        "page_id long, url string, fetched_at timestamp, has_container boolean, floor_plans array<string>",
    )
    got = {r["link"]: r for r in enrich.enrich_listings(listings, frame, details).collect()}
    a, b = got["a"], got["b"]
    assert set(got) == {"a", "b"}
    assert (a["address"], a["price"], a["bedrooms"], a["bathrooms"], a["tenure"], a["epc_rating"]) == ("1 High St", "20", "3", None, "Freehold", "C")
    assert a["filled_fields"] == ["price", "bedrooms", "tenure"] and a["floor_plans"] == ["plan"]
    assert (b["price"], b["filled_fields"], b["floor_plans"], b["epc_rating"]) == ("5", [], None, None)
