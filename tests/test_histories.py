"""Versions, as-of joins, the message audit and merged properties on rows made up for the test."""

import datetime as dt
import random
from itertools import groupby

import pytest

from homeledger.operators import audit, properties, sequences
from homeledger.operators.histories import as_of_join
from homeledger.schemas import PAGE_SCHEMA, STORED_FIELDS

T0 = dt.datetime(2026, 3, 1)
FIELDS = ", ".join(f"{f} {'array<string>' if f == 'pictures' else 'string'}" for f in STORED_FIELDS)
MESSAGES = f"partition int, offset long, timestamp timestamp, {FIELDS}"


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _message(minutes, link, offset=0, **fields):
    return (0, offset, _at(minutes), *[link if f == "link" else fields.get(f) for f in STORED_FIELDS])


def _history():
    r = random.Random(2)
    rows = []
    for i in range(900):
        link = "hot" if r.random() < 0.6 else f"l{r.randrange(40)}"
        price, pictures = r.choice([None, "", "1", "1", "2"]), r.choice([None, [], ["a", "b"], ["b", "a"]]) if r.random() < 0.3 else ["a"]
        rows.append(_message(r.randrange(300), link, i, price=price, pictures=pictures))
    return rows + rows[:50]


@pytest.mark.parametrize("ranges", [1, 40])
def test_versions_equal_runs_of_equal_records(spark, ranges):
    rows = _history()
    expected = set()
    unique = sorted({repr(r): r for r in rows}.values(), key=lambda r: (r[5], r[2], r[0], r[1]))
    for link, messages in groupby(unique, key=lambda r: r[5]):
        runs = [list(run) for _, run in groupby(messages, key=lambda r: r[3:])]
        for number, run in enumerate(runs):
            until = runs[number + 1][0][2] if number + 1 < len(runs) else None
            expected.add(repr((link, number + 1, run[0][6], run[0][7], len(run), run[0][2], until)))
    found = sequences.listing_versions(spark.createDataFrame(rows, MESSAGES).repartition(7), ranges)
    got = found.select("link", "version", "pictures", "price", "messages", "valid_from", "valid_to").collect()
    assert {repr(tuple(r)) for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("ranges", [1, 30])
def test_as_of_join_takes_the_latest_row_not_after(spark, ranges):
    r = random.Random(3)
    key = lambda: "hot" if r.random() < 0.5 else r.choice("abcdef")
    left = [(key(), _at(r.randrange(200)), i) for i in range(400)]
    right = [(key(), _at(r.randrange(200)), i, r.choice([None, "x"])) for i in range(300)]
    expected = {}
    for k, time, i in left:
        older = [row for row in right if row[0] == k and row[1] <= time]
        expected[i] = max(older, key=lambda row: row[1:3])[2:] if older else None
    joined = as_of_join(
        spark.createDataFrame(left, "k string, at timestamp, id int"),
        spark.createDataFrame(right, "k string, at timestamp, page int, value string"),
        "k", "at", ["page"], ranges,
    )
    assert joined.columns == ["k", "at", "id", "match"]
    assert {r["id"]: r["match"] and (r["match"]["page"], r["match"]["value"]) for r in joined.collect()} == expected


def test_audit_compares_each_message_with_the_page_before_it(spark):
    facts = ", ".join(f"{f} string" for f in audit.AUDITED_FIELDS if f not in ("pictures", "price"))
    flags = "has_container boolean, has_gallery boolean, has_price boolean, has_tenure_block boolean"
    pages = [
        # page, url, minute, price, pictures, complete
        (1, "a", 0, "£10", ["p"], True),
        (2, "a", 10, "£20", ["p"], True),
        (3, "a", 12, "£30", ["p"], False),
        (4, "a", 10, "£21", [], True),
        (5, "a?x=1", 0, "£99", ["q"], True),
    ]
    rooms = [None] * (len(audit.AUDITED_FIELDS) - 2)
    details = spark.createDataFrame(
        [(i, url, _at(m), price, pictures, *rooms, True, True, True, ok) for i, url, m, price, pictures, ok in pages],
        f"page_id long, url string, fetched_at timestamp, price_text string, pictures array<string>, {facts}, {flags}",
    )
    messages = [
        _message(0, "a", 1, price="10", pictures=["p"], tenure="Freehold"),
        _message(9, "a", 2, price="11", pictures=None),
        _message(15, "a", 3, price="21", pictures=["p"]),
        _message(15, "a", 4, price="", pictures=[]),
        _message(20, "b", 5, price="1"),
    ]
    accepted = spark.createDataFrame(messages + messages[:1], MESSAGES)
    got = {r["field"]: tuple(r)[1:] for r in audit.audit_messages_against_pages(accepted, details).collect()}
    assert list(got) == audit.AUDITED_FIELDS
    # equal, different, only on the page, only in the message
    assert got["price"] == (2, 1, 1, 0)
    assert got["pictures"] == (2, 0, 1, 1)
    assert got["tenure"] == (3, 0, 0, 1)
    assert got["bedrooms"] == (4, 0, 0, 0)


def test_a_property_takes_each_field_from_the_latest_listing_that_has_it(spark):
    messages = [
        _message(1, "b", 1, address="1 High St", price="1", tenure="Leasehold", ground_rent="£5", bedrooms="3", pictures=["p"]),
        _message(0, "b", 0, address="elsewhere", price="9"),
        _message(5, "a", 2, address="1  HIGH st", price="2", tenure="Freehold", ground_rent=None, bedrooms="", pictures=[]),
        _message(7, "c", 3, address="2 Low St", price=None, tenure="", pictures=["p"], ground_rent="£7"),
        _message(3, "alone", 4, address="", tenure=None, ground_rent="£8"),
    ]
    pages = [
        (1, "b", "", "detail", "Ambersea", _at(1)),
        (2, "c", "", "detail", "Northcliff", _at(2)),
        (3, "a", "", "detail", None, _at(9)),
        (4, "c", "", "results", "Nowhere", _at(9)),
    ]
    listings = properties.listings_with_lifetimes(spark.createDataFrame(messages, MESSAGES)).cache()
    links = properties.property_links(listings)
    assert {tuple(r) for r in links.collect()} == {("a", "a"), ("b", "a"), ("c", "a"), ("alone", "alone")}
    merged = properties.merge_properties(listings, links, spark.createDataFrame(pages, PAGE_SCHEMA))
    got = {r["property_id"]: r.asDict() for r in merged.collect()}
    one = got["a"]
    assert (one["links"], one["area"], one["first_seen"], one["last_seen"]) == (3, "Northcliff", _at(0), _at(7))
    assert (one["address"], one["price"], one["bedrooms"], one["pictures"]) == ("2 Low St", "2", "3", ["p"])
    assert (one["tenure"], one["ground_rent"]) == ("Freehold", None)
    other = got["alone"]
    assert (other["links"], other["area"], other["address"], other["tenure"], other["ground_rent"]) == (1, None, None, None, "£8")
