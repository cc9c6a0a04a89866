"""Payloads and pages that are nearly well-formed. All texts are made up for these tests."""

import datetime

import pytest

from homeledger.operators import messages as M
from homeledger.operators.html_pass import parse_html, raw_text
from homeledger.schemas import MESSAGE_LOG_SCHEMA


def _decoded(spark, payload):
    row = (None, payload.encode(), "properties", 0, 1, datetime.datetime(2026, 3, 1))
    return M.decode_messages(spark.createDataFrame([row], MESSAGE_LOG_SCHEMA)).first()


@pytest.mark.parametrize(
    "payload",
    ["{'link':'a'}", '{"link":"a"} {"link":"b"}', '{"link":"a"},{"link":"b"}', '{"link":"a"} junk }', '{"link":NaN}', "null", "[{}]", "", '{"link":"a"},{}],[{}', '{3:1.5}', '{3 :1.5}', '{"link":1.5 2}', '{"link":01.5}', '{"link":+1.5}', '{"link":1.}'],
)
def test_text_that_is_not_one_object_is_refused(spark, payload):
    assert not _decoded(spark, payload)["is_object"]


@pytest.mark.parametrize(
    ("pictures", "expected"),
    [("[1,2]", None), ('["x",null]', None), ("[1.50]", None), ('"x"', None), (r'"[\"x\"]"', None), (r'"\n\u005b\"x\"]"', None), ("[]", []), ('["x", "a\\"],[\\\\"]', ["x", 'a"],[\\'])],
)
def test_pictures_are_a_list_of_strings_or_nothing(spark, pictures, expected):
    got = _decoded(spark, f' {{"link": "a", "pictures": {pictures}}}\n')
    assert got["is_object"] and got["link"] == "a" and got["pictures"] == expected


@pytest.mark.parametrize(
    ("value", "text"),
    [
        ("3.10", "3.10"), ("1E5", "1E5"), ("-0", "-0"), ("3", "3"), ("1.5e-7 ", "1.5e-7"), ("true", "true"), ("null", None),
        ('{"a":3.10,"b":["1.50",2.50]}', '{"a":3.10,"b":["1.50",2.50]}'), ('{"a":"[x","b":1.0}', '{"a":"[x","b":1.0}'),
        (r'"say \": 1.50, [2.50]\""', 'say ": 1.50, [2.50]"'), (r'"[2.50]"', "[2.50]"), (r'"\u00013.10"', "\x013.10"),
    ],
)
def test_values_keep_their_exact_json_text(spark, value, text):
    got = _decoded(spark, f'{{"address:":1.0,"price":{value},"link":"a: 1.50","bedrooms":2.0}}')
    assert got["is_object"] and got["price"] == text and got["link"] == "a: 1.50"


def test_prices_of_exact_numbers_keep_all_digits(spark):
    rows = [(None, p, "properties", 0, i, datetime.datetime(2026, 3, 1)) for i, p in enumerate([b'{"price":3.10}', b'{"price":1E5}'])]
    parsed = M.parse_listing_messages(spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA))
    assert [r["price"] for r in parsed.orderBy("offset").collect()] == ["310", "15"]


def _find(root, tag):
    return [raw_text(el) for el in _walk(root) if el.tag == tag]


def _walk(node):
    for child in node.children:
        if not isinstance(child, str):
            yield child
            yield from _walk(child)


def test_list_items_and_paragraphs_end_where_html_implies_it():
    assert _find(parse_html("<ul><li>3 beds<li>2 baths</ul>"), "li") == ["3 beds", "2 baths"]
    assert _find(parse_html("<p>£5<p>Guide price<div>x</div>"), "p") == ["£5", "Guide price"]
    assert _find(parse_html("<ul><li>a<ul><li>b</ul>c<li>d</ul>"), "li") == ["abc", "b", "d"]
