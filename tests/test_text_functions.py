"""Column functions on worked cases: price and tenure cleaning, tenure facts, image sources."""

import pytest
from pyspark.sql import functions as F

from homeledger.functions.tenure import TENURE_PATTERNS, tenure_facts
from homeledger.functions.text import (
    address_key,
    digits_only,
    first_token,
    lease_years,
    money_amount,
    price_value,
    repair_tenure,
)

NBSP = "\u00a0"

PRICES = [
    ("£1,250,000", "1250000"),
    ("POA", ""),
    ("£1,200.50", "120050"),
    ("£400,000 - £450,000", "400000450000"),
    ("£" + NBSP + "359,000", "359000"),
    ("٣٤", ""),  # Arabic-Indic digits are not ASCII digits
    ("007", "007"),
    (None, None),
]

TENURES = [
    ("FreeholdCouncil", "Freehold"),
    ("Share of Freehold", "Freehold"),
    ("freehold", "freehold"),
    ("LeaseholdCouncil", "LeaseholdCouncil"),
    ("Share", "Share"),
    ("", ""),
    (None, None),
]

# Tenure list texts and the six facts they give: tenure, lease, service charge, band, rent, review.
FACTS = [
    (
        "Tenure: Leasehold (125 years)\nService charge: £2,400 per year\nCouncil tax band: D\n"
        "Ground rent: £250\nGround rent date of next review: Jan 2030",
        ("Leasehold", "125", "£2,400 per year", "D", "£250", "Jan 2030"),
    ),
    ("TenureFreeholdCouncil tax bandE", ("FreeholdCouncil", "", "", "E", "", "")),
    ("Tenure: Share of freehold (1 year)", ("Share", "", "", "", "", "")),
    ("TENURE leasehold (99years) council tax band c", ("leasehold", "99", "", "c", "", "")),
    ("Service charge: £1,200.50 per year", ("", "", "£1,200", "", "", "")),
    ("Service chargeAsk agentCouncil tax bandAsk agent", ("", "", "Ask agentCouncil", "A", "", "")),
    ("Service charge: None", ("", "", "", "", "", "")),
    ("Ground rent: Peppercorn", ("", "", "", "", "", "")),
    (
        "Ground rent date of next review: 2031 Ground rent: £90",
        ("", "", "", "", "£90", "2031 Ground rent: £90"),
    ),
    ("Tenure:" + NBSP + "Freehold", ("Freehold", "", "", "", "", "")),
]


def _one(spark, values, fn, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_digits_only(spark):
    assert _one(spark, [p for p, _ in PRICES], digits_only) == [e for _, e in PRICES]


def test_digits_only_is_idempotent(spark):
    once = _one(spark, [p for p, _ in PRICES], digits_only)
    assert _one(spark, once, digits_only) == once


def test_repair_tenure(spark):
    assert _one(spark, [t for t, _ in TENURES], repair_tenure) == [e for _, e in TENURES]
    once = [e for _, e in TENURES]
    assert _one(spark, once, repair_tenure) == once


@pytest.mark.parametrize("text,expected", FACTS)
def test_tenure_facts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(*tenure_facts(F.col("t"))).first()
    assert tuple(row) == expected
    assert list(row.asDict()) == list(TENURE_PATTERNS)


def test_tenure_facts_of_null_are_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert tuple(df.select(*tenure_facts(F.col("t"))).first()) == (None,) * 6


def test_first_token(spark):
    values = ["/1024/a.jpg, /2048/a.jpg 2x", "  /a.jpg 1024w", "", None]
    assert _one(spark, values, first_token) == ["/1024/a.jpg,", "/a.jpg", "", None]


def test_whole_numbers(spark):
    values = ["123", "0", "", "12a", "1234567890", "123\n", None]
    assert _one(spark, values, lease_years) == [123, 0, None, None, None, None, None]
    assert _one(spark, ["1" * 18, "1" * 19, "007"], price_value) == [int("1" * 18), None, 7]


def test_money_amount(spark):
    values = ["£2,400 per year", "£250", "Ask agent", "£,", "£ 250", None]
    assert _one(spark, values, money_amount) == [2400, 250, None, None, None, None]


def test_address_key_folds_case_and_space(spark):
    values = ["  12 High  St\n", "12" + NBSP + "HIGH st", "   "]
    assert _one(spark, values, address_key) == ["12 high st", "12 high st", ""]


def test_address_key_equates_sharp_s_with_its_capitals(spark):
    assert _one(spark, ["1 Lange Straße", "1 LANGE STRASSE"], address_key) == ["1 lange strasse"] * 2
