"""Column expressions over listing text: prices, tenure, image sources, keys and numbers.

All of them are built-in Spark expressions, so they run inside whole-stage code generation and
keep NULL apart from ''.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portal root used when a search location names no configured area.
DEFAULT_BASE_URL = "https://www.homefinder.example"

# Unicode-aware white space, as the portal's text may carry U+00A0 from '&nbsp;'.
_WS_RUN = r"(?U)\s+"
_STRIP = r"(?U)^\s+|\s+\z"


def digits_only(c: Column) -> Column:
    """Keep only the ASCII digits 0-9; NULL stays NULL, text without digits gives ''.

    The result stays text: pence and ranges merge ('£1,200.50' gives '120050').
    """
    return F.regexp_replace(c, r"[^0-9]", "")


def repair_tenure(c: Column) -> Column:
    """A tenure containing 'Freehold' (exact case) becomes exactly 'Freehold'.

    Repairs values glued to the next label by minified pages ('FreeholdCouncil').
    Everything else, NULL included, passes unchanged.
    """
    return F.when(c.contains("Freehold"), F.lit("Freehold")).otherwise(c)


def first_token(c: Column) -> Column:
    """First run of non-white-space characters; leading white space skipped, '' when none.

    Applied to an image ``srcset`` it gives the first candidate URL with any trailing comma.
    """
    return F.regexp_extract(c, r"(?U)(\S+)", 1)


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(c, _STRIP, "")


def collapse_ws(c: Column) -> Column:
    """Make every run of Unicode white space one space, then trim."""
    return F.trim(F.regexp_replace(c, _WS_RUN, " "))


def whole_number(c: Column, max_digits: int, type_name: str = "bigint") -> Column:
    """Read text that is 1 to ``max_digits`` ASCII digits and nothing else; otherwise NULL."""
    return F.when(c.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), c.cast(type_name))


def price_value(clean_price: Column) -> Column:
    """A cleaned price as a number: 1 to 18 digits, else NULL ('' and NULL give NULL)."""
    return whole_number(clean_price, 18)


def lease_years(c: Column) -> Column:
    """Remaining lease as a whole number when it is 1 to 9 ASCII digits only."""
    return whole_number(c, 9, "int")


def bedroom_count(c: Column) -> Column:
    """Bedrooms as a whole number when the stored text is 1 to 3 ASCII digits only."""
    return whole_number(c, 3, "int")


def money_amount(c: Column) -> Column:
    """Amount of a fee written '£' + digits and commas (anything may follow), commas removed."""
    raw = F.regexp_replace(F.regexp_extract(c, r"\A£([0-9,]+)", 1), ",", "")
    return whole_number(raw, 18)


def address_key(c: Column) -> Column:
    """Address compared loosely: white space runs made one space, trimmed, case-folded."""
    return fold_case(c, collapse_ws)


def fold_case(c: Column, clean: Callable[[Column], Column]) -> Column:
    """``clean`` text for comparison without case; 'ß' equals 'SS', which lower case alone keeps apart.

    The cleaning stands between both conversions, as Spark drops the inner one of two adjacent ones.
    """
    return F.lower(clean(F.upper(c)))


def absolute_link(base: Column, href: Column) -> Column:
    """Base URL followed directly by the card's href; the query string stays in the key."""
    return F.concat(base, href)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC timestamp written 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_timestamp(text: str) -> Column:
    """A UTC timestamp parameter as a timestamp literal, whatever the session time zone is."""
    return F.timestamp_micros(F.lit(utc_micros(text)))
