"""Operators over current listings: defaults, write time, wire encoding and point-in-time state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.json import encode_record
from homeledger.functions.text import utc_micros, utc_timestamp
from homeledger.operators.messages import RECORD_FIELDS, latest_per_link
from homeledger.schemas import STORED_FIELDS

# Defaults the writer intends for missing values. Rooms, price, tenure, address and
# description have none and keep their NULLs.
LISTING_DEFAULTS = {
    "pictures": "empty list",
    "time_remaining_on_lease": "",
    "service_charge": "",
    "council_tax_band": "",
    "ground_rent": "",
    "ground_rent_review": "",
}


def fill_listing_defaults(listings: DataFrame) -> DataFrame:
    """Replace NULLs by the writer's defaults; '' and empty lists stay as they are."""
    fills: dict[str, Column] = {}
    for name, default in LISTING_DEFAULTS.items():
        value = F.array().cast("array<string>") if name == "pictures" else F.lit(default)
        fills[name] = F.coalesce(F.col(name), value)
    return listings.withColumns(fills)


def stamp_ingest_time(listings: DataFrame, write_time: str | None = None) -> DataFrame:
    """Add ``inserted_at``: the write time ``write_time`` (UTC text) or the time the write starts.

    ``current_timestamp()`` is fixed once per query, so every row of one write gets one value.
    """
    stamp = utc_timestamp(write_time) if write_time else F.current_timestamp()
    return listings.withColumn("inserted_at", stamp)


def encode_listing_json(listings: DataFrame) -> DataFrame:
    """Each listing as a wire message: (link, value) with value the record's JSON object text."""
    value = encode_record({f: F.col(f) for f in STORED_FIELDS})
    return listings.select("link", value.alias("value"))


def listings_as_of(accepted: DataFrame, as_of: str = "2026-05-01 00:00:00") -> DataFrame:
    """The listing table as it stood at ``as_of`` (UTC): latest record among earlier messages."""
    upto = F.unix_micros(F.col("timestamp")) <= F.lit(utc_micros(as_of))
    return latest_per_link(accepted.where(upto)).select("link", "timestamp", *RECORD_FIELDS)
