"""The consumer's message operators: decode, clean, key check, rejects and latest record per link.

A message is accepted when its payload is valid UTF-8 holding one JSON object whose ``link`` is
neither NULL nor ''. A link of spaces is accepted: keys are compared exactly, never trimmed or
case-folded, and a query string is part of the key.

The latest record of a link is the message with the greatest (timestamp, partition, offset). It
replaces earlier records whole, NULLs included, so a late message never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.json import (
    WIRE_TEXT_SCHEMA,
    decode_utf8,
    is_single_object,
    parse_object,
    wire_fields,
)
from homeledger.functions.text import digits_only, repair_tenure
from homeledger.schemas import MALFORMED_JSON, MISSING_LINK, STORED_FIELDS

ORDER_FIELDS = ["timestamp", "partition", "offset"]
RECORD_FIELDS = [f for f in STORED_FIELDS if f != "link"]


def decode_messages(log: DataFrame) -> DataFrame:
    """Every log row with its payload text, ``is_object`` and the 14 raw (uncleaned) fields.

    The payload is parsed exactly once. The parsed struct comes out of a one-element
    ``explode``, which filters cannot be pushed below; otherwise the optimizer would copy
    ``from_json`` into every later filter on a parsed field and parse the JSON again there.
    """
    payload = decode_utf8(F.col("value"))
    staged = log.select(
        "topic", "partition", "offset", "timestamp", "value",
        payload.alias("payload"),
    ).select(
        "*", F.explode(parse_object(F.col("payload"), WIRE_TEXT_SCHEMA, lists=("pictures",))).alias("_parsed")
    )
    return staged.select(
        "topic", "partition", "offset", "timestamp", "value", "payload",
        is_single_object(F.col("payload"), F.col("_parsed")).alias("is_object"),
        *wire_fields(F.col("_parsed")),
    )


def clean_fields(df: DataFrame) -> DataFrame:
    """Price keeps only ASCII digits; a tenure containing 'Freehold' becomes 'Freehold'."""
    return df.withColumns({"price": digits_only(F.col("price")), "tenure": repair_tenure(F.col("tenure"))})


def reject_reason(is_object: Column, link: Column) -> Column:
    """Why a message cannot be stored, or NULL when it can."""
    return (
        F.when(~is_object, F.lit(MALFORMED_JSON))
        .when(link.isNull() | (link == ""), F.lit(MISSING_LINK))
    )


def classify_messages(log: DataFrame) -> DataFrame:
    """Every log row, decoded and cleaned, with ``reason`` (NULL for accepted messages)."""
    decoded = clean_fields(decode_messages(log))
    return decoded.withColumn("reason", reject_reason(F.col("is_object"), F.col("link")))


def parse_listing_messages(log: DataFrame) -> DataFrame:
    """One row per message holding one JSON object, repeats kept, price and tenure cleaned."""
    return (
        clean_fields(decode_messages(log))
        .where("is_object")
        .select("partition", "offset", "timestamp", *STORED_FIELDS)
    )


def raw_listing_messages(log: DataFrame) -> DataFrame:
    """As :func:`parse_listing_messages`, before price and tenure are cleaned."""
    return decode_messages(log).where("is_object").select("partition", "offset", "timestamp", *STORED_FIELDS)


def require_link(parsed: DataFrame) -> DataFrame:
    """The writer's key check: ``accepted`` is false for a NULL or '' link, true otherwise."""
    link = F.col("link")
    return parsed.select(
        "partition", "offset", "link",
        (link.isNotNull() & (link != "")).alias("accepted"),
    )


def accepted_messages(log: DataFrame) -> DataFrame:
    """Decoded, cleaned messages that pass the key check, with their log position."""
    return classify_messages(log).where(F.col("reason").isNull()).select(
        "partition", "offset", "timestamp", *STORED_FIELDS
    )


def rejected_messages(classified: DataFrame) -> DataFrame:
    """Rejected messages of a classified log: position, reason and the payload text."""
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")


def quarantine_rejected_messages(log: DataFrame) -> DataFrame:
    """One row per distinct rejected (partition, offset); rows repeated in the log count once."""
    return rejected_messages(classify_messages(log)).dropDuplicates(["partition", "offset"])


def normalize_prices(log: DataFrame) -> DataFrame:
    """Each parsed message's raw price and its digits-only form."""
    return raw_listing_messages(log).select(
        "partition", "offset", F.col("price").alias("raw_price"), digits_only(F.col("price")).alias("price")
    )


def normalize_tenures(log: DataFrame) -> DataFrame:
    """Each parsed message's raw tenure and its repaired form."""
    return raw_listing_messages(log).select(
        "partition", "offset", F.col("tenure").alias("raw_tenure"), repair_tenure(F.col("tenure")).alias("tenure")
    )


def order_desc(fields: list[str] = ORDER_FIELDS) -> list[Column]:
    return [F.col(f).desc_nulls_last() for f in fields]


def latest_by(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    ``row_number() = 1`` is planned with a partial group limit before the shuffle, so a hot key
    is cut to one row per input partition before it moves.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_per_link(accepted: DataFrame) -> DataFrame:
    """One row per link: the accepted message with the greatest (timestamp, partition, offset)."""
    return latest_by(accepted, "link", order_desc()).select(
        "link", "partition", "offset", "timestamp", *RECORD_FIELDS
    )


def latest_listings(log: DataFrame) -> DataFrame:
    """Current record of every link in the log (the consumer's intended table, no write time)."""
    return latest_per_link(accepted_messages(log))
