"""Schemas of the listing pipeline: pages, the message log, the wire record and the stored table.

Every field of a listing is text, even money and room counts, so that the stored values stay
exactly what the portal showed. NULL (the page or message did not carry the field) and ''
(it carried an empty value) are different values throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wire key of each record field, paired with its stored column name, in stored column order.
# Three wire keys carry spaces; they are renamed to snake case when stored.
WIRE_TO_STORED = [
    ("address", "address"),
    ("description", "description"),
    ("link", "link"),
    ("pictures", "pictures"),
    ("price", "price"),
    ("bedrooms", "bedrooms"),
    ("bathrooms", "bathrooms"),
    ("receptions", "receptions"),
    ("tenure", "tenure"),
    ("time_remaining_on_lease", "time_remaining_on_lease"),
    ("service_charge", "service_charge"),
    ("Council tax band", "council_tax_band"),
    ("Ground rent", "ground_rent"),
    ("Ground rent review", "ground_rent_review"),
]

STORED_FIELDS = [stored for _, stored in WIRE_TO_STORED]
TEXT_FIELDS = [f for f in STORED_FIELDS if f != "pictures"]

# The six tenure facts, always '' (never NULL) when a page's tenure list lacks them.
TENURE_FACTS = [
    "tenure",
    "time_remaining_on_lease",
    "service_charge",
    "council_tax_band",
    "ground_rent",
    "ground_rent_review",
]

# Position of a message in the log; (timestamp, partition, offset) orders writes of one link.
POSITION_FIELDS = ["partition", "offset", "timestamp"]


def _field_type(name: str) -> T.DataType:
    return T.ArrayType(T.StringType()) if name == "pictures" else T.StringType()


LISTING_SCHEMA = T.StructType([T.StructField(f, _field_type(f)) for f in STORED_FIELDS])

STORED_SCHEMA = T.StructType(
    LISTING_SCHEMA.fields + [T.StructField("inserted_at", T.TimestampType())]
)

WIRE_SCHEMA = T.StructType([T.StructField(w, _field_type(s)) for w, s in WIRE_TO_STORED])

MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("search_location", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

CARD_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("link", T.StringType()),
        T.StructField("search_location", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

# A published listing: the card's place in its results page, then the wire fields, stored names.
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("pos", T.IntegerType())]
    + LISTING_SCHEMA.fields
)

# Reject reasons.
MALFORMED_JSON = "malformed_json"
MISSING_LINK = "missing_link"
MISSING_ELEMENT = "missing_element"
MISSING_DETAIL = "missing_detail"
WRITE_FAILED = "write_failed"
