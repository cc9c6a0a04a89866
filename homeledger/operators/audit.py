"""Comparing published messages with the pages they were made from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.extract import is_complete
from homeledger.operators.histories import as_of_join
from homeledger.operators.messages import clean_fields
from homeledger.schemas import TENURE_FACTS

AUDITED_FIELDS = ["pictures", "price", "bedrooms", "bathrooms", "receptions", *TENURE_FACTS]


def is_missing(field: str, value: Column) -> Column:
    """NULL, '' or an empty list."""
    return value.isNull() | (F.size(value) == 0 if field == "pictures" else value == "")


def audit_messages_against_pages(accepted: DataFrame, details: DataFrame, ranges: int | None = None) -> DataFrame:
    """Per field, in how many messages it equals the page, differs, or is missing on either side.

    A message's page is the latest complete detail page fetched under exactly its link and not after it; messages
    without one are left out. Page values are cleaned like message values. Rows repeated whole in the log count once.
    """
    pages = clean_fields(details.where(is_complete()).withColumnRenamed("price_text", "price")).select(
        F.col("url").alias("link"), F.col("fetched_at").alias("timestamp"), "page_id", *AUDITED_FIELDS
    )
    messages = accepted.dropDuplicates().select("link", "timestamp", *AUDITED_FIELDS)
    pairs = as_of_join(messages, pages, "link", "timestamp", ["page_id"], ranges).where("match IS NOT NULL")

    def outcomes(field: str) -> Column:
        message, page = F.col(field), F.col("match")[field]
        no_message, no_page = is_missing(field, message), is_missing(field, page)
        count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
        return F.struct(
            F.lit(field).alias("field"),
            count((no_message & no_page) | (~no_message & ~no_page & (message == page)), "equal"),
            count(~no_message & ~no_page & (message != page), "different"),
            count(no_message & ~no_page, "only_on_page"),
            count(~no_message & no_page, "only_in_message"),
        )

    return pairs.agg(F.array(*[outcomes(f) for f in AUDITED_FIELDS]).alias("fields")).select(F.inline("fields"))
