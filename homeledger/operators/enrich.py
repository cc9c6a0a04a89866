"""Completing current listings with what a model extracted and with floor plans from their pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.operators.messages import clean_fields
from homeledger.operators.model import parsed_replies
from homeledger.schemas import STORED_FIELDS

# Fields that a model value may fill, in the order in which they are reported.
FILLED_FIELDS = ["address", "price", "bedrooms", "bathrooms", "tenure"]


def _known(field: str) -> Column:
    return F.col(field).isNotNull() & (F.col(field) != "")


def latest_model_values(replies: DataFrame) -> DataFrame:
    """Per link, the latest usable value of each field, whichever reply it comes from, as columns ``model_<field>``."""
    usable = clean_fields(parsed_replies(replies).where("ok AND link IS NOT NULL"))
    order = F.struct("replied_at", "reply_id")
    latest = [F.max_by(f, F.when(_known(f), order)).alias(f"model_{f}") for f in [*FILLED_FIELDS, "epc_rating"]]
    return usable.groupBy("link").agg(*latest)


def enrich_listings(listings: DataFrame, replies: DataFrame, details: DataFrame) -> DataFrame:
    """Every listing with gaps filled field by field, its energy rating, floor plans and the names of filled fields.

    Values that a listing has are kept. Floor plans are those of the latest fetch under exactly its link that shows
    the listing.
    """
    plans = (
        details.where("has_container")
        .groupBy(F.col("url").alias("link"))
        .agg(F.max_by("floor_plans", F.struct("fetched_at", "page_id")).alias("floor_plans"))
    )
    joined = listings.select(*STORED_FIELDS).join(latest_model_values(replies), "link", "left").join(plans, "link", "left")
    fills = {f: ~F.coalesce(_known(f), F.lit(False)) & F.col(f"model_{f}").isNotNull() for f in FILLED_FIELDS}
    names = F.filter(F.array(*[F.when(fill, F.lit(f)) for f, fill in fills.items()]), lambda name: name.isNotNull())
    fields = [F.when(fills[f], F.col(f"model_{f}")).otherwise(F.col(f)).alias(f) if f in fills else F.col(f) for f in STORED_FIELDS]
    return joined.select(*fields, F.col("model_epc_rating").alias("epc_rating"), "floor_plans", names.alias("filled_fields"))
