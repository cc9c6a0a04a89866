"""Both halves chained: arriving results pages become messages, and the messages become the listing table.

The producer and the consumer are two streaming queries that share only the message log. Each keeps its
progress in a checkpoint of its own, so either can be stopped and started again while the other runs.
A message's place in the log follows from its card (:func:`homeledger.plans.producer.positioned_messages`),
so the table does not depend on how pages or messages fall into micro-batches.

Everything lies under one folder:

    messages/          the log, one folder per micro-batch of the producer
    listings/          the listing table
    card_rejects/      cards that gave no message, with the reason
    message_rejects/   messages that gave no listing, with the reason
    checkpoints/       progress of both halves
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homeledger.plans import store
from homeledger.session import ensure_dir
from homeledger.sources.tables import read_messages_stream
from homeledger.streaming.consumer import start_stream_ingest
from homeledger.streaming.producer import start_stream_publish


def start_publishing(
    spark: SparkSession,
    pages_stream: DataFrame,
    static_pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
    between_writes: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the producer half for all results pages whose search location names an active area."""
    ensure_dir(spark, f"{root}/messages")
    active = areas.where("active").select(F.col("name").alias("search_location")).distinct()
    wanted = pages_stream.join(active, "search_location", "left_semi")
    return start_stream_publish(
        spark, wanted, static_pages, areas, selectors, root, f"{root}/checkpoints/publish", None, None,
        available_now, processing_time=processing_time, between_writes=between_writes,
    )


def start_ingesting(
    spark: SparkSession,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    between_writes: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the consumer half over the messages published under ``root``."""
    ensure_dir(spark, f"{root}/messages")
    messages = read_messages_stream(spark, f"{root}/messages", "batch=*", max_files_per_trigger)
    return start_stream_ingest(
        spark, messages, f"{root}/listings", f"{root}/message_rejects", f"{root}/checkpoints/ingest",
        available_now, processing_time, between_writes=between_writes,
    )


def run_pages_to_listings(
    spark: SparkSession, pages_stream: DataFrame, static_pages: DataFrame, areas: DataFrame, selectors: dict, root: str
) -> DataFrame:
    """Let both halves consume everything there is, one after the other; return the listing table."""
    for start in (
        lambda: start_publishing(spark, pages_stream, static_pages, areas, selectors, root),
        lambda: start_ingesting(spark, root),
    ):
        query = start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return store.current_listings(spark, f"{root}/listings")
