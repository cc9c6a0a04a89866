"""The producer as a Structured Streaming query over arriving results pages.

Results pages arrive as a stream; detail pages are a static table read once. Their extracted
fields and the latest fetch of each detail URL are written once to the job's folder before the
stream starts, so every micro-batch joins against files rather than re-parsing HTML. Each
micro-batch publishes the records of its complete cards and records the rest as rejects, in
commits keyed by (page_id, pos); a redone micro-batch repeats identical rows, which readers
count once, so a restart from the checkpoint publishes no card twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homeledger.operators.extract import first_cards_per_page, latest_detail_pages, read_detail_fields, result_cards
from homeledger.operators.html_pass import read_page_parts
from homeledger.plans import producer, store
from homeledger.schemas import CARD_REJECT_SCHEMA, PUBLISHED_SCHEMA
from homeledger.session import min_input_tasks, write_once
from homeledger.streaming.consumer import stream_id


def start_stream_publish(
    spark: SparkSession,
    pages_stream: DataFrame,
    static_pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    out_root: str,
    checkpoint: str,
    location: str | None = producer.DEFAULT_LOCATION,
    n: int | None = None,
    available_now: bool = True,
    kafka_servers: str | None = None,
    processing_time: str | None = None,
    between_writes: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start publishing the cards of arriving results pages, to Kafka if ``kafka_servers`` is given.

    Started again with the same ``out_root`` and ``checkpoint``, it goes on after the last finished
    micro-batch. Kafka may then hold the messages of the interrupted micro-batch twice; the
    Parquet messages are written once per micro-batch. ``between_writes`` is called with the batch id after
    the records are written and before the messages are, to observe a half-done micro-batch or stop it there.
    """
    latest = write_once(latest_detail_pages(static_pages), f"{out_root}/latest_details")
    wanted = static_pages.join(latest.select("page_id"), "page_id", "left_semi")
    details = write_once(read_detail_fields(wanted, selectors), f"{out_root}/detail_fields")
    stream = stream_id(checkpoint)
    published_root = f"{out_root}/published"
    rejects_root = f"{out_root}/card_rejects"
    store.ensure_keyed_rows(spark, published_root, PUBLISHED_SCHEMA)
    store.ensure_rejects_table(spark, rejects_root, CARD_REJECT_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        results = producer.filter_location_pages(batch, location).drop("url")
        parallelism = min_input_tasks(batch.sparkSession)
        cards = first_cards_per_page(result_cards(read_page_parts(results, selectors, parallelism)), n)
        linked = producer.absolute_card_links(cards, areas)
        joined = linked.join(
            latest.select("url", F.col("page_id").alias("detail_page_id")), F.col("link") == F.col("url"), "left"
        ).drop("url")
        records = producer.card_outcomes(joined, details).cache()
        try:
            rows = producer.published(records)
            prefix = f"s{stream}-b{batch_id:012d}"
            store.append_rows(rows, published_root, PUBLISHED_SCHEMA, store.new_commit_id(prefix))
            if between_writes is not None:
                between_writes(batch_id)
            if kafka_servers:
                producer.write_messages(producer.message_rows(rows), out_root, kafka_servers)
            else:
                messages = producer.positioned_messages(records.where(F.col("outcome") == "published"))
                write_once(messages, f"{out_root}/messages/batch={prefix}")
            store.append_rejects(producer.card_rejects(records), rejects_root, store.new_commit_id(prefix), CARD_REJECT_SCHEMA)
        finally:
            records.unpersist()

    writer = (
        pages_stream.where(F.col("kind") == "results")
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream_publish(
    spark: SparkSession,
    pages_stream: DataFrame,
    static_pages: DataFrame,
    areas: DataFrame,
    selectors: dict,
    out_root: str,
    checkpoint: str,
    location: str | None = producer.DEFAULT_LOCATION,
    n: int | None = None,
    kafka_servers: str | None = None,
) -> DataFrame:
    """Consume every available results page, then return the published records."""
    query = start_stream_publish(spark, pages_stream, static_pages, areas, selectors, out_root, checkpoint, location, n, kafka_servers=kafka_servers)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.read_keyed_rows(spark, f"{out_root}/published", ["page_id", "pos"], PUBLISHED_SCHEMA)
