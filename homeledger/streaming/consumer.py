"""The consumer as a Structured Streaming query over the message log.

Each micro-batch runs :func:`homeledger.plans.consumer.ingest_batch` inside ``foreachBatch``.
Progress lives in the checkpoint: a restart with the same checkpoint resumes after the last
finished micro-batch, and a micro-batch interrupted by a failure is run again. Its second run
adds commits with the same rows, and the listing and rejects tables read each link and each
message position once, so a redone micro-batch has no double effect. A new checkpoint replays
the log from its earliest message; the keyed table absorbs the repeats.

Accepted and rejected counts of every micro-batch are written next to the listing table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homeledger.plans import store
from homeledger.plans.consumer import ingest_batch
from homeledger.session import min_input_tasks
from homeledger.sources.tables import spread


def stream_id(checkpoint: str) -> str:
    """A short name of the checkpoint; batch ids restart at 0 with a new checkpoint."""
    return hashlib.sha1(checkpoint.encode()).hexdigest()[:10]


def start_stream_ingest(
    spark: SparkSession,
    messages: DataFrame,
    table_root: str,
    rejects_root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    query_name: str | None = None,
    between_writes: Callable[[int], None] | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Start the streaming consumer over ``messages`` (a streaming message log DataFrame).

    ``available_now`` consumes everything present and stops; otherwise the query runs on the
    given ``processing_time`` trigger (or as fast as data comes). ``between_writes`` is called
    with the batch id after the rejects are written and before the listings are, to observe a
    micro-batch half done or to stop it there. ``compact_every`` folds the listing and rejects
    tables into snapshots after every that many micro-batches, so reads stay proportional to
    the table rather than to the stream's history.
    """
    store.ensure_listing_table(spark, table_root)
    store.ensure_rejects_table(spark, rejects_root)
    sid = stream_id(checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch, min_input_tasks(batch.sparkSession))
        result = ingest_batch(
            batch.sparkSession, batch, table_root, rejects_root, commit_prefix=f"s{sid}-b{batch_id:012d}",
            between_writes=None if between_writes is None else (lambda: between_writes(batch_id)),
        )
        store.append_counts(batch.sparkSession, table_root, sid, batch_id, result.accepted, result.rejected)
        if compact_every and (batch_id + 1) % compact_every == 0:
            store.compact_listing_table(batch.sparkSession, table_root)
            store.compact_keyed_rows(batch.sparkSession, rejects_root, ["partition", "offset"])

    writer = messages.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_stream_ingest(
    spark: SparkSession,
    messages: DataFrame,
    table_root: str,
    rejects_root: str,
    checkpoint: str,
) -> DataFrame:
    """Consume everything available, wait for the query to finish, return the listing table."""
    query = start_stream_ingest(spark, messages, table_root, rejects_root, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return store.current_listings(spark, table_root)
