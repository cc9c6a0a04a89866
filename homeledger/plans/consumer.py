"""The consumer job: message log in, current listing table and rejects table out.

Batch and streaming share :func:`ingest_batch`: decode and clean the messages once, set the
rejected ones aside with their reason and payload, reduce the accepted ones to the latest record
per link and upsert that into the listing table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.messages import classify_messages, latest_per_link, rejected_messages
from homeledger.plans import store
from homeledger.schemas import STORED_FIELDS


@dataclass
class BatchResult:
    listing_commit: str
    rejects_commit: str
    accepted: int
    rejected: int


def ingest_batch(
    spark: SparkSession,
    log: DataFrame,
    table_root: str,
    rejects_root: str,
    commit_prefix: str = "batch",
    write_time: F.Column | None = None,
    between_writes: Callable[[], None] | None = None,
) -> BatchResult:
    """Parse, clean, reject and upsert one batch of messages (a whole log or a micro-batch).

    The classified batch feeds two writes (rejects, listings), so it is persisted once: each
    payload is parsed a single time. Payload text is kept only for rejected rows.
    """
    classified = classify_messages(log).select(
        "partition", "offset", "timestamp", "reason",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
        *STORED_FIELDS,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The counts ride along with the rejects write instead of costing a pass of their own.
        counted = Observation(f"{commit_prefix}-counts")
        observed = classified.observe(
            counted,
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
            F.count(F.col("reason")).alias("rejected"),
        )
        rejects_commit = store.append_rejects(
            rejected_messages(observed), rejects_root, store.new_commit_id(commit_prefix)
        )
        counts = counted.get
        if between_writes is not None:
            between_writes()
        accepted = classified.where(F.col("reason").isNull())
        listing_commit = store.upsert_latest(
            latest_per_link(accepted), table_root, write_time, store.new_commit_id(commit_prefix)
        )
    finally:
        classified.unpersist()
    return BatchResult(listing_commit, rejects_commit, counts["accepted"], counts["rejected"])


def ingest_listing_messages(
    spark: SparkSession, log: DataFrame, table_root: str, rejects_root: str
) -> DataFrame:
    """Batch consumer: create the tables if absent, ingest the whole log, return the table."""
    store.ensure_listing_table(spark, table_root)
    store.ensure_rejects_table(spark, rejects_root)
    ingest_batch(spark, log, table_root, rejects_root)
    return store.current_listings(spark, table_root)


def merge_messages_into_store(
    spark: SparkSession,
    snapshot: DataFrame | None,
    log: DataFrame,
    table_root: str,
    rejects_root: str,
) -> DataFrame:
    """Upsert the log into a table holding an earlier snapshot (imported first when given)."""
    if snapshot is not None:
        store.import_snapshot(spark, table_root, snapshot)
    return ingest_listing_messages(spark, log, table_root, rejects_root)
