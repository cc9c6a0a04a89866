"""The listing table: upserts by link, retries, snapshots, streaming, restarts and replays."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from homeledger.operators import messages as M
from homeledger.plans import consumer, store
from homeledger.schemas import MESSAGE_LOG_SCHEMA, STORED_FIELDS
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_messages, read_messages_stream, read_table
from homeledger.streaming.consumer import run_stream_ingest, start_stream_ingest
from tests.helpers import bag

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _msgs(spark, rows):
    # Listing messages made up for the test: (offset, payload), one second apart.
    return spark.createDataFrame(
        [(None, bytearray(p.encode()), "properties", 0, off, T0 + dt.timedelta(seconds=off)) for off, p in rows],
        MESSAGE_LOG_SCHEMA,
    )


def _fields(df):
    return bag(df.select(*STORED_FIELDS).collect())


def test_upsert_sequence_and_retry(spark):
    root = fresh_dir(spark, "t-upsert")
    table, rejects = f"{root}/listings", f"{root}/rejects"
    store.ensure_listing_table(spark, table)
    store.ensure_rejects_table(spark, rejects)
    batch0 = _msgs(spark, [(0, '{"link":"a","price":"£100","bedrooms":"2"}'), (1, '{"link":"b","price":"£200","bedrooms":"1"}'),
                           (2, '{"link":"b","price":"£210","bedrooms":"1"}')])
    batch1 = _msgs(spark, [(3, '{"link":"a","price":"£90"}'), (4, '{"link":"","price":"£1","bedrooms":"9"}')])
    consumer.ingest_batch(spark, batch0, table, rejects)
    consumer.ingest_batch(spark, batch1, table, rejects)
    first = {r["link"]: (r["price"], r["bedrooms"]) for r in store.current_listings(spark, table).collect()}
    assert first == {"a": ("90", None), "b": ("210", "1")}
    consumer.ingest_batch(spark, batch1, table, rejects)  # a retry of batch 1
    assert {r["link"]: (r["price"], r["bedrooms"]) for r in store.current_listings(spark, table).collect()} == first
    assert [tuple(r) for r in store.read_rejects(spark, rejects).select("offset", "reason").collect()] == [(4, "missing_link")]


def test_late_message_in_a_later_batch_does_not_win(spark):
    root = fresh_dir(spark, "t-late")
    table, rejects = f"{root}/listings", f"{root}/rejects"
    consumer.ingest_listing_messages(spark, _msgs(spark, [(5, '{"link":"a","price":"£100"}')]), table, rejects)
    late = _msgs(spark, [(6, '{"link":"a","price":"£5"}')]).withColumn("timestamp", F.lit(T0))
    consumer.ingest_batch(spark, late, table, rejects)
    assert store.current_listings(spark, table).first()["price"] == "100"


def test_ensure_keeps_rows_and_merge_replaces_known_links(spark, sf001):
    root = fresh_dir(spark, "t-merge")
    table = f"{root}/listings"
    snapshot = read_table(spark, sf001, "listing_store")
    store.import_snapshot(spark, table, snapshot)
    assert not store.ensure_listing_table(spark, table)
    kept = store.current_listings(spark, table)
    assert bag(kept.collect()) == bag(snapshot.select(*kept.columns).collect())

    log = read_messages(spark, sf001)
    merged = consumer.merge_messages_into_store(spark, None, log, table, f"{root}/rejects").cache()
    latest = M.latest_listings(log)
    assert merged.count() == merged.select("link").distinct().count()
    assert _fields(merged.join(latest.select("link"), "link", "left_semi")) == _fields(latest)
    untouched = snapshot.join(latest.select("link"), "link", "left_anti")
    assert bag(merged.join(untouched.select("link"), "link", "left_semi").collect()) == bag(
        untouched.select(*merged.columns).collect()
    )


@pytest.fixture(scope="module")
def split_log(spark, sf001):
    """The log rewritten as six files of consecutive offsets, so a stream sees six batches."""
    target = fresh_dir(spark, "t-split")
    log = read_messages(spark, sf001).repartitionByRange(6, "offset", "partition")
    log.write.parquet(target)
    return target


def test_stream_equals_batch(spark, sf001, split_log):
    root = fresh_dir(spark, "t-stream")
    stream = read_messages_stream(spark, split_log, glob="*.parquet", max_files_per_trigger=1)
    got = run_stream_ingest(spark, stream, f"{root}/listings", f"{root}/rejects", f"{root}/checkpoint")
    log = read_messages(spark, sf001)
    assert _fields(got) == _fields(M.latest_listings(log))
    assert bag(store.read_rejects(spark, f"{root}/rejects").collect()) == bag(M.quarantine_rejected_messages(log).collect())
    counts = store.read_counts(spark, f"{root}/listings").collect()
    assert len(counts) == 6 and sum(r["accepted"] + r["rejected"] for r in counts) == log.count()


def test_restart_after_a_failed_batch_and_replay(spark, sf001, split_log):
    root = fresh_dir(spark, "t-restart")
    table, rejects, checkpoint = f"{root}/listings", f"{root}/rejects", f"{root}/checkpoint"

    def fail_third(batch_id):
        if batch_id == 2:
            raise RuntimeError("stopped half-way")

    stream = read_messages_stream(spark, split_log, glob="*.parquet", max_files_per_trigger=1)
    q = start_stream_ingest(spark, stream, table, rejects, checkpoint, between_writes=fail_third)
    with pytest.raises(Exception):
        q.awaitTermination()
    stream = read_messages_stream(spark, split_log, glob="*.parquet", max_files_per_trigger=1)
    got = run_stream_ingest(spark, stream, table, rejects, checkpoint)
    log = read_messages(spark, sf001)
    expected = _fields(M.latest_listings(log))
    assert _fields(got) == expected
    assert bag(store.read_rejects(spark, rejects).collect()) == bag(M.quarantine_rejected_messages(log).collect())

    replayed = run_stream_ingest(
        spark, read_messages_stream(spark, split_log, glob="*.parquet"), table, rejects, f"{root}/checkpoint-{uuid.uuid4().hex}"
    )
    assert _fields(replayed) == expected and replayed.count() == replayed.select("link").distinct().count()


def test_listing_view_answers_sql(spark):
    root = fresh_dir(spark, "t-view")
    consumer.ingest_listing_messages(spark, _msgs(spark, [(0, '{"link":"a","price":"£100"}')]), f"{root}/l", f"{root}/r")
    store.register_listing_view(spark, f"{root}/l", "listings_now")
    assert spark.sql("SELECT price FROM listings_now WHERE link = 'a'").first()["price"] == "100"


def test_compaction_keeps_the_table_and_later_writes(spark, sf001):
    root = fresh_dir(spark, "t-compact")
    table, rejects = f"{root}/listings", f"{root}/rejects"
    log = read_messages(spark, sf001)
    parts = log.randomSplit([1.0, 1.0, 1.0], seed=7)
    for part in parts[:2]:
        consumer.ingest_listing_messages(spark, part, table, rejects)
    before = _fields(store.current_listings(spark, table))
    store.compact_listing_table(spark, table)
    store.compact_keyed_rows(spark, rejects, ["partition", "offset"])
    assert _fields(store.current_listings(spark, table)) == before
    assert len(store._live_commits(spark, table)) == 1
    consumer.ingest_batch(spark, parts[2], table, rejects)
    store.compact_listing_table(spark, table)
    assert _fields(store.current_listings(spark, table)) == _fields(M.latest_listings(log))
    assert bag(store.read_rejects(spark, rejects).collect()) == bag(M.quarantine_rejected_messages(log).collect())


def test_stream_with_compaction_equals_batch(spark, sf001, split_log):
    root = fresh_dir(spark, "t-stream-compact")
    stream = read_messages_stream(spark, split_log, glob="*.parquet", max_files_per_trigger=1)
    q = start_stream_ingest(spark, stream, f"{root}/listings", f"{root}/rejects", f"{root}/cp", compact_every=2)
    q.awaitTermination()
    log = read_messages(spark, sf001)
    assert _fields(store.current_listings(spark, f"{root}/listings")) == _fields(M.latest_listings(log))
    assert len(store._live_commits(spark, f"{root}/listings")) <= 2
