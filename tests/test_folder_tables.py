"""Tables stored as one file and as a folder of part files give the same results in streams."""

import uuid

import pytest

from homeledger import jobs
from homeledger.operators.html_pass import read_selectors
from homeledger.plans import store
from homeledger.session import shared_dir
from homeledger.sources.tables import read_pages, read_pages_stream, read_table
from homeledger.streaming.producer import run_stream_publish, start_stream_publish

TABLES = ["listing_messages", "listing_pages", "search_areas", "page_selectors"]


@pytest.fixture(scope="module")
def folder_tables(spark, data_root):
    base = f"{shared_dir(spark)}/folders-{uuid.uuid4().hex}"
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job", [jobs.stream_ingest_listings, jobs.stream_quarantine_rejects, jobs.stream_pages_to_messages])
def test_stream_reads_a_folder_like_a_file(spark, data_root, folder_tables, job):
    one = job(spark, f"{data_root}/sf0.01").drop("inserted_at").cache()
    many = job(spark, folder_tables).drop("inserted_at").cache()
    assert one.count() > 0 and one.count() == many.count()
    assert one.exceptAll(many).count() == 0


def test_publishing_goes_on_after_a_batch_that_stopped_half_way(spark, data_root, monkeypatch):
    base, root = f"{data_root}/sf0.01", f"{shared_dir(spark)}/publish-{uuid.uuid4().hex}"
    selectors = read_selectors(read_table(spark, base, "page_selectors"))
    inputs = (read_pages(spark, base), read_table(spark, base, "search_areas"), selectors, root, f"{root}/checkpoint", None)

    def stop(*_):
        raise RuntimeError("stopped after the messages were written")

    with monkeypatch.context() as patched:
        patched.setattr(store, "append_rejects", stop)
        with pytest.raises(Exception, match="stopped after"):
            start_stream_publish(spark, read_pages_stream(spark, base), *inputs).awaitTermination()
    records = run_stream_publish(spark, read_pages_stream(spark, base), *inputs)
    messages = spark.read.parquet(f"{root}/messages")
    assert records.count() > 0
    assert messages.count() == records.count()
