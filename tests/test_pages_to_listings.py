"""The two chained streams give the table of one batch run, wherever either of them is stopped and restarted."""

import pytest
from pyspark.sql import functions as F

from homeledger.operators.html_pass import read_selectors
from homeledger.plans import producer, store
from homeledger.schemas import STORED_FIELDS
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_pages, read_pages_stream, read_table
from homeledger.streaming.pages_to_listings import start_ingesting, start_publishing
from tests.helpers import bag


def _stop_at(batch):
    def check(batch_id):
        if batch_id == batch:
            raise RuntimeError("stopped half-way for the test")

    return check


def _finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_either_half_can_be_restarted(spark, data_root):
    base, root = f"{data_root}/sf0.01", fresh_dir(spark, "t-chained")
    pages, areas = read_pages(spark, base), read_table(spark, base, "search_areas")
    selectors = read_selectors(read_table(spark, base, "page_selectors"))
    # The newest pages arrive first, in three files that become a micro-batch each.
    results = pages.where("kind = 'results'").orderBy(F.desc("fetched_at"))
    for part in range(3):
        results.where(F.col("page_id") % 3 == part).coalesce(1).write.parquet(f"{root}/in/listing_pages_{part}.parquet")
    arriving = lambda: read_pages_stream(spark, f"{root}/in", max_files_per_trigger=1)

    with pytest.raises(Exception, match="half-way"):
        start_publishing(spark, arriving(), pages, areas, selectors, root, between_writes=_stop_at(1)).awaitTermination()
    _finish(start_ingesting(spark, root))
    early = store.current_listings(spark, f"{root}/listings").count()
    _finish(start_publishing(spark, arriving(), pages, areas, selectors, root))
    with pytest.raises(Exception, match="half-way"):
        start_ingesting(spark, root, max_files_per_trigger=1, between_writes=_stop_at(2)).awaitTermination()
    _finish(start_ingesting(spark, root))

    active = [r["name"] for r in areas.where("active").collect()]
    records = producer.listing_records(pages, areas, selectors, None).where(F.col("search_location").isin(active))
    expected = producer.pages_to_listings(records).select(*STORED_FIELDS).collect()
    table = store.current_listings(spark, f"{root}/listings")
    assert bag(table.select(*STORED_FIELDS).collect()) == bag(expected) and len(expected) > early > 0
    assert table.where("inserted_at IS NULL").count() == 0
    published = spark.read.parquet(f"{root}/messages/*")
    assert published.count() == published.dropDuplicates(["partition", "offset"]).count() == records.where("outcome = 'published'").count()
