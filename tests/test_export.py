"""Export to a keyed store: one connection per partition, idempotent retries, refused rows."""

from homeledger.operators import listings
from homeledger.operators import messages as M
from homeledger.plans import export
from homeledger.session import fresh_dir
from homeledger.sources import keyed_store
from homeledger.sources.tables import read_messages
from tests.helpers import bag


def test_export_twice_reads_back_the_rows(spark, sf001):
    rows = listings.stamp_ingest_time(M.latest_listings(read_messages(spark, sf001)), "2026-07-02 00:00:00")
    rows = rows.select("address", "description", "link", "pictures", "price", "bedrooms", "bathrooms", "receptions",
                       "tenure", "time_remaining_on_lease", "service_charge", "council_tax_band", "ground_rent",
                       "ground_rent_review", "inserted_at").repartition(4)
    path = fresh_dir(spark, "t-export").removeprefix("file:") + ".sqlite"
    connect = keyed_store.sqlite_connector(path)
    for _ in range(2):
        assert export.export_listings(rows, connect).count() == 0
    back = keyed_store.read_sqlite_store(spark, path)
    assert bag(back.collect()) == bag(rows.collect())


def test_refused_rows_become_write_failed_rejects(spark, sf001):
    rows = listings.stamp_ingest_time(M.latest_listings(read_messages(spark, sf001)))
    path = fresh_dir(spark, "t-refuse").removeprefix("file:") + ".sqlite"
    # A store that refuses one key, standing in for a constraint violation.
    connect = keyed_store.sqlite_connector(path, refuse=lambda rec: "refused" if "4000000000123" in rec["link"] else None)
    refused = export.export_listings(rows, connect).collect()
    hot = [r["link"] for r in rows.select("link").collect() if "4000000000123" in r["link"]]
    assert sorted(r["link"] for r in refused) == sorted(hot) and all(r["reason"] == "write_failed" for r in refused)
    assert keyed_store.read_sqlite_store(spark, path).count() == rows.count() - len(hot)
