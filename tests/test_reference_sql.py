"""Every job that has reference SQL returns exactly the rows DuckDB computes from the SQL."""

import os

import duckdb
import pytest

from homeledger import jobs
from homeledger.reference_sql import reference_queries
from tests.helpers import bag

TABLES = ["listing_pages", "listing_messages", "listing_store", "model_replies", "search_areas", "page_selectors"]
QUERIES = reference_queries()


def _duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, base_dir, name):
    expected = bag(_duck(base_dir).execute(QUERIES[name]).fetchall())
    got = bag(getattr(jobs, name)(spark, base_dir).collect())
    assert got == expected
