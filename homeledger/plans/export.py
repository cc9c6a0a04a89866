"""Writing current listings to an external store keyed by link.

Where the store has a Spark connector, use ``df.write.format(...)``. Without one, this job opens
at most one store connection per partition (lazily, so empty partitions open none), writes the
partition's rows in Arrow batches with upsert semantics, and always closes the connection.
Rows the store refuses come back out of the pass and are recorded as ``write_failed`` rejects;
they do not stop the job. A store that cannot be reached fails the task, and so the job after
Spark's task retries. Upserts make a retried partition, or a second run, leave the same contents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from homeledger.schemas import STORED_SCHEMA, WRITE_FAILED
from homeledger.session import ship_python_code

EXPORT_REJECT_SCHEMA = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


class KeyedConnection(Protocol):
    def upsert(self, rows: pd.DataFrame) -> list[tuple[str, str]]:
        """Write rows keyed by ``link``, replacing any row there; return (link, error) refusals."""

    def close(self) -> None: ...


def _export_partition(connect: Callable[[], KeyedConnection]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conn = None
        try:
            for batch in batches:
                if batch.empty:
                    continue
                if conn is None:
                    conn = connect()
                refused = conn.upsert(batch)
                if refused:
                    yield pd.DataFrame(
                        {"link": [k for k, _ in refused], "reason": WRITE_FAILED, "error": [e for _, e in refused]}
                    )
        finally:
            if conn is not None:
                conn.close()

    return run


def export_listings(listings: DataFrame, connect: Callable[[], KeyedConnection]) -> DataFrame:
    """The export pass: running it (an action on the result) writes ``listings`` to the store.

    The result holds the refused rows; write it to a rejects table, which runs the export.
    """
    ship_python_code()
    rows = listings.select(*STORED_SCHEMA.fieldNames())
    return rows.mapInPandas(_export_partition(connect), EXPORT_REJECT_SCHEMA)
