"""A keyed listing store in one SQLite file, for single-machine runs and tests.

It stands in for an external key-value store reached through a client library: each Spark task
opens its own connection, rows are upserted by link, and reading back is split by key bucket
over several tasks. The file must be visible to every task, so on a cluster use a real store's
client behind the same two methods (``upsert`` and ``close``).
"""

from __future__ import annotations

import json
import sqlite3
import time
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.schemas import STORED_SCHEMA
from homeledger.session import ship_python_code

_COLUMNS = STORED_SCHEMA.fieldNames()
_LOCK_RETRIES = 20


def create_store(path: str) -> None:
    """Create the store file and its table (once, before tasks connect)."""
    db = sqlite3.connect(path, timeout=120)
    try:
        db.execute("PRAGMA journal_mode=WAL")
        db.execute(
            "CREATE TABLE IF NOT EXISTS listings (link TEXT PRIMARY KEY, "
            + ", ".join(f"{c} TEXT" for c in _COLUMNS if c != "link")
            + ")"
        )
        db.commit()
    finally:
        db.close()


class SqliteKeyedConnection:
    def __init__(self, path: str, refuse: callable = None):
        self.db = sqlite3.connect(path, timeout=120)
        self.refuse = refuse

    def upsert(self, rows: pd.DataFrame) -> list[tuple[str, str]]:
        refused, values = [], []
        for rec in rows.to_dict("records"):
            problem = self.refuse(rec) if self.refuse else None
            if problem:
                refused.append((rec["link"], problem))
                continue
            pics = rec["pictures"]
            rec["pictures"] = None if pics is None else json.dumps(list(pics))
            ts = rec["inserted_at"]
            rec["inserted_at"] = None if ts is None or pd.isna(ts) else pd.Timestamp(ts).isoformat()
            values.append(tuple(rec[c] for c in _COLUMNS))
        sql = f"INSERT OR REPLACE INTO listings ({', '.join(_COLUMNS)}) VALUES ({', '.join('?' * len(_COLUMNS))})"
        for attempt in range(_LOCK_RETRIES):
            try:
                with self.db:
                    self.db.executemany(sql, values)
                break
            except sqlite3.OperationalError as err:
                if "locked" not in str(err) or attempt == _LOCK_RETRIES - 1:
                    raise
                time.sleep(0.2 * (attempt + 1))
        return refused

    def close(self) -> None:
        self.db.close()


def sqlite_connector(path: str, refuse=None):
    """A connection factory for :func:`homeledger.plans.export.export_listings`.

    The store is created here, on the Spark driver, so that tasks only connect and upsert;
    concurrent writers wait for each other, and a write that still meets a lock is retried.
    """
    create_store(path)
    return lambda: SqliteKeyedConnection(path, refuse)


def read_sqlite_store(spark: SparkSession, path: str, buckets: int = 8) -> DataFrame:
    """The store's rows as a DataFrame, read by ``buckets`` tasks, each one key bucket."""
    ship_python_code()

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        db = sqlite3.connect(path, timeout=120)
        db.create_function("bucket", 1, lambda k: zlib.crc32(k.encode()) % buckets, deterministic=True)
        try:
            for part in parts:
                for b in part["id"]:
                    cur = db.execute(f"SELECT {', '.join(_COLUMNS)} FROM listings WHERE bucket(link) = ?", (int(b),))
                    df = pd.DataFrame(cur.fetchall(), columns=_COLUMNS)
                    df["pictures"] = [None if p is None else json.loads(p) for p in df["pictures"]]
                    df["inserted_at"] = pd.to_datetime(df["inserted_at"], utc=True, format="ISO8601")
                    yield df
        finally:
            db.close()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    return spark.range(buckets, numPartitions=buckets).mapInPandas(read, schema).select(
        *[F.col(c) for c in _COLUMNS]
    )
