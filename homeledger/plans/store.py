"""The keyed listing table on plain Parquet: upsert by link without rewriting old data.

Plain Parquet cannot update rows in place (``MERGE INTO`` needs a table format such as Delta or
Iceberg). The table is therefore kept as a folder of commits:

    <root>/commits/commit=<id>/part-*.parquet

Each commit holds the rows of one write, already reduced to one row per link, with the stored
15 columns plus the log position of the message that produced the row. The current table is the
latest row of each link over all commits, by message position; rows taken from an older snapshot
have no position and count as older than every message. So:

* a write costs only the size of its own batch;
* a late message never replaces a newer stored row, whatever batch it arrives in;
* a retried or replayed write adds a commit with the same rows, which changes nothing but the
  write time, so no write ever deletes files;
* a failed write leaves only Spark's hidden ``_temporary`` files, which readers skip.

:func:`compact_listing_table` folds the commits read so far into one snapshot commit and names
the commits it replaces in a hidden marker; readers then skip those, so reads cost the table's
size rather than its history, and nothing is deleted. Where the catalog supports ``MERGE``,
:func:`merge_into_catalog_table` updates rows in place instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators.messages import latest_by
from homeledger.schemas import (
    CARD_REJECT_SCHEMA,
    LISTING_SCHEMA,
    REJECT_SCHEMA,
    STORED_FIELDS,
    STORED_SCHEMA,
)
from homeledger.session import path_exists

POSITION_COLUMNS = [
    T.StructField("msg_timestamp", T.TimestampType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
]
BACKING_SCHEMA = T.StructType(STORED_SCHEMA.fields + POSITION_COLUMNS)
COMMIT = T.StructField("commit", T.StringType())
SNAPSHOT = "snapshot"


def new_commit_id(prefix: str = "batch") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/commits"


def _write_commit(df: DataFrame, root: str, commit_id: str) -> None:
    df.write.mode("errorifexists").parquet(f"{_commits(root)}/commit={commit_id}")


def _commit_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the commit folders (file-system metadata only; one entry per commit)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_commits(root))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(
        st.getPath().getName()[len("commit="):]
        for st in fs.listStatus(path)
        if st.isDirectory() and st.getPath().getName().startswith("commit=")
    )


def _covered(spark: SparkSession, root: str, names: list[str]) -> set[str]:
    """Commits replaced by a finished snapshot: those listed in a snapshot's ``_covers``."""
    covers = [f"{_commits(root)}/commit={n}/_covers" for n in names if n.startswith(SNAPSHOT)]
    covers = [c for c in covers if path_exists(spark, c)]
    if not covers:
        return set()
    return {r["value"] for r in spark.read.text(covers).collect()}


def _live_commits(spark: SparkSession, root: str) -> list[str]:
    names = _commit_names(spark, root)
    covered = _covered(spark, root, names)
    return [n for n in names if n not in covered]


def _read_commits(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [COMMIT])
    base = _commits(root)
    live = _live_commits(spark, root)
    return spark.read.schema(full).option("basePath", base).parquet(*[f"{base}/commit={n}" for n in live])


def _compact(spark: SparkSession, root: str, schema: T.StructType, reduce) -> str:
    """Replace the live commits by one snapshot commit holding ``reduce`` of their rows.

    The snapshot is written first and names the commits it replaces afterwards, in its hidden
    ``_covers`` file; readers skip only commits named there. A compaction that stops half-way
    leaves a snapshot without ``_covers``, read like any commit, with rows that change nothing.
    Commits written while it runs are not covered and stay live. Nothing is deleted.
    """
    live = _live_commits(spark, root)
    snapshot_id = new_commit_id(SNAPSHOT)
    base = _commits(root)
    rows = spark.read.schema(T.StructType(schema.fields + [COMMIT])).option("basePath", base).parquet(
        *[f"{base}/commit={n}" for n in live]
    )
    _write_commit(reduce(rows.drop("commit")).select(*schema.fieldNames()), root, snapshot_id)
    spark.createDataFrame([(n,) for n in live], "value string").coalesce(1).write.text(
        f"{base}/commit={snapshot_id}/_covers"
    )
    return snapshot_id


def _ensure(spark: SparkSession, root: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` at ``root`` unless it exists; True if created."""
    if path_exists(spark, _commits(root)):
        return False
    _write_commit(spark.createDataFrame([], schema), root, new_commit_id("create"))
    return True


# ---------------------------------------------------------------------------------------------
# Listing table


def ensure_listing_table(spark: SparkSession, root: str) -> bool:
    """Create the listing table (15 stored columns, keyed by link) if absent; keep its rows."""
    return _ensure(spark, root, BACKING_SCHEMA)


def import_snapshot(spark: SparkSession, root: str, snapshot: DataFrame) -> None:
    """Add rows of an existing keyed table as they are, older than every message."""
    ensure_listing_table(spark, root)
    rows = snapshot.select(
        *[F.col(f.name).cast(f.dataType) for f in STORED_SCHEMA.fields],
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in POSITION_COLUMNS],
    )
    _write_commit(rows, root, new_commit_id("import"))


def upsert_latest(latest: DataFrame, root: str, write_time: F.Column | None = None, commit_id: str | None = None) -> str:
    """Write one row per link (``latest_per_link`` output) as a commit, stamped ``inserted_at``.

    The rows replace earlier rows of their links whole, NULLs included, unless an earlier
    commit holds a newer message of the link.
    """
    commit_id = commit_id or new_commit_id()
    stamp = write_time if write_time is not None else F.current_timestamp()
    rows = latest.select(
        *[F.col(f).cast(LISTING_SCHEMA[f].dataType) for f in STORED_FIELDS],
        stamp.alias("inserted_at"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    )
    _write_commit(rows, root, commit_id)
    return commit_id


def read_listing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every committed row with its message position (before reduction to one per link)."""
    return _read_commits(spark, root, BACKING_SCHEMA)


def _latest_rows(rows: DataFrame) -> DataFrame:
    """Latest row per link by message position; snapshot rows (no position) come last."""
    order = [
        F.col("msg_timestamp").desc_nulls_last(),
        F.col("msg_partition").desc_nulls_last(),
        F.col("msg_offset").desc_nulls_last(),
        F.col("inserted_at").desc_nulls_last(),
    ]
    return latest_by(rows, "link", order).select(*BACKING_SCHEMA.fieldNames())


def current_listings(spark: SparkSession, root: str) -> DataFrame:
    """The table as users see it: one row per link, the 15 stored columns."""
    return _latest_rows(read_listing_rows(spark, root)).select(*STORED_SCHEMA.fieldNames())


def compact_listing_table(spark: SparkSession, root: str) -> str:
    """Fold the live commits into one snapshot of the latest row per link, positions kept.

    Later reads scan the snapshot and newer commits only, so they cost the table's size, not
    its history. Safe to run while writers append and to run again after a failure.
    """
    return _compact(spark, root, BACKING_SCHEMA, _latest_rows)


def register_listing_view(spark: SparkSession, root: str, name: str = "listings") -> DataFrame:
    """Expose the current listings to SQL as a temporary view named ``name``."""
    current = current_listings(spark, root)
    current.createOrReplaceTempView(name)
    return current


def ensure_catalog_table(spark: SparkSession, table: str, location: str, using: str = "parquet") -> None:
    """Create the namespace and the listing table ``<namespace>.<name>`` where they are absent.

    The namespace lies at ``location`` and the table at ``location/<name>``, with the stored 15
    columns. Rows already there are kept, and an existing table is left as it is.
    """
    namespace, _, name = table.rpartition(".")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in STORED_SCHEMA.fields)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING {using} LOCATION '{location}/{name}'")


def merge_into_catalog_table(latest: DataFrame, table: str) -> None:
    """Upsert into a catalog table that supports MERGE: newer messages replace rows whole.

    The target needs the 15 stored columns plus ``msg_timestamp``, ``msg_partition`` and
    ``msg_offset``.
    """
    src = latest.select(
        *STORED_FIELDS,
        F.current_timestamp().alias("inserted_at"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    ).alias("s")
    t = F.col(f"{table}.msg_timestamp")
    newer = (
        t.isNull()
        | (F.col("s.msg_timestamp") > t)
        | ((F.col("s.msg_timestamp") == t) & (F.struct("s.msg_partition", "s.msg_offset") > F.struct(f"{table}.msg_partition", f"{table}.msg_offset")))
    )
    (
        src.mergeInto(table, F.col("s.link") == F.col(f"{table}.link"))
        .whenMatched(newer).updateAll()
        .whenNotMatched().insertAll()
        .merge()
    )


# ---------------------------------------------------------------------------------------------
# Rejects tables


def ensure_keyed_rows(spark: SparkSession, root: str, schema: T.StructType) -> bool:
    """Create an append-only table of rows identified by a key, if absent."""
    return _ensure(spark, root, schema)


def append_rows(rows: DataFrame, root: str, schema: T.StructType, commit_id: str | None = None) -> str:
    commit_id = commit_id or new_commit_id()
    _write_commit(rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]), root, commit_id)
    return commit_id


def read_keyed_rows(spark: SparkSession, root: str, key: list[str], schema: T.StructType) -> DataFrame:
    """One row per key: a retried write repeats identical rows, which count once."""
    return _read_commits(spark, root, schema).drop("commit").dropDuplicates(key)


def compact_keyed_rows(spark: SparkSession, root: str, key: list[str], schema: T.StructType = REJECT_SCHEMA) -> str:
    """Fold the live commits of a keyed append-only table into one snapshot, one row per key."""
    return _compact(spark, root, schema, lambda rows: rows.dropDuplicates(key))


def ensure_rejects_table(spark: SparkSession, root: str, schema: T.StructType = REJECT_SCHEMA) -> bool:
    return ensure_keyed_rows(spark, root, schema)


def append_rejects(rejects: DataFrame, root: str, commit_id: str | None = None, schema: T.StructType = REJECT_SCHEMA) -> str:
    return append_rows(rejects, root, schema, commit_id)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages, one per log position."""
    return read_keyed_rows(spark, root, ["partition", "offset"], REJECT_SCHEMA)


def read_card_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_keyed_rows(spark, root, ["page_id", "pos"], CARD_REJECT_SCHEMA)


# ---------------------------------------------------------------------------------------------
# Per-batch counts


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("stream", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("accepted", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)


def append_counts(spark: SparkSession, root: str, stream: str, batch_id: int, accepted: int, rejected: int) -> None:
    """Record a micro-batch's counts; batch ids restart with each checkpoint, which ``stream`` names."""
    df = spark.createDataFrame([(stream, batch_id, accepted, rejected)], COUNTS_SCHEMA)
    _write_commit(df.coalesce(1), f"{root.rstrip('/')}/batch_counts", new_commit_id(f"s{stream}-b{batch_id}"))


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    return _read_commits(spark, f"{root.rstrip('/')}/batch_counts", COUNTS_SCHEMA).drop("commit").dropDuplicates(["stream", "batch_id"])
