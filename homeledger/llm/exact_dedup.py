"""Exact deduplication with streaming state that never expires.

Texts are equal when they are identical after each run of ASCII white space became one space. A
stream of (digest, id, file) rows keeps one state entry per digest in a RocksDB store on disk: the
digest, the smallest id seen, the file that holds that row, and the number of rows. Nothing
expires, so a copy is recognised however late it arrives, and a restart from the same checkpoint
goes on from the stored state. Counts are combined before they reach the state, so a text that
makes up a third of the input costs one row per task.

A digest seen more than once is a hit. Hits are checked on their full bytes: their texts are
grouped by the text itself, so two texts that only share a digest stay apart.

Everything runs as DataFrame and SQL operations. Edge cases: a null text counts as empty, and
empty texts equal each other; a null id comes after all others, so it stays only where no equal text
has an id; rows that repeat an id count in ``group_size``; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.rows import drop_copies
from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.session import cut_lineage, fresh_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Many partitions hold little state each; their files then take no space in advance.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
DIGEST_SCHEMA = "digest binary, doc_id long, source_file string"
CHANGE_SCHEMA = "digest binary, keep_id long, keep_file string, group_size long"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    # Single spaces are left alone, which keeps the number of replacements small.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def sha256_digest(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _first_row(doc_id: str, file: str) -> Column:
    """The (no_id, id, file) of the smallest id in a group; null ids come last."""
    return F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), F.col(file).alias("file")))


def keep_first_seen(spark: SparkSession, digests_dir: str, state_dir: str, changes_dir: str) -> None:
    """Run the stateful stream over all digest files that ``state_dir`` has not seen yet.

    Every changed state entry (digest, keep_id, keep_file, group_size) is written to
    ``changes_dir``, in a folder named after its micro-batch, so a repeated micro-batch replaces
    its own rows.
    """
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    try:
        arrivals = spark.readStream.schema(DIGEST_SCHEMA).parquet(digests_dir)
        state = arrivals.groupBy("digest").agg(
            _first_row("doc_id", "source_file").alias("first"), F.count(F.lit(1)).alias("group_size")
        )
        changes = state.select(
            "digest", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"), "group_size"
        )
        query = (
            changes.writeStream.outputMode("update")
            .option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .foreachBatch(lambda rows, batch: rows.write.mode("overwrite").parquet(f"{changes_dir}/batch={batch}"))
            .start()
        )
        query.awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest: Callable[[Column], Column] = sha256_digest,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256, keep_file.

    ``keep_id`` is the smallest doc_id among equal texts, ``group_size`` their number, ``kept`` whether
    the row has that id (several rows do if they repeat it),
    ``text_sha256`` the hex SHA-256 of the normalised text, and ``keep_file`` the input file that
    holds the row that stays. ``digest`` maps a normalised text to the binary key of the state.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "exact-dedup")
    content = normalised(F.col(text_col).cast("string"))
    doc_id = F.col(id_col).cast("long").alias("doc_id")
    docs.select(content.alias("content"), doc_id, F.input_file_name().alias("source_file")).select(
        digest(F.col("content")).alias("digest"),
        "doc_id",
        "source_file",
        F.unhex(F.sha2("content", 256)).alias("sha256"),
    ).write.parquet(f"{work}/digests")
    keep_first_seen(spark, f"{work}/digests", f"{work}/state", f"{work}/changes")

    rows = spark.read.schema(f"{DIGEST_SCHEMA}, sha256 binary").parquet(f"{work}/digests").drop("source_file")
    state = (
        spark.read.schema(CHANGE_SCHEMA)
        .parquet(f"{work}/changes")
        .groupBy("digest")
        .agg(_first_row("keep_id", "keep_file").alias("first"), F.max("group_size").alias("group_size"))
        .select("digest", F.col("first.id").alias("keep_id"), F.col("first.file").alias("keep_file"), "group_size")
    )

    hits = state.where("group_size > 1").select("digest")
    texts = docs.select(digest(content).alias("digest"), content.alias("content"), doc_id)
    by_bytes = (
        texts.join(hits, "digest", "left_semi")
        .groupBy("digest", "content")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    shared = cut_lineage(by_bytes.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"))
    state = state.withColumn("rows", F.col("group_size"))
    found = join_hot_keys_apart(rows, state, "digest", "rows", rows.count())
    if not shared.isEmpty():
        # Different texts under one digest: those rows are told apart by the text itself.
        apart = texts.join(shared, "digest", "left_semi").join(by_bytes, ["digest", "content"])
        apart = apart.withColumn("sha256", F.unhex(F.sha2("content", 256))).withColumn("keep_file", F.lit(None).cast("string"))
        found = found.join(shared, "digest", "left_anti").unionByName(apart.drop("content"))
    return found.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"),
        "keep_file",
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only one row of each group of equal texts, of its smallest id; columns are unchanged.

    Rows are told apart by id and text, so a different text under the id of a copy stays. Of rows
    that repeat both, one stays.
    """
    copies = exact_duplicates(docs, id_col, text_col).where("group_size > 1")
    row_digest = F.sha2(normalised(F.col(text_col).cast("string")), 256)
    return drop_copies(
        docs, F.col(id_col).cast("long"), row_digest, copies.select("doc_id", F.col("text_sha256").alias("digest"), "kept")
    )
