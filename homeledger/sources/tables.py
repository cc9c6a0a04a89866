"""Reading the pipeline's inputs as batch or streaming DataFrames.

Inputs are Parquet tables named after what they hold (``listing_pages``, ``listing_messages``,
``listing_store``, ``model_replies``, ``search_areas``, ``page_selectors``) inside one folder.
The message log can also come from Kafka, whose source schema has the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.schemas import MESSAGE_LOG_SCHEMA, PAGE_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One named Parquet table of ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Spread an input that arrives in fewer than ``min_partitions`` splits over more tasks.

    This shuffles whole rows, so it is off unless asked for. It helps on one machine, where a
    small table held in one or two row groups keeps all but one or two cores idle.
    """
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def read_messages(
    spark: SparkSession, base_dir: str, name: str = "listing_messages", min_partitions: int | None = None
) -> DataFrame:
    """The message log as a batch DataFrame with the Kafka source columns."""
    return spread(_conform(read_table(spark, base_dir, name), MESSAGE_LOG_SCHEMA), min_partitions)


def read_messages_stream(
    spark: SparkSession,
    base_dir: str,
    glob: str = "listing_messages*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The message log as a stream of the Parquet tables in ``base_dir`` matching ``glob``.

    A table may be a single file or a folder of part files.

    The schema is fixed, never inferred. Progress is kept by the query's checkpoint, so a run
    with a new checkpoint starts from the earliest file and one with an existing checkpoint
    resumes.
    """
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{glob}")


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str = "properties",
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The message log as a Kafka stream (needs the Kafka connector on the classpath)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in MESSAGE_LOG_SCHEMA.fields])


def read_pages(spark: SparkSession, base_dir: str, name: str = "listing_pages") -> DataFrame:
    """Fetched pages as a batch DataFrame with the fixed page schema."""
    return _conform(read_table(spark, base_dir, name), PAGE_SCHEMA)


def read_pages_stream(
    spark: SparkSession,
    base_dir: str,
    glob: str = "listing_pages*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Fetched pages as a stream of Parquet tables (files or folders) with the fixed page schema."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{glob}")
