"""Cleans and packs a document corpus in five stages.

Each stage takes (spark, docs, sf_dir) and returns what it keeps. Its result is written as Parquet
to the shared folder and read again for the next stage, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from homeledger.llm.exact_dedup import drop_exact_duplicates
from homeledger.llm.jobs import language_network, toxicity_network
from homeledger.llm.language_id import drop_undetermined
from homeledger.llm.packing import pack_documents
from homeledger.llm.simhash import one_per_component
from homeledger.llm.toxicity import drop_toxic
from homeledger.session import fresh_dir
from homeledger.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    return drop_toxic(docs, toxicity_network(spark, sf_dir))


def remove_undetermined(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the known languages."""
    return drop_undetermined(docs, language_network(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_component(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each remaining document's pieces in the training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_undetermined),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
