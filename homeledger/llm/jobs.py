"""Runnable jobs over the text tables of one folder: each takes (spark, base_dir).

Tokenizer files come from ``tokenizer_dir``, by default the folder that the environment variable
TOKENIZER_DIR names; every worker must see it under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm import language_id, toxicity
from homeledger.llm.chat import conversation_digests, format_conversations
from homeledger.llm.exact_dedup import exact_duplicates
from homeledger.llm.filter_audit import audit_filter_orders, count_failures
from homeledger.llm.html_text import extract_main_text
from homeledger.llm.merkle import merkle_manifest
from homeledger.llm.neighbours import nearest_neighbours
from homeledger.llm.packing import pack_documents
from homeledger.llm.personal_data import find_personal_data, personal_data_report
from homeledger.llm.pieces import encode_pieces
from homeledger.llm.sampling import held_out
from homeledger.llm.simhash import near_duplicate_components
from homeledger.llm.token_counts import count_tokens
from homeledger.session import cut_lineage
from homeledger.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def _tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def conversation_format_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format the conversations of ``turns`` and report what their ids and loss masks hold."""
    folder = _tokenizers(tokenizer_dir)
    return conversation_digests(cut_lineage(format_conversations(turns, folder)), folder)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    return near_duplicate_components(read_table(spark, base_dir, "documents"))


def toxicity_network(spark: SparkSession, base_dir: str) -> toxicity.TextNetwork | None:
    """The toxicity network, fitted on labelled documents outside the test fold."""
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic")
    docs = read_table(spark, base_dir, "documents").where(~held_out(F.col("doc_id")))
    return toxicity.train_on_labels(docs.select("doc_id", "text", "lang"), labels)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, with its fold."""
    docs = read_table(spark, base_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_network(spark, base_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def language_network(spark: SparkSession, base_dir: str) -> language_id.ByteNetwork | None:
    """The language network, fitted on documents of known language outside the test fold."""
    docs = read_table(spark, base_dir, "documents").where(~held_out(F.col("doc_id")))
    return language_id.train_on_languages(docs.select("doc_id", "text", "lang"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, with its fold."""
    docs = read_table(spark, base_dir, "documents")
    found = language_id.identify_language(docs, language_network(spark, base_dir))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece token count of every document."""
    model = os.path.join(_tokenizers(tokenizer_dir), PIECE_MODEL)
    return count_tokens(read_table(spark, base_dir, "documents"), model)


def document_piece_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = os.path.join(_tokenizers(tokenizer_dir), PIECE_MODEL)
    return encode_pieces(read_table(spark, base_dir, "documents"), model)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), _tokenizers(tokenizer_dir))


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the row that stays of its group of equal texts."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hash tree over all documents, checked with every fifth document's text changed."""
    fifth = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return merkle_manifest(read_table(spark, base_dir, "documents"), tampered=fifth)


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    return personal_data_report(find_personal_data(read_table(spark, base_dir, "documents")))


def filter_order_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each quality filter removes per language, in every order of the filters."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    return audit_filter_orders(count_failures(docs, labels))
