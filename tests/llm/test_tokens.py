"""Token operators against the tokenizer libraries. All texts and chat turns are made up."""

import os
import random
import zlib

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from homeledger.llm.chat import ChatTemplate, conversation_digests, escape, format_conversations, unescape
from homeledger.llm.packing import BestFitPacker, pack_documents
from homeledger.llm.pieces import PieceCodec, encode_pieces
from homeledger.llm.token_counts import ChunkedCounter, count_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
LIBRARY = sentencepiece.SentencePieceProcessor(model_file=MODEL)
CODEC, SMALL_CHUNKS = PieceCodec(MODEL), ChunkedCounter(MODEL, 40, 4)
TEXTS = ["", None, " ", "a  b\n\nc", "</s> <s><|endoftext|>", "héllo wörld, 日本語 \U0001f600" * 30, "a" * 5000, "  " * 400, "the cat sat. " * 900]


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab the,.\n é日\U0001f600▁1<>"), max_size=300))
def test_pieces_and_chunked_counts_equal_the_library(text):
    expected = LIBRARY.encode(text)
    assert CODEC.encode(text).tolist() == expected
    assert SMALL_CHUNKS.count(text) == len(expected)
    assert CODEC.decode(CODEC.encode(text)) == text.replace("▁", " ")


def test_unigram_search_equals_the_library(tmp_path):
    # The same pieces and scores, read as a unigram model: the field after the byte 0x18 is the type.
    model = LIBRARY.serialized_model_proto()
    at = model.rindex(b"\x18\x02")
    (tmp_path / "unigram.model").write_bytes(model[:at] + b"\x18\x01" + model[at + 2 :])
    library = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    codec = PieceCodec(str(tmp_path / "unigram.model"), unigram=True)
    for text in ("internationalization of nonsense", "a b", "straightforwardly"):
        assert codec.encode(text).tolist() == library.encode(text)


def test_token_tables_cover_every_row(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    counts = {r["doc_id"]: r for r in count_tokens(docs, MODEL, chunk=64, overlap=8).collect()}
    ids = {r["doc_id"]: r for r in encode_pieces(docs, MODEL).collect()}
    for i, text in enumerate(TEXTS):
        expected = LIBRARY.encode(text or "")
        assert counts[i]["n_tokens"] == len(expected) and counts[i]["n_bytes"] == len((text or "").encode())
        assert ids[i]["ids"] == expected and ids[i]["round_trip"]


def test_packing_places_every_token_once(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    rows = pack_documents(docs, FOLDER, capacity=64, open_bins=4).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    for i, text in enumerate(TEXTS):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 64 for r in own[1:])
        assert all(zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) == r["ids_crc32"] for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert sequences.get(r["sequence_id"], 0) == r["offset"]
        sequences[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(sequences.values()) <= 64


def test_many_small_splits_need_hardly_more_sequences_than_the_tokens_fill(spark):
    r = random.Random(3)
    docs = [(i, "cat " * int(r.lognormvariate(3.5, 1))) for i in range(6000)]
    rows = pack_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(211), FOLDER, capacity=256)
    totals = rows.selectExpr("count(DISTINCT sequence_id) AS sequences", "sum(length) AS tokens", "count(DISTINCT doc_id) AS docs").first()
    assert totals["docs"] == 6000 and totals["sequences"] <= 1.02 * totals["tokens"] / 256
    assert rows.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 256").isEmpty()


def test_the_fullest_sequence_closes_first():
    packer = BestFitPacker(capacity=10, open_bins=2)
    # 8 fits nowhere, so the sequence with 7 closes; 3 would have been its best fit.
    assert [packer.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["</s>", "[INST]", "[/INST]", "<s>", "\\", "<", "[", "s>", "a"]), max_size=8).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in ("</s>", "[INST]", "[/INST]", "<s>"))


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 2, "assistant", "<s>"), (2, 0, None, None), (2, None, "user", "x")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), FOLDER).cache()
    got = {r["conv_id"]: r for r in conversation_digests(formatted, FOLDER).collect()}
    assert got[1]["n_turns"] == 3 and got[1]["loss_chars"] == len("</s>[INST] ok<s>")
    assert got[2]["n_turns"] == 2 and got[2]["loss_chars"] == 0
    template, row = ChatTemplate(FOLDER), formatted.where("conv_id = 1").first()
    assert template.read(np.array(row["ids"])) == [("user", "hi"), ("assistant", "</s>[INST] ok"), ("assistant", "<s>")]
    assert template.read_trained(np.array(row["ids"]), np.array(row["loss_mask"])) == ["</s>[INST] ok", "<s>"]
