"""Near and exact duplicate detection against brute force. All texts are made up."""

import hashlib
import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from homeledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from homeledger.llm.simhash import near_duplicate_components, one_per_component, text_fingerprint

SCHEMA = "doc_id long, text string, score double"


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts():
    r = random.Random(3)
    word = lambda: "".join(r.choice("abcdéß") for _ in range(r.randint(1, 6)))
    base = [[word() for _ in range(400)] for _ in range(12)]
    out = ["", None, " \t\n", "One", "one  TWO", "ÀB c d"]
    for words in base:
        out.append(" ".join(words))
        for _ in range(6):
            changed = list(words)
            changed[r.randrange(len(words))] = word()
            out.append(" ".join(changed))
    return out + [" ".join(word() for _ in range(80_000))]


def test_fingerprints_and_components_equal_brute_force(spark):
    texts = _texts()
    docs = spark.createDataFrame([(3 * i, t, 1.0) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r["doc_id"]: r for r in near_duplicate_components(docs).collect()}
    marks = {3 * i: _plain_fingerprint(t or "") for i, t in enumerate(texts)}
    parent = {i: i for i in marks}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(marks, 2):
        if (marks[a] ^ marks[b]).bit_count() <= 3:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    assert {i: r["fingerprint"] for i, r in got.items()} == {i: f"{m:016x}" for i, m in marks.items()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: root(i) for i in marks}
    kept = one_per_component(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {root(i) for i in marks}


def test_an_empty_text_has_fingerprint_zero():
    assert text_fingerprint(b" \n") == 0


ROWS = [(5, "a  b"), (2, "a b"), (9, "a\t\nb"), (4, None), (3, ""), (8, "a b"), (7, " a b"), (7, " a b")]


@pytest.mark.parametrize("weak_digest", [False, True])
def test_equal_texts_keep_their_smallest_id(spark, weak_digest):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in ROWS], SCHEMA)
    # A digest of the length alone makes different texts collide, so the bytes have to decide.
    digest = {"digest": lambda text: F.length(text).cast("string").cast("binary")} if weak_digest else {}
    got = sorted((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_duplicates(docs, **digest).collect())
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in ROWS]
    expected = []
    for i, text in plain:
        same = [j for j, other in plain if other == text]
        expected.append((i, min(same), len(same), i == min(same), hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(expected)


def test_dropping_copies_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in ROWS], SCHEMA)
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {2, 3, 7, 8}
    assert drop_exact_duplicates(docs.limit(0)).count() == 0
    assert near_duplicate_components(docs.limit(0)).count() == 0


def test_copies_are_dropped_row_by_row_whatever_their_ids(spark):
    rows = [(None, "a b"), (4, "a b"), (6, "a  b"), (None, "a b"), (6, "other"), (None, "no id"), (None, "no id"), (7, "twice"), (7, "twice"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], SCHEMA)
    kept = sorted(((r["doc_id"], r["text"]) for r in drop_exact_duplicates(docs).collect()), key=str)
    assert kept == sorted([(4, "a b"), (6, "other"), (None, "no id"), (7, "twice"), (None, "alone")], key=str)
    found = {(r["doc_id"], r["keep_id"], r["kept"]) for r in exact_duplicates(docs).collect() if r["group_size"] == 4}
    assert found == {(None, 4, False), (4, 4, True), (6, 4, False)}


def test_both_stages_take_any_ids_and_column_names(spark):
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(None, long), (None, long), (5, long), (5, "another text"), (6, long + " end"), (None, "one"), (None, "two words"), (8, "twice"), (8, "twice")]
    schema = "doc_id long, text string, _id int, _sha256 string, digest string, kept boolean, first int"
    docs = spark.createDataFrame([(i, t, 1, "x", "y", True, 2) for i, t in rows], schema)
    near = one_per_component(docs)
    assert near.schema == docs.schema
    expected = [(None, "one"), (None, "two words"), (5, "another text"), (5, long), (8, "twice")]
    assert sorted(((r["doc_id"], r["text"]) for r in near.collect()), key=str) == sorted(expected, key=str)
    exact = drop_exact_duplicates(docs)
    assert exact.schema == docs.schema
    assert sorted(((r["doc_id"], r["text"]) for r in exact.collect()), key=str) == sorted([*expected, (6, long + " end")], key=str)
    assert near_duplicate_components(docs.where("doc_id IS NULL")).where("component_id IS NULL").count() == 4
