"""SimHash near-duplicate detection with BK-trees over the fingerprints.

A document's fingerprint has a bit set if more than half of its word shingles' XXH64 hashes have
it set. Documents whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form components.

Finding the links: equal fingerprints are first reduced to one row. Each fingerprint is cut into
``blocks`` bit ranges. Two fingerprints that differ in ``radius`` bits or fewer agree on at least
``blocks - radius`` whole ranges, so every fingerprint is sent to one shard for each choice of that
many ranges, and any linked pair meets in a shard. A shard holds a BK-tree: a node's children are
keyed by their Hamming distance to it, and a search follows only edges whose key lies within
``radius`` of the query's own distance. All trees of a task live in one set of flat arrays and all
its queries walk down together. A shard reports its links as stars, one edge per fingerprint at
most, so a dense group never costs a row per pair.

Edge cases: a null or empty text has fingerprint zero and is linked like any other; a null id comes
after all others; repeated ids keep one row each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.rows import drop_copies, id_and_text
from homeledger.operators.components import connected_components
from homeledger.operators.hot_keys import join_hot_keys_apart
from homeledger.session import cut_lineage, ship_python_code

SHINGLE_WORDS = 3
RADIUS = 3
BLOCKS = 5
HASH_SEED = 42
_BLOCK_ROWS = 1 << 16
_FRONTIER = 1 << 20


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of UTF-8 ``text``, with A-Z lower-cased and words cut at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1 :]
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(64, np.int64)
    for at in range(0, len(starts), _BLOCK_ROWS):
        bounds = zip(starts[at : at + _BLOCK_ROWS].tolist(), ends[at : at + _BLOCK_ROWS].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in bounds], np.uint64)
        # One byte lane per bit; up to 255 rows are added as 64-bit words without a carry.
        lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
        totals += sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """(doc_id, fingerprint, text_hash) for every row; the fingerprint is the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(t.as_py().encode(), shingle_words) for t in batch.column("text")]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            columns = [batch.column("doc_id"), values, batch.column("text_hash")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fingerprint", "text_hash"])

    ship_python_code()
    rows = id_and_text(docs, id_col, text_col).withColumn("text_hash", F.xxhash64("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long, text_hash long")


class HammingForest:
    """BK-trees in flat arrays: one tree for each run of equal shard numbers.

    ``values`` are distinct within a shard. Edge k leads from node ``edge[k] // 65`` over distance
    ``edge[k] % 65`` to node ``child[k]``, and edges are sorted, so a node's edges within a range
    of distances are one slice.
    """

    def __init__(self, shard: np.ndarray, values: np.ndarray) -> None:
        self.values = values
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, np.int64)
        self.root = np.repeat(first, np.diff(np.r_[first, len(shard)]))
        at, rows = self.root.copy(), np.setdiff1d(np.arange(len(values)), first)
        edges, children = [], []
        while len(rows):
            slot = at[rows] * 65 + np.bitwise_count(values[rows] ^ values[at[rows]])
            taken, newest, inverse = np.unique(slot, return_index=True, return_inverse=True)
            edges.append(taken)
            children.append(rows[newest])
            at[rows] = rows[newest][inverse]
            rows = rows[at[rows] != rows]
        edge = np.concatenate(edges) if edges else np.empty(0, np.int64)
        order = np.argsort(edge)
        self.edge = edge[order]
        self.child = (np.concatenate(children) if children else np.empty(0, np.int64))[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query row, node) of one shard within ``radius``, in pieces of bounded size."""
        rows = np.arange(len(self.values))
        todo = [(rows[i : i + _FRONTIER], self.root[i : i + _FRONTIER]) for i in range(0, len(rows), _FRONTIER)]
        while todo:
            query, node = todo.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                todo += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.edge, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edge, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            if count.any():
                slot = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
                todo.append((np.repeat(query, count), self.child[slot]))


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of each pair (a, b) in place; a group's label is its smallest row."""
    while len(a):
        low = np.minimum(label[a], label[b])
        high = np.maximum(label[a], label[b])
        open_ = low != high
        a, b, low, high = a[open_], b[open_], low[open_], high[open_]
        np.minimum.at(label, high, low)
        while not np.array_equal(jumped := label[label], label):
            label[:] = jumped


def shard_stars(shard: np.ndarray, values: np.ndarray, radius: int) -> np.ndarray:
    """For each row, the smallest row of its shard that links lead to."""
    forest = HammingForest(shard, values)
    label = np.arange(len(values))
    for query, node in forest.links(radius):
        merge_labels(label, query, node)
    return label


def _runs(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Batches sorted by ``shard`` as tables of at least ``rows`` rows that never cut a shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if sum(b.num_rows for b in held) >= rows:
            shard = batch.column("shard").to_numpy()
            same = int(np.searchsorted(shard != held[-1].column("shard")[-1].as_py(), True))
            if same < batch.num_rows:
                yield pa.Table.from_batches([*held, batch.slice(0, same)])
                held, batch = [], batch.slice(same)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def near_fingerprint_edges(distinct: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(a, b) edges between the fingerprints of ``distinct`` that link all near ones.

    The edges connect the same groups as all pairs within ``radius`` bits would.
    """
    width = [(64 * i // blocks, 64 * (i + 1) // blocks) for i in range(blocks)]
    fp, keys = F.col("fingerprint"), []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum(((1 << (stop - start)) - 1) << start for start, stop in (width[i] for i in chosen))
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), fp.bitwiseAND(F.lit(signed))))
    sent = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("shard"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, 200_000):
            shard, marks = table.column("shard").to_numpy(), table.column("fingerprint").to_numpy()
            label = shard_stars(shard, marks.view(np.uint64), radius)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(marks[linked]), pa.array(marks[label[linked]])], ["a", "b"])

    ship_python_code()
    return sent.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a long, b long")


def _marked_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, radius: int, blocks: int
) -> DataFrame:
    """Every row's doc_id, fingerprint, text_hash and ``first``, its component's row with the smallest id.

    ``first`` is (no_id, id, text_hash), so a row without an id comes after all others.
    """
    marked = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_hash")
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("rows")))
    groups = connected_components(near_fingerprint_edges(distinct, radius, blocks))
    named = cut_lineage(
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
            "fingerprint", "first", "rows", F.coalesce("component", "fingerprint").alias("component")
        )
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("members"))
    named = join_hot_keys_apart(named.drop("first"), firsts, "component", "members", named.count())
    return join_hot_keys_apart(marked, named.drop("component"), "fingerprint", "rows", marked.count())


def near_duplicate_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    blocks: int = BLOCKS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest doc_id that can
    be reached over links, the row's own id included. It is null only if no such row has an id.
    """
    found = _marked_components(docs, id_col, text_col, shingle_words, radius, blocks)
    return found.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the row of each component whose id is smallest; columns are unchanged.

    Null ids come last. Of rows that share the smallest id, the one whose text hashes lowest stays.
    """
    found = _marked_components(docs, id_col, text_col, SHINGLE_WORDS, RADIUS, BLOCKS)
    kept = F.col("doc_id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))
    verdicts = found.select("doc_id", F.col("text_hash").alias("digest"), kept.alias("kept"))
    row_hash = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    return drop_copies(docs, F.col(id_col).cast("long"), row_hash, verdicts)
