"""Approximate nearest neighbours by inner product, with one HNSW graph per shard.

Equal vectors are indexed once, with the smallest ids that hold them; more of them than results
wanted can never be needed. Distinct vectors are dealt to shards of bounded size by their hash. A
shard's index is a hierarchical navigable small-world graph in flat arrays: nodes are sorted by
level, and each level has one array of neighbours for its nodes. The index is written to the shared
folder, so a lost executor costs a re-read, not a rebuild.

Queries are packed in blocks. Every block meets every shard, and each shard's best are merged. A
whole block walks through a graph together, as array operations. Scores are inner products of the
original vectors in double precision.

Inner products of vectors of different length are no distance. Within a shard, one extra
coordinate makes all indexed vectors equally long without changing the order of their products.

Edge cases: vectors that are null, empty, zero or hold null or non-finite components take no part;
vectors of different dimension are never compared; ties go to the smaller id; an empty table gives
an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeledger.session import fresh_dir, ship_python_code

SHARD_VECTORS = 8192
BLOCK_QUERIES = 4096
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 128
INDEX_SCHEMA = "dimension int, shard int, vectors binary, ids binary, id_bounds binary, levels binary, neighbours binary"
FOUND_SCHEMA = "query_id long, vec_id long, score double"


class SmallWorldGraph:
    """HNSW over the rows of ``vectors``; row 0 is on the top level.

    ``levels[l]`` is the number of rows on level l or above; ``neighbours[l]`` holds, for each of
    them, the rows it links to, filled up with -1.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, neighbours: list[np.ndarray]) -> None:
        self.vectors, self.levels, self.neighbours = vectors, levels, neighbours

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, width: int = BUILD_WIDTH) -> SmallWorldGraph:
        sizes = [len(vectors)]
        while sizes[-1] > links:
            sizes.append(max(1, sizes[-1] // links))
        graph = cls(vectors, np.array(sizes, np.int32), [np.full((n, 2 * links), -1, np.int32) for n in sizes])
        for level in reversed(range(len(sizes))):
            done = min(sizes[level], max(64, sizes[level + 1] if level + 1 < len(sizes) else 0))
            graph._link(level, 0, done, None, links)
            while done < sizes[level]:
                stop = min(sizes[level], 2 * done, done + 1024)
                near, _ = graph.search(vectors[done:stop], width, down_to=level)
                graph._link(level, done, stop, near, links)
                done = stop
        return graph

    def _link(self, level: int, start: int, stop: int, near: np.ndarray | None, links: int) -> None:
        """Link rows start to stop to each other and to ``near``, rows found in the graph so far."""
        new = np.arange(start, stop)
        products = self.vectors[start:stop] @ self.vectors[start:stop].T
        np.fill_diagonal(products, -np.inf)
        among = np.argsort(-products, axis=1)[:, : 2 * links]
        candidates = np.where(np.take_along_axis(products, among, 1) > -np.inf, new[among], -1)
        if near is not None:
            candidates = np.hstack([near[:, : 3 * links], candidates])
        chosen = self._spread_out(new, candidates, links)
        table = self.neighbours[level]
        table[start:stop, :links] = chosen
        # Links back: each target chooses anew among its old neighbours and those that link to it.
        source, target = np.repeat(new, links), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        closeness = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-closeness, target))
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(nodes), 2 * links), -1, np.int64)
        kept = place < 2 * links
        back[np.repeat(np.arange(len(nodes)), count)[kept], place[kept]] = source[kept]
        for at in range(0, len(nodes), 512):
            own = nodes[at : at + 512]
            table[own] = self._spread_out(own, np.hstack([table[own], back[at : at + 512]]), 2 * links)

    def _spread_out(self, rows: np.ndarray, candidates: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` candidates of each row: first those closer to it than to one chosen before."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        candidates[candidates == rows[:, None]] = -1
        own = self.vectors[candidates]
        closeness = np.einsum("ijk,ik->ij", own, self.vectors[rows])
        closeness[candidates < 0] = -np.inf
        order = np.argsort(-closeness, axis=1)
        candidates, closeness = np.take_along_axis(candidates, order, 1), np.take_along_axis(closeness, order, 1)
        own = np.take_along_axis(own, order[:, :, None], 1)
        between = own @ own.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for i in range(candidates.shape[1]):
            rival = np.where(chosen[:, :i], between[:, i, :i], -np.inf).max(axis=1, initial=-np.inf)
            chosen[:, i] = (candidates[:, i] >= 0) & (closeness[:, i] > rival)
        rank = np.argsort(np.where(candidates < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :keep]
        found = np.take_along_axis(candidates, rank, 1)
        return np.pad(found, ((0, 0), (0, keep - found.shape[1])), constant_values=-1)

    def search(self, queries: np.ndarray, width: int, down_to: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(rows, products) of the nearest found on level ``down_to``, nearest first, -1 for none."""
        seeds = np.zeros((len(queries), 1), np.int64)
        top = len(self.levels) - 1
        for level in range(top, down_to - 1, -1):
            at_end = level == down_to
            seeds, products = self._search_level(queries, seeds, level, width if at_end else 4)
        return seeds, products

    def _search_level(self, queries, seeds, level, width) -> tuple[np.ndarray, np.ndarray]:
        count, table = len(queries), self.neighbours[level]
        rows = np.full((count, width), -1, np.int64)
        products = np.full((count, width), -np.inf, np.float32)
        rows[:, : seeds.shape[1]] = seeds[:, :width]
        products[:, : seeds.shape[1]] = np.einsum("ijk,ik->ij", self.vectors[rows[:, : seeds.shape[1]]], queries)
        products[rows < 0] = -np.inf
        expanded = rows < 0
        # One extra column takes the marks of missing neighbours (-1).
        seen = np.zeros((count, self.levels[level] + 1), bool)
        np.put_along_axis(seen, rows, True, axis=1)
        active = np.arange(count)
        while len(active):
            best = np.argmin(expanded[active], axis=1)
            is_open = ~expanded[active, best]
            active, best = active[is_open], best[is_open]
            if not len(active):
                break
            expanded[active, best] = True
            near = table[rows[active, best]].astype(np.int64)
            fresh = ~seen[active[:, None], near] & (near >= 0)
            seen[active[:, None], near] = True
            close = np.einsum("ijk,ik->ij", self.vectors[near], queries[active])
            close[~fresh] = -np.inf
            all_products = np.hstack([products[active], close])
            order = np.argsort(-all_products, axis=1, kind="stable")[:, :width]
            products[active] = np.take_along_axis(all_products, order, 1)
            rows[active] = np.take_along_axis(np.hstack([rows[active], np.where(fresh, near, -1)]), order, 1)
            done = np.hstack([expanded[active], ~fresh])
            expanded[active] = np.take_along_axis(done, order, 1)
        return rows, products


def _equally_long(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate, which brings all to the length of the longest."""
    squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
    rest = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0.0))
    return np.hstack([vectors, rest[:, None].astype(np.float32)])


def usable(vector: Column) -> Column:
    """Whether a vector can be compared: present, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def build_index(embeddings: DataFrame, copies: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The index of (vec_id, vector) rows: one row per shard, read back from the shared folder.

    ``copies`` is the number of ids kept for equal vectors, smallest first.
    """
    spark = embeddings.sparkSession
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = (
        embeddings.withColumn("rank", rank)
        .where(F.col("rank") <= copies)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    folder = fresh_dir(spark, "neighbour-index")
    distinct.write.parquet(f"{folder}/vectors")
    distinct = spark.read.parquet(f"{folder}/vectors")
    shards = max(1, math.ceil(distinct.count() / shard_vectors))

    def build(group: pa.Table) -> pa.Table:
        dimension, shard = group.column("dimension")[0].as_py(), group.column("shard")[0].as_py()
        vectors = np.array(group.column("vector").combine_chunks().flatten(), np.float32).reshape(-1, dimension)
        lists = group.column("ids").to_pylist()
        # Any fixed order that does not follow the data will do for the levels.
        order = np.random.default_rng(0).permutation(len(vectors))
        vectors, lists = vectors[order], [lists[i] for i in order]
        graph = SmallWorldGraph.build(_equally_long(vectors))
        parts = {
            "vectors": vectors,
            "ids": np.array([i for own in lists for i in own], np.int64),
            "id_bounds": np.cumsum([0, *map(len, lists)]),
            "levels": graph.levels,
            "neighbours": np.concatenate([n.ravel() for n in graph.neighbours]),
        }
        row = {"dimension": pa.array([dimension], pa.int32()), "shard": pa.array([shard], pa.int32())}
        return pa.table(row | {k: pa.array([v.tobytes()], pa.binary()) for k, v in parts.items()})

    ship_python_code()
    dealt = distinct.select(
        F.size("vector").alias("dimension"),
        F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
        "vector",
        "ids",
    )
    dealt.groupBy("dimension", "shard").applyInArrow(build, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _search_shard(row: dict, queries: np.ndarray, query_ids: np.ndarray, k: int, width: int) -> pa.RecordBatch:
    """The ``k`` nearest of each query in one shard, as FOUND_SCHEMA rows."""
    vectors = np.frombuffer(row["vectors"], np.float32).reshape(-1, row["dimension"])
    ids, bounds = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["id_bounds"], np.int64)
    levels, flat = np.frombuffer(row["levels"], np.int32), np.frombuffer(row["neighbours"], np.int32)
    per_row = len(flat) // levels.sum()
    tables = [t.reshape(-1, per_row) for t in np.split(flat, np.cumsum(levels * per_row)[:-1])]
    graph = SmallWorldGraph(_equally_long(vectors), levels, tables)
    found = []
    for at in range(0, len(queries), 512):
        asked = queries[at : at + 512]
        rows, _ = graph.search(np.hstack([asked, np.zeros((len(asked), 1), np.float32)]), width)
        rows = rows[:, : k + 1]
        scores = np.einsum("ijk,ik->ij", vectors[rows].astype(np.float64), asked.astype(np.float64))
        query = np.repeat(np.arange(len(asked)), rows.shape[1])[rows.ravel() >= 0]
        row_of, score_of = rows.ravel()[rows.ravel() >= 0], scores.ravel()[rows.ravel() >= 0]
        count = bounds[row_of + 1] - bounds[row_of]
        slot = np.repeat(bounds[row_of] - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        query, score, vec = np.repeat(query, count), np.repeat(score_of, count), ids[slot]
        other = vec != query_ids[at + query]
        query, score, vec = query[other], score[other], vec[other]
        order = np.lexsort((vec, -score, query))
        query, score, vec = query[order], score[order], vec[order]
        first = np.searchsorted(query, query)
        best = np.arange(len(query)) - first < k
        found.append((query_ids[at + query[best]], vec[best], score[best]))
    columns = [np.concatenate(c) for c in zip(*found)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    width: int = SEARCH_WIDTH,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each row where ``is_query``.

    ``is_query`` is a condition on ``embeddings``. A query's own row is no candidate.
    """
    vector = F.col(vector_col).cast("array<float>")
    rows = embeddings.where(usable(vector)).select(
        F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")
    )
    index = build_index(rows.select("vec_id", "vector"), k + 1, shard_vectors)
    asked = rows.where("asked").select("vec_id", "vector")
    blocks = max(1, math.ceil(asked.count() / block_queries))

    def pack(group: pa.Table) -> pa.Table:
        key = {c: group.column(c).slice(0, 1) for c in ("dimension", "block")}
        vectors = np.array(group.column("vector").combine_chunks().flatten(), np.float32)
        ids = np.array(group.column("vec_id"), np.int64)
        return pa.table(key | {"queries": pa.array([vectors.tobytes()]), "query_ids": pa.array([ids.tobytes()])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                queries = np.frombuffer(row["queries"], np.float32).reshape(-1, row["dimension"])
                yield _search_shard(row, queries, np.frombuffer(row["query_ids"], np.int64), k, width)

    ship_python_code()
    packed = (
        asked.select(
            F.size("vector").alias("dimension"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
            "vec_id",
            "vector",
        )
        .groupBy("dimension", "block")
        .applyInArrow(pack, "dimension int, block int, queries binary, query_ids binary")
    )
    meetings = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, ["dimension", "block"])
    found = meetings.repartition("shard", "block").mapInArrow(search, FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
