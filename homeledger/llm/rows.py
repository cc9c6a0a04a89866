"""Reading rows inside Arrow passes: narrow inputs, null-free text, groups of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.session import cut_lineage


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, as (doc_id, text); a null text becomes empty."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )


def slices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that work arrays stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def slices_by_bytes(batches: Iterator[pa.RecordBatch], text_col: str, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or of a single longer row."""
    for batch in batches:
        ends = utf8_buffer(batch.column(text_col).fill_null(""))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and each row's bounds in them.

    Returns (bytes, offsets); row i is ``bytes[offsets[i]:offsets[i + 1]]``. Nothing is copied
    but the offsets.
    """
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), bounds - bounds[0]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def once_per_worker(make: Callable[..., Any], *args: Any) -> Any:
    """``make(*args)``, shared by all tasks that one Python worker runs.

    Tasks get this package's code by value, with module variables of their own. What is to outlive
    a task (a loaded tokenizer, results worth remembering) is kept in a module of the process. One
    object is kept per ``make``; other arguments replace it.
    """
    store = sys.modules.setdefault("homeledger_worker_store", ModuleType("homeledger_worker_store"))
    args_of, made = vars(store).get(make.__qualname__, (None, None))
    if made is None or args_of != args:
        made = make(*args)
        setattr(store, make.__qualname__, (args, made))
    return made


def drop_copies(docs: DataFrame, doc_id: Column, digest: Column, verdicts: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``verdicts`` (doc_id, digest, kept) does not keep.

    Rows are told apart by id and digest, null ids included, so another text under the id of a copy
    stays. Of kept rows that share both, one stays. The columns of ``docs`` may have any names.
    """
    same = ["doc_id", "digest"]
    copies = verdicts.groupBy(*same).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    copies = cut_lineage(copies.where("NOT kept OR n > 1"))
    rows = docs.select(F.struct("*").alias("row"), doc_id.alias("doc_id"), digest.alias("digest"))
    matches = rows["doc_id"].eqNullSafe(copies["doc_id"]) & (rows["digest"] == copies["digest"])
    others = rows.join(copies, matches, "left_anti")
    repeated = copies.where("kept")
    if not repeated.isEmpty():
        matches = rows["doc_id"].eqNullSafe(repeated["doc_id"]) & (rows["digest"] == repeated["digest"])
        others = others.unionByName(rows.join(repeated, matches, "left_semi").dropDuplicates(same))
    return others.select("row.*")
