"""Best-fit packing of tokenised documents into fixed-length training sequences.

Each task first packs the documents of its own input split. Packing is online and its memory is
bounded: at most ``open_bins`` sequences are open. They are found through a
bitset keyed by free space: the lowest set bit at or above a piece's length is the tightest fit.
When nothing fits and the limit is reached, the fullest open sequence closes.

Each split leaves some sequences part-filled, the more the smaller the splits are. Their pieces are
then dealt to a few tasks of bounded size, which pack them again from the longest to the shortest. Only
lengths and places move; no text is read twice.

A document longer than a sequence is cut into full pieces and one shorter first piece; only that
first piece needs to be packed.

Edge cases: a null or empty text is the end token alone; repeated rows are packed once each; an
empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.rows import id_and_text, once_per_worker, slices
from homeledger.llm.tokenizer import ByteTokenizer
from homeledger.session import cut_lineage, ship_python_code

SEQUENCE_TOKENS = 2048
OPEN_BINS = 1024
# Sequences with more than this share of free space are packed again, so many pieces to a task.
LOOSE_SHARE = 1 / 128
PIECES_PER_TASK = 8192
PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
)


class BestFitPacker:
    """Online best fit with a bounded number of open bins."""

    def __init__(self, capacity: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS, first_bin: int = 0) -> None:
        self.capacity, self.open_bins = capacity, open_bins
        self.next_bin = first_bin
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.free_sizes = 0
        self.count = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        found = bins.pop()
        if not bins:
            self.free_sizes &= ~(1 << free)
        self.count -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The (bin, offset) where ``length`` tokens go."""
        fitting = self.free_sizes >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            where = self._take(free)
        else:
            free, where = self.capacity, self.next_bin
            self.next_bin += 1
            if length < self.capacity and self.count == self.open_bins:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
        left = free - length
        if left:
            self.by_free[left].append(where)
            self.free_sizes |= 1 << left
            self.count += 1
        return where, self.capacity - free


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    end_id: int = 0,
) -> DataFrame:
    """One row per packed piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    ``start`` is the number of the document's tokens before the piece, ``offset`` its place in the
    sequence. Sequence ids are unique, with gaps between tasks.
    """
    return _packed_again(cut_lineage(_packed_by_split(docs, tokenizer_dir, id_col, text_col, capacity, open_bins, end_id)), capacity)


def _packed_by_split(
    docs: DataFrame, tokenizer_dir: str, id_col: str, text_col: str, capacity: int, open_bins: int, end_id: int
) -> DataFrame:
    """The documents of each input split packed on their own, in the order in which they are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = once_per_worker(ByteTokenizer, tokenizer_dir)
        packer = BestFitPacker(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for batch in slices(batches, 512):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(tokenizer.encode(text), end_id).astype("<u4")
                head = len(ids) % capacity or capacity
                start = 0
                for piece, stop in enumerate(range(head, len(ids) + 1, capacity)):
                    where, offset = packer.place(stop - start)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]), where, offset))
                    start = stop
            columns = [np.array(c, np.int32 if i == 1 else np.int64) for i, c in enumerate(zip(*rows))]
            if columns:
                names = [f.split()[0] for f in PIECE_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    ship_python_code()
    return id_and_text(docs, id_col, text_col).mapInArrow(run, PIECE_SCHEMA)


def _packed_again(packed: DataFrame, capacity: int) -> DataFrame:
    """``packed`` with the pieces of part-filled sequences moved together into fewer ones."""
    filled = packed.withColumn("filled", F.sum("length").over(Window.partitionBy("sequence_id")))
    is_loose = F.col("filled") < capacity * (1 - LOOSE_SHARE)
    loose = filled.where(is_loose).drop("filled")
    tasks = -(-loose.count() // PIECES_PER_TASK)
    if not tasks:
        return packed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids of the first packing stay below 1 << 62.
        packer = BestFitPacker(capacity, 2 * PIECES_PER_TASK, (1 << 62) + (TaskContext.get().partitionId() << 40))
        for batch in batches:
            if batch.num_rows:
                places = zip(*map(packer.place, batch.column("length").to_pylist()))
                moved = [pa.array(p, pa.int64()) for p in places]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *moved], batch.schema.names)

    ship_python_code()
    longest_first = loose.repartition(tasks).sortWithinPartitions(F.desc("length"), "doc_id", "piece")
    return filled.where(~is_loose).drop("filled").unionByName(longest_first.mapInArrow(run, PIECE_SCHEMA))
