"""Exact SentencePiece token counts of texts of any length.

Ordinary texts are encoded whole. A huge text is encoded in overlapping chunks, which are spliced
where both encodings hold the same token at the same offsets. For a byte-pair model such a common
token proves the splice: a sequence is the model's encoding exactly if each pair of neighbours is
the encoding of its own text, and with a common token every pair of neighbours in the spliced
sequence already stands in one of the two. If an overlap holds no common token, the next chunk
starts further back, at worst at the start of the text.

Edge cases: null and empty texts count zero tokens; rows are independent, so repeated rows and
ties need no rule; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from homeledger.llm.rows import id_and_text, once_per_worker, slices
from homeledger.session import ship_python_code

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256
TOKEN_LIMIT = 4096


class ChunkedCounter:
    """Token counts of single texts, with bounded work per encoding call."""

    def __init__(self, model_file: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.model.get_piece_size())
        # Characters a token covers; of a character spelled as bytes, the first byte stands for it.
        self.chars = np.array([self._chars(i) for i in ids], np.int64)

    def _chars(self, i: int) -> int:
        piece = self.model.id_to_piece(i)
        return int(not 0x80 <= int(piece[3:5], 16) < 0xC0) if self.model.is_byte(i) else len(piece)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.model.encode(text))
        return self._count_chunks(text)

    def _encode(self, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a chunk and the offset in ``text`` where each ends.

        The library puts a space before every text it encodes. A chunk inside a text replaces one
        of its own spaces by it where it can; elsewhere the extra space only disturbs the tokens
        before the splice.
        """
        ids = np.array(self.model.encode(text[start + (start > 0 and text[start] == " ") : stop]), np.int64)
        ends = np.cumsum(self.chars[ids])
        return ids, ends + (stop - ends[-1])

    def _count_chunks(self, text: str) -> int:
        total, stop = 0, self.chunk
        ids, ends = self._encode(text, 0, stop)
        while stop < len(text):
            longer, overlap, splice = min(len(text), stop + self.chunk), self.overlap, None
            while splice is None:
                # Behind the last splice there is nothing to align with: encode from the start of the text.
                start = stop - overlap if stop - overlap > ends[0] else 0
                new_ids, new_ends = self._encode(text, start, longer)
                splice = self._common_token(ids, ends, new_ids, new_ends) if start else (-1, -1)
                overlap *= 2
            old, new = splice
            total = total + old + 1 if start else 0
            ids, ends, stop = new_ids[new + 1 :], new_ends[new + 1 :], longer
        return total + len(ids)

    @staticmethod
    def _common_token(ids, ends, new_ids, new_ends) -> tuple[int, int] | None:
        """Positions of the last token that both encodings hold between the same two offsets."""
        _, old, new = np.intersect1d(ends, new_ends, return_indices=True)
        inside = (old > 0) & (new > 0)
        old, new = old[inside], new[inside]
        same = (ids[old] == new_ids[new]) & (ends[old - 1] == new_ends[new - 1])
        at = np.flatnonzero(same)
        return (int(old[at[-1]]), int(new[at[-1]])) if len(at) else None


def count_tokens(
    docs: DataFrame,
    model_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = TOKEN_LIMIT,
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = once_per_worker(ChunkedCounter, model_file, chunk, overlap)
        for batch in slices(batches, 512):
            texts = batch.column("text").to_pylist()
            tokens = np.array([counter.count(t) for t in texts], np.int64)
            sizes = np.array([len(t.encode()) for t in texts], np.int64)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    ship_python_code()
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
