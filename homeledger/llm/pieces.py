"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search goes through a text position by position. Each position keeps one backpointer, to the
start of the piece that ends there on the best path. Only positions within the longest piece's
length can still be extended, so only that window is retained. As soon as the paths of all its
positions run through one earlier boundary, the ids up to there are final and are committed.

The two kinds of model differ in which backpointer is best:

* unigram: the one with the highest sum of piece scores;
* byte-pair: the one whose piece may follow the last piece of the path behind it. A sequence is
  the encoding a byte-pair model gives exactly if each pair of neighbours is the encoding of its
  own text, so each position has one such backpointer, and the ids equal the library's.

If no piece of the vocabulary crosses from a Latin letter into another sign or a space, the paths
always meet there. The stretches between such places (words, mostly) are searched once and remembered.

Edge cases: null and empty texts have no ids; characters without a piece are spelled as bytes, or
are the unknown id if the model has no byte pieces; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from homeledger.llm.rows import id_and_text, once_per_worker, slices
from homeledger.session import ship_python_code

SPACE = "▁"
MEMORY_ENTRIES = 1_000_000
LONGEST_REMEMBERED = 64
HEAD_CHARS = 7
# A stretch is spaces, then other characters, then Latin letters and digits.
_LATIN = "A-Za-z0-9À-ɏ"
_STRETCH = re.compile(f"{SPACE}*[^{_LATIN}{SPACE}]*[{_LATIN}]*")
_ACROSS_STRETCHES = re.compile(f"[^{SPACE}]{SPACE}|[{_LATIN}][^{_LATIN}{SPACE}]")


class _Remembered(dict):
    """Results of ``find`` by text. Long texts are not kept, and a full memory starts afresh."""

    def __init__(self, find: Callable[[str], Any]) -> None:
        super().__init__()
        self.find = find

    def __missing__(self, text: str) -> Any:
        found = self.find(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[text] = found
        return found


class PieceCodec:
    """Encodes and decodes with the pieces of one SentencePiece model."""

    def __init__(self, model_file: str, unigram: bool = False) -> None:
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.piece_ids = {model.id_to_piece(i): i for i in ids if i not in special}
        self.score = {piece: model.get_score(i) for piece, i in self.piece_ids.items()}
        self.longest = max(map(len, self.piece_ids))
        self.piece_heads = {piece[:i] for piece in self.piece_ids for i in range(1, len(piece) + 1)}
        self.unigram = unigram
        self.unknown_score = min(self.score.values()) - 10.0
        self.stretches_meet = not any(map(_ACROSS_STRETCHES.search, self.piece_ids))
        self.spelling = [b""] * len(ids)
        for piece, i in self.piece_ids.items():
            self.spelling[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.spelling[i] = bytes([value])
        self.spelling[model.unk_id()] = " \u2047 ".encode()
        self._advance = self._advance_unigram if unigram else self._advance_pairs
        self.known_stretches = _Remembered(self._stretch_ids)
        self.known_steps = _Remembered(self._step)
        self.known_starts: dict[str, tuple[list[str], list[int], list]] = {}
        self.known_pairs: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> np.ndarray:
        normal = self.model.normalize(text)
        if not self.stretches_meet:
            return np.fromiter(chain.from_iterable(self.search(normal)), np.int32)
        stretches = _STRETCH.findall(normal)
        return np.frombuffer(b"".join(map(self.known_stretches.__getitem__, stretches)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space that encoding puts in front."""
        spelling = self.spelling
        return b"".join([spelling[i] for i in ids.tolist()]).decode(errors="replace").removeprefix(" ")

    def _stretch_ids(self, stretch: str) -> bytes:
        """The ids of a stretch as the bytes of an int32 array, which are quick to join."""
        return array("i", chain.from_iterable(self.search(stretch))).tobytes()

    def search(self, normal: str) -> Iterator[list[int]]:
        """Yield the ids of a normalised text, each part as soon as all surviving paths share it."""
        # For every position since the last commit: the piece that ends there, its start, and what
        # the search notes there (unigram: the path's score; byte-pair: the piece that may be under way).
        base = 0
        last, back, notes = map(list, self._known_start(normal[:HEAD_CHARS]))
        for start in range(HEAD_CHARS, len(normal), self.longest):
            stop = min(start + self.longest, len(normal))
            self._advance(normal, start + 1, stop + 1, base, last, back, notes)
            if stop - base > self.longest and stop < len(normal):
                meeting = self._meeting_position(back, base, stop)
                if meeting > base:
                    yield self._path_ids(last, back, base, meeting)
                    last, back, notes = last[meeting - base :], back[meeting - base :], notes[meeting - base :]
                    base = meeting
        yield self._path_ids(last, back, base, len(normal))

    def _known_start(self, head: str) -> tuple[list[str], list[int], list]:
        """The search state after the first characters of a stretch, which many stretches share."""
        state = self.known_starts.get(head)
        if state is None:
            state = ([""], [0], [0.0 if self.unigram else ""])
            self._advance(head, 1, len(head) + 1, 0, *state)
            if len(self.known_starts) >= MEMORY_ENTRIES // 8:
                self.known_starts.clear()
            self.known_starts[head] = state
        return state

    def _step(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """The longest end of ``text`` that a piece starts with, and all pieces that end ``text``, longest first.

        ``text`` is such an end itself, with the next character behind it. A single character
        counts as a piece.
        """
        ends = [text[i:] for i in range(len(text))]
        under_way = next((end for end in ends if end in self.piece_heads), "")
        return under_way, [(end, len(end)) for end in ends if end in self.piece_ids or len(end) == 1]

    def _advance_pairs(self, normal, begin, end, base, last, back, notes) -> None:
        """Find the one valid backpointer of each position from ``begin`` to before ``end``."""
        steps, known, under_way = self.known_steps, self.known_pairs.get, notes[-1]
        for stop in range(begin, end):
            under_way, pieces = steps[under_way + normal[stop - 1]]
            notes.append(under_way)
            for piece, length in pieces:
                pair = (last[stop - length - base], piece)
                fits = known(pair)
                if fits or (fits is None and self._may_follow(*pair)):
                    last.append(piece)
                    back.append(stop - length)
                    break

    def _advance_unigram(self, normal, begin, end, base, last, back, notes) -> None:
        """Find the backpointer of highest score of each position from ``begin`` to before ``end``."""
        for stop in range(begin, end):
            best = -np.inf
            for start in range(max(base, stop - self.longest), stop):
                piece = normal[start:stop]
                score = self.score.get(piece, self.unknown_score if start == stop - 1 else None)
                if score is not None and notes[start - base] + score > best:
                    best, chosen = notes[start - base] + score, (piece, start)
            last.append(chosen[0])
            back.append(chosen[1])
            notes.append(best)

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the characters of both pieces gives exactly these two."""
        if len(self.known_pairs) >= MEMORY_ENTRIES:
            self.known_pairs.clear()
        fits = self.known_pairs[before, piece] = self._stays_apart(list(before), list(piece))
        return fits

    def _stays_apart(self, left: list[str], right: list[str]) -> bool:
        score, parts, border = self.score.get, left + right, len(left) - 1
        merged = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while merged:
            at = merged.index(max(merged))
            if merged[at] == -np.inf:
                break
            if at == border:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del merged[at]
            if at:
                merged[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(merged):
                merged[at] = score(parts[at] + parts[at + 1], -np.inf)
            border -= at < border
        return len(parts) == 1 + (border >= 0)

    def _meeting_position(self, back: list[int], base: int, stop: int) -> int:
        """The last position that the best paths to all extendable positions run through."""
        heads = set(range(stop - self.longest + 1, stop + 1))
        while len(heads) > 1:
            furthest = max(heads)
            heads.remove(furthest)
            heads.add(back[furthest - base] if furthest > base else base)
        return heads.pop()

    def _path_ids(self, last: list[str], back: list[int], base: int, stop: int) -> list[int]:
        """The ids of the best path from ``base`` to ``stop``."""
        path = []
        while stop > base:
            path.append(last[stop - base])
            stop = back[stop - base]
        ids: list[int] = []
        for piece in reversed(path):
            if piece in self.piece_ids:
                ids.append(self.piece_ids[piece])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(self.model.unk_id())
        return ids


def encode_pieces(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", unigram: bool = False
) -> DataFrame:
    """(doc_id, ids, n_tokens, round_trip) for every row.

    ``round_trip`` says whether decoding ``ids`` gives the text back.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = once_per_worker(PieceCodec, model_file, unigram)
        for batch in slices(batches, 256):
            texts = batch.column("text").to_pylist()
            ids = [codec.encode(t) for t in texts]
            sizes = np.array([len(i) for i in ids], np.int64)
            bounds = pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32))
            lists = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(ids)))
            same = pa.array([codec.decode(i) == t for i, t in zip(ids, texts)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sizes), same], ["doc_id", "ids", "n_tokens", "round_trip"])

    ship_python_code()
    return id_and_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )
