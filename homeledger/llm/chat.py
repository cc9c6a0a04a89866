"""Chat formatting at token level: conversations as one id sequence with a loss mask.

Every role name and every text is encoded on its own, so no token can cross a border between the
template and what people wrote. Reserved ids, which no text can encode to, are spliced in between:

    <s> role [INST] text </s>     for each turn, in the order of ``turn``

The loss mask covers the texts of the trained role. It is derived from the segments' lengths by
prefix sums: +1 where such a text starts, -1 where it ends, summed up.

The same sequence is also written as text. There, control strings that occur in what people wrote
get a backslash after their first character (one more, if they already have some), which
``unescape`` takes away again.

Edge cases: null roles and texts count as empty; rows that repeat a turn are all kept, ordered by
role and text; a conversation without a trained text has a mask of zeros.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.rows import once_per_worker
from homeledger.llm.tokenizer import ByteTokenizer
from homeledger.session import ship_python_code

TURN, TEXT, END = "<s>", "[INST]", "</s>"
CONTROLS = (TURN, TEXT, END, "[/INST]")
_PLAIN = re.compile("|".join(f"{re.escape(c[0])}(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(f"{re.escape(c[0])}\\\\(?=\\\\*{re.escape(c[1:])})" for c in CONTROLS))
FORMATTED_SCHEMA = "conv_id long, formatted string, ids array<int>, loss_mask array<tinyint>"


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


class ChatTemplate:
    """Builds and reads token sequences of conversations."""

    def __init__(self, tokenizer_dir: str, trained_role: str = "assistant") -> None:
        self.tokenizer = ByteTokenizer(tokenizer_dir, special=False)
        self.turn_id, self.text_id, self.end_id = (self.tokenizer.size + i for i in range(3))
        self.trained_role = trained_role

    def build(self, turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
        """(formatted text, ids, loss mask) of (role, text) turns."""
        segments, trained, written = [], [], []
        for role, text in turns:
            role, text = escape(role), escape(text)
            segments += [[self.turn_id], self.tokenizer.encode(role), [self.text_id], self.tokenizer.encode(text), [self.end_id]]
            trained += [0, 0, 0, role == self.trained_role, 0]
            written += [TURN, role, TEXT, text, END]
        lengths = np.array([len(s) for s in segments], np.int64)
        ends, on = np.cumsum(lengths), np.array(trained, bool)
        steps = np.zeros(ends[-1] + 1, np.int64)
        np.add.at(steps, (ends - lengths)[on], 1)
        np.add.at(steps, ends[on], -1)
        return "".join(written), np.concatenate(segments).astype(np.int32), np.cumsum(steps[:-1]).astype(np.int8)

    def read(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """The (role, text) turns of a token sequence."""
        starts, texts, ends = (np.flatnonzero(ids == i) for i in (self.turn_id, self.text_id, self.end_id))
        decode = self.tokenizer.decode
        return [
            (unescape(decode(ids[a + 1 : b])), unescape(decode(ids[b + 1 : c])))
            for a, b, c in zip(starts, texts, ends)
        ]

    def read_trained(self, ids: np.ndarray, mask: np.ndarray) -> list[str]:
        """The texts under the loss mask, in order."""
        edges = np.flatnonzero(np.diff(np.r_[0, mask, 0]))
        return [unescape(self.tokenizer.decode(ids[a:b])) for a, b in zip(edges[::2], edges[1::2])]


def format_conversations(turns: DataFrame, tokenizer_dir: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): formatted, ids, loss_mask."""
    narrow = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")],
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = once_per_worker(ChatTemplate, tokenizer_dir, trained_role)
        rows = (
            row
            for batch in batches
            for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))
        )
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            formatted, ids, mask = template.build([(role, text) for _, role, text in own])
            columns = [pa.array([conv_id], pa.int64()), pa.array([formatted]), pa.array([ids]), pa.array([mask])]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "ids", "loss_mask"])

    ship_python_code()
    return (
        narrow.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, FORMATTED_SCHEMA)
    )


def conversation_digests(formatted: DataFrame, tokenizer_dir: str, trained_role: str = "assistant") -> DataFrame:
    """What formatted conversations hold, read back from their ids and masks.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline for each turn), loss_chars and
    loss_sha256 (of the texts under the mask, joined), formatted_chars, n_tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = once_per_worker(ChatTemplate, tokenizer_dir, trained_role)
        for batch in batches:
            ids = [np.array(i.values) for i in batch.column("ids")]
            masks = [np.array(m.values) for m in batch.column("loss_mask")]
            turns = [template.read(i) for i in ids]
            columns = {
                "conv_id": batch.column("conv_id"),
                "n_turns": pa.array([len(t) for t in turns], pa.int64()),
                "turns": pa.array(["".join(f"{role}\n{text}\n" for role, text in t) for t in turns]),
                "trained": pa.array(["".join(template.read_trained(i, m)) for i, m in zip(ids, masks)]),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "formatted": batch.column("formatted"),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    ship_python_code()
    read = formatted.mapInArrow(
        run, "conv_id long, n_turns long, turns string, trained string, n_tokens long, formatted string"
    )
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_tokens",
    )
