"""Byte-level BPE encoding with the ids of a ``tokenizers`` file, at the speed of ``tiktoken``.

``byte_bpe_50k.tiktoken`` holds the same vocabulary as ``byte_bpe_50k.json``. Both libraries give
the same ids; texts with characters outside the Latin blocks and general punctuation, where their
Unicode tables may differ in age, go to ``tokenizers`` itself.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

NAME = "byte_bpe_50k"
END_OF_TEXT = "<|endoftext|>"
# The pattern that splits text into words before merging, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_UNCOMMON = re.compile(r"[^\t-\r -~¡-ɏ‐-‧€]")


class ByteTokenizer:
    """Ids of ``byte_bpe_50k``; ``special`` says whether the end-of-text string in a text is its token."""

    def __init__(self, folder: str, special: bool = True) -> None:
        with open(os.path.join(folder, f"{NAME}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks) + 1
        self.fast = tiktoken.Encoding(NAME, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.exact = Tokenizer.from_file(os.path.join(folder, f"{NAME}.json"))
        self.exact.encode_special_tokens = not special
        self.special = special

    def encode(self, text: str) -> np.ndarray:
        if _UNCOMMON.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        allowed = {END_OF_TEXT} if self.special else set()
        return self.fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    def decode(self, ids: np.ndarray) -> str:
        return self.fast.decode_bytes(ids.tolist()).decode()
