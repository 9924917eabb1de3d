"""Byte-pair token ids of whole texts, by a public vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
from pyspark.sql import SparkSession

#: A byte-level vocabulary of 50,256 ranks, and its end-of-text token.
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(spark: SparkSession, path: str | None = None):
    """Broadcast a vocabulary's rank file (under 1 MB), so that executors need no copy of it.

    ``path`` defaults to the byte-level vocabulary in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


class TextTokenizer:
    """Token ids of whole texts, as arrays of unsigned 32-bit integers."""

    def __init__(self, ranks_file: bytes, special: dict[str, int] = END_OF_TEXT):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self.special = special
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.asarray(self.encoding.encode(text, allowed_special="all"), "<u4")
        return np.asarray(self.encoding.encode_ordinary(text), "<u4")
