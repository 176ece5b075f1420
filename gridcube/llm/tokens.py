"""Byte-pair token ids of whole texts, from a vocabulary file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's text is split before merging, as published with it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Encodes texts; strings that look like special tokens are plain text."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.end_id = len(ranks)  # the first id that no token uses
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str | None) -> np.ndarray:
        """The text's ids; none for a null text."""
        return self.encoding.encode_to_numpy(text or "", disallowed_special=())


@lru_cache(maxsize=2)
def encoder(ranks: str = RANKS, folder: str | None = None) -> Encoder:
    """The worker's encoder for a rank file, by default from ``TOKENIZER_DIR``."""
    return Encoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], ranks))
