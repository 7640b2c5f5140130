"""Token ids of whole texts under a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

RANK_FILE = "byte_bpe_50k.tiktoken"

#: The split pattern that belongs to the vocabulary; each match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(tokenizer_dir: str | None = None, name: str = RANK_FILE) -> bytes:
    """The vocabulary file as bytes, to be sent along with tasks; TOKENIZER_DIR names the default folder."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """One encoder for each worker process and vocabulary."""
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def token_ids(ranks: bytes, text: str | None) -> np.ndarray:
    """Ids of a whole text; names of special tokens in it are ordinary text, a null is empty."""
    return np.array(encoding(ranks).encode_ordinary(text), np.uint32) if text else np.zeros(0, np.uint32)
