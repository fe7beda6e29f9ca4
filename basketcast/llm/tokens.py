"""Token ids of whole texts by a byte-level pair encoding kept as a rank file."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary splits a text before it joins bytes, without backtracking.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: Takes the first id after the ranks wherever a text spells it out.
END_OF_TEXT = "<|endoftext|>"


def read_ranks(path: str | None = None) -> bytes:
    """A rank file's content; byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR by default.

    It is read where the job starts and travels with the tasks (about 1 MB), so
    executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """This process's encoder, kept from task to task."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(a): int(b) for a, b in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(ranks: bytes, text: str | None) -> np.ndarray:
    """The ids of a text; a null text has none."""
    text = text or ""
    encoder = encoding(ranks)
    ids = encoder.encode(text, allowed_special="all") if END_OF_TEXT in text else encoder.encode_ordinary(text)
    return np.array(ids, dtype="<u4")
