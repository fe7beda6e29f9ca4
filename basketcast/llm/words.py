"""Word hashes of whole Arrow text columns, computed without a Python loop.

A word is a run of bytes that a 256-entry table marks as word bytes, so a
caller decides what separates words and which letters are folded together.
The hash of a word is a polynomial over random 64-bit values of its bytes,
read off one running sum, and then mixed; equal words have equal hashes
wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

BLOCK = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def byte_table(marked: bytes) -> np.ndarray:
    """A 256-entry truth table of the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(marked, dtype=np.uint8)] = True
    return table


#: Letters and digits of ASCII, and every byte of a longer character.
WORD_BYTES = byte_table(bytes(i for i in range(256) if i > 127 or chr(i).isalnum()))
#: Everything but the six white-space characters of ASCII.
SOLID_BYTES = ~byte_table(b" \t\n\v\f\r")


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _byte_values() -> np.ndarray:
    """A random odd value for each byte, capital ASCII letters as small ones."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[65:91] = values[97:123]
    return values


_tables: dict[str, np.ndarray] = {}


def _table(name: str) -> np.ndarray:
    if not _tables:
        _tables.update(up=_powers(_STEP), down=_powers(_STEP_INVERSE), values=_byte_values())
    return _tables[name]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    hashes = (hashes ^ (hashes >> _HALF)) * _MIX
    hashes = (hashes ^ (hashes >> _HALF)) * _MIX
    return hashes ^ (hashes >> _HALF)


class Words(NamedTuple):
    """The words of some texts, in order; text i has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def slices(texts: pa.Array, size: int = 4 * BLOCK) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``size`` bytes, a text never split."""
    ends = np.cumsum(np.diff(text_bytes(texts)[1]))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Where the words of each text start and end; no word crosses two texts."""
    data, offsets = text_bytes(texts)
    inside = np.concatenate(([False], word_bytes[data], [False]))
    first = inside[1:] & ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    first[cuts] = last[cuts] = True
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    return Words(data, start, end, np.searchsorted(start, offsets))


def hash_words(words: Words, *prefixes: int) -> list[np.ndarray]:
    """The hash of each word, then of its first n bytes for each n of ``prefixes``."""
    data, start, end, _ = words
    out = [np.empty(len(start), np.uint64) for _ in range(1 + len(prefixes))]
    at = 0
    while at < len(start):
        low = start[at]
        stop = int(np.searchsorted(end, low + BLOCK, side="right"))
        if stop <= at:  # one word longer than a block
            text = data[low : end[at]].tobytes().lower()
            for values, size in zip(out, (len(text), *prefixes)):
                values[at] = xxhash.xxh64_intdigest(text[:size])
            at += 1
            continue
        block = data[low : end[stop - 1]]
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_table("values")[block] * _table("up")[: len(block)], out=sums[1:])
        first, last = start[at:stop] - low, end[at:stop] - low
        before, scale = sums[first], _table("down")[first]
        for values, size in zip(out, (None, *prefixes)):
            to = last if size is None else np.minimum(last, first + size)
            values[at:stop] = mix((sums[to] - before) * scale)
        at = stop
    return out
