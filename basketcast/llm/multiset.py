"""Fingerprints of documents as sums of their paragraphs' hashes.

Every paragraph is hashed to a vector of 256 entries, each 1 or -1, and four random
odd numbers of 64 bits. A document's fingerprint is the sum of its paragraphs'
vectors, modulo 2^16 and 2^64: the small entries tell how alike two documents are,
the large ones keep sums apart that repeated paragraphs would bring round. The
order of the paragraphs doesn't matter, and a paragraph is put in or taken out
by adding or subtracting its vector. The vectors of different paragraphs are
nearly orthogonal, so the square of the difference between two fingerprints
counts the paragraphs in which the documents differ.

A paragraph ends with a line break, or with a mark that ends a sentence or an
entry of a list, so that texts without line breaks have several as well.

Edge cases: a null or empty text has no paragraphs and the zero fingerprint;
two such texts are alike (1).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

LANES = 256
#: Bytes of a fingerprint: the small entries, then the large ones.
SIZE = 2 * LANES + 32
PARAGRAPH = re.compile(rb"[^\n.!?;|]*[\n.!?;|]+|[^\n.!?;|]+$")


def paragraphs(text: str | None) -> list[bytes]:
    """The paragraphs of a text in order; joined, they are the text."""
    return PARAGRAPH.findall((text or "").encode("utf-8", "surrogatepass"))


def total(parts: Iterable[bytes]) -> np.ndarray:
    """The sum of the paragraphs' vectors as bytes, each entry modulo its size."""
    digests = [hashlib.blake2b(p, digest_size=64).digest() for p in parts]
    drawn = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 64)
    bits = np.unpackbits(drawn[:, : LANES // 8], axis=1)
    signs = (2 * bits.sum(axis=0, dtype=np.int64) - len(digests)).astype("<u2")
    numbers = np.ascontiguousarray(drawn[:, LANES // 8 :]).view("<u8") | np.uint64(1)
    return np.concatenate((signs.view(np.uint8), numbers.sum(axis=0, dtype="<u8").view(np.uint8)))


def _entries(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(fingerprint, "<u2", LANES), np.frombuffer(fingerprint, "<u8", offset=2 * LANES)


def inserted(fingerprint: bytes, parts: Iterable[bytes]) -> bytes:
    """The fingerprint after more paragraphs came in."""
    return b"".join((a + b).tobytes() for a, b in zip(_entries(fingerprint), _entries(total(parts).tobytes())))


def deleted(fingerprint: bytes, parts: Iterable[bytes]) -> bytes:
    """The fingerprint after paragraphs were taken out."""
    return b"".join((a - b).tobytes() for a, b in zip(_entries(fingerprint), _entries(total(parts).tobytes())))


@F.arrow_udf(BinaryType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array([total(paragraphs(t.as_py())).tobytes() for t in texts], pa.binary())


@F.arrow_udf(DoubleType())
def _likeness(first: pa.Array, second: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(first, second):
        a, b = (_entries(x.as_py() or bytes(SIZE))[0] for x in (a, b))
        apart, both = (float((x.view(np.int16).astype(np.float64) ** 2).sum()) for x in (a - b, np.concatenate((a, b))))
        out.append(max(0.0, 1.0 - apart / both) if both else 1.0)
    return pa.array(out, pa.float64())


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text column, SIZE bytes for each text."""
    return _fingerprint(text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """The share of paragraphs that two fingerprints have in common: 1 if equal, near 0 if none.

    Repeated paragraphs count with the square of their number.
    """
    return _likeness(first, second)
