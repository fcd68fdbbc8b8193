"""Words of texts, as Spark columns and as NumPy arrays of 64-bit hashes.

A word is a run of characters other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[^\\x20\\x09-\\x0D]+"

#: Bytes of text that the hashing functions handle at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def word_count(text: Column) -> Column:
    """Number of words of ``text`` (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, n of each at least."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        inverse = pow(_BASE, -1, 2**64)
        made = []
        for base in (_BASE, inverse):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = tuple(made)
    return _powers


def running_hash(data: np.ndarray) -> np.ndarray:
    """Polynomial hash sums of all prefixes of ``data`` (uint8); see :func:`span_hash`."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes anywhere."""
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start] + (end - start).astype(np.uint64))


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges [i, j) of ``texts`` with at most BLOCK_BYTES bytes each, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def text_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges [i, j) of an Arrow string column as in :func:`blocks`."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).tolist()
    start = size = 0
    for i, more in enumerate([*sizes, BLOCK_BYTES + 1]):
        if i > start and size + more > BLOCK_BYTES:
            yield start, i
            start, size = i, 0
        size += more + 1


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int, list[bytes]]]:
    """Ranges as in :func:`text_ranges`, each with its texts as UTF-8 bytes; null is empty."""
    for start, end in text_ranges(texts):
        yield start, end, utf8(texts.slice(start, end - start))


def utf8(texts) -> list[bytes]:
    """Texts of an Arrow string column as UTF-8 bytes; null is empty."""
    return [b"" if t is None else t for t in texts.cast("binary").to_pylist()]


def hashed_words(texts: list[bytes], lower: bool = True, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and how many words each text has.

    ``apart`` tells of each byte whether it parts words; the space must be one of them.
    """
    data = b" ".join(texts)
    data = np.frombuffer(data.translate(_LOWER) if lower else data, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~apart[data]
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    first = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=first[1:])
    counts = np.diff(np.searchsorted(start, first))
    return span_hash(running_hash(data), start, end), counts
