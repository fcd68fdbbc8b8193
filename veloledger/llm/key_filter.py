"""Bloom filters over 64-bit keys: one that leaves rows out before a join, and one that keeps rough counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from veloledger.llm.words import mix

PROBES = 4
BITS_A_KEY = 12
#: Most bits of a filter that is sent to all workers (64 MiB). With more keys than
#: fit it lets more other rows through; the join after it removes them.
MOST_BITS = 1 << 29
#: Segments that are filled independently.
SEGMENTS = 4096


def _bits(keys: np.ndarray, size: int, level: int = 0) -> Iterator[np.ndarray]:
    """Positions that stand for ``keys`` in a filter of ``size`` bits."""
    where = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    step = mix(where) | np.uint64(1)
    for probe in range(PROBES):
        yield ((where + np.uint64(probe) * step) >> np.uint64(20)) % np.uint64(size)


def _segments(keys: np.ndarray) -> np.ndarray:
    """The part of a filter that each key belongs to; keys may be small or close to each other."""
    return mix(keys ^ np.uint64(0xA0761D6478BD642F)) >> np.uint64(52)


def _with_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key")
        yield pa.RecordBatch.from_arrays([pa.array(_segments(keys.to_numpy().view(np.uint64)).astype(np.int32)), keys],
                                         ["segment", "key"])


def _fill(size: int):
    """The filled segments of one task, which has all keys of each."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the task's own segments are ever written, so the rest takes no memory.
        full, used = np.zeros(size, bool), np.zeros(SEGMENTS, bool)
        for batch in batches:
            keys, segment = batch.column("key").to_numpy().view(np.uint64), batch.column("segment").to_numpy()
            used[segment] = True
            start = segment.astype(np.uint64) * np.uint64(size // SEGMENTS)
            for bits in _bits(keys, size // SEGMENTS):
                full[start + bits] = True
        used = np.flatnonzero(used)
        packed = np.packbits(full.reshape(SEGMENTS, -1)[used], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([p.tobytes() for p in packed], pa.binary())],
                                         ["segment", "bits"])
    return fill


def key_filter(keys: DataFrame) -> bytes:
    """A filter of the distinct 64-bit keys in the only column of ``keys``; read it with :func:`holds`.

    It grows with the number of keys up to MOST_BITS.
    """
    keys = keys.toDF("key")
    size = min(max(keys.count() * BITS_A_KEY, 8 * SEGMENTS), MOST_BITS)
    size = 1 << (size - 1).bit_length()
    filled = (keys.mapInArrow(_with_segments, "segment int, key long").repartition("segment")
              .mapInArrow(_fill(size), "segment int, bits binary"))
    full = np.zeros((SEGMENTS, size // SEGMENTS // 8), np.uint8)
    for row in filled.toLocalIterator():
        full[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return full.tobytes()


def holds(full: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (uint64) the filter (its bytes) has: all that went in, and a few others."""
    found, width = np.ones(len(keys), bool), 8 * len(full) // SEGMENTS
    start = _segments(keys) * np.uint64(width)
    for bits in _bits(keys, width):
        places = start + bits
        found &= (full[(places >> np.uint64(3)).astype(np.int64)] >> (7 - (places & np.uint64(7))).astype(np.uint8)) & 1 > 0
    return found


#: Counts that the rough filter tells apart: 1, 2, 3, 4, 6, 8, 12 and so on.
LEVELS = np.array([1] + [n << k for k in range(40) for n in (2, 3)])


class CountFilter:
    """Rough counts of keys: one entry for each of LEVELS up to a key's count.

    A count comes back rounded down to a level. With a chance of about one in a
    thousand it comes back higher by a level, or an unknown key as 1.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        entries = int(np.searchsorted(LEVELS, counts, side="right").sum())
        self.full = np.zeros(max(20 * entries, 64), bool)
        for level, least in enumerate(LEVELS):
            keys, counts = keys[counts >= least], counts[counts >= least]
            if not len(keys):
                break
            for bits in _bits(keys, len(self.full), level):
                self.full[bits] = True

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """How many levels each key reaches: 0 if unknown, else its count is about LEVELS[n - 1]."""
        found, left = np.zeros(len(keys), np.uint8), np.arange(len(keys))
        for level in range(len(LEVELS)):
            here = np.ones(len(left), bool)
            for bits in _bits(keys[left], len(self.full), level):
                here &= self.full[bits]
            left = left[here]
            if not len(left):
                break
            found[left] = level + 1
        return found
