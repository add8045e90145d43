"""Words of text batches as 64-bit hashes, computed on whole UTF-8 buffers.

A text batch is cut into chunks of whole documents. Within a chunk every word
is hashed at once from prefix sums of a polynomial over its bytes, and a run of
``n`` consecutive words from prefix sums over the word hashes. Two different
runs share a 64-bit hash about once in 2**60 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C17 & ~3 | 3
STEP = 0xD6E8FEB86659FD93
CHUNK_BYTES = 1 << 19

_powers: dict[int, np.ndarray] = {}


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    members = np.zeros(256, dtype=bool)
    for first, last in ranges:
        members[first:last + 1] = True
    return members


#: Bytes of words that end at blanks, and of words made of digits, letters and non-ASCII characters.
NOT_BLANK = ~_byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


_PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER = _PLAIN.copy()
_LOWER[0x41:0x5B] = _PLAIN[0x61:0x7B]


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n`` at least."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, CHUNK_BYTES + 1)
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors)
    return have


def _run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[first:last]`` for every pair, independent of where the run lies."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(base, len(values))[:len(values)], out=sums[1:])
    undo = _power(pow(base, -1, 1 << 64), len(values))
    return mix((sums[last] - sums[first]) * undo[first])


@dataclass
class Words:
    """Words of some documents: those of document ``i`` are ``bounds[i]:bounds[i + 1]``."""

    first_row: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def runs(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start positions of all runs of ``n`` words of one document, and their hashes."""
        counts = np.diff(self.bounds)
        at = np.arange(len(self.hashes), dtype=np.int64)
        left = np.repeat(self.bounds[1:], counts) - at
        at = at[left >= n]
        if not len(at):
            return at, np.zeros(0, dtype=np.uint64)
        values = self.hashes if not seed else mix(self.hashes + np.uint64(seed))
        return at, _run_hashes(values, at, at + n, STEP)


def utf8_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets, data


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, edges, bytes)`` of half a megabyte of whole texts at a time; text i lies at ``edges[i]:edges[i + 1]``."""
    offsets, data = utf8_buffers(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, offsets[row:stop + 1] - offsets[row], data[offsets[row]:offsets[stop]]
        row = stop


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = _PLAIN) -> np.ndarray:
    """Hash of every stretch of bytes, independent of where it lies."""
    return _run_hashes(table[data], starts, ends, BASE) if len(starts) else np.zeros(0, dtype=np.uint64)


def word_chunks(texts: pa.Array, members: np.ndarray, lower: bool = False) -> Iterator[Words]:
    """Words of every text, half a megabyte of whole documents at a time."""
    table = _LOWER if lower else _PLAIN
    for row, edges, part in text_chunks(texts):
        inside = members[part]
        cut = np.zeros(len(part) + 1, dtype=bool)
        cut[edges] = True
        before = np.concatenate(([False], inside))
        after = np.concatenate((inside, [False]))
        starts = np.flatnonzero(after & (~before | cut))
        ends = np.flatnonzero(before & (~after | cut))
        yield Words(row, np.searchsorted(starts, edges), byte_hashes(part, starts, ends, table), starts, ends, part)
