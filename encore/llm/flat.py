"""Vectorised views of text columns inside Arrow batches.

A chunk of documents is one flat byte array with offsets, as Arrow stores it,
so words, hashes of word or byte sequences and sliding minima come from whole
array operations. Chunks are cut at document borders and hold about
``CHUNK_BYTES``, whatever the batch size; a longer document is a chunk alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SEEDS = np.random.default_rng(20240229)
_BYTE_CODES = _SEEDS.integers(1, 2**63, 256, dtype=np.uint64)
# Odd multipliers modulo 2**64 with their inverses; two of them give 128-bit keys.
_BASES = [int(x) | 1 for x in _SEEDS.integers(2**62, 2**63, 2, dtype=np.uint64)]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class Chunk:
    """Documents of a batch from number ``first`` on; ``who`` may hold a hash of each one's id."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    who: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield Chunk(lo, data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        lo = hi


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers(n: int, which: int) -> tuple[np.ndarray, np.ndarray]:
    known = _POWERS.get(which)
    if known is None or len(known[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        both = []
        for base in (_BASES[which], pow(_BASES[which], -1, 2**64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.multiply.accumulate(p))
        known = (both[0], both[1])
        if size <= 4 * CHUNK_BYTES:
            _POWERS[which] = known
    return known


class SequenceHash:
    """Hashes of any stretch of a sequence of 64-bit codes, in constant time each."""

    def __init__(self, codes: np.ndarray, which: int = 0):
        up, self._down = _powers(len(codes) + 1, which)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def byte_hash(data: np.ndarray, which: int = 0) -> SequenceHash:
    return SequenceHash(_BYTE_CODES[data], which)


@dataclass
class Words:
    """Words of a chunk: byte ranges, a 64-bit code each, and per document the first word's index."""

    start: np.ndarray
    end: np.ndarray
    codes: np.ndarray
    first: np.ndarray


def words(chunk: Chunk) -> Words:
    """Split a chunk at white space; words never cross documents."""
    n = len(chunk.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[chunk.data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    borders = chunk.offsets[1:-1]
    cut = borders[inside[borders] & inside[borders + 1]]
    starts[cut] = True
    ends[cut] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    codes = byte_hash(chunk.data).of(start, end) if n else np.zeros(0, np.uint64)
    return Words(start, end, codes, np.searchsorted(start, chunk.offsets))


def sliding_argmin(values: np.ndarray, width: int, block: int = 1 << 23) -> np.ndarray:
    """Index of the smallest value (by its upper 40 bits, leftmost on ties) in every full window."""
    n = len(values) - width + 1
    out = np.empty(max(n, 0), np.int64)
    for lo in range(0, max(n, 0), block):
        part = values[lo : lo + block + width - 1]
        m = (part & ~np.uint64(0xFFFFFF)) | np.arange(len(part), dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            m = np.minimum(m[:-step], m[step:])
            size += step
        out[lo : lo + len(m)] = (m & np.uint64(0xFFFFFF)).astype(np.int64) + lo
    return out


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in at least one range [start, end)."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return np.cumsum(depth[:-1]) > 0


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All indexes start, start + 1, ... of several ranges, one range after another."""
    total = int(counts.sum())
    shift = starts - (np.cumsum(counts) - counts)
    return np.repeat(shift, counts) + np.arange(total)


def signed(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x).view(np.int64)
