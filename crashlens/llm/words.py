"""Words of a text column as flat NumPy arrays, split and hashed without a loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def byte_class(pattern_bytes: list[int]) -> np.ndarray:
    """A table of 256 flags that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[pattern_bytes] = True
    return table


# Everything but space and the control characters from tab to carriage return.
NOT_SPACE = byte_class([b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D])
# Digits, ASCII letters and everything outside ASCII.
ALPHANUMERIC = byte_class([b for b in range(256) if b >= 0x80 or chr(b).isalnum()])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words(NamedTuple):
    data: np.ndarray    # bytes of all texts, one after another
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # the byte after each word
    rows: np.ndarray    # the text each word belongs to

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offset at which each begins (nulls are empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about ``most_bytes``, to bound temporary arrays."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = np.cumsum(sizes) // most_bytes
    cuts = np.flatnonzero(np.diff(group)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(texts)]):
        if last > first:
            yield int(first), texts.slice(first, last - first)


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text."""
    data, offsets = flat_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    inside = inside[1:-1]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(offsets, starts, "right") - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, SLICE_BYTES + 1)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            both.append(np.cumprod(steps))
        _powers = tuple(both)
    return _powers


def prefix_sums(data: np.ndarray) -> np.ndarray:
    up, _ = powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: a polynomial from prefix sums, then mixed."""
    sums = prefix_sums(data)
    _, down = powers_to(len(data) + 1)
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(hashes: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words and whether the run lies within one text."""
    n = max(0, len(hashes) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    return mixed(total), rows[:n] == rows[width - 1:width - 1 + n]
