"""Fingerprints that stay alike when part of a text changes: context-triggered piecewise hashing.

A chunk ends where the hash of the last seven bytes ends in enough zero bits, so an edit only moves the
chunks it touches. Each chunk gives one letter. A fingerprint is ``level:letters:coarser``, where ``level`` is
the smallest number of zero bits that leaves at most 64 chunk ends in the whole text, and ``coarser`` holds
the letters at the next level. Two fingerprints are compared where they share a level.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, restore, with_carried
from crashlens.llm.words import flat_bytes, mixed, powers_to, prefix_sums, span_hashes, text_slices

CONTEXT_BYTES = 7
LEAST_LEVEL = 2
MOST_CHUNKS = 64
_LEVELS = 48
_SLICE_BYTES = 1 << 19
_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where chunks can end, in which text and up to which level."""
    sums = prefix_sums(data)
    down = powers_to(len(data) + 1)[1]
    last = np.arange(CONTEXT_BYTES, len(data) + 1)
    context = mixed((sums[last] - sums[last - CONTEXT_BYTES]) * down[last - CONTEXT_BYTES])
    ends = last[context & np.uint64((1 << LEAST_LEVEL) - 1) == 0] if len(last) else last
    lowest = context[ends - CONTEXT_BYTES]
    lowest = lowest & (~lowest + np.uint64(1))
    levels = np.minimum(np.bitwise_count(lowest - np.uint64(1)), _LEVELS - 1).astype(np.int64)
    rows = np.searchsorted(offsets, ends, "left") - 1
    own = ends - offsets[rows] >= CONTEXT_BYTES
    return ends[own], rows[own], levels[own]


def letters_at(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> list[str]:
    """One letter for each chunk of each text; the last chunk goes up to the end."""
    filled = np.flatnonzero(np.diff(offsets) > 0)
    stops = np.unique(np.concatenate([ends, offsets[filled + 1]]))
    text = np.searchsorted(offsets, stops, "left") - 1
    starts = np.maximum(np.r_[0, stops[:-1]][:len(stops)], offsets[text])
    letters = _LETTERS[span_hashes(data, starts, stops) >> np.uint64(58)].tobytes().decode()
    counts = np.r_[0, np.cumsum(np.bincount(text, minlength=len(offsets) - 1))].tolist()
    return [letters[a:b] for a, b in zip(counts, counts[1:])]


def piecewise_hashes(texts: pa.Array) -> list[str]:
    found: list[str] = []
    for _, part in text_slices(texts, _SLICE_BYTES):
        data, offsets = flat_bytes(part)
        ends, rows, levels = chunk_ends(data, offsets)
        counts = np.bincount(rows * _LEVELS + levels, minlength=len(part) * _LEVELS).reshape(-1, _LEVELS)
        left = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        level = np.maximum(LEAST_LEVEL, (left > MOST_CHUNKS).sum(axis=1))
        fine, coarse = (letters_at(data, offsets, ends[keep], rows[keep])
                        for keep in (levels >= level[rows], levels > level[rows]))
        found += [f"{n}:{a}:{b}" for n, a, b in zip(level.tolist(), fine, coarse)]
    return found


def add_piecewise_hashes(docs: DataFrame, **results: str) -> DataFrame:
    """Add a fingerprint of a text column for each ``name=column``. A null text counts as empty; equal
    texts have equal fingerprints, and texts that differ may have, as with any hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch[CARRIED], *[pa.array(piecewise_hashes(batch[name]), pa.string()) for name in results]],
                [CARRIED, *results])

    working = carry(docs, **{name: F.col(column) for name, column in results.items()})
    types = ", ".join(f"{name} string" for name in results)
    hashed = working.mapInArrow(run, with_carried(working, types))
    return restore(hashed, docs.columns, **{name: F.col(name) for name in results})


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the share of letters to edit, at a level they
    share; 0 if they share none."""
    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    level_a, fine_a, coarse_a = (F.split_part(a, F.lit(":"), F.lit(i)) for i in (1, 2, 3))
    level_b, fine_b, coarse_b = (F.split_part(b, F.lit(":"), F.lit(i)) for i in (1, 2, 3))
    step = level_a.cast("int") - level_b.cast("int")
    return (F.when(step == 0, alike(fine_a, fine_b)).when(step == 1, alike(fine_a, coarse_b))
            .when(step == -1, alike(coarse_a, fine_b)).otherwise(0.0))
