"""Score all ways to cut words into pieces of a fixed vocabulary, once per shared prefix.

The distinct words of a batch are sorted, so that words with a common prefix are neighbours, as in a
depth-first walk of a trie. A score at depth d is computed for the first word of each run that shares
d bytes and taken over by the rest of the run; a word's score is that at its last byte.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from crashlens.llm.words import (BYTE_VALUES, Words, mixed, powers_to, prefix_sums, span_hashes, split_words,
                                 text_slices)

LONGEST = 63
CHUNK_WORDS = 16_384
BATCH_BYTES = 4 << 20
SPACE = "▁"


def vocabulary_model(path: str | None = None) -> bytes:
    """A serialized vocabulary; by default that of the folder which TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return file.read()


class Pieces:
    """The pieces of a vocabulary, found by hash. Piece i of ``spelt`` has number i."""

    def __init__(self, model: bytes) -> None:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelt: dict[bytes, int] = {}
        for number in range(processor.get_piece_size()):
            if not (processor.is_control(number) or processor.is_unknown(number) or processor.is_byte(number)):
                spelt.setdefault(processor.id_to_piece(number).replace(SPACE, " ").encode(), number)
        numbers = np.array(list(spelt.values()))
        self.size = processor.get_piece_size()
        data = np.frombuffer(b"".join(spelt), np.uint8)
        lengths = np.array([len(p) for p in spelt])
        self.longest = int(min(lengths.max(), LONGEST + 1))
        hashes = span_hashes(data, np.cumsum(lengths) - lengths, np.cumsum(lengths))
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], numbers[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of ``hashes`` that are pieces, and their numbers."""
        places = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[places]), len(self.hashes) - 1)
        found = self.hashes[at] == hashes[places]
        return places[found], self.numbers[at[found]]


class WordBatch(NamedTuple):
    distinct: np.ndarray  # one row per distinct word: its bytes, then zeros
    lengths: np.ndarray
    which: np.ndarray     # the distinct word at each place
    rows: np.ndarray      # the text that holds each place


def free_cuts(words: Words, pieces: Pieces) -> np.ndarray:
    """Places within words of more than LONGEST bytes that no piece spans: all ways to cut the word pass there."""
    long = np.flatnonzero(words.ends - words.starts > LONGEST)
    if not len(long):
        return np.zeros(0, np.int64)
    starts, ends = words.starts[long], words.ends[long]
    places = np.concatenate([np.arange(s, e) for s, e in zip(starts, ends)])
    sums = prefix_sums(words.data[places])
    _, down = powers_to(len(sums))
    spans = np.zeros(len(sums), np.int64)
    for size in range(2, min(pieces.longest, len(places)) + 1):
        at, _ = pieces.find(mixed((sums[size:] - sums[:-size]) * down[:len(sums) - size] + np.uint64(size)))
        spans[at + 1] += 1
        spans[at + size] -= 1
    # The first bytes may belong to a piece that begins with the mark.
    inner = places - np.repeat(starts, ends - starts) >= pieces.longest
    return places[(np.cumsum(spans[:-1]) == 0) & inner]


def word_batches(texts: pa.Array, pieces: Pieces) -> Iterator[tuple[int, int, WordBatch]]:
    """Number of the first text, number of texts and some of their words, for runs of whole texts.

    Words are runs of anything but ASCII white space and begin with one space as a mark. Long ones are cut
    where no piece spans the cut, which changes no score; what is longer still comes in batches of its own.
    """
    for first, part in text_slices(texts, BATCH_BYTES):
        words = split_words(part)
        cuts = free_cuts(words, pieces)
        starts, ends = np.sort(np.r_[words.starts, cuts]), np.sort(np.r_[words.ends, cuts])
        word = np.searchsorted(words.starts, starts, "right") - 1
        marked, rows = starts == words.starts[word], words.rows[word]
        doublings = np.ceil(np.log2(np.maximum(1, (ends - starts) / LONGEST))).astype(int)
        for k in np.unique(doublings):
            of = doublings == k
            yield first, len(part), _batch(words.data, starts[of], ends[of], marked[of], rows[of], LONGEST << int(k))


def _batch(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, marked: np.ndarray, rows: np.ndarray,
           width: int) -> WordBatch:
    hashes = span_hashes(data, starts, ends) ^ marked.astype(np.uint64)
    order = np.argsort(hashes)
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    sample = order[new]
    lengths = ends[sample] - starts[sample]
    table = np.zeros((len(sample), width + 1), np.uint8)
    inside = np.arange(width) < lengths[:, None]
    table[:, 1:][inside] = data[(starts[sample][:, None] + np.arange(width))[inside]]
    table[marked[sample], 0] = 32
    plain = ~marked[sample]
    table[plain, :-1] = table[plain, 1:]
    table[plain, -1] = 0
    return WordBatch(table, lengths + marked[sample], which, rows)


def prefix_scores(words: np.ndarray, lengths: np.ndarray, pieces: Pieces, start: np.ndarray,
                  extend: Callable[[np.ndarray | None, np.ndarray, np.ndarray | None], np.ndarray]) -> np.ndarray:
    """The score of each word, built up from the scores of its prefixes.

    ``start`` is the score of the empty prefix. ``extend(so_far, shorter, numbers)`` adds to the scores of
    some prefixes the ways that end in the pieces ``numbers`` after ``shorter`` prefixes; ``numbers`` is None
    for the way that ends in a single byte, which comes first.
    """
    result = np.zeros((len(words), *start.shape), start.dtype)
    order = np.argsort(np.ascontiguousarray(words).view(f"S{words.shape[1]}").ravel(), kind="stable")
    size = max(1, CHUNK_WORDS * (LONGEST + 1) // words.shape[1])
    for low in range(0, len(order), size):
        chunk = order[low:low + size]
        result[chunk] = _chunk_scores(words[chunk], lengths[chunk], pieces, start, extend)
    return result


def _chunk_scores(words: np.ndarray, lengths: np.ndarray, pieces: Pieces, start: np.ndarray,
                  extend: Callable) -> np.ndarray:
    n, depth = len(words), int(lengths.max())
    up, down = powers_to(depth + 1)
    sums = np.zeros((n, depth + 1), np.uint64)
    np.cumsum(BYTE_VALUES[words[:, :depth]] * up[:depth], axis=1, out=sums[:, 1:])
    shared = np.zeros(n, np.int64)
    shared[1:] = np.minimum(np.cumprod(words[1:, :depth] == words[:-1, :depth], axis=1, dtype=np.int8).sum(axis=1, dtype=np.int64),
                            np.minimum(lengths[1:], lengths[:-1]))
    levels = [np.broadcast_to(start, (n, *start.shape))]
    result = np.zeros((n, *start.shape), start.dtype)
    for d in range(1, depth + 1):
        new = np.flatnonzero((shared < d) & (lengths >= d))
        scores = extend(None, levels[d - 1][new], None)
        for size in range(1, min(d, pieces.longest) + 1):
            hashes = mixed((sums[new, d] - sums[new, d - size]) * down[d - size] + np.uint64(size))
            places, numbers = pieces.find(hashes)
            if len(places):
                scores[places] = extend(scores[places], levels[d - size][new[places]], numbers)
        of = np.zeros(n, np.int64)
        of[new] = np.arange(len(new))
        levels.append(scores[np.maximum.accumulate(of)] if len(new) else levels[-1])
        ends = lengths == d
        result[ends] = levels[d][ends]
        if d >= pieces.longest:
            levels[d - pieces.longest] = None  # no piece reaches back so far
    return result
