"""Count the tokens of documents under a unigram model of a public vocabulary.

A word's tokens are its best cut into pieces: that with the highest sum of piece scores. Distinct words of a
batch share one trie, so each prefix is scored once, and the number of tokens is stored where a word ends.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore, with_carried
from crashlens.llm.prefix_trie import Pieces, prefix_scores, vocabulary_model, word_batches

_UNIT = 1_000_000
_BYTE_SCORE = -15 * _UNIT


def rank_scores(pieces: Pieces) -> np.ndarray:
    """Log-probabilities by Zipf's law from the pieces' ranks, in millionths, so that sums are exact."""
    return -np.round(_UNIT * np.log(np.arange(pieces.size) + 10.0)).astype(np.int64)


def word_tokens(words: np.ndarray, lengths: np.ndarray, pieces: Pieces, scores: np.ndarray) -> np.ndarray:
    """Tokens of each word. Of equally good cuts the one with the longer last piece counts."""
    def extend(so_far: np.ndarray | None, shorter: np.ndarray, numbers: np.ndarray | None) -> np.ndarray:
        if numbers is None:
            return shorter + np.array([_BYTE_SCORE, 1])
        longer = shorter + np.stack([scores[numbers], np.ones(len(numbers), np.int64)], axis=1)
        return np.where((longer[:, 0] >= so_far[:, 0])[:, None], longer, so_far)

    return prefix_scores(words, lengths, pieces, np.zeros(2, np.int64), extend)[:, 1]


def count_tokens(docs: DataFrame, model: bytes, text_column: str = "text") -> DataFrame:
    """Add ``n_tokens``. White space only counts as the mark at a word's start; bytes that no piece
    covers count one each. A null or blank text has none."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        scores = rank_scores(pieces)
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            for first, size, words in word_batches(batch["text"], pieces):
                tokens = word_tokens(words.distinct, words.lengths, pieces, scores)
                counts[first:first + size] += np.bincount(words.rows, tokens[words.which], size).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch[CARRIED], pa.array(counts)], [CARRIED, "n_tokens"])

    working = carry(docs, text=F.col(text_column))
    counted = working.mapInArrow(run, with_carried(working, "n_tokens long"))
    return restore(counted, docs.columns, n_tokens=F.col("n_tokens"))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many tokens each document will take in training."""
    return count_tokens(documents(spark, base_dir).select("doc_id", "text"), vocabulary_model()).select("doc_id", "n_tokens")
