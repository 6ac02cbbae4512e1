"""Language identification with unigram models over the pieces of a fixed public vocabulary.

Each language has a probability for every piece. A text's likelihood sums over all ways to cut its words
into pieces, which a forward algorithm does in one pass over the prefixes of the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore, with_carried
from crashlens.llm.prefix_trie import LONGEST, Pieces, prefix_scores, vocabulary_model, word_batches

TRAINING_DOCS = 20_000
MOST_LANGUAGES = 200
UNKNOWN = "und"
_SMOOTHING = 0.1


def piece_probabilities(labelled: DataFrame, model: bytes, text_column: str = "text", lang_column: str = "lang",
                        training_docs: int = TRAINING_DOCS) -> tuple[list[str], np.ndarray]:
    """Languages in order and the probability of each piece in each, with one more column for single bytes.

    Learnt from about ``training_docs`` labelled texts, drawn by a hash of the row with equal shares for
    all languages. Fails if there are more than MOST_LANGUAGES languages.
    """
    usable = labelled.filter(F.col(lang_column).isNotNull() & (F.length(text_column) > 0)).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"),
        F.xxhash64(*[F.col(c) for c in labelled.columns]).alias("draw"))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n"))
             .limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    languages = sorted(sizes)
    pieces = Pieces(model)
    counts = np.full((pieces.size, len(languages)), _SMOOTHING)
    if languages:
        share = training_docs / len(languages)
        rates = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, share / n)])
        drawn = usable.filter(F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * rates[F.col("lang")]).drop("draw")

        def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            for frame in frames:
                for lang, texts in frame.groupby("lang")["text"]:
                    found = np.bincount(np.concatenate([processor.encode(t, out_type=int) for t in texts] + [[0]]).astype(int))
                    used = np.flatnonzero(found)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": found[used]})

        # At most one row per language and piece.
        for row in drawn.mapInPandas(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
            counts[row["piece"], languages.index(row["lang"])] += row["n"]
    return languages, counts / counts.sum(axis=0)


def word_likelihoods(words: np.ndarray, lengths: np.ndarray, pieces: Pieces, chances: np.ndarray) -> np.ndarray:
    """The log-likelihood of each word in each language, summed over all its cuts."""
    single = 1e-3 / pieces.size

    def extend(so_far: np.ndarray | None, shorter: np.ndarray, numbers: np.ndarray | None) -> np.ndarray:
        return shorter * single if numbers is None else so_far + shorter * chances[numbers]

    if words.shape[1] > LONGEST + 1:  # the chances of long words are too small for a float, their logarithms are not
        logs = np.log(chances)

        def extend_logs(so_far: np.ndarray | None, shorter: np.ndarray, numbers: np.ndarray | None) -> np.ndarray:
            return shorter + np.log(single) if numbers is None else np.logaddexp(so_far, shorter + logs[numbers])

        return prefix_scores(words, lengths, pieces, np.zeros(chances.shape[1]), extend_logs)
    likely = prefix_scores(words, lengths, pieces, np.ones(chances.shape[1]), extend)
    return np.log(np.maximum(likely, 1e-300))


def identify_language(docs: DataFrame, languages: list[str], chances: np.ndarray, model: bytes,
                      text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chance of that language among all learnt ones.

    A null text or one without a letter, and every text if nothing was learnt, is ``und`` with score 0.
    Ties go to the language that comes first in order.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            totals = np.zeros((len(batch), len(languages)))
            for first, size, words in word_batches(batch["text"], pieces):
                each = word_likelihoods(words.distinct, words.lengths, pieces, chances)
                for k in range(len(languages)):
                    totals[first:first + size, k] += np.bincount(words.rows, each[words.which, k], size)
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = totals.argmax(axis=1)
            known = batch["known"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch[CARRIED], pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                 pa.array(np.where(known, odds.max(axis=1) / odds.sum(axis=1), 0.0))], [CARRIED, "lang_pred", "score"])

    if not languages:
        return restore(carry(docs), docs.columns, lang_pred=F.lit(UNKNOWN), score=F.lit(0.0))
    text = F.col(text_column)
    working = carry(docs, text=text, known=F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))
    found = working.mapInArrow(run, with_carried(working, "lang_pred string, score double"))
    return restore(found, docs.columns, lang_pred=F.col("lang_pred"), score=F.col("score"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of two thirds of them."""
    docs = documents(spark, base_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = vocabulary_model()
    languages, chances = piece_probabilities(docs.filter(~held_out), model)
    return identify_language(docs.select("doc_id", "text"), languages, chances, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
