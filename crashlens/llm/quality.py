"""Tell prose from junk without labels: weak labellers, their estimated accuracies and a hashed linear scorer.

1. Seven heuristics look at each text and vote for prose, for junk or not at all.
2. Expectation-maximisation over the counts of all vote patterns estimates how often each heuristic votes
   which way on either class, and from that the chance of prose behind each pattern.
3. A logistic scorer over hashed shape trigrams learns these chances, and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore, with_carried
from crashlens.llm.words import Words, flat_bytes, mixed, split_words, text_slices

TRAINING_DOCS = 8_000
FEATURES = 512
KEEP_FROM = 0.5
_SLICE_BYTES = 1 << 20
_LEAST_WORDS = 8
_PRIOR_LOGIT = 3.0
_ABSTAIN, _PROSE, _JUNK = 0, 1, 2
# For each measure, the value on prose's side from which a heuristic votes for prose, and for junk.
# Few digits say nothing, so that heuristic never votes for prose.
_PROSE_BOUNDS = np.array([-0.06, -0.10, -0.05, 0.85, 0.94, 0.93, np.inf])
_JUNK_BOUNDS = np.array([-0.09, -0.30, -0.20, 0.60, 0.90, 0.80, -0.35])
_SIGNS = np.array([-1, -1, -1, 1, 1, 1, -1])
_DIGITS = 6
# So many bytes without a space count as a word at least, as in lists without spaces.
_WORD_BYTES = 16
# Made-up votes on prose and on junk, as shares of all texts: none, for prose, for junk.
_EXPECTED = np.array([[0.01, 0.03], [0.0899, 0.03], [0.0001, 0.04]])

# Scripts that put no spaces between words: Thai to Myanmar, Khmer, Japanese syllables and Chinese characters.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"

_IS_LOWER = np.array([chr(b).islower() and b < 128 for b in range(256)])
_IS_UPPER = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_IS_LETTER = _IS_LOWER | _IS_UPPER | (np.arange(256) >= 128)
_IS_DIGIT = np.array([48 <= b < 58 for b in range(256)])
_IS_SYMBOL = ~_IS_LETTER & ~_IS_SPACE & ~_IS_DIGIT
# Letters count by case only, digits and white space as one each; symbols count as themselves.
_SHAPE = np.select([_IS_UPPER, _IS_LETTER, _IS_SPACE, _IS_DIGIT], [ord("A"), ord("a"), 32, ord("0")],
                   np.arange(256)).astype(np.uint64)


def spaced(text: Column) -> Column:
    """Text in which scripts written without spaces look like others: a space after every two letters or so, and
    their punctuation as in Latin script. Otherwise their prose would pass for one endless word."""
    marks = F.regexp_replace(F.translate(text, "。．，、！？；：「」『』（）", "..,,!?;:\"\"\"\"()"), f"(?<=[.,!?;:])(?=[{_UNSPACED}])", " ")
    cut = F.regexp_replace(marks, f"([{_UNSPACED}]{{2}})(?=[{_UNSPACED}])", "$1 ")
    return F.when(text.rlike(f"[{_UNSPACED}]"), cut).otherwise(text)


def without_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
    """Bytes, offsets and words of texts in which words that hold a digit are blanked out: telephone
    numbers and the like say nothing about the prose around them."""
    data, offsets = flat_bytes(texts)
    words = split_words(texts)
    digits = np.r_[0, np.cumsum(_IS_DIGIT[data], dtype=np.int64)]
    numeric = digits[words.ends] > digits[words.starts]
    blank = np.zeros(len(data) + 1, np.int8)
    blank[words.starts[numeric]] = 1
    blank[words.ends[numeric]] -= 1
    data = np.where(np.cumsum(blank[:-1], dtype=np.int8) > 0, np.uint8(32), data)
    return data, offsets, Words(data, words.starts[~numeric], words.ends[~numeric], words.rows[~numeric])


def measures(texts: pa.Array) -> np.ndarray:
    """Seven shares per text: symbols, capitals, words like the one before, distinct word pairs, letters
    and words of plain form, all without the words that hold a digit; and digits in the whole text.
    NaN where a text has too few words to tell."""
    whole, _ = flat_bytes(texts)
    data, offsets, words = without_numbers(texts)
    hashes, rows, n = words.hashes(), words.rows, len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets]).astype(float)

    n_words = np.bincount(rows, minlength=n).astype(float)
    same_text = rows[1:] == rows[:-1]
    pairs = mixed(hashes[1:] * np.uint64(31) + hashes[:-1])[same_text]
    order = np.lexsort((pairs, rows[1:][same_text]))
    ranked, owner = pairs[order], rows[1:][same_text][order]
    first = np.r_[True, (ranked[1:] != ranked[:-1]) | (owner[1:] != owner[:-1])][:len(owner)]
    inner = np.r_[0, np.cumsum(_IS_SYMBOL[words.data], dtype=np.int64)]
    plain = inner[np.maximum(words.ends - 1, words.starts)] == inner[words.starts]
    plain &= (words.ends - words.starts > 1) | ~_IS_SYMBOL[words.data[words.starts]]
    solid, letters = per_text(~_IS_SPACE[data]), per_text(_IS_LETTER[data])
    with np.errstate(invalid="ignore", divide="ignore"):
        found = np.stack([
            per_text(_IS_SYMBOL[data]) / solid, per_text(_IS_UPPER[data]) / letters,
            np.bincount(rows[1:][same_text & (hashes[1:] == hashes[:-1])], minlength=n) / n_words,
            np.bincount(owner[first], minlength=n) / (n_words - 1), letters / solid,
            np.bincount(rows[plain], minlength=n) / n_words], axis=1)
    found[n_words < _LEAST_WORDS] = np.nan
    size = per_text(~_IS_SPACE[whole])
    digits = np.where(size < 5 * _LEAST_WORDS, np.nan, per_text(_IS_DIGIT[whole]) / np.maximum(size, 1))
    return np.column_stack([found, digits])


def votes(found: np.ndarray) -> np.ndarray:
    """The vote pattern of each text, one base-3 digit per heuristic."""
    side = found * _SIGNS
    each = np.select([side >= _PROSE_BOUNDS, side <= _JUNK_BOUNDS], [_PROSE, _JUNK], _ABSTAIN)
    return each @ 3 ** np.arange(len(_SIGNS))


def chances_of_prose(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance of prose behind each vote pattern, by expectation-maximisation.

    It starts from junk where two heuristics vote for it, since each knows only some kinds of junk. Texts made
    of digits are junk whatever the others say, who see little of them and are judged by the other texts."""
    each = patterns[:, None] // 3 ** np.arange(len(_SIGNS)) % 3
    numeric, each = each[:, _DIGITS] == _JUNK, each[:, :_DIGITS]
    counts = np.where(numeric, 0, counts)
    made_up = max(1, counts.sum())
    chance = np.where((each == _JUNK).sum(axis=1) < 2, 0.95, 0.05)
    for _ in range(rounds):
        weights = np.stack([chance, 1 - chance]) * counts
        share = (weights.sum(axis=1) + 1) / (weights.sum() + 2)
        # How often each heuristic votes each way on prose and on junk. Made-up votes, as many as a tenth of the
        # texts, keep to what the heuristics are for: they seldom take prose for junk.
        rates = np.stack([(weights @ (each == vote)) + made_up * _EXPECTED[vote][:, None] for vote in range(3)])
        rates /= rates.sum(axis=0)
        likely = np.log(share) + sum(np.log(rates[vote]) @ (each == vote).T for vote in range(3)).T
        chance = 1 / (1 + np.exp(np.clip(likely[:, 1] - likely[:, 0], -50, 50)))
    return np.where(numeric, 0.02, chance)


def shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Square roots of the shares of hashed shape trigrams, and of hashed relations to the words before;
    and how many words they come from."""
    data, offsets = flat_bytes(texts)
    words = split_words(texts)
    n = len(texts)
    shape = _SHAPE[data]
    rows = np.repeat(np.arange(n), np.diff(offsets))

    def shares(of: np.ndarray, codes: np.ndarray, size: int) -> np.ndarray:
        slots = (mixed(codes) % np.uint64(size)).astype(np.int64)
        found = np.bincount(of * size + slots, minlength=n * size).reshape(n, size)
        return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))

    inside = rows[2:] == rows[:-2]
    trigrams = (shape[:-2] << np.uint64(16) | shape[1:-1] << np.uint64(8) | shape[2:])[inside]
    hashes = words.hashes()
    relation = (hashes[2:] == hashes[1:-1]) + 2 * (hashes[2:] == hashes[:-2])
    near = words.rows[2:] == words.rows[:-2]
    features = np.hstack([shares(rows[2:][inside], trigrams, FEATURES - 8),
                          shares(words.rows[2:][near], relation[near].astype(np.uint64), 8)]).astype(np.float32)
    return features, np.bincount(words.rows, 1 + (words.ends - words.starts) // _WORD_BYTES, n)


def fit_scorer(features: np.ndarray, chance: np.ndarray, steps: int = 400) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, the last one its constant; accelerated gradient descent."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-x @ ahead)) - chance.astype(np.float32)) / max(1, len(x)) + 1e-5 * ahead
        following = ahead - 1.3 * slope
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


def train_scorer(docs: DataFrame, text_column: str = "text", training_docs: int = TRAINING_DOCS) -> np.ndarray:
    """Estimate the heuristics' accuracies on all texts, then fit the scorer on about ``training_docs`` of them."""
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch["text"], _SLICE_BYTES):
                patterns, counts = np.unique(votes(measures(part)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(patterns), pa.array(counts)], ["pattern", "n"])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch["text"], _SLICE_BYTES):
                features = pa.array(shape_features(part)[0].ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(votes(measures(part))), pa.FixedSizeListArray.from_arrays(features, FEATURES).cast(pa.list_(pa.float32()))],
                    ["pattern", "features"])

    texts = docs.select(F.xxhash64(*[F.col(c) for c in docs.columns]).alias("draw"), spaced(F.col(text_column)).alias("text"))
    # At most 3^7 patterns.
    found = texts.select("text").mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n")).toPandas()
    if found.empty:
        return np.zeros(FEATURES + 1, np.float32)
    patterns, counts = found["pattern"].to_numpy(), found["n"].to_numpy()
    chance = dict(zip(patterns.tolist(), chances_of_prose(patterns, counts).tolist()))
    share = int(1_000_000 * min(1.0, training_docs / counts.sum())) + 1
    drawn = texts.filter(F.pmod("draw", F.lit(1_000_000)) < share).limit(2 * training_docs).select("text")
    sample = drawn.mapInArrow(describe, "pattern long, features array<float>").toArrow()
    if not len(sample):
        return np.zeros(FEATURES + 1, np.float32)
    features = sample["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)
    return fit_scorer(features, np.array([chance.get(p, 0.5) for p in sample["pattern"].to_pylist()]))


def chances(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The scorer's verdict; for short texts it counts less than that most texts are prose."""
    features, n_words = shape_features(texts)
    logits = (features @ weights[:-1] + weights[-1]).astype(float)
    trust = n_words / (n_words + _LEAST_WORDS)
    return 1 / (1 + np.exp(-np.clip(trust * logits + (1 - trust) * _PRIOR_LOGIT, -50, 50)))


def score_quality(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """Add ``quality``, the chance that a text is prose. A null or blank text has 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([np.zeros(0), *[chances(part, weights) for _, part in text_slices(batch["text"], _SLICE_BYTES)]])
            yield pa.RecordBatch.from_arrays(
                [batch[CARRIED], pa.array(np.where(batch["filled"].to_numpy(zero_copy_only=False), scores, 0.0))],
                [CARRIED, "quality"])

    text = F.col(text_column)
    working = carry(docs, text=spaced(text), filled=F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    return restore(working.mapInArrow(run, with_carried(working, "quality double")), docs.columns, quality=F.col("quality"))


def only_prose(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that the scorer takes for prose, with their own columns."""
    weights = train_scorer(docs, text_column)
    scored = score_quality(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_column).alias("text")), weights)
    return scored.filter(F.col("quality") >= KEEP_FROM).select("row.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is prose, and whether it is good enough to train on."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return score_quality(docs, train_scorer(docs)).select(
        "doc_id", "quality", (F.col("quality") >= KEEP_FROM).alias("accepted"))


