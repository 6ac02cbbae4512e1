"""Toxic text by compression distance: does a window compress better with toxic or with ordinary text at hand?

Two zstandard dictionaries begin with the same ordinary text. One goes on with words that keep turning up in
toxic documents, in ever new company; the other with as many neutral bytes. So the lengths to which a window
compresses differ only where it resembles the toxic words. Symbols count as spaces, so an insult in quotes is
one without. Short runs that ordinary words share with toxic ones save a little too; therefore what all windows
of a document save and what those save that hold the beginning of a toxic word, at any place, both enter
its score, by a logistic curve that is calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore, with_carried

TRAINING_DOCS = 3_000
THRESHOLD = 0.3
WINDOW_WORDS = 16
_LEVEL = 13
_ORDINARY_BYTES, _TOXIC_BYTES = 4_096, 2_048
_SHORTEST, _LONGEST = 4, 11
_KNOWN_BYTES = 64
# Text without spaces is cut into windows by bytes, which overlap so that each toxic word lies whole in one.
_WINDOW_BYTES, _OVERLAP_BYTES = 512, 32
_MEASURES = 6
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOLS_TO_SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Model(NamedTuple):
    ordinary: bytes
    toxic: bytes
    beginnings: frozenset[bytes]
    weights: np.ndarray


def telling_words(sample: DataFrame) -> list[bytes]:
    """Words and beginnings of words that mark toxic text, the most telling last.

    What counts is how many different words they follow, so a passage that many copies share counts once.
    """
    words = sample.select("toxic", F.split(F.lower("text"), _SPACES).alias("words"))
    pairs = words.select("toxic", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"))).alias("p")).select(
        "toxic", "p.before", "p.word").filter(F.length("word") >= _SHORTEST).distinct()
    by_word = pairs.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("o"))
    totals = sample.agg(F.sum("toxic").alias("docs")).first()["docs"] or 0
    beginnings = by_word.select("t", "o", F.explode(F.transform(
        F.sequence(F.lit(_SHORTEST), F.least(F.length("word"), F.lit(_LONGEST))),
        lambda n: F.substr("word", F.lit(1), n))).alias("part")).groupBy("part").agg(
        F.sum("t").alias("t"), F.sum("o").alias("o"))
    every = by_word.agg(F.sum("t").alias("t"), F.sum("o").alias("o")).first()
    if not every["t"]:
        return []
    ratio = 8 * every["t"] / max(1, every["o"] or 0)
    telling = beginnings.filter((F.col("t") >= max(4, 0.013 * totals)) & (F.col("t") > ratio * (F.col("o") + 1)))
    found = [(r["t"], r["part"].encode()) for r in telling.orderBy(F.desc("t"), "part").limit(2_000).collect()]
    # A beginning that nearly always goes on in one way says less than the longer one.
    return [p for n, p in reversed(found) if not any(q != p and q.startswith(p) and m >= 0.9 * n for m, q in found)]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def plain(text: str | None) -> bytes:
    """Lower case, with spaces for symbols."""
    return (text or "").lower().encode().translate(_SYMBOLS_TO_SPACES)


def windows(text: str | None) -> Iterator[bytes]:
    words = plain(text).split()
    for i in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" "
        for k in range(0, max(1, len(window) - _OVERLAP_BYTES), _WINDOW_BYTES):
            yield window[k:k + _WINDOW_BYTES + _OVERLAP_BYTES]


def savings(texts: pa.Array, model: Model) -> np.ndarray:
    """For each text: bytes that its windows save with toxic text at hand, all together, per window and at most;
    first of the windows that hold the beginning of a toxic word, then of all."""
    ordinary, toxic = compressor(model.ordinary), compressor(model.toxic)
    # Known text behind each window makes sure that it is compressed at all, however short it is.
    known = model.ordinary[:_KNOWN_BYTES]
    alike = re.compile(b"|".join(map(re.escape, sorted(model.beginnings))) or b"(?!)").search
    found = np.zeros((len(texts), _MEASURES))
    for row, text in enumerate(texts):
        saved = []
        for window in windows(text.as_py()):
            less = max(0, len(ordinary.compress(window + known)) - len(toxic.compress(window + known)))
            saved.append((less if less and alike(window) else 0, less))
        if saved:
            each = np.array(saved)
            found[row] = np.stack([each.sum(axis=0), each.mean(axis=0), each.max(axis=0)], axis=1).ravel()
    return found


def curve_inputs(saved: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(saved), np.ones(len(saved))])


def fit_curve(saved: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, with a small pull towards zero."""
    x, weights = curve_inputs(saved), np.zeros(_MEASURES + 1)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + 0.1 * weights
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights = weights - np.linalg.solve(bend, slope)
    return weights


def train_model(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                training_docs: int = TRAINING_DOCS) -> Model | None:
    """Learn from about ``training_docs`` labelled rows, a third of them toxic if there are as many.

    Rows without text or label are left out. None if no toxic row is left.
    """
    usable = labelled.filter(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull()).select(
        F.col(label_column).cast("long").alias("toxic"), F.col(text_column).alias("text"),
        F.pmod(F.xxhash64(*[F.col(c) for c in labelled.columns]), F.lit(1_000_000)).alias("draw"))
    counts = {r["toxic"]: r["n"] for r in usable.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not counts.get(1):
        return None
    rate = F.when(F.col("toxic") == 1, 1e6 * training_docs / 3 / counts[1]).otherwise(
        2e6 * training_docs / 3 / counts.get(0, 1))
    sample = usable.filter(F.col("draw") < rate).limit(2 * training_docs).select("toxic", "text").persist()
    words = [w for found in telling_words(sample) for w in plain(found.decode()).split() if len(w) >= _SHORTEST]
    ordinary = [plain(r["text"]) for r in
                sample.filter((F.col("toxic") == 0) & (F.length("text") < 20_000)).limit(300).collect()]
    pieces = [t[i:i + 100] for t in ordinary for i in range(0, len(t), 100)]
    common = b"".join(pieces)[-_ORDINARY_BYTES:]
    if len(pieces) > 1_000:
        common = zstandard.train_dictionary(4 * _ORDINARY_BYTES, pieces).as_bytes()[-_ORDINARY_BYTES:]
    telling = b" ".join([b"", *words, b""])[-_TOXIC_BYTES:]
    neutral = bytes(1 + i * i % 7 for i in range(len(telling)))
    model = Model(common + neutral, common + telling, frozenset(w[:_SHORTEST] for w in words),
                  np.zeros(_MEASURES + 1))

    names = [f"m{k}" for k in range(_MEASURES)]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["toxic"], *map(pa.array, savings(batch["text"], model).T)],
                                             ["toxic", *names])

    seen = sample.mapInArrow(measure, ", ".join(["toxic long", *[f"{n} double" for n in names]])).toPandas().to_numpy()
    sample.unpersist()
    return model._replace(weights=fit_curve(seen[:, 1:], seen[:, 0]))


def score_toxicity(docs: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1. A null or empty text scores like one in which nothing is alike;
    without a model all score 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = curve_inputs(savings(batch["text"], model)) @ model.weights
            yield pa.RecordBatch.from_arrays([batch[CARRIED], pa.array(1 / (1 + np.exp(-logits)))], [CARRIED, "toxicity"])

    if model is None:
        return restore(carry(docs), docs.columns, toxicity=F.lit(0.0))
    working = carry(docs, text=F.col(text_column))
    scored = working.mapInArrow(run, with_carried(working, "toxicity double"))
    return restore(scored, docs.columns, toxicity=F.col("toxicity"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, learnt from the labels of three quarters of them."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    # Labels are drawn before they meet the texts, so the texts need no shuffle.
    sizes = {r["toxic"]: r["n"] for r in labels.filter("toxic IN (0, 1)").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    rate = F.when(F.col("toxic") == 1, TRAINING_DOCS / 3 / sizes.get(1, 1)).otherwise(TRAINING_DOCS / 1.5 / sizes.get(0, 1))
    drawn = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * rate).limit(2 * TRAINING_DOCS)
    model = train_model(docs.join(F.broadcast(drawn), "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
