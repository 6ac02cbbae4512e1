"""Ways to make a classifier recognise rare classes: class weights, prior correction and more features.

All fit the same multinomial logistic regression to its optimum, on all training rows. Loss and slope always come from
all of them, the curvature from a bounded draw. So a fit takes a handful of passes, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.features import argmax_first
from crashlens.operators.features import CLASSIFIER_INPUTS, fit_scaler
from crashlens.operators.models import softmax_columns
from crashlens.spec import COLLISION_CLASSES

PENALTY = 0.0001
VARIANTS = ("baseline", "weighted", "corrected", "enriched")
# Rows in the draw that gives the curvature, and rows held at once in a pass.
CURVATURE_ROWS, PACK_ROWS = 50_000, 1 << 14
# A fit ends when the next step would lower the objective by less than this share of it.
TOLERANCE, MOST_STEPS = 1e-8, 100


def class_sizes(train: DataFrame) -> dict[int, int]:
    """Rows of each class that occurs."""
    return {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count("*").alias("n")).orderBy("label").collect()}


def _by_class(values: dict[int, float]) -> Column:
    return F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("label")]


class Rows:
    """Rows of a fit as arrays: inputs with a final 1 for the intercept, and per flag column the number of the flag that is set.

    Weights have a row per input, one for the intercept, one per flag and a last one, always 0, for rows without a flag.
    """

    def __init__(self, frame: pd.DataFrame, inputs: int, shape: tuple[int, int]) -> None:
        values = frame.to_numpy(np.float64)
        self.x = np.column_stack([values[:, :inputs], np.ones(len(values))])
        self.flags = values[:, inputs:-2].astype(np.int64).T
        self.target, self.weight, self.shape = values[:, -2].astype(np.int64), values[:, -1:], shape

    def sums(self, w: np.ndarray) -> np.ndarray:
        """What the weights make of each row, per class."""
        return reduce(np.add, (w[f] for f in self.flags), self.x @ w[:self.x.shape[1]])

    def gathered(self, values: np.ndarray, x: np.ndarray | None = None) -> np.ndarray:
        """One value per row and class, taken together for each weight."""
        out = np.zeros(self.shape)
        out[:self.x.shape[1]] = (self.x if x is None else x).T @ values
        for f in self.flags:
            for c in range(self.shape[1]):
                out[:, c] += np.bincount(f, values[:, c], self.shape[0])
        out[-1] = 0.0
        return out

    def chances(self, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities per class, and the loss of each row."""
        z = self.sums(w)
        z -= z.max(axis=1, keepdims=True)
        p = np.exp(z)
        whole = p.sum(axis=1, keepdims=True)
        p /= whole
        return p, np.log(whole[:, 0]) - z[np.arange(len(z)), self.target]

    def slope(self, w: np.ndarray) -> np.ndarray:
        """Summed loss, summed weight and the slope of the loss, in one flat array."""
        p, losses = self.chances(w)
        p[np.arange(len(p)), self.target] -= 1.0
        return np.concatenate([[self.weight[:, 0] @ losses, self.weight.sum()], self.gathered(self.weight * p).ravel()])


def _objective(totals: np.ndarray, w: np.ndarray, penalised: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss with the penalty, and its slope."""
    return (float(totals[0] / totals[1] + PENALTY * (penalised * w ** 2).sum()),
            totals[2:].reshape(w.shape) / totals[1] + 2 * PENALTY * penalised * w)


def _newton_step(drawn: Rows, w: np.ndarray, slope: np.ndarray, penalised: np.ndarray) -> np.ndarray:
    """The step to where the slope vanishes if the drawn rows have the curvature of all, by conjugate gradients."""
    p, share = drawn.chances(w)[0], drawn.weight / drawn.weight.sum()
    scale = drawn.gathered(share * p * (1 - p), drawn.x ** 2) + 2 * PENALTY * penalised + 1e-12
    step, left = np.zeros_like(w), -slope
    way = left / scale
    size = first = float((left * way).sum())
    for _ in range(200):
        if size <= 1e-4 * first:
            break
        change = drawn.sums(way)
        change = share * p * (change - (p * change).sum(axis=1, keepdims=True))
        bend = drawn.gathered(change) + 2 * PENALTY * penalised * way
        length = size / float((way * bend).sum())
        step += length * way
        left = left - length * bend
        size, before = float((left * left / scale).sum()), size
        way = left / scale + size / before * way
    return step


def minimised(totals: Callable[[np.ndarray], np.ndarray], drawn: Rows, w: np.ndarray, penalised: np.ndarray) -> tuple[float, np.ndarray]:
    """The least objective and its weights, from ``w`` on. ``totals`` gives :meth:`Rows.slope` summed over all rows."""
    reached, slope = _objective(totals(w), w, penalised)
    for _ in range(MOST_STEPS):
        step = _newton_step(drawn, w, slope, penalised)
        gain = -float((slope * step).sum())
        while gain > TOLERANCE * reached:
            there, slope_there = _objective(totals(w + step), w + step, penalised)
            if there <= reached - 1e-4 * gain:
                break
            step, gain = step / 2, gain / 2
        else:
            break
        reached, slope, w = there, slope_there, w + step
    return reached, w


def fit_and_score(train: DataFrame, test: DataFrame, sizes: dict[int, int], inputs: Sequence[str], flags: Sequence[str] = (),
                  weighted: bool = False, num_classes: int = len(COLLISION_CLASSES)) -> tuple[float, DataFrame]:
    """The objective that the fit reached, and the test rows with ``probability`` per class.

    Each value of a column in ``flags`` that occurs in the training rows gets a 0/1 input; NULL and unseen values set none.
    Classes without a training row get probability 0.
    """
    spark, seen, flags = train.sparkSession, list(sizes), list(flags)
    weight = _by_class({c: sum(sizes.values()) / len(sizes) / n for c, n in sizes.items()}) if weighted else F.lit(1.0)
    values, numbers, rows = [], [f"{c}_number" for c in flags], train
    if flags:
        indexer = StringIndexer(inputCols=flags, outputCols=numbers, handleInvalid="keep").fit(train)
        values, rows = indexer.labelsArray, indexer.transform(train)
    starts = np.cumsum([len(inputs) + 1, *[len(v) for v in values]]).tolist()
    shape, width = (starts[-1] + 1, len(seen)), len(inputs)
    # Rows without a flag get the last number of all.
    places = [F.when(F.col(n) < len(v), F.col(n) + start).otherwise(starts[-1]).alias(n) for n, v, start in zip(numbers, values, starts)]
    rows = rows.select(*[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(inputs)], *places,
                       _by_class({c: float(i) for i, c in enumerate(seen)}).alias("target"), weight.alias("weight"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)

    # Rare classes are drawn more often and weigh less in turn.
    shares = {float(i): min(1.0, CURVATURE_ROWS / len(seen) / n) for i, n in enumerate(sizes.values())}
    share = F.create_map(*[F.lit(v) for pair in shares.items() for v in pair])[F.col("target")]
    drawn = Rows(rows.filter(F.rand(42) < share).withColumn("weight", F.col("weight") / share).toPandas(), width, shape)

    def totals(w: np.ndarray) -> np.ndarray:
        def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = np.zeros(2 + w.size)
            for frame in frames:
                for start in range(0, len(frame), PACK_ROWS):
                    found += Rows(frame[start:start + PACK_ROWS], width, shape).slope(w)
            yield pd.DataFrame({"place": range(len(found)), "value": found})

        sums = rows.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        return sums.sort_values("place")["value"].to_numpy()

    penalised = np.ones((shape[0], 1))
    penalised[width] = 0.0
    _, w = minimised(drawn.slope, drawn, np.zeros(shape), penalised)
    reached, w = minimised(totals, drawn, w, penalised)
    rows.unpersist()

    logits, scored = [F.lit(float(b)) for b in w[width]], test
    for i, c in enumerate(inputs):
        logits = [z + F.col(c) * F.lit(float(v)) for z, v in zip(logits, w[i])]
    for c, n, own, start in zip(flags, numbers, values, starts):
        table = spark.createDataFrame([(v, w[start + i].tolist()) for i, v in enumerate(own)], f"{c} string, {n} array<double>")
        scored = scored.join(F.broadcast(table), c, "left")
        logits = [z + F.coalesce(F.col(n)[k], F.lit(0.0)) for k, z in enumerate(logits)]
    names = [f"_z{k}" for k in range(len(seen))]
    scored = scored.select(*test.columns, *[z.alias(n) for z, n in zip(logits, names)])
    found = softmax_columns([F.col(n) for n in names]) if len(seen) > 1 else [F.lit(1.0)]
    each = [found[seen.index(c)] if c in sizes else F.lit(0.0) for c in range(num_classes)]
    return reached, scored.select(*test.columns, F.array(*each).alias("probability"))


def without_priors(scored: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Probabilities as if all classes were equally frequent: divided by the classes' shares, and rescaled."""
    total = sum(sizes.values())
    shares = F.array(*[F.lit(sizes.get(c, total) / total) for c in range(len(COLLISION_CLASSES))])
    raised = scored.withColumn("probability", F.zip_with("probability", shares, lambda p, share: p / share))
    whole = F.aggregate("probability", F.lit(0.0), lambda a, p: a + p)
    return raised.withColumn("_whole", whole).withColumn(
        "probability", F.transform("probability", lambda p: p / F.col("_whole"))).drop("_whole")


def scored_variants(train: DataFrame, test: DataFrame, flags: Sequence[str]) -> tuple[dict[str, float], DataFrame]:
    """The objective of each variant, and ``variant``, ``label``, ``prediction`` and ``probability`` for all test rows."""
    scaler = fit_scaler(train, ["x", "y"])
    train, test = [rows.withColumns({c: scaler.column(c) for c in ("x", "y")}) for rows in (train, test)]
    sizes = class_sizes(train)
    fits = {"baseline": fit_and_score(train, test, sizes, CLASSIFIER_INPUTS),
            "weighted": fit_and_score(train, test, sizes, CLASSIFIER_INPUTS, weighted=True),
            "enriched": fit_and_score(train, test, sizes, CLASSIFIER_INPUTS, flags)}
    fits["corrected"] = fits["baseline"][0], without_priors(fits["baseline"][1], sizes)
    scored = None
    for name in VARIANTS:
        part = fits[name][1].select(F.lit(name).alias("variant"), "label", argmax_first(F.col("probability")).alias("prediction"),
                                    "probability")
        scored = part if scored is None else scored.unionByName(part)
    return {name: fits[name][0] for name in VARIANTS}, scored
