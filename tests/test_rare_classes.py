"""The fits behind the classifier comparison, against plain gradient descent."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from crashlens.operators.rare_classes import PENALTY, Rows, class_sizes, fit_and_score, minimised, without_priors

SCHEMA = "label int, x double, y double, place string"


def _plain_fit(rows, weights):
    """Minimum of the penalised loss by many small steps; the inputs are x, y and a flag per place."""
    places, classes = sorted({r[3] for r in rows if r[3]}), sorted({r[0] for r in rows})
    encode = lambda r: [r[1], r[2], *[float(r[3] == p) for p in places]]
    inputs, target = np.array([encode(r) for r in rows]), np.eye(len(classes))[[classes.index(r[0]) for r in rows]]
    w, b, share = np.zeros((inputs.shape[1], len(classes))), np.zeros(len(classes)), np.array(weights)[:, None] / len(rows)

    def chances(x):
        odds = np.exp(x @ w + b)
        return odds / odds.sum(axis=1, keepdims=True)

    for _ in range(30_000):
        slope = share * (chances(inputs) - target)
        w -= 0.5 * (inputs.T @ slope + 2 * PENALTY * w)
        b -= 0.5 * slope.sum(axis=0)
    loss = -(share * target * np.log(chances(inputs))).sum() + PENALTY * (w ** 2).sum()
    return loss, lambda r: chances(np.array([encode(r)]))[0]


@pytest.mark.parametrize("weighted", [False, True])
def test_fit_reaches_the_minimum(spark, weighted):
    # Made-up rows of three classes, one of them rare; the other four never occur.
    draw = random.Random(8)
    rows = [(c, draw.gauss(c / 3, 1), draw.gauss(-c / 4, 1), draw.choice(["QUAY", "WEIR", None]))
            for c in [0] * 90 + [2] * 50 + [5] * 10]
    train, fresh = spark.createDataFrame(rows, SCHEMA), [(0, 0.5, -1.0, "WEIR"), (5, 2.0, 0.0, None), (2, 0.0, 0.0, "NEW")]
    sizes = class_sizes(train)
    assert sizes == {0: 90, 2: 50, 5: 10}
    reached, scored = fit_and_score(train, spark.createDataFrame(fresh, SCHEMA), sizes, ["x", "y"], ["place"], weighted)
    least, chances = _plain_fit(rows, [50 / sizes[r[0]] if weighted else 1.0 for r in rows])
    assert math.isclose(reached, least, rel_tol=1e-3)
    found = {r["label"]: r["probability"] for r in scored.collect()}
    for row in fresh:
        assert [found[row[0]][c] for c in sizes] == pytest.approx(chances(row), abs=0.02)
        assert sum(found[row[0]]) == pytest.approx(1) and found[row[0]][1] == 0
    even = {r["label"]: r["probability"] for r in without_priors(scored, sizes).collect()}
    for label, before in found.items():
        raised = [before[c] / sizes[c] for c in sizes]
        assert [even[label][c] for c in sizes] == pytest.approx([v / sum(raised) for v in raised])


def test_a_fit_takes_few_passes_over_all_rows():
    # Made-up rows: three classes, two inputs and one of 30 flags each; every tenth row gives the curvature.
    draw = np.random.default_rng(4)
    target = draw.choice(3, 30_000, p=[0.7, 0.25, 0.05])
    frame = pd.DataFrame({"x": draw.normal(target / 3), "y": draw.normal(size=len(target)), "flag": draw.integers(3, 33, len(target)),
                          "target": target, "weight": 1.0})
    rows, drawn = (Rows(part, 2, (34, 3)) for part in (frame, frame[::10]))
    passes, penalised = [], np.ones((34, 1))
    penalised[2] = 0.0

    def totals(w):
        passes.append(w)
        return rows.slope(w)

    reached, w = minimised(totals, drawn, np.zeros((34, 3)), penalised)
    assert len(passes) <= 15
    slope = rows.slope(w)[2:].reshape(w.shape) / len(frame) + 2 * PENALTY * penalised * w
    assert np.abs(slope).max() < 1e-4 and reached < rows.slope(np.zeros((34, 3)))[0] / len(frame)
