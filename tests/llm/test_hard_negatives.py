import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import hard_negatives
from crashlens.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def plain(rows, positives=5, negatives=3):
    """The same search over all pairs."""
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, label, v in known:
        if i % 50:
            continue
        ranked = sorted((-score(v, other), j, own) for j, own, other in known if j != i)
        for s, j, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [r for r in ranked if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(i, j, n, k, -s, -t) for n, (t, k, _) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in a few clusters, with copies, ties, broken ones, a short one and a label of few rows."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    value = lambda i: [float(np.float32(x)) for x in centres[i % 6] + 0.4 * draw.normal(size=8)]
    rows = [(i, value(i), 1 if i % 3 else i % 5, 7) for i in range(900)]
    rows += [(1_000 + i, rows[50][1], i % 2, 7) for i in range(120)]
    rows += [(2_000, rows[0][1][:5], 2, 7), (2_050, [0.0] * 8, 1, 7), (2_100, rows[1][1], 99, 7), (2_150, rows[1][1], 98, 7),
             (2_151, rows[1][1], 98, 7), (2_200, None, 1, 7), (2_201, [None] * 8, 1, 7), (2_250, [math.nan] * 8, 1, 7),
             (2_300, [math.inf] * 8, 1, 7), (2_350, rows[2][1], None, 7), (None, rows[2][1], 1, 7), (2_400, [], 1, 7)]
    return rows


@pytest.mark.parametrize("tree_rows, factor", [(8_192, 1.0), (60, 1.0), (300, 7e4)])
def test_negatives_match_all_pairs(spark, vectors, monkeypatch, tree_rows, factor):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", max(4, tree_rows // 60))
    single = lambda x: x if x is None else float(np.float32(x * factor))
    rows = [(i, v and [single(x) for x in v], label, n) for i, v, label, n in vectors]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_anchors_and_trees_meet_without_a_broadcast(spark):
    packs = [hard_negatives.packed(spark.range(400).select("id", (F.col("id") % 3).alias("label"), F.array(F.col("id")).alias("vector")),
                                   rows, "f8", F.col("vector")[0]) for rows in (20, 50)]
    found = hard_negatives._search(*packs, True, hard_negatives._searcher(1, "f8", 2, None), 2)
    assert found.count() == 800
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_leaves_hold_every_row_once(spark):
    values = np.random.default_rng(1).normal(size=(1_000, 3))
    leaves = hard_negatives.tiles(values, 50)
    assert max(map(len, leaves)) <= 50 and sorted(np.concatenate(leaves)) == list(range(1_000))


def test_repeated_rows_are_answers_each(spark):
    rows = [(0, [1.0, 0.0], 1, 0)] * 2 + [(1, [1.0, 0.0], 1, 0)] + [(2, [0.8, 0.0], 2, 0)] * 2
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert sorted(map(tuple, found.select("positive_id", "rank", "negative_id").collect())) == [(1, 1, 2), (1, 2, 2)]


def test_no_vectors_and_too_large_ones(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="smaller scale"):
        mine_hard_negatives(spark.createDataFrame([(0, [1e30], 1, 0)], SCHEMA), F.lit(True))
