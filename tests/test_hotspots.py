"""Hotspots against a comparison of all pairs."""

import math
import random
from collections import Counter

import pytest

from crashlens.operators import hotspots
from crashlens.operators.hotspots import accident_hotspots

SCHEMA = "incidentdetails_id string, x double, y double, location_text string, killed_total int, injured_total int"


def _metres(a, b):
    (x, y), (u, v) = [tuple(map(math.radians, p[1:3])) for p in (a, b)]
    half = math.sin((y - v) / 2) ** 2 + math.cos(y) * math.cos(v) * math.sin((x - u) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def _plain(rows, share, metres):
    rows = [r for r in rows if r[1] is not None and 120.96 <= r[1] <= 121.08 and 14.51 <= r[2] <= 14.68]
    near = {r[0]: {o[0] for o in rows if _metres(r, o) <= metres} for r in rows}
    dense = {i for i, others in near.items() if len(others) >= share * len(rows) - 1e-9}
    spots, left = [], set(dense)
    while left:
        spot, reached = set(), {left.pop()}
        while reached:
            spot |= reached
            reached = {o for i in reached for o in near[i] & dense} - spot
        left -= spot
        spots.append([r for r in rows if r[0] in spot])
    out = []
    for spot in sorted(spots, key=lambda s: (-len(s), min(r[0] for r in s))):
        names = Counter(" ".join(r[3].upper().split()) for r in spot if r[3] and r[3].strip())
        top = min(names, key=lambda n: (-names[n], n)) if names else None
        out.append((len(spot), sum(r[4] or 0 for r in spot), sum(r[5] or 0 for r in spot),
                    round(sum(r[1] for r in spot) / len(spot), 9), round(sum(r[2] for r in spot) / len(spot), 9), top))
    return out


@pytest.mark.parametrize("seed, share", [(1, 0.02), (2, 0.05), (3, 0.008), (4, 0.5)])
def test_hotspots_equal_a_comparison_of_all_pairs(spark, seed, share):
    # Made-up reports: a long curve, round heaps of several widths, single ones, and some without usable coordinates.
    draw = random.Random(seed)
    points = [(121.0 + 0.004 * math.cos(t / 60), 14.6 + 0.004 * math.sin(t / 60)) for t in range(150)]
    for _ in range(6):
        cx, cy, wide = draw.uniform(120.97, 121.07), draw.uniform(14.52, 14.67), draw.choice([0.0002, 0.0006, 0.001])
        points += [(draw.gauss(cx, wide), draw.gauss(cy, wide)) for _ in range(60)]
    points += [(121.08, 14.68)] * 12 + [(draw.uniform(120.9, 121.1), draw.uniform(14.5, 14.7)) for _ in range(60)]
    points += [(None, 14.6), (float("nan"), 14.6), (14.6, 121.0)]
    rows = [(f"r{i:03}", x, y, draw.choice(["Quay", " quay ", "Mill  Gate", None, " "]), draw.choice([None, 0, 1]), i % 3)
            for i, (x, y) in enumerate(points)]
    draw.shuffle(rows)
    got = accident_hotspots(spark.createDataFrame(rows, SCHEMA), share).orderBy("hotspot").collect()
    assert [r["hotspot"] for r in got] == list(range(1, len(got) + 1))
    assert [(r["reports"], r["killed"], r["injured"], round(r["x"], 9), round(r["y"], 9), r["location"]) for r in got] == _plain(
        rows, share, 100)


@pytest.mark.parametrize("places_per_cell", [0.02, 0.001])
def test_smaller_cells_for_many_places_find_the_same_hotspots(spark, monkeypatch, places_per_cell):
    # Made-up reports: two crowded stretches about as far apart as the reach, and a ring that only just counts as dense.
    draw = random.Random(7)
    points = [(draw.gauss(x, 0.0003), draw.gauss(14.6, 0.0002)) for x in (121.0, 121.0022) for _ in range(200)]
    points += [(121.04 + 0.0009 * math.cos(t), 14.55 + 0.0009 * math.sin(t)) for t in range(120)]
    rows = [(f"r{i:03}", x, y, "Quay", 0, 1) for i, (x, y) in enumerate(points)]
    monkeypatch.setattr(hotspots, "PLACES_PER_CELL", places_per_cell)
    for share in (0.05, 0.1):
        got = accident_hotspots(spark.createDataFrame(rows, SCHEMA), share).orderBy("hotspot").collect()
        assert [(r["reports"], r["killed"], r["injured"], round(r["x"], 9), round(r["y"], 9), r["location"]) for r in got] == _plain(
            rows, share, 100)


def test_no_reports_have_no_hotspots(spark):
    assert accident_hotspots(spark.createDataFrame([], SCHEMA)).count() == 0
