import math

import numpy as np
import pytest
from crashlens.operators import descriptive, spatial

CLEAN_SCHEMA = "collision_type string, severity string, x double, y double, hour int, time_bin string"
# Made up: two places on each axis, all four pairs equally often, so the axes are uncorrelated.
CLEAN = [
    ("Multiple", "Injury", 120.97, 14.52, 2, "Night (0-6)"),
    ("Multiple", "Property", 120.97, 14.56, 10, "Morning (6-12)"),
    ("Multiple", "Property", 121.05, 14.52, 10, "Morning (6-12)"),
    ("Multiple", "Fatal", 121.05, 14.56, 16, "Afternoon (12-18)"),
    ("Multiple", "Property", 120.97, 14.52, 22, "Evening (18-24)"),
    ("Angle Impact", "Property", 120.97, 14.56, 5, "Night (0-6)"),
    ("Angle Impact", "Injury", 121.05, 14.52, 19, "Evening (18-24)"),
    ("Self-Accident", "Injury", 121.05, 14.56, 13, "Afternoon (12-18)"),
]


@pytest.fixture
def clean(spark):
    return spark.createDataFrame(CLEAN, CLEAN_SCHEMA)


def test_frequency_table_and_statistics(clean):
    freq = descriptive.frequency_table(clean).collect()
    assert [(r["rank"], r["collision_type"], r["count"], r["percentage"]) for r in freq] == [
        (1, "Multiple", 5, 62.5), (2, "Angle Impact", 2, 25.0), (3, "Self-Accident", 1, 12.5)]
    # Counts 5, 2 and 1: mean 8/3, squared deviations 49/9 + 4/9 + 25/9 over 2, quartiles 1.5 and 3.5.
    stats = descriptive.frequency_statistics(descriptive.frequency_table(clean)).first()
    assert math.isclose(stats["mean"], 8 / 3) and math.isclose(stats["std"], math.sqrt(13 / 3))
    assert (stats["median"], stats["min"], stats["max"], stats["range"], stats["iqr"], stats["mode"]) == (2, 1, 5, 4, 2, 1)


def test_coordinates(clean):
    rows = {r["axis"]: r for r in descriptive.coordinate_statistics(clean).collect()}
    assert math.isclose(rows["X"]["mean"], 121.01) and math.isclose(rows["Y"]["mean"], 14.54)
    assert math.isclose(rows["X"]["range"], 0.08, rel_tol=1e-9)
    r = descriptive.coordinate_correlation(clean).first()
    assert r["n"] == 8 and abs(r["r"]) < 1e-9


def test_constant_axis_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert descriptive.coordinate_correlation(df).first()["r"] is None


def test_densest_cell_tie_goes_to_lower_left(clean):
    doubled = clean.filter("x < 121").unionAll(clean.filter("x > 121 AND y > 14.54")).unionAll(clean.filter("x > 121 AND y > 14.54"))
    cell = spatial.densest_grid_cell(clean.filter("hour <> 22"), bins=2).first()
    assert cell["count"] == 2 and math.isclose(cell["x_max"], 121.01) and cell["x_min"] == 120.97
    assert spatial.densest_grid_cell(doubled, bins=2).first()["count"] == 4


def test_grid_edges_and_maximum(spark):
    df = spark.createDataFrame([(2.0, 8.0), (6.0, 12.0), (6.0, 12.0), (4.0, 10.0), (3.9, 8.1)], "x double, y double")
    cell = spatial.densest_grid_cell(df, bins=2).first()
    assert (cell["count"], cell["x_min"], cell["x_max"]) == (3, 4.0, 6.0)


def test_hexbin_counts_sum(clean):
    cells = spatial.hexbin_density(clean).collect()
    assert sorted(c["count"] for c in cells) == [2, 2, 2, 2]
    assert all(c["lattice"] in ("A", "B") for c in cells)


def test_hour_statistics_and_modes(clean):
    stats = {r["collision_type"]: r for r in descriptive.hour_statistics(clean).collect()}
    assert stats["Multiple"]["mean"] == 12 and stats["Angle Impact"]["mean"] == 12
    assert stats["Self-Accident"]["count"] == 1 and stats["Self-Accident"]["std"] is None
    modes = {r["collision_type"]: r["modal_hour"] for r in descriptive.modal_hour(clean).collect()}
    assert modes == {"Multiple": 10, "Angle Impact": 5, "Self-Accident": 13}


def test_circular_mean_hour(spark):
    df = spark.createDataFrame([("p", 22), ("p", 4), ("q", 17), ("q", 19), ("q", 18)], "collision_type string, hour int")
    got = {r[0]: r[1] for r in descriptive.circular_mean_hour(df).collect()}
    assert math.isclose(got["p"], 1.0) and math.isclose(got["q"], 18.0)


def test_shares_are_zero_filled(clean):
    shares = {(r["collision_type"], r["time_bin"]): r for r in descriptive.time_bin_shares(clean).collect()}
    assert len(shares) == 12
    assert math.isclose(shares[("Multiple", "Morning (6-12)")]["percentage"], 40)
    assert shares[("Angle Impact", "Morning (6-12)")]["count"] == 0
    sev = {(r["collision_type"], r["severity"]): r["percentage"] for r in descriptive.severity_shares(clean).collect()}
    assert sev[("Self-Accident", "Injury")] == 100.0 and math.isclose(sev[("Multiple", "Property")], 60)


def test_hourly_grid_and_correlations(clean):
    counts = descriptive.hourly_counts(clean)
    rows = counts.collect()
    assert len(rows) == 168 and sum(r["count"] for r in rows) == 8
    corr = {(r["type_a"], r["type_b"]): r["r"] for r in descriptive.hourly_correlations(counts).collect()}
    assert len(corr) == 49
    assert math.isclose(corr[("Multiple", "Multiple")], 1.0) and corr[("Rear-End", "Multiple")] is None
    shares = {(r["hour"], r["collision_type"]): r["share"] for r in descriptive.hourly_shares(counts).collect()}
    assert shares[(10, "Rear-End")] is None and math.isclose(shares[(10, "Multiple")], 40)


def test_severity_correlations(clean):
    corr = descriptive.severity_correlations(descriptive.severity_shares(clean)).collect()
    assert len(corr) == 9


def test_contingency_and_chi_square(spark):
    def summary(*counts):
        rows = [(group, kind) for group, kind, n in counts for _ in range(n)]
        df = spark.createDataFrame(rows, "cluster int, collision_type string")
        cells = descriptive.contingency_cells(df, "cluster", "collision_type")
        return descriptive.chi_square_summary(cells, "cluster", "collision_type").first()

    # Expected 3.6, 4.4, 5.4 and 6.6; every cell is off by 2.4.
    off = summary((1, "u", 6), (1, "v", 2), (2, "u", 3), (2, "v", 9))
    assert math.isclose(off["chi2"], 2.4 ** 2 * (1 / 3.6 + 1 / 4.4 + 1 / 5.4 + 1 / 6.6)) and off["dof"] == 1
    assert 0.02 < off["p_value"] < 0.03 and math.isclose(off["min_expected"], 3.6)
    level = summary((1, "u", 2), (1, "v", 4), (2, "u", 3), (2, "v", 6))
    assert abs(level["chi2"]) < 1e-12 and math.isclose(level["p_value"], 1.0)
    with pytest.raises(ValueError):
        descriptive.contingency_cells(spark.range(3), "cluster", "collision_type")


def test_approximate_quartiles_stay_within_rank_bound(spark, data_root):
    import os

    import numpy as np

    from crashlens.operators.quality import clean_reports
    from crashlens.sources.tables import read_reports

    clean = clean_reports(read_reports(spark, os.path.join(data_root, "sf0.01")))
    values = np.sort(np.array([r[0] for r in clean.select("x").collect()]))
    n = len(values)
    row = {r["axis"]: r for r in descriptive.coordinate_statistics_approx(clean).collect()}["X"]
    assert row["count"] == n and row["min"] == values[0] and row["max"] == values[-1]
    for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        assert q in set(values.tolist())
        lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
        assert lo - 0.001 * n <= p * n <= hi + 0.001 * n


@pytest.mark.parametrize("cell", [1e-6, 3.0])
def test_exact_quantiles_match_a_plain_sort(spark, cell):
    draw = np.random.default_rng(2)
    values = [None, *np.round(draw.normal(size=201), 2).tolist(), *[0.25] * 90, -7.5]
    table = spark.createDataFrame([(v, 4.0) for v in values], "v double, w double")
    shares = (0.0, 0.1, 0.25, 0.5, 1.0)
    found = {(r["axis"], r["share"]): r["value"] for r in descriptive.exact_quantiles(table, ["v", "w"], shares, cell).collect()}
    assert found == pytest.approx({("v", p): np.quantile(values[1:], p) for p in shares} | {("w", p): 4.0 for p in shares})
