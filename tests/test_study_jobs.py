"""Whole jobs over a small table of made-up reports, with expected values worked out by hand or by a plain loop."""

import math
import random

import numpy as np
import pytest

from crashlens.operators import quality as rules
from crashlens.plans import clustering, exploration, quality
from crashlens.sources.tables import with_row_key
from crashlens.spec import REPORT_COLUMNS

FIELDS = ("INCIDENTDETAILS_ID", "DATETIME_PST", "SEVERITY", "X", "Y", "COLLISION_TYPE")
CLEAN = [
    ("1", "2010-01-01 00:30:00", "Property", 121.00, 14.60, "Rear-End"),
    ("2", "2010-05-01 06:00:00", "Injury", 121.02, 14.60, "Rear-End"),
    ("3", "3/4/2014 12:15", "Fatal", 121.04, 14.62, "Head-On"),
    ("4", "2014-07-08T18:45:00", "Property", 121.06, 14.66, "Multiple"),
]
BROKEN = [("5", "soon", "Property", 121.0, 14.6, "Multiple"), ("6", "2010-01-01 00:00", "minor", 121.0, 14.6, "Swipe"),
          ("7", None, "Fatal", 121.0, 14.6, "Multiple"), ("8", "2010-01-01 00:00", "Fatal", 12.1, 14.6, "Multiple")]


def reports(spark, folder, rows):
    frame = spark.createDataFrame(rows, ", ".join(f"{c} {dict(REPORT_COLUMNS)[c]}" for c in FIELDS))
    frame.write.parquet(f"{folder}/accident_reports.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def few(spark, tmp_path_factory):
    return reports(spark, tmp_path_factory.mktemp("few"), CLEAN)


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    return reports(spark, tmp_path_factory.mktemp("mixed"), CLEAN + BROKEN)


def by_id(frame):
    return {r["incidentdetails_id"]: tuple(r)[1:] for r in frame.collect()}


def test_hours_bins_and_flags(spark, few):
    assert by_id(exploration.time_bin(spark, few)) == {
        "1": (0, "Night (0-6)"), "2": (6, "Morning (6-12)"), "3": (12, "Afternoon (12-18)"), "4": (18, "Evening (18-24)")}
    for i, (hour, sine, cosine) in {"1": (0, 0, 1), "2": (6, 1, 0), "3": (12, 0, -1), "4": (18, -1, 0)}.items():
        assert by_id(exploration.cyclic_hour(spark, few))[i] == pytest.approx((hour, sine, cosine))
    assert by_id(exploration.one_hot_fixed(spark, few)) == {
        "1": (1, 0, 0), "2": (0, 1, 0), "3": (0, 0, 1), "4": (1, 0, 0)}
    observed = exploration.one_hot_observed(spark, few)
    flags = ["collision_type_head_on", "collision_type_multiple", "collision_type_rear_end", "severity_fatal",
             "severity_injury", "severity_property"]
    assert observed.columns == ["incidentdetails_id", "x", "y", "hour", "hour_sin", "hour_cos", *flags]
    assert by_id(observed.select("incidentdetails_id", *flags))["3"] == (1, 0, 0, 1, 0, 0)
    assert exploration.select_by_prefix(spark, few).columns == ["x", "y", "hour_sin", "hour_cos", *flags[3:], *flags[:3]]


def test_scaled_values_and_summaries(spark, few):
    for i, values in by_id(exploration.scaled_year(spark, few)).items():
        assert values == pytest.approx((2010, -1) if i in "12" else (2014, 1))
    assert tuple(exploration.column_ranges(spark, few).first())[2:] == (0, 18, 121.0, 121.06, 14.6, 14.66)
    summary = {r["feature"]: tuple(r)[1:] for r in exploration.feature_summary(spark, few).collect()}
    assert summary["severity_property"] == pytest.approx((0, 0.5, math.sqrt(1 / 3), 0, 1))
    assert summary["x_scaled"] == pytest.approx((0, 0, math.sqrt(4 / 3), -3 / math.sqrt(5), 3 / math.sqrt(5)), abs=1e-6)
    ranked = {(r["severity"], r["collision_type"]): tuple(r)[2:] for r in exploration.ranked_shares(spark, few).collect()}
    # Two reports make Rear-End the most frequent type; half of them are injuries.
    assert ranked[("Injury", "Rear-End")] == (50.0, 3, 3) and ranked[("Injury", "Head-On")] == (0.0, 1, 1)
    assert ranked[("Property", "Multiple")] == (100.0, 3, 2)


def test_batch_is_validated_while_it_is_quarantined(spark, mixed, tmp_path):
    clean = exploration.prepare_exploration(spark, mixed, str(tmp_path))
    assert sorted(by_id(clean)) == ["1", "2", "3", "4"]
    tables = {p.name.rsplit("-", 1)[0]: spark.read.parquet(str(p)) for p in tmp_path.iterdir()}
    assert {r["incidentdetails_id"]: r["rule"] for r in tables["quarantine"].collect()} == {
        "5": "time", "6": "severity", "7": "missing", "8": "bounds"}
    report = sorted(map(tuple, tables["validation_report"].collect()))
    assert report == sorted(map(tuple, quality.validation_report(spark, mixed).collect()))
    assert [r[2] for r in report] == [0, 1, 1, 1, 1, 1]


def test_strict_jobs_fail_a_bad_batch(spark, few, mixed, tmp_path):
    with pytest.raises(rules.ValidationError, match=r"SEVERITY values: \['minor'\]; .*COLLISION_TYPE values: \['Swipe'\]"):
        quality.domain_violations(spark, mixed, strict=True)
    with pytest.raises(rules.ValidationError, match="'severity' failed: 1 rows"):
        quality.validation_report(spark, mixed, strict=True)
    with pytest.raises(rules.ValidationError):
        exploration.prepare_exploration(spark, mixed, str(tmp_path), strict=True)
    assert not [p for p in tmp_path.iterdir() if p.name.startswith("clean")]
    assert quality.domain_violations(spark, few, strict=True).count() == 0
    assert quality.validation_report(spark, few, strict=True).filter("passed").count() == 6


def test_unparsed_times_are_set_aside(spark, mixed, tmp_path):
    assert quality.parse_event_time(spark, mixed, str(tmp_path)).filter("hour IS NULL").count() == 2
    (folder,) = tmp_path.iterdir()
    assert [tuple(r) for r in spark.read.parquet(str(folder)).collect()] == [("5", "soon")]


def test_copies_of_a_row_keep_their_own_keys(spark):
    rows = spark.createDataFrame([("a", 1)] * 25 + [("b", None)] * 3 + [("c", 2)], "name string, n int")
    found = with_row_key(rows, ["name", "n"], run=10)
    assert found.columns == ["name", "n", "row_key"]
    assert sorted(tuple(r)[:2] for r in found.collect()) == sorted(map(tuple, rows.collect()))
    assert found.select("row_key").distinct().count() == 29
    keys = lambda frame: sorted(map(str, frame.collect()))
    assert keys(found) == keys(with_row_key(rows.repartition(7), ["name", "n"]))


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    """Made-up reports whose type mostly follows from severity and place, and a small tuning grid."""
    draw, rows = random.Random(6), []
    for i in range(240):
        kind = draw.choice(["Head-On", "Rear-End", "Multiple"])
        severity = {"Head-On": "Fatal", "Rear-End": "Property"}.get(kind if draw.random() < 0.9 else None, "Injury")
        rows.append((str(i), f"2012-03-{1 + i % 28:02} {i % 24:02}:00:00", severity, 121.0 + 0.04 * draw.random(), 14.6, kind))
    folder = reports(spark, tmp_path_factory.mktemp("study"), rows)
    grid = [(1, "softmax", None, 0.0001, 16), (2, "softmax", None, 0.5, 16), (3, "mlp", 4, 0.2, 16), (4, "mlp", 4, 0.2, 16)]
    spark.createDataFrame([(*g, 6, 3, 2) for g in grid], "config_id long, model string, hidden_size int, learning_rate double, "
                          "batch_size int, max_epochs int, patience int, folds int").write.parquet(f"{folder}/tuning_grid.parquet")
    return folder


def test_cluster_study_reports_its_test(spark, study, tmp_path):
    row = clustering.cluster_and_test(spark, study, output_root=str(tmp_path)).first()
    assert row["k"] == 2 and sum(map(int, row["cluster_sizes"].split(","))) == 240
    assert row["dof"] == 2 and 0 <= row["p_value"] <= 1
    assert {p.name.rsplit("-", 1)[0] for p in tmp_path.iterdir()} == {
        "k_sweep", "cluster_summary", "cluster_composition", "cluster_centroids", "cluster_test"}
