import math

import pytest
from pyspark.sql import functions as F

from crashlens.operators import quality
from crashlens.plans import deliveries
from crashlens.sources.loads import committed_loads, read_loaded
from crashlens.spec import REPORT_COLUMNS

NAMES = [name for name, _ in REPORT_COLUMNS]
GOOD = {"DATETIME_PST": "2012-01-02 03:04:05", "SEVERITY": "Injury", "X": "121.0", "Y": "14.6", "COLLISION_TYPE": "Head-On"}


def extract(name, reports):
    """Lines of a made-up extract; each report is its id and what differs from a clean one."""
    rows = [",".join(NAMES)] + [",".join({**GOOD, **fields, "INCIDENTDETAILS_ID": i}.get(c, "") for c in NAMES)
                                for i, fields in reports]
    return [(name, n, row) for n, row in enumerate(rows, 1)]


@pytest.fixture
def delivery(spark):
    def frame(*files):
        return spark.createDataFrame([line for f in files for line in f], "file_name string, line_no long, line string")
    return frame


def contents(spark, root):
    schemas = {"reports": deliveries.REPORT_SCHEMA, "study": "incidentdetails_id string, hour int",
               "quarantine": "INCIDENTDETAILS_ID string, reason string"}
    return {name: sorted((tuple(r)[:2] if name != "reports" else r[0] for r in read_loaded(spark, root, name, schema).collect()), key=str)
            for name, schema in schemas.items()}


def test_files_are_loaded_once_and_accounted_for(spark, delivery, tmp_path):
    root = str(tmp_path)
    filed = spark.createDataFrame([("1",), ("1",), ("01",)], "INCIDENTDETAILS_ID string")
    first = extract("a.csv", [("1", {}), ("1", {"SEVERITY": "bad"}), ("2", {}), ("2", {}), ("3", {"X": "0"}), ("", {}),
                              ("4", {"COLLISION_TYPE": "No Collision Stated"}), ("5", {"DATETIME_PST": "soon"})])
    empty = extract("b.csv", [])
    counted = sorted(map(tuple, deliveries.load_extracts(spark, delivery(first, empty), filed, root).collect()))
    assert counted == [("a.csv", 8, 2, 3, 1, 2), ("b.csv", 0, 0, 0, 0, 0)]
    held = contents(spark, root)
    assert held == {"reports": ["2", "2", "3", "4", "5"], "study": [("2", 3), ("2", 3)],
                    "quarantine": [("3", "bounds"), ("5", "time"), (None, "missing_id")]}
    again = delivery(empty, first[::-1])
    assert sorted(map(tuple, deliveries.load_extracts(spark, again, filed, root).collect())) == counted
    assert contents(spark, root) == held and len(committed_loads(spark, root)) == 1
    # A later delivery repeats a file and brings one with a report that was loaded before.
    later = extract("c.csv", [("2", {}), ("9", {})])
    assert sorted(map(tuple, deliveries.load_extracts(spark, delivery(first, later), filed, root).collect())) == [
        counted[0], ("c.csv", 2, 1, 0, 0, 1)]
    assert contents(spark, root)["reports"] == ["2", "2", "3", "4", "5", "9"]


def test_interrupted_load_leaves_no_trace(spark, delivery, tmp_path, monkeypatch):
    root, filed = str(tmp_path), spark.createDataFrame([("1",)], "INCIDENTDETAILS_ID string")
    lines = delivery(extract("a.csv", [("2", {})]))

    def broken(*_):
        raise RuntimeError("made-up failure half way through a load")

    with monkeypatch.context() as patch:
        patch.setattr(quality, "clean_reports", broken)
        with pytest.raises(RuntimeError):
            deliveries.load_extracts(spark, lines, filed, root)
    assert contents(spark, root) == {"reports": [], "study": [], "quarantine": []}
    deliveries.load_extracts(spark, lines, filed, root)
    assert contents(spark, root)["reports"] == ["2"]


def test_later_reports_are_placed_from_the_written_tables(spark, data_root, tmp_path):
    from crashlens.plans.exploration import clean_rows

    folder = deliveries.fit_placement(spark, f"{data_root}/sf0.001", str(tmp_path))
    clean = clean_rows(spark, f"{data_root}/sf0.001").dropDuplicates(["incidentdetails_id"]).limit(40).persist()
    scalers = {r["feature"]: r for r in spark.read.parquet(f"{folder}/scalers").collect()}
    centroids = {r["cluster"]: r["features"] for r in spark.read.parquet(f"{folder}/centroids").collect()}
    placed = {r["incidentdetails_id"]: r for r in deliveries.place_reports(clean, folder).collect()}
    for r in clean.collect():
        x, y = ((r[c] - scalers[c]["mean"]) / scalers[c]["std"] for c in ("x", "y"))
        angle = 2 * math.pi * r["hour"] / 24
        point = [x, y, math.sin(angle), math.cos(angle), *[float(r["severity"] == s) for s in ("Property", "Injury", "Fatal")]]
        distance, cluster = min((math.dist(point, c), number) for number, c in centroids.items())
        found = placed[r["incidentdetails_id"]]
        assert found["cluster"] == cluster and found["distance"] == pytest.approx(distance)
        assert (found["x_scaled"], found["y_scaled"]) == pytest.approx((x, y))
    one = clean.filter(F.col("incidentdetails_id") == r["incidentdetails_id"])
    assert deliveries.place_reports(one, folder).first() == found


def test_unstated_types_are_predicted_by_both_models(spark, data_root):
    from crashlens.plans.classification import fill_unstated_collisions, mlp_predict
    from crashlens.spec import COLLISION_CLASSES, SENTINEL

    base = f"{data_root}/sf0.001"
    filled = fill_unstated_collisions(spark, base).persist()
    reports = spark.read.parquet(f"{base}/accident_reports.parquet")
    valid = reports.filter(F.col("COLLISION_TYPE") == SENTINEL).filter(quality.first_failed_rule().isNull())
    assert filled.count() == valid.count() > 0
    for r in filled.collect():
        assert r["softmax_type"] in COLLISION_CLASSES and r["agree"] == (r["softmax_type"] == r["mlp_type"])
        assert 1 / 7 <= min(r["softmax_probability"], r["mlp_probability"]) <= 1
    assert mlp_predict(spark, base).count() > 0
