import math

import pytest
from pyspark.sql import functions as F

from crashlens.operators import quality

RAW_SCHEMA = ("INCIDENTDETAILS_ID string, DATETIME_PST string, SEVERITY string, X double, Y double, "
              "COLLISION_TYPE string, killed_total int")
# Made up; the last two rows differ only outside the study columns.
RAW = [
    ("7001", "2011-03-04 05:15:00", "Injury", 120.98, 14.53, "Hit Object", 0),
    ("7002", "2011-03-04 23:50:00", "Injury", 121.06, 14.66, "No Collision Stated", 0),
    ("7003", "2013-11-30 12:00:00", "Property", 121.05, 14.52, "Multiple", 1),
    ("7004", "2014-02-28 17:05:00", "Property", 121.00, 14.64, "No Collision Stated", 0),
    ("7005", "2014-02-28 17:05:00", "Property", 121.00, 14.64, "No Collision Stated", 2),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def test_select_required_keeps_declared_order(raw):
    out = quality.select_required(raw)
    assert out.columns == ["incidentdetails_id", "DATETIME_PST", "SEVERITY", "X", "Y", "COLLISION_TYPE"]
    assert out.count() == 5


def test_select_required_lists_every_missing_column(raw):
    with pytest.raises(KeyError, match=r"\['X', 'Y'\]"):
        quality.select_required(raw.drop("X", "Y"))


def test_audit_of_complete_rows(raw):
    rows = {r["column_name"]: r for r in quality.audit_table(raw).collect()}
    assert list(sorted(rows)) == ["COLLISION_TYPE", "DATETIME_PST", "SEVERITY", "X", "Y"]
    assert {(r["rows"], r["columns"], r["missing"], r["duplicate_rows"]) for r in rows.values()} == {(5, 5, 0, 1)}
    assert rows["COLLISION_TYPE"]["distinct_values"] == ["Hit Object", "Multiple", "No Collision Stated"]
    assert rows["Y"]["distinct_values"] is None and rows["Y"]["data_type"] == "double"


def test_audit_counts_nan_as_missing_and_nan_duplicates(spark):
    data = [("1", "t", "Fatal", float("nan"), 14.6, "Head-On", 0)] * 2 + [("2", None, "Fatal", 121.0, None, "x", 0)]
    rows = {r["column_name"]: r for r in quality.audit_table(spark.createDataFrame(data, RAW_SCHEMA)).collect()}
    assert rows["X"]["missing"] == 2 and rows["Y"]["missing"] == 1 and rows["DATETIME_PST"]["missing"] == 1
    assert rows["X"]["duplicate_rows"] == 1


def test_drop_sentinel_keeps_nulls_and_variants(spark):
    data = [("1", "t", "Fatal", 121.0, 14.6, "No Collision Stated", 0), ("2", "t", "Fatal", 121.0, 14.6, None, 0),
            ("3", "t", "Fatal", 121.0, 14.6, "no collision stated", 0)]
    out = quality.drop_sentinel(spark.createDataFrame(data, RAW_SCHEMA))
    assert sorted(r[0] for r in out.collect()) == ["2", "3"]


def test_invalid_coordinates_bounds_are_valid(spark):
    data = [("1", "t", "Fatal", 120.96, 14.51, "Head-On", 0), ("2", "t", "Fatal", 121.08, 14.68, "Head-On", 0),
            ("3", "t", "Fatal", 122.08, 14.60, "Head-On", 0), ("4", "t", "Fatal", float("nan"), 14.60, "Head-On", 0),
            ("5", "t", "Fatal", 121.0, None, "Head-On", 0)]
    out = quality.invalid_coordinates(spark.createDataFrame(data, RAW_SCHEMA))
    assert sorted(r[0] for r in out.collect()) == ["3", "4", "5"]


def test_domain_violations_raise_severity_first(spark):
    data = [("1", "t", "Unknown", 121.0, 14.6, "Rollover", 0), ("2", "t", "property", 121.0, 14.6, "Head-On", 0),
            ("3", "t", "Unknown", 121.0, 14.6, None, 0)]
    v = quality.domain_violations(spark.createDataFrame(data, RAW_SCHEMA))
    assert [tuple(r) for r in v.collect()] == [("SEVERITY", "Unknown", 2), ("SEVERITY", "property", 1),
                                               ("COLLISION_TYPE", "Rollover", 1)]
    with pytest.raises(quality.ValidationError, match="SEVERITY values: \\['Unknown', 'property'\\]"):
        quality.check_domains(v)


def test_validation_report_counts_every_rule_and_fails_in_order(spark):
    data = [("1", "2016-01-01 08:00", "Fatal", float("nan"), 14.6, "Head-On", 0),
            ("2", "2016-01-01 08:00", "Fatal", 999.0, 14.6, "Head-On", 0),
            ("3", "junk", "Bad", 121.0, 14.6, "Head-On", 0),
            ("4", "2016-01-01 08:00", "Fatal", 121.0, 14.6, "Head-On", 0)]
    report = quality.validation_report(spark.createDataFrame(data, RAW_SCHEMA))
    got = [(r["position"], r["rule"], r["violations"], r["passed"]) for r in report.orderBy("position").collect()]
    assert got == [(1, "missing_column", 0, True), (2, "severity", 1, False), (3, "collision_type", 0, True),
                   (4, "missing", 1, False), (5, "time", 1, False), (6, "bounds", 1, False)]
    with pytest.raises(quality.ValidationError, match="'severity'"):
        quality.enforce_validation(report)


def test_quarantine_names_first_rule_and_partitions_rows(spark):
    data = [("1", "junk", "Bad", None, 14.6, "Head-On", 0),           # severity first
            ("2", "junk", "Fatal", 999.0, 14.6, "Rollover", 0),        # collision_type before time and bounds
            ("3", "junk", "Fatal", 999.0, 14.6, "Head-On", 0),         # time before bounds
            ("4", "2016-01-01 08:00", "Fatal", 999.0, 14.6, "Head-On", 0),
            ("5", "2016-01-01 08:00", "Fatal", 121.0, 14.6, "No Collision Stated", 0),
            ("6", "2016-01-01 08:00", "Fatal", 121.0, 14.6, "Head-On", 0)]
    raw = spark.createDataFrame(data, RAW_SCHEMA)
    q = {r["incidentdetails_id"]: r["rule"] for r in quality.quarantine_invalid_reports(raw).collect()}
    assert q == {"1": "severity", "2": "collision_type", "3": "time", "4": "bounds"}
    clean = quality.clean_reports(raw).collect()
    assert [r["incidentdetails_id"] for r in clean] == ["6"]
    assert clean[0]["hour"] == 8 and clean[0]["time_bin"] == "Morning (6-12)"


def test_duplicate_members_returns_all_members(spark):
    data = [("1", "t", "Fatal", 121.0, 14.6, "Head-On", 0), ("2", "t", "Fatal", 121.0, 14.6, "Head-On", 0),
            ("3", "t", "Fatal", 121.0, 14.7, "Head-On", 0), ("4", None, "Fatal", float("nan"), 14.7, None, 0),
            ("5", None, "Fatal", float("nan"), 14.7, None, 0)]
    out = quality.duplicate_members(spark.createDataFrame(data, RAW_SCHEMA))
    assert sorted(r[0] for r in out.collect()) == ["1", "2", "4", "5"]


def test_duplicate_counts_scopes(spark):
    row = ("1", "t", "Fatal", 121.0, 14.6, "Head-On", 0)
    data = [row, row, row, ("1", "t", "Fatal", 121.0, 14.6, "Head-On", 9), ("2", "t", "Fatal", -0.0, 14.6, "x", 0),
            ("2", "t", "Fatal", 0.0, 14.6, "x", 0)]
    df = spark.createDataFrame(data, RAW_SCHEMA).drop("killed_total")
    got = {r["scope"]: (r["surplus"], r["groups"]) for r in quality.duplicate_counts(df).collect()}
    assert got == {"all_columns": (4, 2), "study_columns": (4, 2), "record_id": (4, 2)}


def test_sentinel_share(raw, spark):
    row = quality.sentinel_share(raw).first()
    assert (row["total"], row["sentinel_rows"]) == (5, 3)
    assert math.isclose(row["sentinel_percent"], 60)
    empty = quality.sentinel_share(spark.createDataFrame([], RAW_SCHEMA)).first()
    assert empty["total"] == 0 and empty["sentinel_percent"] is None


def test_clean_rows_survive_repartitioning(spark, data_root):
    from crashlens.sources.tables import read_reports
    raw = read_reports(spark, f"{data_root}/sf0.001")
    a = quality.clean_reports(raw).groupBy("collision_type").count().collect()
    b = quality.clean_reports(raw.repartition(7, F.col("X"))).groupBy("collision_type").count().collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_hot_duplicate_group_is_counted_exactly(spark):
    # One key holds a third of the rows; the pre-aggregated group-by and semi-join keep results exact.
    hot = [("h", "2016-01-01 08:00", "Fatal", 121.0, 14.6, "Head-On", 0)] * 300
    rest = [(str(i), "2016-01-01 08:00", "Fatal", 121.0, 14.5 + i / 1e4, "Head-On", i) for i in range(600)]
    df = spark.createDataFrame(hot + rest, RAW_SCHEMA).repartition(8)
    assert quality.duplicate_members(df).count() == 300
    counts = {r["scope"]: (r["surplus"], r["groups"]) for r in quality.duplicate_counts(df.drop("killed_total")).collect()}
    assert counts["study_columns"] == (299, 1) and counts["record_id"] == (299, 1)
    audit = quality.audit_table(df).first()
    assert audit["rows"] == 900 and audit["duplicate_rows"] == 299
