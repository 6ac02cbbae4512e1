"""Checks on physical plans: pushdown, map-side aggregation and JVM-only scoring."""

import contextlib
import io
import os

from crashlens.operators import descriptive, quality
from crashlens.plans import classification
from crashlens.sources.tables import read_reports


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_validation_predicates_reach_the_scan(spark, data_root):
    raw = read_reports(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(quality.clean_reports(raw))
    assert "PushedFilters" in plan and "In(SEVERITY" in plan and "In(COLLISION_TYPE" in plan
    assert ("ReadSchema: struct<INCIDENTDETAILS_ID:string,DATETIME_PST:string,SEVERITY:string,X:double,Y:double,"
            "COLLISION_TYPE:string>") in plan


def test_duplicate_search_pre_aggregates_before_the_shuffle(spark, data_root):
    raw = read_reports(spark, os.path.join(data_root, "sf0.01"))
    plan = _plan(quality.duplicate_members(raw))
    assert "partial_count" in plan and "LeftSemi" in plan
    assert "Window" not in plan


def test_scoring_stays_in_the_jvm(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    plan = _plan(classification.mlp_predict(spark, base))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hour_grouping_compiles_without_fallback(spark, data_root):
    raw = read_reports(spark, os.path.join(data_root, "sf0.01"))
    clean = quality.clean_reports(raw)
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert descriptive.time_bin_shares(clean).count() > 0
        assert descriptive.hourly_counts(clean).count() == 168
    finally:
        spark.conf.set("spark.sql.codegen.fallback", "true")


def test_cluster_features_writes_its_scalers(spark, data_root, tmp_path):
    from crashlens.plans.exploration import cluster_features

    table = cluster_features(spark, os.path.join(data_root, "sf0.001"), str(tmp_path))
    (folder,) = tmp_path.iterdir()
    scalers = {r["feature"]: r for r in spark.read.parquet(str(folder)).collect()}
    assert set(scalers) == {"x", "y"} and all(r["std"] > 0 for r in scalers.values())
    assert abs(table.agg({"x_scaled": "avg"}).first()[0]) < 1e-6
