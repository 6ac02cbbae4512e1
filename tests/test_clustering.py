import math

import numpy as np
from pyspark.sql import functions as F

from crashlens.operators import descriptive, features


def _groups(spark):
    # Made up: twelve night incidents at a dock and eight afternoon ones on a hill.
    rows = [(f"dock{i}", 120.965 + 0.002 * (i % 4), 14.64 + 0.003 * (i // 4), 2 + i % 2, "Injury", "Hit Object", 2009)
            for i in range(12)]
    rows += [(f"hill{i}", 121.07 - 0.001 * i, 14.515 + 0.002 * (i % 3), 13, "Property", "Multiple", 2012)
             for i in range(8)]
    df = spark.createDataFrame(rows, "incidentdetails_id string, x double, y double, hour int, severity string, "
                                     "collision_type string, year int")
    return df.withColumn("datetime_pst", F.make_timestamp_ntz(F.col("year"), F.lit(6), F.lit(1), F.col("hour"),
                                                                  F.lit(0), F.lit(0))) \
        .withColumn("row_key", F.col("incidentdetails_id"))


def test_features_layout_and_scaling(spark):
    table, scalers = features.cluster_features(_groups(spark), keep=["incidentdetails_id", "row_key"])
    pdf = table.toPandas()
    assert list(pdf.columns[2:9]) == list(features.CLUSTER_FEATURES)
    assert (pdf["severity_fatal"] == 0).all()
    assert abs(pdf["x_scaled"].mean()) < 1e-9 and math.isclose(pdf["x_scaled"].std(ddof=0), 1.0)
    with_year, s2 = features.cluster_features(_groups(spark), include_year=True, keep=["row_key"])
    assert len(with_year.first()["features"]) == 8 and "year" in s2


def test_expected_counts_keep_totals(spark):
    counts = [(1, "u", 5), (1, "v", 1), (2, "u", 2), (2, "v", 6), (3, "u", 1), (3, "v", 3)]
    df = spark.createDataFrame([(c, t) for c, t, n in counts for _ in range(n)], "cluster int, collision_type string")
    cells = descriptive.contingency_cells(df, "cluster", "collision_type")
    expected = cells.toPandas().groupby("cluster")["expected"].sum()
    assert all(math.isclose(expected[c], n) for c, n in ((1, 6), (2, 8), (3, 4)))
    assert descriptive.chi_square_summary(cells, "cluster", "collision_type").first()["dof"] == 2


def test_sweep_has_a_row_per_k_and_its_reductions(spark, data_root):
    from crashlens.plans import clustering

    rows = clustering.k_sweep(spark, f"{data_root}/sf0.001", k_values=(1, 2, 3), n_init=2).orderBy("k").collect()
    assert [(r["include_year"], r["k"]) for r in rows] == [(False, 1), (False, 2), (False, 3)]
    assert rows[0]["reduction"] is None and rows[0]["silhouette"] is None
    for before, after in zip(rows, rows[1:]):
        assert math.isclose(after["reduction"], 100 * (before["wcss"] - after["wcss"]) / before["wcss"])


def test_sweep_reports_one_row_per_k(spark, data_root):
    from crashlens.plans.clustering import k_sweep

    rows = k_sweep(spark, f"{data_root}/sf0.001", k_values=[1, 2, 3], n_init=2).orderBy("k").collect()
    assert [(r["include_year"], r["k"]) for r in rows] == [(False, 1), (False, 2), (False, 3)]
    assert rows[0]["silhouette"] is None and rows[0]["reduction"] is None and rows[0]["min_size"] == rows[0]["max_size"]
    for before, row in zip(rows, rows[1:]):
        assert math.isclose(row["reduction"], 100 * (before["wcss"] - row["wcss"]) / before["wcss"])
        assert -1 <= row["silhouette"] <= 1 and row["min_size"] > 0
