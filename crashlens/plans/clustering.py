"""The clustering study: features, k-means, cluster profiles and the chi-square test against type.

Every job refits k-means with the same seed, so all of them describe the same labelling.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.names import full_name
from crashlens.operators import clusters, descriptive, features, kmeans, quality
from crashlens.plans.classification import KEYED_COLUMNS, ROW_KEY
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.tables import read_reports, with_row_key
from crashlens.spec import DEFAULT_SPEC

CLEAN_COLUMNS = ("incidentdetails_id", "datetime_pst", "severity", "x", "y", "collision_type", "hour", "time_bin")


def feature_rows(spark: SparkSession, base_dir: str, include_year: bool = False, extra: tuple[str, ...] = ()):
    """Clean rows with their row key, the clustering features, ``extra`` report columns and the fitted scalers."""
    raw = with_row_key(read_reports(spark, base_dir), [*KEYED_COLUMNS, *extra], ROW_KEY)
    clean = quality.clean_reports(raw, extra=[ROW_KEY, *extra])
    return features.cluster_features(clean, include_year, keep=[*CLEAN_COLUMNS, ROW_KEY, *extra])


def fit(spark: SparkSession, base_dir: str, k: int = 2, include_year: bool = False, n_init: int = 20,
        seed: int = 42, extra: tuple[str, ...] = ()):
    """Feature rows labelled with the kept k-means start, and that fit."""
    table, _ = feature_rows(spark, base_dir, include_year, extra)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    fitted = kmeans.fit_kmeans(table, [k], n_init=n_init, seed=seed, key=F.col(ROW_KEY))[k]
    return kmeans.assign_clusters(table, fitted), fitted


def kmeans_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster number (1..2) of every clean row."""
    labelled, _ = fit(spark, base_dir)
    return labelled.select("incidentdetails_id", "cluster")


def cluster_centroids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size and mean feature vector of each cluster."""
    labelled, _ = fit(spark, base_dir)
    return clusters.cluster_centroids(labelled, features.CLUSTER_FEATURES)


def cluster_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster sum of squares and extreme cluster sizes."""
    labelled, _ = fit(spark, base_dir)
    return clusters.cluster_cost(labelled, features.CLUSTER_FEATURES)


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean silhouette on a seeded sample of at most 3,000 clean rows."""
    labelled, _ = fit(spark, base_dir)
    return clusters.silhouette(clusters.silhouette_sample(labelled, ROW_KEY))


def cluster_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, share, coordinate centre and spread, modal and circular mean hour per cluster."""
    labelled, _ = fit(spark, base_dir)
    return clusters.cluster_summary(labelled)


COMPOSITION_ATTRIBUTES = (
    ("severity", "severity", DEFAULT_SPEC.severities),
    ("collision_type", "collision_type", DEFAULT_SPEC.classes),
    ("hour", "hour", tuple(str(h) for h in range(24))),
)


def cluster_composition(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-cluster percentages of severity, collision type and hour."""
    labelled, _ = fit(spark, base_dir)
    return clusters.cluster_composition(labelled, COMPOSITION_ATTRIBUTES)


def cluster_profile_by_road(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the clusters are made up by road and reporting agency, spelling variants merged."""
    labelled, _ = fit(spark, base_dir, extra=("ROAD", "REPORTING_AGENCY"))
    named = labelled.select("cluster", full_name(F.col("ROAD")).alias("road"),
                            full_name(F.col("REPORTING_AGENCY")).alias("reporting_agency"))
    return clusters.cluster_profile(named, ["road", "reporting_agency"])


def contingency_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed, expected and residual counts of cluster by collision type."""
    labelled, _ = fit(spark, base_dir)
    return descriptive.contingency_cells(labelled, "cluster", "collision_type")


def chi_square_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence between cluster and collision type."""
    return _chi_square(spark, base_dir).select("chi2", "dof", "p_value", "log10_p")


def expected_count_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest expected count, cells below 5 and whether there are none."""
    return _chi_square(spark, base_dir).select(
        "min_expected", "cells_below_5", (F.col("cells_below_5") == 0).alias("all_at_least_5"))


def _chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    cells = contingency_cells(spark, base_dir)
    return descriptive.chi_square_summary(cells, "cluster", "collision_type")


SWEEP_SCHEMA = "include_year boolean, k int, wcss double, silhouette double, min_size bigint, max_size bigint"


def sweep_rows(table: DataFrame, fits: dict[int, kmeans.KMeansFit], include_year: bool) -> list[tuple]:
    """What the sweep reports for each fit: cost, silhouette and extreme cluster sizes."""
    rows = []
    # The draw does not depend on the clusters, so one serves every k.
    sample = clusters.silhouette_sample(table, ROW_KEY).select("features").persist()
    for k, f in fits.items():
        score = clusters.silhouette(kmeans.assign_clusters(sample, f)).first()["silhouette"] if k > 1 else None
        rows.append((include_year, int(k), float(f.wcss), score, int(f.sizes.min()), int(f.sizes.max())))
    sample.unpersist()
    return rows


def sweep_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_reduction(spark.createDataFrame(rows, SWEEP_SCHEMA), ["include_year"]).select(
        "include_year", "k", "wcss", "reduction", "silhouette", "min_size", "max_size")


def k_sweep(spark: SparkSession, base_dir: str, k_values=range(1, 11), n_init: int = 20, seed: int = 42,
            include_year: bool = False) -> DataFrame:
    """WCSS, its reduction, silhouette and cluster sizes for each k."""
    table, _ = feature_rows(spark, base_dir, include_year)
    table = table.persist(StorageLevel.MEMORY_AND_DISK)
    fits = kmeans.fit_kmeans(table, list(k_values), n_init=n_init, seed=seed, key=F.col(ROW_KEY))
    rows = sweep_rows(table, fits, include_year)
    table.unpersist()
    return sweep_table(spark, rows)


def with_reduction(sweep: DataFrame, groups=()) -> DataFrame:
    """Percentage fall in WCSS from the previous k in sweep order; NULL first and after a zero WCSS."""
    previous = F.lag("wcss").over(window_by(groups))
    return sweep.withColumn("reduction", F.try_divide((previous - F.col("wcss")) * 100.0, previous))


def window_by(groups):
    from pyspark.sql import Window
    # The sweep has one row per k, so this window runs over a handful of rows.
    return Window.partitionBy(*groups).orderBy("k") if groups else Window.partitionBy(F.lit(1)).orderBy("k")


def wcss_reduction(spark: SparkSession, base_dir: str) -> DataFrame:
    """WCSS reduction between consecutive k of the sweep without the year."""
    sweep = k_sweep(spark, base_dir)
    return sweep.select("k", "wcss", "reduction")


def cluster_and_test(spark: SparkSession, base_dir: str, k: int = 2, output_root: str | None = None) -> DataFrame:
    """The whole study: sweep k with and without the year, fit the chosen k, profile and test it.

    The sweep, profiles and test are written as tables; the returned row summarises the test.
    """
    root = output_root or shared_dir(spark)
    rows = []
    for include_year in (True, False):
        table, _ = feature_rows(spark, base_dir, include_year)
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
        fits = kmeans.fit_kmeans(table, sorted({*range(1, 11), k}), key=F.col(ROW_KEY))
        rows += sweep_rows(table, fits, include_year)
        if include_year:
            table.unpersist()
    sweep_table(spark, rows).write.parquet(new_table_path(root, "k_sweep"))
    fitted = fits[k]
    labelled = kmeans.assign_clusters(table, fitted)
    clusters.cluster_summary(labelled).write.parquet(new_table_path(root, "cluster_summary"))
    clusters.cluster_composition(labelled, COMPOSITION_ATTRIBUTES).write.parquet(
        new_table_path(root, "cluster_composition"))
    clusters.cluster_centroids(labelled, features.CLUSTER_FEATURES).write.parquet(
        new_table_path(root, "cluster_centroids"))
    cells = descriptive.contingency_cells(labelled, "cluster", "collision_type")
    test = descriptive.chi_square_summary(cells, "cluster", "collision_type")
    sizes = ",".join(str(int(s)) for s in fitted.sizes)
    result = test.select(F.lit(k).alias("k"), F.lit(sizes).alias("cluster_sizes"), "chi2", "dof", "p_value",
                         "log10_p", "min_expected", "cells_below_5")
    path = new_table_path(root, "cluster_test")
    result.write.parquet(path)
    table.unpersist()
    return spark.read.parquet(path)
