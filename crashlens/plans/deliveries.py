"""Jobs over new deliveries: agency extracts are loaded once, and their reports placed in fitted clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators import clusters, features, kmeans, quality
from crashlens.plans import clustering
from crashlens.plans.quality import csv_scan
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.extracts import parse_extracts
from crashlens.sources.loads import COMMIT_TABLE, file_digests, new_load, read_loaded
from crashlens.sources.tables import read_reports, read_table
from crashlens.spec import DEFAULT_SPEC, REPORT_COLUMNS

ID = DEFAULT_SPEC.id_column
REPORT_SCHEMA = ", ".join(f"{name} {kind}" for name, kind in REPORT_COLUMNS)
STATUSES = ("known", "rejected", "unstated", "loaded")
ACCOUNT_SCHEMA = f"file_name string, digest string, records bigint, {', '.join(f'{s} bigint' for s in STATUSES)}"


def record_status(known: Column, reason: Column) -> Column:
    """What becomes of a record: the first of ``STATUSES`` that applies."""
    return (F.when(known, "known").when(reason.isNotNull(), "rejected")
            .when(F.col(DEFAULT_SPEC.type_column) == DEFAULT_SPEC.sentinel, "unstated").otherwise("loaded"))


def load_extracts(spark: SparkSession, lines: DataFrame, filed: DataFrame, root: str) -> DataFrame:
    """Load the files that the tables under ``root`` do not hold yet, and account for all files given.

    A record is known if its id was filed or came with an earlier load. The tables are ``reports`` (all records that
    are not known and have an id), ``study`` (the clean ones) and ``quarantine`` (rejected ones with their reason);
    read them with ``loads.read_loaded``. They take in all files of a load or none, and no file twice.
    """
    digests = file_digests(lines)
    new_files = digests.join(read_loaded(spark, root, COMMIT_TABLE, ACCOUNT_SCHEMA), ["file_name", "digest"], "left_anti")
    if not new_files.isEmpty():
        _load(spark, lines.join(new_files, "file_name", "left_semi"), new_files, filed, root)
    accounts = read_loaded(spark, root, COMMIT_TABLE, ACCOUNT_SCHEMA)
    return accounts.join(digests, ["file_name", "digest"], "left_semi").drop("digest")


def _load(spark: SparkSession, lines: DataFrame, files: DataFrame, filed: DataFrame, root: str) -> None:
    earlier = read_loaded(spark, root, "reports", REPORT_SCHEMA)
    folder = new_load(root)

    def written(rows: DataFrame, table: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{table}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{table}")

    parsed = written(parse_extracts(lines, keep_file=True), "parsed")
    # Only ids that the new files hold too are kept, so the join does not grow with the reports on file.
    known = filed.select(ID).unionByName(earlier.select(ID)).join(parsed.select(ID), ID, "left_semi").distinct()
    reason = F.when(F.col(ID).isNull(), "missing_id").otherwise(quality.first_failed_rule())
    found = parsed.join(known.withColumn("is_known", F.lit(True)), ID, "left").withColumn("reason", reason)
    records = written(found.withColumn("status", record_status(F.col("is_known"), F.col("reason"))).drop("is_known"), "records")
    columns = [name for name, _ in REPORT_COLUMNS]
    written(records.filter(f"status <> 'known' AND {ID} IS NOT NULL").select(*columns), "reports")
    written(quality.clean_reports(records.filter("status = 'loaded'")), "study")
    written(records.filter("status = 'rejected'").select("file_name", *columns, "reason"), "quarantine")
    counts = records.groupBy("file_name").agg(F.count("*").alias("records"), *[
        F.count_if(F.col("status") == s).alias(s) for s in STATUSES])
    written(files.join(counts, "file_name", "left").fillna(0), COMMIT_TABLE)


def load_agency_extracts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Load the agencies' extracts into the report tables, and count per file what became of its records.

    With the ``output_root`` of an earlier run, files that it loaded are not loaded again.
    """
    root = output_root or new_table_path(shared_dir(spark), "report_tables")
    return load_extracts(spark, read_table(spark, base_dir, "report_extract_lines"), read_reports(spark, base_dir), root)


def fit_placement(spark: SparkSession, base_dir: str, output_root: str, k: int = 2) -> str:
    """Cluster the filed reports and write what placing a later report takes; returns the folder.

    It holds ``scalers`` (feature, mean, std) and ``centroids`` (cluster, features).
    """
    folder = new_table_path(output_root, "placement")
    table, scalers = clustering.feature_rows(spark, base_dir)
    fitted = kmeans.fit_kmeans(table, [k], key=F.col(clustering.ROW_KEY))[k]
    features.scaler_table(spark, scalers["coordinates"]).write.parquet(f"{folder}/scalers")
    clusters.centroid_table(spark, fitted.centers).write.parquet(f"{folder}/centroids")
    return folder


def place_reports(clean: DataFrame, folder: str) -> DataFrame:
    """Put clean reports into the clusters that ``fit_placement`` wrote, without a new fit."""
    spark = clean.sparkSession
    scaler = features.load_scaler(spark.read.parquet(f"{folder}/scalers"))
    rows, _ = features.cluster_features(clean, coordinates=scaler)
    return clusters.nearest_centroid(rows, spark.read.parquet(f"{folder}/centroids")).select(
        "incidentdetails_id", "x_scaled", "y_scaled", "cluster", "distance")


def assign_new_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """In which cluster of the filed reports each newly delivered clean report lies, and how far from its centre."""
    root = output_root or shared_dir(spark)
    return place_reports(quality.clean_reports(csv_scan(spark, base_dir, root)), fit_placement(spark, base_dir, root))
