"""Streaming jobs bound to the report tables: each runs its stream over all available files and
returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.session import new_table_path, shared_dir
from crashlens.sources.tables import read_reports, read_table, table_path
from crashlens.streaming import casualties, hourly, ingest


def _source(base_dir: str, name: str = "accident_reports") -> str:
    # The table may be one file or a folder of part files; the glob covers both.
    return table_path(base_dir, name) + "*"


def stream_report_ingest(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the reports through validation into the study and quarantine tables; return the study table."""
    run = new_table_path(output_root or shared_dir(spark), "report_ingest")
    query = ingest.start_report_ingest(spark, _source(base_dir), read_reports(spark, base_dir).schema,
                                       f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return ingest.read_clean(spark, f"{run}/tables")


def stream_hourly_counts(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Maintain hourly counts per collision type from the report stream; return the final table."""
    run = new_table_path(output_root or shared_dir(spark), "hourly_stream")
    query = hourly.start_hourly_counts(spark, _source(base_dir), read_reports(spark, base_dir).schema,
                                       f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return hourly.read_hourly_counts(spark, f"{run}/tables")


def stream_monthly_casualties(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Maintain each month's accidents, deaths and injuries from the stream of receipts; return the final table."""
    run = new_table_path(output_root or shared_dir(spark), "casualty_stream")
    query = casualties.start_monthly_casualties(
        spark, _source(base_dir, "report_receipts"), read_table(spark, base_dir, "report_receipts").schema,
        f"{run}/tables", f"{run}/checkpoint")
    query.awaitTermination()
    return casualties.read_monthly_casualties(spark, f"{run}/tables")
