"""Streaming ingest of raw reports: validate each micro-batch, append clean rows to the study
table and invalid rows, with their first failed rule, to the quarantine table.

Progress lives in the checkpoint folder; with the batch-keyed writes of
:mod:`crashlens.streaming.batches` a stop and restart at any point neither loses nor repeats rows.
Late reports are appended like any other: nothing is windowed on event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashlens.operators import quality
from crashlens.spec import DEFAULT_SPEC, StudySpec
from crashlens.streaming.batches import read_batches, write_batch

CLEAN_SCHEMA = ("incidentdetails_id string, datetime_pst timestamp_ntz, severity string, x double, y double, "
                "collision_type string, hour int, time_bin string")
QUARANTINE_SCHEMA = ("incidentdetails_id string, DATETIME_PST string, SEVERITY string, X double, Y double, "
                     "COLLISION_TYPE string, rule string")


def start_report_ingest(spark: SparkSession, source: str, schema: StructType, output_root: str, checkpoint: str,
                        spec: StudySpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the ingest stream from Parquet files at ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    root = output_root.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        write_batch(quality.clean_reports(batch, spec), f"{root}/clean", batch_id)
        write_batch(quality.quarantine_invalid_reports(batch, spec), f"{root}/quarantine", batch_id)

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_clean(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root.rstrip('/')}/clean", CLEAN_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, output_root: str) -> DataFrame:
    return read_batches(spark, f"{output_root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop("batch_id")
