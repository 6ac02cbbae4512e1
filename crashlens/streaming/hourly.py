"""Live counts of clean incidents per hour of day and collision type.

A stateful streaming aggregation keyed by (hour, collision type): its state has at most 24 x
classes keys, so no watermark is needed and late rows always count. Every micro-batch writes the
complete table; the newest committed batch is the current answer, zero-filled on the full grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crashlens.operators import quality
from crashlens.spec import DEFAULT_SPEC, StudySpec
from crashlens.streaming.batches import read_batches, write_batch

COUNTS_SCHEMA = "hour int, collision_type string, count bigint"


def start_hourly_counts(spark: SparkSession, source: str, schema: StructType, output_root: str, checkpoint: str,
                        spec: StudySpec = DEFAULT_SPEC, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    clean = quality.clean_reports(reader.parquet(source), spec)
    counts = clean.groupBy("hour", "collision_type").agg(F.count("*").alias("count"))
    table = f"{output_root.rstrip('/')}/hourly_counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.col("hour").cast("int"), "collision_type", "count"), table, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, output_root: str, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """The newest published counts on the full 24-hour by class grid, zero-filled."""
    batches = read_batches(spark, f"{output_root.rstrip('/')}/hourly_counts", COUNTS_SCHEMA)
    latest = batches.agg(F.max("batch_id").alias("batch_id"))
    current = batches.join(latest, "batch_id").drop("batch_id")
    grid = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"),
                                 F.array(*[F.lit(c) for c in spec.classes]).alias("_c")) \
        .select(F.col("hour").cast("int").alias("hour"), F.explode("_c").alias("collision_type"))
    return grid.join(current, ["hour", "collision_type"], "left") \
        .select("hour", "collision_type", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
