"""Accidents, deaths and injuries of each month, kept up to date from the stream of receipts.

The stream remembers what each report's newest receipt adds to which month. A newer receipt takes that back and adds its
own share, so a total can fall and a report can change its month. Receipts may come in any order; none is ever too late.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from crashlens.functions.timeparse import parse_local_time
from crashlens.operators.receipts import ID
from crashlens.streaming.batches import read_batches, write_batch

# Stands for the month of a report whose time can't be read.
NO_MONTH = -1_000_000_000
# Reports are remembered by the bucket, since a call for each of them costs far more than the work on it.
BUCKETS = 1 << 11
VERSIONS = "versions string"
CHANGES = "month long, reports long, killed long, injured long"
TOTALS = "month date, reports long, killed long, injured long"


def report_versions(receipts: DataFrame) -> DataFrame:
    """What each receipt says, in whole numbers; the month is the days from 1970 to its first day."""
    parsed = parse_local_time(F.col("DATETIME_PST"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return receipts.select(
        ID, F.timestamp_diff("MICROSECOND", epoch, F.col("received_at")).alias("received"), "receipt_id",
        F.coalesce(F.unix_date(F.trunc(parsed.cast("date"), "month")).cast("long"), F.lit(NO_MONTH)).alias("month"),
        F.coalesce(F.col("killed_total").cast("long"), F.lit(0)).alias("killed"),
        F.coalesce(F.col("injured_total").cast("long"), F.lit(0)).alias("injured"))


def replace_versions(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Remember the newest version of each report in a bucket; return what changes in the months of old and new ones."""
    newest = {report: tuple(version) for report, *version in json.loads(state.get[0])} if state.exists else {}
    replaced: dict[str, tuple | None] = {}
    for frame in frames:
        for report, *values in zip(*[frame[c].tolist() for c in (ID, "received", "receipt_id", "month", "killed", "injured")]):
            known, version = newest.get(report), tuple(values)
            if known is None or version[:2] > known[:2]:
                replaced.setdefault(report, known)
                newest[report] = version
    if not replaced:
        return
    state.update((json.dumps([[report, *version] for report, version in newest.items()]),))
    changes: dict[int, list[int]] = {}
    for report, old in replaced.items():
        for version, sign in ((old, -1), (newest[report], 1)):
            if version and version[2] != NO_MONTH:
                month = changes.setdefault(version[2], [0, 0, 0])
                for place, value in enumerate((1, *version[3:])):
                    month[place] += sign * value
    if changes:
        yield pd.DataFrame([(month, *sums) for month, sums in changes.items()], columns=["month", "reports", "killed", "injured"])


def _newest_totals(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    batches = read_batches(spark, table, TOTALS)
    if before is not None:
        batches = batches.filter(F.col("batch_id") < before)
    # Months keep their row in the table when they lose their last report, so every batch but an empty first one has rows.
    return batches.join(batches.agg(F.max("batch_id").alias("batch_id")), "batch_id").drop("batch_id")


def start_monthly_casualties(spark: SparkSession, source: str, schema: StructType, output_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files of receipts at ``source``; each batch writes the corrected table."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = report_versions(reader.parquet(source)).withColumn("bucket", F.pmod(F.xxhash64(ID), F.lit(BUCKETS)))
    changes = versions.groupBy("bucket").applyInPandasWithState(
        replace_versions, CHANGES, VERSIONS, "update", GroupStateTimeout.NoTimeout)
    table = f"{output_root.rstrip('/')}/monthly_casualties"

    def publish(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(F.date_from_unix_date(F.col("month").cast("int")).alias("month"), "reports", "killed", "injured")
        totals = _newest_totals(batch.sparkSession, table, batch_id).unionByName(changed).groupBy("month").agg(
            *[F.sum(c).alias(c) for c in ("reports", "killed", "injured")])
        write_batch(totals, table, batch_id)

    writer = changes.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_monthly_casualties(spark: SparkSession, output_root: str) -> DataFrame:
    """The newest table: one row per month that has a report."""
    return _newest_totals(spark, f"{output_root.rstrip('/')}/monthly_casualties").filter("reports > 0")
