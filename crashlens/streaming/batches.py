"""Exactly-once table writes from ``foreachBatch``.

Each micro-batch writes to ``<table>/batch_id=<id>/attempt=<uuid>``. A batch whose earlier attempt
committed (its folder holds ``_SUCCESS``) is skipped, so a restart that replays a batch adds no
rows, and nothing is ever deleted. Readers keep one committed attempt per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempts(spark: SparkSession, table: str, batch: str) -> list[str]:
    """Folders of the attempts at a batch that finished writing, in order."""
    path, fs = hadoop_path(spark, f"{table.rstrip('/')}/{batch}")
    if not fs.exists(path):
        return []
    jvm = spark.sparkContext._jvm
    return sorted(status.getPath().toString() for status in fs.listStatus(path) if status.isDirectory()
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")))


def write_batch(frame: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows unless an earlier attempt of the same batch already committed."""
    if committed_attempts(frame.sparkSession, table, f"batch_id={batch_id}"):
        return
    frame.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All committed batches of a table, one attempt per batch, with its ``batch_id``."""
    path, fs = hadoop_path(spark, table)
    batches = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
    finished = [attempts[0] for batch in batches if batch.startswith("batch_id=")
                and (attempts := committed_attempts(spark, table, batch))]
    if not finished:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    reader = spark.read.schema(f"{schema}, batch_id long, attempt string").option("basePath", table)
    return reader.parquet(*finished).drop("attempt")
