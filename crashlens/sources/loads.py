"""Tables that grow by loads, each of which appends to several tables at once or not at all.

A load is a folder with a folder for each table. Its table of ``files`` is written last and commits the load: readers
leave out loads without it, so a load that was interrupted leaves no trace in any table and can simply be repeated.
One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.session import new_table_path
from crashlens.streaming.batches import hadoop_path

COMMIT_TABLE = "files"


def new_load(root: str) -> str:
    return new_table_path(root, "load")


def committed_loads(spark: SparkSession, root: str) -> list[str]:
    """The folders of all finished loads."""
    path, fs = hadoop_path(spark, root)
    if not fs.exists(path):
        return []
    folders = [status.getPath().toString() for status in fs.listStatus(path)]
    done = [hadoop_path(spark, f"{folder}/{COMMIT_TABLE}/_SUCCESS")[0] for folder in folders]
    return sorted(folder for folder, marker in zip(folders, done) if fs.exists(marker))


def read_loaded(spark: SparkSession, root: str, table: str, schema: StructType | str) -> DataFrame:
    """A table over all finished loads."""
    folders = [f"{load}/{table}" for load in committed_loads(spark, root)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def file_digests(lines: DataFrame) -> DataFrame:
    """``file_name`` and a ``digest`` of each file's numbered lines, in whatever order they are stored."""
    line = F.xxhash64("line_no", "line")
    return lines.groupBy("file_name").agg(
        F.concat_ws("-", F.count("*"), F.bit_xor(line), F.sum(line.cast("decimal(20,0)"))).alias("digest"))
