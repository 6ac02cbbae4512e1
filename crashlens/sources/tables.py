"""Parquet readers.

Every reader takes the folder that holds the tables and returns a lazy DataFrame, so the scan keeps
its column pruning and filter pushdown.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_reports(spark: SparkSession, base_dir: str, name: str = "accident_reports") -> DataFrame:
    """The raw incident reports, as filed."""
    return read_table(spark, base_dir, name)


def with_row_key(df: DataFrame, columns: Sequence[str], name: str = "row_key", run: int = 100_000) -> DataFrame:
    """The given columns, and a key that tells identical rows apart.

    The key is a hash of the row's content and the number of the copy, so it depends neither on how the
    table is stored nor on how it is partitioned. Copies are counted before they are shuffled; a row with more
    than ``run`` copies is dealt to several tasks, so many at a time.
    """
    counted = df.groupBy(*columns).agg(F.count("*").cast("int").alias("copies"))
    few = counted.filter(F.col("copies") <= run).withColumn("_from", F.lit(1))
    many = counted.filter(F.col("copies") > run).withColumn("_from", F.explode(F.sequence(F.lit(1), "copies", F.lit(run))))
    last = F.least(F.col("copies"), F.col("_from") + run - 1)
    rows = few.unionByName(many.repartition("_from")).withColumn("_copy", F.explode(F.sequence("_from", last)))
    return rows.select(*columns, F.struct(F.xxhash64(*columns).alias(f"{name}_0"), F.xxhash64(F.lit(1), *columns).alias(f"{name}_1"),
                                          F.col("_copy").alias(f"{name}_2")).alias(name))
