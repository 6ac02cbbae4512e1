"""Keep the columns of a table beside what an operator works on, whatever their names are.

Operators work on frames whose column names they chose themselves; the columns of the caller travel
in one struct. So no input column can clash with a working column, and a result column replaces an
input column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crashlens.session import new_table_path, shared_dir

CARRIED = "carried"


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def carry(df: DataFrame, but: tuple[str, ...] = (), **own: Column) -> DataFrame:
    """The working columns ``own``, and all columns of ``df`` except ``but`` in one struct."""
    kept = [F.col(quoted(c)) for c in df.columns if c not in but]
    packed = F.struct(*kept) if kept else F.struct(F.lit(True).alias("row"))
    return df.select(packed.alias(CARRIED), *[column.alias(name) for name, column in own.items()])


def restore(df: DataFrame, columns: list[str], **results: Column) -> DataFrame:
    """The carried columns in their order; a result replaces the column of its name or follows them."""
    out = [results[c].alias(c) if c in results else F.col(f"{CARRIED}.{quoted(c)}") for c in columns]
    return df.select(*out, *[column.alias(name) for name, column in results.items() if name not in columns])


def with_carried(working: DataFrame, results: str) -> StructType:
    """The schema of the carried columns followed by ``results``, such as "score double"."""
    return StructType([working.schema[CARRIED], *StructType.fromDDL(results)])


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to the cluster's shared folder and read it back.

    This ends the lineage: a lost executor costs nothing that came before.
    """
    spark = df.sparkSession
    path = new_table_path(shared_dir(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


