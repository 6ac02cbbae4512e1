"""Headed CSV files of reports, read as text and typed by column name.

Values are read as strings (so an explicit schema never binds by position), the missing-value
tokens become NULL, and known report columns are cast by name; numbers that do not convert become
NULL. ``multi_line`` allows quoted line breaks but stops Spark from splitting a file across tasks,
so it is off by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.extracts import NULL_TOKENS
from crashlens.spec import REPORT_COLUMNS


def read_report_csv(spark: SparkSession, path: str, multi_line: bool = False,
                    types: dict[str, str] | None = None) -> DataFrame:
    """Read headed CSV files at ``path``; columns keep the file's names and order."""
    kinds = dict(REPORT_COLUMNS) if types is None else types
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    cols = []
    for name in raw.columns:
        value = F.col(f"`{name}`")
        value = F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)
        kind = kinds.get(name, "string")
        cols.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return raw.select(*cols)
