"""Cut a table of texts into blocks of neighbouring ids, so that a block fits in one task."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import running_totals, with_quantile_bucket


def block_starts(df: DataFrame, key: Column, text: Column, block_bytes: int) -> list[float]:
    """The first key of every block but the first, where the running sum of text bytes passes a block's size."""
    sizes = df.groupBy(key.alias("key")).agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes"))
    ranges = with_quantile_bucket(sizes, "key", "range")
    summed = running_totals(ranges, [], F.col("range"), [F.col("key")], ["bytes"])
    block = F.floor((F.col("bytes_cum") - F.col("bytes")) / block_bytes)
    return sorted(r["start"] for r in summed.groupBy(block.alias("block")).agg(F.min("key").alias("start")).collect())[1:]


def with_blocks(df: DataFrame, order: Column, text: Column, block_bytes: int, name: str = "block") -> DataFrame:
    """Number each row's block: ranges of ``order`` that hold about ``block_bytes`` of text each.

    A block exceeds its size by its last value of ``order`` at most, however long texts are spread. Only one
    boundary per block reaches the driver. Equal values of ``order`` share a block; nulls come last. Blocks are
    numbered in the order of ``order``.
    """
    key = F.coalesce(order.cast("double"), F.lit(math.inf))
    starts = block_starts(df, key, text, block_bytes)
    # The last range ends at infinity, so a block that starts there joins the one before.
    splits = [-math.inf, *[s for s in starts if math.isfinite(s)], math.inf]
    if len(splits) < 3:
        return df.withColumn(name, F.lit(0))
    cut = Bucketizer(splits=splits, inputCol=f"{name}_key", outputCol=f"{name}_number")
    numbered = cut.transform(df.withColumn(f"{name}_key", key))
    return (numbered.withColumn(name, F.col(f"{name}_number").cast("int"))
            .drop(f"{name}_key", f"{name}_number"))
