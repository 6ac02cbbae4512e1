"""Shares of the collision types, corrected for reports that state none."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.spec import DEFAULT_SPEC, StudySpec


def weighted_counts(reports: DataFrame, alike: Sequence[str], spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Per group of ``alike`` values and stated type: reports, and how many they stand for.

    Reports that state a type also stand for those of their group that state none. A group in which none states a type
    keeps one row, without a type. NULL is a value like others.
    """
    counts = reports.groupBy(*alike, "collision_type").agg(F.count("*").alias("count"))
    # At most one row per group and type from here on.
    group = Window.partitionBy(*alike)
    stated = F.col("collision_type") != spec.sentinel
    kept, every = F.sum(F.when(stated, F.col("count"))).over(group), F.sum("count").over(group)
    return counts.withColumns({"kept": kept, "every": every}).filter(stated | F.col("kept").isNull()).select(
        *alike, F.when(stated, F.col("collision_type")).alias("collision_type"), "count",
        (F.col("count") * F.col("every") / F.col("kept")).alias("weighted_count"))


def representative_shares(weighted: DataFrame) -> DataFrame:
    """Count and share of each type, plain and weighted."""
    types = weighted.filter("collision_type IS NOT NULL").groupBy("collision_type").agg(
        F.sum("count").alias("count"), F.sum("weighted_count").alias("weighted_count"))
    whole = Window.partitionBy()
    return types.select(
        "collision_type", "count", (100 * F.col("count") / F.sum("count").over(whole)).alias("percentage"), "weighted_count",
        (100 * F.col("weighted_count") / F.sum("weighted_count").over(whole)).alias("weighted_percentage"))


def representation(weighted: DataFrame) -> DataFrame:
    """One row: how many reports without a type are represented by none."""
    unrepresented = F.sum(F.when(F.col("collision_type").isNull(), F.col("count")))
    return weighted.agg(F.coalesce(unrepresented, F.lit(0)).alias("unrepresented"))
