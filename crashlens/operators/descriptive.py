"""Descriptive statistics of clean incident rows.

Inputs use the clean-table names: ``collision_type``, ``severity``, ``hour``, ``time_bin``, ``x``,
``y``, ``datetime_pst``. Every result is a small aggregate; the raw rows are scanned once per
summary and never leave the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.stats import chi2_tail, pearson
from crashlens.operators.crosstab import dense_counts
from crashlens.spec import DEFAULT_SPEC, StudySpec


def frequency_table(clean: DataFrame, column: str = "collision_type") -> DataFrame:
    """Count and percentage per non-null category, largest first, with its rank from 1."""
    counts = clean.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("count"))
    # The window runs over the aggregated categories only (one row per value).
    order = Window.orderBy(F.desc("count"), F.asc(column))
    total = Window.partitionBy(F.lit(1))
    return (counts
            .withColumn("percentage", F.col("count") * 100.0 / F.sum("count").over(total))
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .select("rank", column, "count", "percentage")
            .orderBy("rank"))


def frequency_statistics(frequencies: DataFrame, count_column: str = "count") -> DataFrame:
    """Mean, median, smallest mode, sample std, extremes, range and IQR of the category counts."""
    c = F.col(count_column)
    return frequencies.agg(
        F.avg(c).alias("mean"),
        F.percentile(c, 0.5).alias("median"),
        F.mode(c, True).cast("long").alias("mode"),
        F.stddev_samp(c).alias("std"),
        F.min(c).cast("long").alias("min"),
        F.max(c).cast("long").alias("max"),
        (F.max(c) - F.min(c)).cast("long").alias("range"),
        (F.percentile(c, 0.75) - F.percentile(c, 0.25)).alias("iqr"),
    )


def _per_axis(clean: DataFrame, axes, measures) -> DataFrame:
    """One aggregation over all axes, then one output row per axis."""
    aggs = [expr(F.col(axis)).alias(f"{axis}__{name}") for axis in axes for name, expr in measures]
    rows = [F.struct(F.lit(axis.upper()).alias("axis"),
                     *[F.col(f"{axis}__{name}").alias(name) for name, _ in measures]) for axis in axes]
    return clean.agg(*aggs).select(F.inline(F.array(*rows)))


def exact_quantiles(df: DataFrame, columns: Sequence[str], shares: Sequence[float], cell: float = 1e-6) -> DataFrame:
    """Quantiles of each column as rows of ``axis``, ``share`` and ``value``, interpolated at position p*(n-1).

    Equal values are counted first, and counts are totalled by cells of width ``cell``. The running totals tell
    which cells hold the wanted positions, and only their values are sorted. NULLs are left out.
    """
    axis_values = F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = df.select(F.inline(axis_values)).filter("value IS NOT NULL").groupBy("axis", "value").agg(
        F.count("*").alias("n")).withColumn("cell", F.floor(F.col("value") / cell))
    cells = counts.groupBy("axis", "cell").agg(F.sum("n").alias("n"))
    # One row per occupied cell, however many reports there are.
    upto, all_cells = Window.partitionBy("axis").orderBy("cell"), Window.partitionBy("axis")
    placed = cells.withColumns({"before": F.sum("n").over(upto) - F.col("n"), "total": F.sum("n").over(all_cells)})
    wanted = placed.withColumn("share", F.explode(F.array(*[F.lit(float(p)) for p in shares]))).withColumn(
        "position", F.col("share") * (F.col("total") - 1)).select(
        "axis", "cell", "before", "n", "share", "position", F.explode(F.array_distinct(
            F.array(F.floor("position"), F.ceil("position")))).alias("rank")).filter("rank >= before AND rank < before + n")
    # At most two cells per column and share.
    inside = counts.join(F.broadcast(wanted.drop("n")), ["axis", "cell"])
    running = Window.partitionBy("axis", "share", "rank").orderBy("value")
    found = inside.withColumn("last", F.col("before") + F.sum("n").over(running)).filter("rank >= last - n AND rank < last")
    weight = 1 - F.abs(F.col("position") - F.col("rank"))
    return found.groupBy("axis", "share").agg(F.sum(F.col("value") * weight).alias("value"))


def coordinate_statistics(clean: DataFrame, axes: tuple[str, ...] = ("x", "y")) -> DataFrame:
    """Per axis: count, mean, exact median, sample std, extremes, range and IQR.

    Quantiles interpolate linearly at position p*(n-1); see :func:`exact_quantiles`.
    """
    measures = [("count", F.count), ("mean", F.avg), ("std", F.stddev_samp), ("min", F.min), ("max", F.max)]
    quartiles = exact_quantiles(clean, axes, (0.25, 0.5, 0.75)).groupBy(F.upper("axis").alias("axis")).agg(
        *[F.max(F.when(F.col("share") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    return _per_axis(clean, axes, measures).join(F.broadcast(quartiles), "axis", "left").select(
        "axis", "count", "mean", "median", "std", "min", "max", (F.col("max") - F.col("min")).alias("range"),
        (F.col("q3") - F.col("q1")).alias("iqr"))


def coordinate_statistics_approx(clean: DataFrame, axes: tuple[str, ...] = ("x", "y"),
                                 accuracy: int = 10000) -> DataFrame:
    """Exact count, mean and extremes with approximate quartiles (rank error <= n/accuracy).

    One mergeable quantile sketch per axis serves all three quartiles.
    """
    aggs = []
    for axis in axes:
        v = F.col(axis)
        aggs += [F.count(v).alias(f"{axis}__count"), F.avg(v).alias(f"{axis}__mean"),
                 F.min(v).alias(f"{axis}__min"), F.max(v).alias(f"{axis}__max"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{axis}__q")]
    rows = [F.struct(F.lit(axis.upper()).alias("axis"),
                     *[F.col(f"{axis}__{m}").alias(m) for m in ("count", "mean", "min", "max")],
                     F.col(f"{axis}__q")[0].alias("q1"), F.col(f"{axis}__q")[1].alias("median"),
                     F.col(f"{axis}__q")[2].alias("q3")) for axis in axes]
    return clean.agg(*aggs).select(F.inline(F.array(*rows)))


def coordinate_correlation(clean: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Pairs used and Pearson r of the two coordinates (NULL when either is constant)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return clean.agg(F.count_if(both).alias("n"), pearson(F.col(x), F.col(y)).alias("r"))


def hour_statistics(clean: DataFrame, group: str = "collision_type", hour: str = "hour") -> DataFrame:
    """Per category: count, mean, sample std, min, quartiles (linear) and max of the hour."""
    h = F.col(hour)
    return clean.groupBy(group).agg(
        F.count(h).alias("count"), F.avg(h).alias("mean"), F.stddev_samp(h).alias("std"),
        F.min(h).cast("int").alias("min"), F.percentile(h, 0.25).alias("q1"),
        F.percentile(h, 0.5).alias("median"), F.percentile(h, 0.75).alias("q3"),
        F.max(h).cast("int").alias("max"),
    )


def modal_hour(clean: DataFrame, group: str = "collision_type", hour: str = "hour") -> DataFrame:
    """Most frequent hour per category, the earliest on ties, and its row count."""
    best = F.max(F.struct(F.col("rows"), (-F.col(hour)).alias("neg_hour")))
    return (clean.groupBy(group, hour).agg(F.count("*").alias("rows"))
            .groupBy(group).agg(best.alias("_best"))
            .select(group, (-F.col("_best.neg_hour")).cast("int").alias("modal_hour"),
                    F.col("_best.rows").alias("rows")))


def circular_mean_hour_column(hour: str = "hour"):
    """Aggregate expression: mean hour on the 24-hour circle in [0, 24); values within 1e-9 of 24 are 0."""
    angle = F.col(hour).cast("double") * F.lit(2 * math.pi / 24)
    raw = F.atan2(F.avg(F.sin(angle)), F.avg(F.cos(angle))) * F.lit(24 / (2 * math.pi))
    wrapped = F.pmod(raw, F.lit(24.0))
    return F.when(F.lit(24.0) - wrapped < 1e-9, F.lit(0.0)).otherwise(wrapped)


def circular_mean_hour(clean: DataFrame, group: str = "collision_type", hour: str = "hour") -> DataFrame:
    return clean.groupBy(group).agg(circular_mean_hour_column(hour).alias("mean_hour"))


def _shares(counts: DataFrame, by: str, out: str = "percentage") -> DataFrame:
    total = F.sum("count").over(Window.partitionBy(by))
    return counts.withColumn(out, F.try_divide(F.col("count") * 100.0, total.cast("double")))


def time_bin_shares(clean: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Per occurring collision type and each of the four bins: count and within-type percentage."""
    counts = dense_counts(clean, "collision_type", "time_bin", col_domain=spec.bin_labels)
    return _shares(counts, "collision_type").select("collision_type", "time_bin", "count", "percentage")


def severity_shares(clean: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Per occurring collision type and each declared severity: count and within-type percentage."""
    counts = dense_counts(clean, "collision_type", "severity", col_domain=spec.severities)
    return _shares(counts, "collision_type").select("collision_type", "severity", "count", "percentage")


def hourly_counts(clean: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Counts on the full grid of 24 hours by the declared classes, zero-filled."""
    return dense_counts(clean, "hour", "collision_type", row_domain=list(range(24)),
                        col_domain=spec.classes).select(F.col("hour").cast("int"), "collision_type", "count")


def hourly_shares(counts: DataFrame) -> DataFrame:
    """Share of each type's rows in each hour; NULL for a type with no rows."""
    return _shares(counts, "collision_type", "share").select("hour", "collision_type", "share")


def _profile_correlations(counts: DataFrame, series: str, position: str, a: str, b: str) -> DataFrame:
    """Pearson r between every ordered pair of series over their aligned positions."""
    left = counts.select(F.col(series).alias(a), position, F.col("count").alias("_ca"))
    right = counts.select(F.col(series).alias(b), position, F.col("count").alias("_cb"))
    return (left.join(right, position)
            .groupBy(a, b).agg(pearson(F.col("_ca").cast("double"), F.col("_cb").cast("double")).alias("r")))


def hourly_correlations(counts: DataFrame) -> DataFrame:
    """Pearson r between the 24-hour count profiles of every pair of collision types."""
    return _profile_correlations(counts, "collision_type", "hour", "type_a", "type_b")


def severity_correlations(shares: DataFrame) -> DataFrame:
    """Pearson r between severity count vectors across the occurring collision types."""
    return _profile_correlations(shares, "severity", "collision_type", "severity_a", "severity_b")


def ranked_shares(clean: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Share of each type within each severity's rows of that type, ranked for ordered displays.

    ``rank_in_severity`` orders types by share (ascending, then name) within a severity;
    ``type_rank`` orders types by overall count (ascending, then name).
    """
    shares = severity_shares(clean, spec)
    type_totals = shares.groupBy("collision_type").agg(F.sum("count").alias("_total"))
    type_rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("_total", "collision_type"))
    type_totals = type_totals.withColumn("type_rank", type_rank.cast("int")).drop("_total")
    in_severity = Window.partitionBy("severity").orderBy("percentage", "collision_type")
    return (shares.join(type_totals, "collision_type")
            .select("severity", "collision_type", F.col("percentage").alias("share"),
                    F.row_number().over(in_severity).cast("int").alias("rank_in_severity"), "type_rank"))


def contingency_cells(df: DataFrame, row: str, col: str) -> DataFrame:
    """Observed, expected and Pearson residual for every pair of observed values, empty cells included."""
    missing = [c for c in (row, col) if c not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {sorted(missing)}")
    cells = dense_counts(df, row, col)
    grand = F.sum("observed").over(Window.partitionBy(F.lit(1)))
    row_total = F.sum("observed").over(Window.partitionBy(row))
    col_total = F.sum("observed").over(Window.partitionBy(col))
    expected = row_total.cast("double") * col_total / grand
    return (cells.withColumnRenamed("count", "observed")
            .withColumn("expected", expected)
            .withColumn("residual", (F.col("observed") - F.col("expected")) / F.sqrt("expected")))


def chi_square_summary(cells: DataFrame, row: str, col: str) -> DataFrame:
    """Chi-square statistic, degrees of freedom, p-value and expected-count diagnostics of a table."""
    stats = cells.agg(
        F.sum(F.pow(F.col("residual"), 2)).alias("chi2"),
        ((F.count_distinct(row) - 1) * (F.count_distinct(col) - 1)).cast("int").alias("dof"),
        F.min("expected").alias("min_expected"),
        F.count_if(F.col("expected") < 5).alias("cells_below_5"),
    )
    return (stats.withColumn("_tail", chi2_tail(F.col("chi2"), F.col("dof")))
            .select("chi2", "dof", F.col("_tail.p_value").alias("p_value"),
                    F.col("_tail.log10_p").alias("log10_p"), "min_expected", "cells_below_5"))


def column_ranges(clean: DataFrame) -> DataFrame:
    """Minimum and maximum of event time, hour and both coordinates."""
    return clean.agg(
        F.min("datetime_pst").alias("min_time"), F.max("datetime_pst").alias("max_time"),
        F.min("hour").cast("int").alias("min_hour"), F.max("hour").cast("int").alias("max_hour"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
    )
