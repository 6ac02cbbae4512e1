"""Spatial density over the data's extent: an equal-width grid and a hexagonal binning.

The extent is one small aggregate brought to the driver (four numbers); every point is then binned
with column arithmetic and the cells are counted with a map-side-combined group-by.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def data_extent(df: DataFrame, x: str = "x", y: str = "y") -> tuple[float, float, float, float] | None:
    row = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    if row is None or row[0] is None:
        return None
    return float(row[0]), float(row[1]), float(row[2]), float(row[3])


def _nonsingular(low: float, high: float) -> tuple[float, float]:
    """A constant axis becomes [v - 0.5, v + 0.5]."""
    return (low - 0.5, high + 0.5) if low == high else (low, high)


def _bin_index(v: Column, low: float, high: float, bins: int) -> Column:
    """Left-closed equal-width bin of ``v`` over ``[low, high]``; the last bin includes ``high``.

    The arithmetic guess is corrected against the edges ``low + i*(high-low)/bins`` so that points
    on an edge land in the same bin as an edge comparison would put them.
    """
    width = high - low

    def edge(i: Column) -> Column:
        return F.lit(low) + i.cast("double") * F.lit(width) / F.lit(bins)

    guess = F.least(F.greatest(F.floor((v - F.lit(low)) / F.lit(width) * F.lit(bins)), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    down = F.when((guess > 0) & (v < edge(guess)), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (v >= edge(down + 1)), down + 1).otherwise(down)


def densest_grid_cell(df: DataFrame, bins: int = 30, x: str = "x", y: str = "y") -> DataFrame:
    """The fullest cell of a ``bins`` x ``bins`` grid over the data's extent, with its centre and edges.

    Ties go to the lowest x index, then the lowest y index.
    """
    spark = df.sparkSession
    schema = ("count bigint, x_center double, y_center double, x_min double, x_max double, "
              "y_min double, y_max double")
    extent = data_extent(df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y)
    if extent is None:
        return spark.createDataFrame([], schema)
    x_lo, x_hi = _nonsingular(extent[0], extent[1])
    y_lo, y_hi = _nonsingular(extent[2], extent[3])
    cells = (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
             .select(_bin_index(F.col(x), x_lo, x_hi, bins).alias("ix"),
                     _bin_index(F.col(y), y_lo, y_hi, bins).alias("iy"))
             .groupBy("ix", "iy").agg(F.count("*").alias("count")))
    best = cells.orderBy(F.desc("count"), "ix", "iy").limit(1)

    def edge(i: Column, low: float, high: float) -> Column:
        return F.lit(low) + i.cast("double") * F.lit(high - low) / F.lit(bins)

    return best.select(
        "count",
        ((edge(F.col("ix"), x_lo, x_hi) + edge(F.col("ix") + 1, x_lo, x_hi)) / 2).alias("x_center"),
        ((edge(F.col("iy"), y_lo, y_hi) + edge(F.col("iy") + 1, y_lo, y_hi)) / 2).alias("y_center"),
        edge(F.col("ix"), x_lo, x_hi).alias("x_min"), edge(F.col("ix") + 1, x_lo, x_hi).alias("x_max"),
        edge(F.col("iy"), y_lo, y_hi).alias("y_min"), edge(F.col("iy") + 1, y_lo, y_hi).alias("y_max"),
    )


def hexbin_density(df: DataFrame, gridsize: int = 45, x: str = "x", y: str = "y") -> DataFrame:
    """Counts per hexagonal cell over the data's extent, ``gridsize`` cells across, with log10 counts.

    Each point goes to the nearer centre of two offset lattices: A at integer (u, v) and B at
    half-integer (u, v), comparing ``du^2 + 3 dv^2`` (A only when strictly nearer). The extent is
    widened by 1e-9 of its width on each side; a constant axis is widened by 0.5.
    """
    spark = df.sparkSession
    schema = "lattice string, i int, j int, center_x double, center_y double, count bigint, log_count double"
    points = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    extent = data_extent(points, x, y)
    if extent is None:
        return spark.createDataFrame([], schema)
    nx, ny = gridsize, int(gridsize / math.sqrt(3))
    x_lo, x_hi = _nonsingular(extent[0], extent[1])
    y_lo, y_hi = _nonsingular(extent[2], extent[3])
    pad_x, pad_y = 1e-9 * (x_hi - x_lo), 1e-9 * (y_hi - y_lo)
    x_lo, x_hi, y_lo, y_hi = x_lo - pad_x, x_hi + pad_x, y_lo - pad_y, y_hi + pad_y
    sx, sy = (x_hi - x_lo) / nx, (y_hi - y_lo) / ny
    u = (F.col(x) - F.lit(x_lo)) / F.lit(sx)
    v = (F.col(y) - F.lit(y_lo)) / F.lit(sy)
    binned = points.select(u.alias("u"), v.alias("v")).select(
        "u", "v",
        F.rint("u").alias("ai"), F.rint("v").alias("aj"),
        F.floor("u").alias("bi"), F.floor("v").alias("bj"))
    dist_a = F.pow(F.col("u") - F.col("ai"), 2) + 3 * F.pow(F.col("v") - F.col("aj"), 2)
    dist_b = (F.pow(F.col("u") - F.col("bi") - 0.5, 2) + 3 * F.pow(F.col("v") - F.col("bj") - 0.5, 2))
    use_a = dist_a < dist_b
    cells = binned.select(
        F.when(use_a, "A").otherwise("B").alias("lattice"),
        F.when(use_a, F.col("ai")).otherwise(F.col("bi")).cast("int").alias("i"),
        F.when(use_a, F.col("aj")).otherwise(F.col("bj")).cast("int").alias("j"),
    ).groupBy("lattice", "i", "j").agg(F.count("*").alias("count"))
    half = F.when(F.col("lattice") == "B", 0.5).otherwise(0.0)
    return cells.select(
        "lattice", "i", "j",
        (F.lit(x_lo) + (F.col("i") + half) * F.lit(sx)).alias("center_x"),
        (F.lit(y_lo) + (F.col("j") + half) * F.lit(sy)).alias("center_y"),
        "count", F.log10(F.col("count")).alias("log_count"))
