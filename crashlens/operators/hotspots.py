"""Stretches of road where reports crowd together, whatever their shape.

A report is dense when a given share of all reports lies within reach; dense reports within reach of each other share a
hotspot. Most of that is settled by counts per small cell: whole cells lie within reach of each other, or out of it.
Single places are only compared where a cell's counts leave it open.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.names import tidy_name
from crashlens.operators.receipts import EARTH_RADIUS
from crashlens.session import ensure_checkpoint_dir
from crashlens.spec import DEFAULT_SPEC, StudySpec

CELLS_PER_REACH = 10
# How often cells are halved at most, and the places in one, where reports are just dense, from which on they are.
MOST_LEVELS, PLACES_PER_CELL = 6, 4
# More than the earth's curvature and rounding change over a few hundred metres.
_SLACK = 1e-3
# A cell is one number: its column times this, and its row.
_COLUMN = 1 << 32


def distance(x: Column, y: Column, other_x: Column, other_y: Column) -> Column:
    """Great-circle distance in metres."""
    half = F.pow(F.sin(F.radians(y - other_y) / 2), 2) + (
        F.cos(F.radians(y)) * F.cos(F.radians(other_y)) * F.pow(F.sin(F.radians(x - other_x) / 2), 2))
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(half))


class Grid:
    """Nested cells, and how the cells around one lie to it. The largest are a tenth of the reach; each level halves them."""

    def __init__(self, metres: float, spec: StudySpec) -> None:
        self.metres, self.degree = metres, math.radians(EARTH_RADIUS)
        self.narrow, self.wide = sorted(math.cos(math.radians(y)) for y in spec.y_bounds)
        if spec.y_bounds[0] < 0 < spec.y_bounds[1]:
            self.wide = 1.0
        self.height = metres / CELLS_PER_REACH / self.degree
        self.width = self.height / self.wide
        self.steps = math.ceil(CELLS_PER_REACH * self.wide / self.narrow) + 2
        self.within, self.across = self.steps_around(0)

    def cell(self, x: Column, y: Column, level: int = 0) -> Column:
        return F.floor(x / self.width * 2 ** level) * _COLUMN + F.floor(y / self.height * 2 ** level)

    def around(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """For the cells around one, by column and row: whether they lie within reach as a whole, and whether only in part."""
        most = self.steps << level
        i, j = (abs(v) for v in np.ogrid[-most:most + 1, -most:most + 1])
        width, height = self.width * self.degree / 2 ** level, self.height * self.degree / 2 ** level
        nearest = np.hypot(np.maximum(i - 1, 0) * width * self.narrow, np.maximum(j - 1, 0) * height)
        farthest = np.hypot((i + 1) * width * self.wide, (j + 1) * height)
        within = farthest * (1 + _SLACK) <= self.metres
        return within, ~within & (nearest * (1 - _SLACK) <= self.metres)

    def steps_around(self, level: int) -> tuple[list[int], list[int]]:
        """What to add to a cell for those within its reach, and for those partly within."""
        return tuple(((i - (self.steps << level)) * _COLUMN + j - (self.steps << level)).tolist()
                     for i, j in map(np.nonzero, self.around(level)))


    def close(self, x: Column, y: Column, other_x: Column, other_y: Column) -> Column:
        """Whether two places are within reach of each other. Only where a flat map leaves that open is the distance worked out."""
        east, north = F.abs(x - other_x) * self.degree, F.abs(y - other_y) * self.degree
        most, nearest = (F.sqrt(east * east * scale ** 2 + north * north) for scale in (self.wide, self.narrow))
        return F.when(most * (1 + _SLACK) <= self.metres, True).when(nearest * (1 - _SLACK) > self.metres, False).otherwise(
            distance(x, y, other_x, other_y) <= self.metres)


def _parts(cell: Column) -> tuple[Column, Column]:
    """Column and row of a cell."""
    column = F.shiftright(cell + _COLUMN // 2, 32)
    return column, cell - column * _COLUMN


def _judge(grid: Grid, level: int, least: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Finds the cells of a block with ``sure`` reports within reach of all their places, unless too few lie near for a dense one.

    A block comes with its surroundings, half a block on each side. Large cells are judged first, and only what they leave
    open is judged by smaller ones.
    """
    edge, side = grid.steps << level, 4 * grid.steps << level
    # Reports within reach fill one run of rows in each column.
    runs = [[np.where(found.any(axis=1), found.sum(axis=1) // 2, -1) for found in (within, within | across)]
            for within, across in map(grid.around, range(level + 1))]

    def judge(block: pd.DataFrame) -> pd.DataFrame:
        first = [(int(block[c].iloc[0]) * 2 - 1) * edge for c in ("block_column", "block_row")]
        columns, rows = block["column"].to_numpy() - first[0], block["row"].to_numpy() - first[1]
        counts = np.zeros((side, side), np.int64)
        counts[columns, rows] = block["n"]
        inner = (columns >= edge) & (columns < side - edge) & (rows >= edge) & (rows < side - edge)
        columns, rows, out = columns[inner], rows[inner], []
        for depth in range(level + 1):
            size = 1 << (level - depth)
            sums = np.pad(counts.reshape(side // size, size, -1, size).sum(axis=(1, 3)).cumsum(axis=1), ((0, 0), (1, 0)))
            cells, of = np.unique(columns // size * side + rows // size, return_inverse=True)
            i, j = np.divmod(cells, side)
            sure, most = (sum(sums[i + step, j + run + 1] - sums[i + step, j - run]
                              for step, run in enumerate(ends, -(grid.steps << depth)) if run >= 0) for ends in runs[depth])
            kept = ((sure >= least) if depth < level else (most >= least))[of]
            out.append((columns[kept], rows[kept], sure[of][kept]))
            left = ((sure < least) & (most >= least))[of]
            columns, rows = columns[left], rows[left]
        columns, rows, sure = (np.concatenate(c) for c in zip(*out))
        return pd.DataFrame({"cell": (columns + first[0]) * _COLUMN + rows + first[1], "sure": sure})

    return judge


def _blocks(cells: DataFrame, grid: Grid, level: int, least: int) -> DataFrame:
    """Each cell once for each of the four blocks that it lies in or near, without blocks that hold too few reports."""
    column, row = _parts(F.col("cell"))
    edge = grid.steps << level
    sides = [F.explode(F.array(*[F.floor((F.col(c) + step) / (2 * edge)) for step in (-edge, edge)])) for c in ("column", "row")]
    near = cells.select(column.alias("column"), row.alias("row"), "n").withColumn("block_column", sides[0]).withColumn("block_row", sides[1])
    busy = near.groupBy("block_column", "block_row").agg(F.sum("n").alias("n")).filter(F.col("n") >= least).drop("n")
    return near.join(busy, ["block_column", "block_row"], "left_semi")


def dense_places(places: DataFrame, grid: Grid, least: int) -> DataFrame:
    """The rows of ``places`` (x, y, cell, n) that have at least ``least`` reports within reach.

    The more places there are, the smaller are the cells. What their counts leave open then lies in thinner bands, so that
    the places compared one by one grow no faster than all places.
    """
    different, reports = places.agg(F.count("*"), F.sum("n")).first()
    crowd = least * different / max(1, reports or 0) / (math.pi * CELLS_PER_REACH ** 2)
    level = min(MOST_LEVELS, max(0, math.ceil(math.log(max(crowd, 1e-9) / PLACES_PER_CELL, 4))))
    own = places.drop("cell").withColumn("cell", grid.cell(F.col("x"), F.col("y"), level))
    cells = own.groupBy("cell").agg(F.sum("n").alias("n")).checkpoint()
    judged = _blocks(cells, grid, level, least).groupBy("block_column", "block_row").applyInPandas(
        _judge(grid, level, least), "cell long, sure long").checkpoint()
    settled = own.join(judged.filter(F.col("sure") >= least), "cell", "left_semi")
    unsettled = judged.filter(F.col("sure") < least)
    steps = places.sparkSession.createDataFrame(pd.DataFrame({"step": grid.steps_around(level)[1]}), "step long")
    near = unsettled.crossJoin(F.broadcast(steps)).withColumn("near", F.col("cell") + F.col("step")).drop("step")
    others = own.select(F.col("cell").alias("near"), F.col("x").alias("ox"), F.col("y").alias("oy"), F.col("n").alias("on"))
    # Spark takes the multiplied rows for few and would broadcast them.
    pairs = near.join(others.hint("merge"), "near").join(own.hint("merge"), "cell")
    close = F.when(grid.close(*map(F.col, ("x", "y", "ox", "oy"))), F.col("on")).otherwise(0)
    found = pairs.groupBy("x", "y", "n", "sure").agg(F.sum(close).alias("close")).filter(F.col("sure") + F.col("close") >= least)
    return settled.select("x", "y", "n").unionByName(found.select("x", "y", "n")).withColumn("cell", grid.cell(F.col("x"), F.col("y")))


class _Groups:
    """Cells that belong together; a group goes by the position of one of its cells."""

    def __init__(self, cells: np.ndarray) -> None:
        self.cells, self.of = np.sort(cells), np.arange(len(cells))

    def apart(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the pairs of cells that lie ``step`` apart and are in different groups."""
        at = np.searchsorted(self.cells, self.cells + step)
        own = np.flatnonzero(at < len(at))
        own = own[self.cells[at[own]] == self.cells[own] + step]
        own = own[self.of[own] != self.of[at[own]]]
        return own, at[own]

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        above: dict[int, int] = {}

        def top(group: int) -> int:
            while group in above:
                # Halving the way keeps it short.
                above[group] = group = above.get(above[group], above[group])
            return group

        for one, other in np.unique(np.stack([self.of[a], self.of[b]], axis=1), axis=0).tolist():
            one, other = top(one), top(other)
            if one != other:
                above[one] = other
        groups, at = np.unique(self.of, return_inverse=True)
        self.of = np.array([top(g) for g in groups.tolist()], np.int64)[at]


def linked_cells(dense: DataFrame, grid: Grid) -> DataFrame:
    """The hotspot of each cell with dense places.

    Dense places fit in a few circles per hotspot, at most one for each ``share`` of all reports. So the number of their
    cells depends on the share and not on the number of reports, and the driver can link them.
    """
    spark = dense.sparkSession
    groups = _Groups(np.array([r["cell"] for r in dense.select("cell").distinct().collect()], np.int64))
    for step in grid.within:
        if step > 0:
            groups.link(*groups.apart(step))
    unsure = np.concatenate([np.stack(groups.apart(step), axis=1) for step in grid.across if step > 0])
    if len(unsure):
        pairs = spark.createDataFrame(pd.DataFrame(groups.cells[unsure], columns=["cell", "near"]), "cell long, near long")
        others = dense.select(F.col("cell").alias("near"), F.col("x").alias("ox"), F.col("y").alias("oy"))
        close = pairs.join(dense, "cell").join(others, "near").filter(
            grid.close(*map(F.col, ("x", "y", "ox", "oy")))).select("cell", "near").distinct()
        found = np.array([(r["cell"], r["near"]) for r in close.collect()], np.int64).reshape(-1, 2)
        groups.link(*np.searchsorted(groups.cells, found).T)
    return spark.createDataFrame(pd.DataFrame({"cell": groups.cells, "spot": groups.of}), "cell long, spot long")


def accident_hotspots(current: DataFrame, share: float = 0.003, metres: float = 100.0,
                      spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per hotspot: reports, deaths, injuries, mean coordinates and the most frequent place name.

    ``current`` holds one row per report and is read several times, so it should be a written table. A report is dense if at
    least ``share`` of all reports in the study box, itself included, lie at most ``metres`` away.
    """
    grid = Grid(metres, spec)
    inside = current.filter(F.col("x").between(*spec.x_bounds) & F.col("y").between(*spec.y_bounds))
    reports = inside.withColumn("cell", grid.cell(F.col("x"), F.col("y")))
    ensure_checkpoint_dir(current.sparkSession)
    places = reports.groupBy("x", "y", "cell").agg(F.count("*").alias("n")).checkpoint()
    least = max(1, math.ceil(Fraction(str(share)) * inside.count()))
    dense = dense_places(places, grid, least).checkpoint()
    spots = linked_cells(dense, grid)
    members = reports.join(dense.select("x", "y"), ["x", "y"], "left_semi").join(F.broadcast(spots), "cell")
    named = members.groupBy("spot", tidy_name(F.col("location_text")).alias("location")).agg(
        F.count("*").alias("n"), F.sum("killed_total").alias("killed"), F.sum("injured_total").alias("injured"),
        F.sum("x").alias("x"), F.sum("y").alias("y"), F.min("incidentdetails_id").alias("first_id"))
    most = F.min_by("location", F.when(F.col("location").isNotNull(), F.struct(-F.col("n"), F.col("location"))))
    totals = named.groupBy("spot").agg(
        F.sum("n").alias("reports"), F.coalesce(F.sum("killed"), F.lit(0)).alias("killed"),
        F.coalesce(F.sum("injured"), F.lit(0)).alias("injured"), (F.sum("x") / F.sum("n")).alias("x"),
        (F.sum("y") / F.sum("n")).alias("y"), most.alias("location"), F.min("first_id").alias("first_id"))
    number = F.row_number().over(Window.orderBy(F.desc("reports"), "first_id"))
    return totals.select(number.alias("hotspot"), "reports", "killed", "injured", "x", "y", "location")
