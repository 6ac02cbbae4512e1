"""Repair raw reports where the right value can be told, instead of rejecting them."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.names import tidy_name
from crashlens.functions.timeparse import LOCAL_OFFSET_MINUTES, parse_local_time
from crashlens.operators.quality import clean_reports
from crashlens.operators.ranking import running_totals
from crashlens.spec import DEFAULT_SPEC, StudySpec

REPAIRS = ("severity", "collision_type", "time", "coordinates")


def _bare(text: Column) -> Column:
    """Without white space, hyphens and the case of A-Z."""
    return F.translate(text, string.ascii_uppercase + " \t\r\n-", string.ascii_lowercase)


def declared_label(text: Column, declared: Sequence[str]) -> Column:
    """The declared value that a label stands for, or the label itself."""
    out = F.when(text.isin(*declared), text)
    for value in declared:
        out = out.when(_bare(text) == _bare(F.lit(value)), F.lit(value))
    return out.otherwise(text)


def event_time(local: Column, utc_date: Column, utc_time: Column) -> Column:
    """The local time as typed, unless it is missing or a minute or more away from the UTC time."""
    typed = parse_local_time(local)
    exact = F.timestamp_add("MINUTE", F.lit(LOCAL_OFFSET_MINUTES),
                            parse_local_time(F.concat_ws(" ", F.trim(utc_date), F.nullif(F.trim(utc_time), F.lit("")))))
    return F.when(F.abs(F.timestamp_diff("SECOND", typed, exact)) < 60, typed).otherwise(F.coalesce(exact, typed))


def median_places(clean: DataFrame, place: str = "place", cell: float = 1e-5) -> DataFrame:
    """The medians of x and y of each place, as ``place``, ``median_x`` and ``median_y``.

    Equal values are counted first and ranked by cells of width ``cell``, so a place that holds a large part of all
    reports spreads over many tasks.
    """
    values = clean.filter(F.col(place).isNotNull()).select(F.col(place).alias("place"), F.inline(F.array(
        *[F.struct(F.lit(axis).alias("axis"), F.col(axis).alias("value")) for axis in ("x", "y")])))
    counts = values.groupBy("place", "axis", "value").agg(F.count("*").alias("n"))
    ranked = running_totals(counts, ["place", "axis"], F.floor(F.col("value") / cell), [F.col("value")], ["n"])
    totals = counts.groupBy("place", "axis").agg(F.sum("n").alias("total"))
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    before = F.col("n_cum") - F.col("n")
    middle = ranked.join(totals, ["place", "axis"]).filter((before <= high) & (F.col("n_cum") > low))
    # One value, or the two on both sides of the middle.
    return middle.groupBy("place").agg(*[F.avg(F.when(F.col("axis") == axis, F.col("value"))).alias(f"median_{axis}")
                                         for axis in ("x", "y")])


def repaired_reports(raw: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """All reports with labels, times and coordinates repaired where possible, and ``repairs``, the names of what changed.

    Columns are those of the raw study rows; the time is text again, in one format, if it could be read. Coordinates outside
    the study box are swapped if that puts them inside, and else replaced by the medians of valid reports from the same place.
    """
    x, y, time = F.col(spec.x_column), F.col(spec.y_column), F.col(spec.time_column)
    severity, kind = F.col(spec.severity_column), F.col(spec.type_column)

    def inside(a: Column, b: Column) -> Column:
        return F.coalesce(a.between(*spec.x_bounds) & b.between(*spec.y_bounds), F.lit(False))

    rows = raw.select(
        F.col(spec.id_column), time.alias("typed"), event_time(time, F.col("DATE_UTC"), F.col("TIME_UTC")).alias("time"),
        severity.alias("old_severity"), declared_label(severity, spec.severities).alias("severity"),
        kind.alias("old_type"), declared_label(kind, spec.allowed_types).alias("type"), x.alias("x"), y.alias("y"),
        tidy_name(F.col("LOCATION_TEXT")).alias("place"))
    placed = rows.filter(inside(F.col("x"), F.col("y"))).withColumn("moved", F.lit(False))
    astray = rows.filter(~inside(F.col("x"), F.col("y")))
    medians = median_places(clean_reports(raw.withColumn("place", tidy_name(F.col("LOCATION_TEXT"))), spec, extra=["place"]))
    swap = inside(F.col("y"), F.col("x"))
    known = F.col("median_x").isNotNull()
    found = astray.join(medians, "place", "left").withColumns({
        "x": F.when(swap, F.col("y")).when(known, F.col("median_x")).otherwise(F.col("x")),
        "y": F.when(swap, F.col("x")).when(known, F.col("median_y")).otherwise(F.col("y")),
        "moved": swap | known})
    changed = (~F.col("severity").eqNullSafe(F.col("old_severity")), ~F.col("type").eqNullSafe(F.col("old_type")),
               ~F.col("time").eqNullSafe(parse_local_time(F.col("typed"))), F.col("moved"))
    return placed.unionByName(found.select(*placed.columns)).select(
        spec.id_column, F.coalesce(F.col("time").cast("string"), F.col("typed")).alias(spec.time_column),
        F.col("severity").alias(spec.severity_column), F.col("x").alias(spec.x_column), F.col("y").alias(spec.y_column),
        F.col("type").alias(spec.type_column),
        F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in zip(REPAIRS, changed)])).alias("repairs"))
