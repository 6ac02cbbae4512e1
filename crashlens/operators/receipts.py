"""Reports that arrive more than once: newest versions, changed re-sends and double reports.

A report id that is sent again and again costs little: versions are reduced within each task before
they are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.names import full_name, tidy_name
from crashlens.functions.timeparse import parse_local_time
from crashlens.spec import DEFAULT_SPEC, StudySpec

ID = "INCIDENTDETAILS_ID"
CONTENT = ("REPORTING_AGENCY", "LOCATION_TEXT", "DATETIME_PST", "SEVERITY", "X", "Y", "COLLISION_TYPE",
           "killed_total", "injured_total")
EARTH_RADIUS = 6_371_000.0


def _newest(rows: DataFrame, first: Column, versions: Column) -> DataFrame:
    kept = ["receipt_id", "received_at", *[c.lower() for c in CONTENT]]
    best = F.max_by(F.struct(*kept), F.struct("received_at", "receipt_id"))
    found = rows.groupBy("incidentdetails_id").agg(best.alias("best"), first.alias("first_received_at"),
                                                   versions.alias("versions"))
    return found.select("incidentdetails_id", "best.receipt_id", "best.received_at", "first_received_at", "versions",
                        *[f"best.{c.lower()}" for c in CONTENT])


def newest_versions(receipts: DataFrame) -> DataFrame:
    """One row per report id: its newest receipt as it is, the first receipt's time and the number of receipts."""
    rows = receipts.select("receipt_id", "received_at", *[F.col(c).alias(c.lower()) for c in (ID, *CONTENT)])
    return _newest(rows, F.min("received_at"), F.count("*"))


def merge_versions(current: DataFrame, update: DataFrame) -> DataFrame:
    """Combine two tables of newest versions that come from different receipts; their order does not matter."""
    return _newest(current.unionByName(update), F.min("first_received_at"), F.sum("versions"))


def duplicate_resends(receipts: DataFrame) -> DataFrame:
    """Every receipt whose content differs from the first receipt of its id, beside that first one."""
    fields = ["receipt_id", "received_at", *CONTENT]
    first = receipts.groupBy(ID).agg(
        F.min_by(F.struct(*fields), F.struct("received_at", "receipt_id")).alias("original"),
        F.count("*").alias("versions")).filter("versions > 1").drop("versions")
    pairs = receipts.select(ID, F.struct(*fields).alias("resent")).join(first, ID)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"original.{c}").eqNullSafe(F.col(f"resent.{c}")), F.lit(c)) for c in CONTENT]))
    both = [F.col(f"{side}.{c}").alias(f"{side}_{c.lower()}") for c in CONTENT for side in ("original", "resent")]
    return pairs.select(
        F.col(ID).alias("incidentdetails_id"), F.col("resent.receipt_id").alias("resent_receipt_id"),
        F.col("original.receipt_id").alias("original_receipt_id"),
        F.col("original.received_at").alias("original_received_at"),
        F.col("resent.received_at").alias("resent_received_at"), changed.alias("changed_columns"),
        *both).filter(F.size("changed_columns") > 0)


def blackspots_by_year(current: DataFrame) -> DataFrame:
    """Places of each year, ranked by deaths, then injuries, then reports, with the rank of the year before.

    The windows run over one row per year and place, not over reports.
    """
    placed = current.select(F.year(parse_local_time(F.col("datetime_pst"))).alias("year"),
                            tidy_name(F.col("location_text")).alias("location"), "killed_total", "injured_total")
    totals = placed.filter("year IS NOT NULL AND location IS NOT NULL").groupBy("year", "location").agg(
        F.count("*").alias("reports"), F.coalesce(F.sum("killed_total"), F.lit(0)).alias("killed"),
        F.coalesce(F.sum("injured_total"), F.lit(0)).alias("injured"))
    worst_first = Window.partitionBy("year").orderBy(F.desc("killed"), F.desc("injured"), F.desc("reports"))
    years = Window.partitionBy("location").orderBy("year")
    ranked = totals.withColumn("place", F.rank().over(worst_first))
    return ranked.withColumn("previous_place", F.when(
        F.lag("year").over(years) == F.col("year") - 1, F.lag("place").over(years)))


def _cells(value: Column, reach: float) -> tuple[Column, Column]:
    """The cell of a value, and all cells within ``reach`` of it; a cell is two reaches wide."""
    def cell(v: Column) -> Column:
        return F.floor(v / F.lit(2 * reach))

    return cell(value), F.sequence(cell(value - F.lit(reach)), cell(value + F.lit(reach)))


def double_reports(current: DataFrame, seconds: int = 15 * 60, metres: float = 200.0,
                   spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """For each report: how many others tell of the same accident, and the closest of them.

    Two reports match when different agencies filed them, close in time and place. Only reports of
    neighbouring cells of time and place are compared, so a busy place is cut up by time.
    """
    (west, east), (south, north) = spec.x_bounds, spec.y_bounds
    when = parse_local_time(F.col("datetime_pst"))
    reports = current.select(
        "incidentdetails_id", full_name(F.col("reporting_agency")).alias("agency"), "x", "y",
        F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), when).alias("t")).filter(
        F.col("t").isNotNull() & F.col("x").between(west, east) & F.col("y").between(south, north))
    # A little over the limit, so that rounding never hides a cell.
    height = math.degrees(metres / EARTH_RADIUS) * 1.001
    width = height / math.cos(math.radians(max(abs(south), abs(north)) + height))
    cells = {"ct": _cells(F.col("t"), seconds), "cx": _cells(F.col("x"), width), "cy": _cells(F.col("y"), height)}
    named = reports.filter("agency IS NOT NULL")
    near = named
    for name, (_, around) in cells.items():
        near = near.withColumn(name, F.explode(around))
    others = named.select(*[own.alias(name) for name, (own, _) in cells.items()],
                          *[F.col(c).alias(f"o_{c}") for c in named.columns])
    half = [F.pow(F.sin(F.radians(F.col(c) - F.col(f"o_{c}")) / 2), 2) for c in ("x", "y")]
    arc = half[1] + F.cos(F.radians("y")) * F.cos(F.radians("o_y")) * half[0]
    pairs = near.join(others, list(cells)).filter("agency <> o_agency").select(
        "incidentdetails_id", F.abs(F.col("t") - F.col("o_t")).alias("seconds_apart"),
        (2 * EARTH_RADIUS * F.asin(F.sqrt(arc))).alias("metres_apart"), F.col("o_incidentdetails_id").alias("closest_id"))
    found = pairs.filter((F.col("seconds_apart") <= seconds) & (F.col("metres_apart") <= metres)).groupBy(
        "incidentdetails_id").agg(F.count("*").alias("matches"),
                                  F.min(F.struct("seconds_apart", "metres_apart", "closest_id")).alias("best"))
    return reports.select("incidentdetails_id").join(found, "incidentdetails_id", "left").select(
        "incidentdetails_id", F.coalesce("matches", F.lit(0)).alias("matches"), "best.closest_id",
        "best.seconds_apart", "best.metres_apart")
