"""How many accidents of recent months are still to be reported, judged by usual filing delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_local_time
from crashlens.operators.receipts import ID


def _month(time: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def filing_delays(receipts: DataFrame) -> DataFrame:
    """Reports per accident month and delay in months, each report by its first receipt."""
    first = receipts.groupBy(ID).agg(F.min_by(F.struct("received_at", "DATETIME_PST"), F.struct("received_at", "receipt_id"))
                                     .alias("first"))
    months = first.select(_month(parse_local_time(F.col("first.DATETIME_PST"))).alias("month"),
                          _month(F.col("first.received_at")).alias("received"))
    return months.select("month", (F.col("received") - F.col("month")).alias("delay")).filter("delay >= 0").groupBy(
        "month", "delay").agg(F.count("*").alias("n"))


def expected_reports(delays: DataFrame, last_month: dt.date) -> DataFrame:
    """Per accident month up to ``last_month``: reports by then, those to expect in the end, and those that came.

    The count after each month of delay grows by the factor that it grew by in all earlier months for which both counts
    are known. Works on one row per month and delay, however many reports there are.
    """
    last = last_month.year * 12 + last_month.month - 1
    known = delays.filter(F.col("month") < last)
    steps = known.select("delay", "n", F.explode(F.sequence(F.lit(0), F.lit(last - 1) - F.col("month"))).alias("step"))
    growth = steps.groupBy("step").agg(F.sum(F.when(F.col("delay") <= F.col("step"), F.col("n"))).alias("before"),
                                       F.sum(F.when(F.col("delay") <= F.col("step") + 1, F.col("n"))).alias("after"))
    factor = F.coalesce(F.try_divide("after", "before"), F.lit(1.0))
    onwards = Window.orderBy("step").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    still = growth.select("step", F.product(factor).over(onwards).alias("growth"))
    months = delays.filter(F.col("month") <= last).groupBy("month").agg(
        F.coalesce(F.sum(F.when(F.col("month") + F.col("delay") <= last, F.col("n"))), F.lit(0)).alias("reported"),
        F.sum("n").alias("finally_reported")).withColumn("step", last - F.col("month"))
    return months.join(still, "step", "left").select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), "reported",
        (F.col("reported") * F.coalesce("growth", F.lit(1.0))).alias("expected"), "finally_reported")
