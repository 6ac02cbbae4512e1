"""The stream of monthly casualties against the newest versions of all receipts read so far."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_local_time
from crashlens.operators.receipts import newest_versions
from crashlens.streaming import casualties

SCHEMA = ("receipt_id long, received_at timestamp_ntz, INCIDENTDETAILS_ID string, REPORTING_AGENCY string, "
          "LOCATION_TEXT string, DATETIME_PST string, SEVERITY string, X double, Y double, COLLISION_TYPE string, "
          "killed_total int, injured_total int")


def _expected(receipts):
    month = F.trunc(parse_local_time(F.col("datetime_pst")).cast("date"), "month").alias("month")
    return newest_versions(receipts).groupBy(month).agg(
        F.count("*"), F.coalesce(F.sum("killed_total"), F.lit(0)), F.coalesce(F.sum("injured_total"), F.lit(0))).filter(
        "month IS NOT NULL")


def test_table_is_right_after_every_restart(spark, tmp_path):
    # Made-up receipts in no order: reports move between months, lose their time, and come twice.
    draw = random.Random(3)
    times = ["2011-03-04 10:00:00", "3/31/2011 11:59 PM", "2011-04-01T00:00:00", "2012-01-05 08:00", None, "N/A"]
    rows = [(i, dt.datetime(2012, 1, 1, draw.randrange(5)), f"r{draw.randrange(12)}", None, None, draw.choice(times), None,
             None, None, None, draw.choice([None, 0, 2]), draw.choice([None, 1, 3])) for i in range(60)]
    draw.shuffle(rows)
    # The last batch leaves one month without a report.
    parts = [rows[:25], rows[20:45], rows[45:],
             [(100 + i, dt.datetime(2013, 1, 1), f"r{i}", None, None, times[0] if i % 2 else "N/A", None, None, None, None, 1, 1)
              for i in range(12)]]
    source, out, progress = tmp_path / "source", str(tmp_path / "out"), str(tmp_path / "progress")
    source.mkdir()
    for number, part in enumerate(parts):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"part{number}"))
        name = next(n for n in os.listdir(tmp_path / f"part{number}") if n.endswith(".parquet"))
        os.link(tmp_path / f"part{number}" / name, source / name)
        read = spark.read.schema(SCHEMA).parquet(str(source))
        casualties.start_monthly_casualties(spark, str(source), read.schema, out, progress).awaitTermination()
        got = sorted(tuple(r) for r in casualties.read_monthly_casualties(spark, out).collect())
        assert got == sorted(tuple(r) for r in _expected(read.dropDuplicates(["receipt_id"])).collect())
    assert [r[:2] for r in got] == [(dt.date(2011, 3, 1), 6)]


def test_many_reports_take_few_calls(spark, tmp_path, monkeypatch):
    # Made-up receipts: two versions of each report, of which the newer one moves it to the next month.
    monkeypatch.setattr(casualties, "BUCKETS", 3)
    newer = F.col("id") >= 500
    spark.range(1_000).select(
        F.col("id").alias("receipt_id"), F.lit("2012-01-01").cast("timestamp_ntz").alias("received_at"),
        F.concat(F.lit("r"), F.col("id") % 500).alias("INCIDENTDETAILS_ID"),
        F.when(newer, "2011-05-02 10:00").otherwise("2011-04-02 10:00").alias("DATETIME_PST"),
        F.lit(1).alias("killed_total"), newer.cast("int").alias("injured_total")).write.parquet(str(tmp_path / "source"))
    schema = spark.read.parquet(str(tmp_path / "source")).schema
    query = casualties.start_monthly_casualties(spark, str(tmp_path / "source"), schema, str(tmp_path / "out"), str(tmp_path / "progress"))
    query.awaitTermination()
    assert [tuple(r) for r in casualties.read_monthly_casualties(spark, str(tmp_path / "out")).collect()] == [
        (dt.date(2011, 5, 1), 500, 500, 500)]
    assert sum(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"]) == 3
