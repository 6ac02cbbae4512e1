import datetime as dt

from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_local_time

CASES = [
    ("2016-01-01 08:00:00", dt.datetime(2016, 1, 1, 8, 0, 0)),
    ("2016-01-01T14:05:09", dt.datetime(2016, 1, 1, 14, 5, 9)),
    ("2016-1-1 7:05", dt.datetime(2016, 1, 1, 7, 5)),
    ("  2012-10-07 23:44:22+08:00 ", dt.datetime(2012, 10, 7, 23, 44, 22)),
    ("2012-10-07 23:44:22+00:00", dt.datetime(2012, 10, 8, 7, 44, 22)),
    ("2012-10-07 23:44-01:30", dt.datetime(2012, 10, 8, 9, 14)),
    ("1/10/2008 10:45", dt.datetime(2008, 1, 10, 10, 45)),
    ("01/02/2007 17:58", dt.datetime(2007, 1, 2, 17, 58)),
    ("31/12/2009 22:13", dt.datetime(2009, 12, 31, 22, 13)),
    ("12/31/2011 1:30 PM", dt.datetime(2011, 12, 31, 13, 30)),
    ("9/9/2010 12:05 AM", dt.datetime(2010, 9, 9, 0, 5)),
    ("9/9/2010 12:05 PM", dt.datetime(2010, 9, 9, 12, 5)),
    ("9/9/2010 11:20 am", dt.datetime(2010, 9, 9, 11, 20)),
    ("2/29/2012 0:00", dt.datetime(2012, 2, 29, 0, 0)),
    ("2013-02-30 10:00:00", None),
    ("0000-00-00 00:00:00", None),
    ("24/24/2012 25:61", None),
    ("2013-02-28 24:00:00", None),
    ("9/9/2010 13:05 PM", None),
    ("2013-02-28 10:00:60", None),
    ("", None),
    ("N/A", None),
    ("unknown", None),
    ("TBA", None),
    ("2013-02-28 10:00:00 junk", None),
    (None, None),
]


def test_formats_and_junk(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r["i"]: r["p"] for r in df.select("i", parse_local_time(F.col("t")).alias("p")).collect()}
    for i, (text, want) in enumerate(CASES):
        assert got[i] == want, text


def test_result_type_is_wall_clock(spark):
    df = spark.createDataFrame([("2016-01-01 08:00:00",)], "t string")
    out = df.select(parse_local_time(F.col("t")).alias("p"))
    assert out.schema["p"].dataType.simpleString() == "timestamp_ntz"
    assert out.select(F.hour("p")).first()[0] == 8


def test_wall_clock_ignores_session_daylight_saving(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2010-03-14 02:30:00",), ("3/14/2010 2:30 AM",)], "t string")
        got = [r[0] for r in df.select(parse_local_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.datetime(2010, 3, 14, 2, 30)] * 2
