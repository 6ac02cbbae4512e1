import datetime as dt
import math
import random

from crashlens.functions.names import full_name
from crashlens.operators import receipts
from crashlens.plans.receipts import update_current_reports

SCHEMA = ("receipt_id long, received_at timestamp_ntz, INCIDENTDETAILS_ID string, REPORTING_AGENCY string, "
          "LOCATION_TEXT string, DATETIME_PST string, SEVERITY string, X double, Y double, COLLISION_TYPE string, "
          "killed_total int, injured_total int")


def _receipt(number, day, report, agency="Patrol", place="Mill Gate", when="2011-03-04 10:00:00", x=121.0, y=14.6,
             killed=0, injured=0):
    return (number, dt.datetime(2012, 1, day), report, agency, place, when, "Injury", x, y, "Multiple", killed, injured)


def test_batches_in_any_order_and_twice_give_the_same_table(spark, tmp_path):
    rows = [_receipt(1, 2, "a"), _receipt(2, 5, "a", agency=None), _receipt(3, 5, "a", place="Quay", killed=None),
            _receipt(4, 1, "b"), _receipt(5, 9, "c"), _receipt(6, 3, "c", injured=2)]
    frame = spark.createDataFrame(rows, SCHEMA)

    def table(*batches):
        folder = None
        for ids in batches:
            folder = update_current_reports(spark, frame.filter(frame.receipt_id.isin(ids)), folder, str(tmp_path))
        return sorted(spark.read.parquet(f"{folder}/reports").collect())

    whole = table([1, 2, 3, 4, 5, 6])
    assert [(r["incidentdetails_id"], r["receipt_id"], r["versions"]) for r in whole] == [("a", 3, 3), ("b", 4, 1), ("c", 5, 2)]
    assert whole[0]["killed_total"] is None and whole[0]["first_received_at"] == dt.datetime(2012, 1, 2)
    assert table([3, 5], [1, 4], [1, 4], [2, 6, 3]) == whole


def test_resends_name_what_changed(spark):
    nan = float("nan")
    rows = [_receipt(1, 1, "a", x=nan), _receipt(2, 2, "a", x=nan), _receipt(3, 3, "a", x=None, place="mill gate"),
            _receipt(4, 1, "b", y=0.0), _receipt(5, 2, "b", y=-0.0)]
    got = receipts.duplicate_resends(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["original_receipt_id"], r["resent_receipt_id"], r["changed_columns"]) for r in got] == [
        (1, 3, ["LOCATION_TEXT", "X"])]


def test_places_share_ranks_and_remember_last_year(spark):
    rows = [_receipt(1, 1, "a", place=" mill  gate", killed=1), _receipt(2, 1, "b", place="QUAY", killed=1),
            _receipt(3, 1, "c", place="Weir"), _receipt(4, 1, "d", place=" "),
            _receipt(5, 1, "e", place="weir", when="3/4/2012 1:05 PM"), _receipt(6, 1, "f", place="Dam", when="2013-01-01 00:00")]
    current = receipts.newest_versions(spark.createDataFrame(rows, SCHEMA))
    got = {(r["year"], r["location"]): (r["place"], r["previous_place"]) for r in receipts.blackspots_by_year(current).collect()}
    assert got == {(2011, "MILL GATE"): (1, None), (2011, "QUAY"): (1, None), (2011, "WEIR"): (3, None),
                   (2012, "WEIR"): (1, 3), (2013, "DAM"): (1, None)}


def test_double_reports_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        when = dt.datetime(2011, 3, 4, 23, 30) + dt.timedelta(seconds=rng.choice([0, 900, rng.randrange(4000)]))
        rows.append(_receipt(i, 1, f"r{i}", agency=rng.choice(["Patrol", " patrol", "City Rd", "City Road", None]),
                             when=str(when), x=121 + rng.random() / 150, y=14.6 + rng.random() / 150))
    got = {r["incidentdetails_id"]: r for r in
           receipts.double_reports(receipts.newest_versions(spark.createDataFrame(rows, SCHEMA))).collect()}

    def metres(a, b):
        (x1, y1), (x2, y2) = [map(math.radians, r[7:9]) for r in (a, b)]
        h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    assert len(got) == len(rows) and sum(r["matches"] for r in got.values()) > 100
    for a in rows:
        near = []
        for b in rows:
            apart = abs((dt.datetime.fromisoformat(a[5]) - dt.datetime.fromisoformat(b[5])).total_seconds())
            if a[3] and b[3] and a[3].strip()[0].lower() != b[3].strip()[0].lower() and apart <= 900 and metres(a, b) <= 200:
                near.append((apart, metres(a, b), b[2]))
        row = got[a[2]]
        assert row["matches"] == len(near)
        assert row["closest_id"] == (min(near)[2] if near else None)


def test_names_are_written_out(spark):
    names = [("  lake  ave.",), ("Rd side RD",), ("AVERY",), (" \t",), (None,)]
    got = spark.createDataFrame(names, "n string").select(full_name("n")).collect()
    assert [r[0] for r in got] == ["LAKE AVENUE", "ROAD SIDE ROAD", "AVERY", None, None]
