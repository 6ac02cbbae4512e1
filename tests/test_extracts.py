import csv
import io
import random

import pytest

from crashlens.sources.extracts import parse_extracts
from crashlens.spec import REPORT_COLUMNS


def _record(i):
    rec = {}
    for name, kind in REPORT_COLUMNS:
        if kind == "int":
            rec[name] = str(i % 3)
        elif kind == "double":
            rec[name] = f"{121 + i / 1000:.6f}"
        else:
            rec[name] = f"{name.lower()} {i}"
    # Made-up narratives that exercise quoting: commas, doubled quotes and a line break.
    rec["DESC"] = ['plain text', 'with, comma', 'say "hi"', 'two\nlines', '  padded  '][i % 5]
    rec["ADDRESS"] = ["NA", "", "N/A", "null", "None", "12 Main St"][i % 6]
    rec["killed_total"] = ["1", "x", ""][i % 3]
    return rec


def _lines(name, records, order, trailing_blank):
    buf = io.StringIO()
    writer = csv.DictWriter(buf, fieldnames=order, lineterminator="\n")
    writer.writeheader()
    writer.writerows(records)
    text = buf.getvalue().rstrip("\n").split("\n") + ([""] if trailing_blank else [])
    return [(name, i + 1, line) for i, line in enumerate(text)]


def test_round_trip_binds_by_header_name(spark):
    names = [n for n, _ in REPORT_COLUMNS]
    rng = random.Random(0)
    rows, expected = [], []
    for f in range(3):
        order = names[:]
        rng.shuffle(order)
        recs = [_record(f * 100 + i) for i in range(12)]
        rows += _lines(f"extract_{f}.csv", recs, order, trailing_blank=f == 1)
        expected += recs
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = parse_extracts(lines)
    assert got.columns == names
    out = {r["INCIDENTDETAILS_ID"]: r for r in got.collect()}
    assert len(out) == len(expected)
    for rec in expected:
        row = out[rec["INCIDENTDETAILS_ID"]]
        assert row["DESC"] == rec["DESC"]
        assert row["ADDRESS"] == (None if rec["ADDRESS"] in ("NA", "", "N/A", "null", "None") else rec["ADDRESS"])
        assert row["killed_total"] == (1 if rec["killed_total"] == "1" else None)
        assert row["X"] == float(rec["X"]) and row["injured_driver"] == int(rec["injured_driver"])


def test_csv_file_reader_types_by_name(spark, tmp_path):
    from crashlens.sources.csv_files import read_report_csv

    path = tmp_path / "reports.csv"
    path.write_text("X,Y,SEVERITY\n121.0,14.6,Fatal\nN/A,14.7,\n")
    df = read_report_csv(spark, str(path))
    assert df.columns == ["X", "Y", "SEVERITY"]
    rows = df.collect()
    assert len(rows) == 2 and rows[0]["X"] == 121.0 and rows[1]["X"] is None and rows[1]["SEVERITY"] is None
    assert dict(df.dtypes) == {"X": "double", "Y": "double", "SEVERITY": "string"}


def _parsed(spark, *lines, **options):
    rows = [("agency.csv", i + 1, line) for i, line in enumerate(lines)]
    frame = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    return parse_extracts(frame, [("ROAD", "string"), ("X", "double"), ("DESC", "string")], **options).collect()


def test_header_may_lack_columns_and_lead_with_others(spark):
    # Made-up extract: two columns that nobody asked for come first, and DESC is absent.
    got = _parsed(spark, "batch,clerk,lane,sender,X,ROAD", "7,ann,2,north,121.5,Ring", "8,bo,1,south,oops,\"Spur, old\"")
    assert sorted(tuple(r) for r in got) == [("Ring", 121.5, None), ("Spur, old", None, None)]


@pytest.mark.parametrize("following", [3, 900, 1_100])
def test_unclosed_quote_does_not_swallow_the_file(spark, following):
    from crashlens.sources.extracts import records

    # Deliberately broken: the quote in line 2 is never closed.
    lines = ["ROAD,X", '"Ring,1', *[f"Spur {i},{i}" for i in range(following)]]
    frame = spark.createDataFrame([("a.csv", i + 1, t) for i, t in enumerate(lines)],
                                  "file_name string, line_no long, line string")
    assert sorted(r["text"] for r in records(frame).collect()) == sorted(lines)
    # Also broken: only the quote that opens a later field follows.
    later = frame.union(spark.createDataFrame([("a.csv", len(lines) + 1, 'Ring,"Spur, old"')], frame.schema))
    assert records(later).count() == len(lines) + 1


def test_long_quoted_field_stays_one_record(spark):
    # Made-up report with a description of 1,500 lines, some with doubled quotes.
    lines = ["ROAD,X,DESC", 'Ring,1,"first', *[f'line {i}, ""so""' for i in range(1_500)], 'last"', "Spur,2,short"]
    got = {r["ROAD"]: r["DESC"] for r in _parsed(spark, *lines)}
    assert set(got) == {"Ring", "Spur"} and got["Ring"].count("\n") == 1_501 and got["Ring"].endswith('"so"\nlast')


def test_scan_appends_to_a_report_table(spark, tmp_path):
    from crashlens.plans.quality import csv_scan

    names = [n for n, _ in REPORT_COLUMNS]
    lines = spark.createDataFrame(_lines("a.csv", [_record(i) for i in range(4)], names, False),
                                  "file_name string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "in" / "report_extract_lines.parquet"))
    table = str(tmp_path / "reports")
    for runs in (1, 2):
        assert csv_scan(spark, str(tmp_path / "in"), str(tmp_path), table).count() == 4
        assert spark.read.parquet(table).count() == 4 * runs
