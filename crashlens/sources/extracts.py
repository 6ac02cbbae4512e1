"""Agency CSV extracts stored one physical line per row: ``(file_name, line_no, line)``.

Records are rebuilt without gathering a file in one place: a line starts a new record exactly
when the number of quote characters before it in its file is even, so record numbers come from
running sums over line numbers (bucketed, see :mod:`crashlens.operators.ranking`). Each record's
lines are then joined and parsed with ``from_csv``; columns bind by the file's own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.ranking import running_totals
from crashlens.spec import REPORT_COLUMNS

# Text that stands for a missing value in the extracts.
NULL_TOKENS = ("", "NA", "N/A", "null", "None")
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def records(lines: DataFrame, bucket_lines: int = 1 << 16) -> DataFrame:
    """One row per CSV record: ``file_name``, ``record_no`` (ascending, with gaps) and its ``text``.

    A record whose quote is closed stays whole, however long it is. Where nothing closes a quote, or only a quote that
    opens another field, each line up to there is a record of its own, so no report is lost in another one's text.
    """
    quotes = F.length(F.col("line")) - F.length(F.regexp_replace(F.col("line"), '"', ""))
    with_quotes = lines.select("file_name", "line_no", "line", quotes.cast("long").alias("q"))
    bucket = F.floor(F.col("line_no") / F.lit(bucket_lines))
    cum = running_totals(with_quotes, ["file_name"], bucket, [F.col("line_no")], ["q"])
    starts = cum.withColumn("start", (F.pmod(F.col("q_cum") - F.col("q"), F.lit(2)) == 0).cast("long"))
    numbered = running_totals(starts, ["file_name"], bucket, [F.col("line_no")], ["start"])
    # A closing quote stands before a comma or the end of its line; doubled quotes are text.
    closes = F.regexp_replace("line", '""', "").rlike(r'^[^"]*"(,|\s*$)')
    unclosed = numbered.groupBy("file_name", "start_cum").agg(
        F.count("*").alias("lines"), F.sum("q").alias("quotes"), F.max_by(closes, "line_no").alias("closed")).filter(
        (F.col("lines") > 1) & ((F.col("quotes") % 2 == 1) | ~F.col("closed"))).drop("quotes", "closed")
    placed = numbered.join(unclosed, ["file_name", "start_cum"], "left")
    own = F.when(F.col("lines").isNull(), F.lit(0)).otherwise(F.col("line_no"))
    grouped = placed.groupBy("file_name", F.struct("start_cum", own.alias("line_no")).alias("record_no")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line"))), lambda s: s["line"]),
                     "\n").alias("text"))
    return grouped.filter(F.col("text") != "")


def parse_extracts(lines: DataFrame, columns: Sequence[tuple[str, str]] = REPORT_COLUMNS,
                   keep_file: bool = False) -> DataFrame:
    """Typed report rows from extract lines, binding every column by the file's header name.

    With ``keep_file`` each row also names its ``file_name``, in front.

    Missing-value tokens become NULL, other text is kept exactly; numbers that do not convert
    become NULL. A column that a file's header lacks is NULL, and columns that are not asked for are left out.
    """
    commas = F.length("line") - F.length(F.replace("line", F.lit(","), F.lit("")))
    width = 1 + (lines.filter("line_no = 1").agg(F.max(commas)).first()[0] or 0)
    schema = ", ".join(f"f{i} string" for i in range(width))
    recs = records(lines).withColumn("_v", F.from_csv(F.col("text"), schema, CSV_OPTIONS))
    values = F.array(*[F.col(f"_v.f{i}") for i in range(width)])
    recs = recs.select("file_name", "record_no", values.alias("values"))
    first = recs.groupBy("file_name").agg(F.min("record_no").alias("record_no"))
    # One header row per file; adaptive execution broadcasts it when the file count is small.
    headers = recs.join(first, ["file_name", "record_no"]).select("file_name", F.col("values").alias("header"),
                                                                  F.col("record_no").alias("_header_no"))
    body = recs.join(headers, "file_name").filter(F.col("record_no") != F.col("_header_no"))
    out = []
    for name, kind in columns:
        raw = F.try_element_at(F.col("values"), F.nullif(F.array_position(F.col("header"), F.lit(name)), F.lit(0)).cast("int"))
        value = F.when(raw.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(raw)
        out.append((value if kind == "string" else value.try_cast(kind)).alias(name))
    return body.select(*["file_name"][:keep_file], *out)
