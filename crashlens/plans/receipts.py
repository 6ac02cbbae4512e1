"""Jobs over the receipts of reports, which agencies may send several times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators import delays, hotspots, receipts
from crashlens.plans.reports_sql import PARSED_REPORTS_CTE
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.tables import read_table

CURRENT_REPORTS_SQL = f"""
SELECT INCIDENTDETAILS_ID AS incidentdetails_id, receipt_id, received_at, first_received_at, versions,
  {", ".join(f"{c} AS {c.lower()}" for c in receipts.CONTENT)}
FROM (SELECT *, min(received_at) OVER (PARTITION BY INCIDENTDETAILS_ID) AS first_received_at,
        count(*) OVER (PARTITION BY INCIDENTDETAILS_ID) AS versions,
        row_number() OVER (PARTITION BY INCIDENTDETAILS_ID ORDER BY received_at DESC, receipt_id DESC) AS n
      FROM report_receipts)
WHERE n = 1"""


def update_current_reports(spark: SparkSession, batch: DataFrame, previous: str | None = None,
                           output_root: str | None = None) -> str:
    """Bring a table of current reports up to date with a batch of receipts; returns the new table's folder.

    The folder holds ``reports`` and the ids of all ``receipts`` in them, so a receipt that comes again
    changes nothing. ``previous`` is a folder that an earlier call returned; it stays as it is, so a run
    that stops half way can simply be repeated. Receipt ids are unique within a batch.
    """
    folder = new_table_path(output_root or shared_dir(spark), "current_reports")
    if previous is None:
        reports, seen = receipts.newest_versions(batch), batch.select("receipt_id")
    else:
        known = spark.read.parquet(f"{previous}/receipts")
        fresh = batch.join(known, "receipt_id", "left_anti")
        reports = receipts.merge_versions(spark.read.parquet(f"{previous}/reports"), receipts.newest_versions(fresh))
        seen = known.unionByName(fresh.select("receipt_id"))
    reports.write.parquet(f"{folder}/reports")
    seen.write.parquet(f"{folder}/receipts")
    return folder


def current_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The newest version of every report, written as a table that later batches can update."""
    folder = update_current_reports(spark, read_table(spark, base_dir, "report_receipts"), None, output_root)
    return spark.read.parquet(f"{folder}/reports")


DUPLICATE_RESENDS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY INCIDENTDETAILS_ID ORDER BY received_at, receipt_id) AS n
  FROM report_receipts),
pairs AS (
  SELECT r.INCIDENTDETAILS_ID AS incidentdetails_id, r.receipt_id AS resent_receipt_id,
    o.receipt_id AS original_receipt_id, o.received_at AS original_received_at, r.received_at AS resent_received_at,
    list_filter([{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM r.{c} THEN '{c}' END" for c in receipts.CONTENT)}],
                lambda c: c IS NOT NULL) AS changed_columns,
    {", ".join(f"o.{c} AS original_{c.lower()}, r.{c} AS resent_{c.lower()}" for c in receipts.CONTENT)}
  FROM numbered r JOIN numbered o ON r.INCIDENTDETAILS_ID = o.INCIDENTDETAILS_ID AND o.n = 1 AND r.n > 1)
SELECT * FROM pairs WHERE len(changed_columns) > 0"""


def duplicate_resends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports sent again under an existing id with other content, beside the original."""
    return receipts.duplicate_resends(read_table(spark, base_dir, "report_receipts"))


BLACKSPOTS_BY_YEAR_SQL = f"""
WITH accident_reports AS ({CURRENT_REPORTS_SQL}), {PARSED_REPORTS_CTE},
placed AS (
  SELECT year(parsed_time)::INTEGER AS year,
    trim(regexp_replace(upper(location_text), '[ \\t\\r\\n]+', ' ', 'g')) AS location, killed_total, injured_total
  FROM parsed_reports WHERE parsed_time IS NOT NULL),
totals AS (
  SELECT year, location, count(*) AS reports, coalesce(sum(killed_total), 0)::BIGINT AS killed,
    coalesce(sum(injured_total), 0)::BIGINT AS injured
  FROM placed WHERE location <> '' GROUP BY ALL),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY killed DESC, injured DESC, reports DESC)::INTEGER AS place FROM totals)
SELECT r.*, p.place AS previous_place
FROM ranked r LEFT JOIN ranked p ON p.location = r.location AND p.year = r.year - 1"""


def blackspots_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which named places had the most deaths and injuries in each year, and how they ranked the year before."""
    return receipts.blackspots_by_year(receipts.newest_versions(read_table(spark, base_dir, "report_receipts")))


def double_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accidents that several agencies probably reported under different ids."""
    return receipts.double_reports(receipts.newest_versions(read_table(spark, base_dir, "report_receipts")))


# What the stream of receipts must lead to.
MONTHLY_CASUALTIES_SQL = f"""
WITH accident_reports AS ({CURRENT_REPORTS_SQL}), {PARSED_REPORTS_CTE}
SELECT date_trunc('month', parsed_time)::DATE AS month, count(*) AS reports,
  coalesce(sum(killed_total), 0)::BIGINT AS killed, coalesce(sum(injured_total), 0)::BIGINT AS injured
FROM parsed_reports WHERE parsed_time IS NOT NULL GROUP BY ALL"""

LAST_KNOWN_MONTH = dt.date(2011, 12, 1)

EXPECTED_LATE_REPORTS_SQL = f"""
WITH accident_reports AS (
  SELECT * FROM report_receipts QUALIFY row_number() OVER (PARTITION BY INCIDENTDETAILS_ID ORDER BY received_at, receipt_id) = 1),
{PARSED_REPORTS_CTE},
cells AS (
  SELECT date_trunc('month', parsed_time)::DATE AS month,
    datediff('month', parsed_time, received_at) AS delay,
    datediff('month', parsed_time, DATE '{LAST_KNOWN_MONTH}') AS age, count(*) AS n
  FROM parsed_reports WHERE parsed_time IS NOT NULL GROUP BY ALL HAVING delay >= 0),
factors AS (
  SELECT d, sum(n) FILTER (delay <= d + 1) / sum(n) FILTER (delay <= d) AS factor
  FROM cells, range(0, 2000) AS steps(d) WHERE d + 1 <= age GROUP BY d),
months AS (
  SELECT month, age, coalesce(sum(n) FILTER (delay <= age), 0)::BIGINT AS reported, sum(n)::BIGINT AS finally_reported
  FROM cells WHERE age >= 0 GROUP BY ALL)
SELECT month, reported, reported * coalesce((SELECT product(coalesce(factor, 1)) FROM factors WHERE d >= age), 1) AS expected,
  finally_reported
FROM months"""


def expected_late_reports(spark: SparkSession, base_dir: str, last_month: dt.date = LAST_KNOWN_MONTH,
                          output_root: str | None = None) -> DataFrame:
    """How many accidents each month will finally count, judged at the end of ``last_month`` by usual filing delays."""
    path = new_table_path(output_root or shared_dir(spark), "filing_delays")
    delays.filing_delays(read_table(spark, base_dir, "report_receipts")).write.parquet(path)
    return delays.expected_reports(spark.read.parquet(path), last_month)


def accident_hotspots(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Stretches of road where accidents crowd together, with their deaths and injuries."""
    return hotspots.accident_hotspots(current_reports(spark, base_dir, output_root))
