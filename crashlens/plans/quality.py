"""Validation and data-quality jobs over the raw report table, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.timeparse import parse_local_time, unparsed
from crashlens.operators import quality, repair
from crashlens.plans.reports_sql import (
    ALLOWED_TYPE_LIST, CLASS_LIST, CLEAN_REPORTS_CTE, FIRST_RULE, PARSED_REPORTS_CTE, RULE_BOUNDS, RULE_MISSING, RULE_SEVERITY, RULE_TIME,
    RULE_TYPE, SEVERITY_LIST, TIME_BIN_CASE,
)
from crashlens.spec import DEFAULT_SPEC
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.extracts import parse_extracts
from crashlens.sources.tables import read_reports, read_table

RAW_STUDY_COLUMNS = ("INCIDENTDETAILS_ID AS incidentdetails_id, DATETIME_PST, SEVERITY, X, Y, COLLISION_TYPE")


def select_required(spark: SparkSession, base_dir: str) -> DataFrame:
    """The id and the five study columns of every report, in declared order."""
    return quality.select_required(read_reports(spark, base_dir))


SELECT_REQUIRED_SQL = f"SELECT {RAW_STUDY_COLUMNS} FROM accident_reports"


def invalid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports with a missing coordinate or one outside the study box."""
    return quality.invalid_coordinates(read_reports(spark, base_dir))


INVALID_COORDINATES_SQL = f"""SELECT {RAW_STUDY_COLUMNS} FROM accident_reports
WHERE X IS NULL OR Y IS NULL OR isnan(X) OR isnan(Y) OR NOT (X BETWEEN 120.96 AND 121.08) OR NOT (Y BETWEEN 14.51 AND 14.68)"""


def drop_sentinel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose collision type is not exactly the sentinel (NULL types stay)."""
    return quality.drop_sentinel(read_reports(spark, base_dir))


DROP_SENTINEL_SQL = f"""SELECT {RAW_STUDY_COLUMNS} FROM accident_reports
WHERE COLLISION_TYPE IS DISTINCT FROM 'No Collision Stated'"""


def domain_violations(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Off-domain severity and collision-type values with their row counts.

    With ``strict`` the job fails if there are any, and names them.
    """
    found = quality.domain_violations(read_reports(spark, base_dir))
    if strict:
        quality.check_domains(found)
    return found


DOMAIN_VIOLATIONS_SQL = f"""SELECT column_name, value, count FROM (
  SELECT 0 AS pos, 'SEVERITY' AS column_name, SEVERITY AS value, count(*) AS count FROM accident_reports
  WHERE SEVERITY IS NOT NULL AND SEVERITY NOT IN ({SEVERITY_LIST}) GROUP BY SEVERITY
  UNION ALL
  SELECT 1, 'COLLISION_TYPE', COLLISION_TYPE, count(*) FROM accident_reports
  WHERE COLLISION_TYPE IS NOT NULL AND COLLISION_TYPE NOT IN ({ALLOWED_TYPE_LIST}) GROUP BY COLLISION_TYPE)
ORDER BY pos, value"""


def validation_report(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Violations per rule over the whole batch; with ``strict`` the job fails on the first broken rule."""
    report = quality.validation_report(read_reports(spark, base_dir))
    if strict:
        quality.enforce_validation(report)
    return report


VALIDATION_REPORT_SQL = f"""WITH {PARSED_REPORTS_CTE},
counts AS (SELECT count(*) FILTER (WHERE {RULE_SEVERITY}) AS severity,
                  count(*) FILTER (WHERE {RULE_TYPE}) AS collision_type,
                  count(*) FILTER (WHERE {RULE_MISSING}) AS missing,
                  count(*) FILTER (WHERE {RULE_TIME}) AS time,
                  count(*) FILTER (WHERE {RULE_BOUNDS}) AS bounds FROM parsed_reports)
SELECT position, rule, violations, violations = 0 AS passed FROM (
  SELECT 1 AS position, 'missing_column' AS rule, CAST(0 AS BIGINT) AS violations FROM counts
  UNION ALL SELECT 2, 'severity', severity FROM counts
  UNION ALL SELECT 3, 'collision_type', collision_type FROM counts
  UNION ALL SELECT 4, 'missing', missing FROM counts
  UNION ALL SELECT 5, 'time', time FROM counts
  UNION ALL SELECT 6, 'bounds', bounds FROM counts)"""


def quarantine_invalid_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every report that breaks a rule, with its first failed rule, and return that table."""
    bad = quality.quarantine_invalid_reports(read_reports(spark, base_dir))
    path = new_table_path(output_root or shared_dir(spark), "quarantine")
    bad.write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_REPORTS_SQL = f"""WITH {PARSED_REPORTS_CTE}
SELECT * FROM (SELECT {RAW_STUDY_COLUMNS}, {FIRST_RULE} AS rule FROM parsed_reports) WHERE rule IS NOT NULL"""


def parse_event_time(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Parsed local time and hour of every report; text that does not parse gives NULL.

    Rows whose text does not parse also go to the table ``unparsed_times``.
    """
    raw = read_reports(spark, base_dir)
    times = raw.select(F.col("INCIDENTDETAILS_ID").alias("incidentdetails_id"), F.col("DATETIME_PST").alias("raw"),
                       parse_local_time(F.col("DATETIME_PST")).alias("datetime_pst"))
    times.filter(unparsed(F.col("raw"), F.col("datetime_pst"))).select("incidentdetails_id", "raw").write.parquet(
        new_table_path(output_root or shared_dir(spark), "unparsed_times"))
    return times.withColumn("hour", F.hour("datetime_pst"))


PARSE_EVENT_TIME_SQL = f"""WITH {PARSED_REPORTS_CTE}
SELECT INCIDENTDETAILS_ID AS incidentdetails_id, DATETIME_PST AS raw, parsed_time AS datetime_pst,
       CAST(hour(parsed_time) AS INTEGER) AS hour FROM parsed_reports"""


def audit_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per study column: rows, columns, missing values, type, surplus duplicates and category values."""
    return quality.audit_table(read_reports(spark, base_dir))


AUDIT_TABLE_SQL = """WITH s AS (SELECT DATETIME_PST, SEVERITY, X, Y, COLLISION_TYPE FROM accident_reports),
g AS (SELECT DATETIME_PST, SEVERITY, X, Y, COLLISION_TYPE, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT sum(n) AS rows, sum(n - 1) AS dups,
             sum(n) FILTER (WHERE DATETIME_PST IS NULL) AS m_t, sum(n) FILTER (WHERE SEVERITY IS NULL) AS m_s,
             sum(n) FILTER (WHERE X IS NULL OR isnan(X)) AS m_x, sum(n) FILTER (WHERE Y IS NULL OR isnan(Y)) AS m_y,
             sum(n) FILTER (WHERE COLLISION_TYPE IS NULL) AS m_c,
             list_sort(list_distinct(list(SEVERITY) FILTER (WHERE SEVERITY IS NOT NULL))) AS v_s,
             list_sort(list_distinct(list(COLLISION_TYPE) FILTER (WHERE COLLISION_TYPE IS NOT NULL))) AS v_c FROM g)
SELECT column_name, CAST(rows AS BIGINT) AS rows, 5 AS columns, CAST(coalesce(missing, 0) AS BIGINT) AS missing,
       data_type, CAST(dups AS BIGINT) AS duplicate_rows, distinct_values FROM (
  SELECT 'DATETIME_PST' AS column_name, rows, m_t AS missing, 'string' AS data_type, dups, CAST(NULL AS VARCHAR[]) AS distinct_values FROM t
  UNION ALL SELECT 'SEVERITY', rows, m_s, 'string', dups, v_s FROM t
  UNION ALL SELECT 'X', rows, m_x, 'double', dups, NULL FROM t
  UNION ALL SELECT 'Y', rows, m_y, 'double', dups, NULL FROM t
  UNION ALL SELECT 'COLLISION_TYPE', rows, m_c, 'string', dups, v_c FROM t)"""


def duplicate_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every report in a group of rows equal on the five study columns."""
    return quality.duplicate_members(read_reports(spark, base_dir))


DUPLICATE_MEMBERS_SQL = f"""SELECT {RAW_STUDY_COLUMNS} FROM (
  SELECT *, count(*) OVER (PARTITION BY DATETIME_PST, SEVERITY, X, Y, COLLISION_TYPE) AS n FROM accident_reports)
WHERE n > 1"""


def duplicate_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus duplicates and repeated groups for whole rows, the study columns and the record id."""
    return quality.duplicate_counts(read_reports(spark, base_dir))


_ALL_REPORT_COLUMNS = ", ".join(f'"{c}"' for c, _ in DEFAULT_SPEC.report_columns)

DUPLICATE_COUNTS_SQL = f"""WITH a AS (SELECT count(*) AS n FROM accident_reports GROUP BY {_ALL_REPORT_COLUMNS}),
s AS (SELECT count(*) AS n FROM accident_reports GROUP BY DATETIME_PST, SEVERITY, X, Y, COLLISION_TYPE),
r AS (SELECT count(*) AS n FROM accident_reports GROUP BY INCIDENTDETAILS_ID)
SELECT 'all_columns' AS scope, CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT) AS surplus,
       count(*) FILTER (WHERE n > 1) AS groups FROM a
UNION ALL SELECT 'study_columns', CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT), count(*) FILTER (WHERE n > 1) FROM s
UNION ALL SELECT 'record_id', CAST(coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) AS BIGINT), count(*) FILTER (WHERE n > 1) FROM r"""


def sentinel_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and percentage of reports whose collision type is exactly the sentinel."""
    return quality.sentinel_share(read_reports(spark, base_dir))


SENTINEL_SHARE_SQL = """SELECT count(*) AS total, count(*) FILTER (WHERE COLLISION_TYPE = 'No Collision Stated') AS sentinel_rows,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count(*) FILTER (WHERE COLLISION_TYPE = 'No Collision Stated') / count(*) END
  AS sentinel_percent FROM accident_reports"""


def csv_scan(spark: SparkSession, base_dir: str, output_root: str | None = None,
             report_table: str | None = None) -> DataFrame:
    """Parse the agency CSV extracts into typed report rows, written as a table of their own.

    With ``report_table``, the folder of a report table, the rows are appended to it as well.
    """
    rows = parse_extracts(read_table(spark, base_dir, "report_extract_lines"))
    path = new_table_path(output_root or shared_dir(spark), "extract_reports")
    rows.write.parquet(path)
    written = spark.read.schema(rows.schema).parquet(path)
    if report_table:
        written.write.mode("append").parquet(report_table)
    return written


def repair_reports(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The study table with misspelt labels, wrong times and stray coordinates repaired; says what was repaired.

    Reports that still break a rule go to the table ``unusable_reports`` with the first rule they break.
    """
    root = output_root or shared_dir(spark)
    repaired_path = new_table_path(root, "repaired_reports")
    repair.repaired_reports(read_reports(spark, base_dir)).write.parquet(repaired_path)
    repaired = spark.read.parquet(repaired_path)
    quality.quarantine_invalid_reports(repaired).write.parquet(new_table_path(root, "unusable_reports"))
    study_path = new_table_path(root, "repaired_study")
    study = quality.clean_reports(repaired, extra=["repairs"])
    study.select(*[c for c in study.columns if c != "repairs"], "repairs").write.parquet(study_path)
    return spark.read.parquet(study_path)


def _declared_sql(column: str, declared) -> str:
    bare = "translate(lower({}), ' -' || chr(9) || chr(10) || chr(13), '')".format
    cases = " ".join(f"WHEN {bare(column)} = {bare(repr(v))} THEN {v!r}" for v in declared)
    return f"CASE {cases} ELSE {column} END"


_INSIDE = "coalesce({} BETWEEN 120.96 AND 121.08 AND {} BETWEEN 14.51 AND 14.68, false)".format
_PLACE = r"nullif(trim(regexp_replace(upper(LOCATION_TEXT), '[ \t\r\n]+', ' ', 'g')), '')"

REPAIR_REPORTS_SQL = f"""WITH {CLEAN_REPORTS_CTE},
medians AS (
  SELECT {_PLACE} AS place, median(X) AS mx, median(Y) AS my FROM parsed_reports
  WHERE ({FIRST_RULE}) IS NULL AND COLLISION_TYPE <> '{DEFAULT_SPEC.sentinel}' GROUP BY ALL),
exact AS (
  SELECT *, {_PLACE} AS place, TRY_CAST(DATE_UTC || ' ' || TIME_UTC AS TIMESTAMP) + INTERVAL 8 HOUR AS utc_time,
    {_INSIDE("X", "Y")} AS inside, {_INSIDE("Y", "X")} AS swapped,
    {_declared_sql("SEVERITY", DEFAULT_SPEC.severities)} AS new_severity,
    {_declared_sql("COLLISION_TYPE", DEFAULT_SPEC.allowed_types)} AS new_type
  FROM parsed_reports),
mended AS (
  SELECT e.*,
    CASE WHEN parsed_time IS NULL OR abs(epoch(parsed_time) - epoch(utc_time)) >= 60 THEN coalesce(utc_time, parsed_time)
         ELSE parsed_time END AS new_time,
    CASE WHEN inside THEN X WHEN swapped THEN Y ELSE coalesce(mx, X) END AS new_x,
    CASE WHEN inside THEN Y WHEN swapped THEN X ELSE coalesce(my, Y) END AS new_y,
    NOT inside AND (swapped OR mx IS NOT NULL) AS moved
  FROM exact e LEFT JOIN medians m ON m.place = e.place),
repaired AS (
  SELECT INCIDENTDETAILS_ID AS incidentdetails_id, new_time AS datetime_pst, new_severity AS severity, new_x AS x, new_y AS y,
    new_type AS collision_type, CAST(hour(new_time) AS INTEGER) AS hour,
    list_filter([CASE WHEN new_severity IS DISTINCT FROM SEVERITY THEN 'severity' END,
                 CASE WHEN new_type IS DISTINCT FROM COLLISION_TYPE THEN 'collision_type' END,
                 CASE WHEN new_time IS DISTINCT FROM parsed_time THEN 'time' END,
                 CASE WHEN moved THEN 'coordinates' END], lambda r: r IS NOT NULL) AS repairs
  FROM mended WHERE new_time IS NOT NULL AND new_severity IN ({SEVERITY_LIST}) AND new_type IN ({CLASS_LIST})
    AND {_INSIDE("new_x", "new_y")})
SELECT * EXCLUDE (repairs), {TIME_BIN_CASE} END AS time_bin, repairs FROM repaired"""
