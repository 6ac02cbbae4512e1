"""DuckDB SQL that states, independently of Spark, how raw reports are parsed, validated and cleaned.

The fragments are common-table expressions over a view named ``accident_reports``; the query
modules compose them into reference SQL for their own results.
"""

from __future__ import annotations

from crashlens.spec import DEFAULT_SPEC


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


SEVERITY_LIST = _quoted(DEFAULT_SPEC.severities)
CLASS_LIST = _quoted(DEFAULT_SPEC.classes)
ALLOWED_TYPE_LIST = _quoted(DEFAULT_SPEC.allowed_types)
X_LOW, X_HIGH = DEFAULT_SPEC.x_bounds
Y_LOW, Y_HIGH = DEFAULT_SPEC.y_bounds

# The accepted date-time texts, with a group for each field.
ISO_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2}))?(?:([+-])(\d{2}):(\d{2}))?$"
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})(?::(\d{1,2}))?( [AaPp][Mm])?$"

# Parsed local time of every report, as the column parsed_time.
PARSED_REPORTS_CTE = f"""
_text AS (SELECT *, trim(DATETIME_PST) AS _t FROM accident_reports),
_parts AS (
  SELECT *,
    regexp_matches(_t, '{ISO_PATTERN}') AS _iso,
    regexp_matches(_t, '{SLASH_PATTERN}') AS _slash,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 1) AS INTEGER) AS _iy,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 2) AS INTEGER) AS _imo,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 3) AS INTEGER) AS _id,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 4) AS INTEGER) AS _ih,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 5) AS INTEGER) AS _imi,
    coalesce(TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 6) AS INTEGER), 0) AS _is,
    regexp_extract(_t, '{ISO_PATTERN}', 7) AS _isign,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 8) AS INTEGER) AS _ioh,
    TRY_CAST(regexp_extract(_t, '{ISO_PATTERN}', 9) AS INTEGER) AS _iom,
    TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 1) AS INTEGER) AS _sa,
    TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 2) AS INTEGER) AS _sb,
    TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 3) AS INTEGER) AS _sy,
    TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 4) AS INTEGER) AS _sh,
    TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 5) AS INTEGER) AS _smi,
    coalesce(TRY_CAST(regexp_extract(_t, '{SLASH_PATTERN}', 6) AS INTEGER), 0) AS _ss,
    upper(trim(regexp_extract(_t, '{SLASH_PATTERN}', 7))) AS _mer
  FROM _text),
_clock AS (
  SELECT *,
    CASE WHEN _mer <> '' THEN (_sh % 12) + CASE WHEN _mer = 'PM' THEN 12 ELSE 0 END ELSE _sh END AS _sh24,
    (_mer = '' OR _sh BETWEEN 1 AND 12) AS _clock_ok,
    (CASE WHEN _isign = '-' THEN -1 ELSE 1 END) * (_ioh * 60 + _iom) AS _ioff
  FROM _parts),
_stamps AS (
  SELECT *,
    CASE WHEN _iy BETWEEN 1 AND 9999 AND _ih BETWEEN 0 AND 23 AND _imi BETWEEN 0 AND 59 AND _is BETWEEN 0 AND 59
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', _iy, _imo, _id, _ih, _imi, _is) AS TIMESTAMP) END AS _iwall,
    CASE WHEN _sy BETWEEN 1 AND 9999 AND _sh24 BETWEEN 0 AND 23 AND _smi BETWEEN 0 AND 59 AND _ss BETWEEN 0 AND 59
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', _sy, _sa, _sb, _sh24, _smi, _ss) AS TIMESTAMP) END AS _month_first,
    CASE WHEN _sy BETWEEN 1 AND 9999 AND _sh24 BETWEEN 0 AND 23 AND _smi BETWEEN 0 AND 59 AND _ss BETWEEN 0 AND 59
         THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', _sy, _sb, _sa, _sh24, _smi, _ss) AS TIMESTAMP) END AS _day_first
  FROM _clock),
parsed_reports AS (
  SELECT *,
    CASE WHEN _iso THEN
           CASE WHEN _isign = '' THEN _iwall
                WHEN _ioff BETWEEN -1080 AND 1080 THEN _iwall + (480 - _ioff) * INTERVAL 1 MINUTE END
         WHEN _slash AND _clock_ok THEN coalesce(_month_first, _day_first) END AS parsed_time
  FROM _stamps)"""

# Row rules over parsed_reports, as booleans.
RULE_SEVERITY = f"(SEVERITY IS NOT NULL AND SEVERITY NOT IN ({SEVERITY_LIST}))"
RULE_TYPE = f"(COLLISION_TYPE IS NOT NULL AND COLLISION_TYPE NOT IN ({ALLOWED_TYPE_LIST}))"
RULE_MISSING = ("(DATETIME_PST IS NULL OR SEVERITY IS NULL OR COLLISION_TYPE IS NULL OR X IS NULL OR Y IS NULL "
                "OR isnan(X) OR isnan(Y))")
RULE_TIME = "(DATETIME_PST IS NOT NULL AND parsed_time IS NULL)"
RULE_BOUNDS = (f"((X IS NOT NULL AND NOT isnan(X) AND NOT (X BETWEEN {X_LOW} AND {X_HIGH})) OR "
               f"(Y IS NOT NULL AND NOT isnan(Y) AND NOT (Y BETWEEN {Y_LOW} AND {Y_HIGH})))")

FIRST_RULE = (f"CASE WHEN {RULE_SEVERITY} THEN 'severity' WHEN {RULE_TYPE} THEN 'collision_type' "
              f"WHEN {RULE_MISSING} THEN 'missing' WHEN {RULE_TIME} THEN 'time' "
              f"WHEN {RULE_BOUNDS} THEN 'bounds' END")

TIME_BIN_CASE = "CASE " + " ".join(
    f"WHEN hour >= {low} AND hour < {high} THEN '{label}'"
    for low, high, label in zip(DEFAULT_SPEC.bin_edges[:-1], DEFAULT_SPEC.bin_edges[1:], DEFAULT_SPEC.bin_labels))

# Clean study rows with hour and time bin, as the table ``clean``.
CLEAN_REPORTS_CTE = PARSED_REPORTS_CTE + f""",
_valid AS (
  SELECT INCIDENTDETAILS_ID AS incidentdetails_id, parsed_time AS datetime_pst, SEVERITY AS severity, X AS x, Y AS y,
         COLLISION_TYPE AS collision_type, CAST(hour(parsed_time) AS INTEGER) AS hour
  FROM parsed_reports
  WHERE ({FIRST_RULE}) IS NULL AND COLLISION_TYPE IN ({CLASS_LIST})),
clean AS (
  SELECT *,
    {TIME_BIN_CASE}
    END AS time_bin
  FROM _valid)"""
