"""Validation, cleaning and data-quality audits of raw incident reports.

All rules are column expressions evaluated in one scan; the only shuffles are the group-bys that
duplicate checks need, and those pre-aggregate on the map side so a hot group costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.features import time_bin
from crashlens.functions.timeparse import parse_local_time, unparsed
from crashlens.spec import DEFAULT_SPEC, StudySpec

# Validation rules in the order they are reported and the order that names a row's first failure.
RULE_ORDER = ("missing_column", "severity", "collision_type", "missing", "time", "bounds")
ROW_RULES = RULE_ORDER[1:]


class ValidationError(ValueError):
    """Raised when a batch breaks a validation rule."""


def missing_columns(df: DataFrame, required) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]


def select_required(df: DataFrame, spec: StudySpec = DEFAULT_SPEC, keep_id: bool = True,
                    extra: Sequence[str] = ()) -> DataFrame:
    """The five study columns in declared order (the id in front), failing if any is absent.

    ``extra`` columns (such as a row key) are carried at the end unchanged.
    """
    required = ([spec.id_column] if keep_id else []) + list(spec.study_columns)
    missing = missing_columns(df, required)
    if missing:
        raise KeyError(f"Missing required columns: {missing}")
    cols = [F.col(c) for c in spec.study_columns]
    if keep_id:
        cols.insert(0, F.col(spec.id_column).alias("incidentdetails_id"))
    return df.select(*cols, *extra)


def _missing_coordinate(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _outside(c: Column, bounds: tuple[float, float]) -> Column:
    """True for a present, non-NaN value outside the inclusive bounds."""
    return ~_missing_coordinate(c) & ~c.between(bounds[0], bounds[1])


def rule_columns(spec: StudySpec = DEFAULT_SPEC, parsed: Column | None = None) -> dict[str, Column]:
    """One boolean column per row rule; a row may break several."""
    sev, typ = F.col(spec.severity_column), F.col(spec.type_column)
    x, y, text = F.col(spec.x_column), F.col(spec.y_column), F.col(spec.time_column)
    parsed = parse_local_time(text) if parsed is None else parsed
    return {
        "severity": sev.isNotNull() & ~sev.isin(*spec.severities),
        "collision_type": typ.isNotNull() & ~typ.isin(*spec.allowed_types),
        "missing": (text.isNull() | sev.isNull() | typ.isNull() | _missing_coordinate(x)
                    | _missing_coordinate(y)),
        "time": unparsed(text, parsed),
        "bounds": _outside(x, spec.x_bounds) | _outside(y, spec.y_bounds),
    }


def first_failed_rule(spec: StudySpec = DEFAULT_SPEC, parsed: Column | None = None) -> Column:
    """Name of the first rule a row breaks, in ``ROW_RULES`` order, or NULL for a valid row."""
    rules = rule_columns(spec, parsed)
    expr = None
    for name in ROW_RULES:
        expr = F.when(rules[name], name) if expr is None else expr.when(rules[name], name)
    return expr


def invalid_coordinates(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows with a missing or NaN coordinate, or one outside the study box (bounds are valid)."""
    x, y = F.col(spec.x_column), F.col(spec.y_column)
    inside = (~F.isnan(x) & ~F.isnan(y) & x.between(*spec.x_bounds) & y.between(*spec.y_bounds))
    return select_required(df, spec).filter(~F.coalesce(inside, F.lit(False)))


def drop_sentinel(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Remove rows whose collision type is exactly the sentinel; NULL types are kept."""
    return select_required(df, spec).filter(~F.col(spec.type_column).eqNullSafe(spec.sentinel))


def domain_violations(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Each non-null severity or collision-type value outside its domain, with its row count.

    Ordered severity first, then by value in code-point order.
    """
    sev, typ = F.col(spec.severity_column), F.col(spec.type_column)
    bad_sev = sev.isNotNull() & ~sev.isin(*spec.severities)
    bad_typ = typ.isNotNull() & ~typ.isin(*spec.allowed_types)
    pairs = F.array(
        F.struct(F.lit(0).alias("position"), F.lit(spec.severity_column).alias("column_name"),
                 F.when(bad_sev, sev).alias("value")),
        F.struct(F.lit(1).alias("position"), F.lit(spec.type_column).alias("column_name"),
                 F.when(bad_typ, typ).alias("value")),
    )
    return (df.filter(bad_sev | bad_typ)
            .select(F.inline(pairs))
            .filter(F.col("value").isNotNull())
            .groupBy("position", "column_name", "value").agg(F.count("*").alias("count"))
            .orderBy("position", "value")
            .drop("position"))


def check_domains(violations: DataFrame) -> None:
    """Fail the batch naming the sorted offending values, severity first, if there are any."""
    found = violations.groupBy("column_name").agg(F.sort_array(F.collect_set("value")).alias("listed")).collect()
    if found:
        found.sort(key=lambda r: r["column_name"].lower() != DEFAULT_SPEC.severity_column.lower())
        raise ValidationError("; ".join(f"Unexpected {r['column_name']} values: {r['listed']}" for r in found))


def validation_report(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows breaking each rule over the whole batch, in fixed order, with ``passed`` per rule.

    One aggregation; a row counts under every rule it breaks.
    """
    absent = missing_columns(df, spec.study_columns)
    if absent:
        counts = [F.lit(len(absent)).cast("long")] + [F.lit(None).cast("long")] * len(ROW_RULES)
        source = df.limit(1)
    else:
        rules = rule_columns(spec)
        counts = [F.lit(0).cast("long")] + [F.count_if(rules[name]) for name in ROW_RULES]
        source = df
    entries = [F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("rule"),
                        counts[i].alias("violations"))
               for i, name in enumerate(RULE_ORDER)]
    return (source.agg(F.array(*entries).alias("rules"))
            .select(F.inline("rules"))
            .withColumn("passed", F.col("violations") == 0))


def enforce_validation(report: DataFrame) -> None:
    """Raise naming the first failed rule, in report order."""
    for row in sorted(report.collect(), key=lambda r: r["position"]):
        if not row["passed"]:
            raise ValidationError(f"Validation rule '{row['rule']}' failed: {row['violations']} rows")


def quarantine_invalid_reports(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Every row that breaks a rule, with the first rule it breaks."""
    return (select_required(df, spec)
            .withColumn("rule", first_failed_rule(spec))
            .filter(F.col("rule").isNotNull()))


def quarantine_and_count(df: DataFrame, observation: Observation, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """``quarantine_invalid_reports`` that also counts the rows breaking each rule, in the same pass.

    Once the result was written, ``observed_report`` tells the counts.
    """
    rules = rule_columns(spec)
    flagged = select_required(df, spec).withColumn("_broken", F.struct(*[rules[name].alias(name) for name in ROW_RULES]))
    counted = flagged.observe(observation, *[F.count_if(F.col(f"_broken.{name}")).alias(name) for name in ROW_RULES])
    first = F.coalesce(*[F.when(F.col(f"_broken.{name}"), name) for name in ROW_RULES])
    return counted.withColumn("rule", first).filter(F.col("rule").isNotNull()).drop("_broken")


def observed_report(spark: SparkSession, observation: Observation) -> DataFrame:
    """The ``validation_report`` of a batch that ``quarantine_and_count`` went through."""
    counts = {"missing_column": 0, **observation.get}
    return spark.createDataFrame([(i, rule, counts[rule] or 0, not counts[rule]) for i, rule in enumerate(RULE_ORDER, 1)],
                                 "position int, rule string, violations bigint, passed boolean")


def clean_reports(df: DataFrame, spec: StudySpec = DEFAULT_SPEC, extra: Sequence[str] = (),
                  types: Sequence[str] | None = None) -> DataFrame:
    """Clean study rows: valid on every rule and not the sentinel; hour and time bin derived.

    Columns: incidentdetails_id, datetime_pst, severity, x, y, collision_type, hour, time_bin.
    Repeated rows stay. ``types`` selects other collision types than the classes, such as the sentinel alone.
    """
    parsed = parse_local_time(F.col(spec.time_column))
    rules = rule_columns(spec, parsed)
    valid = ~(rules["severity"] | rules["collision_type"] | rules["missing"] | rules["time"]
              | rules["bounds"])
    typ = F.col(spec.type_column)
    hour = F.hour("datetime_pst")
    return (select_required(df, spec, extra=extra)
            .filter(valid & typ.isin(*(types or spec.classes)))
            .select("incidentdetails_id", *extra,
                    parsed.alias("datetime_pst"),
                    F.col(spec.severity_column).alias("severity"),
                    F.col(spec.x_column).alias("x"),
                    F.col(spec.y_column).alias("y"),
                    typ.alias("collision_type"))
            .withColumn("hour", hour)
            .withColumn("time_bin", time_bin(hour, spec.bin_edges, spec.bin_labels)))


def _row_missing(c: Column, is_double: bool) -> Column:
    return _missing_coordinate(c) if is_double else c.isNull()


def audit_table(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Per study column: rows, column count, missing values, type, surplus duplicates, category values.

    Rows are first grouped on all five columns (NULLs equal, NaN equals NaN), which gives the
    duplicate count; every other figure is then a sum over those groups.
    """
    study = select_required(df, spec, keep_id=False)
    columns = list(spec.study_columns)
    types = {f.name: f.dataType.simpleString() for f in study.schema.fields}
    groups = study.groupBy(*columns).agg(F.count("*").alias("n"))
    categories = {spec.severity_column, spec.type_column}
    aggs = [F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("duplicate_rows")]
    for c in columns:
        missing = _row_missing(F.col(c), types[c] in ("double", "float"))
        aggs.append(F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias(f"missing_{c}"))
        if c in categories:
            aggs.append(F.sort_array(F.collect_set(F.col(c))).alias(f"values_{c}"))
    summary = groups.agg(*aggs)
    entries = [F.struct(
        F.lit(c).alias("column_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.lit(len(columns)).alias("columns"),
        F.col(f"missing_{c}").cast("long").alias("missing"),
        F.lit(types[c]).alias("data_type"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
        (F.col(f"values_{c}") if c in categories else F.lit(None).cast("array<string>")).alias("distinct_values"),
    ) for c in columns]
    return summary.select(F.inline(F.array(*entries)))


def duplicate_members(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Every row whose five study columns equal those of at least one other row (all members).

    Repeated keys are found by a pre-aggregated group-by and matched back with a NULL-safe
    semi-join, so no group is ever buffered in one task.
    """
    study = select_required(df, spec)
    columns = list(spec.study_columns)
    repeated = (study.groupBy(*columns).agg(F.count("*").alias("n"))
                .filter(F.col("n") > 1).drop("n"))
    cond = [study[c].eqNullSafe(repeated[c]) for c in columns]
    return study.join(repeated, cond, "left_semi")


def _row_digest(columns: list[str], doubles: set[str]) -> Column:
    """SHA-256 of a row's values, with NaN and -0.0 normalised so equal rows give equal digests."""
    values = []
    for c in columns:
        col = F.col(c)
        if c in doubles:
            col = F.when(F.isnan(col), F.lit("NaN")).otherwise(
                F.when(col == 0, F.lit(0.0)).otherwise(col).cast("string"))
        values.append(col.alias(c))
    return F.sha2(F.to_json(F.struct(*values)), 256)


def duplicate_counts(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Surplus duplicate rows and repeated groups for whole rows, study columns and the record id.

    Whole rows are compared through a SHA-256 digest of all their values, so the shuffle carries
    32 bytes per row instead of the full report text.
    """
    report_cols = [c for c, _ in spec.report_columns if c in df.columns]
    doubles = {f.name for f in df.schema.fields if f.dataType.simpleString() in ("double", "float")}
    scopes = [
        ("all_columns", df.select(_row_digest(report_cols, doubles).alias("k")), ["k"]),
        ("study_columns", df.select(*spec.study_columns), list(spec.study_columns)),
        ("record_id", df.select(spec.id_column), [spec.id_column]),
    ]
    parts = []
    for scope, frame, keys in scopes:
        sizes = frame.groupBy(*keys).agg(F.count("*").alias("n"))
        parts.append(sizes.agg(
            F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("surplus"),
            F.count_if(F.col("n") > 1).alias("groups"),
        ).select(F.lit(scope).alias("scope"), "surplus", "groups"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sentinel_share(df: DataFrame, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Rows whose collision type is exactly the sentinel, and their percentage of all rows."""
    typ = F.col(spec.type_column)
    return (df.agg(F.count("*").alias("total"), F.count_if(typ == spec.sentinel).alias("sentinel_rows"))
            .withColumn("sentinel_percent",
                        F.try_divide(F.col("sentinel_rows") * 100.0, F.col("total").cast("double"))))
