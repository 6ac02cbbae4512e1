"""Exploration jobs over clean incident rows, with reference SQL for each result.

Clean rows are the reports that pass every validation rule and carry one of the seven collision
classes (``operators.quality.clean_reports``). Repeated rows stay, as filed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.names import full_name
from crashlens.operators import descriptive, features, quality, spatial, weighting
from crashlens.plans.reports_sql import CLEAN_REPORTS_CTE, FIRST_RULE
from crashlens.session import new_table_path, shared_dir
from crashlens.sources.tables import read_reports
from crashlens.spec import DEFAULT_SPEC


def clean_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.clean_reports(read_reports(spark, base_dir))


def prepare_exploration(spark: SparkSession, base_dir: str, output_root: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Validate the batch, quarantine failing rows, write the clean study table and return it.

    The validation report is counted while the quarantine is written. With ``strict`` the batch then fails on the
    first broken rule, before any row reaches the study table.
    """
    raw = read_reports(spark, base_dir)
    root = output_root or shared_dir(spark)
    observation = Observation("validation")
    quality.quarantine_and_count(raw, observation).write.parquet(new_table_path(root, "quarantine"))
    report = quality.observed_report(spark, observation)
    report.write.parquet(new_table_path(root, "validation_report"))
    if strict:
        quality.enforce_validation(report)
    clean_path = new_table_path(root, "clean_reports")
    quality.clean_reports(raw).write.parquet(clean_path)
    return spark.read.parquet(clean_path)


PREPARE_EXPLORATION_SQL = f"WITH {CLEAN_REPORTS_CTE} SELECT * FROM clean"


def column_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extremes of event time, hour and both coordinates over clean rows."""
    return descriptive.column_ranges(clean_rows(spark, base_dir))


COLUMN_RANGES_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT min(datetime_pst) AS min_time, max(datetime_pst) AS max_time, min(hour) AS min_hour, max(hour) AS max_hour,
       min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y FROM clean"""


def frequency_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows per collision type with percentage of the total, largest first."""
    return descriptive.frequency_table(clean_rows(spark, base_dir))


_FREQUENCIES = """freq AS (SELECT collision_type, count(*) AS count FROM clean GROUP BY collision_type)"""

FREQUENCY_TABLE_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_FREQUENCIES}
SELECT CAST(row_number() OVER (ORDER BY count DESC, collision_type) AS INTEGER) AS rank, collision_type, count,
       100.0 * count / sum(count) OVER () AS percentage FROM freq ORDER BY rank"""


def frequency_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median, mode, spread and range of the collision-type counts."""
    return descriptive.frequency_statistics(descriptive.frequency_table(clean_rows(spark, base_dir)))


FREQUENCY_STATISTICS_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_FREQUENCIES},
modes AS (SELECT count AS value, count(*) AS times FROM freq GROUP BY count)
SELECT avg(count) AS mean, quantile_cont(count, 0.5) AS median,
       (SELECT value FROM modes ORDER BY times DESC, value LIMIT 1) AS mode,
       stddev_samp(count) AS std, min(count) AS min, max(count) AS max, max(count) - min(count) AS range,
       quantile_cont(count, 0.75) - quantile_cont(count, 0.25) AS iqr FROM freq"""


def coordinate_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, exact median, std, extremes, range and IQR of longitude and latitude."""
    return descriptive.coordinate_statistics(clean_rows(spark, base_dir))


COORDINATE_STATISTICS_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT 'X' AS axis, count(x) AS count, avg(x) AS mean, quantile_cont(x, 0.5) AS median, stddev_samp(x) AS std,
       min(x) AS min, max(x) AS max, max(x) - min(x) AS range, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM clean
UNION ALL
SELECT 'Y', count(y), avg(y), quantile_cont(y, 0.5), stddev_samp(y), min(y), max(y), max(y) - min(y),
       quantile_cont(y, 0.75) - quantile_cont(y, 0.25) FROM clean"""


def coordinate_statistics_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count, mean and extremes with approximate quartiles, for inputs too large to sort."""
    return descriptive.coordinate_statistics_approx(clean_rows(spark, base_dir))


def coordinate_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation between longitude and latitude."""
    return descriptive.coordinate_correlation(clean_rows(spark, base_dir))


COORDINATE_CORRELATION_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
            ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r FROM clean"""


def densest_grid_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fullest cell of a 30 x 30 equal-width grid over the coordinates' extent."""
    return spatial.densest_grid_cell(clean_rows(spark, base_dir), bins=30)


DENSEST_GRID_CELL_SQL = f"""WITH {CLEAN_REPORTS_CTE},
ext AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS x0,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS x1,
               CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END AS y0,
               CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END AS y1 FROM clean),
g AS (SELECT x, y, x0, x1, y0, y1,
             least(greatest(CAST(floor((x - x0) / (x1 - x0) * 30) AS INTEGER), 0), 29) AS gx,
             least(greatest(CAST(floor((y - y0) / (y1 - y0) * 30) AS INTEGER), 0), 29) AS gy FROM clean, ext),
d AS (SELECT *, CASE WHEN gx > 0 AND x < x0 + gx * (x1 - x0) / 30 THEN gx - 1 ELSE gx END AS dx,
                CASE WHEN gy > 0 AND y < y0 + gy * (y1 - y0) / 30 THEN gy - 1 ELSE gy END AS dy FROM g),
c AS (SELECT CASE WHEN dx < 29 AND x >= x0 + (dx + 1) * (x1 - x0) / 30 THEN dx + 1 ELSE dx END AS ix,
             CASE WHEN dy < 29 AND y >= y0 + (dy + 1) * (y1 - y0) / 30 THEN dy + 1 ELSE dy END AS iy,
             x0, x1, y0, y1 FROM d),
best AS (SELECT ix, iy, any_value(x0) AS x0, any_value(x1) AS x1, any_value(y0) AS y0, any_value(y1) AS y1,
                count(*) AS count FROM c GROUP BY ix, iy ORDER BY count DESC, ix, iy LIMIT 1)
SELECT count, ((x0 + ix * (x1 - x0) / 30) + (x0 + (ix + 1) * (x1 - x0) / 30)) / 2 AS x_center,
       ((y0 + iy * (y1 - y0) / 30) + (y0 + (iy + 1) * (y1 - y0) / 30)) / 2 AS y_center,
       x0 + ix * (x1 - x0) / 30 AS x_min, x0 + (ix + 1) * (x1 - x0) / 30 AS x_max,
       y0 + iy * (y1 - y0) / 30 AS y_min, y0 + (iy + 1) * (y1 - y0) / 30 AS y_max FROM best"""


def hexbin_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per hexagonal cell, 45 cells across the coordinates' extent, with log10 counts."""
    return spatial.hexbin_density(clean_rows(spark, base_dir), gridsize=45)


HEXBIN_DENSITY_SQL = f"""WITH {CLEAN_REPORTS_CTE},
e0 AS (SELECT min(x) AS a0, max(x) AS a1, min(y) AS b0, max(y) AS b1 FROM clean),
e1 AS (SELECT CASE WHEN a0 = a1 THEN a0 - 0.5 ELSE a0 END AS a0, CASE WHEN a0 = a1 THEN a1 + 0.5 ELSE a1 END AS a1,
              CASE WHEN b0 = b1 THEN b0 - 0.5 ELSE b0 END AS b0, CASE WHEN b0 = b1 THEN b1 + 0.5 ELSE b1 END AS b1 FROM e0),
ext AS (SELECT a0 - 1e-9 * (a1 - a0) AS x0, a1 + 1e-9 * (a1 - a0) AS x1,
               b0 - 1e-9 * (b1 - b0) AS y0, b1 + 1e-9 * (b1 - b0) AS y1 FROM e1),
uv AS (SELECT (x - x0) / ((x1 - x0) / 45) AS u, (y - y0) / ((y1 - y0) / 25) AS v,
              x0, y0, (x1 - x0) / 45 AS sx, (y1 - y0) / 25 AS sy FROM clean, ext),
lat AS (SELECT *, round_even(u, 0) AS ai, round_even(v, 0) AS aj, floor(u) AS bi, floor(v) AS bj FROM uv),
pick AS (SELECT *, ((u - ai) * (u - ai) + 3 * (v - aj) * (v - aj))
                   < ((u - bi - 0.5) * (u - bi - 0.5) + 3 * (v - bj - 0.5) * (v - bj - 0.5)) AS use_a FROM lat),
cells AS (SELECT CASE WHEN use_a THEN 'A' ELSE 'B' END AS lattice,
                 CAST(CASE WHEN use_a THEN ai ELSE bi END AS INTEGER) AS i,
                 CAST(CASE WHEN use_a THEN aj ELSE bj END AS INTEGER) AS j,
                 any_value(x0) AS x0, any_value(y0) AS y0, any_value(sx) AS sx, any_value(sy) AS sy, count(*) AS count
          FROM pick GROUP BY 1, 2, 3)
SELECT lattice, i, j, x0 + (i + CASE WHEN lattice = 'B' THEN 0.5 ELSE 0.0 END) * sx AS center_x,
       y0 + (j + CASE WHEN lattice = 'B' THEN 0.5 ELSE 0.0 END) * sy AS center_y, count, log10(count) AS log_count
FROM cells"""


def hour_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, extremes and quartiles of the hour per collision type."""
    return descriptive.hour_statistics(clean_rows(spark, base_dir))


HOUR_STATISTICS_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT collision_type, count(hour) AS count, avg(hour) AS mean, stddev_samp(hour) AS std, min(hour) AS min,
       quantile_cont(hour, 0.25) AS q1, quantile_cont(hour, 0.5) AS median, quantile_cont(hour, 0.75) AS q3,
       max(hour) AS max FROM clean GROUP BY collision_type"""


def modal_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent hour per collision type, the earliest on ties."""
    return descriptive.modal_hour(clean_rows(spark, base_dir))


MODAL_HOUR_SQL = f"""WITH {CLEAN_REPORTS_CTE},
h AS (SELECT collision_type, hour, count(*) AS rows FROM clean GROUP BY ALL)
SELECT collision_type, hour AS modal_hour, rows FROM (
  SELECT *, row_number() OVER (PARTITION BY collision_type ORDER BY rows DESC, hour) AS rn FROM h) WHERE rn = 1"""


def circular_mean_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean hour on the 24-hour circle per collision type."""
    return descriptive.circular_mean_hour(clean_rows(spark, base_dir))


CIRCULAR_MEAN_HOUR_SQL = f"""WITH {CLEAN_REPORTS_CTE},
m AS (SELECT collision_type, atan2(avg(sin(2 * pi() * hour / 24)), avg(cos(2 * pi() * hour / 24))) * 24 / (2 * pi()) AS raw
      FROM clean GROUP BY collision_type),
w AS (SELECT collision_type, ((raw % 24) + 24) % 24 AS h FROM m)
SELECT collision_type, CASE WHEN 24 - h < 1e-9 THEN 0.0 ELSE h END AS mean_hour FROM w"""


def time_bin_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-type percentage of clean rows in each of the four time-of-day bins."""
    return descriptive.time_bin_shares(clean_rows(spark, base_dir))


_BINS = "(VALUES " + ", ".join(f"('{b}')" for b in DEFAULT_SPEC.bin_labels) + ") AS b(time_bin)"
_SEVERITIES = "(VALUES " + ", ".join(f"('{s}')" for s in DEFAULT_SPEC.severities) + ") AS s(severity)"
_CLASSES = "(VALUES " + ", ".join(f"('{c}')" for c in DEFAULT_SPEC.classes) + ") AS c(collision_type)"

TIME_BIN_SHARES_SQL = f"""WITH {CLEAN_REPORTS_CTE},
types AS (SELECT DISTINCT collision_type FROM clean),
grid AS (SELECT collision_type, time_bin FROM types, {_BINS}),
counts AS (SELECT collision_type, time_bin, count(*) AS n FROM clean GROUP BY ALL),
cells AS (SELECT g.collision_type, g.time_bin, coalesce(n, 0) AS count FROM grid g LEFT JOIN counts USING (collision_type, time_bin))
SELECT collision_type, time_bin, count, 100.0 * count / sum(count) OVER (PARTITION BY collision_type) AS percentage FROM cells"""


def severity_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within-type percentage of clean rows at each severity."""
    return descriptive.severity_shares(clean_rows(spark, base_dir))


_SEVERITY_CELLS = f"""types AS (SELECT DISTINCT collision_type FROM clean),
grid AS (SELECT collision_type, severity FROM types, {_SEVERITIES}),
counts AS (SELECT collision_type, severity, count(*) AS n FROM clean GROUP BY ALL),
cells AS (SELECT g.collision_type, g.severity, coalesce(n, 0) AS count FROM grid g LEFT JOIN counts USING (collision_type, severity)),
shares AS (SELECT collision_type, severity, count,
                  100.0 * count / sum(count) OVER (PARTITION BY collision_type) AS percentage FROM cells)"""

SEVERITY_SHARES_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_SEVERITY_CELLS}
SELECT collision_type, severity, count, percentage FROM shares"""


def hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean rows on the full 24-hour by seven-class grid, zero-filled."""
    return descriptive.hourly_counts(clean_rows(spark, base_dir))


_HOURLY_CELLS = f"""hgrid AS (SELECT CAST(h.hour AS INTEGER) AS hour, collision_type FROM range(24) AS h(hour), {_CLASSES}),
hcounts AS (SELECT hour, collision_type, count(*) AS n FROM clean GROUP BY ALL),
hourly AS (SELECT g.hour, g.collision_type, coalesce(n, 0) AS count FROM hgrid g LEFT JOIN hcounts USING (hour, collision_type))"""

HOURLY_COUNTS_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_HOURLY_CELLS}
SELECT hour, collision_type, count FROM hourly"""


def hourly_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each type's clean rows in each hour; NULL for a type with no rows."""
    return descriptive.hourly_shares(descriptive.hourly_counts(clean_rows(spark, base_dir)))


HOURLY_SHARES_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_HOURLY_CELLS}
SELECT hour, collision_type, CASE WHEN sum(count) OVER (PARTITION BY collision_type) = 0 THEN NULL
       ELSE 100.0 * count / sum(count) OVER (PARTITION BY collision_type) END AS share FROM hourly"""


def hourly_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between every pair of collision types' 24-hour count profiles."""
    return descriptive.hourly_correlations(descriptive.hourly_counts(clean_rows(spark, base_dir)))


_PAIR_R = ("CASE WHEN stddev_samp(a.count) = 0 OR stddev_samp(b.count) = 0 THEN NULL "
           "ELSE covar_samp(a.count, b.count) / (stddev_samp(a.count) * stddev_samp(b.count)) END")

HOURLY_CORRELATIONS_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_HOURLY_CELLS}
SELECT a.collision_type AS type_a, b.collision_type AS type_b, {_PAIR_R} AS r
FROM hourly a JOIN hourly b USING (hour) GROUP BY 1, 2"""


def severity_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson r between severity count vectors across the occurring collision types."""
    return descriptive.severity_correlations(descriptive.severity_shares(clean_rows(spark, base_dir)))


SEVERITY_CORRELATIONS_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_SEVERITY_CELLS}
SELECT a.severity AS severity_a, b.severity AS severity_b, {_PAIR_R} AS r
FROM shares a JOIN shares b USING (collision_type) GROUP BY 1, 2"""


def ranked_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Collision types ranked by count overall and by share within each severity."""
    return descriptive.ranked_shares(clean_rows(spark, base_dir))


RANKED_SHARES_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_SEVERITY_CELLS},
totals AS (SELECT collision_type, CAST(row_number() OVER (ORDER BY sum(count), collision_type) AS INTEGER) AS type_rank
           FROM shares GROUP BY collision_type)
SELECT severity, collision_type, percentage AS share,
       CAST(row_number() OVER (PARTITION BY severity ORDER BY percentage, collision_type) AS INTEGER) AS rank_in_severity,
       type_rank FROM shares JOIN totals USING (collision_type)"""


def severity_collision_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence between severity and collision type."""
    cells = descriptive.contingency_cells(clean_rows(spark, base_dir), "severity", "collision_type")
    return descriptive.chi_square_summary(cells, "severity", "collision_type")


def chi_square_sql(cells_cte: str, row: str, col: str) -> str:
    """Reference SQL of the chi-square summary over a ``cells(row, col, observed)`` CTE.

    The p-value uses the closed form for even degrees of freedom, exp(-h) * sum_{{i<dof/2}} h^i/i!
    with h = chi2/2, in log space; odd degrees of freedom give NULL here.
    """
    return f"""{cells_cte},
e AS (SELECT *, sum(observed) OVER (PARTITION BY {row}) * 1.0 * sum(observed) OVER (PARTITION BY {col})
                / sum(observed) OVER () AS expected FROM cells),
stat AS (SELECT sum((observed - expected) * (observed - expected) / expected) AS chi2,
                CAST((count(DISTINCT {row}) - 1) * (count(DISTINCT {col}) - 1) AS INTEGER) AS dof,
                min(expected) AS min_expected, count(*) FILTER (WHERE expected < 5) AS cells_below_5 FROM e),
terms AS (SELECT i, CASE WHEN i = 0 THEN 0.0 ELSE i * ln(chi2 / 2) END - lgamma(i + 1) AS t
          FROM stat, range(0, CAST(dof / 2 AS BIGINT)) AS r(i)),
lse AS (SELECT max(t) + ln(sum(exp(t - (SELECT max(t) FROM terms)))) AS l FROM terms),
logp AS (SELECT CASE WHEN dof = 0 OR chi2 <= 0 THEN 0.0 WHEN dof % 2 = 0 THEN -chi2 / 2 + (SELECT l FROM lse) END AS lp
         FROM stat)
SELECT chi2, dof, exp(lp) AS p_value, lp / ln(10) AS log10_p, min_expected, cells_below_5 FROM stat, logp"""


SEVERITY_COLLISION_CHI_SQUARE_SQL = f"""WITH {CLEAN_REPORTS_CTE}, """ + chi_square_sql(
    """sv AS (SELECT DISTINCT severity FROM clean), ty AS (SELECT DISTINCT collision_type FROM clean),
obs AS (SELECT severity, collision_type, count(*) AS n FROM clean GROUP BY ALL),
cells AS (SELECT severity, collision_type, coalesce(n, 0) AS observed FROM sv CROSS JOIN ty
          LEFT JOIN obs USING (severity, collision_type))""", "severity", "collision_type")


def time_bin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hour and six-hour time-of-day bin of every clean row."""
    return clean_rows(spark, base_dir).select("incidentdetails_id", "hour", "time_bin")


TIME_BIN_SQL = f"WITH {CLEAN_REPORTS_CTE} SELECT incidentdetails_id, hour, time_bin FROM clean"


def cyclic_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sine and cosine of every clean row's hour on the 24-hour circle."""
    return features.cyclic_hour(clean_rows(spark, base_dir)).select("incidentdetails_id", "hour", "hour_sin", "hour_cos")


CYCLIC_HOUR_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT incidentdetails_id, hour, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos FROM clean"""


def one_hot_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Severity flags of every clean row over the declared order Property, Injury, Fatal."""
    flagged = features.one_hot_fixed(clean_rows(spark, base_dir))
    return flagged.select("incidentdetails_id", "SEVERITY_PROPERTY", "SEVERITY_INJURY", "SEVERITY_FATAL")


ONE_HOT_FIXED_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT incidentdetails_id, CASE WHEN severity = 'Property' THEN 1.0 ELSE 0.0 END AS SEVERITY_PROPERTY,
       CASE WHEN severity = 'Injury' THEN 1.0 ELSE 0.0 END AS SEVERITY_INJURY,
       CASE WHEN severity = 'Fatal' THEN 1.0 ELSE 0.0 END AS SEVERITY_FATAL FROM clean"""


def _one_hot_input(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = features.cyclic_hour(clean_rows(spark, base_dir))
    return clean.select("incidentdetails_id", "x", "y", "hour", "hour_sin", "hour_cos", "collision_type", "severity")


def one_hot_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classification rows with collision type and severity replaced by flags of the observed values."""
    return features.one_hot_observed(_one_hot_input(spark, base_dir),
                                     [("collision_type", "collision_type"), ("severity", "severity")])


def _flag_sql(column: str, values) -> str:
    from crashlens.functions.features import indicator_name
    return ", ".join(f"CASE WHEN {column} = '{v}' THEN 1.0 ELSE 0.0 END AS {indicator_name(column, v)}"
                     for v in values)


ONE_HOT_OBSERVED_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT incidentdetails_id, x, y, hour, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       {_flag_sql('collision_type', sorted(DEFAULT_SPEC.classes))},
       {_flag_sql('severity', sorted(DEFAULT_SPEC.severities))} FROM clean"""


def select_by_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature columns then target columns of the one-hot table, picked by name or ``name_`` prefix."""
    table = one_hot_observed(spark, base_dir)
    picked = (features.select_by_prefix(table.columns, ["X", "Y", "HOUR_SIN", "HOUR_COS", "SEVERITY"])
              + features.select_by_prefix(table.columns, ["COLLISION_TYPE"]))
    return table.select(*picked)


SELECT_BY_PREFIX_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT x, y, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       {_flag_sql('severity', sorted(DEFAULT_SPEC.severities))},
       {_flag_sql('collision_type', sorted(DEFAULT_SPEC.classes))} FROM clean"""


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longitude and latitude z-scored with mean and population std of all clean rows."""
    scaled, _ = features.standardize(clean_rows(spark, base_dir), ["x", "y"])
    return scaled.select("incidentdetails_id", "x", "y", "x_scaled", "y_scaled")


STANDARDIZE_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT incidentdetails_id, x, y,
       CASE WHEN stddev_pop(x) OVER () = 0 THEN 0.0 ELSE (x - avg(x) OVER ()) / stddev_pop(x) OVER () END AS x_scaled,
       CASE WHEN stddev_pop(y) OVER () = 0 THEN 0.0 ELSE (y - avg(y) OVER ()) / stddev_pop(y) OVER () END AS y_scaled
FROM clean"""


def scaled_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event year of every clean row and its z-score."""
    scaled, _ = features.scaled_year(clean_rows(spark, base_dir))
    return scaled.select("incidentdetails_id", "year", "year_scaled")


SCALED_YEAR_SQL = f"""WITH {CLEAN_REPORTS_CTE}, yr AS (SELECT incidentdetails_id, CAST(year(datetime_pst) AS INTEGER) AS year FROM clean)
SELECT incidentdetails_id, year,
       CASE WHEN stddev_pop(year) OVER () = 0 THEN 0.0 ELSE (year - avg(year) OVER ()) / stddev_pop(year) OVER () END
       AS year_scaled FROM yr"""


def cluster_features(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """The seven k-means features of every clean row (scalers fitted on all clean rows).

    The scalers are written as the table ``feature_scalers``, so that later rows can be scaled alike.
    """
    table, scalers = features.cluster_features(clean_rows(spark, base_dir))
    rows = [row for scaler in scalers.values() for row in scaler.as_rows()]
    spark.createDataFrame(rows, "feature string, mean double, std double").coalesce(1).write.parquet(
        new_table_path(output_root or shared_dir(spark), "feature_scalers"))
    return table


_CLUSTER_FEATURES = f"""feat AS (SELECT incidentdetails_id,
       CASE WHEN stddev_pop(x) OVER () = 0 THEN 0.0 ELSE (x - avg(x) OVER ()) / stddev_pop(x) OVER () END AS x_scaled,
       CASE WHEN stddev_pop(y) OVER () = 0 THEN 0.0 ELSE (y - avg(y) OVER ()) / stddev_pop(y) OVER () END AS y_scaled,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       CASE WHEN severity = 'Property' THEN 1.0 ELSE 0.0 END AS severity_property,
       CASE WHEN severity = 'Injury' THEN 1.0 ELSE 0.0 END AS severity_injury,
       CASE WHEN severity = 'Fatal' THEN 1.0 ELSE 0.0 END AS severity_fatal FROM clean)"""

CLUSTER_FEATURES_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_CLUSTER_FEATURES}
SELECT *, [x_scaled, y_scaled, hour_sin, hour_cos, severity_property, severity_injury, severity_fatal] AS features
FROM feat"""


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count, mean, sample std and extremes of each clustering feature."""
    table, _ = features.cluster_features(clean_rows(spark, base_dir))
    return features_summary(table, features.CLUSTER_FEATURES)


def features_summary(table: DataFrame, names) -> DataFrame:
    aggs = []
    for n in names:
        c = F.col(n)
        aggs += [F.count_if(c.isNull()).alias(f"{n}__missing"), F.avg(c).alias(f"{n}__mean"),
                 F.stddev_samp(c).alias(f"{n}__std"), F.min(c).alias(f"{n}__min"), F.max(c).alias(f"{n}__max")]
    rows = [F.struct(F.lit(n).alias("feature"), *[F.col(f"{n}__{m}").alias(m)
                                                   for m in ("missing", "mean", "std", "min", "max")])
            for n in names]
    return table.agg(*aggs).select(F.inline(F.array(*rows)))


FEATURE_SUMMARY_SQL = f"""WITH {CLEAN_REPORTS_CTE}, {_CLUSTER_FEATURES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{n}' AS feature, count(*) FILTER (WHERE {n} IS NULL) AS missing, avg({n}) AS mean, "
    f"stddev_samp({n}) AS std, min({n}) AS min, max({n}) AS max FROM feat" for n in features.CLUSTER_FEATURES)


def prepare_classification(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Quarantine failing reports, write the classifiers' feature table and return it."""
    raw = read_reports(spark, base_dir)
    root = output_root or shared_dir(spark)
    quality.quarantine_invalid_reports(raw).write.parquet(new_table_path(root, "quarantine"))
    path = new_table_path(root, "classification_rows")
    features.classification_rows(quality.clean_reports(raw)).write.parquet(path)
    return spark.read.parquet(path)


_CLASS_LABEL = "CASE collision_type " + " ".join(
    f"WHEN '{c}' THEN {i}" for i, c in enumerate(DEFAULT_SPEC.classes)) + " END"

PREPARE_CLASSIFICATION_SQL = f"""WITH {CLEAN_REPORTS_CTE}
SELECT incidentdetails_id, x, y, sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       {_flag_sql('severity', sorted(DEFAULT_SPEC.severities))}, CAST({_CLASS_LABEL} AS INTEGER) AS label FROM clean"""


def representative_shares(spark: SparkSession, base_dir: str, output_root: str | None = None) -> DataFrame:
    """Collision-type shares in which reports that state a type stand for similar ones that state none.

    Similar are those of one severity, hour and agency. How many reports no other one represents is written to the
    table ``representation``.
    """
    root = output_root or shared_dir(spark)
    reports = quality.clean_reports(read_reports(spark, base_dir), extra=["REPORTING_AGENCY"], types=DEFAULT_SPEC.allowed_types)
    named = reports.withColumn("agency", full_name(F.col("REPORTING_AGENCY")))
    path = new_table_path(root, "weighted_counts")
    weighting.weighted_counts(named, ["severity", "hour", "agency"]).write.parquet(path)
    weighted = spark.read.parquet(path)
    weighting.representation(weighted).write.parquet(new_table_path(root, "representation"))
    return weighting.representative_shares(weighted)


_AGENCY = r"""nullif(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    trim(regexp_replace(upper(REPORTING_AGENCY), '[ \t\r\n]+', ' ', 'g')),
    '(^| )AVE\.?$', '\1AVENUE'), '(^| )AVE\.? ', '\1AVENUE ', 'g'), '(^| )RD\.?$', '\1ROAD'), '(^| )RD\.? ', '\1ROAD ', 'g'), '')"""

REPRESENTATIVE_SHARES_SQL = f"""WITH {CLEAN_REPORTS_CTE},
valid AS (
  SELECT SEVERITY AS severity, hour(parsed_time) AS hour, {_AGENCY} AS agency, COLLISION_TYPE AS type,
    COLLISION_TYPE <> '{DEFAULT_SPEC.sentinel}' AS stated
  FROM parsed_reports WHERE ({FIRST_RULE}) IS NULL),
weighed AS (
  SELECT *, count(*) OVER alike / count(*) FILTER (stated) OVER alike AS weight
  FROM valid WINDOW alike AS (PARTITION BY severity, hour, agency))
SELECT type AS collision_type, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS percentage,
  sum(weight) AS weighted_count, 100 * sum(weight) / sum(sum(weight)) OVER () AS weighted_percentage
FROM weighed WHERE stated GROUP BY type"""
