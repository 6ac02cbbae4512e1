"""Feature tables for clustering and classification, and the fitted scalers they depend on.

A scaler is fitted with one aggregate (mean and population std per column) and applied as literal
column arithmetic, so applying it to held-out rows never looks at them while fitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.features import class_index, flag, hour_cos, hour_sin, indicator_name
from crashlens.spec import DEFAULT_SPEC, StudySpec


@dataclass(frozen=True)
class Scaler:
    """Z-score parameters per column: mean and population std (a zero std scales to 0.0)."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def column(self, name: str, source: Column | None = None) -> Column:
        i = self.columns.index(name)
        v = F.col(name) if source is None else source
        if not self.stds[i]:
            return F.when(v.isNotNull(), F.lit(0.0))
        return (v - F.lit(self.means[i])) / F.lit(self.stds[i])

    def transform(self, df: DataFrame, suffix: str = "_scaled") -> DataFrame:
        return df.withColumns({f"{c}{suffix}": self.column(c) for c in self.columns})

    def as_rows(self) -> list[tuple[str, float, float]]:
        return list(zip(self.columns, self.means, self.stds))


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit means and population stds in one aggregate pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")), F.stddev_pop(F.col(c).cast("double"))]
    row = df.agg(*aggs).first()
    means = tuple(float(row[2 * i]) if row[2 * i] is not None else 0.0 for i in range(len(columns)))
    stds = tuple(float(row[2 * i + 1]) if row[2 * i + 1] is not None else 0.0 for i in range(len(columns)))
    return Scaler(tuple(columns), means, stds)


def scaler_table(spark: SparkSession, scaler: Scaler) -> DataFrame:
    """A fitted scaler as rows of ``feature``, ``mean`` and ``std``."""
    return spark.createDataFrame(scaler.as_rows(), "feature string, mean double, std double")


def load_scaler(table: DataFrame) -> Scaler:
    """Read a ``scaler_table`` (one row per feature) back."""
    rows = sorted(table.select("feature", "mean", "std").collect())
    return Scaler(*(tuple(column) for column in zip(*rows)))


def standardize(df: DataFrame, columns: Sequence[str] = ("x", "y"), scaler: Scaler | None = None
                ) -> tuple[DataFrame, Scaler]:
    """Add ``<column>_scaled`` columns, fitting the scaler on ``df`` unless one is given."""
    scaler = scaler or fit_scaler(df, columns)
    return scaler.transform(df), scaler


def cyclic_hour(df: DataFrame, hour: str = "hour") -> DataFrame:
    """Add sine and cosine of the hour on the 24-hour circle."""
    return df.withColumns({"hour_sin": hour_sin(F.col(hour)), "hour_cos": hour_cos(F.col(hour))})


def one_hot_fixed(df: DataFrame, column: str = "severity", values: Sequence[str] = DEFAULT_SPEC.severities,
                  prefix: str = "SEVERITY") -> DataFrame:
    """0/1 columns over a declared value order, named ``PREFIX_VALUE`` in upper case.

    Every column exists even when its value never occurs.
    """
    return df.withColumns({f"{prefix}_{v.upper()}": flag(F.col(column), v) for v in values})


def observed_values(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-null values of a category column (a domain-sized result)."""
    return sorted(r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().collect())


def one_hot_observed(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Replace each category column with 0/1 columns for the values that occur, sorted, none dropped.

    ``columns`` pairs a source column with the prefix of its flags; flags are named
    ``prefix_value`` in lower case with non-alphanumerics as underscores.
    """
    out = df
    for column, prefix in columns:
        values = observed_values(df, column)
        flags = {indicator_name(prefix, v): flag(F.col(column), v) for v in values}
        position = out.columns.index(column)
        kept = [c for c in out.columns if c != column]
        ordered = kept[:position] + list(flags) + kept[position:]
        out = out.withColumns(flags).select(*ordered)
    return out


def select_by_prefix(columns: Sequence[str], names: Sequence[str]) -> list[str]:
    """Columns equal to a name or starting with ``name_`` (case-insensitive), in table order."""
    wanted = [n.lower() for n in names]
    return [c for c in columns if any(c.lower() == n or c.lower().startswith(n + "_") for n in wanted)]


def year_column(df: DataFrame, time: str = "datetime_pst") -> DataFrame:
    return df.withColumn("year", F.year(time).cast("int"))


def scaled_year(df: DataFrame, time: str = "datetime_pst", scaler: Scaler | None = None
                ) -> tuple[DataFrame, Scaler]:
    """Calendar year and its z-score (population std; 0.0 when every row has the same year)."""
    with_year = year_column(df, time)
    scaler = scaler or fit_scaler(with_year, ["year"])
    return with_year.withColumn("year_scaled", scaler.column("year")), scaler


CLUSTER_FEATURES = ("x_scaled", "y_scaled", "hour_sin", "hour_cos",
                    "severity_property", "severity_injury", "severity_fatal")


def cluster_features(clean: DataFrame, include_year: bool = False, spec: StudySpec = DEFAULT_SPEC,
                     keep: Sequence[str] = ("incidentdetails_id",), coordinates: Scaler | None = None
                     ) -> tuple[DataFrame, dict[str, Scaler]]:
    """The k-means features per clean row and the fitted scalers.

    Scaled x and y, hour sine and cosine, severity flags in declared order and, optionally, the
    scaled year; ``features`` holds them as one array. Collision type is not a feature. ``coordinates`` is the
    scaler of an earlier fit; without it, one is fitted to these rows.
    """
    coords = coordinates or fit_scaler(clean, ["x", "y"])
    scalers = {"coordinates": coords}
    cols = {
        "x_scaled": coords.column("x"),
        "y_scaled": coords.column("y"),
        "hour_sin": hour_sin(F.col("hour")),
        "hour_cos": hour_cos(F.col("hour")),
    }
    for value in spec.severities:
        cols[f"severity_{value.lower()}"] = flag(F.col("severity"), value)
    names = list(CLUSTER_FEATURES)
    if include_year:
        year = fit_scaler(year_column(clean), ["year"])
        scalers["year"] = year
        cols["year_scaled"] = year.column("year", F.year("datetime_pst"))
        names.append("year_scaled")
    table = clean.select(*keep, *[cols[n].alias(n) for n in names])
    return table.withColumn("features", F.array(*names)), scalers


CLASSIFIER_INPUTS = ("x", "y", "hour_sin", "hour_cos", "severity_fatal", "severity_injury", "severity_property")


def classification_rows(clean: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                        keep: Sequence[str] = ("incidentdetails_id",)) -> DataFrame:
    """The classifiers' feature table: unscaled coordinates, cyclic hour, severity flags and label.

    Severity flags are in alphabetical order; the label is the class index in declared order.
    """
    return clean.select(
        *keep,
        F.col("x"), F.col("y"),
        hour_sin(F.col("hour")).alias("hour_sin"), hour_cos(F.col("hour")).alias("hour_cos"),
        *[flag(F.col("severity"), v).alias(f"severity_{v.lower()}") for v in sorted(spec.severities)],
        class_index(F.col("collision_type"), spec.classes).alias("label"),
    )
