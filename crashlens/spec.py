"""The study definition: column roles, closed domains, the sentinel, the study box and the bins.

Every operator takes a ``StudySpec`` so that a table with other names or domains can be analysed
without touching the code. ``DEFAULT_SPEC`` describes the ring-road incident reports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The five study columns, in their declared order.
STUDY_COLUMNS = ("DATETIME_PST", "SEVERITY", "X", "Y", "COLLISION_TYPE")

# Severity domain, in declared order (the clustering features use this order).
SEVERITIES = ("Property", "Injury", "Fatal")

# Collision classes in label order 0..6, and the label meaning "no type stated".
COLLISION_CLASSES = (
    "Angle Impact",
    "Head-On",
    "Hit Object",
    "Multiple",
    "Rear-End",
    "Self-Accident",
    "Side Swipe",
)
SENTINEL = "No Collision Stated"

# Study box: longitude and latitude bounds, both inclusive.
X_BOUNDS = (120.96, 121.08)
Y_BOUNDS = (14.51, 14.68)

# Time-of-day bins: left-closed hour edges and their labels.
TIME_BIN_EDGES = (0, 6, 12, 18, 24)
TIME_BIN_LABELS = ("Night (0-6)", "Morning (6-12)", "Afternoon (12-18)", "Evening (18-24)")

# All 26 columns of a raw report and their Spark types.
REPORT_COLUMNS = (
    ("INCIDENTDETAILS_ID", "string"),
    ("LOCATION_TEXT", "string"),
    ("ROAD", "string"),
    ("WEATHER", "string"),
    ("LIGHT", "string"),
    ("DESC", "string"),
    ("REPORTING_AGENCY", "string"),
    ("MAIN_CAUSE", "string"),
    ("DATE_UTC", "string"),
    ("TIME_UTC", "string"),
    ("ADDRESS", "string"),
    ("killed_driver", "int"),
    ("killed_passenger", "int"),
    ("killed_pedestrian", "int"),
    ("killed_uncategorized", "int"),
    ("killed_total", "int"),
    ("injured_driver", "int"),
    ("injured_passenger", "int"),
    ("injured_pedestrian", "int"),
    ("injured_uncategorized", "int"),
    ("injured_total", "int"),
    ("DATETIME_PST", "string"),
    ("SEVERITY", "string"),
    ("X", "double"),
    ("Y", "double"),
    ("COLLISION_TYPE", "string"),
)


@dataclass(frozen=True)
class StudySpec:
    """Names, domains and bounds that define a clean study row."""

    id_column: str = "INCIDENTDETAILS_ID"
    time_column: str = "DATETIME_PST"
    severity_column: str = "SEVERITY"
    x_column: str = "X"
    y_column: str = "Y"
    type_column: str = "COLLISION_TYPE"
    severities: tuple[str, ...] = SEVERITIES
    classes: tuple[str, ...] = COLLISION_CLASSES
    sentinel: str = SENTINEL
    x_bounds: tuple[float, float] = X_BOUNDS
    y_bounds: tuple[float, float] = Y_BOUNDS
    bin_edges: tuple[int, ...] = TIME_BIN_EDGES
    bin_labels: tuple[str, ...] = TIME_BIN_LABELS
    report_columns: tuple[tuple[str, str], ...] = field(default=REPORT_COLUMNS)

    @property
    def study_columns(self) -> tuple[str, ...]:
        return (self.time_column, self.severity_column, self.x_column, self.y_column, self.type_column)

    @property
    def allowed_types(self) -> tuple[str, ...]:
        """Collision-type values that pass validation: the classes and the sentinel."""
        return (*self.classes, self.sentinel)


DEFAULT_SPEC = StudySpec()
