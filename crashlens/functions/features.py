"""Hour, time-bin, cyclic and one-hot feature expressions."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_bin(hour: Column, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Label whole hours by left-closed bins ``[edges[i], edges[i+1])``; other values give NULL.

    A literal hour-to-label map keeps ``hour`` referenced once, so an inlined hour expression
    is not repeated once per bin.
    """
    pairs = []
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        for h in range(int(low), int(high)):
            pairs += [F.lit(h), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), hour.cast("int"))


def hour_angle(hour: Column, period: int = 24) -> Column:
    return hour.cast("double") * F.lit(2 * math.pi / period)


def hour_sin(hour: Column, period: int = 24) -> Column:
    return F.sin(hour_angle(hour, period))


def hour_cos(hour: Column, period: int = 24) -> Column:
    return F.cos(hour_angle(hour, period))


def flag(column: Column, value: str) -> Column:
    """1.0 where the column equals ``value`` (NULL never matches), else 0.0."""
    return F.coalesce((column == F.lit(value)).cast("double"), F.lit(0.0))


def indicator_name(prefix: str, value: str, lower: bool = True) -> str:
    """Column name for a one-hot flag: ``prefix_value``, lower case with non-alphanumerics as ``_``."""
    name = f"{prefix}_{value}"
    return re.sub(r"[^0-9a-z]", "_", name.lower()) if lower else name


def class_index(column: Column, classes: Sequence[str]) -> Column:
    """0-based position of the value in ``classes``; NULL when absent."""
    position = F.array_position(F.array(*[F.lit(c) for c in classes]), column)
    return F.when(position > 0, (position - 1).cast("int"))


def argmax_first(values: Column) -> Column:
    """0-based index of the largest element; the first one wins on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
