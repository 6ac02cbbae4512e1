"""Names typed by hand, brought to one spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole words that are written out.
ABBREVIATIONS = {"AVE": "AVENUE", "RD": "ROAD"}


def tidy_name(name: Column) -> Column:
    """Upper case, single spaces, none at either end; NULL when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.upper(name), r"[ \t\r\n]+", " ")), F.lit(""))


def full_name(name: Column) -> Column:
    """A tidy name with its abbreviations written out, with or without their full stop."""
    out = tidy_name(name)
    for short, long in ABBREVIATIONS.items():
        out = F.regexp_replace(out, rf"(?<![^ ]){short}\.?(?![^ ])", long)
    return out
