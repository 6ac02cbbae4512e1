"""Parse mixed-format local date-time text into ``timestamp_ntz`` with built-in Spark functions.

Accepted shapes (zero padding optional, surrounding spaces ignored):

* ``YYYY-MM-DD HH:MM[:SS]`` or with ``T`` between date and time, optionally followed by a UTC offset
  such as ``+08:00``; an offset is converted to the study's local wall clock (UTC+8), so ``+08:00``
  leaves the wall clock unchanged;
* ``M/D/YYYY H:MM[:SS]`` (24-hour clock) and ``M/D/YYYY h:MM[:SS] AM|PM`` (12-hour clock).

A slash date is read month first; only when that is no valid date is it read day first. Missing
seconds are 0. Anything else (empty text, ``N/A``, impossible dates or clock times) gives ``NULL``;
callers decide whether that fails the batch or sends the row to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Single digits are allowed for all fields but the year.
ISO_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ T]\d{1,2}:\d{1,2}(:\d{1,2})?([+-]\d{2}:\d{2})?$"
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{1,2})(:\d{1,2})?( [AaPp][Mm])?$"
OFFSET_PATTERN = r"[+-]\d{2}:\d{2}$"

# The study's local zone, UTC+8, in minutes.
LOCAL_OFFSET_MINUTES = 480


def _shifted(wall: Column, text: Column, local_offset_minutes: int) -> Column:
    """The local wall clock of a time that was read without its UTC offset; NULL for offsets beyond 18 hours."""
    minutes = F.right(text, F.lit(5))
    offset = F.left(minutes, F.lit(2)).cast("int") * 60 + F.right(minutes, F.lit(2)).cast("int")
    signed = F.when(F.substr(text, F.length(text) - 5, F.lit(1)) == "-", -offset).otherwise(offset)
    return F.when(offset <= 18 * 60, F.timestamp_add("MINUTE", F.lit(local_offset_minutes) - signed, wall))


def _on_24_hours(wall: Column, text: Column) -> Column:
    """A time that was read with the hour of a 12-hour clock, by the AM or PM at the end of its text."""
    half = F.when(F.lower(F.right(text, F.lit(2))) == "pm", 12).otherwise(0)
    hour = F.hour(wall)
    return F.when(hour.between(1, 12), F.timestamp_add("HOUR", hour % 12 + half - hour, wall))


def parse_local_time(text: Column, local_offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """``timestamp_ntz`` on the local wall clock, or NULL when the text is not a valid date-time.

    One pattern tells that a text has an accepted shape, and one cast reads all of its fields. Slash dates are put in
    the order of the others first. The cast never applies a zone, so daylight-saving rules cannot move the clock.
    """
    s = F.trim(text)
    away = F.left(s, F.length(s) - 6).try_cast("timestamp_ntz")
    by_order = [F.regexp_replace(s, SLASH_PATTERN, order).try_cast("timestamp_ntz") for order in ("$3-$1-$2 $4$5", "$3-$2-$1 $4$5")]
    slash = F.coalesce(*by_order)
    return (F.when(s.rlike(ISO_PATTERN), F.when(s.rlike(OFFSET_PATTERN), _shifted(away, s, local_offset_minutes))
                   .otherwise(s.try_cast("timestamp_ntz")))
            .when(s.rlike(SLASH_PATTERN), F.when(s.rlike("[Mm]$"), _on_24_hours(slash, s)).otherwise(slash)))


def unparsed(text: Column, parsed: Column) -> Column:
    """True for non-null text that did not parse."""
    return text.isNotNull() & parsed.isNull()
