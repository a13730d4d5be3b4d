"""Event-time parsing and time helpers, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted spelling of an event time after trimming: a calendar date,
# optionally 'T' or one space and HH:mm:ss with a 1-9 digit fraction,
# optionally 'Z' or an offset +HH:mm / -HH:mm.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?$"
_DATE_LENGTH = len("yyyy-MM-dd")


def trim_space(c: Column) -> Column:
    """Remove surrounding white space (space, tab, new line, CR, FF, VT)."""
    return F.btrim(c, F.lit(" \t\n\r\f\v"))


def parse_event_time(c: Column) -> Column:
    """Text to a UTC timestamp, NULL unless the text names a valid instant.

    The shape is checked first, so loose forms the plain cast would take are
    refused.  A missing zone means UTC, whatever the session zone, because a
    'Z' is appended before the cast; offsets are converted to UTC.  The cast
    itself rejects impossible calendar dates and times, and keeps
    microseconds, dropping further fraction digits.
    """
    text = trim_space(c)
    # Of texts with that shape, only those with an offset have a sign six characters before their end and a clock.
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    zoned = (F.when(F.length(text) == _DATE_LENGTH, F.concat(text, F.lit("T00:00:00Z")))
             .when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))))
    return F.when(text.rlike(EVENT_TIME_PATTERN), zoned.try_cast("timestamp"))


def time_shape(c: Column) -> Column:
    """The shape of a time text: every ASCII digit becomes '9'."""
    return F.regexp_replace(c, "[0-9]", "9")


def utc_date(c: Column) -> Column:
    """UTC calendar date of a timestamp (sessions are pinned to UTC)."""
    return F.to_date(c)


def week_start(c: Column) -> Column:
    """Monday of the UTC week holding the timestamp or date."""
    return F.date_trunc("week", c).cast("date")


def seconds_between(later: Column, earlier: Column) -> Column:
    """later minus earlier in seconds, with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
