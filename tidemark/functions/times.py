"""Time parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value) -> Column:
    """A date, datetime or text as a TIMESTAMP_NTZ constant, whatever zone the machine is in."""
    return F.lit(str(value)).cast("timestamp_ntz")


def _epoch_ntz() -> Column:
    return wall_clock("1970-01-01 00:00:00")


# ISO-8601 date-time with optional seconds, fraction and zone designator.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def epoch_seconds_to_ntz(seconds) -> Column:
    """UTC wall-clock time ``seconds`` after the epoch, as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", seconds, _epoch_ntz())


def epoch_seconds_to_date(seconds) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def iso_to_utc_ntz(text) -> Column:
    """Parse an ISO-8601 date-time; an offset is converted to UTC, none means UTC.

    Returns NULL for anything that is not an ISO-8601 date-time. The result is
    the UTC wall-clock time without zone.
    """
    s = F.trim(text)
    valid = s.rlike(ISO_DATETIME)
    zoned = F.when(s.rlike(_HAS_ZONE), s).otherwise(F.concat(s, F.lit("Z")))
    micros = F.unix_micros(F.try_to_timestamp(zoned))
    return F.when(valid, F.timestamp_add("MICROSECOND", micros, _epoch_ntz()))


def parse_ntz(text, fmt: str) -> Column:
    """Parse wall-clock text in a fixed format to TIMESTAMP_NTZ; NULL when it does not fit."""
    return F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz")


def month_of(ts) -> Column:
    """First day of the month of a date or timestamp, as DATE."""
    return F.trunc(ts.cast("date") if isinstance(ts, Column) else F.col(ts).cast("date"), "month")


def week_of(d) -> Column:
    """Monday on or before a date, as DATE."""
    return F.trunc(d.cast("date") if isinstance(d, Column) else F.col(d).cast("date"), "week")
