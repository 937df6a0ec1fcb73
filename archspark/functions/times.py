"""Column expressions for the time texts found in listings, indexes and catalogs.

All parsing is built-in Spark SQL (``try_to_timestamp`` with explicit formats),
so it stays inside whole-stage code generation.  Results are
``timestamp_ntz`` holding UTC wall-clock time; the session zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted ISO-8601 forms: extended with seconds and an optional fraction,
# extended to the minute, compact to the second, and date only; each may end
# in 'Z' or a '+HH:MM' / '-HH:MM' offset, which is converted to UTC.
ISO_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][XXX]",
    "yyyy-MM-dd'T'HH:mm[XXX]",
    "yyyyMMdd'T'HHmmss[XXX]",
    "yyyy-MM-dd[XXX]",
)

ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"
COMPACT_Z = "yyyyMMdd'T'HHmmss'Z'"


def iso_utc(col: Column) -> Column:
    """Parse mixed ISO text to a UTC ``timestamp_ntz``; NULL when unparsable."""
    s = F.trim(col)
    parsed = F.coalesce(*[F.try_to_timestamp(s, F.lit(fmt)) for fmt in ISO_FORMATS])
    return parsed.cast("timestamp_ntz")


def listing_time(col: Column) -> Column:
    """Parse a listing mtime such as ``2024-09-15T00:00:59.5000000000``.

    The fraction is truncated to microseconds; a trailing ``Z`` is optional.
    """
    s = F.regexp_replace(F.trim(col), r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6})\d+", "$1")
    return iso_utc(s)


def format_iso(col: Column, style: str = "extended") -> Column:
    """Format a UTC timestamp as ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYYMMDDTHHMMSSZ``."""
    return F.date_format(col, ISO_Z if style == "extended" else COMPACT_Z)


def days_in_year(year: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))


def make_utc(year: Column, month: Column, day: Column, hour: Column,
             minute: Column, second: Column) -> Column:
    """A timestamp from parts, NULL for impossible values.

    Spark would accept year 0 and roll second 60 forward, so both are guarded.
    """
    ok = ((year >= 1) & (year <= 9999) & hour.between(0, 23) & minute.between(0, 59)
          & second.between(0, 59))
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(ok, ts)


def from_day_of_year(year: Column, doy: Column, hour: Column, minute: Column,
                     second: Column) -> Column:
    """Timestamp from a year and a 1-based day of year; out-of-range days give NULL."""
    ok = (doy >= 1) & (doy <= days_in_year(year))
    jan1 = make_utc(year, F.lit(1), F.lit(1), hour, minute, second)
    return F.when(ok, F.timestamp_add("DAY", doy - 1, jan1))
