"""Column expressions for dates, ``timestamp_ntz`` values and time zone conversion."""

import zoneinfo
from datetime import datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    dayofmonth,
    expr,
    lit,
    make_dt_interval,
    sequence,
    split,
    try_reflect,
    unix_micros,
    when,
)

# Time zone for live readings unless the caller or station overrides it.
DEFAULT_ZONE = "America/New_York"

EPOCH = datetime(1970, 1, 1)

# IANA names that Java does not list but Spark accepts.
_ABBREVIATED_ZONES = ("EST", "HST", "MST")

# An IANA alias that neither Java nor Spark recognizes, and its canonical zone.
_LINK, _LINKED_ZONE = "ROC", "Asia/Taipei"

_ISO_TIME = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2})?\z"


def make_date_or_null(
    year: str = "year", month: str = "month", day: str = "day"
) -> Column:
    """Build a Gregorian date from three columns; null if invalid or outside years 1 to 9999."""
    month_start = f"""make_date(if({year} >= 1 AND {year} <= 9999, {year}, NULL),
                          if({month} >= 1 AND {month} <= 12, {month}, NULL), 1)"""
    is_valid_day = (
        f"{day} >= 1 AND ({day} <= 28 OR {day} <= dayofmonth(last_day({month_start})))"
    )
    return expr(f"if({is_valid_day}, date_add({month_start}, {day} - 1), NULL)")


def days_of_month() -> Column:
    """Return an array of the days 1 to 31."""
    return sequence(lit(1), lit(31))


def month_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp for ``withColumns``."""
    return {"year": F.year(date_col), "month": F.month(date_col)}


def date_parts(date_col: Column | str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a date or timestamp for ``withColumns``."""
    return {**month_parts(date_col), "day": dayofmonth(date_col)}


def month_number(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return year * 12 + month - 1


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A naive ``dt`` is assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = (dt - dt.utcoffset()).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM[:SS]`` as ``timestamp_ntz``; null if invalid."""
    return when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))


def utc_to_local(time_utc: Column, zone: Column | str = DEFAULT_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, a zone name or a column of names."""
    resolved_zone = when(lit(zone) == _LINK, _LINKED_ZONE).otherwise(zone)
    return convert_timezone(lit("UTC"), resolved_zone, time_utc)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to UTC ``timestamp_ntz``. A plain cast would use the session zone."""
    seconds = unix_micros(timestamp).cast("decimal(18,0)") / 1_000_000
    return timestamp_literal(EPOCH) + make_dt_interval(secs=seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(18,6)")


def valid_zone_or_null(name: Column) -> Column:
    """Return ``name`` if it exactly matches an IANA time zone that Spark supports, else null."""
    is_iana_zone = array_contains(split(lit(" ".join(iana_zones())), " "), name)
    is_java_zone = try_reflect(lit("java.time.ZoneId"), lit("of"), name).isNotNull()
    return when(
        is_iana_zone & (name.isin(*_ABBREVIATED_ZONES, _LINK) | is_java_zone), name
    )


@cache
def iana_zones() -> tuple[str, ...]:
    """Return the sorted IANA time zone names."""
    return tuple(sorted(zoneinfo.available_timezones()))
