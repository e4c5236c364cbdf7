"""Parsing of fixed-width archive lines: a header, then one slot per day of the month."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, rpad, substring, when

from stationlake.functions.numbers import parse_integer

# Record layout. Header fields are (1-based start position, width). Each day then has a slot
# containing a value followed by measurement, quality and source flags.
STATION_FIELD = (1, 11)
YEAR_FIELD = (12, 4)
MONTH_FIELD = (16, 2)
ELEMENT_FIELD = (18, 4)
SLOTS_START = 22
SLOTS = 31
SLOT_WIDTH = 8
VALUE_WIDTH = 5
MISSING_VALUE = "-9999"
TRACE_MARK = "T"


def header_fields(line: Column) -> dict[str, Column]:
    """Extract ``station``, ``year``, ``month`` and ``element``; malformed numbers become null."""
    return {
        "station": substring(line, *STATION_FIELD),
        "year": parse_integer(substring(line, *YEAR_FIELD)),
        "month": parse_integer(substring(line, *MONTH_FIELD)),
        "element": substring(line, *ELEMENT_FIELD),
    }


def extract_slots(line: Column, width: int = VALUE_WIDTH) -> Column:
    """Extract the first ``width`` characters of all 31 slots, padding short lines with spaces.

    Uses a single regex pass, since a ``substring`` per slot would rescan from the start each time.
    """
    length = SLOTS * SLOT_WIDTH
    slots = rpad(substring(line, SLOTS_START, length), length, " ")
    return regexp_extract_all(
        slots, lit(f"(?s)(.{{{width}}}).{{{SLOT_WIDTH - width}}}")
    )


def slot_value(text: Column) -> Column:
    """Parse a slot's value in archive units; null if missing or malformed."""
    return when(text != MISSING_VALUE, parse_integer(text))
