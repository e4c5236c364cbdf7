"""Bitmasks that represent sets of days within a month.

Bit ``d`` represents day ``d``. Aggregating to masks shuffles one row per month instead of one per
day, and deduplicates rows on the map side.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bitwise_not,
    call_function,
    length,
    lit,
    shiftleft,
    when,
)


def day_bit(day: Column) -> Column:
    """Return a mask with only the bit for ``day`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), day)


def has_day(mask: Column, day: Column) -> Column:
    """Check whether the mask contains ``day``."""
    return bit_get(mask, day) == 1


def days_before(mask: Column, day: Column) -> Column:
    """Restrict the mask to the days before ``day``."""
    return mask.bitwiseAND(day_bit(day) - 1)


def run_starts(mask: Column) -> Column:
    """Return a mask with the first day of each run of consecutive days."""
    return mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))


def last_day_of(mask: Column) -> Column:
    """Return the latest day in the mask, or null if the mask is empty."""
    return when(mask > 0, length(F.bin(mask)) - 1)
