"""Element codes, unit conversions and plausible value ranges."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

TMAX = "TMAX"
TMIN = "TMIN"
TAVG = "TAVG"
PRCP = "PRCP"

# Elements measured in degrees, and the elements that get a column in the daily table.
TEMPERATURE_ELEMENTS = (TMAX, TMIN, TAVG)
PUBLISHED_ELEMENTS = (TMAX, TMIN, PRCP)

# Just beyond the lowest and highest air temperatures on record, in degrees Celsius.
PLAUSIBLE_RANGE_C = (-90.0, 60.0)

# Precipitation is stored in tenths of a millimeter; a wet day has at least 1 mm.
WET_DAY_TENTHS_MM = 10


def scale_archive_value(element: Column, value: Column) -> Column:
    """Convert temperatures from tenths to degrees Celsius; other elements keep archive units."""
    return when(element.isin(*TEMPERATURE_ELEMENTS), value / 10.0).otherwise(
        value.cast("double")
    )


def celsius_from_tenths_fahrenheit(value: Column) -> Column:
    """Convert tenths of a degree Fahrenheit to degrees Celsius."""
    return (value / 10 - 32) * 5 / 9


def millimetres_from_tenths(tenths: Column) -> Column:
    """Convert tenths of a millimeter to millimeters."""
    return tenths / 10


def is_plausible(
    celsius: Column, bounds: tuple[float, float] = PLAUSIBLE_RANGE_C
) -> Column:
    """Check whether a temperature is within the bounds, inclusive."""
    return celsius.between(*bounds)


def element_value(element: str) -> Column:
    """Return ``value_c`` for rows that match ``element``, else null."""
    return when(col("element") == element, col("value_c"))
