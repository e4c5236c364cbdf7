"""Strict numeric parsing and comparisons that are robust to floating-point error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

ROUNDING_DECIMALS = 9

_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinity. Plain comparisons allow Parquet filter pushdown."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate into a mean."""
    return when(is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces; null for anything else."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_truncated_integer(text: Column) -> Column:
    """Parse a decimal, truncating toward zero (``07``, ``7.0``, ``7.5`` give 7); null if invalid."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double").try_cast("int"))


def round_float_noise(value: Column) -> Column:
    """Round off the least significant digits of a mean, which depend on summation order."""
    return F.round(value, ROUNDING_DECIMALS)


def clamp(value: Column, limit: float) -> Column:
    """Clamp a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
