"""Anomaly flags that classify values as Below, Average or Above a baseline."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from stationlake.functions.numbers import ROUNDING_DECIMALS

# Flag labels, and the maximum deviation from the mean (in degrees) that counts as Average.
BELOW = "Below"
AVERAGE = "Average"
ABOVE = "Above"
THRESHOLD_C = 3.0

_TIE_TOLERANCE = 0.5 * 10**-ROUNDING_DECIMALS


def classify(value: Column, mean: Column, threshold: float = THRESHOLD_C) -> Column:
    """Label a value by whether it is more than ``threshold`` from the mean; null if either is null.

    A difference that equals the threshold to nine decimal places counts as Average, so the label
    does not depend on floating-point summation order.
    """
    difference = value - mean
    limit = threshold + _TIE_TOLERANCE
    return (
        when(difference <= -limit, BELOW)
        .when(difference >= limit, ABOVE)
        .when(difference.isNotNull(), AVERAGE)
    )


def baseline_flags(value: Column, threshold: float = THRESHOLD_C) -> dict[str, Column]:
    """Classify a value against the ``daily_mean`` and ``monthly_mean`` columns."""
    return {
        "daily_flag": classify(value, col("daily_mean"), threshold),
        "monthly_flag": classify(value, col("monthly_mean"), threshold),
    }
