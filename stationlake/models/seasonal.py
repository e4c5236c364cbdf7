"""Per-station seasonal temperature curves: an intercept plus one annual harmonic."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    covar_pop,
    dayofyear,
    expr,
    greatest,
    lit,
    sin,
    sqrt,
    try_divide,
    when,
)

CURVE_TERMS = ("level", "cos_term", "sin_term")
MIN_CALENDAR_DAYS = 30

_DAYS_PER_YEAR = 365.25


def fit_curves(
    days: DataFrame, min_calendar_days: int = MIN_CALENDAR_DAYS
) -> DataFrame:
    """Fit least-squares curves to ``(station, date, tmax)``, in closed form from covariances.

    ``seasonal`` is true if a station has at least ``min_calendar_days`` distinct days of the year.
    Otherwise its curve is constant at its mean.
    """
    angle = _seasonal_angle(col("date"))
    moments = (
        days.withColumns({"c": cos(angle), "s": sin(angle), "y": col("tmax")})
        .withColumn("day_of_year", dayofyear("date"))
        .groupBy("station")
        .agg(
            count("*").alias("days"),
            (_distinct_days_of_year() >= min_calendar_days).alias("seasonal"),
            *(avg(name).alias(name) for name in "csy"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("cc", "cs", "ss", "cy", "sy", "yy")
            ),
        )
    )
    c, s, y, cc, cs, ss, cy, sy, yy = map(col, moments.columns[3:])

    def solve_coefficient(numerator: Column) -> Column:
        return when(
            col("seasonal"), try_divide(numerator, cc * ss - cs * cs)
        ).otherwise(0.0)

    terms = moments.withColumns(
        {
            "cos_term": solve_coefficient(cy * ss - sy * cs),
            "sin_term": solve_coefficient(sy * cc - cy * cs),
        }
    )
    cos_term = col("cos_term")
    sin_term = col("sin_term")
    return terms.select(
        "station",
        "days",
        (y - cos_term * c - sin_term * s).alias("level"),
        cos_term,
        sin_term,
        sqrt(greatest(yy - cos_term * cy - sin_term * sy, lit(0.0))).alias("rmse"),
        "seasonal",
    )


def with_normal(days: DataFrame, curves: DataFrame) -> DataFrame:
    """Add ``normal``, the station's curve evaluated at the row's date, or null if it has no curve."""
    angle = _seasonal_angle(col("date"))
    normal = col("level") + col("cos_term") * cos(angle) + col("sin_term") * sin(angle)
    joined = days.join(curves.select("station", *CURVE_TERMS), "station", "left")
    return joined.withColumn("normal", normal).drop(*CURVE_TERMS)


def _seasonal_angle(date: Column) -> Column:
    return 2 * math.pi * dayofyear(date) / _DAYS_PER_YEAR


def _distinct_days_of_year() -> Column:
    """Count distinct days exactly with a 366-bit bitmap, avoiding a ``count_distinct`` shuffle."""
    bitmask = "shiftleft(1L, day_of_year % 64)"
    bit_counts = (
        f"bit_count(bit_or(if(day_of_year div 64 = {word}, {bitmask}, 0)))"
        for word in range(6)
    )
    return expr(" + ".join(bit_counts))
