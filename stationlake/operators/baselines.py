"""Mean maximum temperature per calendar day and calendar month.

Baselines are represented as *totals*: the count and sum of readings per series, month and day.
Totals are additive, so the monthly, smoothed and refreshed baselines can all be derived from them
without rescanning history.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    dayofyear,
    explode,
    lit,
    make_date,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from stationlake.functions.dates import date_parts, days_of_month
from stationlake.functions.units import TMAX
from stationlake.operators.days import repartition_by_station, filter_valid_readings
from stationlake.schemas import BY_STATION

_LEAP_YEAR = 2000
_CALENDAR_DAYS = 366


def baseline_totals(
    observations: DataFrame,
    keys: Sequence[str] = BY_STATION,
    per: Sequence[str] = ("month", "day"),
) -> DataFrame:
    """Compute ``tmax_count`` and ``tmax_sum`` over all years, per series and calendar day or month."""
    return (
        filter_valid_readings(observations, TMAX)
        .groupBy(*keys, *per)
        .agg(count("*").alias("tmax_count"), F.sum("value_c").alias("tmax_sum"))
    )


def aggregate_totals(
    partial_totals: DataFrame, keys: Sequence[str] = BY_STATION
) -> DataFrame:
    """Sum daily summaries, or the unioned totals of several loads or series, into baseline totals."""
    return (
        partial_totals.filter(col("tmax_count") > 0)
        .groupBy(*keys, "month", "day")
        .agg(
            F.sum("tmax_count").alias("tmax_count"), F.sum("tmax_sum").alias("tmax_sum")
        )
    )


def daily_baseline(totals: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Return ``readings`` and ``daily_mean`` per series, month and day; 29 February is separate."""
    mean = col("tmax_sum") / col("tmax_count")
    return totals.select(
        *keys,
        "month",
        "day",
        col("tmax_count").alias("readings"),
        mean.alias("daily_mean"),
    )


def monthly_baseline(totals: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Return ``readings`` and ``monthly_mean`` per series and month, weighted by reading count."""
    return totals.groupBy(*keys, "month").agg(
        F.sum("tmax_count").alias("readings"), _pooled_mean().alias("monthly_mean")
    )


def calendar_means(totals: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Return ``daily_mean`` and ``monthly_mean`` for days 1 to 31 of every month that has history.

    Scoring against this table takes one join instead of two, and reduces skew by spreading a
    high-volume station over 366 join keys instead of 12.
    """
    day_mean_entry = struct("day", col("tmax_sum") / col("tmax_count"))
    months = totals.groupBy(*keys, "month").agg(
        map_from_entries(collect_list(day_mean_entry)).alias("by_day"),
        _pooled_mean().alias("monthly_mean"),
    )
    days = months.withColumn("day", explode(days_of_month()))
    daily_mean = try_element_at("by_day", col("day"))
    return days.select(
        *keys, "month", "day", daily_mean.alias("daily_mean"), "monthly_mean"
    )


def baseline_mean_columns(
    sum_col: str, count_col: str, keys: Sequence[str] = BY_STATION
) -> dict[str, Column]:
    """Build window expressions for ``daily_mean`` and ``monthly_mean`` over daily summaries.

    Both share one window, so history is scanned once with no self-join. A window partition holds
    at most 31 rows per year.
    """
    month_window = Window.partitionBy(*keys, "month").orderBy("day")
    frames = {
        "daily_mean": month_window.rangeBetween(Window.currentRow, Window.currentRow),
        "monthly_mean": month_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return {
        name: try_divide(F.sum(sum_col).over(frame), F.sum(count_col).over(frame))
        for name, frame in frames.items()
    }


def with_baseline_means(days: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Add each day's baselines, which cover all years and include the day itself."""
    return days.withColumns(baseline_mean_columns("tmax_sum", "tmax_count", keys))


def smoothed_daily_baseline(totals: DataFrame, half_width: int = 7) -> DataFrame:
    """Smooth each calendar day over ``half_width`` days on either side, wrapping at year end."""
    if not 0 <= half_width < _CALENDAR_DAYS // 2:
        raise ValueError(f"half_width must be from 0 to 182, not {half_width}")
    day_idx = dayofyear(make_date(lit(_LEAP_YEAR), "month", "day")) - 1
    window_indices = explode(sequence(day_idx - half_width, day_idx + half_width))
    pooled = (
        repartition_by_station(totals)
        .withColumn("place", window_indices)
        .groupBy("station", pmod("place", lit(_CALENDAR_DAYS)).alias("place"))
        .agg(
            F.sum("tmax_count").alias("readings"), _pooled_mean().alias("smoothed_mean")
        )
    )
    calendar_day = date_add(lit(date(_LEAP_YEAR, 1, 1)), col("place"))
    return pooled.withColumns(date_parts(calendar_day)).select(
        "station", "month", "day", "readings", "smoothed_mean"
    )


def _pooled_mean() -> Column:
    return F.sum("tmax_sum") / F.sum("tmax_count")
