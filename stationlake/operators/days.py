"""Aggregate long-format observations to one row per series and date.

This step removes data skew. Map-side aggregation reduces a station's rows, including duplicates,
to one summary per date. Downstream per-station sorts and windows therefore process at most
366 rows per year of history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from stationlake.functions.dates import date_parts, make_date_or_null
from stationlake.functions.numbers import is_finite
from stationlake.functions.units import (
    PRCP,
    PUBLISHED_ELEMENTS,
    TMAX,
    WET_DAY_TENTHS_MM,
    is_plausible,
    millimetres_from_tenths,
    element_value,
)
from stationlake.schemas import BY_STATION


def with_date(observations: DataFrame) -> DataFrame:
    """Add ``date``, which is null if year, month and day do not form a valid date."""
    return observations.withColumn("date", make_date_or_null())


def filter_valid_readings(observations: DataFrame, *elements: str) -> DataFrame:
    """Keep rows with a valid date and finite value for ``elements`` (default: any non-null element)."""
    element_filter = (
        col("element").isin(*elements) if elements else col("element").isNotNull()
    )
    finite_df = observations.filter(element_filter & is_finite(col("value_c")))
    return with_date(finite_df).filter(col("date").isNotNull())


def summarise_days(
    observations: DataFrame,
    elements: Sequence[str] = PUBLISHED_ELEMENTS,
    keys: Sequence[str] = BY_STATION,
) -> DataFrame:
    """Pivot readings to one row per series and date that has any of ``elements``.

    ``tmax``, ``tmin`` and ``prcp`` are daily means. Each has ``_sum`` and ``_count`` columns so
    that summaries can be re-aggregated and baselines still weight every reading equally.
    ``tmax_low`` is the value used to flag the day, and ``windspeed`` is the first finite wind
    speed, ordered by element and value.
    """
    agg_exprs = [F.min(element_value(TMAX)).alias("tmax_low")]
    for element in PUBLISHED_ELEMENTS:
        agg_exprs.append(F.sum(element_value(element)).alias(f"{element.lower()}_sum"))
        agg_exprs.append(
            count(element_value(element)).alias(f"{element.lower()}_count")
        )
    if "windspeed" in observations.columns:
        wind_struct = struct("element", "value_c", "windspeed")
        agg_exprs.append(
            F.min(when(is_finite(col("windspeed")), wind_struct)).alias("first_wind")
        )
    readings = filter_valid_readings(observations, *elements)
    return _with_day_values(readings.groupBy("date", *keys).agg(*agg_exprs))


def pool_days(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up daily summaries to coarser ``keys``, equivalent to aggregating the raw readings."""
    sum_cols = [name for name in daily_df.columns if name.endswith(("_sum", "_count"))]
    min_cols = [name for name in daily_df.columns if name in ("tmax_low", "first_wind")]
    rollup_df = daily_df.groupBy("date", *keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        *(F.min(name).alias(name) for name in min_cols),
    )
    return _with_day_values(rollup_df)


def tmax_days(observations: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Return daily summaries of maximum temperature only."""
    return summarise_days(observations, [TMAX], keys)


def plausible_tmax_days(observations: DataFrame) -> DataFrame:
    """Return ``station``, ``date`` and ``tmax`` using only physically plausible readings."""
    plausible_df = observations.filter(is_plausible(col("value_c")))
    return tmax_days(plausible_df).select("station", "date", "tmax")


def rain_days(observations: DataFrame) -> DataFrame:
    """Return mean ``prcp_mm`` and a ``wet`` flag per station and date, ignoring negative readings."""
    valid_df = filter_valid_readings(observations, PRCP).filter(col("value_c") >= 0)
    return valid_df.groupBy("station", "date").agg(
        millimetres_from_tenths(avg("value_c")).alias("prcp_mm"),
        (F.max("value_c") >= WET_DAY_TENTHS_MM).alias("wet"),
    )


def repartition_by_station(daily_df: DataFrame) -> DataFrame:
    """Repartition daily summaries so later per-station windows and aggregations avoid a shuffle."""
    return daily_df.repartition("station")


def value_at_day_offset(column: str, offset: int) -> Column:
    """Return the station's ``column`` value ``offset`` days ahead, or null across a date gap."""
    station_window = Window.partitionBy("station").orderBy("date")
    is_contiguous = lead("date", offset).over(station_window) == date_add(
        "date", offset
    )
    return when(is_contiguous, lead(column, offset).over(station_window))


def _with_day_values(summaries: DataFrame) -> DataFrame:
    element_cols = [element.lower() for element in PUBLISHED_ELEMENTS]
    means = {name: try_divide(f"{name}_sum", f"{name}_count") for name in element_cols}
    windspeed = (
        col("first_wind.windspeed") if "first_wind" in summaries.columns else lit(None)
    )
    return summaries.withColumns(
        {**date_parts("date"), **means, "windspeed": windspeed.cast("double")}
    )
