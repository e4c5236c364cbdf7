"""Dashboard datasets derived from the daily table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, desc, floor, row_number

from stationlake.functions.units import TMAX, TMIN, millimetres_from_tenths
from stationlake.operators.days import filter_valid_readings
from stationlake.operators.frames import last_per_key, with_annual_rollup_rows
from stationlake.operators.live import LIVE_SOURCE
from stationlake.schemas import BY_STATION

WHOLE_YEAR = 0
CHART_COLUMNS = 700


def in_period(df: DataFrame, year: int, month: int = WHOLE_YEAR) -> DataFrame:
    """Filter to one month, or to the whole year if ``month`` is 0."""
    if not WHOLE_YEAR <= month <= 12:
        raise ValueError(f"month must be from 0 to 12, not {month}")
    year_df = df.filter(col("year") == year)
    return year_df if month == WHOLE_YEAR else year_df.filter(col("month") == month)


def latest_reading(
    daily_df: DataFrame, keys: Sequence[str] = BY_STATION, tie_break: str = "value_c"
) -> DataFrame:
    """Return the latest live row per series by local time; ties go to the highest ``tie_break``."""
    live_df = daily_df.filter(col("source") == LIVE_SOURCE)
    return last_per_key(live_df, keys, ["date", tie_break]).filter(
        col("date").isNotNull()
    )


def available_years(daily_df: DataFrame) -> DataFrame:
    """Return each available year with its sort position and station count.

    The unpartitioned window is safe because its input has only one row per year.
    """
    station_years = (
        daily_df.select("year", "station").filter(col("year").isNotNull()).distinct()
    )
    years = station_years.groupBy("year").agg(count("*").alias("stations"))
    position = row_number().over(Window.orderBy("year"))
    return years.select("year", position.alias("position"), "stations")


def temperature_series(
    daily_df: DataFrame, keys: Sequence[str] = BY_STATION
) -> DataFrame:
    """Unpivot ``tmax`` and ``tmin`` into one row per ``type``, keeping null temperatures."""
    value_cols = [col(element.lower()).alias(element) for element in (TMAX, TMIN)]
    return daily_df.unpivot([*keys, "date"], value_cols, "type", "temperature")


def precipitation_series(
    daily_df: DataFrame, keys: Sequence[str] = BY_STATION
) -> DataFrame:
    """Return each row's precipitation in tenths of a millimetre (as stored) and in millimetres."""
    return daily_df.select(
        *keys, "date", "prcp", millimetres_from_tenths(col("prcp")).alias("prcp_mm")
    )


def flag_counts(daily_df: DataFrame, keys: Sequence[str] = BY_STATION) -> DataFrame:
    """Count rows per daily flag for each month and year (month 0), ranked by descending count."""
    period_keys = [*keys, "year", "month"]
    monthly_counts = daily_df.groupBy(*period_keys, "daily_flag").agg(
        count("daily_flag").alias("flag_count")
    )
    counts = (
        with_annual_rollup_rows(
            monthly_counts.filter(col("flag_count") > 0).repartition(*keys, "year")
        )
        .groupBy(*period_keys, "daily_flag")
        .agg(F.sum("flag_count").alias("flag_count"))
    )
    rank_window = Window.partitionBy(*period_keys).orderBy(
        desc("flag_count"), "daily_flag"
    )
    return counts.withColumn("position", row_number().over(rank_window))


def temperature_overview(
    observations: DataFrame, num_buckets: int = CHART_COLUMNS
) -> DataFrame:
    """Downsample each station's history for charting, keeping the min and max per time bucket."""
    daily_df = (
        filter_valid_readings(observations, TMAX, TMIN)
        .groupBy("station", col("element").alias("type"), "date")
        .agg(avg("value_c").alias("temperature"))
    )
    station_window = Window.partitionBy("station")
    first_date = F.min("date").over(station_window)
    last_date = F.max("date").over(station_window)
    elapsed_days = datediff("date", first_date).cast("bigint")
    bucket = floor(
        elapsed_days * num_buckets / (datediff(last_date, first_date) + 1)
    ).cast("int")
    return (
        daily_df.withColumn("bucket", bucket)
        .groupBy("station", "type", "bucket")
        .agg(
            F.min("date").alias("first_date"),
            count("*").alias("days"),
            F.min("temperature").alias("low"),
            F.max("temperature").alias("high"),
        )
    )
