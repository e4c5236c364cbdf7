"""Queries for the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.units import PUBLISHED_ELEMENTS
from stationlake.operators import daily_table, dashboard, live
from stationlake.operators.days import filter_valid_readings, summarise_days, tmax_days
from stationlake.plans.daily_flow import publish_history
from stationlake.plans.dashboard_refresh import refresh_dashboard
from stationlake.queries._inputs import load_station_totals
from stationlake.queries.daily_table import COMBINE_DAILY_SQL, combine_daily
from stationlake.queries.live import SCORE_LIVE_SQL, prepare_live
from stationlake.queries.readings import READINGS_SQL
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import new_scratch_path

SHOWN_YEAR, SHOWN_MONTH = 2024, 2


def dashboard_refresh(
    spark: SparkSession, data_dir: str, year: int = SHOWN_YEAR, month: int = SHOWN_MONTH
) -> DataFrame:
    """Publish the daily table, write all dashboard datasets and return the period's rows."""
    root = new_scratch_path(spark, "dashboard")
    publish_result = publish_history(
        read_table(spark, data_dir, "observations"),
        read_table(spark, data_dir, "live_payloads"),
        f"{root}/daily_table",
    )
    return refresh_dashboard(
        spark, publish_result.path, f"{root}/datasets", year, month
    )["period"]


DASHBOARD_REFRESH_SQL = f"""
SELECT * FROM ({COMBINE_DAILY_SQL}) WHERE year = {SHOWN_YEAR} AND month = {SHOWN_MONTH}
"""


def filter_period(
    spark: SparkSession,
    data_dir: str,
    year: int = SHOWN_YEAR,
    month: int = dashboard.WHOLE_YEAR,
) -> DataFrame:
    """Filter the daily table to one period, with flags computed from the full history."""
    return dashboard.in_period(combine_daily(spark, data_dir), year, month)


FILTER_PERIOD_SQL = f"SELECT * FROM ({COMBINE_DAILY_SQL}) WHERE year = {SHOWN_YEAR}"


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest live temperature and its daily flag."""
    latest_df = dashboard.latest_reading(
        prepare_live(spark, data_dir), tie_break="request_id"
    )
    scored_df = live.score(latest_df, load_station_totals(spark, data_dir))
    return scored_df.select("station", "date", "value_c", "daily_flag")


LATEST_READING_SQL = f"""
SELECT station, date, value_c, daily_flag FROM ({SCORE_LIVE_SQL})
QUALIFY row_number() OVER (PARTITION BY station ORDER BY date DESC, request_id DESC) = 1
"""


def available_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily table's years in order without building the table."""
    history_df = filter_valid_readings(
        read_table(spark, data_dir, "observations"), *PUBLISHED_ELEMENTS
    )
    combined_df = history_df.unionByName(
        prepare_live(spark, data_dir), allowMissingColumns=True
    )
    return dashboard.available_years(combined_df)


AVAILABLE_YEARS_SQL = f"""
SELECT year, (row_number() OVER (ORDER BY year))::INT AS position,
       count(DISTINCT station) AS stations
FROM ({COMBINE_DAILY_SQL}) GROUP BY year
"""


def temperature_series(
    spark: SparkSession,
    data_dir: str,
    year: int = SHOWN_YEAR,
    month: int = dashboard.WHOLE_YEAR,
) -> DataFrame:
    """Unpivot a period's maximum and minimum temperatures into one chart series."""
    return dashboard.temperature_series(
        _build_unflagged_period(spark, data_dir, year, month)
    )


TEMPERATURE_SERIES_SQL = f"""
SELECT station, date, unnest(['TMAX', 'TMIN']) AS type, unnest([tmax, tmin]) AS temperature
FROM ({COMBINE_DAILY_SQL}) WHERE year = {SHOWN_YEAR}
"""


def precipitation_series(
    spark: SparkSession,
    data_dir: str,
    year: int = SHOWN_YEAR,
    month: int = dashboard.WHOLE_YEAR,
) -> DataFrame:
    """Return a period's daily precipitation as a chart series."""
    return dashboard.precipitation_series(
        _build_unflagged_period(spark, data_dir, year, month)
    )


PRECIPITATION_SERIES_SQL = f"""
SELECT station, date, prcp, prcp / 10 AS prcp_mm
FROM ({COMBINE_DAILY_SQL}) WHERE year = {SHOWN_YEAR}
"""


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Below, Average and Above rows per station and selectable period."""
    days_df = tmax_days(read_table(spark, data_dir, "observations"))
    days_df = days_df.drop("tmax", "tmin", "prcp", "windspeed")
    return dashboard.flag_counts(
        daily_table.combine_days(days_df, prepare_live(spark, data_dir))
    )


FLAG_COUNTS_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY station, year, month
                              ORDER BY flag_count DESC, daily_flag))::INT AS position
FROM (SELECT station, year, coalesce(month, 0) AS month, daily_flag, count(*) AS flag_count
      FROM ({COMBINE_DAILY_SQL}) AS days WHERE daily_flag IS NOT NULL
      GROUP BY station, year, daily_flag, ROLLUP (days.month))
"""


def temperature_overview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's temperature history to the chart width, preserving extremes."""
    return dashboard.temperature_overview(read_table(spark, data_dir, "observations"))


TEMPERATURE_OVERVIEW_SERIES_SQL = f"""
WITH days AS (
    SELECT station, element AS type, date, avg(value_c) AS temperature
    FROM ({READINGS_SQL}) WHERE element IN ('TMAX', 'TMIN') GROUP BY ALL),
spans AS (SELECT station, min(date) AS opens, max(date) AS closes FROM days GROUP BY station)
SELECT station, type, (700 * (date - opens) // (closes - opens + 1))::INT AS bucket,
       min(date) AS first_date, count(*) AS days, min(temperature) AS low, max(temperature) AS high
FROM days JOIN spans USING (station) GROUP BY ALL
"""


def _build_unflagged_period(
    spark: SparkSession, data_dir: str, year: int, month: int
) -> DataFrame:
    """Build a period's daily rows without flags.

    Only flags depend on other periods, so omitting them allows filter pushdown to the scan.
    """
    history_df = dashboard.in_period(
        read_table(spark, data_dir, "observations"), year, month
    )
    live_df = dashboard.in_period(prepare_live(spark, data_dir), year, month)
    return daily_table.append_live(summarise_days(history_df), live_df)
