"""Queries for per-station maximum temperature (TMAX) baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.operators import baselines
from stationlake.operators.days import tmax_days
from stationlake.plans.baseline_store import BaselineStore
from stationlake.plans.batches import split_into_calendar_batches
from stationlake.queries._inputs import load_station_totals
from stationlake.queries.readings import TMAX_READINGS_SQL
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import materialize, new_scratch_path


def daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TMAX per station and calendar day across all years."""
    return baselines.daily_baseline(load_station_totals(spark, data_dir))


DAILY_BASELINE_SQL = f"""
SELECT station, month, day, count(*) AS readings, avg(value_c) AS daily_mean
FROM ({TMAX_READINGS_SQL}) GROUP BY station, month, day
"""


def monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TMAX per station and calendar month across all years."""
    totals_df = baselines.baseline_totals(
        read_table(spark, data_dir, "observations"), per=["month"]
    )
    return baselines.monthly_baseline(totals_df)


MONTHLY_BASELINE_SQL = f"""
SELECT station, month, count(*) AS readings, avg(value_c) AS monthly_mean
FROM ({TMAX_READINGS_SQL}) GROUP BY station, month
"""


def attach_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-day's lowest TMAX with the daily and monthly means used to flag it."""
    days_df = baselines.with_baseline_means(
        tmax_days(read_table(spark, data_dir, "observations"))
    )
    return days_df.select("station", "date", "tmax_low", "daily_mean", "monthly_mean")


ATTACH_BASELINES_SQL = f"""
SELECT station, date, min(value_c) AS tmax_low, daily_mean, monthly_mean
FROM ({TMAX_READINGS_SQL}) JOIN ({DAILY_BASELINE_SQL}) USING (station, month, day)
JOIN ({MONTHLY_BASELINE_SQL}) USING (station, month) GROUP BY ALL
"""


def smoothed_daily_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the daily baseline over a +/-7-day window to reduce noise in short histories."""
    return baselines.smoothed_daily_baseline(load_station_totals(spark, data_dir))


SMOOTHED_DAILY_BASELINE_SQL = f"""
WITH shifted AS (
    SELECT station, value_c, dayofyear(make_date(2000, month, day)) + unnest(range(-8, 7)) AS place
    FROM ({TMAX_READINGS_SQL})),
placed AS (SELECT *, DATE '2000-01-01' + ((place + 366) % 366)::INT AS calendar_day FROM shifted)
SELECT station, month(calendar_day)::INT AS month, day(calendar_day)::INT AS day,
       count(*) AS readings, avg(value_c) AS smoothed_mean
FROM placed GROUP BY station, calendar_day
"""


def incremental_baseline_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yearly load batches into the stored baselines and return each batch's changed rows."""
    observations_df = read_table(spark, data_dir, "observations")
    store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    changes_df = store.daily()
    for batch_start, batch_df in split_into_calendar_batches(
        observations_df, "loaded_at", months=12
    ):
        store.fold_in(batch_start.year, batch_df)
        batch_changes_df = store.daily().filter(col("batch") == batch_start.year)
        changes_df = changes_df.unionByName(
            materialize(batch_changes_df, "baseline-changes")
        )
    return changes_df.select(
        "batch",
        "station",
        "month",
        "day",
        col("tmax_count").alias("readings"),
        "daily_mean",
    )


INCREMENTAL_BASELINE_REFRESH_SQL = f"""
SELECT DISTINCT year(loaded_at)::INT AS batch, station, month, day,
       count(*) OVER so_far AS readings, avg(value_c) OVER so_far AS daily_mean
FROM ({TMAX_READINGS_SQL})
WINDOW so_far AS (PARTITION BY station, month, day ORDER BY year(loaded_at))
"""
