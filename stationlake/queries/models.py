"""Queries that fit models and return their output with the data needed for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, dayofmonth, inline

from stationlake.models import forecasts, homogenisation
from stationlake.models.climate_types import cluster_stations
from stationlake.models.gap_filling import fill_gaps
from stationlake.models.live_maximum import DailyCycle, labelled_readings
from stationlake.models.network_series import network_anomalies
from stationlake.models.seasonal import fit_curves
from stationlake.operators.days import plausible_tmax_days, rain_days, tmax_days
from stationlake.operators.flagging import flag_days
from stationlake.queries._inputs import load_localised_requests
from stationlake.queries.baselines import monthly_baseline
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import materialize, new_scratch_path

FIRST_TEST_DATE = date(2024, 1, 1)


def seasonal_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smooth annual curve per station, which also covers calendar days without history."""
    days_df = plausible_tmax_days(read_table(spark, data_dir, "observations"))
    return fit_curves(days_df).filter("seasonal").drop("seasonal")


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four climate types by their warmest and coldest months."""
    return cluster_stations(monthly_baseline(spark, data_dir))


def network_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a network-wide monthly anomaly series robust to station openings and closures."""
    return network_anomalies(read_table(spark, data_dir, "observations"))


def forecast_next_day_tmax(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DATE
) -> DataFrame:
    """Train on the days before ``test_from``, then forecast each test day's TMAX a day ahead."""
    days_df = _materialize_tmax_days(spark, data_dir)
    model_path = new_scratch_path(spark, "tmax-model")
    forecasts.train_tmax(days_df.filter(col("date") < test_from), model_path)
    return forecasts.forecast_tmax(days_df, model_path, test_from).dropna(subset="tmax")


def forecast_wet_day(
    spark: SparkSession, data_dir: str, test_from: date = FIRST_TEST_DATE
) -> DataFrame:
    """Train on the days before ``test_from``, then predict each test day's probability of rain."""
    observations_df = read_table(spark, data_dir, "observations")
    model_path = new_scratch_path(spark, "wet-day-model")
    days_df = rain_days(observations_df)
    forecasts.train_wet_day(days_df.filter(col("date") < test_from), model_path)
    return forecasts.forecast_wet_day(days_df, model_path, test_from).dropna(
        subset="wet"
    )


def estimate_tmax_from_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily TMAX from one reading and its hour, holding out every fifth day to test."""
    observations_df = read_table(spark, data_dir, "observations")
    requests_df = load_localised_requests(spark, data_dir)
    readings_df = requests_df.select("request_id", "station", "date", "value_c")
    labelled_df = materialize(
        labelled_readings(readings_df, observations_df), "labelled-readings"
    )
    is_holdout = dayofmonth("date") % 5 == 0
    return DailyCycle.fit(labelled_df.filter(~is_holdout)).estimate(
        labelled_df.filter(is_holdout)
    )


def fill_missing_tmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute short TMAX gaps, holding out the 15th of each month to measure the error."""
    locations_df = read_table(spark, data_dir, "locations")
    days_df = _materialize_tmax_days(spark, data_dir)
    return fill_gaps(days_df, locations_df, hidden=dayofmonth("date") == 15)


def station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and size of each level shift in a station's TMAX against its neighbours."""
    return _assess_stations(spark, data_dir).select("station", inline("breaks"))


def homogenize_station_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's history to its current level and recompute baselines and flags.

    ``tested`` is false where a station has too little overlap with any neighbour to be assessed.
    """
    days_df = tmax_days(read_table(spark, data_dir, "observations"))
    measured_df = days_df.withColumn("measured_tmax", col("tmax"))
    adjusted_df = homogenisation.remove_breaks(
        measured_df, _assess_stations(spark, data_dir)
    )
    value_cols = [
        "measured_tmax",
        "tested",
        "adjustment",
        col("tmax").alias("adjusted_tmax"),
    ]
    return flag_days(adjusted_df).select(
        "station",
        "date",
        *value_cols,
        "daily_mean",
        "monthly_mean",
        "daily_flag",
        "monthly_flag"
    )


def _assess_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    days_df = plausible_tmax_days(read_table(spark, data_dir, "observations"))
    return homogenisation.detect_station_breaks(
        days_df, read_table(spark, data_dir, "locations")
    )


def _materialize_tmax_days(spark: SparkSession, data_dir: str) -> DataFrame:
    days_df = plausible_tmax_days(read_table(spark, data_dir, "observations"))
    return materialize(days_df, "tmax-days")
