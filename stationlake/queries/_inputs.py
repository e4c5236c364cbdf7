"""Intermediate DataFrames shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import live
from stationlake.operators.baselines import baseline_totals
from stationlake.plans.polling import poll
from stationlake.sources.tables import read_table
from stationlake.sources.weather_service import (
    RetryPolicy,
    replay_transport,
    with_recordings,
)
from stationlake.sources.workspace import new_scratch_path


def load_station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline totals from the historical observations."""
    return baseline_totals(read_table(spark, data_dir, "observations"))


def load_localised_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate usable requests and convert them to live rows in station-local time."""
    requests_df = live.filter_usable_requests(
        read_table(spark, data_dir, "live_payloads")
    )
    deduplicated_df = requests_df.select(
        "request_id", "station", "time_utc", "temperature"
    ).distinct()
    return live.localise(deduplicated_df, read_table(spark, data_dir, "locations"))


def poll_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each location by replaying recorded responses and return the written payloads."""
    policy = RetryPolicy(wait_seconds=0)
    locations_df = with_recordings(
        read_table(spark, data_dir, "locations"),
        read_table(spark, data_dir, "live_payloads"),
        policy.tries,
    )
    return poll(
        locations_df,
        replay_transport,
        new_scratch_path(spark, "landed-answers"),
        policy,
    )
