"""Persistent table of live readings, with corrections applied as upserts."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.dates import month_parts
from stationlake.operators.frames import last_per_key
from stationlake.operators.live import (
    READING_KEY,
    REQUEST_ORDER,
    filter_usable_requests,
)
from stationlake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable

LIVE_READINGS = struct(
    station=STRING,
    time_utc=TIMESTAMP,
    temperature=DOUBLE,
    windspeed=DOUBLE,
    request_id=BIGINT,
    fetched_at=TIMESTAMP,
    year=INT,
    month=INT,
)


def open_live_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the live table, keyed by station and timestamp and partitioned by year and month."""
    return PartitionedTable(spark, path, LIVE_READINGS)


def merge_payloads(store: PartitionedTable, payloads_df: DataFrame) -> None:
    """Upsert readings, keeping the latest request per key regardless of batch order."""
    requests_df = filter_usable_requests(payloads_df).withColumns(
        month_parts("time_utc")
    )
    store.merge(requests_df.select(*LIVE_READINGS.names), _upsert_readings)


def _upsert_readings(stored: DataFrame, requests: DataFrame) -> DataFrame:
    return last_per_key(stored.unionByName(requests), READING_KEY, REQUEST_ORDER)
