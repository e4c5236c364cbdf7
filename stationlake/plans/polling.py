"""Polling job: query the weather service for each location and store the responses."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stationlake.functions.dates import timestamp_literal
from stationlake.schemas import LIVE_PAYLOADS
from stationlake.sources.weather_service import RetryPolicy, Transport, fetch


def poll(
    locations_df: DataFrame,
    transport: Transport,
    landing_path: str,
    policy: RetryPolicy = RetryPolicy(),
    tasks: int | None = None,
) -> DataFrame:
    """Append one ``live_payloads`` row per location, with the attempt count in ``tries``.

    Polling is bound by request latency, so even a small locations table is repartitioned, by
    default across all cluster cores. Set ``tasks`` to limit the load on the service. Returns only
    the rows written by this call.
    """
    spark = locations_df.sparkSession
    now = timestamp_literal(datetime.now(UTC))
    repartitioned_df = locations_df.repartition(
        tasks or spark.sparkContext.defaultParallelism
    )
    responses_df = (
        fetch(repartitioned_df, transport, policy)
        .withColumn("fetched_at", now)
        .withColumn("request_id", xxhash64("station", "fetched_at"))
        .select(*LIVE_PAYLOADS.names, "tries")
    )
    responses_df.write.mode("append").parquet(landing_path)
    return (
        spark.read.schema(responses_df.schema)
        .parquet(landing_path)
        .filter(col("fetched_at") == now)
    )
