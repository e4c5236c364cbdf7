"""Queries that fetch, decode, score and monitor the live feed."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import live
from stationlake.plans.batches import split_into_calendar_batches
from stationlake.plans.live_store import open_live_store, merge_payloads
from stationlake.queries._inputs import (
    load_localised_requests,
    load_station_totals,
    poll_recordings,
)
from stationlake.queries.baselines import DAILY_BASELINE_SQL, MONTHLY_BASELINE_SQL
from stationlake.queries.flags import flag_sql
from stationlake.queries.readings import PIVOT_ELEMENTS_SQL
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import new_scratch_path


def _json_number_sql(field: str) -> str:
    json_path = f"'$.current_weather.{field}'"
    value_sql = f"try_cast(answer ->> {json_path} AS DOUBLE)"
    return f"""CASE WHEN json_type(answer, {json_path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                         AND isfinite({value_sql}) THEN {value_sql} END"""


def scored_sql(source_sql: str, station: str = "station") -> str:
    """Build SQL that adds daily and monthly baseline flags; needs ``date`` and ``value_c``."""
    return f"""
    SELECT r.*, {flag_sql("value_c - daily_mean")} AS daily_flag,
           {flag_sql("value_c - monthly_mean")} AS monthly_flag
    FROM ({source_sql}) r
    LEFT JOIN ({DAILY_BASELINE_SQL}) d
      ON d.station = r.{station} AND d.month = month(r.date) AND d.day = day(r.date)
    LEFT JOIN ({MONTHLY_BASELINE_SQL}) m ON m.station = r.{station} AND m.month = month(r.date)"""


USABLE_REQUESTS_SQL = rf"""
WITH fields AS (
    SELECT request_id, station, fetched_at, answer ->> '$.current_weather.time' AS time_text,
           {_json_number_sql("temperature")} AS temperature,
           {_json_number_sql("windspeed")} AS windspeed
    FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM live_payloads))
SELECT * EXCLUDE (time_text),
       try_strptime(time_text, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) AS time_utc
FROM fields
WHERE temperature IS NOT NULL AND year(time_utc) > 0
  AND regexp_full_match(time_text, '\d\d\d\d-\d\d-\d\dT\d\d:\d\d(:\d\d)?')
"""

LIVE_ROWS_SQL = f"""
SELECT request_id, station, fetched_at, time_utc,
       timezone('America/New_York', timezone('UTC', time_utc)) AS date,
       year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
       temperature AS value_c, temperature AS tmax, windspeed, 'TMAX' AS element, 'api' AS source
FROM ({USABLE_REQUESTS_SQL})
"""

SCORED_LIVE_ROWS_SQL = scored_sql(LIVE_ROWS_SQL)


def fetch_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every location against recorded responses, with retries, and return the payloads."""
    return poll_recordings(spark, data_dir).select("station", "tries", "body", "error")


FETCH_CURRENT_CONDITIONS_SQL = """
WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY fetched_at, request_id) AS attempt,
           error IS NULL AND body IS NOT NULL AS answered
    FROM (SELECT DISTINCT * FROM live_payloads)),
last_attempts AS (
    SELECT * FROM attempts WHERE attempt = 4 OR attempt < 4 AND answered
    QUALIFY attempt = min(attempt) OVER (PARTITION BY station))
SELECT station, if(placed, coalesce(attempt, 4), 0)::INT AS tries,
       CASE WHEN placed AND answered THEN body END AS body,
       CASE WHEN placed IS NOT TRUE THEN 'bad coordinates'
            WHEN answered IS NOT TRUE THEN coalesce(error, 'no answer') END AS error
FROM (SELECT station, abs(lat) <= 90 AND abs(lon) <= 180 AS placed FROM locations)
LEFT JOIN last_attempts USING (station)
"""


def decode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its decoded reading, or nulls if the payload is unusable."""
    decoded_df = live.decode(read_table(spark, data_dir, "live_payloads"))
    return decoded_df.select(
        "request_id", "station", "error", "time_utc", "temperature", "windspeed"
    )


DECODE_PAYLOADS_SQL = f"""
SELECT request_id, station, error, time_utc, temperature, windspeed FROM live_payloads
LEFT JOIN (SELECT DISTINCT * FROM ({USABLE_REQUESTS_SQL})) USING (request_id, station)
"""


def prepare_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each usable payload to a live reading in New York local time."""
    live_df = live.prepare_live(read_table(spark, data_dir, "live_payloads"))
    time_cols = ["time_utc", "date", "year", "month", "day"]
    value_cols = ["value_c", "tmax", "windspeed", "element", "source"]
    return live_df.select("request_id", "station", *time_cols, *value_cols)


PREPARE_LIVE_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({LIVE_ROWS_SQL})"


def score_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live reading against its station's historical means."""
    scored_df = live.score(
        prepare_live(spark, data_dir), load_station_totals(spark, data_dir)
    )
    return scored_df.select(
        "request_id", "station", "date", "value_c", "daily_flag", "monthly_flag"
    )


SCORE_LIVE_SQL = f"""
SELECT request_id, station, date, value_c, daily_flag, monthly_flag FROM ({SCORED_LIVE_ROWS_SQL})
"""


def score_live_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live reading using the calendar day in its station's time zone."""
    requests_df = live.filter_usable_requests(
        read_table(spark, data_dir, "live_payloads")
    )
    localised_df = live.localise(requests_df, read_table(spark, data_dir, "locations"))
    time_cols = ["time_zone", "time_utc", "date"]
    return live.score(localised_df, load_station_totals(spark, data_dir)).select(
        "request_id", "station", *time_cols, "value_c", "daily_flag", "monthly_flag"
    )


SCORE_LIVE_LOCAL_ZONE_SQL = scored_sql(f"""
SELECT request_id, station, coalesce(zones.name, 'America/New_York') AS time_zone, time_utc,
       timezone(coalesce(zones.name, 'America/New_York'), timezone('UTC', time_utc)) AS date,
       temperature AS value_c
FROM ({USABLE_REQUESTS_SQL}) LEFT JOIN locations USING (station)
LEFT JOIN pg_timezone_names() zones ON zones.name = locations.time_zone
""")


def live_flags_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags by local hour to show the bias of scoring spot readings against daily maxima."""
    scored_df = live.score(
        load_localised_requests(spark, data_dir), load_station_totals(spark, data_dir)
    )
    return live.count_flags_by_hour(scored_df)


LIVE_FLAGS_BY_HOUR_SQL = f"""
SELECT time_zone, hour(date)::INT AS local_hour, count(*) AS requests,
       count(*) FILTER (daily_flag = 'Below') AS below,
       count(*) FILTER (daily_flag = 'Average') AS average,
       count(*) FILTER (daily_flag = 'Above') AS above,
       count(*) FILTER (daily_flag IS NULL) AS unscored
FROM (SELECT DISTINCT * FROM ({SCORE_LIVE_LOCAL_ZONE_SQL})) GROUP BY ALL
"""


def live_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, unusable responses, duplicate readings and staleness per station and day."""
    return live.summarise_feed_health(read_table(spark, data_dir, "live_payloads"))


LIVE_FEED_HEALTH_SQL = f"""
SELECT station, fetched_at::DATE AS fetch_date, count(*) AS requests, count(time_utc) AS usable,
       count(*) FILTER (time_utc IS NULL AND error IS NOT NULL) AS failed,
       count(*) FILTER (time_utc IS NULL AND error IS NULL) AS unusable,
       count(DISTINCT time_utc) AS readings,
       floor(max(epoch_us(fetched_at) - epoch_us(time_utc)) / 1e6)::BIGINT AS max_age_seconds
FROM (SELECT DISTINCT * FROM live_payloads)
LEFT JOIN (SELECT DISTINCT request_id, time_utc FROM ({USABLE_REQUESTS_SQL})) USING (request_id)
GROUP BY ALL
"""


def compare_live_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's highest live temperature with the maximum later stored for that day."""
    observations_df = read_table(spark, data_dir, "observations")
    return live.compare_with_history(prepare_live(spark, data_dir), observations_df)


COMPARE_LIVE_WITH_HISTORY_SQL = f"""
SELECT station, date, readings, live_max, tmax, round(tmax - live_max, 9) AS shortfall
FROM (SELECT station, date::DATE AS date, count(DISTINCT time_utc) AS readings,
             max(value_c) AS live_max
      FROM ({LIVE_ROWS_SQL}) GROUP BY ALL)
LEFT JOIN ({PIVOT_ELEMENTS_SQL}) USING (station, date)
"""


def merge_live_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the payloads in quarterly batches, so that corrections replace earlier readings."""
    store = open_live_store(spark, new_scratch_path(spark, "live-readings"))
    payloads_df = read_table(spark, data_dir, "live_payloads")
    for _, batch_df in split_into_calendar_batches(payloads_df, "fetched_at", months=3):
        merge_payloads(store, batch_df)
    return store.read().drop("year", "month")


MERGE_LIVE_HISTORY_SQL = f"""
SELECT station, time_utc, temperature, windspeed, request_id, fetched_at
FROM ({USABLE_REQUESTS_SQL})
QUALIFY row_number() OVER (PARTITION BY station, time_utc
                           ORDER BY fetched_at DESC, request_id DESC) = 1
"""
