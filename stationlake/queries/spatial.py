"""Spatial queries that relate stations to their neighbours."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.units import TMAX
from stationlake.operators import events, neighbours, places
from stationlake.operators.days import filter_valid_readings
from stationlake.queries._inputs import load_station_totals
from stationlake.queries.climate import DAILY_ANOMALIES_SQL, daily_anomalies
from stationlake.queries.flags import FLAGGED_DAYS_SQL
from stationlake.queries.live import LIVE_ROWS_SQL, prepare_live, scored_sql
from stationlake.queries.readings import TMAX_READINGS_SQL
from stationlake.sources.tables import read_table

PLACED_STATIONS_SQL = f"""
SELECT station, radians(lat) AS lat, radians(lon) AS lon,
       station IN (SELECT station FROM ({TMAX_READINGS_SQL})) AS has_history
FROM locations WHERE abs(locations.lat) <= 90 AND abs(locations.lon) <= 180
"""

# Deliberately brute force, so it validates the grid-based searches without sharing their pruning.
DISTANCES_TO_HISTORY_SQL = f"""
WITH placed AS ({PLACED_STATIONS_SQL})
SELECT a.station, b.station AS other,
       2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
FROM placed a JOIN placed b ON a.station <> b.station AND b.has_history
"""


def nearest_history_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each location with valid coordinates to the nearest station with TMAX history."""
    history_df = filter_valid_readings(
        read_table(spark, data_dir, "observations"), TMAX
    )
    return places.find_nearest_history_station(
        read_table(spark, data_dir, "locations"), history_df
    )


NEAREST_HISTORY_STATION_SQL = f"""
SELECT station, if(has_history, station, other) AS history_station,
       if(has_history, 0, km) AS distance_km
FROM ({PLACED_STATIONS_SQL}) LEFT JOIN ({DISTANCES_TO_HISTORY_SQL}) USING (station)
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(km, 6), other) = 1
"""


def score_live_by_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live readings against their station's baseline, or else the nearest within 100 km."""
    scored_df = places.score_by_nearest_station(
        prepare_live(spark, data_dir),
        load_station_totals(spark, data_dir),
        read_table(spark, data_dir, "locations"),
    )
    return scored_df.select(
        "request_id",
        "station",
        "date",
        "value_c",
        "baseline_station",
        "daily_flag",
        "monthly_flag",
    )


SCORE_LIVE_BY_NEAREST_STATION_SQL = scored_sql(
    f"""
    SELECT request_id, station, date, value_c,
           CASE WHEN station IN (SELECT station FROM ({TMAX_READINGS_SQL})) THEN station
                WHEN distance_km <= 100 THEN history_station END AS baseline_station
    FROM ({LIVE_ROWS_SQL}) LEFT JOIN ({NEAREST_HISTORY_STATION_SQL}) USING (station)""",
    station="baseline_station",
)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish sensor faults from real anomalies using the median anomaly of nearby stations."""
    locations_df = read_table(spark, data_dir, "locations")
    return neighbours.flag_spatial_outliers(
        daily_anomalies(spark, data_dir), locations_df
    )


NEIGHBOUR_CHECK_SQL = f"""
WITH days AS ({DAILY_ANOMALIES_SQL})
SELECT d.station, d.date, d.anomaly, count(*)::INT AS neighbours,
       median(n.anomaly) AS neighbour_median,
       round(abs(d.anomaly - neighbour_median), 6) > 8 AS suspect
FROM days d JOIN ({DISTANCES_TO_HISTORY_SQL}) near ON near.station = d.station AND km <= 50
JOIN days n ON n.station = near.other AND n.date = d.date
GROUP BY d.station, d.date, d.anomaly
"""


def warm_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect warm events as connected components over nearby stations and consecutive days."""
    observations_df = read_table(spark, data_dir, "observations")
    return events.detect_events(
        observations_df, read_table(spark, data_dir, "locations")
    )


WARM_EVENTS_SQL = f"""
WITH RECURSIVE
warm AS (
    SELECT station, date, row_number() OVER (ORDER BY date, station) AS id
    FROM ({FLAGGED_DAYS_SQL}) WHERE daily_flag = 'Above'),
links AS (
    SELECT a.id, b.id AS other_id FROM warm a
    JOIN ({DISTANCES_TO_HISTORY_SQL}) near ON near.station = a.station AND km <= 50
    JOIN warm b ON b.station = near.other AND b.date = a.date
    UNION ALL
    SELECT unnest([a.id, b.id]), unnest([b.id, a.id])
    FROM warm a JOIN warm b ON b.station = a.station AND b.date = a.date + 1),
reached(origin, id) AS (
    SELECT id, id FROM warm
    UNION SELECT origin, other_id FROM reached JOIN links USING (id) WHERE other_id > origin)
SELECT min(date) AS start_date, arg_min(station, id) AS first_station, max(date) AS end_date,
       count(DISTINCT station) AS stations, count(*) AS station_days
FROM warm JOIN (SELECT id, min(origin) AS event FROM reached GROUP BY id) USING (id)
GROUP BY event
"""
