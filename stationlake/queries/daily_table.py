"""Queries that build and publish the daily table."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stationlake.functions.dates import timestamp_literal
from stationlake.operators import daily_table
from stationlake.plans import daily_flow
from stationlake.queries._inputs import poll_recordings
from stationlake.queries.flags import flag_sql
from stationlake.queries.lake import NORMALIZE_LAYOUTS_SQL, STAGE_COUNTS_SQL
from stationlake.queries.live import (
    FETCH_CURRENT_CONDITIONS_SQL,
    LIVE_ROWS_SQL,
    prepare_live,
)
from stationlake.queries.readings import readings_sql
from stationlake.sources.daily_csv import read_daily_csv
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import materialize, new_scratch_path

RUN_TIMES = (datetime(2024, 11, 2), datetime(2024, 11, 3), datetime(2024, 11, 4))


def daily_table_sql(history_sql: str, live_sql: str = LIVE_ROWS_SQL) -> str:
    """Build SQL for the daily table from long-format history (with ``windspeed``) and live rows."""
    return f"""
    WITH readings AS ({readings_sql(f"({history_sql})")} AND element IN ('TMAX', 'TMIN', 'PRCP')),
    maxima AS (SELECT * FROM readings WHERE element = 'TMAX'),
    stacked AS (
        SELECT station, date::TIMESTAMP AS date, year, month, day,
               avg(value_c) FILTER (element = 'PRCP') AS prcp,
               avg(value_c) FILTER (element = 'TMAX') AS tmax,
               avg(value_c) FILTER (element = 'TMIN') AS tmin,
               min(value_c) FILTER (element = 'TMAX') AS scored,
               any_value(windspeed ORDER BY element, value_c, windspeed) AS windspeed
        FROM readings GROUP BY station, date, year, month, day
        UNION ALL BY NAME SELECT *, value_c AS scored FROM ({live_sql}))
    SELECT r.station, date, year, r.month, r.day, prcp, tmax, tmin,
           {flag_sql("scored - d.mean")} AS daily_flag,
           {flag_sql("scored - m.mean")} AS monthly_flag,
           windspeed, value_c, element, source
    FROM stacked r
    LEFT JOIN (SELECT station, month, day, avg(value_c) AS mean FROM maxima GROUP BY ALL) d
      ON d.station IS NOT DISTINCT FROM r.station AND d.month = r.month AND d.day = r.day
    LEFT JOIN (SELECT station, month, avg(value_c) AS mean FROM maxima GROUP BY ALL) m
      ON m.station IS NOT DISTINCT FROM r.station AND m.month = r.month"""


WINDLESS_OBSERVATIONS_SQL = "SELECT *, NULL::DOUBLE AS windspeed FROM observations"


def combine_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flagged row per historical station-day, unioned with the flagged live rows."""
    observations_df = read_table(spark, data_dir, "observations")
    return daily_table.combine_daily(observations_df, prepare_live(spark, data_dir))


COMBINE_DAILY_SQL = daily_table_sql(WINDLESS_OBSERVATIONS_SQL)


def combine_daily_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table with all stations pooled into a single series."""
    observations_df = read_table(spark, data_dir, "observations")
    return daily_table.combine_daily(
        observations_df, prepare_live(spark, data_dir), keys=()
    )


def _pooled_sql(source_sql: str) -> str:
    return f"SELECT * REPLACE (0 AS station) FROM ({source_sql})"


COMBINE_DAILY_POOLED_SQL = f"""
SELECT * EXCLUDE (station)
FROM ({daily_table_sql(_pooled_sql(WINDLESS_OBSERVATIONS_SQL), _pooled_sql(LIVE_ROWS_SQL))})
"""


def combine_daily_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily table with stations pooled into one series per one-degree grid cell."""
    return daily_table.combine_pooled(
        read_table(spark, data_dir, "observations"),
        prepare_live(spark, data_dir),
        daily_table.assign_degree_areas(read_table(spark, data_dir, "locations")),
        daily_table.AREA_KEYS,
    )


def _by_area_sql(source_sql: str) -> str:
    return f"""
    SELECT r.* REPLACE ([floor(lat)::INT, floor(lon)::INT] AS station)
    FROM ({source_sql}) r LEFT JOIN locations l
      ON l.station = r.station AND abs(lat) <= 90 AND abs(lon) <= 180"""


COMBINE_DAILY_BY_AREA_SQL = f"""
SELECT station[1] AS area_lat, station[2] AS area_lon, * EXCLUDE (station)
FROM ({daily_table_sql(_by_area_sql(WINDLESS_OBSERVATIONS_SQL), _by_area_sql(LIVE_ROWS_SQL))})
"""


def publish_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on lake files and live payloads, then read back the published CSV."""
    return read_daily_csv(spark, _publish_lake(spark, data_dir).path)


PUBLISH_DAILY_TABLE_SQL = daily_table_sql(NORMALIZE_LAYOUTS_SQL)


def poll_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each location and publish the lake's daily table using only those live readings."""
    lake_df = read_table(spark, data_dir, "lake_rows")
    output_path = new_scratch_path(spark, "polled")
    daily_flow.publish_lake(lake_df, poll_recordings(spark, data_dir), output_path)
    return read_daily_csv(spark, output_path)


POLL_AND_PUBLISH_SQL = f"""
WITH fetched AS MATERIALIZED (
    SELECT *, 0 AS request_id, NULL::TIMESTAMP AS fetched_at FROM ({FETCH_CURRENT_CONDITIONS_SQL}))
SELECT * FROM ({PUBLISH_DAILY_TABLE_SQL.replace("live_payloads", "fetched")})
"""


def publish_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline and return its per-stage counts and output path."""
    return daily_flow.summarise_run(spark, _publish_lake(spark, data_dir))


# Covers all summary columns except the output path, which changes on every run.
RUN_COUNTS_SQL = f"""
SELECT *, (SELECT count(*) FROM ({LIVE_ROWS_SQL})) AS live_rows,
       (SELECT count(*) FROM ({PUBLISH_DAILY_TABLE_SQL})) AS records
FROM ({STAGE_COUNTS_SQL})
"""


def scheduled_republish(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = RUN_TIMES
) -> DataFrame:
    """Overwrite the published table at each run time and return a summary per run and station."""
    observations_df = read_table(spark, data_dir, "observations")
    payloads_df = read_table(spark, data_dir, "live_payloads")
    output_path = new_scratch_path(spark, "scheduled-table")
    reports = []
    for run_at in run_times:
        daily_flow.republish(observations_df, payloads_df, output_path, run_at)
        summary_df = daily_table.summarise_stations(read_daily_csv(spark, output_path))
        report_df = summary_df.select(timestamp_literal(run_at).alias("run_at"), "*")
        reports.append(materialize(report_df, "run-report"))
    return reduce(DataFrame.unionByName, reports)


def _scheduled_run_sql(run_at: datetime) -> str:
    run_at_sql = f"TIMESTAMP '{run_at}'"
    latest_requests_sql = f"""
    SELECT * FROM ({LIVE_ROWS_SQL}) WHERE request_id IN (
        SELECT last(request_id ORDER BY fetched_at, request_id) FROM live_payloads
        WHERE fetched_at >= {run_at_sql} - INTERVAL 24 HOURS AND fetched_at < {run_at_sql}
        GROUP BY station)"""
    table_sql = daily_table_sql(
        f"{WINDLESS_OBSERVATIONS_SQL} WHERE loaded_at < {run_at_sql}",
        f"SELECT DISTINCT * FROM ({latest_requests_sql})",
    )
    return f"""
    SELECT {run_at_sql} AS run_at, station, count(*) AS records,
           max(date) FILTER (source = 'api') AS live_date, max(value_c) AS live_value_c,
           max(daily_flag) FILTER (source = 'api') AS live_daily_flag
    FROM ({table_sql}) GROUP BY station"""


SCHEDULED_REPUBLISH_SQL = " UNION ALL ".join(map(_scheduled_run_sql, RUN_TIMES))


def _publish_lake(spark: SparkSession, data_dir: str) -> daily_flow.LakeRun:
    return daily_flow.publish_lake(
        read_table(spark, data_dir, "lake_rows"),
        read_table(spark, data_dir, "live_payloads"),
        new_scratch_path(spark, "daily-table"),
    )
