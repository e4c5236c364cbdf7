"""Queries that run the streaming jobs until all available input is processed.

The SQL is the batch equivalent of each job, whose result must not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from stationlake.plans.baseline_store import BaselineStore
from stationlake.queries.live import LIVE_ROWS_SQL, SCORED_LIVE_ROWS_SQL
from stationlake.queries.revisions import DEDUPLICATE_OBSERVATIONS_SQL
from stationlake.sources.tables import read_table, stream_table
from stationlake.sources.workspace import new_scratch_path
from stationlake.streaming.archive_ingest import ArchiveIngest
from stationlake.streaming.baseline_revisions import BaselineRevisions
from stationlake.streaming.daily_extremes import DailyExtremes
from stationlake.streaming.feed_outages import FeedOutages
from stationlake.streaming.flag_alerts import FlagAlerts
from stationlake.streaming.live_scoring import LatestReading, LiveScoring


def stream_ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive lines as they arrive, keeping the latest delivery of each station-month."""
    job = ArchiveIngest(spark, new_scratch_path(spark, "archive-stream"))
    return job.catch_up(stream_table(spark, data_dir, "archive_lines"))


def stream_score_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new reading once against the stored baselines."""
    job = LiveScoring(
        spark,
        new_scratch_path(spark, "live-scoring"),
        _build_baseline_store(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_payloads"))


FIRST_SCORED_READINGS_SQL = f"""
SELECT station, time_utc, date, value_c, windspeed, daily_flag, monthly_flag
FROM ({SCORED_LIVE_ROWS_SQL}) WHERE time_utc >= fetched_at - INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY station, time_utc ORDER BY fetched_at, request_id) = 1
"""


def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a station turns unusually warm or cold, and not again until its flag changes."""
    job = FlagAlerts(
        spark,
        new_scratch_path(spark, "flag-alerts"),
        _build_baseline_store(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_payloads"))


FLAG_ALERTS_SQL = f"""
SELECT station, time_utc, value_c, daily_flag,
       lag(daily_flag) OVER (PARTITION BY station ORDER BY time_utc) AS previous_flag
FROM ({FIRST_SCORED_READINGS_SQL}) WHERE daily_flag IS NOT NULL
QUALIFY daily_flag <> 'Average' AND daily_flag IS DISTINCT FROM previous_flag
"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the dashboard's table of current conditions up to date."""
    job = LatestReading(
        spark,
        new_scratch_path(spark, "conditions"),
        _build_baseline_store(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "live_payloads"))


CURRENT_CONDITIONS_SQL = f"""
SELECT station, time_utc, date, value_c, daily_flag FROM ({SCORED_LIVE_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY station
                           ORDER BY time_utc DESC, fetched_at DESC, request_id DESC) = 1
"""


def stream_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provisional daily highs, lows and peak wind speed from the live feed."""
    job = DailyExtremes(spark, new_scratch_path(spark, "daily-extremes"))
    return job.catch_up(stream_table(spark, data_dir, "live_payloads"))


DAILY_EXTREMES_SQL = f"""
SELECT station, date::DATE AS date, max(value_c) AS high, min(value_c) AS low,
       max(windspeed) AS max_windspeed, min(time_utc) AS first_time_utc,
       max(time_utc) AS last_time_utc
FROM ({LIVE_ROWS_SQL}) GROUP BY ALL
"""


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize failed requests into outages per station as they arrive."""
    job = FeedOutages(spark, new_scratch_path(spark, "feed-outages"))
    return job.catch_up(stream_table(spark, data_dir, "live_payloads"))


FEED_OUTAGES_SQL = """
WITH failures AS (
    SELECT *, coalesce(fetched_at - lag(fetched_at) OVER (PARTITION BY station ORDER BY fetched_at)
                       > INTERVAL 90 MINUTES, true) AS begins
    FROM (SELECT DISTINCT * FROM live_payloads WHERE error IS NOT NULL))
SELECT station, started_at, max(fetched_at) AS ended_at, count(*) AS failures
FROM (SELECT *, max(fetched_at) FILTER (begins) OVER (PARTITION BY station ORDER BY fetched_at)
                AS started_at
      FROM failures)
GROUP BY station, started_at HAVING count(*) >= 4
"""


def stream_baseline_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly baselines from streamed observations; revisions replace earlier values."""
    job = BaselineRevisions(spark, new_scratch_path(spark, "revised-baselines"))
    return job.catch_up(stream_table(spark, data_dir, "observations"))


REVISED_BASELINES_SQL = f"""
SELECT station, month(date)::INT AS month, count(*) AS days, avg(value_c) AS monthly_mean
FROM ({DEDUPLICATE_OBSERVATIONS_SQL}) WHERE element = 'TMAX' GROUP BY ALL
"""


def _build_baseline_store(spark: SparkSession, data_dir: str) -> BaselineStore:
    store = BaselineStore(spark, new_scratch_path(spark, "baselines"))
    store.fold_in(1, read_table(spark, data_dir, "observations"))
    return store
