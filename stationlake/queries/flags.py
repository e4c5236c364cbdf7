"""Queries that assign and evaluate Below, Average and Above flags on historical readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import flagging
from stationlake.queries.readings import READINGS_SQL, TMAX_READINGS_SQL
from stationlake.sources.tables import read_table

PUBLISHED_AT = datetime(2024, 7, 1)


def flag_sql(difference: str) -> str:
    """Build SQL that classifies a difference from the mean as Below, Average or Above."""
    return f"""CASE WHEN round({difference}, 9) < -3 THEN 'Below'
                    WHEN round({difference}, 9) > 3 THEN 'Above'
                    WHEN {difference} IS NOT NULL THEN 'Average' END"""


def _flagged_days_sql(tmax_readings_sql: str) -> str:
    return f"""
    WITH tmax AS ({tmax_readings_sql})
    SELECT station, date, round(lowest - daily_mean, 9) AS difference,
           {flag_sql("lowest - daily_mean")} AS daily_flag,
           {flag_sql("lowest - monthly_mean")} AS monthly_flag
    FROM (SELECT station, date, month, day, min(value_c) AS lowest FROM tmax GROUP BY ALL)
    NATURAL JOIN (SELECT station, month, day, avg(value_c) AS daily_mean FROM tmax GROUP BY ALL)
    NATURAL JOIN (SELECT station, month, avg(value_c) AS monthly_mean FROM tmax GROUP BY ALL)"""


FLAGGED_DAYS_SQL = _flagged_days_sql(TMAX_READINGS_SQL)


def flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its day's flags against the daily and monthly baselines."""
    return flagging.flag_history(read_table(spark, data_dir, "observations"))


FLAG_HISTORY_SQL = f"""
SELECT station, date, element, value_c, daily_flag, monthly_flag
FROM ({READINGS_SQL}) LEFT JOIN ({FLAGGED_DAYS_SQL}) USING (station, date)
"""


def flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each daily and monthly flag combination per station."""
    return flagging.flag_agreement(read_table(spark, data_dir, "observations"))


FLAG_AGREEMENT_SQL = f"""
SELECT station, daily_flag, monthly_flag, count(*) AS days,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM ({FLAGGED_DAYS_SQL}) GROUP BY station, daily_flag, monthly_flag
"""


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's daily flags at thresholds from 1 to 6 degrees."""
    return flagging.threshold_sensitivity(read_table(spark, data_dir, "observations"))


THRESHOLD_SENSITIVITY_SQL = f"""
SELECT station, threshold, count(*) FILTER (difference < -threshold) AS below_days,
       count(*) FILTER (abs(difference) <= threshold) AS average_days,
       count(*) FILTER (difference > threshold) AS above_days
FROM (SELECT *, unnest(range(1, 7))::INT AS threshold FROM ({FLAGGED_DAYS_SQL}))
GROUP BY station, threshold
"""


def flag_against_prior_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day against a point-in-time baseline built from prior years only."""
    return flagging.flag_against_prior_years(
        read_table(spark, data_dir, "observations")
    )


FLAG_AGAINST_PRIOR_YEARS_SQL = f"""
WITH tmax AS ({TMAX_READINGS_SQL}),
days AS (SELECT station, date, year, month, day, min(value_c) AS lowest FROM tmax GROUP BY ALL)
SELECT d.station, d.date, lowest AS value_c, count(p.value_c) AS prior_readings,
       avg(p.value_c) AS prior_mean, {flag_sql("lowest - avg(p.value_c)")} AS daily_flag
FROM days d LEFT JOIN tmax p
  ON p.station = d.station AND p.month = d.month AND p.day = d.day AND p.year < d.year
GROUP BY d.station, d.date, lowest
"""


def flag_by_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each day by its station's monthly 10th and 90th percentiles instead of +/-3 degrees."""
    return flagging.flag_by_percentile(read_table(spark, data_dir, "observations"))


FLAG_BY_PERCENTILE_SQL = f"""
WITH numbered AS (
    SELECT station, date, month, min(value_c) AS value_c,
           row_number() OVER (PARTITION BY station, month ORDER BY min(value_c)) AS place,
           count(*) OVER (PARTITION BY station, month) AS days
    FROM ({TMAX_READINGS_SQL}) GROUP BY station, date, month)
SELECT station, date, value_c,
       100 * (avg(place) OVER (PARTITION BY station, month, value_c) - 0.5) / days AS percentile,
       CASE WHEN percentile < 10 THEN 'Below' WHEN percentile > 90 THEN 'Above'
            ELSE 'Average' END AS flag
FROM numbered
"""


def reflag_after_late_loads(
    spark: SparkSession, data_dir: str, published_at: datetime = PUBLISHED_AT
) -> DataFrame:
    """Return published days whose flags change when late or revised rows shift the baselines."""
    return flagging.changed_flags(
        read_table(spark, data_dir, "observations"), published_at
    )


REFLAG_AFTER_LATE_LOADS_SQL = f"""
WITH early AS (SELECT * FROM ({READINGS_SQL}) WHERE loaded_at < TIMESTAMP '{PUBLISHED_AT}')
SELECT station, date, was.daily_flag AS old_daily_flag, now.daily_flag AS new_daily_flag,
       was.monthly_flag AS old_monthly_flag, now.monthly_flag AS new_monthly_flag
FROM (SELECT DISTINCT station, date FROM early)
LEFT JOIN ({_flagged_days_sql("FROM early WHERE element = 'TMAX'")}) was USING (station, date)
LEFT JOIN ({FLAGGED_DAYS_SQL}) now USING (station, date)
WHERE was.daily_flag IS DISTINCT FROM now.daily_flag
   OR was.monthly_flag IS DISTINCT FROM now.monthly_flag
"""


def anomaly_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warm and cold spells: three or more consecutive days flagged all Above or all Below."""
    return flagging.anomaly_spells(read_table(spark, data_dir, "observations"))


ANOMALY_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, (lag(date) OVER record + 1, lag(daily_flag) OVER record)
              IS DISTINCT FROM (date, daily_flag) AS begins
    FROM ({FLAGGED_DAYS_SQL}) WINDOW record AS (PARTITION BY station ORDER BY date)),
spells AS (
    SELECT *, max(date) FILTER (begins) OVER (PARTITION BY station ORDER BY date) AS start_date
    FROM marked)
SELECT station, start_date, max(date) AS end_date, daily_flag, count(*)::INT AS days
FROM spells WHERE daily_flag <> 'Average'
GROUP BY station, start_date, daily_flag HAVING count(*) >= 3
"""
