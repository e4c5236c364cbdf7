"""Queries that clean the stored history and pivot it to one row per station and day."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators.days import filter_valid_readings, summarise_days
from stationlake.sources.tables import read_table


def dated_sql(relation: str) -> str:
    """Build SQL that adds ``date`` to a relation; it is null unless the parts form a valid date."""
    return f"""
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS date
    FROM {relation}"""


def readings_sql(relation: str) -> str:
    """Build SQL that selects the rows with an element, a valid date and a finite value."""
    return f"""
    SELECT * FROM ({dated_sql(relation)})
    WHERE date IS NOT NULL AND element IS NOT NULL AND isfinite(value_c)"""


READINGS_SQL = readings_sql("observations")
TMAX_READINGS_SQL = f"SELECT * FROM ({READINGS_SQL}) WHERE element = 'TMAX'"


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that are complete and have a valid date."""
    readings_df = filter_valid_readings(read_table(spark, data_dir, "observations"))
    return readings_df.select("station", "date", "element", "value_c")


CLEAN_READINGS_SQL = f"SELECT station, date, element, value_c FROM ({READINGS_SQL})"


def pivot_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per station and day with a column per element, averaging duplicates."""
    days_df = summarise_days(read_table(spark, data_dir, "observations"))
    return days_df.select("station", "date", "prcp", "tmax", "tmin")


PIVOT_ELEMENTS_SQL = f"""
SELECT station, date,
       avg(value_c) FILTER (element = 'PRCP') AS prcp,
       avg(value_c) FILTER (element = 'TMAX') AS tmax,
       avg(value_c) FILTER (element = 'TMIN') AS tmin
FROM ({READINGS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station, date
"""
