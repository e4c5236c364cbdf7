"""Climate summaries, anomalies and their distributions."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import anomalies, climate, sketches
from stationlake.queries.baselines import DAILY_BASELINE_SQL
from stationlake.queries.readings import (
    PIVOT_ELEMENTS_SQL,
    READINGS_SQL,
    TMAX_READINGS_SQL,
)
from stationlake.sources.tables import read_table

RAIN_READINGS_SQL = (
    f"SELECT * FROM ({READINGS_SQL}) WHERE element = 'PRCP' AND value_c >= 0"
)


def daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station-day's TMAX deviation from its calendar-day baseline."""
    return anomalies.daily_anomalies(read_table(spark, data_dir, "observations"))


DAILY_ANOMALIES_SQL = f"""
SELECT station, date, year, month, round(avg(value_c) - any_value(daily_mean), 9) AS anomaly
FROM ({TMAX_READINGS_SQL}) JOIN ({DAILY_BASELINE_SQL}) USING (station, month, day)
GROUP BY station, date, year, month
"""


def rolling_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 30-day mean anomaly per station."""
    return anomalies.rolling_mean(daily_anomalies(spark, data_dir))


ROLLING_ANOMALY_SQL = f"""
SELECT station, date, anomaly, (count(*) OVER span)::INT AS days,
       round(avg(anomaly) OVER span, 9) AS mean_anomaly
FROM ({DAILY_ANOMALIES_SQL})
WINDOW span AS (PARTITION BY station ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
"""


def yearly_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature trend per decade from its yearly mean anomalies."""
    return anomalies.yearly_trend(daily_anomalies(spark, data_dir))


YEARLY_ANOMALY_TREND_SQL = f"""
SELECT station, count(*)::INT AS years, min(year) AS first_year, max(year) AS last_year,
       CASE WHEN count(*) >= 3 THEN round(10 * regr_slope(mean, year), 9) END AS trend_per_decade
FROM (SELECT station, year, avg(anomaly) AS mean FROM ({DAILY_ANOMALIES_SQL})
      GROUP BY station, year HAVING count(*) >= 20)
GROUP BY station
"""


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest warm and ten largest cold station-day anomalies per year."""
    return anomalies.top_anomalies_per_year(daily_anomalies(spark, data_dir))


TOP_ANOMALIES_SQL = f"""
SELECT year, if(anomaly > 0, 'warm', 'cold') AS direction,
       (row_number() OVER (PARTITION BY year, anomaly > 0
                           ORDER BY abs(anomaly) DESC, station, date))::INT AS position,
       station, date, anomaly
FROM ({DAILY_ANOMALIES_SQL}) WHERE anomaly <> 0 QUALIFY position <= 10
"""


def gridded_monthly_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly anomalies onto a five-degree grid."""
    locations_df = read_table(spark, data_dir, "locations")
    return anomalies.gridded_monthly(daily_anomalies(spark, data_dir), locations_df)


GRIDDED_MONTHLY_ANOMALY_SQL = f"""
SELECT (floor(lat / 5) * 5)::INT AS cell_lat, (floor(lon / 5) * 5)::INT AS cell_lon, year, month,
       count(*) AS stations, round(avg(mean), 9) AS mean_anomaly
FROM (SELECT station, year, month, avg(anomaly) AS mean FROM ({DAILY_ANOMALIES_SQL}) GROUP BY ALL)
JOIN locations USING (station) WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY ALL
"""


def monthly_climate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's temperature and precipitation by month, with yearly rollups."""
    return climate.monthly_summary(read_table(spark, data_dir, "observations"))


MONTHLY_CLIMATE_SUMMARY_SQL = f"""
SELECT station, year(date)::INT AS year, coalesce(month(date), 0)::INT AS month, count(*) AS days,
       avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, max(tmax) AS high, min(tmin) AS low,
       sum(prcp) / 10 AS prcp_mm
FROM ({PIVOT_ELEMENTS_SQL}) GROUP BY station, year(date), ROLLUP (month(date))
"""


def calendar_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record high and low per station and calendar day, with the year of each."""
    return climate.calendar_day_records(read_table(spark, data_dir, "observations"))


CALENDAR_DAY_RECORDS_SQL = f"""
SELECT station, month, day, max(value_c) FILTER (element = 'TMAX') AS record_high,
       first(year ORDER BY value_c DESC, year) FILTER (element = 'TMAX') AS high_year,
       min(value_c) FILTER (element = 'TMIN') AS record_low,
       first(year ORDER BY value_c, year) FILTER (element = 'TMIN') AS low_year
FROM ({READINGS_SQL}) WHERE element IN ('TMAX', 'TMIN') AND value_c BETWEEN -90 AND 60
GROUP BY station, month, day
"""


def precipitation_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's year-to-date precipitation and the baseline for the same days."""
    return climate.precipitation_to_date(read_table(spark, data_dir, "observations"))


PRECIPITATION_YEAR_TO_DATE_SQL = f"""
WITH days AS (
    SELECT station, date, year, month, day, avg(value_c) / 10 AS prcp_mm
    FROM ({RAIN_READINGS_SQL}) GROUP BY ALL)
SELECT station, date, prcp_mm, sum(prcp_mm) OVER so_far AS to_date_mm,
       sum(usual) OVER so_far AS usual_to_date_mm
FROM days NATURAL JOIN (SELECT station, month, day, avg(prcp_mm) AS usual FROM days GROUP BY ALL)
WINDOW so_far AS (PARTITION BY station, year ORDER BY date)
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest run of consecutive dry days per station and year."""
    return climate.dry_spells(read_table(spark, data_dir, "observations"))


DRY_SPELLS_SQL = f"""
WITH days AS (
    SELECT station, year, date, bool_and(value_c < 10) AS dry
    FROM ({RAIN_READINGS_SQL}) GROUP BY ALL),
runs AS (
    SELECT station, year, min(date) AS opens, count(*) AS length
    FROM (SELECT *, date - (row_number() OVER (PARTITION BY station ORDER BY date))::INT AS run
          FROM days WHERE dry)
    GROUP BY station, year, run)
SELECT station, year, coalesce(sum(length), 0)::INT AS dry_days,
       coalesce(max(length), 0)::INT AS longest_days,
       first(opens ORDER BY length DESC, opens) AS start_date
FROM (SELECT DISTINCT station, year FROM days) LEFT JOIN runs USING (station, year)
GROUP BY station, year
"""


def approx_tmax_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly TMAX percentiles, a per-station alternative to the 3-degree threshold."""
    return sketches.tmax_percentiles(read_table(spark, data_dir, "observations"))


def approx_anomaly_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's distribution of daily anomalies across stations, including the tails."""
    return sketches.anomaly_distribution(daily_anomalies(spark, data_dir))


def approx_network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and station-day counts per element, by year and overall."""
    return sketches.network_coverage(read_table(spark, data_dir, "observations"))
