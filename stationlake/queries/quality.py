"""Data-quality reports on the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from stationlake.operators import quality
from stationlake.plans.history_store import quarantine
from stationlake.queries.readings import PIVOT_ELEMENTS_SQL, READINGS_SQL, dated_sql
from stationlake.sources.tables import read_with_inferred_schema, read_table
from stationlake.sources.workspace import new_scratch_path

EARLIEST_DATE = date(1995, 1, 1)
LATEST_DATE = date(2024, 12, 31)


def check_table_size(
    spark: SparkSession, data_dir: str, at_least: int = 365, at_most: int | None = None
) -> DataFrame:
    """Check the row count against bounds; the default minimum is one year of one element."""
    return quality.check_table_size(
        read_table(spark, data_dir, "observations"), at_least, at_most
    )


CHECK_TABLE_SIZE_SQL = """
SELECT count(*) AS row_count, 365::BIGINT AS at_least, NULL::BIGINT AS at_most,
       count(*) >= 365 AS passed
FROM observations
"""


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each station-month has the expected 31 rows per element."""
    return quality.check_row_counts(read_table(spark, data_dir, "observations"))


CHECK_ROW_COUNTS_SQL = """
SELECT station, year, month, count(*) AS row_count, 31 * count(DISTINCT element) AS expected_rows,
       ['short', 'ok', 'over'][sign(row_count - expected_rows) + 2] AS status
FROM observations GROUP BY station, year, month
"""


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected columns exist in the stored files and count their missing values."""
    return quality.check_columns(
        read_with_inferred_schema(spark, data_dir, "observations")
    )


CHECK_COLUMNS_SQL = """
WITH expected AS (
    SELECT unnest(['station', 'year', 'month', 'day', 'element', 'value_c', 'windspeed'])
           AS column_name, count(*) AS total_rows
    FROM observations),
cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM observations)
    ON COLUMNS(*) INTO NAME column_name VALUE cell)
SELECT column_name, column_type IS NOT NULL AS present, total_rows,
       total_rows - count(cell) FILTER (column_type <> 'DOUBLE' OR cell NOT LIKE '%nan')
       AS missing_rows
FROM expected LEFT JOIN (DESCRIBE observations) USING (column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_type, total_rows
"""


def check_date_range(
    spark: SparkSession,
    data_dir: str,
    earliest: date = EARLIEST_DATE,
    latest: date = LATEST_DATE,
) -> DataFrame:
    """Report each station's date range, missing days, and invalid or out-of-range dates."""
    return quality.check_date_range(
        read_table(spark, data_dir, "observations"), earliest, latest
    )


CHECK_DATE_RANGE_SQL = f"""
SELECT station, min(good_date) AS first_date, max(good_date) AS last_date,
       count(DISTINCT good_date) AS days,
       coalesce(last_date - first_date + 1 - days, 0) AS missing_days,
       count(*) FILTER (isfinite(value_c) AND date IS NULL) AS undated_rows,
       count(date) FILTER (isfinite(value_c) AND good_date IS NULL) AS out_of_range_rows
FROM (SELECT *, CASE WHEN isfinite(value_c) AND date BETWEEN '{EARLIEST_DATE}' AND '{LATEST_DATE}'
                     THEN date END AS good_date
      FROM ({dated_sql("observations")}))
GROUP BY station
"""


def check_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's days with implausible temperatures or with TMIN above TMAX."""
    return quality.check_temperature_range(read_table(spark, data_dir, "observations"))


CHECK_TEMPERATURE_RANGE_SQL = f"""
SELECT station, count(*) AS days,
       count(*) FILTER (round(tmax, 9) NOT BETWEEN -90 AND 60) AS bad_tmax_days,
       count(*) FILTER (round(tmin, 9) NOT BETWEEN -90 AND 60) AS bad_tmin_days,
       count(*) FILTER (round(tmin, 9) > round(tmax, 9)) AS inverted_days,
       bad_tmax_days + bad_tmin_days + inverted_days = 0 AS passed
FROM ({PIVOT_ELEMENTS_SQL}) WHERE coalesce(tmax, tmin) IS NOT NULL GROUP BY station
"""


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into accepted and rejected tables and count rows by station and outcome."""
    root = new_scratch_path(spark, "quarantine")
    observations_df = read_with_inferred_schema(spark, data_dir, "observations")
    accepted_df, rejected_df = quarantine(
        observations_df, f"{root}/accepted", f"{root}/refused"
    )
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("station", coalesce("reason", lit("accepted")).alias("outcome"))
        .agg(count("*").alias("row_count"))
    )


QUARANTINE_OBSERVATIONS_SQL = f"""
SELECT station,
       CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'incomplete_date'
            WHEN date IS NULL THEN 'impossible_date'
            WHEN element IS NULL THEN 'no_element'
            WHEN value_c IS NULL OR NOT isfinite(value_c) THEN 'no_value'
            WHEN element IN ('TMAX', 'TMIN', 'TAVG') AND value_c NOT BETWEEN -90 AND 60
                THEN 'implausible'
            ELSE 'accepted' END AS outcome,
       count(*) AS row_count
FROM ({dated_sql("observations")}) GROUP BY ALL
"""


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each station's temperature and precipitation records."""
    return quality.missing_day_gaps(read_table(spark, data_dir, "observations"))


MISSING_DAY_GAPS_SQL = f"""
SELECT station, element, lag(date) OVER (PARTITION BY station, element ORDER BY date) + 1
       AS gap_start, date - 1 AS gap_end, (date - gap_start)::INT AS days
FROM ({READINGS_SQL}) WHERE element IN ('TMAX', 'TMIN', 'PRCP') QUALIFY days > 0
"""


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-day spikes and stuck sensors, which a plain range check misses."""
    return quality.suspect_temperatures(read_table(spark, data_dir, "observations"))


SUSPECT_TEMPERATURES_SQL = f"""
WITH days AS (
    SELECT station, date, round(tmax, 9) AS tmax
    FROM ({PIVOT_ELEMENTS_SQL}) WHERE tmax IS NOT NULL),
fifth_equal_days AS (
    SELECT * FROM days
    WINDOW five AS (PARTITION BY station, tmax ORDER BY date RANGE INTERVAL 4 DAYS PRECEDING)
    QUALIFY count(*) OVER five = 5)
SELECT DISTINCT station, date - unnest(range(5))::INT AS date, tmax, 'stuck' AS reason
FROM fifth_equal_days
UNION ALL
SELECT d.*, 'spike' FROM days d
JOIN days b ON b.station = d.station AND b.date = d.date - 1
JOIN days a ON a.station = d.station AND a.date = d.date + 1
WHERE round(d.tmax - greatest(a.tmax, b.tmax), 9) > 15
   OR round(least(a.tmax, b.tmax) - d.tmax, 9) > 15
"""


def copied_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find whole months duplicated under another station, element, year or month."""
    return quality.find_duplicate_months(read_table(spark, data_dir, "observations"))


COPIED_MONTHS_SQL = f"""
WITH months AS (
    SELECT station, element, year, month, list([day, lowest] ORDER BY day) AS days
    FROM (SELECT station, element, year, month, day, min(value_c) AS lowest
          FROM ({READINGS_SQL}) GROUP BY ALL)
    GROUP BY ALL HAVING count(DISTINCT lowest) >= 10)
SELECT station, element, year, month, count(*) OVER (PARTITION BY days) AS copies,
       first(station) OVER alike AS first_station, first(element) OVER alike AS first_element,
       first(year) OVER alike AS first_year, first(month) OVER alike AS first_month
FROM months WINDOW alike AS (PARTITION BY days ORDER BY station, element, year, month)
QUALIFY copies > 1
"""
