"""Queries on the data lake of historical files with mixed layouts."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import layouts
from stationlake.operators.days import summarise_days
from stationlake.queries.archive import integer_sql
from stationlake.queries.readings import readings_sql
from stationlake.sources.tables import read_table


def _truncate_to_int_sql(text: str) -> str:
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"""CASE WHEN regexp_full_match({text}, '{number_pattern}')
                    THEN try_cast(trunc(try_cast(trim({text}) AS DOUBLE)) AS INT) END"""


def _partition_value_sql(name: str) -> str:
    segments = f"[part FOR part IN string_split(file_path, '/') IF starts_with(part, '{name}=')]"
    return integer_sql(f"substr(({segments})[-1], {len(name) + 2})")


LAKE_ROW_FACTS_SQL = f"""
SELECT *, {_partition_value_sql("year")} AS folder_year, {_partition_value_sql("month")} AS folder_month,
       {_truncate_to_int_sql("year")} AS own_year, {_truncate_to_int_sql("month")} AS own_month,
       count(year) OVER (PARTITION BY file_path) > 0 AS has_year,
       count(month) OVER (PARTITION BY file_path) > 0 AS has_month,
       CASE WHEN datatype IS NOT NULL AND isfinite(value) THEN 'legacy'
            WHEN element IS NOT NULL AND isfinite(value_c) THEN 'long'
            WHEN isfinite(tmax) OR isfinite(tmin) OR isfinite(prcp) THEN 'wide'
            ELSE 'empty' END AS layout
FROM lake_rows
"""


def load_lake_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Parquet rows, using partition values when a file has no year or month."""
    return layouts.load_lake(read_table(spark, data_dir, "lake_rows"))


LOAD_LAKE_FILES_SQL = f"""
SELECT file_path, row_no, station, if(has_year, own_year, folder_year) AS year,
       if(has_month, own_month, folder_month) AS month, {_truncate_to_int_sql("day")} AS day,
       element, value_c, datatype, value, tmax, tmin, prcp, windspeed
FROM ({LAKE_ROW_FACTS_SQL}) WHERE ends_with(file_path, '.parquet')
"""


def split_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detected layout of each loaded row, to trace a reading back to its source."""
    layout_df = layouts.with_layout(load_lake_files(spark, data_dir))
    return layout_df.select(
        "file_path", "row_no", "station", "year", "month", "day", "layout"
    )


SPLIT_LAYOUTS_SQL = f"""
SELECT file_path, row_no, loaded.station, loaded.year, loaded.month, loaded.day, layout
FROM ({LOAD_LAKE_FILES_SQL}) loaded JOIN ({LAKE_ROW_FACTS_SQL}) USING (file_path, row_no)
"""


def normalize_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize long, legacy Fahrenheit and wide rows into one long-format table."""
    return layouts.normalize(load_lake_files(spark, data_dir))


NORMALIZE_LAYOUTS_SQL = f"""
WITH loaded AS (
    SELECT *, coalesce(datatype IS NOT NULL AND isfinite(value), false) AS is_legacy,
           coalesce(element IS NOT NULL AND isfinite(value_c), false) AS is_long
    FROM ({LOAD_LAKE_FILES_SQL})),
wide AS (SELECT * FROM loaded WHERE NOT is_legacy AND NOT is_long),
stacked AS (
    SELECT *, datatype AS code,
           if(datatype IN ('TMAX', 'TMIN', 'TAVG'), (value / 10 - 32) * 5 / 9, value) AS amount
    FROM loaded WHERE is_legacy
    UNION ALL SELECT *, element, value_c FROM loaded WHERE is_long AND NOT is_legacy
    UNION ALL SELECT *, 'TMAX', tmax FROM wide WHERE isfinite(tmax)
    UNION ALL SELECT *, 'TMIN', tmin FROM wide WHERE isfinite(tmin)
    UNION ALL SELECT *, 'PRCP', prcp FROM wide WHERE isfinite(prcp))
SELECT file_path, row_no, station, year, month, day, code AS element, amount AS value_c,
       CASE WHEN isfinite(windspeed) THEN windspeed END AS windspeed
FROM stacked
"""


def first_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one wind speed per station-day in the lake, or null if none was recorded."""
    return summarise_days(normalize_layouts(spark, data_dir)).select(
        "station", "date", "windspeed"
    )


FIRST_PER_DATE_SQL = f"""
SELECT station, date, any_value(windspeed ORDER BY element, value_c, windspeed) AS windspeed
FROM ({readings_sql(f"({NORMALIZE_LAYOUTS_SQL})")}) WHERE element IN ('TMAX', 'TMIN', 'PRCP')
GROUP BY station, date
"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, rows and readings in a dry run of the daily pipeline."""
    return layouts.count_rows_by_stage(load_lake_files(spark, data_dir))


STAGE_COUNTS_SQL = f"""
WITH normalized AS ({NORMALIZE_LAYOUTS_SQL})
SELECT count(DISTINCT file_path) AS files, count(*) AS rows_loaded,
       (SELECT count(*) FROM normalized) AS rows_normalized,
       (SELECT count(*) FROM normalized
        WHERE year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL) AS rows_complete
FROM ({LOAD_LAKE_FILES_SQL})
"""


def element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the elements and years available in the lake for each station."""
    return layouts.build_element_inventory(normalize_layouts(spark, data_dir))


ELEMENT_INVENTORY_SQL = f"""
SELECT station, element, count(*) AS readings, list_sort(list_distinct(list(year))) AS years
FROM ({NORMALIZE_LAYOUTS_SQL}) GROUP BY station, element
"""


def lake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lake file's layouts, year source and count of rows in the wrong partition."""
    return layouts.audit_files(read_table(spark, data_dir, "lake_rows"))


LAKE_FILE_AUDIT_SQL = f"""
SELECT file_path, ends_with(file_path, '.parquet') AS loaded,
       count(*) FILTER (layout = 'legacy') AS legacy_rows,
       count(*) FILTER (layout = 'long') AS long_rows,
       count(*) FILTER (layout = 'wide') AS wide_rows,
       count(*) FILTER (layout = 'empty') AS empty_rows,
       CASE WHEN has_year THEN 'file' WHEN folder_year IS NOT NULL THEN 'path'
            ELSE 'none' END AS year_source,
       count(*) FILTER (own_year <> folder_year) AS misfiled_rows
FROM ({LAKE_ROW_FACTS_SQL}) GROUP BY file_path, has_year, folder_year
"""


def lake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting readings in the lake files, which the daily table would silently average."""
    return layouts.find_conflicts(normalize_layouts(spark, data_dir))


LAKE_CONFLICTS_SQL = f"""
SELECT station, date, element, count(*) AS readings,
       min(value_c) AS low, first(file_path ORDER BY value_c, file_path) AS low_file,
       max(value_c) AS high, last(file_path ORDER BY value_c, file_path) AS high_file
FROM ({readings_sql(f"({NORMALIZE_LAYOUTS_SQL})")})
GROUP BY station, date, element HAVING round(high - low, 9) > 0.1
"""
