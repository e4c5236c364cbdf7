"""Queries that parse raw archive lines, quarantine rejects and audit source files."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import archive
from stationlake.plans.ingest import quarantine_lines
from stationlake.schemas import DAY_SLOTS
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import new_scratch_path


def integer_sql(text: str) -> str:
    """Build SQL that strictly parses ``text`` as an integer, yielding null if it is invalid."""
    return f"if(regexp_full_match({text}, ' *[+-]?[0-9]+ *'), try_cast({text} AS INT), NULL)"


HEADED_LINES_SQL = f"""
SELECT *, substr(line, 1, 11) AS station, {integer_sql("substr(line, 12, 4)")} AS year,
       {integer_sql("substr(line, 16, 2)")} AS month, substr(line, 18, 4) AS element
FROM archive_lines
"""

LINE_SLOTS_SQL = f"""
SELECT *, {integer_sql("substr(line, 14 + 8 * day, 5)")} AS written,
       nullif(written, -9999) AS value,
       CASE WHEN element IN ('TMAX', 'TMIN', 'TAVG') THEN value / 10 ELSE value END AS value_c
FROM (SELECT *, unnest(range(1, 32))::INT AS day
      FROM ({HEADED_LINES_SQL}) WHERE year IS NOT NULL AND month IS NOT NULL)
"""

NEWEST_SLOTS_SQL = f"""
SELECT station, year, month, element, value, day, value_c, landed_at FROM ({LINE_SLOTS_SQL})
QUALIFY row_number() OVER (PARTITION BY station, year, month, element, day
                           ORDER BY landed_at DESC, file_path DESC, line_no DESC) = 1
"""


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed line into header fields and an array of 31 values."""
    records_df = archive.parse_records(
        read_table(spark, data_dir, "archive_lines"), "drop"
    )
    return archive.with_slot_values(records_df).drop("landed_at")


PARSE_RECORDS_SQL = f"""
SELECT file_path, line_no, station, year, month, element, list(value ORDER BY day) AS "values"
FROM ({LINE_SLOTS_SQL}) GROUP BY ALL
"""


def explode_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each well-formed line into 31 day slots, with temperatures in degrees Celsius."""
    records_df = archive.parse_records(
        read_table(spark, data_dir, "archive_lines"), "drop"
    )
    return archive.expand_days(records_df).select(*DAY_SLOTS.names)


DAY_SLOTS_SQL = (
    f"SELECT station, year, month, element, value, day, value_c FROM ({LINE_SLOTS_SQL})"
)


def archive_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that would fail ingestion, with their file, line number and reason."""
    lines_df = read_table(spark, data_dir, "archive_lines").drop("landed_at")
    return quarantine_lines(lines_df, new_scratch_path(spark, "archive-rejects"))


ARCHIVE_REJECTS_SQL = f"""
SELECT file_path, line_no, line,
       CASE WHEN regexp_full_match(line, ' *') THEN 'blank'
            WHEN year IS NULL THEN 'bad_year' ELSE 'bad_month' END AS reason
FROM ({HEADED_LINES_SQL}) WHERE year IS NULL OR month IS NULL
"""


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and duplicate lines and valid, missing and unparseable values per file."""
    return archive.audit_files(read_table(spark, data_dir, "archive_lines"))


ARCHIVE_FILE_AUDIT_SQL = f"""
WITH files AS (
    SELECT file_path, count(*) AS lines,
           count(*) FILTER (year IS NULL OR month IS NULL) AS malformed_lines,
           count(*) - count(DISTINCT line) AS repeated_lines
    FROM ({HEADED_LINES_SQL}) GROUP BY file_path)
SELECT files.*, count(*) FILTER (written <> -9999) AS value_slots,
       count(*) FILTER (written = -9999) AS missing_slots,
       count(day) FILTER (written IS NULL) AS unreadable_slots
FROM files LEFT JOIN ({LINE_SLOTS_SQL}) USING (file_path) GROUP BY ALL
"""


def archive_quality_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that failed the provider's quality check or are flagged as trace amounts."""
    records_df = archive.parse_records(
        read_table(spark, data_dir, "archive_lines"), "drop"
    )
    return archive.count_quality_flags(records_df)


ARCHIVE_QUALITY_MARKS_SQL = f"""
SELECT station, element, year, count(*) AS value_slots,
       count(*) FILTER (substr(line, 20 + 8 * day, 1) NOT IN ('', ' ')) AS failed_slots,
       count(*) FILTER (substr(line, 19 + 8 * day, 1) = 'T') AS trace_slots
FROM ({LINE_SLOTS_SQL}) WHERE value IS NOT NULL GROUP BY station, element, year
"""
