"""Deduplication, versioning, upserts and backfills of the stored history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationlake.operators import revisions
from stationlake.operators.archive import get_latest_records
from stationlake.plans import history_store
from stationlake.queries.archive import NEWEST_SLOTS_SQL
from stationlake.queries.flags import PUBLISHED_AT
from stationlake.queries.lake import NORMALIZE_LAYOUTS_SQL
from stationlake.queries.readings import READINGS_SQL, readings_sql
from stationlake.sources.tables import read_table, write_table
from stationlake.sources.workspace import new_scratch_path

# The station to use for historical files that have no station ID.
DEFAULT_STATION = "STN00000001"


def deduplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per station, date and element, with its number of stored copies."""
    return revisions.deduplicate(read_table(spark, data_dir, "observations"))


DEDUPLICATE_OBSERVATIONS_SQL = f"""
SELECT station, date, element, first(value_c ORDER BY loaded_at DESC, value_c) AS value_c,
       max(loaded_at) AS loaded_at, count(*) AS copies, count(DISTINCT value_c) AS distinct_values
FROM ({READINGS_SQL}) GROUP BY station, date, element
"""


def observation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each observation's version history (SCD Type 2) to support point-in-time reads."""
    versions_df = revisions.versions(read_table(spark, data_dir, "observations"))
    return write_table(versions_df, new_scratch_path(spark, "versions"))


OBSERVATION_VERSIONS_SQL = f"""
WITH changes AS (
    SELECT * FROM (SELECT station, date, element, loaded_at, min(value_c) AS value_c
                   FROM ({READINGS_SQL}) GROUP BY ALL)
    QUALIFY value_c IS DISTINCT FROM
            lag(value_c) OVER (PARTITION BY station, date, element ORDER BY loaded_at))
SELECT station, date, element, (row_number() OVER loads)::INT AS version, value_c,
       loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
FROM changes WINDOW loads AS (PARTITION BY station, date, element ORDER BY loaded_at)
"""


def observations_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = PUBLISHED_AT
) -> DataFrame:
    """Return a snapshot of the observations as of ``moment``, to reproduce published results."""
    return revisions.snapshot_as_of(read_table(spark, data_dir, "observations"), moment)


OBSERVATIONS_AS_OF_SQL = f"""
SELECT station, date, element, avg(value_c) AS value_c, count(*) AS readings,
       first(value_c ORDER BY loaded_at DESC, value_c) AS latest_value_c
FROM ({READINGS_SQL}) WHERE loaded_at < TIMESTAMP '{PUBLISHED_AT}' GROUP BY station, date, element
"""


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and future-dated readings per load month."""
    return revisions.summarise_late_arrivals(
        read_table(spark, data_dir, "observations")
    )


LOAD_LATENESS_SQL = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS readings,
       count(*) FILTER (date > loaded_at::DATE) AS postdated,
       count(*) FILTER (date + 7 < loaded_at::DATE) AS over_a_week_old,
       count(*) FILTER (date + 31 < loaded_at::DATE) AS over_a_month_old,
       count(*) FILTER (date + 366 < loaded_at::DATE) AS over_a_year_old,
       min(date) AS earliest_date
FROM ({READINGS_SQL}) GROUP BY load_month
"""


def reconcile_archive_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, changed, archive-only and store-only days before merging a delivery."""
    records_df = get_latest_records(read_table(spark, data_dir, "archive_lines"))
    return revisions.reconcile(read_table(spark, data_dir, "observations"), records_df)


RECONCILE_ARCHIVE_WITH_STORE_SQL = f"""
SELECT station, element, year(date)::INT AS year,
       count(*) FILTER (abs(s.value_c - a.value_c) <= 1e-6) AS same_days,
       count(*) FILTER (abs(s.value_c - a.value_c) > 1e-6) AS changed_days,
       count(*) FILTER (s.value_c IS NULL) AS archive_only_days,
       count(*) FILTER (a.value_c IS NULL) AS store_only_days
FROM ({DEDUPLICATE_OBSERVATIONS_SQL}) s
FULL JOIN ({readings_sql(f"({NEWEST_SLOTS_SQL})")}) a USING (station, date, element)
GROUP BY ALL
"""


def upsert_archive_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, upsert the delivered months into it, and return the full table."""
    store = history_store.observation_store(
        spark, new_scratch_path(spark, "observations")
    )
    store.replace(read_table(spark, data_dir, "observations"))
    history_store.upsert_deliveries(store, read_table(spark, data_dir, "archive_lines"))
    return store.read()


UPSERT_ARCHIVE_REVISIONS_SQL = f"""
WITH delivered AS ({NEWEST_SLOTS_SQL})
SELECT * FROM observations ANTI JOIN delivered USING (station, year, month, element)
UNION ALL SELECT * FROM delivered
"""


def backfill_store_from_lake(
    spark: SparkSession, data_dir: str, default_station: str = DEFAULT_STATION
) -> DataFrame:
    """Store the current readings, backfill missing ones from the lake, and return the new rows."""
    store = history_store.reading_store(spark, new_scratch_path(spark, "readings"))
    history_store.store_current_readings(
        store, read_table(spark, data_dir, "observations")
    )
    lake_df = read_table(spark, data_dir, "lake_rows")
    history_store.backfill_from_lake(store, lake_df, default_station)
    backfilled_df = store.read().filter(col("file_path").isNotNull())
    return backfilled_df.select("station", "date", "element", "value_c", "file_path")


BACKFILL_STORE_FROM_LAKE_SQL = f"""
WITH candidates AS (
    SELECT * REPLACE (coalesce(station, '{DEFAULT_STATION}') AS station)
    FROM ({readings_sql(f"({NORMALIZE_LAYOUTS_SQL})")}))
SELECT station, date, element, value_c, file_path
FROM candidates ANTI JOIN ({READINGS_SQL}) USING (station, date, element)
QUALIFY row_number() OVER (PARTITION BY station, date, element
                           ORDER BY file_path DESC, row_no DESC) = 1
"""
