"""CSV reader and writer for the published daily table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from stationlake.functions.units import PUBLISHED_ELEMENTS
from stationlake.operators.frames import conform_to_schema
from stationlake.schemas import DAILY_VALUES, STRING, struct
from stationlake.sources.releases import ReleaseManager

STATION_SERIES = struct(station=STRING)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


@dataclass(frozen=True)
class PublishResult:
    """The output path, total row count and live row count of a published daily table.

    ``folder`` is the subdirectory of ``path`` that contains this release's CSV part files.
    """

    path: str
    records: int
    live_rows: int
    folder: str = field(compare=False)


def write_daily_csv(
    table: DataFrame, path: str, *, ordered: bool = False, compressed: bool = False
) -> PublishResult:
    """Publish the table under ``path`` as CSV part files, counting rows during the write.

    ``read_daily_csv`` returns the previous release until this one is committed, even if the run
    fails. Element columns use their codes as headers, and nulls are written as empty fields.
    ``ordered`` adds a sort so that the part files, in name order, list historical rows by date
    followed by live rows. ``compressed`` writes the same content as ``.csv.gz``.
    """
    if ordered:
        table = table.orderBy(col("source").isNotNull(), "date")
    metrics = Observation()
    with ReleaseManager(table.sparkSession, path).publishing() as folder:
        (
            table.withColumnsRenamed(
                {element.lower(): element for element in PUBLISHED_ELEMENTS}
            )
            .observe(
                metrics, count("*").alias("records"), count("source").alias("live_rows")
            )
            .write.mode("overwrite")
            .options(**_CSV_OPTIONS, timestampNTZFormat=_DATE_FORMAT)
            .options(**(_FAST_GZIP_OPTIONS if compressed else {}))
            .csv(folder)
        )
    return PublishResult(path, **metrics.get, folder=folder)


def read_daily_csv(
    spark: SparkSession, path: str, series_schema: StructType = STATION_SERIES
) -> DataFrame:
    """Read the daily table from a CSV file, a directory of part files or a root's current release.

    Columns are matched by header, ignoring order and case. Missing columns and values that cannot
    be cast become null. Dates may include a time of day, and year, month and day values may
    include a decimal point.
    """
    release = ReleaseManager(spark, path).current()
    # Use a null marker that never occurs, so empty fields are null but quoted empty strings remain.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue="\0", enforceSchema=False)
    raw_df = reader.csv(release.folder if release else path)
    date_parts = [
        name for name in raw_df.columns if name.lower() in ("year", "month", "day")
    ]
    parsed_df = raw_df.withColumns(
        {name: col(name).try_cast("double") for name in date_parts}
    )
    return conform_to_schema(parsed_df, StructType([*series_schema, *DAILY_VALUES]))
