"""I/O for the standard input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stationlake import schemas
from stationlake.sources import filesystem

SCHEMAS = {
    "observations": schemas.OBSERVATIONS,
    "archive_lines": schemas.ARCHIVE_LINES,
    "lake_rows": schemas.LAKE_ROWS,
    "live_payloads": schemas.LIVE_PAYLOADS,
    "locations": schemas.LOCATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet from ``path`` using the declared schema of a standard table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stream_with_schema(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the declared schema of a standard table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # A streaming source needs a directory or a glob, so match the single file with a glob.
        path = f"{filesystem.escape_glob(path[:-1])}[{path[-1]}]"
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table using its declared schema."""
    return read_with_schema(spark, name, table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a standard table using the merged schema of its files, for schema validation."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table as a file stream."""
    return stream_with_schema(spark, name, table_path(data_dir, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
