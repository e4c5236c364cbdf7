"""Readers for fixed-width archive files.

A path can be a file, a glob pattern or a directory tree. Uncompressed files are splittable, so a
single large file is still read by many tasks.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from stationlake.functions.dates import to_utc_ntz
from stationlake.operators.frames import lookup_join
from stationlake.schemas import ARCHIVE_LINES
from stationlake.sources.workspace import materialize


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read archive files as one row per line, with ``file_path`` and ``line`` columns."""
    return _read_text(spark, path).select(
        "_metadata.file_path", col("value").alias("line")
    )


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read files as an ``archive_lines`` table with line numbers and file modification times.

    Line numbers are computed within each input split and offset by the line counts of the
    preceding splits, which avoids sorting a whole file in a single task.
    """
    lines = _read_text(spark, path).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        to_utc_ntz(col("_metadata.file_modification_time")).alias("landed_at"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "delivered-lines")
    split_stats = lines.groupBy("file_path", "split").agg(
        count("*").alias("lines"), F.max("position").alias("last_position")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_path").orderBy("split"))
    offsets = split_stats.withColumn("offset", last_line_no - col("last_position"))
    return (
        lookup_join(lines, offsets, ["file_path", "split"])
        .withColumn("line_no", col("position") + col("offset"))
        .select(*ARCHIVE_LINES.names)
    )


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("recursiveFileLookup", True).text(path)
