"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, year
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.dates import month_number
from stationlake.sources.partitioned import PartitionedTable


class StreamJob(ABC):
    """A job that streams the standard table named by ``reads`` and updates tables under ``root``.

    The checkpoint tracks processed files, and Spark replays the in-flight batch after a restart.
    ``apply`` is idempotent in every job, so a restart causes no data loss or duplicates.

    Jobs that accept arbitrarily late data cannot evict state with a watermark. They store their
    state in partitioned tables instead, and each batch reads only the affected partitions.
    """

    reads = "live_payloads"
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


def partition_filter_since(df: DataFrame, timestamp: Column) -> Column | None:
    """Return a filter for months from the earliest ``timestamp`` on, or None if ``df`` is empty."""
    min_month = df.agg(F.min(month_number(year(timestamp), month(timestamp)))).first()[
        0
    ]
    return (
        None
        if min_month is None
        else month_number(col("year"), col("month")) >= min_month
    )


def restate_partitions(
    table: PartitionedTable,
    partition_filter: Column,
    records: DataFrame,
    keys: Sequence[str],
) -> None:
    """Rewrite the matching partitions with ``records``, marking obsolete rows as ``withdrawn``.

    Late data can invalidate a record that a consumer has already acted on. Soft-deleting the
    record lets the consumer detect the retraction.
    """

    def update(stored: DataFrame) -> DataFrame:
        obsolete_records = stored.join(records, list(keys), "left_anti")
        return records.withColumn("withdrawn", lit(False)).unionByName(
            obsolete_records.withColumn("withdrawn", lit(True))
        )

    table.rewrite(partition_filter, update)


def read_active_records(table: PartitionedTable) -> DataFrame:
    """Read the records written by ``restate_partitions`` that have not been withdrawn."""
    return table.read().filter(~col("withdrawn")).drop("withdrawn", *table.partition_by)
