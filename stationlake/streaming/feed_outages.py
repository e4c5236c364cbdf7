"""Live feed outage detection based on runs of failed requests."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag, last_day, lit

from stationlake.functions.dates import (
    EPOCH,
    month_parts,
    seconds_between,
    timestamp_literal,
)
from stationlake.schemas import BIGINT, BOOLEAN, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable
from stationlake.sources.workspace import cached
from stationlake.streaming.job import (
    StreamJob,
    partition_filter_since,
    restate_partitions,
    read_active_records,
)

FAILURES = struct(
    request_id=BIGINT, station=STRING, fetched_at=TIMESTAMP, year=INT, month=INT
)
FAILURE_RUNS = struct(
    station=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    failures=BIGINT,
    year=INT,
    month=INT,
)
OUTAGES = struct(FAILURE_RUNS, withdrawn=BOOLEAN)


class FeedOutages(StreamJob):
    """Sessionizes each station's failures in ``live_payloads`` that are at most ``gap`` apart.

    A late-arriving failure may extend an outage or merge two. The job stores failures and their
    runs by month. Each batch rebuilds the runs in the affected months and merges runs across month
    boundaries. Outages are partitioned by the month in which they ended.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        gap: timedelta = timedelta(minutes=90),
        min_failures: int = 4,
    ):
        super().__init__(spark, root)
        self.gap = gap
        self.min_failures = min_failures
        self.failures = PartitionedTable(
            spark, f"{root}/failures", FAILURES, appended_by="fetched_at"
        )
        self.monthly_runs = PartitionedTable(
            spark, f"{root}/monthly_runs", FAILURE_RUNS
        )
        self.outages = PartitionedTable(spark, f"{root}/outages", OUTAGES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        failures = stream.filter(col("error").isNotNull())
        return failures.withColumns(month_parts("fetched_at")).select(*FAILURES.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        gap = lit(self.gap)
        with cached(batch.distinct()) as new_failures:
            partition_filter = partition_filter_since(
                new_failures, col("fetched_at") - gap
            )
            if partition_filter is None:
                return
            self.failures.insert_missing(new_failures, ["request_id"])
        bucketed_runs = self._bursts(self.failures.read().filter(partition_filter))
        self.monthly_runs.replace_folders(
            _merge_failure_runs(bucketed_runs, ["station", "year", "month"], gap)
        )

        may_span_months = last_day(col("ended_at") + gap) != last_day("ended_at")
        partial_runs = self.monthly_runs.read().filter(
            partition_filter | may_span_months
        )
        runs = _merge_failure_runs(partial_runs, ["station"], gap).withColumns(
            month_parts("ended_at")
        )
        outages = runs.filter(partition_filter & (col("failures") >= self.min_failures))
        restate_partitions(
            self.outages,
            partition_filter,
            outages,
            ["station", "started_at", "year", "month"],
        )

    def result(self) -> DataFrame:
        return read_active_records(self.outages)

    def _bursts(self, failures: DataFrame) -> DataFrame:
        """Pre-aggregate failures into time buckets of length ``gap``.

        Failures in the same bucket always belong to one run, so they can be combined map-side.
        """
        epoch_seconds = seconds_between(timestamp_literal(EPOCH), col("fetched_at"))
        time_bucket = floor(epoch_seconds / int(self.gap.total_seconds()))
        return failures.groupBy(
            "station", "year", "month", time_bucket.alias("slot")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
        )


def _merge_failure_runs(runs: DataFrame, keys: Sequence[str], gap: Column) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("started_at")
    is_new_run = col("started_at") > lag("ended_at").over(window) + gap
    numbered_runs = runs.withColumn("apart", is_new_run).withColumn(
        "run", count_if("apart").over(window)
    )
    return (
        numbered_runs.groupBy(*keys, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
        )
        .drop("run")
    )
