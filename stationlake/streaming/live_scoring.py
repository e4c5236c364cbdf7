"""Streaming jobs that score live readings against stored baselines."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from stationlake.functions.dates import DEFAULT_ZONE, month_parts
from stationlake.operators import live
from stationlake.operators.baselines import calendar_means
from stationlake.operators.frames import get_first_per_key, last_per_key
from stationlake.plans.baseline_store import BaselineStore
from stationlake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable
from stationlake.sources.releases import SnapshotTable
from stationlake.sources.workspace import cached, materialize
from stationlake.streaming.job import StreamJob

MAX_READING_AGE = timedelta(hours=24)

_READING_SCHEMA = struct(
    station=STRING, time_utc=TIMESTAMP, date=TIMESTAMP, value_c=DOUBLE
)
CURRENT_CONDITIONS = struct(_READING_SCHEMA, daily_flag=STRING)
SCORED_READINGS = struct(
    _READING_SCHEMA, windspeed=DOUBLE, daily_flag=STRING, monthly_flag=STRING
)
STORED_READINGS = struct(
    SCORED_READINGS, fetched_at=TIMESTAMP, request_id=BIGINT, year=INT, month=INT
)


class ScoringJob(StreamJob):
    """Base job that scores ``live_payloads`` against a baseline store without reading history.

    The baseline means are materialized at construction, so refreshing the store does not affect
    a running job. Flags that have already been written are never recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        baselines: BaselineStore,
        zone: str = DEFAULT_ZONE,
    ):
        super().__init__(spark, root)
        if baselines.last_batch() is None:
            raise ValueError(f"No baselines have been stored at {baselines.root}.")
        self.means = materialize(calendar_means(baselines.daily()), "calendar-means")
        self.zone = zone

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Convert usable requests to live readings and flag them against the baseline means."""
        return live.score_against_means(
            live.live_rows(requests_df, self.zone), self.means
        )


class LiveScoring(ScoringJob):
    """Appends readings with daily and monthly flags, keeping the earliest request per reading.

    Readings more than a day old at fetch time are dropped, which bounds the partitions each batch
    must scan for duplicates. A partition is rewritten only when a reading's earliest request
    arrives out of order, or during small-file compaction, which runs once every
    ``compact_every`` batches.
    """

    compact_every = 100

    @property
    def readings(self) -> PartitionedTable:
        """The scored readings table, partitioned by the year and month of ``time_utc``."""
        path = f"{self.root}/readings"
        return PartitionedTable(
            self.spark, path, STORED_READINGS, appended_by="time_utc"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_fresh = col("time_utc") >= col("fetched_at") - lit(MAX_READING_AGE)
        return live.filter_usable_requests(stream_df).filter(is_fresh).drop("error")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.score(_first(batch_df))
        incoming_df = scored_df.withColumns(month_parts("time_utc")).select(
            *STORED_READINGS.names
        )
        if not self.readings.exists():
            self.readings.replace_folders(incoming_df)
            return
        request_order = F.struct(*live.REQUEST_ORDER)
        join_keys = list(live.READING_KEY)
        with cached(incoming_df):
            existing_df = self.readings.read_beside(incoming_df).select(
                *join_keys, request_order.alias("held")
            )
            with cached(incoming_df.join(existing_df, join_keys, "left")) as joined_df:
                if joined_df.filter(request_order < col("held")).isEmpty():
                    self.readings.append(joined_df.filter(isnull("held")))
                else:
                    self.readings.merge(
                        incoming_df, lambda stored, new: _first(stored.unionByName(new))
                    )
        if batch_id % self.compact_every == 0:
            self.readings.compact()

    def result(self) -> DataFrame:
        return self.readings.read().select(*SCORED_READINGS.names)


class LatestReading(ScoringJob):
    """Maintains the latest reading per station, using its most recent correction.

    The state is only one row per station, so it lives in Spark's state store and every batch
    publishes a full snapshot.
    """

    output_mode = "complete"

    @property
    def conditions(self) -> SnapshotTable:
        """The snapshot table of current conditions."""
        return SnapshotTable(self.spark, f"{self.root}/conditions", CURRENT_CONDITIONS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests_df = live.filter_usable_requests(stream_df).drop("error", "windspeed")
        return last_per_key(requests_df, ["station"], ["time_utc", *live.REQUEST_ORDER])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.conditions.replace(self.score(batch_df))

    def result(self) -> DataFrame:
        return self.conditions.read()


def _first(requests_df: DataFrame) -> DataFrame:
    return get_first_per_key(requests_df, live.READING_KEY, live.REQUEST_ORDER)
