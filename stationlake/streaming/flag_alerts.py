"""Alerts for stations that become unusually warm or cold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, equal_null, lag, max_by

from stationlake.functions.flags import AVERAGE
from stationlake.operators.live import READING_KEY
from stationlake.schemas import BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable
from stationlake.sources.workspace import cached
from stationlake.streaming.job import (
    partition_filter_since,
    restate_partitions,
    read_active_records,
)
from stationlake.streaming.live_scoring import LiveScoring

MONTH_END_FLAGS = struct(station=STRING, daily_flag=STRING, year=INT, month=INT)
ALERTS = struct(
    station=STRING,
    time_utc=TIMESTAMP,
    value_c=DOUBLE,
    daily_flag=STRING,
    previous_flag=STRING,
    withdrawn=BOOLEAN,
    year=INT,
    month=INT,
)

_STATION_MONTH = ["station", "year", "month"]


class FlagAlerts(LiveScoring):
    """Emits one alert each time a station's daily flag changes to Above or Below.

    Readings may arrive up to a day out of order, so each batch recomputes the affected months.
    A small state table stores each station's month-end flags, so earlier months are never reread.
    """

    @property
    def closing_flags(self) -> PartitionedTable:
        """The state table holding the last scored reading's flag per station and month."""
        return PartitionedTable(
            self.spark, f"{self.root}/closing_flags", MONTH_END_FLAGS
        )

    @property
    def alerts(self) -> PartitionedTable:
        """The table of all emitted alerts, including those marked ``withdrawn``."""
        return PartitionedTable(self.spark, f"{self.root}/alerts", ALERTS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            partition_filter = partition_filter_since(batch, col("time_utc"))
            if partition_filter is None:
                return
            super().apply(batch, batch_id)
        scored_readings = self.readings.read().filter(
            partition_filter & col("daily_flag").isNotNull()
        )
        closing_flag = max_by("daily_flag", "time_utc").alias("daily_flag")
        self.closing_flags.replace_folders(
            scored_readings.groupBy(*_STATION_MONTH).agg(closing_flag)
        )
        restate_partitions(
            self.alerts,
            partition_filter,
            _find_flag_transitions(scored_readings, self.closing_flags.read()),
            READING_KEY,
        )

    def result(self) -> DataFrame:
        return read_active_records(self.alerts)


def _find_flag_transitions(
    scored_readings: DataFrame, closing_flags: DataFrame
) -> DataFrame:
    station_window = Window.partitionBy("station").orderBy("year", "month")
    station_month_window = Window.partitionBy(*_STATION_MONTH).orderBy("time_utc")
    opening_flags = closing_flags.select(
        *_STATION_MONTH, lag("daily_flag").over(station_window).alias("opening_flag")
    )
    previous_flag = coalesce(
        lag("daily_flag").over(station_month_window), "opening_flag"
    )
    return (
        scored_readings.join(opening_flags, _STATION_MONTH)
        .withColumn("previous_flag", previous_flag)
        .filter(
            (col("daily_flag") != AVERAGE) & ~equal_null("daily_flag", "previous_flag")
        )
        .select(*_STATION_MONTH, "time_utc", "value_c", "daily_flag", "previous_flag")
    )
