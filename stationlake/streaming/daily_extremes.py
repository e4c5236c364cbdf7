"""Provisional daily highs, lows and peak wind from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from stationlake.functions.dates import DEFAULT_ZONE
from stationlake.operators.live import prepare_live
from stationlake.schemas import DATE, DOUBLE, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable
from stationlake.streaming.job import StreamJob

DAILY_EXTREMES = struct(
    station=STRING,
    date=DATE,
    high=DOUBLE,
    low=DOUBLE,
    max_windspeed=DOUBLE,
    first_time_utc=TIMESTAMP,
    last_time_utc=TIMESTAMP,
    year=INT,
    month=INT,
)


class DailyExtremes(StreamJob):
    """Updates each station-day's extremes from ``live_payloads``, accepting arbitrarily late data.

    Each reading is treated as a partial daily aggregate. Aggregates are merged with min and max,
    so duplicate readings do not affect the result.
    """

    def __init__(self, spark: SparkSession, root: str, zone: str = DEFAULT_ZONE):
        super().__init__(spark, root)
        self.zone = zone
        self.table = PartitionedTable(spark, f"{root}/days", DAILY_EXTREMES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_live(stream, self.zone).select(
            "station",
            to_date("date").alias("date"),
            col("value_c").alias("high"),
            col("value_c").alias("low"),
            col("windspeed").alias("max_windspeed"),
            col("time_utc").alias("first_time_utc"),
            col("time_utc").alias("last_time_utc"),
            "year",
            "month",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(
            _merge_daily_extremes(batch),
            lambda stored, updates: _merge_daily_extremes(stored.unionByName(updates)),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("year", "month")


def _merge_daily_extremes(df: DataFrame) -> DataFrame:
    return df.groupBy("station", "date", "year", "month").agg(
        *(
            F.max(name).alias(name)
            for name in ("high", "max_windspeed", "last_time_utc")
        ),
        *(F.min(name).alias(name) for name in ("low", "first_time_utc")),
    )
