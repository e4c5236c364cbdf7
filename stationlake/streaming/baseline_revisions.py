"""Incremental monthly baselines in which revised values replace earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, year

from stationlake.functions.units import TMAX
from stationlake.operators.days import filter_valid_readings
from stationlake.operators.revisions import get_latest_values
from stationlake.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, struct
from stationlake.sources.partitioned import PartitionedTable
from stationlake.sources.releases import SnapshotTable
from stationlake.streaming.job import StreamJob

CURRENT_VALUES = struct(
    station=STRING,
    date=DATE,
    element=STRING,
    value_c=DOUBLE,
    loaded_at=TIMESTAMP,
    year=INT,
)
MONTH_TOTALS = struct(station=STRING, month=INT, days=BIGINT, total=DOUBLE, year=INT)
REVISED_BASELINES = struct(station=STRING, month=INT, days=BIGINT, monthly_mean=DOUBLE)


class BaselineRevisions(StreamJob):
    """Maintains the latest TMAX per station-day from ``observations``, and its monthly means.

    Each batch rewrites the values and monthly totals in the affected year partitions. Baselines
    are then aggregated from the totals, which avoids reading daily values for other years.
    """

    reads = "observations"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.values = PartitionedTable(
            spark, f"{root}/values", CURRENT_VALUES, ["year"]
        )
        self.totals = PartitionedTable(
            spark, f"{root}/month_totals", MONTH_TOTALS, ["year"]
        )
        self.baselines = SnapshotTable(spark, f"{root}/baselines", REVISED_BASELINES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_readings(stream, TMAX).select(*CURRENT_VALUES.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partition_filter = self.values.folders_of(batch)
        self.values.rewrite(
            partition_filter, lambda stored: _upsert_current_values(stored, batch)
        )
        daily_values = (
            self.values.read()
            .filter(partition_filter)
            .withColumn("month", month("date"))
        )
        self.totals.replace_folders(
            daily_values.groupBy("station", "year", "month").agg(
                count("*").alias("days"), F.sum("value_c").alias("total")
            )
        )
        day_count = F.sum("days")
        self.baselines.replace(
            self.totals.read()
            .groupBy("station", "month")
            .agg(
                day_count.alias("days"),
                (F.sum("total") / day_count).alias("monthly_mean"),
            )
        )

    def result(self) -> DataFrame:
        return self.baselines.read()


def _upsert_current_values(stored: DataFrame, updates: DataFrame) -> DataFrame:
    return get_latest_values(stored.unionByName(updates)).withColumn(
        "year", year("date")
    )
