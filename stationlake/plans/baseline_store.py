"""Persisted baselines, updated incrementally from each new batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stationlake.operators.baselines import baseline_totals, monthly_baseline
from stationlake.operators.frames import empty_dataframe
from stationlake.schemas import BIGINT, DOUBLE, INT, STRING, struct
from stationlake.sources.releases import ReleaseManager
from stationlake.sources.tables import write_table

# ``batch`` is the ID of the last batch that updated the row.
DAILY_BASELINES = struct(
    station=STRING,
    month=INT,
    day=INT,
    tmax_count=BIGINT,
    tmax_sum=DOUBLE,
    daily_mean=DOUBLE,
    batch=INT,
)
MONTHLY_BASELINES = struct(
    station=STRING, month=INT, readings=BIGINT, monthly_mean=DOUBLE
)


@dataclass(frozen=True)
class BaselineStore:
    """Daily and monthly baseline tables, published together and versioned by batch ID."""

    spark: SparkSession
    root: str

    def daily(self) -> DataFrame:
        """Read the daily baselines, which hold the totals used to score live rows."""
        return self._read("daily", DAILY_BASELINES)

    def monthly(self) -> DataFrame:
        """Read the monthly baselines."""
        return self._read("monthly", MONTHLY_BASELINES)

    def last_batch(self) -> int | None:
        """Return the ID of the last merged batch, or None if there is none."""
        release = ReleaseManager(self.spark, self.root).current()
        return release.number if release else None

    def fold_in(self, batch_id: int, observations: DataFrame) -> bool:
        """Merge a batch into the baselines and return whether it was applied.

        Batch IDs must increase. A batch at or below the last merged ID is skipped, so replaying it
        after a restart is idempotent.
        """
        last_batch_id = self.last_batch()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return False
        batch_totals = baseline_totals(observations).withColumn("batch", lit(batch_id))
        count = F.sum("tmax_count")
        total = F.sum("tmax_sum")
        updated = (
            batch_totals.unionByName(self.daily().drop("daily_mean"))
            .groupBy("station", "month", "day")
            .agg(
                count.alias("tmax_count"),
                total.alias("tmax_sum"),
                (total / count).alias("daily_mean"),
                F.max("batch").alias("batch"),
            )
        )
        with ReleaseManager(self.spark, self.root).publishing(batch_id) as folder:
            daily = write_table(updated, f"{folder}/daily")
            write_table(monthly_baseline(daily), f"{folder}/monthly")
        return True

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        release = ReleaseManager(self.spark, self.root).current()
        if release is None:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{release.folder}/{table_name}")
