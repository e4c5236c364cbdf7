"""Streaming ingestion of archive files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationlake.operators.archive import DELIVERY_ORDER, RECORD_KEY, get_latest_records
from stationlake.operators.revisions import replace_months
from stationlake.plans.ingest import long_table, quarantine_lines
from stationlake.schemas import BIGINT, DAY_SLOTS, STRING, TIMESTAMP, struct
from stationlake.streaming.job import StreamJob

DELIVERED_SLOTS = struct(
    DAY_SLOTS, landed_at=TIMESTAMP, file_path=STRING, line_no=BIGINT
)


class ArchiveIngest(StreamJob):
    """Upserts the latest delivery per station, month and element from ``archive_lines``.

    Each row stores its delivery metadata, so a late-arriving older delivery cannot overwrite it.
    Malformed lines are written to ``quarantine``, in one directory per batch.
    """

    reads = "archive_lines"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = long_table(spark, f"{root}/observations", DELIVERED_SLOTS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        quarantine_lines(batch, f"{self.root}/quarantine/batch={batch_id}")
        self.table.merge(get_latest_records(batch), _upsert_latest_delivery)

    def result(self) -> DataFrame:
        return self.table.read().drop("file_path", "line_no")


def _upsert_latest_delivery(stored: DataFrame, records: DataFrame) -> DataFrame:
    delivery_order = F.struct(*DELIVERY_ORDER)
    stored_deliveries = stored.filter(col("day") == 1).select(
        *RECORD_KEY, delivery_order.alias("held")
    )
    updates = records.join(stored_deliveries, list(RECORD_KEY), "left").filter(
        col("held").isNull() | (delivery_order >= col("held"))
    )
    return replace_months(stored, updates)
