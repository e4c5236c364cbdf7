"""Split a backlog into the batches that a scheduled job would have processed."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, make_ym_interval

from stationlake.functions.dates import month_number, timestamp_literal


def split_into_calendar_batches(
    df: DataFrame, arrival_column: str, months: int
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield the start time and rows of each non-empty calendar period, oldest first.

    ``months`` is 3 for quarters and 12 for years. Each batch is a range filter on
    ``arrival_column``, so predicate pushdown skips the files and row groups of other periods.
    """
    arrival_ts = col(arrival_column)
    period = floor(month_number(F.year(arrival_ts), F.month(arrival_ts)) / months)
    for (period_idx,) in sorted(df.select(period).dropna().distinct().collect()):
        year, month = divmod(period_idx * months, 12)
        start = datetime(year, month + 1, 1)
        start_ts = timestamp_literal(start)
        end_ts = start_ts + make_ym_interval(months=lit(months))
        yield start, df.filter((arrival_ts >= start_ts) & (arrival_ts < end_ts))
