"""Approximate percentiles and distinct counts from mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from stationlake.functions.units import TMAX
from stationlake.operators.days import filter_valid_readings

# 2**14 HyperLogLog registers give distinct counts with a standard error under 1 percent.
_REGISTER_BITS = 14


def tmax_percentiles(observations: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate p10, p50 and p90 of maximum temperature per station and calendar month."""
    by_month = filter_valid_readings(observations, TMAX).groupBy("station", "month")
    return _approx_percentiles(
        by_month, "value_c", (10, 50, 90), rank_error, "readings"
    )


def anomaly_distribution(anomalies: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the quartiles, p1 and p99 of daily anomalies per year across all stations."""
    by_year = anomalies.groupBy("year")
    return _approx_percentiles(
        by_year, "anomaly", (1, 25, 50, 75, 99), rank_error, "station_days"
    )


def network_coverage(observations: DataFrame) -> DataFrame:
    """Count readings and estimate distinct stations and station-days per element and year.

    Rows with a null ``year`` hold the rollup across all years.
    """

    def build_sketch(value: Column) -> Column:
        return hll_sketch_agg(value, _REGISTER_BITS)

    yearly_sketches = (
        filter_valid_readings(observations)
        .groupBy("year", "element")
        .agg(
            count("*").alias("readings"),
            build_sketch(xxhash64("station")).alias("stations"),
            build_sketch(xxhash64("station", "date")).alias("station_days"),
        )
    )
    return (
        yearly_sketches.withColumn("year", explode(array("year", lit(None))))
        .groupBy("element", "year")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("stations"),
            hll_sketch_estimate(hll_union_agg("station_days")).alias("station_days"),
        )
    )


def _approx_percentiles(
    grouped: GroupedData,
    column: str,
    percentiles: Sequence[int],
    rank_error: float,
    count_alias: str,
) -> DataFrame:
    quantiles = [p / 100 for p in percentiles]
    summary = grouped.agg(
        count("*").alias(count_alias),
        percentile_approx(column, quantiles, int(1 / rank_error)).alias("estimates"),
    )
    percentile_columns = {
        f"p{p:02d}": col("estimates")[i] for i, p in enumerate(percentiles)
    }
    return summary.withColumns(percentile_columns).drop("estimates")
