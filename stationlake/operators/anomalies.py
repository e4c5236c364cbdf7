"""Daily temperature anomalies and their temporal and spatial aggregations.

A day's anomaly is its mean maximum temperature minus the station's baseline for that calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    regr_slope,
    row_number,
    unix_date,
    when,
)

from stationlake.functions.geo import has_valid_coordinates
from stationlake.functions.numbers import round_float_noise
from stationlake.operators.baselines import with_baseline_means
from stationlake.operators.days import repartition_by_station, tmax_days


def daily_anomalies(observations: DataFrame) -> DataFrame:
    """Return the ``anomaly`` per station and date, partitioned by station."""
    days = with_baseline_means(repartition_by_station(tmax_days(observations)))
    anomaly = round_float_noise(col("tmax") - col("daily_mean"))
    return days.select("station", "date", "year", "month", anomaly.alias("anomaly"))


def rolling_mean(anomalies: DataFrame, window_days: int = 30) -> DataFrame:
    """Return each day's anomaly and the mean over the ``window_days`` calendar days ending on it."""
    trailing_window = (
        Window.partitionBy("station")
        .orderBy("day_number")
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    return anomalies.withColumn("day_number", unix_date("date")).select(
        "station",
        "date",
        "anomaly",
        count("*").over(trailing_window).cast("int").alias("days"),
        round_float_noise(avg("anomaly").over(trailing_window)).alias("mean_anomaly"),
    )


def yearly_trend(
    anomalies: DataFrame, min_days: int = 20, min_years: int = 3
) -> DataFrame:
    """Compute each station's linear trend per decade from years with at least ``min_days`` days."""
    yearly_means = (
        anomalies.groupBy("station", "year")
        .agg(avg("anomaly").alias("anomaly"), count("*").alias("days"))
        .filter(col("days") >= min_days)
    )
    trend_per_decade = round_float_noise(10 * regr_slope("anomaly", "year"))
    return yearly_means.groupBy("station").agg(
        count("*").cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        when(count("*") >= min_years, trend_per_decade).alias("trend_per_decade"),
    )


def top_anomalies_per_year(anomalies: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's station-days with the largest warm and cold anomalies.

    Spark applies the ``top_n`` limit within each task before it shuffles by year.
    """
    anomaly = col("anomaly")
    rank_window = Window.partitionBy("year", "direction").orderBy(
        F.abs(anomaly).desc(), "station", "date"
    )
    return (
        anomalies.filter(anomaly != 0)
        .withColumn("direction", when(anomaly > 0, "warm").otherwise("cold"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("year", "direction", "position", "station", "date", "anomaly")
    )


def gridded_monthly(
    anomalies: DataFrame, locations: DataFrame, cell_size_deg: int = 5
) -> DataFrame:
    """Return the mean monthly anomaly per grid cell, weighting geolocated stations equally."""
    cells = locations.filter(has_valid_coordinates(col("lat"), col("lon"))).select(
        "station",
        *(
            (floor(col(axis) / cell_size_deg) * cell_size_deg)
            .cast("int")
            .alias(f"cell_{axis}")
            for axis in ("lat", "lon")
        ),
    )
    monthly_means = anomalies.groupBy("station", "year", "month").agg(
        avg("anomaly").alias("anomaly")
    )
    return (
        monthly_means.join(cells, "station")
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(
            count("*").alias("stations"),
            round_float_noise(avg("anomaly")).alias("mean_anomaly"),
        )
    )
