"""Estimate the daily maximum temperature from one instantaneous reading and its local time."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    hour,
    lit,
    minute,
    sin,
    to_date,
    when,
)

from stationlake.functions.numbers import clamp
from stationlake.functions.units import is_plausible
from stationlake.models.linear import LinearModel
from stationlake.operators.days import plausible_tmax_days
from stationlake.operators.frames import lookup_join
from stationlake.operators.live import filter_to_matching_years
from stationlake.sources.workspace import materialize

_HARMONICS = 2


def labelled_readings(local_readings: DataFrame, observations: DataFrame) -> DataFrame:
    """Label live rows with the stored ``tmax`` by station and local date, dropping unmatched rows."""
    local_readings = materialize(local_readings, "localised-readings")
    daily_tmax = plausible_tmax_days(
        filter_to_matching_years(observations, local_readings)
    )
    labelled = lookup_join(
        local_readings.withColumn("local_day", to_date("date")),
        daily_tmax.withColumnRenamed("date", "local_day"),
        ["station", "local_day"],
    )
    return labelled.filter(col("tmax").isNotNull()).drop("local_day")


@dataclass(frozen=True)
class DailyCycle:
    """A harmonic model of the offset from a reading to the daily maximum, by local time of day.

    Implausible readings carry no information, so they fall back to the station's mean maximum.
    """

    shortfall: LinearModel
    usual: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, max_offset_c: float = 20.0) -> "DailyCycle":
        """Fit on the output of ``labelled_readings``, clipping outliers to ``max_offset_c``."""
        plausible_df = training_df.filter(is_plausible(col("value_c")))
        offset = clamp(col("tmax") - col("value_c"), max_offset_c)
        station_means = training_df.groupBy("station").agg(
            avg("tmax").alias("usual_tmax")
        )
        return cls(
            LinearModel.fit(plausible_df, offset, _time_features()), station_means
        )

    def estimate(self, local_readings: DataFrame) -> DataFrame:
        """Add ``estimated_tmax`` to live rows whose timestamps are in local time."""
        reading = col("value_c")
        predicted = reading + self.shortfall.predict(_time_features())
        estimate = when(is_plausible(reading), predicted).otherwise(
            coalesce("usual_tmax", predicted)
        )
        joined = lookup_join(local_readings, self.usual, ["station"])
        return joined.withColumn("estimated_tmax", estimate).drop("usual_tmax")


def _time_features() -> dict[str, Column]:
    angle = (hour("date") + minute("date") / 60) * (2 * math.pi / 24)
    features = {"level": lit(1.0)}
    for order in range(1, _HARMONICS + 1):
        features |= {
            f"cos_{order}": cos(order * angle),
            f"sin_{order}": sin(order * angle),
        }
    return features
