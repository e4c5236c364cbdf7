"""Next-day forecasts of maximum temperature and rain.

Each model has one function that trains and saves it, and another that loads it for inference. A
forecast for a date uses only the model and the days before that date.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    unix_date,
)

from stationlake.functions.numbers import clamp
from stationlake.models.linear import LinearModel
from stationlake.models.seasonal import fit_curves, with_normal
from stationlake.operators.days import value_at_day_offset
from stationlake.operators.frames import lookup_join

# A curve is extrapolated only if its training data covers enough of the year.
_CURVE_MIN_CALENDAR_DAYS = 120
_LOOKBACK_DAYS = 21

# Differences are clamped to this limit in training and inference, so that outliers do not dominate.
MAX_DEVIATION_C = 20.0

# With this many examples, a station's own rain history has the same weight as the network prior.
_PRIOR_DAYS = 300
_RAIN_STATE = ("wet_1", "wet_2")


def train_tmax(
    days: DataFrame, model_path: str, max_deviation_c: float = MAX_DEVIATION_C
) -> None:
    """Train and save a temperature mean-reversion model from ``(station, date, tmax)``.

    The model consists of a seasonal curve per station and one set of weights for the whole network.
    """
    spark = days.sparkSession
    curves = fit_curves(days, _CURVE_MIN_CALENDAR_DAYS).filter("seasonal")
    curves.write.mode("overwrite").parquet(f"{model_path}/curves")
    examples = _build_tmax_inputs(days, model_path).filter(col("tmax").isNotNull())
    tmax_change = clamp(col("tmax") - col("previous_tmax"), max_deviation_c)
    model = LinearModel.fit(examples, tmax_change, _tmax_features(max_deviation_c))
    model.save(spark, f"{model_path}/weights")


def forecast_tmax(
    days: DataFrame,
    model_path: str,
    since: date,
    max_deviation_c: float = MAX_DEVIATION_C,
) -> DataFrame:
    """Return ``predicted_tmax`` for the day after each input day, for dates on or after ``since``.

    ``tmax`` is the observed value, or null if the day is in the future or was not reported.
    """
    model = LinearModel.load(days.sparkSession, f"{model_path}/weights")
    predicted = col("previous_tmax") + model.predict(_tmax_features(max_deviation_c))
    inputs = _build_tmax_inputs(_filter_with_lookback(days, since), model_path)
    return inputs.filter(col("date") >= since).select(
        "station", "date", "previous_tmax", "tmax", predicted.alias("predicted_tmax")
    )


def train_wet_day(days: DataFrame, model_path: str) -> None:
    """Compute and save transition counts for each two-day rain state in ``(station, date, wet)``."""
    examples = _build_rain_inputs(days).filter(col("wet").isNotNull())
    counts = examples.groupBy("station", *_RAIN_STATE).agg(
        count("*").alias("days"), count_if("wet").alias("wet_days")
    )
    counts.write.mode("overwrite").parquet(model_path)


def forecast_wet_day(days: DataFrame, model_path: str, since: date) -> DataFrame:
    """Return rain ``probability`` for the day after each input day, for dates on or after ``since``.

    The model is a second-order Markov chain per station, shrunk towards the network-wide prior.
    ``wet`` is the observed value, or null if the day is in the future or was not reported.
    """
    counts = days.sparkSession.read.parquet(model_path)
    # Safe to broadcast: at most six rows, as ``wet_1`` is wet or dry and ``wet_2`` wet, dry or null.
    network_priors = counts.groupBy(*_RAIN_STATE).agg(
        ((F.sum("wet_days") + 1) / (F.sum("days") + 2)).alias("prior")
    )
    inputs = _build_rain_inputs(_filter_with_lookback(days, since)).filter(
        col("date") >= since
    )
    inputs = lookup_join(inputs, broadcast(network_priors), _RAIN_STATE)
    with_counts = lookup_join(inputs, counts, ["station", *_RAIN_STATE]).fillna(
        {"prior": 0.5, "days": 0, "wet_days": 0}
    )
    probability = (col("wet_days") + _PRIOR_DAYS * col("prior")) / (
        col("days") + _PRIOR_DAYS
    )
    return with_counts.select(
        "station", "date", "wet", probability.alias("probability")
    )


def _filter_with_lookback(days: DataFrame, since: date) -> DataFrame:
    return days.filter(col("date") >= since - timedelta(days=_LOOKBACK_DAYS))


def _build_tmax_inputs(days: DataFrame, model_path: str) -> DataFrame:
    station_window = Window.partitionBy("station").orderBy(unix_date("date"))
    lookback_window = station_window.rangeBetween(1 - _LOOKBACK_DAYS, Window.currentRow)
    inputs = days.select(
        "station",
        date_add("date", 1).alias("date"),
        value_at_day_offset("tmax", 1).alias("tmax"),
        col("tmax").alias("previous_tmax"),
        value_at_day_offset("tmax", -1).alias("earlier_tmax"),
        avg("tmax").over(lookback_window).alias("recent_tmax"),
    )
    return with_normal(inputs, days.sparkSession.read.parquet(f"{model_path}/curves"))


def _tmax_features(max_deviation_c: float) -> dict[str, Column]:
    """Return the clamped difference between each mean-reversion level and ``previous_tmax``."""
    levels = {
        "to_normal": col("normal"),
        "to_earlier": col("earlier_tmax"),
        "to_recent": coalesce("normal", "recent_tmax"),
    }
    return {
        name: coalesce(clamp(level - col("previous_tmax"), max_deviation_c), lit(0.0))
        for name, level in levels.items()
    }


def _build_rain_inputs(days: DataFrame) -> DataFrame:
    return days.select(
        "station",
        date_add("date", 1).alias("date"),
        value_at_day_offset("wet", 1).alias("wet"),
        col("wet").alias("wet_1"),
        value_at_day_offset("wet", -1).alias("wet_2"),
    )
