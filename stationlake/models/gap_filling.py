"""Imputation of maximum temperature for days missing from a station's record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    when,
)

from stationlake.functions.numbers import clamp
from stationlake.models.seasonal import fit_curves, with_normal
from stationlake.operators.frames import ROWS_PER_TASK, estimate_num_partitions
from stationlake.operators.neighbours import neighbour_medians
from stationlake.sources.workspace import materialize


def fill_gaps(
    days: DataFrame,
    locations: DataFrame,
    hidden: Column | None = None,
    max_gap_days: int = 15,
    radius_km: float = 100.0,
    autocorrelation: float = 0.7,
    max_anomaly_c: float = 15.0,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return ``estimated_tmax`` for every date in a short gap of ``(station, date, tmax)``.

    An estimate is the station's seasonal normal plus that day's anomaly: the median anomaly of the
    stations within ``radius_km`` or, if none reported, an interpolation of the station's own
    anomalies before and after, decaying by ``autocorrelation`` per day. Anomalies are clamped to
    ``max_anomaly_c`` so that outliers do not propagate.

    Days matching ``hidden`` are held out and contribute to no estimate. They are also estimated and
    returned with their observed ``tmax``, so that the error can be measured.

    Stations are sorted in partitions of about ``rows_per_task`` rows, regardless of input size.
    """
    hidden = lit(False) if hidden is None else hidden
    # Materializing drops the curves' partitioning, so the join keeps that of the daily data.
    curves = materialize(fit_curves(days.filter(~hidden)), "seasonal-curves")
    partitioned = days.repartition(
        estimate_num_partitions(days.sparkSession, days.count(), rows_per_task),
        "station",
    )
    calendar = with_normal(
        _with_gap_days(partitioned, max_gap_days), curves.hint("shuffle_hash")
    )
    kind = when(col("tmax").isNull(), "gap").when(hidden, "hidden")
    anomaly = when(kind.isNull(), clamp(col("tmax") - col("normal"), max_anomaly_c))
    calendar = calendar.withColumns({"kind": kind, "value": anomaly})
    calendar = materialize(
        calendar.withColumn("bridged", _interpolate_ar1(autocorrelation)),
        "gap-calendar",
    )

    anomalies = calendar.select("station", "date", "value")
    regional_medians = neighbour_medians(
        anomalies, locations, "date", radius_km, for_unknown=True
    )
    estimate = col("normal") + coalesce("median", "bridged")
    return (
        calendar.filter(col("kind").isNotNull())
        .join(
            regional_medians.select("station", "date", "median"),
            ["station", "date"],
            "left",
        )
        .select("station", "date", "kind", "tmax", estimate.alias("estimated_tmax"))
    )


def _with_gap_days(days: DataFrame, max_gap_days: int) -> DataFrame:
    """Add a row with null ``tmax`` for each missing date in gaps of at most ``max_gap_days``."""
    next_date = lead("date").over(Window.partitionBy("station").orderBy("date"))
    gap_days = col("missing")
    offsets = sequence(lit(0), when(gap_days <= max_gap_days, gap_days).otherwise(0))
    return (
        days.withColumn("missing", datediff(next_date, "date") - 1)
        .withColumn("offset", explode(offsets))
        .select(
            "station",
            date_add("date", col("offset")).alias("date"),
            when(col("offset") == 0, col("tmax")).alias("tmax"),
        )
    )


def _interpolate_ar1(autocorrelation: float) -> Column:
    """Return the expected ``value`` of an AR(1) process given the nearest non-null value on each side."""
    station_window = Window.partitionBy("station").orderBy("date")

    def get_nearest_value_and_weight(window_func: str) -> tuple[Column, Column]:
        known_date = expr(
            f"{window_func}(if(value IS NULL, NULL, date)) IGNORE NULLS"
        ).over(station_window)
        distance = F.abs(datediff("date", known_date))
        value = expr(f"{window_func}(value) IGNORE NULLS").over(station_window)
        return coalesce(value, lit(0.0)), coalesce(autocorrelation**distance, lit(0.0))

    (prev_value, p), (next_value, q) = get_nearest_value_and_weight(
        "lag"
    ), get_nearest_value_and_weight("lead")
    return (prev_value * p * (1 - q**2) + next_value * q * (1 - p**2)) / (
        1 - (p * q) ** 2
    )
