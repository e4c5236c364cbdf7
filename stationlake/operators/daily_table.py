"""Build the daily table: one flagged row per series and historical day, plus the live rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, floor, try_divide, when, year

from stationlake.functions.flags import THRESHOLD_C
from stationlake.functions.geo import has_valid_coordinates
from stationlake.operators.baselines import aggregate_totals
from stationlake.operators.days import pool_days, summarise_days
from stationlake.operators.flagging import flag_days
from stationlake.operators.frames import lookup_join, repartition_for_reuse
from stationlake.operators.live import LIVE_SOURCE, score
from stationlake.schemas import BY_STATION, DAILY_VALUES
from stationlake.sources.workspace import materialize

AREA_KEYS = ("area_lat", "area_lon")


def append_live(
    days: DataFrame, live: DataFrame, keys: Sequence[str] = BY_STATION
) -> DataFrame:
    """Union daily summaries, timestamped at midnight, with live rows.

    Days present in both inputs are not deduplicated. Flag columns are kept if the inputs have them.
    """
    history = days.withColumn("date", col("date").cast("timestamp_ntz"))
    unioned = history.unionByName(live, allowMissingColumns=True)
    return unioned.select(
        *keys, *(name for name in DAILY_VALUES.names if name in unioned.columns)
    )


def assemble_daily_table(
    days: DataFrame,
    totals: DataFrame,
    live: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Build the daily table from daily summaries, their baseline totals and live rows."""
    return append_live(
        flag_days(days, keys, threshold), score(live, totals, keys, threshold), keys
    )


def combine_daily(
    observations: DataFrame,
    live: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Build the daily table from long-format observations and live rows.

    With empty ``keys``, all rows are pooled into one series.
    """
    days = summarise_days(observations, keys=keys)
    if "windspeed" not in observations.columns:
        days = days.drop("windspeed")
    return combine_days(days, live, keys, threshold)


def combine_days(
    days: DataFrame,
    live: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Build the daily table from daily summaries, which may omit unneeded value columns.

    History is scanned once: the live rows' baselines reuse the shuffle that flags the days.
    Derived columns are dropped before that shuffle and recomputed after it.
    """
    output_cols = [name for name in DAILY_VALUES.names if name in days.columns]
    days = days.select(*keys, *output_cols, "tmax_low", "tmax_sum", "tmax_count")
    derivable = {"tmax": try_divide("tmax_sum", "tmax_count")}
    if "date" in output_cols:
        derivable |= {"year": year("date"), "day": dayofmonth("date")}
    derived = {name: derivable[name] for name in output_cols if name in derivable}
    days = repartition_for_reuse(days.drop(*derived), [*keys, "month"]).withColumns(
        derived
    )
    return assemble_daily_table(
        days, aggregate_totals(days, keys), live, keys, threshold
    )


def combine_pooled(
    observations: DataFrame,
    live: DataFrame,
    series_lookup: DataFrame,
    keys: Sequence[str],
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Build the daily table grouped by the ``keys`` that ``series_lookup`` maps each station to.

    Unmatched stations form one series with null keys; with empty ``keys``, all stations form one
    series. Stations are aggregated before the lookup join, so no raw reading is joined, and the
    baselines come from the pooled days, so history is scanned once.
    """

    def with_series_keys(df: DataFrame) -> DataFrame:
        return lookup_join(df, series_lookup, ["station"])

    days = materialize(
        pool_days(with_series_keys(summarise_days(observations)), keys), "pooled-days"
    )
    return assemble_daily_table(
        days, aggregate_totals(days, keys), with_series_keys(live), keys, threshold
    )


def summarise_stations(daily_table: DataFrame) -> DataFrame:
    """Return each station's ``records`` count and live values, assuming at most one live row each."""
    is_live = col("source") == LIVE_SOURCE
    return daily_table.groupBy("station").agg(
        count("*").alias("records"),
        *(
            F.max(when(is_live, col(name))).alias(f"live_{name}")
            for name in ("date", "value_c", "daily_flag")
        ),
    )


def assign_degree_areas(locations: DataFrame) -> DataFrame:
    """Map each station with valid coordinates to its one-degree cell ``(area_lat, area_lon)``."""
    return locations.filter(has_valid_coordinates(col("lat"), col("lon"))).select(
        "station",
        floor("lat").cast("int").alias("area_lat"),
        floor("lon").cast("int").alias("area_lon"),
    )
