"""Parse live readings from raw API responses, convert to local time and score against history."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    floor,
    hour,
    lit,
    to_date,
    when,
)

from stationlake.functions import dates
from stationlake.functions.flags import (
    ABOVE,
    AVERAGE,
    BELOW,
    THRESHOLD_C,
    baseline_flags,
)
from stationlake.functions.numbers import round_float_noise
from stationlake.functions.payloads import current_weather, reading_fields
from stationlake.functions.units import TMAX
from stationlake.operators.baselines import calendar_means
from stationlake.operators.days import tmax_days
from stationlake.operators.frames import (
    last_per_key,
    lookup_join,
    with_columns_evaluated_once,
)
from stationlake.schemas import BY_STATION
from stationlake.sources.workspace import materialize

# Value of the ``source`` column for live rows; it is null for historical rows.
LIVE_SOURCE = "api"

# A reading is identified by timestamp and station; multiple requests may return the same one.
READING_KEY = ("time_utc", "station")
REQUEST_ORDER = ("fetched_at", "request_id")


def decode(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with parsed ``time_utc``, ``temperature`` and ``windspeed``, null if unusable."""
    parsed_df = payloads.withColumn("body", current_weather(col("body")))
    decoded_df = with_columns_evaluated_once(
        parsed_df, reading_fields(col("body"))
    ).drop("body")
    is_usable = col("time_utc").isNotNull()
    return decoded_df.withColumns(
        {name: when(is_usable, col(name)) for name in ("temperature", "windspeed")}
    )


def filter_usable_requests(payloads: DataFrame) -> DataFrame:
    """Decode payloads and keep the requests that returned a reading, including duplicates."""
    return decode(payloads).filter(col("time_utc").isNotNull())


def live_rows(
    requests: DataFrame, time_zone: Column | str = dates.DEFAULT_ZONE
) -> DataFrame:
    """Convert usable requests to daily table rows, with ``date`` as local time in ``time_zone``.

    The current temperature is a proxy for the daily maximum, which biases night readings to Below.
    """
    local_time_df = requests.withColumn(
        "date", dates.utc_to_local(col("time_utc"), time_zone)
    )
    return local_time_df.withColumns(
        {
            **dates.date_parts("date"),
            "value_c": col("temperature"),
            "tmax": col("temperature"),
            "element": lit(TMAX),
            "source": lit(LIVE_SOURCE),
        }
    ).drop("temperature")


def prepare_live(payloads: DataFrame, time_zone: str = dates.DEFAULT_ZONE) -> DataFrame:
    """Return one live row per usable payload, all converted to the same time zone."""
    return live_rows(filter_usable_requests(payloads), time_zone)


def localise(
    requests: DataFrame, locations: DataFrame, default_zone: str = dates.DEFAULT_ZONE
) -> DataFrame:
    """Return live rows in each station's local time, with the ``time_zone`` that was used."""
    station_zones = locations.select(
        "station", dates.valid_zone_or_null(col("time_zone")).alias("time_zone")
    )
    requests_with_zone = lookup_join(requests, station_zones, ["station"]).fillna(
        {"time_zone": default_zone}
    )
    return live_rows(requests_with_zone, col("time_zone"))


def score(
    live_df: DataFrame,
    baseline_totals: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Add daily and monthly flags to live rows; a flag is null if its baseline is missing."""
    return score_against_means(
        live_df, calendar_means(baseline_totals, keys), keys, threshold
    )


def score_against_means(
    live_df: DataFrame,
    baseline_means: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Add the same flags as ``score``, using precomputed ``calendar_means``."""
    return (
        lookup_join(live_df, baseline_means, [*keys, "month", "day"])
        .withColumns(baseline_flags(col("value_c"), threshold))
        .drop("daily_mean", "monthly_mean")
    )


def get_latest_requests(
    payloads: DataFrame, cutoff: datetime, lookback: timedelta
) -> DataFrame:
    """Return each station's latest request in ``[cutoff - lookback, cutoff)``, usable or not."""
    start = dates.timestamp_literal(cutoff - lookback)
    end = dates.timestamp_literal(cutoff)
    recent_df = payloads.filter(
        (col("fetched_at") >= start) & (col("fetched_at") < end)
    )
    return last_per_key(recent_df, ["station"], REQUEST_ORDER)


def count_flags_by_hour(scored_df: DataFrame) -> DataFrame:
    """Count localised requests with each daily flag, per time zone and local hour."""
    flag = col("daily_flag")
    return scored_df.groupBy("time_zone", hour("date").alias("local_hour")).agg(
        count("*").alias("requests"),
        *(
            count_if(flag == label).alias(label.lower())
            for label in (BELOW, AVERAGE, ABOVE)
        ),
        count_if(flag.isNull()).alias("unscored"),
    )


def summarise_feed_health(payloads: DataFrame) -> DataFrame:
    """Report request outcomes, distinct readings and max staleness per station and UTC fetch date."""
    has_error = col("error").isNotNull().alias("errored")
    requests = decode(payloads).select(
        "request_id", "station", "fetched_at", "time_utc", has_error
    )
    is_usable = col("time_utc").isNotNull()
    age_seconds = floor(dates.seconds_between(col("time_utc"), col("fetched_at"))).cast(
        "bigint"
    )
    return (
        requests.distinct()
        .groupBy("station", to_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("requests"),
            count_if(is_usable).alias("usable"),
            count_if(~is_usable & col("errored")).alias("failed"),
            count_if(~is_usable & ~col("errored")).alias("unusable"),
            count_distinct("time_utc").alias("readings"),
            F.max(age_seconds).alias("max_age_seconds"),
        )
    )


def compare_with_history(live_df: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the stored maximum minus the highest live reading for each station and day."""
    live_daily_df = live_df.groupBy("station", to_date("date").alias("date")).agg(
        count_distinct("time_utc").alias("readings"), F.max("value_c").alias("live_max")
    )
    live_daily_df = materialize(live_daily_df, "live-days")
    history_df = tmax_days(
        filter_to_matching_years(observations, live_daily_df)
    ).select("station", "date", "tmax")
    joined_df = live_daily_df.join(history_df, ["station", "date"], "left")
    return joined_df.withColumn(
        "shortfall", round_float_noise(col("tmax") - col("live_max"))
    )


def filter_to_matching_years(
    observations: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Filter observations to the years present in the ``date`` column of ``reference_df``.

    The live feed spans far fewer years than history. Collecting them to the driver (at most 10,000
    values) lets the scan prune the partitions and row groups of all other years.
    """
    years = [
        year for (year,) in reference_df.select(F.year("date")).distinct().collect()
    ]
    return observations.filter(col("year").isin(years))
