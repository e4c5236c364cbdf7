"""Flag historical observations against their own baselines and analyse flag stability.

A day with multiple maximum temperature readings is flagged using the lowest one.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    rank,
    struct,
    when,
)

from stationlake.functions.dates import date_parts, timestamp_literal
from stationlake.functions.flags import (
    ABOVE,
    AVERAGE,
    BELOW,
    THRESHOLD_C,
    baseline_flags,
    classify,
)
from stationlake.functions.units import TMAX, element_value
from stationlake.operators.baselines import baseline_mean_columns, with_baseline_means
from stationlake.operators.days import (
    repartition_by_station,
    filter_valid_readings,
    tmax_days,
)
from stationlake.operators.frames import consecutive_run_id, lookup_join
from stationlake.schemas import BY_STATION

FLAGS = ("daily_flag", "monthly_flag")


def flag_days(
    daily_df: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Add daily and monthly flags to daily summaries; both are null on days without a TMAX reading."""
    return with_baseline_means(daily_df, keys).withColumns(
        baseline_flags(col("tmax_low"), threshold)
    )


def flag_history(
    observations: DataFrame,
    keys: Sequence[str] = BY_STATION,
    threshold: float = THRESHOLD_C,
) -> DataFrame:
    """Join each date's flags onto its valid readings, for all elements, without duplicating rows."""
    flags_df = flag_days(tmax_days(observations, keys), keys, threshold).select(
        *keys, "date", *FLAGS
    )
    readings = filter_valid_readings(observations).select(
        *keys, "date", "element", "value_c"
    )
    return lookup_join(readings, flags_df, [*keys, "date"])


def flag_agreement(
    observations: DataFrame, threshold: float = THRESHOLD_C
) -> DataFrame:
    """Return the count and share of each station's days per daily and monthly flag combination."""
    flagged_df = flag_days(
        repartition_by_station(tmax_days(observations)), threshold=threshold
    )
    pair_counts = flagged_df.groupBy("station", *FLAGS).agg(count("*").alias("days"))
    total_days = F.sum("days").over(Window.partitionBy("station"))
    return pair_counts.withColumn("share", col("days") / total_days)


def threshold_sensitivity(
    observations: DataFrame, thresholds: Sequence[float] = (1, 2, 3, 4, 5, 6)
) -> DataFrame:
    """Count the days with each daily flag per station and threshold, in a single pass."""

    def count_flags(threshold: float) -> Column:
        flag = classify(col("tmax_low"), col("daily_mean"), threshold)
        labels = (BELOW, AVERAGE, ABOVE)
        return struct(
            lit(threshold).alias("threshold"),
            *(
                count_if(flag == label).alias(f"{label.lower()}_days")
                for label in labels
            ),
        )

    daily_df = with_baseline_means(repartition_by_station(tmax_days(observations)))
    station_counts = daily_df.groupBy("station").agg(
        array(*map(count_flags, thresholds)).alias("counts")
    )
    return station_counts.select("station", inline("counts"))


def flag_against_prior_years(
    observations: DataFrame, threshold: float = THRESHOLD_C
) -> DataFrame:
    """Flag each day against the mean for the same calendar day in prior years only."""
    prior_years_window = (
        Window.partitionBy("station", "month", "day")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = F.sum("tmax_count").over(prior_years_window)
    daily_df = tmax_days(observations).select(
        "station",
        "date",
        col("tmax_low").alias("value_c"),
        coalesce(prior_count, lit(0)).alias("prior_readings"),
        (F.sum("tmax_sum").over(prior_years_window) / prior_count).alias("prior_mean"),
    )
    return daily_df.withColumn(
        "daily_flag", classify(col("value_c"), col("prior_mean"), threshold)
    )


def flag_by_percentile(observations: DataFrame, tail_percent: float = 10) -> DataFrame:
    """Flag each day by its exact percentile rank within its station and calendar month.

    A fixed threshold flags far more days in a continental winter than on a tropical coast, whereas
    a percentile flags the same share everywhere. Tied values get their average rank.
    """
    rank_window = Window.partitionBy("station", "month").orderBy("tmax_low")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_below = rank().over(rank_window) - 1
    count_at_or_below = count("*").over(rank_window)
    ranked_df = tmax_days(observations).select(
        "station",
        "date",
        col("tmax_low").alias("value_c"),
        (50 * (count_below + count_at_or_below) / count("*").over(full_window)).alias(
            "percentile"
        ),
    )
    return ranked_df.withColumn(
        "flag", classify(col("percentile"), lit(50), 50 - tail_percent)
    )


def changed_flags(
    observations: DataFrame, published_at: datetime, threshold: float = THRESHOLD_C
) -> DataFrame:
    """Return days loaded before ``published_at`` whose flags change when later loads are included.

    The old and new states are computed in the same aggregation, so history is scanned once.
    """
    was_published = col("loaded_at") < timestamp_literal(published_at)
    tmax_by_state = {
        "old": when(was_published, element_value(TMAX)),
        "new": element_value(TMAX),
    }
    agg_exprs = [bool_or(was_published).alias("published")]
    flag_exprs = {}
    for state, tmax in tmax_by_state.items():
        min_col = f"{state}_low"
        sum_col = f"{state}_sum"
        count_col = f"{state}_count"
        agg_exprs += [
            F.min(tmax).alias(min_col),
            F.sum(tmax).alias(sum_col),
            count(tmax).alias(count_col),
        ]
        means = baseline_mean_columns(sum_col, count_col)
        flag_exprs[f"{state}_daily_flag"] = classify(
            col(min_col), means["daily_mean"], threshold
        )
        flag_exprs[f"{state}_monthly_flag"] = classify(
            col(min_col), means["monthly_mean"], threshold
        )
    daily_df = (
        filter_valid_readings(observations).groupBy("station", "date").agg(*agg_exprs)
    )
    daily_unchanged, monthly_unchanged = (
        equal_null(f"old_{flag}", f"new_{flag}") for flag in FLAGS
    )
    return (
        daily_df.withColumns(date_parts("date"))
        .withColumns(flag_exprs)
        .filter(col("published") & ~(daily_unchanged & monthly_unchanged))
        .select(
            "station",
            "date",
            *(f"{state}_{flag}" for flag in FLAGS for state in tmax_by_state),
        )
    )


def anomaly_spells(
    observations: DataFrame, min_days: int = 3, threshold: float = THRESHOLD_C
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates flagged all Above or all Below."""
    flagged_df = flag_days(
        repartition_by_station(tmax_days(observations)), threshold=threshold
    )
    return (
        flagged_df.filter(col("daily_flag") != AVERAGE)
        .withColumn("run", consecutive_run_id("station", "daily_flag"))
        .groupBy("station", "daily_flag", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
        )
        .filter(col("days") >= min_days)
        .select("station", "start_date", "end_date", "daily_flag", "days")
    )
