"""Data quality checks on stored history: row counts, columns, dates, gaps and temperatures."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    isnan,
    lag,
    least,
    lit,
    make_date,
    size,
    struct,
    when,
)

from stationlake.functions import daymask
from stationlake.functions.dates import days_of_month, make_date_or_null
from stationlake.functions.fixed_width import SLOTS
from stationlake.functions.numbers import is_finite, round_float_noise
from stationlake.functions.units import (
    PLAUSIBLE_RANGE_C,
    PUBLISHED_ELEMENTS,
    TEMPERATURE_ELEMENTS,
    TMAX,
    TMIN,
    is_plausible,
)
from stationlake.operators.days import (
    value_at_day_offset,
    filter_valid_readings,
    summarise_days,
    tmax_days,
    with_date,
)
from stationlake.operators.frames import lookup_join, min_per_slot

REQUIRED_COLUMNS = ("station", "year", "month", "day", "element", "value_c")
STANDARD_COLUMNS = (*REQUIRED_COLUMNS, "windspeed")


def check_table_size(
    df: DataFrame, min_rows: int = 1, max_rows: int | None = None
) -> DataFrame:
    """Return one row with ``row_count``, the inclusive bounds and whether the check ``passed``."""
    row_count = count("*")
    passed = (
        row_count >= min_rows
        if max_rows is None
        else row_count.between(min_rows, max_rows)
    )
    return df.agg(
        row_count.alias("row_count"),
        lit(min_rows).cast("bigint").alias("at_least"),
        lit(max_rows).cast("bigint").alias("at_most"),
        passed.alias("passed"),
    )


def check_row_counts(observations: DataFrame) -> DataFrame:
    """Compare each station-month's row count with the expected 31 rows per element."""
    month_key = ["station", "year", "month"]
    element_counts = observations.groupBy(*month_key, "element").count()
    month_counts = element_counts.groupBy(*month_key).agg(
        F.sum("count").alias("row_count"),
        (count("element") * SLOTS).alias("expected_rows"),
    )
    count_diff = col("row_count") - col("expected_rows")
    status = when(count_diff < 0, "short").when(count_diff > 0, "over").otherwise("ok")
    return month_counts.withColumn("status", status)


def check_columns(
    df: DataFrame, columns: Sequence[str] = STANDARD_COLUMNS
) -> DataFrame:
    """Report whether each expected column exists and how many of its values are null or NaN."""
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}

    def profile_column(name: str) -> Column:
        dtype = dtypes.get(name.lower())
        is_missing = col(name).isNull() if dtype else lit(True)
        if dtype in ("float", "double"):
            is_missing |= isnan(name)
        return struct(
            lit(name).alias("column_name"),
            lit(dtype is not None).alias("present"),
            count("*").alias("total_rows"),
            count_if(is_missing).alias("missing_rows"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("reports")).select(
        inline("reports")
    )


def check_date_range(
    observations: DataFrame, min_date: date, max_date: date
) -> DataFrame:
    """Report each station's date range, missing days, and invalid or out-of-range date counts."""
    has_value = is_finite(col("value_c"))
    in_range = col("date").between(min_date, max_date)
    valid_date = when(has_value & in_range, col("date"))
    monthly_stats = (
        with_date(observations)
        .groupBy("station", "year", "month")
        .agg(
            F.min(valid_date).alias("first_date"),
            F.max(valid_date).alias("last_date"),
            bit_or(when(has_value & in_range, daymask.day_bit(col("day")))).alias(
                "days"
            ),
            count_if(has_value & col("date").isNull()).alias("undated_rows"),
            count_if(has_value & ~in_range).alias("out_of_range_rows"),
        )
    )
    first_date = F.min("first_date")
    last_date = F.max("last_date")
    day_count = F.sum(bit_count("days"))
    return monthly_stats.groupBy("station").agg(
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        coalesce(day_count, lit(0)).alias("days"),
        coalesce(datediff(last_date, first_date) + 1 - day_count, lit(0)).alias(
            "missing_days"
        ),
        F.sum("undated_rows").alias("undated_rows"),
        F.sum("out_of_range_rows").alias("out_of_range_rows"),
    )


def check_temperature_range(
    observations: DataFrame, bounds: tuple[float, float] = PLAUSIBLE_RANGE_C
) -> DataFrame:
    """Count each station's days with an out-of-range temperature or a minimum above the maximum."""
    days = summarise_days(observations, [TMAX, TMIN]).select(
        "station",
        round_float_noise(col("tmax")).alias("tmax"),
        round_float_noise(col("tmin")).alias("tmin"),
    )
    violations = {
        "bad_tmax_days": ~is_plausible(col("tmax"), bounds),
        "bad_tmin_days": ~is_plausible(col("tmin"), bounds),
        "inverted_days": col("tmin") > col("tmax"),
    }
    station_counts = days.groupBy("station").agg(
        count("*").alias("days"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return station_counts.withColumn("passed", greatest(*violations) == 0)


def with_rejection_reason(observations: DataFrame) -> DataFrame:
    """Add ``reason``: the first validation rule the row fails, or null if the row is valid."""
    year = col("year")
    month = col("month")
    day = col("day")
    element = col("element")
    value = col("value_c")
    reason = (
        when(year.isNull() | month.isNull() | day.isNull(), "incomplete_date")
        .when(make_date_or_null().isNull(), "impossible_date")
        .when(element.isNull(), "no_element")
        .when(~is_finite(value), "no_value")
        .when(element.isin(*TEMPERATURE_ELEMENTS) & ~is_plausible(value), "implausible")
    )
    return observations.withColumn("reason", reason)


def missing_day_gaps(
    observations: DataFrame, elements: Sequence[str] = PUBLISHED_ELEMENTS
) -> DataFrame:
    """Find each range of missing dates between two valid readings of a station and element."""
    monthly_masks = (
        filter_valid_readings(observations, *elements)
        .groupBy("station", "element", "year", "month")
        .agg(bit_or(daymask.day_bit(col("day"))).alias("present"))
        .withColumn("eve", date_sub(make_date("year", "month", lit(1)), 1))
    )
    present_mask, day = col("present"), col("day")

    def get_last_date(mask: Column) -> Column:
        return date_add("eve", daymask.last_day_of(mask))

    series_window = Window.partitionBy("station", "element").orderBy("eve")
    run_starts = (
        monthly_masks.withColumn(
            "carried", lag(get_last_date(present_mask)).over(series_window)
        )
        .withColumn("day", explode(days_of_month()))
        .filter(daymask.has_day(daymask.run_starts(present_mask), day))
    )
    last_seen = coalesce(
        get_last_date(daymask.days_before(present_mask, day)), col("carried")
    )
    return (
        run_starts.select(
            "station",
            "element",
            date_add(last_seen, 1).alias("gap_start"),
            date_add("eve", day - 1).alias("gap_end"),
        )
        .withColumn("days", datediff("gap_end", "gap_start") + 1)
        .filter(col("days") > 0)
    )


def suspect_temperatures(
    observations: DataFrame, spike_threshold_c: float = 15.0, min_stuck_days: int = 5
) -> DataFrame:
    """Find days where ``tmax`` spikes relative to both adjacent days or is stuck at one value.

    A value is stuck if it repeats for at least ``min_stuck_days`` consecutive days.
    """
    station_window = Window.partitionBy("station").orderBy("date")
    tmax = col("tmax")
    days = (
        tmax_days(observations)
        .select("station", "date", round_float_noise(tmax).alias("tmax"))
        .withColumns(
            {
                "before": value_at_day_offset("tmax", -1),
                "after": value_at_day_offset("tmax", 1),
            }
        )
        .withColumn(
            "run", count_if(~tmax.eqNullSafe(col("before"))).over(station_window)
        )
        .withColumn("run_days", count("*").over(Window.partitionBy("station", "run")))
    )
    prev_diff = tmax - col("before")
    next_diff = tmax - col("after")
    is_spike = (prev_diff * next_diff > 0) & (
        round_float_noise(least(F.abs(prev_diff), F.abs(next_diff))) > spike_threshold_c
    )
    reason = when(col("run_days") >= min_stuck_days, "stuck").when(is_spike, "spike")
    return days.select("station", "date", "tmax", reason.alias("reason")).dropna(
        subset="reason"
    )


def find_duplicate_months(
    observations: DataFrame, min_distinct_values: int = 10
) -> DataFrame:
    """Find months whose daily values are duplicated under another station, element, year or month.

    This is a symptom of a mistyped header. Each duplicate is returned with the size of its group
    and the key of the group's first member. Months with few distinct values, such as dry months,
    can match by chance and are excluded.
    """
    month_key = ["station", "element", "year", "month"]
    monthly_values = (
        filter_valid_readings(observations)
        .groupBy(*month_key)
        .agg(min_per_slot("value_c", "day", range(1, SLOTS + 1)).alias("values"))
        .filter(size(array_distinct(array_compact("values"))) >= min_distinct_values)
    )
    groups = monthly_values.groupBy("values").agg(
        count("*").alias("copies"), F.min(struct(*month_key)).alias("first")
    )
    first_key_columns = (
        col("first")[name].alias(f"first_{name}") for name in month_key
    )
    duplicates = lookup_join(monthly_values, groups, ["values"]).filter(
        col("copies") > 1
    )
    return duplicates.select(*month_key, "copies", *first_key_columns)
