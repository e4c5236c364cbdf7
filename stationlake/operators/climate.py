"""Per-station climate summaries: monthly statistics, record temperatures, rainfall and dry spells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, min_by, struct, when

from stationlake.functions.dates import date_parts
from stationlake.functions.units import (
    TMAX,
    TMIN,
    is_plausible,
    millimetres_from_tenths,
    element_value,
)
from stationlake.operators.days import (
    repartition_by_station,
    rain_days,
    filter_valid_readings,
    summarise_days,
)
from stationlake.operators.frames import consecutive_run_id, with_annual_rollup_rows


def monthly_summary(observations: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation per station and month; month 0 is the annual rollup."""
    return (
        with_annual_rollup_rows(summarise_days(observations))
        .groupBy("station", "year", "month")
        .agg(
            count("*").alias("days"),
            avg("tmax").alias("mean_tmax"),
            avg("tmin").alias("mean_tmin"),
            F.max("tmax").alias("high"),
            F.min("tmin").alias("low"),
            millimetres_from_tenths(F.sum("prcp")).alias("prcp_mm"),
        )
    )


def calendar_day_records(observations: DataFrame) -> DataFrame:
    """Return each calendar day's plausible record high and low, and the year each first occurred."""
    high = element_value(TMAX)
    low = element_value(TMIN)
    year = col("year")
    extremes = (
        filter_valid_readings(observations, TMAX, TMIN)
        .filter(is_plausible(col("value_c")))
        .groupBy("day", "month", "station")
        .agg(
            F.max(high).alias("record_high"),
            min_by(year, when(high.isNotNull(), struct(-high, year))).alias(
                "high_year"
            ),
            F.min(low).alias("record_low"),
            min_by(year, when(low.isNotNull(), struct(low, year))).alias("low_year"),
        )
    )
    return extremes.select(
        "station", "month", "day", "record_high", "high_year", "record_low", "low_year"
    )


def precipitation_to_date(observations: DataFrame) -> DataFrame:
    """Return year-to-date precipitation and its historical average over the same reported days."""
    days = repartition_by_station(rain_days(observations)).withColumns(
        date_parts("date")
    )
    baseline_mm = avg("prcp_mm").over(Window.partitionBy("station", "month", "day"))
    ytd_window = (
        Window.partitionBy("station", "year")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumn("usual_mm", baseline_mm).select(
        "station",
        "date",
        "prcp_mm",
        F.sum("prcp_mm").over(ytd_window).alias("to_date_mm"),
        F.sum("usual_mm").over(ytd_window).alias("usual_to_date_mm"),
    )


def dry_spells(observations: DataFrame) -> DataFrame:
    """Return the dry-day count and longest dry spell (earliest if tied) per station and year."""
    days = (
        rain_days(observations)
        .withColumn("year", F.year("date"))
        .repartition("station", "year")
    )
    dry_date = when(~col("wet"), col("date"))
    runs = (
        days.withColumn("run", consecutive_run_id("station", "year", "wet"))
        .groupBy("station", "year", "wet", "run")
        .agg(count(dry_date).alias("days"), F.min(dry_date).alias("start_date"))
    )
    return runs.groupBy("station", "year").agg(
        F.sum("days").cast("int").alias("dry_days"),
        F.max("days").cast("int").alias("longest_days"),
        min_by("start_date", struct(-col("days"), "start_date")).alias("start_date"),
    )
