"""Dashboard refresh job: build all dashboard datasets from the published CSV table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stationlake.operators import dashboard
from stationlake.sources.daily_csv import read_daily_csv
from stationlake.sources.tables import write_table
from stationlake.sources.workspace import materialize


def refresh_dashboard(
    spark: SparkSession,
    published_path: str,
    output_path: str,
    year: int,
    month: int = dashboard.WHOLE_YEAR,
) -> dict[str, DataFrame]:
    """Write the dashboard datasets for a period under ``output_path`` and return them by name.

    The CSV is parsed once and materialized. For historical rows outside the selected year, all
    columns except ``year`` are set to null to minimize storage.
    """
    published_df = read_daily_csv(spark, published_path)
    needs_full_row = (col("year") == year) | col("source").isNotNull()
    masked_columns = {
        name: when(needs_full_row, col(name))
        for name in published_df.columns
        if name != "year"
    }
    daily_df = materialize(published_df.withColumns(masked_columns), "dashboard-rows")
    period_df = write_table(
        dashboard.in_period(daily_df, year, month), f"{output_path}/period"
    )
    readings_df = daily_df.select("station", "date", "value_c", "daily_flag", "source")
    datasets = {
        "latest_reading": dashboard.latest_reading(readings_df).drop("source"),
        "years": dashboard.available_years(daily_df),
        "temperature_series": dashboard.temperature_series(period_df),
        "flag_counts": dashboard.flag_counts(period_df).filter(col("month") == month),
        "precipitation_series": dashboard.precipitation_series(period_df),
    }
    written_datasets = {
        name: write_table(df, f"{output_path}/{name}") for name, df in datasets.items()
    }
    return {"period": period_df, **written_datasets}
