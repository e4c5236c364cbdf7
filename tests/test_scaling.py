"""Query plan tests for scans, shuffles, pushdown and skew handling at cluster scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.models.homogenisation import remove_breaks
from stationlake.operators import layouts, live
from stationlake.operators.archive import get_latest_records
from stationlake.operators.baselines import baseline_totals
from stationlake.operators.days import tmax_days
from stationlake.operators.flagging import flag_history
from stationlake.operators.revisions import replace_months
from stationlake.plans import daily_flow
from stationlake.queries import catalogue
from stationlake.sources.tables import read_table
from stationlake.sources.weather_service import with_recordings
from stationlake.sources.workspace import materialize
from tests.builders import HOME_STATION, observation
from tests.settings import session_settings

# Per query: (max scans of the observations table, max shuffles) with broadcast joins disabled.
PLAN_BUDGETS = {
    "explode_days": (0, 0),
    "prepare_live": (0, 0),
    "daily_baseline": (1, 1),
    "monthly_baseline": (1, 1),
    "pivot_elements": (1, 1),
    "calendar_day_records": (1, 1),
    "attach_baselines": (1, 2),
    "anomaly_spells": (1, 2),
    "flag_agreement": (1, 2),
    "threshold_sensitivity": (1, 2),
    "reflag_after_late_loads": (1, 2),
    "rolling_anomaly": (1, 2),
    "yearly_anomaly_trend": (1, 2),
    "smoothed_daily_baseline": (1, 2),
    "precipitation_year_to_date": (1, 2),
    "dry_spells": (1, 2),
    "missing_day_gaps": (1, 2),
    "suspect_temperatures": (1, 2),
    "deduplicate_observations": (1, 1),
    "top_anomalies": (1, 3),
    "observations_as_of": (1, 1),
    "normalize_layouts": (0, 2),
    "flag_history": (2, 4),
    "score_live": (1, 4),
    "combine_daily": (1, 4),
    "flag_counts": (1, 6),
    "combine_daily_by_area": (0, 7),
}

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Lower the AQE skew join thresholds so that the small test data triggers partition splitting.
AGGRESSIVE_SKEW_JOIN_SETTINGS = NO_BROADCAST_SETTINGS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def with_hot_key(df: DataFrame, condition: str, varying_col: str) -> DataFrame:
    """Add 20,000 rows that differ from one existing row only in ``varying_col``."""
    copies_df = (
        df.where(condition)
        .limit(1)
        .selectExpr("*", "explode(sequence(1, 20000)) AS copy")
    )
    hot_key_df = copies_df.withColumn(
        varying_col, F.hash("copy").cast(df.schema[varying_col].dataType)
    )
    return materialize(df.unionByName(hot_key_df.drop("copy")).repartition(8), "skewed")


def assert_uses_skew_join(df: DataFrame) -> None:
    with session_settings(df.sparkSession, AGGRESSIVE_SKEW_JOIN_SETTINGS):
        df.collect()
    assert "skew=true" in get_executed_plan(df)


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_plans_use_native_operators_and_stay_within_budget(spark, small_dir, name):
    # Disable AQE, which only shows reused exchanges in the plan after execution.
    with session_settings(
        spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        plan = get_executed_plan(catalogue()[name](spark, small_dir))
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python|Pandas|SinglePartition", plan
    )
    max_scans, max_shuffles = PLAN_BUDGETS[name]
    assert plan.count("observations.parquet") <= max_scans
    # Each ReusedExchange also prints the Exchange it refers to, so it matches twice.
    assert plan.count("Exchange ") - 2 * plan.count("ReusedExchange ") <= max_shuffles


def test_daily_baseline_pushes_down_filter_and_prunes_columns(spark, small_dir):
    plan = get_executed_plan(catalogue()["daily_baseline"](spark, small_dir))
    assert "EqualTo(element,TMAX)" in plan
    assert "loaded_at" not in plan


def test_temperature_series_pushes_down_year_filter(spark, small_dir):
    assert "EqualTo(year,2024)" in get_executed_plan(
        catalogue()["temperature_series"](spark, small_dir)
    )


def test_observations_as_of_pushes_down_loaded_at_filter(spark, small_dir):
    plan = get_executed_plan(catalogue()["observations_as_of"](spark, small_dir))
    assert re.search(r"DataFilters: \[[^\]]*\(loaded_at#\d+ < ", plan)


def test_load_lake_files_resolves_dates_without_shuffle(spark, small_dir):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        catalogue()["load_lake_files"](spark, small_dir)
    )


def test_flags_and_baselines_share_one_lake_scan_and_shuffle(spark, small_dir):
    with (
        session_settings(
            spark, NO_BROADCAST_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
        ),
        patch.object(
            daily_flow, "write_daily_csv", wraps=daily_flow.write_daily_csv
        ) as write_spy,
    ):
        catalogue()["publish_run_summary"](spark, small_dir)
        plan = get_executed_plan(write_spy.call_args.args[0])
    assert plan.count("lake-days") == 1
    # The other two shuffles join the live rows to their baselines.
    assert plan.count("Exchange ") - 2 * plan.count("ReusedExchange ") == 3


def test_recordings_apply_window_group_limit_before_single_shuffle(spark, small_dir):
    tables = (
        read_table(spark, small_dir, name) for name in ("locations", "live_payloads")
    )
    plan = get_executed_plan(with_recordings(*tables, tries=4))
    assert re.search(r"dense_rank\([^)]*\), 4, Partial", plan)
    assert not re.search(r"Exchange hashpartitioning\([^)]*body", plan)


def test_polling_uses_default_parallelism(spark, medium_dir):
    payloads_df = catalogue()["fetch_current_conditions"](spark, medium_dir)
    assert len(payloads_df.inputFiles()) == spark.sparkContext.defaultParallelism


def test_top_anomalies_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert "row_number(), 10, Partial" in get_executed_plan(
        catalogue()["top_anomalies"](spark, small_dir)
    )


def test_flag_history_uses_skew_join_for_hot_station_day(spark, small_dir):
    history_df = read_table(spark, small_dir, "observations")
    assert_uses_skew_join(flag_history(with_hot_key(history_df, "day = 5", "value_c")))


def test_live_scoring_uses_skew_join_for_hot_reading(spark, small_dir):
    readings_df = live.prepare_live(read_table(spark, small_dir, "live_payloads"))
    totals_df = baseline_totals(read_table(spark, small_dir, "observations"))
    assert_uses_skew_join(
        live.score(with_hot_key(readings_df, "true", "request_id"), totals_df)
    )


def test_load_lake_uses_skew_join_for_hot_file(spark, small_dir):
    skewed_df = with_hot_key(
        read_table(spark, small_dir, "lake_rows"), "file_path LIKE '%t'", "row_no"
    )
    assert_uses_skew_join(layouts.load_lake(skewed_df))


def test_replace_months_uses_skew_join_for_hot_month(spark, small_dir):
    stored_df = with_hot_key(
        read_table(spark, small_dir, "observations"), "day = 5", "value_c"
    )
    records_df = get_latest_records(read_table(spark, small_dir, "archive_lines"))
    assert_uses_skew_join(replace_months(stored_df.drop("loaded_at"), records_df))


def test_remove_breaks_applies_shifts_without_broadcast(spark, table):
    schema = "station string, tested boolean, breaks array<struct<break_date date, shift double>>"
    stations_df = spark.createDataFrame(
        [(HOME_STATION, True, [(date(2021, 1, 1), 2.0)])], schema
    )
    days_df = tmax_days(table("observations", [observation("2020-1-1", 1.0)]))
    adjusted_df = remove_breaks(days_df, materialize(stations_df, "stations"))
    assert [row.tmax for row in adjusted_df.collect()] == [3.0]
    assert "Broadcast" not in get_executed_plan(adjusted_df)
