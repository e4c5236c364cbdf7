"""Test boundary cases of quality checks and revision history against hand-computed results."""

import random
from datetime import date, timedelta

import pytest

from stationlake.operators import climate, quality, revisions
from stationlake.operators.baselines import baseline_totals, smoothed_daily_baseline
from stationlake.operators.flagging import flag_by_percentile
from tests.builders import at, observation, collect_sorted_tuples


def daily(start: str, values, **kwargs) -> list[dict]:
    """Build observations on consecutive dates; a value of None marks a missing reading."""
    start_date = date.fromisoformat(start)
    return [
        observation(str(start_date + timedelta(i)), value, **kwargs)
        for i, value in enumerate(values)
    ]


def test_spike_must_differ_from_both_adjacent_days_by_more_than_threshold(table):
    rows = daily("2020-01-01", [0.1, 15.1, 0.1, 15.2, 0.1, None, 40, 0, 20, 40])
    suspect_df = quality.suspect_temperatures(table("observations", rows))
    assert collect_sorted_tuples(suspect_df, "date") == [
        (date(2020, 1, 4),),
        (date(2020, 1, 8),),
    ]


def test_stuck_value_run_spans_year_boundary_but_not_missing_day(table):
    rows = daily("2019-12-29", [7, 7, 7, 7, 7, None, 7, 7, 7, 7, 8])
    suspect_df = quality.suspect_temperatures(table("observations", rows + rows[:2]))
    start_date = date(2019, 12, 29)
    assert collect_sorted_tuples(suspect_df, "date", "reason") == [
        (start_date + timedelta(i), "stuck") for i in range(5)
    ]


def test_detects_gaps_within_and_across_months(table):
    days = [
        "2023-12-31",
        "2024-1-1",
        "2024-1-3",
        "2024-1-31",
        "2024-2-1",
        "2024-2-28",
        "2024-3-1",
    ]
    rows = [observation(day, 1.0) for day in [*days, "2024-2-30", "2024-1-3"]]
    assert collect_sorted_tuples(
        quality.missing_day_gaps(table("observations", rows)), "gap_start", "days"
    ) == [
        (date(2024, 1, 2), 1),
        (date(2024, 1, 4), 27),
        (date(2024, 2, 2), 26),
        (date(2024, 2, 29), 1),
    ]


def test_dry_spells_split_at_year_boundary_and_break_ties_by_earliest_start(table):
    rows = daily("2022-12-30", [0, 9, 0, 0, 10, 0, 0, -1, 0], element="PRCP")
    rows += [observation("2024-6-1", amount, "PRCP") for amount in (0, 25)]
    spells_df = climate.dry_spells(table("observations", rows))
    assert collect_sorted_tuples(
        spells_df, "year", "dry_days", "longest_days", "start_date"
    ) == [
        (2022, 2, 2, date(2022, 12, 30)),
        (2023, 5, 2, date(2023, 1, 1)),
        (2024, 0, 0, None),
    ]


def test_smoothing_wraps_around_year_boundary(table):
    totals_df = baseline_totals(table("observations", [observation("2021-12-31", 4.0)]))
    smoothed_df = smoothed_daily_baseline(totals_df, half_width=1)
    assert collect_sorted_tuples(smoothed_df, "month", "day") == [
        (1, 1),
        (12, 30),
        (12, 31),
    ]


def test_tied_values_have_same_percentile(table):
    flagged_df = flag_by_percentile(
        table("observations", daily("2020-01-01", [0, *[5] * 8, 6]))
    )
    labels = set(collect_sorted_tuples(flagged_df, "percentile", "flag"))
    assert labels == {(5, "Below"), (50, "Average"), (95, "Above")}


def test_duplicate_months_require_exact_daily_match_and_varying_values(table):
    rows = daily("2020-01-01", range(12)) + daily("2002-01-01", range(12))
    rows += daily("2020-02-02", range(12)) + daily("2020-03-01", range(13))
    rows += daily("2020-04-01", [0] * 30) + daily("2020-06-01", [0] * 30)
    duplicates_df = quality.find_duplicate_months(table("observations", rows))
    assert collect_sorted_tuples(duplicates_df, "year", "copies", "first_year") == [
        (2002, 2, 2002),
        (2020, 2, 2002),
    ]


@pytest.mark.parametrize(
    ("bounds", "passed"), [((2, 2), True), ((3, None), False), ((0, 1), False)]
)
def test_table_size_bounds_are_inclusive(table, bounds, passed):
    observations_df = table("observations", daily("2020-01-01", [1, None]))
    assert collect_sorted_tuples(
        quality.check_table_size(observations_df, *bounds), "row_count", "passed"
    ) == [(2, passed)]


def test_reverting_to_earlier_value_starts_new_version(table):
    loads = [
        ("1:00", 1),
        ("1:30", 1),
        ("2:00", 1),
        ("2:10", 3),
        ("2:10", 2),
        ("2:20", None),
    ]
    loads += [("3:00", 2), ("3:05", 1), ("3:10", 1)]
    rows = [
        observation("2020-1-1", value, loaded_at=f"2024-03-10 0{time}")
        for time, value in loads
    ]
    versions_df = revisions.versions(table("observations", rows))
    assert collect_sorted_tuples(versions_df, "version", "value_c", "valid_to") == [
        (1, 1.0, at("2024-03-10 02:10")),
        (2, 2.0, at("2024-03-10 03:05")),
        (3, 1.0, None),
    ]


def test_hot_key_is_versioned_across_hours_without_eager_spark_job(spark, table):
    rng = random.Random(1)
    loaded_at = at("2024-01-01")
    rows = []
    expected = []
    for _ in range(3_000):
        loaded_at += timedelta(minutes=rng.choice([1, 7, 25, 200]))
        value = rng.choice([1.0, 1.0, 1.0, 2.0])
        rows.append(observation("2020-1-1", value, loaded_at=loaded_at.isoformat()))
        if not expected or expected[-1][1] != value:
            expected.append((len(expected) + 1, value, loaded_at))
    history_df = table("observations", rows)
    tracker = spark.sparkContext.statusTracker()
    initial_job_ids = tracker.getJobIdsForGroup()
    versions_df = revisions.versions(history_df)
    assert set(tracker.getJobIdsForGroup()) <= set(initial_job_ids)
    end_times = [valid_from for _, _, valid_from in expected[1:]] + [None]
    assert collect_sorted_tuples(
        versions_df, "version", "value_c", "valid_from", "valid_to"
    ) == [(*version, valid_to) for version, valid_to in zip(expected, end_times)]


def test_snapshot_includes_only_rows_loaded_before_cutoff(table):
    loads = {"2024-01-01": 10.0, "2024-01-02": 20.0, "2024-01-03": 40.0}
    rows = [
        observation("2020-1-1", value, loaded_at=loaded_at)
        for loaded_at, value in loads.items()
    ]
    snapshot_df = revisions.snapshot_as_of(
        table("observations", rows), at("2024-01-03")
    )
    assert collect_sorted_tuples(
        snapshot_df, "value_c", "readings", "latest_value_c"
    ) == [(15.0, 2, 20.0)]


def test_versions_use_single_sort_unless_month_is_skewed(table):
    rng = random.Random(3)
    rows = daily("2020-02-01", [1.0, 2.0, 3.0])
    for _ in range(300):
        loaded_at = (
            at("2024-01-01") + timedelta(minutes=10 * rng.randrange(60))
        ).isoformat()
        day = f"2020-1-{rng.randint(1, 3)}"
        rows.append(
            observation(day, rng.choice([1.0, 1.0, 2.0, None]), loaded_at=loaded_at)
        )
    history_df = table("observations", rows)
    unskewed_df = revisions.versions(history_df)
    skewed_df = revisions.versions(history_df, rows_per_task=50)
    assert sorted(unskewed_df.collect()) == sorted(skewed_df.collect())

    def count_sorts(df) -> int:
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.split("== Initial Plan ==")[0].count("Sort [")

    assert count_sorts(unskewed_df) == 1
    assert count_sorts(skewed_df) > 1
