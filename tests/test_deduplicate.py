"""Test that deduplication results are independent of partitioning and that tasks stay small."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from stationlake.operators.frames import ROWS_PER_TASK
from stationlake.operators.revisions import deduplicate
from tests.builders import HOME_STATION, at, observation, collect_sorted_tuples

# Task sizes at which no months, only the largest months, or all months are treated as skewed.
TASK_SIZES = [ROWS_PER_TASK, 30, 1]


@pytest.mark.parametrize("rows_per_task", TASK_SIZES)
def test_handles_duplicates_nulls_and_invalid_rows(table, rows_per_task):
    earlier_load = "2024-01-01"
    later_load = "2024-02-01"
    loads = [
        (1.0, earlier_load),
        (1.0, earlier_load),
        (3.0, later_load),
        (2.0, later_load),
        (None, "2024-03-01"),
    ]
    rows = [
        observation("2020-1-1", value, loaded_at=loaded_at)
        for value, loaded_at in loads
    ]
    rows += [observation("2020-1-1", 0.5) | {"loaded_at": None}]
    rows += [observation("2020-1-1", 4.0, station=None)] * 2
    rows += [observation("2020-1-1", 5.0, element) for element in ("tmax", None)]
    rows += [observation("2020-1-2", float(text)) for text in ("nan", "inf")]
    rows += [
        observation("2020-2-1", value) | {"loaded_at": None} for value in (7.0, 6.0)
    ]
    rows += [
        observation("2020-2-30", 8.0),
        observation("2020-3-1", 9.0) | {"year": None},
    ]
    deduped_df = deduplicate(table("observations", rows), rows_per_task)
    assert collect_sorted_tuples(deduped_df) == [
        (None, date(2020, 1, 1), "TMAX", 4.0, at(earlier_load), 2, 1),
        (HOME_STATION, date(2020, 1, 1), "TMAX", 2.0, at(later_load), 5, 4),
        (HOME_STATION, date(2020, 1, 1), "tmax", 5.0, at(earlier_load), 1, 1),
        (HOME_STATION, date(2020, 2, 1), "TMAX", 6.0, None, 2, 2),
    ]
    assert deduped_df.dtypes[-2:] == [
        ("copies", "bigint"),
        ("distinct_values", "bigint"),
    ]


@pytest.mark.parametrize("rows_per_task", TASK_SIZES)
def test_signed_zeros_count_as_one_distinct_value(table, rows_per_task):
    rows = [
        observation("2020-1-1", 0.0),
        observation("2020-1-1", -0.0, loaded_at="2025-01-01"),
    ]
    deduped_row = deduplicate(table("observations", rows), rows_per_task).first()
    assert (
        str(deduped_row.value_c),
        deduped_row.copies,
        deduped_row.distinct_values,
    ) == ("0.0", 2, 1)


def test_empty_input_returns_no_rows(table):
    assert deduplicate(table("observations", [])).isEmpty()


def test_unskewed_months_are_shuffled_and_sorted_once(table):
    deduped_df = deduplicate(table("observations", [observation("2020-1-1", 1.0)] * 2))
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def test_partition_size_stays_bounded_for_large_input(table):
    rows = [observation("2020-1-1", 1.0, station=f"S{i}") for i in range(4_000)]
    deduped_df = deduplicate(table("observations", rows), rows_per_task=100)
    partition_sizes = [
        size
        for (size,) in collect_sorted_tuples(
            deduped_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == len(rows)
    assert max(partition_sizes) < 200


def test_hot_key_is_partially_aggregated_before_shuffle(table):
    rows = [observation("2020-1-1", float(i % 50)) for i in range(1_000)]
    deduped_df = deduplicate(
        table("observations", [*rows, observation("2020-2-1", 1.0)]), 100
    )
    assert "partial_count" in deduped_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_tuples(
        deduped_df, "value_c", "copies", "distinct_values"
    ) == [(0.0, 1_000, 50), (1.0, 1, 1)]
