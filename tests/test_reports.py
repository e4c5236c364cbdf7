"""Test boundary cases of quality checks and lake reports against hand-written expected rows."""

import math
from datetime import date

import pytest

from stationlake.queries import lake, quality
from tests.builders import (
    HOME_STATION,
    observation,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_tables(tmp_path, **tables))
    )


def lake_rows(*rows: dict) -> list[dict]:
    defaults = {
        "file_path": "lake/year=2021/month=2/a.parquet",
        "station": "a",
        "day": "1",
    }
    return [defaults | {"row_no": row_no} | row for row_no, row in enumerate(rows, 1)]


def test_row_count_check_expects_31_rows_per_month_and_element(report):
    def build_month_rows(
        month: int, num_rows: int, element: str | None = "TMAX"
    ) -> list[dict]:
        return [
            observation(f"2020-{month}-{day}", None, element) for day in range(num_rows)
        ]

    rows = (
        build_month_rows(1, 30)
        + build_month_rows(2, 31)
        + build_month_rows(3, 32)
        + build_month_rows(4, 31)
        + build_month_rows(4, 1, "tmax")
    )
    rows += build_month_rows(13, 2, None) + [
        observation("2020-1-1", 1.0) | {"year": None}
    ]
    assert report(quality.check_row_counts, observations=rows) == [
        (HOME_STATION, None, 1, 1, 31, "short"),
        (HOME_STATION, 2020, 1, 30, 31, "short"),
        (HOME_STATION, 2020, 2, 31, 31, "ok"),
        (HOME_STATION, 2020, 3, 32, 31, "over"),
        (HOME_STATION, 2020, 4, 32, 62, "short"),
        (HOME_STATION, 2020, 13, 2, 0, "over"),
    ]


def test_nan_is_missing_but_empty_string_and_infinity_are_not(report):
    rows = [observation("2020-1-1", value, "") for value in (math.nan, None, math.inf)]
    rows += [observation("2020-1-1", 1.0, None) | {"day": None}]
    assert report(quality.check_columns, observations=rows) == [
        ("day", True, 4, 1),
        ("element", True, 4, 1),
        ("month", True, 4, 0),
        ("station", True, 4, 0),
        ("value_c", True, 4, 2),
        ("windspeed", False, 4, 4),
        ("year", True, 4, 0),
    ]


def test_date_range_bounds_are_inclusive(report):
    days = ["1994-12-31", "1995-1-1", "1995-1-1", "2024-12-31", "2025-1-1", "2023-2-29"]
    rows = [observation(day, 1.0) for day in days] + [observation("2000-1-1", math.nan)]
    rows += [observation("2042-1-1", 1.0, station="late")]
    assert report(quality.check_date_range, observations=rows) == [
        (HOME_STATION, date(1995, 1, 1), date(2024, 12, 31), 2, 30 * 365 + 8 - 2, 1, 2),
        ("late", None, None, 0, 0, 0, 1),
    ]


def test_temperature_range_check_uses_daily_mean_and_inclusive_bounds(report):
    def build_day_rows(
        day: int, station: str, tmax: list[float], tmin: list[float]
    ) -> list[dict]:
        readings = [("TMAX", value) for value in tmax] + [
            ("TMIN", value) for value in tmin
        ]
        return [
            observation(f"2020-2-{day}", value, element, station)
            for element, value in readings
        ]

    rows = (
        build_day_rows(1, "good", [60], [-90])
        + build_day_rows(2, "good", [70, 50], [])
        + build_day_rows(3, "good", [5], [5])
    )
    rows += build_day_rows(30, "good", [99], [])
    rows += (
        build_day_rows(1, "bad", [60.1], [61])
        + build_day_rows(2, "bad", [], [-90.1])
        + build_day_rows(3, "bad", [5], [5.1])
    )
    assert report(quality.check_temperature_range, observations=rows) == [
        ("bad", 3, 1, 2, 2, False),
        ("good", 3, 0, 0, 0, True),
    ]


def test_table_size_report_includes_bounds(spark, tmp_path):
    data_dir = write_tables(tmp_path, observations=[observation("2020-1-1", 1.0)] * 3)
    assert collect_sorted_tuples(quality.check_table_size(spark, data_dir)) == [
        (3, 365, None, False)
    ]
    assert collect_sorted_tuples(quality.check_table_size(spark, data_dir, 3, 3)) == [
        (3, 3, 3, True)
    ]


def test_daily_windspeed_is_first_non_missing_ordered_by_element_and_value(report):
    rows = lake_rows(
        {"element": "PRCP", "value_c": 0.0},
        {"element": "TMAX", "value_c": 9.0, "windspeed": 1.0},
        {"element": "TMAX", "value_c": 8.0, "windspeed": 7.0},
        {"element": "TMAX", "value_c": 8.0, "windspeed": 6.0},
        {"element": "TMIN", "value_c": 0.0, "windspeed": 2.0},
        {"day": "2", "tmax": 1.0, "windspeed": math.nan},
    )
    assert report(lake.first_per_date, lake_rows=rows) == [
        ("a", date(2021, 2, 1), 6.0),
        ("a", date(2021, 2, 2), None),
    ]


def test_element_inventory_is_case_sensitive_and_lists_non_null_years(report):
    rows = lake_rows(
        {"tmax": 1.0, "day": "31"},
        {"tmax": 1.0, "file_path": "year=2030/year=1999/b.parquet"},
        {"datatype": "TMAX", "value": 500.0},
        {
            "element": "tmax",
            "value_c": 1.0,
            "station": None,
            "file_path": "load_year=7/c.parquet",
        },
    )
    assert report(lake.element_inventory, lake_rows=rows) == [
        (None, "tmax", 1, []),
        ("a", "TMAX", 3, [1999, 2021]),
    ]


def test_stage_counts_report_files_rows_readings_and_complete_readings(report):
    rows = lake_rows(
        {"tmax": 1.0, "tmin": 0.0, "prcp": math.nan, "day": "31"},
        {"element": "SNOW", "value_c": 1.0, "tmax": 5.0, "day": "x"},
        {"file_path": "lake/empty.parquet"},
        {"file_path": "lake/empty.parquet"},
        {"tmax": 1.0, "file_path": "lake/skipped.PARQUET"},
    )
    assert report(lake.stage_counts, lake_rows=rows) == [(2, 4, 3, 2)]
