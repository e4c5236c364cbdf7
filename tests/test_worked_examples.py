"""Tests of anomaly, climate and audit reports against hand-calculated results."""

from datetime import date

import pytest

from stationlake.queries import catalogue
from tests.builders import (
    HOME_STATION,
    archive_line,
    at,
    body,
    location,
    observation,
    payload,
    collect_sorted_tuples,
    write_tables,
)

# The daily mean is 10, except on 6 January when it is 16, and the monthly mean is 11. The 2021
# anomalies are therefore 4, 4, 4, 3, 0 and 0, and the 2020 anomalies are the same values negated.
HISTORY = [
    observation(f"{year}-1-{day}", value)
    for year, values in {
        2020: [6, 6, 6, 7, 10, 16],
        2021: [14, 14, 14, 13, 10, 16],
    }.items()
    for day, value in enumerate(values, 1)
]
# New York local reading times: 22:00 on 1 January (twice), then noon on 2 January and 9 February.
PAYLOADS = [
    *[payload(1, body("2021-01-02T03:00", 6.5), "2021-01-02 03:10")] * 2,
    payload(2, body("2021-01-02T03:00", 7.0), "2021-01-02 04:00"),
    payload(3, body("2021-01-02T17:00", 13.5), "2021-01-02 16:59"),
    payload(4, None, "2021-01-02 23:59", error="timeout"),
    payload(5, "{}", "2021-01-03 00:00"),
    payload(6, body("2021-02-09T17:00", 1.0), "2021-02-09 16:59:59.5"),
]


def january(day: int, year: int = 2021) -> date:
    return date(year, 1, day)


def delivered(*lines: str) -> list[dict]:
    file_metadata = {"file_path": "a.dly", "landed_at": at("2025-02-01")}
    return [
        file_metadata | {"line_no": n, "line": line} for n, line in enumerate(lines, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that drops the station column, as most tests use a single station."""

    def run_query(
        query_name: str, condition: str = "true", **tables: list[dict]
    ) -> list[tuple]:
        data_dir = write_tables(tmp_path, **{"observations": HISTORY} | tables)
        return collect_sorted_tuples(
            catalogue()[query_name](spark, data_dir).filter(condition).drop("station")
        )

    return run_query


def test_daily_and_monthly_flags_disagree_near_thresholds(report):
    assert report("flag_agreement") == [
        ("Above", "Average", 3, 3 / 12),
        ("Average", "Above", 2, 2 / 12),
        ("Average", "Average", 3, 3 / 12),
        ("Average", "Below", 1, 1 / 12),
        ("Below", "Below", 3, 3 / 12),
    ]


def test_anomaly_equal_to_threshold_is_flagged_average(report):
    exceedances = {1: 4, 2: 4, 3: 3, 4: 0, 5: 0, 6: 0}
    assert report("threshold_sensitivity") == [
        (t, n, 12 - 2 * n, n) for t, n in exceedances.items()
    ]


def test_prior_mean_uses_only_earlier_years(report):
    assert report("flag_against_prior_years", "day(date) = 4") == [
        (january(4, 2020), 7.0, 0, None, None),
        (january(4), 13.0, 1, 7.0, "Above"),
    ]


def test_late_load_reflags_same_calendar_day_in_other_years(report):
    late_row = observation("2022-1-5", 22.0, loaded_at="2024-07-01")
    assert report("reflag_after_late_loads", observations=[*HISTORY, late_row]) == [
        (january(5, year), "Average", "Below", "Average", "Average")
        for year in (2020, 2021)
    ]


def test_three_consecutive_anomalous_days_form_spell(report):
    assert report("anomaly_spells") == [
        (january(1, 2020), january(3, 2020), "Below", 3),
        (january(1), january(3), "Above", 3),
    ]


def test_rolling_mean_uses_30_calendar_day_window(report):
    rows = [*HISTORY, observation("2021-1-30", 0.0), observation("2021-1-31", 0.0)]
    assert report("rolling_anomaly", "day(date) >= 30", observations=rows) == [
        (january(30), 0.0, 7, round(15 / 7, 9)),
        (january(31), 0.0, 7, round(11 / 7, 9)),
    ]


def test_trend_excludes_years_with_fewer_than_20_days(report):
    years = {2000: (20, 0.0), 2001: (20, 0.5), 2004: (20, 2.0), 2005: (19, 5 / 6)}
    rows = [
        observation(f"{y}-1-{d + 1}", value)
        for y, (n, value) in years.items()
        for d in range(n)
    ]
    result = report("yearly_anomaly_trend", observations=rows)
    assert result == [(3, 2000, 2004, pytest.approx(5.0))]


def test_top_anomalies_breaks_ties_by_date_and_excludes_zeros(report):
    assert report("top_anomalies", "year = 2021") == [
        (2021, "warm", day, january(day), anomaly)
        for day, anomaly in enumerate([4, 4, 4, 3], 1)
    ]


def test_gridded_anomaly_weights_stations_equally(report):
    rows = [
        *HISTORY,
        *(observation("2021-1-9", 30.0, station=station) for station in "bc"),
    ]
    locations = [
        location(HOME_STATION, -0.1, 5.0),
        location("b", -5.0, 9.9),
        location("c", -999.9, 5.0),
    ]
    assert report(
        "gridded_monthly_anomaly", observations=rows, locations=locations
    ) == [
        (-5, 5, 2020, 1, 1, -2.5),
        (-5, 5, 2021, 1, 2, 1.25),
    ]


def test_monthly_and_yearly_summaries_weight_days_equally(report):
    rows = [observation("2020-1-1", value) for value in (0.0, 4.0)] + [
        observation("2020-1-2", 8.0)
    ]
    rows += [
        observation("2020-2-1", -1.0, "TMIN"),
        observation("2020-2-2", 25.0, "PRCP"),
    ]
    assert report("monthly_climate_summary", observations=rows) == [
        (2020, 0, 4, 5.0, -1.0, 8.0, -1.0, 2.5),
        (2020, 1, 2, 5.0, None, 8.0, None, None),
        (2020, 2, 2, None, -1.0, None, -1.0, 2.5),
    ]


def test_calendar_day_records_exclude_implausible_values_and_use_earliest_year(report):
    rows = [
        observation(f"{y}-2-29", v)
        for y, v in {2008: 60, 2004: 60, 2000: 60.1, 2001: 5}.items()
    ]
    assert report("calendar_day_records", observations=rows) == [
        (2, 29, 60.0, 2004, None, None)
    ]


def test_precipitation_accumulates_over_reported_dates_only(report):
    prcp_by_day = {
        "2020-1-1": 10,
        "2020-1-2": 50,
        "2021-1-1": 30,
        "2021-1-2": -1,
        "2021-1-3": 0,
    }
    rows = [observation(day, value, "PRCP") for day, value in prcp_by_day.items()]
    assert report("precipitation_year_to_date", observations=rows) == [
        (january(1, 2020), 1.0, 1.0, 2.0),
        (january(2, 2020), 5.0, 6.0, 7.0),
        (january(1), 3.0, 3.0, 2.0),
        (january(3), 0.0, 3.0, 2.0),
    ]


def test_overview_downsamples_1400_days_into_two_day_buckets(report):
    rows = [observation(f"2020-1-{day}", day) for day in (1, 2, 3)]
    rows += [observation("2023-10-31", 0.0, "TMIN")]
    assert report("temperature_overview_series", observations=rows) == [
        ("TMAX", 0, january(1, 2020), 2, 1.0, 2.0),
        ("TMAX", 1, january(3, 2020), 1, 3.0, 3.0),
        ("TMIN", 699, date(2023, 10, 31), 1, 0.0, 0.0),
    ]


def test_archive_audit_counts_day_slots_of_well_formed_lines(report):
    line = archive_line("202001", "TMAX", [12, "+3", -9999, "1.5"])
    lines = delivered(line, line, "# a comment")
    assert report("archive_file_audit", archive_lines=lines) == [
        ("a.dly", 3, 1, 1, 4, 2, 56)
    ]


def test_quality_marks_are_ignored_for_missing_values(report):
    lines = delivered(f"{HOME_STATION}202001PRCP    0T X   12 GX-9999TGX    7  X")
    assert report("archive_quality_marks", archive_lines=lines) == [
        ("PRCP", 2020, 3, 1, 1)
    ]


def test_archive_is_reconciled_with_store_by_day(report):
    lines = delivered(
        archive_line("202101", "TMAX", [140, 141, 140, -9999, -9999, -9999, 5])
    )
    assert report("reconcile_archive_with_store", archive_lines=lines) == [
        ("TMAX", 2020, 0, 0, 0, 6),
        ("TMAX", 2021, 2, 1, 1, 3),
    ]


def test_lake_audit_counts_rows_under_first_matching_layout(report):
    ambiguous_fields = {
        "datatype": "TMAX",
        "value": 1.0,
        "element": "TMAX",
        "value_c": 1.0,
    }
    rows = [
        {"file_path": "year=2020/a.parquet", "year": year} | ambiguous_fields
        for year in ("2021", None)
    ]
    rows += [{"file_path": "year=2020/b.tmp", "tmax": 1.0}, {"file_path": "c.parquet"}]
    assert report("lake_file_audit", lake_rows=rows) == [
        ("c.parquet", True, 0, 0, 0, 1, "none", 0),
        ("year=2020/a.parquet", True, 2, 0, 0, 0, "file", 1),
        ("year=2020/b.tmp", False, 0, 0, 1, 0, "path", 0),
    ]


def test_lake_conflicts_require_difference_above_tenth_of_degree(report):
    base_row = {
        "station": HOME_STATION,
        "year": "2021",
        "month": "1",
        "day": "1",
        "row_no": 1,
    }
    rows = [base_row | {"file_path": "a.parquet", "tmax": 5.0, "tmin": 1.0}]
    rows += [base_row | {"file_path": "b.parquet", "tmax": 5.1, "tmin": 0.8}]
    assert report("lake_conflicts", lake_rows=rows) == [
        (january(1), "TMIN", 2, 0.8, "b.parquet", 1.0, "a.parquet")
    ]


def test_feed_health_counts_each_request_once(report):
    assert report("live_feed_health", live_payloads=PAYLOADS) == [
        (january(2), 4, 3, 1, 0, 2, 3600),
        (january(3), 1, 0, 0, 1, 0, None),
        (date(2021, 2, 9), 1, 1, 0, 0, 1, -1),
    ]


def test_live_flags_are_counted_by_local_hour(report):
    assert report("live_flags_by_hour", live_payloads=PAYLOADS) == [
        ("America/New_York", 12, 2, 0, 0, 1, 1),
        ("America/New_York", 22, 2, 1, 1, 0, 0),
    ]


def test_live_maxima_join_history_on_local_date(report):
    assert report("compare_live_with_history", live_payloads=PAYLOADS) == [
        (january(1), 1, 7.0, 14.0, 7.0),
        (january(2), 1, 13.5, 14.0, 0.5),
        (date(2021, 2, 9), 1, 1.0, None, None),
    ]


def test_reading_exactly_one_week_old_is_not_late(report):
    days = ["2024-3-9", "2024-3-1", "2024-2-29", "2024-2-5", "2023-3-7"]
    rows = [observation(day, 1.0, loaded_at="2024-03-08 23:00") for day in days]
    assert report("load_lateness", observations=rows) == [
        (date(2024, 3, 1), 5, 1, 3, 2, 1, date(2023, 3, 7))
    ]
