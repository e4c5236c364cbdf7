"""Test flags, live rows, the published table and the dashboard against hand-computed results."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from stationlake.operators import dashboard, live
from stationlake.operators.baselines import baseline_totals
from stationlake.operators.daily_table import combine_daily, combine_pooled
from stationlake.operators.flagging import flag_history
from stationlake.plans.daily_flow import (
    FlowOptions,
    publish_history,
    publish_lake,
    republish,
)
from stationlake.plans.dashboard_refresh import refresh_dashboard
from stationlake.sources.daily_csv import read_daily_csv
from tests.builders import (
    HOME_STATION,
    at,
    body,
    location,
    observation,
    payload,
    collect_sorted_tuples,
)

# Mean TMAX is 4 on 15 January, 9 on 16 January and 6 for the whole month.
HISTORY = [
    observation("2021-1-15", 0.0),
    observation("2022-1-15", 4.0),
    observation("2023-1-15", 8.0),
    observation("2021-1-16", 6.0),
    observation("2022-1-16", 12.0),
    observation("2021-1-15", -5.0, "TMIN"),
    observation("2021-1-15", 25.0, "PRCP"),
    observation("2021-1-15", 10.0, "SNOW"),
    observation("2021-1-17", -2.0, "TMIN"),
    observation("2021-1-18", None),
    observation("2021-2-30", 99.0),
]
EVENING_PAYLOAD = payload(1, body("2024-01-16T03:00", 9.0, windspeed=14.2))

HEADER = "date,year,month,day,PRCP,TMAX,TMIN,daily_flag,monthly_flag,windspeed,value_c,element,source"
PUBLISHED_ROWS = [
    "2021-01-15 00:00:00,2021,1,15,25.0,0.0,-5.0,Below,Below,,,,",
    "2021-01-16 00:00:00,2021,1,16,,6.0,,Average,Average,,,,",
    "2021-01-17 00:00:00,2021,1,17,,,-2.0,,,,,,",
    "2022-01-15 00:00:00,2022,1,15,,4.0,,Average,Average,,,,",
    "2022-01-16 00:00:00,2022,1,16,,12.0,,Average,Above,,,,",
    "2023-01-15 00:00:00,2023,1,15,,8.0,,Above,Average,,,,",
    "2024-01-15 22:00:00,2024,1,15,,9.0,,Above,Average,14.2,9.0,TMAX,api",
]


@pytest.fixture
def combine(table):
    def run_combine_daily(history, payloads=(), **options):
        live_df = live.prepare_live(table("live_payloads", payloads))
        return combine_daily(table("observations", history), live_df, **options)

    return run_combine_daily


def read_csv_parts(published) -> list[list[str]]:
    return [
        part.read_text().splitlines()
        for part in sorted(Path(published.folder).glob("*.csv"))
    ]


def test_readings_on_same_date_share_flags(table):
    flagged_df = flag_history(table("observations", HISTORY))
    assert flagged_df.count() == 9
    assert collect_sorted_tuples(
        flagged_df.filter("year(date) = 2021"), "date", "element", "daily_flag"
    ) == [
        *(
            (date(2021, 1, 15), element, "Below")
            for element in ("PRCP", "SNOW", "TMAX", "TMIN")
        ),
        (date(2021, 1, 16), "TMAX", "Average"),
        (date(2021, 1, 17), "TMIN", None),
    ]


def test_value_at_threshold_is_average_despite_floating_point_error(combine):
    history = [observation("2021-1-1", 2.3), observation("2022-1-1", 8.3)]
    assert 2.3 - (2.3 + 8.3) / 2 < -3
    assert collect_sorted_tuples(combine(history), "daily_flag") == [("Average",)] * 2
    assert collect_sorted_tuples(combine(history, threshold=2.9), "daily_flag") == [
        ("Above",),
        ("Below",),
    ]


def test_duplicate_tmax_readings_are_averaged_but_scored_by_minimum(combine):
    duplicates = [observation("2021-1-15", 0.0), observation("2021-1-15", 2.0)]
    history = [*duplicates, observation("2022-1-15", 10.0)]
    live_payload = payload(1, body("2024-01-15T15:00", 6.9))
    assert collect_sorted_tuples(
        combine(history, [live_payload]), "year", "tmax", "daily_flag"
    ) == [
        (2021, 1.0, "Below"),
        (2022, 10.0, "Above"),
        (2024, 6.9, "Average"),
    ]


def test_stations_are_separate_series_unless_pooled(combine, table):
    history = [
        observation("2021-1-1", 0.0),
        observation("2021-1-1", 20.0, station="other"),
    ]
    assert collect_sorted_tuples(combine(history), "tmax", "daily_flag") == [
        (0.0, "Average"),
        (20.0, "Average"),
    ]
    assert collect_sorted_tuples(combine(history, keys=()), "tmax", "daily_flag") == [
        (10.0, "Below")
    ]
    empty_live_df = live.prepare_live(table("live_payloads", []))
    pooled_df = combine_pooled(
        table("observations", history), empty_live_df, table("locations", []), ()
    )
    assert collect_sorted_tuples(pooled_df) == collect_sorted_tuples(
        combine(history, keys=())
    )


def test_live_readings_are_scored_by_local_date(table):
    cases = [
        ("2024-01-16T03:00", 9.0, "2024-01-15 22:00", "Above", "Average"),
        ("2024-01-20T17:00:30", 2, "2024-01-20 12:00:30", None, "Below"),
        ("2024-01-01T03:00", 5.0, "2023-12-31 22:00", None, None),
        ("2024-03-10T07:00", 5.0, "2024-03-10 03:00", None, None),
        ("2024-11-03T05:30", 5.0, "2024-11-03 01:30", None, None),
        ("2024-11-03T06:30", 5.0, "2024-11-03 01:30", None, None),
    ]
    payloads_df = table(
        "live_payloads", [payload(i, body(*case[:2])) for i, case in enumerate(cases)]
    )
    totals_df = baseline_totals(table("observations", HISTORY))
    scored_df = live.score(live.prepare_live(payloads_df), totals_df)
    assert collect_sorted_tuples(
        scored_df, "request_id", "date", "daily_flag", "monthly_flag"
    ) == [
        (request_id, at(local_time), *flags)
        for request_id, (_, _, local_time, *flags) in enumerate(cases)
    ]


def test_prepare_live_drops_malformed_and_invalid_responses(table):
    # The invalid responses are synthetic.
    timestamp = "2024-01-16T03:00"
    valid_body = body(timestamp, 9.0)
    usable_bodies = [
        valid_body,
        f" \n{valid_body}\n",
        f'{{"a": 1, "a": 2, {valid_body[1:]}',
        body(timestamp, 9, windspeed="4"),
    ]
    usable_bodies += [f'{{"seal": {{"a": [1]}}, {valid_body[1:]}']
    invalid_bodies = [
        None,
        "",
        "{}",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        f'{valid_body[:-1]}, "a": tru}}',
    ]
    invalid_bodies += [
        body(timestamp, value) for value in ("9", "NaN", float("nan"), None)
    ]
    invalid_bodies += [
        valid_body.replace("9.0", "1e999"),
        f'{{"a": 01, {valid_body[1:]}',
        f'{valid_body}, "a": 1',
    ]
    invalid_bodies += [
        body(text, 9)
        for text in ("2024-01-16 03:00", "0000-01-01T00:00", f"{timestamp}:60")
    ]
    suffixes = [
        '],"x":[1',
        '],"complete":true} trailing junk',
        "]} junk",
        ',{"seal":""}]}',
    ]
    invalid_bodies += [
        valid_body + suffix
        for suffix in (*suffixes, f'],"parts":[{{}},{valid_body}', f",{valid_body}")
    ]
    rows = [
        payload(request_id, text)
        for request_id, text in enumerate(usable_bodies + invalid_bodies)
    ]
    prepared_df = live.prepare_live(table("live_payloads", rows))
    assert collect_sorted_tuples(prepared_df, "request_id", "value_c", "windspeed") == [
        (request_id, 9.0, None) for request_id in range(len(usable_bodies))
    ]


def test_only_exact_iana_names_are_used_as_time_zones(table):
    zones = [
        "Asia/Kathmandu",
        "UTC",
        "ROC",
        "asia/tokyo",
        "+05:00",
        "PST",
        "Factory",
        "",
        None,
    ]
    locations_df = table(
        "locations", [location(f"S{i}", 0, 0, zone) for i, zone in enumerate(zones)]
    )
    payloads = [
        payload(i, body("2024-06-01T12:00", 1), station=f"S{i}") for i in range(10)
    ]
    localised_df = live.localise(
        live.filter_usable_requests(table("live_payloads", payloads)), locations_df
    )
    local_times = [
        f"{timestamp:%H:%M}"
        for _, timestamp in collect_sorted_tuples(localised_df, "station", "date")
    ]
    assert local_times == ["17:45", "12:00", "20:00", *["08:00"] * 7]


def test_publish_history_writes_expected_csv(table, tmp_path):
    inputs = table("observations", HISTORY), table("live_payloads", [EVENING_PAYLOAD])
    published = publish_history(
        *inputs, str(tmp_path), FlowOptions(keys=(), ordered=True)
    )
    assert (published.records, published.live_rows) == (7, 1)
    assert {part[0] for part in read_csv_parts(published)} == {HEADER}
    assert [
        line for part in read_csv_parts(published) for line in part[1:]
    ] == PUBLISHED_ROWS


def test_publish_lake_output_and_counts_with_duplicates_nulls_and_invalid_rows(
    spark, table, tmp_path
):
    base_row = {"file_path": "year=2021/month=1/a.parquet", "day": "15"}
    rows = [base_row | {"tmax": 0.0, "windspeed": 3.0}] * 2 + [base_row | {"tmax": 3.0}]
    rows += [base_row | {"file_path": "year=2022/month=1/a.parquet", "tmax": 13.0}]
    rows += [
        base_row | {"station": HOME_STATION, "tmax": 1.0},
        base_row | {"station": HOME_STATION, "day": "16", "tmin": -2},
    ]
    rows += [
        base_row,
        base_row | {"day": "32", "tmax": 99.0},
        base_row | {"day": None, "tmax": 99.0},
    ]
    lake_df = table(
        "lake_rows", [row | {"row_no": row_no} for row_no, row in enumerate(rows)]
    )
    payloads_df = table(
        "live_payloads", [EVENING_PAYLOAD, EVENING_PAYLOAD, payload(2, None)]
    )
    summary = publish_lake(lake_df, payloads_df, str(tmp_path))
    assert (
        summary.files,
        summary.rows_loaded,
        summary.rows_normalized,
        summary.rows_complete,
    ) == (2, 9, 8, 7)
    assert (summary.live_rows, summary.records) == (2, 6)
    columns = ("station", "year", "day", "tmax", "tmin", "windspeed", "daily_flag")
    assert collect_sorted_tuples(read_daily_csv(spark, summary.path), *columns) == [
        (None, 2021, 15, 1.0, None, 3.0, "Below"),
        (None, 2022, 15, 13.0, None, None, "Above"),
        (HOME_STATION, 2021, 15, 1.0, None, None, "Average"),
        (HOME_STATION, 2021, 16, None, -2.0, None, None),
        *[(HOME_STATION, 2024, 15, 9.0, None, 14.2, "Above")] * 2,
    ]


def test_republish_writes_same_csv_gzipped_by_default(spark, table, tmp_path):
    inputs = table("observations", HISTORY), table("live_payloads", [EVENING_PAYLOAD])
    run_args = str(tmp_path), at("2024-01-02"), FlowOptions(keys=(), ordered=True)
    gzip_paths = sorted(Path(republish(*inputs, *run_args).folder).glob("*.csv.gz"))
    parts = [
        gzip.decompress(path.read_bytes()).decode().splitlines() for path in gzip_paths
    ]
    assert {part[0] for part in parts} == {HEADER}
    assert [line for part in parts for line in part[1:]] == PUBLISHED_ROWS
    assert read_daily_csv(spark, str(tmp_path)).count() == 7
    uncompressed_parts = read_csv_parts(republish(*inputs, *run_args, compressed=False))
    assert [line for part in uncompressed_parts for line in part[1:]] == PUBLISHED_ROWS


def test_publishing_empty_input_overwrites_table_and_preserves_header(table, tmp_path):
    empty_payloads_df = table("live_payloads", [])
    publish_history(table("observations", HISTORY), empty_payloads_df, str(tmp_path))
    published = publish_history(
        table("observations", []), empty_payloads_df, str(tmp_path)
    )
    assert published.records == 0
    assert read_daily_csv(empty_payloads_df.sparkSession, str(tmp_path)).isEmpty()
    assert read_csv_parts(published) == [[f"station,{HEADER}"]]


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "note,TMIN,date,year\nx,-1.5,2021-01-15,2021.0\ny,n/a,,\n"
    )
    daily_df = read_daily_csv(spark, str(tmp_path / "old.csv"))
    assert collect_sorted_tuples(
        daily_df, "date", "year", "tmin", "tmax", "source"
    ) == [
        (None, None, None, None, None),
        (at("2021-01-15"), 2021, -1.5, None, None),
    ]


def test_dashboard_datasets(spark, tmp_path):
    csv_lines = [
        f"station,{HEADER}",
        *(f"{HOME_STATION},{row}" for row in PUBLISHED_ROWS),
    ]
    (tmp_path / "table.csv").write_text("\n".join(csv_lines))
    datasets = refresh_dashboard(
        spark, str(tmp_path / "table.csv"), str(tmp_path / "out"), 2021
    )
    assert datasets["period"].count() == 3
    assert collect_sorted_tuples(datasets["latest_reading"]) == [
        (HOME_STATION, at("2024-01-15 22:00"), 9.0, "Above")
    ]
    assert collect_sorted_tuples(datasets["years"], "year") == [
        (2021,),
        (2022,),
        (2023,),
        (2024,),
    ]
    assert collect_sorted_tuples(
        datasets["flag_counts"], "daily_flag", "flag_count"
    ) == [("Average", 1), ("Below", 1)]
    assert collect_sorted_tuples(datasets["precipitation_series"], "prcp_mm") == [
        (None,),
        (None,),
        (2.5,),
    ]
    assert collect_sorted_tuples(
        datasets["temperature_series"], "type", "temperature"
    ) == [
        *(("TMAX", value) for value in (None, 0.0, 6.0)),
        *(("TMIN", value) for value in (None, -5.0, -2.0)),
    ]
    assert dashboard.in_period(datasets["period"], 2021, 2).count() == 0
    with pytest.raises(ValueError, match="month"):
        dashboard.in_period(datasets["period"], 2021, 13)
