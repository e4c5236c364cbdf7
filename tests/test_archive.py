"""Test fixed-width parsing and the ingest job. The malformed lines are synthetic."""

import gzip
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stationlake.operators.archive import expand_days, parse_records, rejected_lines
from stationlake.sources.archive_files import read_deliveries
from tests.builders import archive_line, at, frame, collect_sorted_tuples
from tests.settings import session_settings


def make_archive_lines_df(spark, lines):
    rows = [
        {"file_path": "a.dly", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    return frame(spark, "archive_lines", rows)


def parse_non_null_values(spark, *lines):
    daily_df = expand_days(parse_records(make_archive_lines_df(spark, lines)))
    assert daily_df.count() == 31 * len(lines)
    return collect_sorted_tuples(
        daily_df.dropna(subset="value"), "element", "day", "value", "value_c"
    )


def test_only_temperatures_are_scaled(spark):
    assert parse_non_null_values(
        spark,
        archive_line("202302", "TMAX", [125, -9999, -33, "abc"]),
        archive_line("202302", "PRCP", [25, 0]),
        archive_line("202302", "tmax", [7]),
    ) == [
        ("PRCP", 1, 25, 25.0),
        ("PRCP", 2, 0, 0.0),
        ("TMAX", 1, 125, 12.5),
        ("TMAX", 3, -33, -3.3),
        ("tmax", 1, 7, 7.0),
    ]


def test_value_fields_accept_only_plain_integers(spark):
    raw_values = [
        "+12",
        "0125",
        "7  ",
        "12.5",
        "1 2",
        "1e2",
        "\t7",
        "7\u0085",
        "٣",
        "-",
        "",
    ]
    actual = parse_non_null_values(spark, archive_line("202302", "SNOW", raw_values))
    assert [(day, value) for _, day, value, _ in actual] == [(1, 12), (2, 125), (3, 7)]


def test_field_offsets_count_characters_not_bytes(spark):
    line = "Zürich 𝐀 01202302SNOW    1é𝐀€    2"
    assert parse_non_null_values(spark, line) == [
        ("SNOW", 1, 1, 1.0),
        ("SNOW", 2, 2, 2.0),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.none() | st.integers(-9998, 99999), max_size=31), min_size=1)
)
def test_values_round_trip_through_fixed_width_format(spark, months):
    lines = [
        archive_line("202001", "SNOW", [-9999 if v is None else v for v in m])
        for m in months
    ]
    parsed_df = expand_days(parse_records(make_archive_lines_df(spark, lines))).dropna(
        subset="value"
    )
    assert collect_sorted_tuples(parsed_df, "line_no", "day", "value") == [
        (line_no, day, value)
        for line_no, values in enumerate(months, 1)
        for day, value in enumerate(values, 1)
        if value is not None
    ]


def test_rejected_lines_report_first_validation_error(spark):
    headers = ["20XXYY", "2023YY", "202313", "2023 2"]
    lines_df = make_archive_lines_df(
        spark, ["", "  ", "# note", *(archive_line(h, "TMAX", []) for h in headers)]
    )
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            rejected_lines(lines_df), "line_no", "reason"
        )
    ]
    assert reasons == ["blank", "blank", "bad_year", "bad_year", "bad_month"]


def test_rejects_unknown_on_malformed_mode(spark):
    with pytest.raises(ValueError, match="on_malformed"):
        parse_records(make_archive_lines_df(spark, []), "ignore")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    numbers = [str(number) for number in range(1, 3001)]
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "long.dly").write_text("\n".join(numbers))
    (tmp_path / "packed.dly.gz").write_bytes(gzip.compress(b"1\n2\n"))
    for path in tmp_path.rglob("*.dly*"):
        os.utime(path, (0, 1_710_037_800))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        rows = read_deliveries(spark, str(tmp_path)).collect()
    assert len(rows) == 3002
    assert all(row.line == str(row.line_no) for row in rows)
    assert {row.landed_at for row in rows} == {at("2024-03-10 02:30")}
