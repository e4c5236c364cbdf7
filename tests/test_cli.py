"""End-to-end tests that chain CLI commands into typical workflows."""

import json

import pytest

from stationlake import cli
from stationlake.cli import main
from stationlake.sources.daily_csv import read_daily_csv
from tests.builders import (
    HOME_STATION,
    archive_line,
    body,
    append_rows,
    location,
    observation,
    payload,
    collect_sorted_tuples,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns the JSON report."""
    (tmp_path / "a.dly").write_text(archive_line("202301", "TMAX", [10, 20]))
    append_rows(
        tmp_path,
        "live_payloads",
        [payload(1, body("2024-01-01T17:00", 9.0), "2024-01-01 17:05")],
    )
    append_rows(
        tmp_path,
        "observations",
        [observation("2023-1-1", 5.0), observation("2023-2-30", 1.0)],
    )

    def run_command(command_line: str) -> dict:
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return json.loads(capsys.readouterr().out.splitlines()[-1])

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    return lambda name, *columns: collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / name)), *columns
    )


def test_ingests_archive_and_builds_dashboard(run, written):
    run("ingest --archive @a.dly --table @long")
    report = run("publish --lake @long --payloads @live_payloads.parquet --output @csv")
    assert (report["records"], report["live_rows"]) == (3, 1)
    run("dashboard --published @csv --output @page --year 2023 --month 1")
    assert written("page/latest_reading", "station", "daily_flag") == [
        (HOME_STATION, "Above")
    ]
    assert written("page/flag_counts", "daily_flag", "flag_count") == [("Average", 2)]


def test_mirrors_and_ingests_provider_files(run, written, tmp_path):
    (tmp_path / "index.html").write_text(
        '<a href="a.dly">a</a> <a href="absent.dly">b</a>'
    )
    report = run(
        "mirror --index file://@index.html --raw @raw --manifest @m --run-date 2025-02-03"
    )
    assert (report["new"], report["failed"]) == (1, 1)
    run("ingest --archive @raw --table @long")
    assert written("long", "day", "value_c")[:2] == [(1, 1.0), (2, 2.0)]


def test_publish_archive_runs_without_live_readings(run):
    report = run(
        "publish-archive --archive @a.dly --table @long --output @csv --pooled"
    )
    assert report["records"] == 2


def test_daily_command_polls_scores_and_publishes(spark, run, tmp_path, monkeypatch):
    append_rows(tmp_path, "locations", [location(HOME_STATION, 42.0, -71.0)])
    run("ingest --archive @a.dly --table @long")
    for temperature, flag in ((9.0, "Above"), (-9.0, "Below")):
        # Stub the HTTP transport with a synthetic response.
        response = body("2024-01-01T17:00", temperature)
        monkeypatch.setattr(
            cli, "HttpTransport", lambda _: lambda station_location, attempt: response
        )
        poll_args = "--locations @locations.parquet --endpoint none --payloads @landed"
        report = run(f"daily --lake @long {poll_args} --output @csv")
        assert (report["rows_loaded"], report["records"], report["live_rows"]) == (
            31,
            3,
            1,
        )
        live_df = read_daily_csv(spark, str(tmp_path / "csv")).filter("source = 'api'")
        assert collect_sorted_tuples(live_df, "value_c", "daily_flag") == [
            (temperature, flag)
        ]


def test_republish_with_scheduled_run_time(run):
    input_args = (
        "--observations @observations.parquet --payloads @live_payloads.parquet"
    )
    assert (
        run(f"republish {input_args} --output @table --run-at 2024-01-02")["records"]
        == 2
    )


def test_store_maintenance(run, written):
    run(
        "quarantine --observations @observations.parquet --accepted @store --refused @refused"
    )
    assert written("refused", "reason") == [("impossible_date",)]
    run("deduplicate --observations @store --store @readings")
    run("upsert --archive @a.dly --store @store")
    assert run("compact --store @store --max-rows 10")["files"] == 4
    run(f"backfill --lake @store --store @readings --default-station {HOME_STATION}")
    assert written("readings", "day", "value_c") == [(1, 5.0), (2, 2.0)]
    run("merge-live --payloads @live_payloads.parquet --store @live")
    assert written("live", "temperature") == [(9.0,)]


def test_streaming_commands(run, written):
    assert run(
        "baselines --observations @observations.parquet --store @means --batch 1"
    )["applied"]
    run(
        "stream score-live --landing @live_payloads.parquet --root @scores --baselines @means"
    )
    assert written("scores/readings", "daily_flag") == [("Above",)]
    run("land-archive --archive @a.dly --lines @lines")
    run("stream ingest-archive --landing @lines --root @ingest --files-per-batch 1")
    assert len(written("ingest/observations")) == 31


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("ingest --archive @a.dly --table @", "would destroy"),
        ("quarantine --observations @x --accepted @x/ --refused @y", "would destroy"),
        ("quarantine --observations @x --accepted @y --refused @y/z", "would destroy"),
        ("publish --lake @ --output @csv --zone Mars/Base", "Not an IANA time zone"),
        ("stream flag-alerts --landing @x --root @alerts", "needs --baselines"),
        (
            "stream flag-alerts --landing @x --root @alerts --baselines @typo",
            "No baselines",
        ),
    ],
)
def test_rejects_invalid_arguments_before_writing(
    run, tmp_path, capsys, line, complaint
):
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(SystemExit):
        run(line)
    assert complaint in capsys.readouterr().err
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_poll_records_null_body_for_unreachable_endpoint(run, written, tmp_path):
    append_rows(tmp_path, "locations", [location(HOME_STATION, 1.0, 2.0)])
    run(
        "poll --locations @locations.parquet --endpoint file://@none --payloads @new --tries 1"
    )
    assert written("new", "tries", "body") == [(1, None)]


def test_runs_query_by_name(run, written):
    run("query daily_baseline --data @ --output @result")
    assert written("result") == [(HOME_STATION, 1, 1, 1, 5.0)]
