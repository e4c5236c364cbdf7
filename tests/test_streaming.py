"""Tests that streaming jobs match batch results across micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stationlake.plans.baseline_store import BaselineStore
from stationlake.queries import streams
from stationlake.queries.archive import ARCHIVE_REJECTS_SQL, NEWEST_SLOTS_SQL
from stationlake.sources.tables import read_table, stream_table
from stationlake.streaming.archive_ingest import ArchiveIngest
from stationlake.streaming.baseline_revisions import BaselineRevisions
from stationlake.streaming.daily_extremes import DailyExtremes
from stationlake.streaming.feed_outages import FeedOutages
from stationlake.streaming.flag_alerts import FlagAlerts
from stationlake.streaming.live_scoring import LatestReading, LiveScoring, ScoringJob
from tests import awkward
from tests.builders import (
    at,
    body,
    append_rows,
    observation,
    payload,
    collect_sorted_tuples,
)
from tests.compare import assert_matches_sql

EXPECTED_SQL = {
    ArchiveIngest: NEWEST_SLOTS_SQL,
    LiveScoring: streams.FIRST_SCORED_READINGS_SQL,
    FlagAlerts: streams.FLAG_ALERTS_SQL,
    LatestReading: streams.CURRENT_CONDITIONS_SQL,
    DailyExtremes: streams.DAILY_EXTREMES_SQL,
    FeedOutages: streams.FEED_OUTAGES_SQL,
    BaselineRevisions: streams.REVISED_BASELINES_SQL,
}


def build_baseline_store(spark, data_dir, history) -> BaselineStore:
    append_rows(data_dir, "observations", history)
    store = BaselineStore(spark, str(data_dir / "baselines"))
    store.fold_in(1, read_table(spark, str(data_dir), "observations"))
    return store


def append_and_process(job, data_dir, rows):
    append_rows(data_dir, job.reads, rows)
    return job.catch_up(stream_table(job.spark, str(data_dir), job.reads))


@pytest.mark.parametrize("kind", EXPECTED_SQL, ids=lambda kind: kind.__name__)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, tmp_path, kind
):
    tables = awkward.tables(seed=2)
    rows = random.Random(0).sample(tables[kind.reads], len(tables[kind.reads]))
    job_args = [spark, str(tmp_path / "job")]
    if issubclass(kind, ScoringJob):
        job_args.append(build_baseline_store(spark, tmp_path, tables["observations"]))

    class CrashBeforeCommitJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("stopped")

    batch_size = len(rows) // 3
    append_and_process(kind(*job_args), tmp_path, rows[:batch_size])
    with pytest.raises(StreamingQueryException, match="stopped"):
        append_and_process(
            CrashBeforeCommitJob(*job_args), tmp_path, rows[batch_size : 2 * batch_size]
        )
    result_df = append_and_process(
        kind(*job_args), tmp_path, rows[2 * batch_size :] + rows[:20]
    )
    assert_matches_sql(result_df, str(tmp_path), EXPECTED_SQL[kind])
    assert result_df.count() > 0
    if kind is ArchiveIngest:
        rejects_df = spark.read.parquet(str(tmp_path / "job/quarantine")).drop(
            "landed_at", "batch"
        )
        assert_matches_sql(rejects_df, str(tmp_path), ARCHIVE_REJECTS_SQL)


def test_request_id_breaks_timestamp_ties_across_batches(spark, tmp_path):
    job = LiveScoring(
        spark, str(tmp_path / "job"), build_baseline_store(spark, tmp_path, [])
    )
    append_and_process(job, tmp_path, [payload(2, body("2024-01-01T00:00", 2.0))])
    result_df = append_and_process(
        job, tmp_path, [payload(1, body("2024-01-01T00:00", 1.0))]
    )
    assert collect_sorted_tuples(result_df, "value_c") == [(1.0,)]


def test_in_order_requests_only_append_files(spark, tmp_path):
    job = LiveScoring(
        spark, str(tmp_path / "job"), build_baseline_store(spark, tmp_path, [])
    )
    append_and_process(job, tmp_path, [payload(1, body("2024-01-01T00:00", 1.0))])
    files_before = set(Path(job.readings.path).rglob("*.parquet"))
    next_batch = [
        payload(2, body("2024-01-01T00:00", 2.0)),
        payload(3, body("2024-01-01T00:15", 3.0)),
    ]
    assert collect_sorted_tuples(
        append_and_process(job, tmp_path, next_batch), "value_c"
    ) == [(1.0,), (3.0,)]
    assert files_before < set(Path(job.readings.path).rglob("*.parquet"))


def test_late_failure_merges_outages_across_month_boundary(spark, tmp_path):
    def make_failures(first_id, timestamp, count):
        return [
            payload(first_id + n, None, timestamp, error="timed out")
            for n in range(count)
        ]

    job = FeedOutages(spark, str(tmp_path / "job"))
    first_batch = make_failures(0, "2024-01-31 22:00", 4) + make_failures(
        10, "2024-02-01 01:00", 4
    )
    first_batch += make_failures(20, "2024-02-01 02:30:00.000001", 3)
    assert collect_sorted_tuples(
        append_and_process(job, tmp_path, first_batch), "failures"
    ) == [(4,), (4,)]

    merged_df = append_and_process(
        job, tmp_path, make_failures(30, "2024-01-31 23:30", 1)
    )
    span = at("2024-01-31 22:00"), at("2024-02-01 01:00")
    assert collect_sorted_tuples(merged_df, "started_at", "ended_at", "failures") == [
        (*span, 9)
    ]
    assert job.outages.read().filter("withdrawn").count() == 2

    extended_df = append_and_process(
        job, tmp_path, make_failures(40, "2024-02-01 02:00", 1)
    )
    assert collect_sorted_tuples(extended_df, "started_at", "failures") == [
        (span[0], 13)
    ]


def test_late_reading_retracts_subsequent_alert(spark, tmp_path):
    history = [observation(day, 0.0) for day in ("2020-1-31", "2020-2-1", "2020-6-1")]
    job = FlagAlerts(
        spark, str(tmp_path / "job"), build_baseline_store(spark, tmp_path, history)
    )
    initial_df = append_and_process(
        job, tmp_path, [payload(1, body("2024-02-01T12:00", 9), "2024-02-01 12:00")]
    )
    assert collect_sorted_tuples(initial_df, "value_c") == [(9.0,)]

    append_and_process(
        job, tmp_path, [payload(2, body("2024-01-31T20:00", 8), "2024-02-01 13:00")]
    )
    january_files = sorted(Path(job.root).glob("*/year=2024/month=1/*"))
    final_df = append_and_process(
        job, tmp_path, [payload(3, body("2024-06-01T12:00", 7), "2024-06-01 12:00")]
    )
    assert collect_sorted_tuples(
        final_df, "value_c", "daily_flag", "previous_flag"
    ) == [(8.0, "Above", None)]
    assert sorted(Path(job.root).glob("*/year=2024/month=1/*")) == january_files
