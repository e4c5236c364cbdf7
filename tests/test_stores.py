"""Idempotency and crash recovery tests for persisted tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from stationlake.plans import daily_flow
from stationlake.plans.baseline_store import BaselineStore
from stationlake.plans.live_store import open_live_store, merge_payloads
from stationlake.sources import filesystem
from stationlake.sources.daily_csv import read_daily_csv
from stationlake.sources.workspace import new_scratch_path, shared_folder
from tests.builders import (
    HOME_STATION,
    archive_line,
    at,
    body,
    observation,
    payload,
    collect_sorted_tuples,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def make_delivery(table, *january_maxima):
    file_metadata = {"file_path": "a.dly", "landed_at": at("2025-02-01")}
    lines = [archive_line("202001", "TMAX", [value]) for value in january_maxima]
    return table(
        "archive_lines",
        [file_metadata | {"line_no": n, "line": line} for n, line in enumerate(lines)],
    )


@pytest.mark.parametrize("order", [(0, 1, 1), (1, 0, 0)])
def test_merge_keeps_correction_regardless_of_batch_order(
    spark, table, tmp_path, order
):
    batches = [
        [payload(2, body("2024-11-03T05:30", 4.0), "2024-11-03 06:00")],
        [
            payload(1, body("2024-11-03T05:30", 4.5), "2025-01-01"),
            payload(3, body("2024-11-03T06:30", 3.0), "2025-01-01"),
        ],
    ]
    store = open_live_store(spark, str(tmp_path / "live"))
    for batch_index in order:
        merge_payloads(store, table("live_payloads", batches[batch_index]))
    assert collect_sorted_tuples(store.read(), "request_id", "temperature") == [
        (1, 4.5),
        (3, 3.0),
    ]


def test_baseline_batch_is_applied_exactly_once_after_crash(
    spark, table, tmp_path, monkeypatch
):
    store = BaselineStore(spark, str(tmp_path))
    late_df = table(
        "observations", [observation("2020-1-1", 4.0), observation("2020-1-2", 11.0)]
    )
    assert store.fold_in(1, table("observations", [observation("2021-1-1", 0.0)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "touch", stop)
        store.fold_in(2, late_df)
    assert collect_sorted_tuples(store.monthly()) == [(HOME_STATION, 1, 1, 0.0)]

    assert [store.fold_in(2, late_df), store.fold_in(2, late_df)] == [True, False]
    assert collect_sorted_tuples(store.daily(), "day", "tmax_count", "daily_mean") == [
        (1, 2, 2.0),
        (2, 1, 11.0),
    ]
    assert collect_sorted_tuples(store.monthly()) == [(HOME_STATION, 1, 3, 5.0)]


def test_failed_scheduled_run_preserves_previous_table(spark, table, tmp_path):
    root = str(tmp_path)
    rows = [
        observation("2024-1-1", 1.0),
        observation("2024-1-2", 2.0, loaded_at="2024-01-02"),
    ]
    history_df = table("observations", rows)
    payloads_df = table(
        "live_payloads", [payload(1, body("2024-01-01T12:00", 7), "2024-01-01")]
    )
    daily_flow.republish(history_df, payloads_df, root, at("2024-01-02"))

    failing_df = history_df.repartition(1).withColumn(
        "value_c", raise_error("stop").cast("double")
    )
    with pytest.raises(Exception, match="stop"):
        daily_flow.republish(failing_df, payloads_df, root, at("2024-01-03"))
    assert collect_sorted_tuples(read_daily_csv(spark, root), "tmax") == [
        (1.0,),
        (7.0,),
    ]

    for _ in range(2):
        daily_flow.republish(
            history_df, payloads_df, root, at("2024-01-03T01:00+01:00")
        )
        assert collect_sorted_tuples(read_daily_csv(spark, root), "tmax") == [
            (1.0,),
            (2.0,),
        ]


def test_publish_archive_resumes_without_source_files(spark, table, tmp_path):
    (tmp_path / "a.dly").write_text(archive_line("202302", "TMAX", [125]))
    args = str(tmp_path / "long"), table("live_payloads", []), str(tmp_path / "csv")
    first_run = daily_flow.publish_archive(
        spark, str(tmp_path / "a.dly"), *args, resume=True
    )
    assert (
        daily_flow.publish_archive(spark, str(tmp_path / "gone"), *args, resume=True)
        == first_run
    )
    assert first_run.records == 1


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_lake_publish_preserves_previous_table(spark, table, tmp_path):
    row = {
        "file_path": "a.parquet",
        "row_no": 1,
        "year": "2024",
        "month": "1",
        "day": "1",
    }
    payloads_df = table("live_payloads", [payload(1, body("2024-01-01T12:00", 7))])
    daily_flow.publish_lake(
        table("lake_rows", [row | {"tmax": 1.0}]), payloads_df, str(tmp_path)
    )
    failing_df = payloads_df.repartition(1).withColumn(
        "body", raise_error("stop").cast("string")
    )
    with pytest.raises(Exception, match="stop"):
        daily_flow.publish_lake(
            table("lake_rows", [row | {"tmax": 2.0}]), failing_df, str(tmp_path)
        )
    assert collect_sorted_tuples(read_daily_csv(spark, str(tmp_path)), "tmax") == [
        (1.0,),
        (7.0,),
    ]


def test_publish_archive_splits_large_month_by_rows_per_task(spark, table, tmp_path):
    lines = [archive_line("202302", "TMAX", [n], f"STN{n:08d}") for n in range(200)]
    (tmp_path / "a.dly").write_text("\n".join(lines))
    args = str(tmp_path / "long"), table("live_payloads", []), str(tmp_path / "csv")
    published = daily_flow.publish_archive(
        spark, str(tmp_path / "a.dly"), *args, rows_per_task=310
    )
    assert collect_sorted_tuples(read_daily_csv(spark, published.path), "tmax") == [
        (n / 10,) for n in range(200)
    ]
    assert max(
        collect_sorted_tuples(daily_flow.long_table(spark, args[0]).files(), "rows")
    ) <= (310,)
