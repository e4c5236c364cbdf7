"""Test every query that has an exact SQL equivalent against that SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stationlake.queries import (
    archive,
    baselines,
    climate,
    daily_table,
    dashboard,
    flags,
    lake,
    live,
    quality,
    readings,
    revisions,
    spatial,
    streams,
)
from tests.compare import assert_matches_sql, run_sql

MODULES = (archive, baselines, climate, daily_table, dashboard, flags, lake, live)
MODULES += (quality, readings, revisions, spatial)

# A query's reference SQL is its module's <QUERY_NAME>_SQL constant, unless mapped explicitly here.
EXPECTED_SQL = {
    query: getattr(module, f"{name.upper()}_SQL")
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
} | {
    archive.explode_days: archive.DAY_SLOTS_SQL,
    streams.stream_ingest_archive: archive.NEWEST_SLOTS_SQL,
    streams.stream_score_live: streams.FIRST_SCORED_READINGS_SQL,
    streams.stream_flag_alerts: streams.FLAG_ALERTS_SQL,
    streams.stream_latest_reading: streams.CURRENT_CONDITIONS_SQL,
    streams.stream_daily_extremes: streams.DAILY_EXTREMES_SQL,
    streams.stream_feed_outages: streams.FEED_OUTAGES_SQL,
    streams.stream_baseline_revisions: streams.REVISED_BASELINES_SQL,
}

DATASET_NAMES = ("small", "awkward", "empty")


@pytest.fixture(scope="module")
def folders(small_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"small": small_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, as each is mostly single-core query planning."""

    def compare(query, tables):
        assert_matches_sql(
            query(spark, folders[tables]), folders[tables], EXPECTED_SQL[query]
        )

    selected_items = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            item: pool.submit(compare, **item.callspec.params)
            for item in selected_items
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", DATASET_NAMES)
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, request, query, tables):
    comparisons[request.node].result()


def test_reference_sql_returns_rows_for_at_least_one_dataset(small_dir, awkward_dir):
    for query, sql in EXPECTED_SQL.items():
        assert any(
            len(run_sql(data_dir, sql)) for data_dir in (awkward_dir, small_dir)
        ), query.__name__


@pytest.mark.parametrize("tables", DATASET_NAMES)
def test_run_summary_counts_match_published_table(spark, folders, tables):
    data_dir = folders[tables]
    summary_df = daily_table.publish_run_summary(spark, data_dir)
    assert_matches_sql(summary_df.drop("path"), data_dir, daily_table.RUN_COUNTS_SQL)
    summary_row = summary_df.first()
    assert spark.read.csv(summary_row.path, header=True).count() == summary_row.records
