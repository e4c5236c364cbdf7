"""Tests that grid searches match brute force for dense clusters, the poles and the antimeridian."""

import random
from functools import partial

import pytest

from stationlake.operators import neighbours
from stationlake.operators.components import connected_components
from stationlake.operators.events import detect_events
from stationlake.queries import spatial
from stationlake.sources.tables import read_table
from tests.builders import (
    body,
    location,
    observation,
    payload,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_matches_sql
from tests.settings import session_settings

EXPECTED_SQL = {
    spatial.nearest_history_station: spatial.NEAREST_HISTORY_STATION_SQL,
    spatial.score_live_by_nearest_station: spatial.SCORE_LIVE_BY_NEAREST_STATION_SQL,
    spatial.neighbour_check: spatial.NEIGHBOUR_CHECK_SQL,
    spatial.warm_events: spatial.WARM_EVENTS_SQL,
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    rng = random.Random(3)
    sites = [(48.0, 11.0)] * 120
    sites += [(48 + rng.gauss(0, 0.002), 11 + rng.gauss(0, 0.002)) for _ in range(120)]
    sites += [(48 + rng.gauss(0, 1), 11 + rng.gauss(0, 1.5)) for _ in range(160)]
    sites += [(rng.gauss(0, 0.4), rng.gauss(0, 0.4) % 360 - 180) for _ in range(60)]
    sites += [(rng.choice([90, 89.7, -90]), rng.uniform(-180, 180)) for _ in range(40)]
    sites += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    sites += [(0, 0), (0, 90), (-48.0, -169.0)]
    stations = [f"S{i:04d}" for i in rng.sample(range(9999), len(sites))]
    history = [
        observation(f"{year}-1-{day}", rng.randint(-8, 8), station=station)
        for station in stations[:510:2]
        for year in (1969, 1970, 2024)
        for day in range(1, 6)
        if rng.random() < 0.8
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        locations=[
            location(station, *site)
            for station, site in zip(stations, sites, strict=True)
        ],
        observations=history,
        live_payloads=[
            payload(request_id, body("2024-01-03T12:00", 3.5), station=station)
            for request_id, station in enumerate(stations)
        ],
    )


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_grid_search_matches_brute_force(spark, crowded_dir, query):
    assert_matches_sql(query(spark, crowded_dir), crowded_dir, EXPECTED_SQL[query])


@pytest.fixture(scope="module")
def two_towns_dir(tmp_path_factory) -> str:
    """Write a dense cluster of 2,000 distinct sites and a small one in range of only its edge."""
    rng = random.Random(4)
    sites = [(48 + rng.gauss(0, 0.01), 11 + rng.gauss(0, 0.01)) for _ in range(2_000)]
    sites += [
        (48.485 + rng.gauss(0, 0.004), 11 + rng.gauss(0, 0.004)) for _ in range(60)
    ]
    locations = [location(f"S{i:04d}", *site) for i, site in enumerate(sites)]
    history = [
        observation(f"{year}-1-{day}", rng.randint(-8, 8), station=loc["station"])
        for loc in locations
        for year in (2023, 2024)
        for day in (1, 9)
    ]
    return write_tables(
        tmp_path_factory.mktemp("towns"), locations=locations, observations=history
    )


def test_dense_grid_cell_is_split_across_tasks_with_exact_results(
    spark, two_towns_dir, monkeypatch
):
    captured_dfs = []
    original_groups = neighbours._groups
    monkeypatch.setattr(
        neighbours,
        "_groups",
        lambda *args: captured_dfs.append(original_groups(*args)) or captured_dfs[-1],
    )
    small_group_medians = partial(neighbours.neighbour_medians, stations_per_group=300)
    monkeypatch.setattr(neighbours, "neighbour_medians", small_group_medians)
    result_df = spatial.neighbour_check(spark, two_towns_dir)
    assert_matches_sql(result_df, two_towns_dir, spatial.NEIGHBOUR_CHECK_SQL)

    large_groups_df = captured_dfs[0].filter("size(members) > 1000")
    columns = (
        "first_tick",
        "width",
        "size(filter(members, m -> m.asks))",
        "spark_partition_id()",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        groups = large_groups_df.selectExpr(*columns).collect()
    assert all(
        width <= 8 and num_query_points < 400
        for _, width, num_query_points, _ in groups
    )
    assert (
        len(
            {
                partition
                for tick, _, _, partition in groups
                if tick == groups[0].first_tick
            }
        )
        >= 3
    )


def test_detect_events_links_dense_grid_cells_in_chunks(spark, two_towns_dir):
    tables = (
        read_table(spark, two_towns_dir, name) for name in ("observations", "locations")
    )
    events_df = detect_events(*tables, sites_per_row=16)
    assert_matches_sql(events_df, two_towns_dir, spatial.WARM_EVENTS_SQL)


def test_finds_nearest_station_at_antipode(spark, tmp_path):
    locations = [location("here", 10, 20), location("there", -10, -160)]
    history = [observation("2020-1-1", 1.0, station="there")]
    data_dir = write_tables(tmp_path, locations=locations, observations=history)
    assert collect_sorted_tuples(spatial.nearest_history_station(spark, data_dir)) == [
        ("here", "there", pytest.approx(20015.087, abs=1e-3)),
        ("there", "there", 0.0),
    ]


def test_nearest_station_is_null_without_history(spark, tmp_path):
    data_dir = write_tables(tmp_path, locations=[location("here", 10, 20)])
    assert collect_sorted_tuples(spatial.nearest_history_station(spark, data_dir)) == [
        ("here", None, None)
    ]


def test_merges_connected_components_exceeding_task_edge_limit(spark):
    chain = range(2000)
    star = range(2**62, 2**62 + 1000)
    pair = range(-2, 0)
    edges = [(node, node + 1) for node in chain[:-1]] + [
        (star[0], node) for node in star
    ]
    edges += [tuple(pair)] * 3
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(8)
    members = {}
    for node, component in connected_components(edges_df, edges_per_task=300).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(pair),
        list(chain),
        list(star),
    ]
