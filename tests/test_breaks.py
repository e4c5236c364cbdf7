"""Test break detection on simulated station relocations in distant towns with independent weather."""

import math
import random
from datetime import date, timedelta

import pytest

from stationlake.models.homogenisation import detect_station_breaks, remove_breaks
from stationlake.operators import neighbours
from stationlake.operators.days import plausible_tmax_days, tmax_days
from tests.builders import frame, location, observation, collect_sorted_tuples

JULY, MARCH = date(2018, 7, 1), date(2020, 3, 1)
CLOSURE_PERIOD = (date(2018, 7, 1), date(2019, 7, 1))

# Town -> (station count, [(station index, break date, temperature shift), ...]).
TOWN_SCENARIOS = {
    "large": (5, [(0, JULY, 12.0)]),
    "together": (5, [(0, JULY, 3.0), (1, JULY, -2.0)]),
    "closure": (5, [(0, CLOSURE_PERIOD[1], 3.0)]),
    "twice": (4, [(0, JULY, 2.0), (0, MARCH, -2.0)]),
    "pair": (2, [(1, JULY, 3.0)]),
    "crowd": (16, [(0, JULY, 1.0), (1, JULY, 6.0), (2, MARCH, -1.5), (3, MARCH, -1.5)]),
    "calm": (6, []),
    "alone": (1, []),
    "fault": (3, []),
}
# A sensor that reads low for three months early in the series must not be reported as a break.
FAULT = ("fault0", date(2015, 2, 1), date(2015, 5, 1), -3.0)


@pytest.fixture(scope="module")
def network(spark):
    rng, rows, locations = random.Random(7), [], []
    for town_index, (town, (n_stations, breaks)) in enumerate(TOWN_SCENARIOS.items()):
        locations += [
            location(f"{town}{n}", 50 + n / 50, 10.0 * town_index)
            for n in range(n_stations)
        ]
        anomaly = 0.0
        for offset in range(8 * 365):
            day = date(2015, 1, 1) + timedelta(offset)
            anomaly = 0.7 * anomaly + rng.gauss(0, 2.5)
            regional_temp = 15 - 10 * math.cos(2 * math.pi * offset / 365.25) + anomaly
            for n in range(
                town == "closure" and CLOSURE_PERIOD[0] <= day < CLOSURE_PERIOD[1],
                n_stations,
            ):
                total_shift = sum(
                    shift
                    for station_index, break_date, shift in breaks
                    if station_index == n and day >= break_date
                )
                spike = 15 * (rng.random() < 0.002)
                value = regional_temp + n / 2 + total_shift + spike + rng.gauss(0, 1)
                value += FAULT[3] * (
                    f"{town}{n}" == FAULT[0] and FAULT[1] <= day < FAULT[2]
                )
                rows.append(observation(day.isoformat(), value, station=f"{town}{n}"))
    history = frame(spark, "observations", rows)
    locations = frame(spark, "locations", locations)
    return history, detect_station_breaks(plausible_tmax_days(history), locations)


@pytest.mark.parametrize("town", TOWN_SCENARIOS)
def test_detects_break_dates_and_shifts_without_false_positives(network, town):
    town_breaks_df = (
        network[1]
        .filter(f"station LIKE '{town}%'")
        .selectExpr("station", "inline(breaks)")
    )
    actual = collect_sorted_tuples(town_breaks_df, "station", "break_date", "shift")
    assert [station for station, _, _ in actual] == [
        f"{town}{n}" for n, _, _ in TOWN_SCENARIOS[town][1]
    ]
    for (_, break_date, shift), (_, expected_date, expected_shift) in zip(
        actual, TOWN_SCENARIOS[town][1]
    ):
        assert abs(break_date - expected_date) <= timedelta(31)
        assert shift == pytest.approx(expected_shift, abs=0.3)


def test_station_without_neighbours_is_marked_untested(network):
    history, stations = network
    untested_df = remove_breaks(tmax_days(history), stations).filter("NOT tested")
    assert collect_sorted_tuples(
        untested_df.select("station", "adjustment").distinct()
    ) == [("alone0", 0.0)]


def test_neighbour_search_runs_once_without_broadcast(table, monkeypatch):
    search_results = []
    original_cube_members = neighbours._cube_members

    def spy_cube_members(*args):
        search_results.append(original_cube_members(*args))
        return search_results[-1]

    monkeypatch.setattr(neighbours, "_cube_members", spy_cube_members)
    rows = [
        observation(f"2020-1-{day}", 1.0, station=s)
        for day in range(1, 29)
        for s in "ab"
    ]
    locations = table("locations", [location("a", 50, 8), location("b", 50.1, 8)])
    detect_station_breaks(plausible_tmax_days(table("observations", rows)), locations)
    assert len(search_results) == 1
    grid = neighbours.neighbour_grid(locations, 100.0)
    assert {row.station for row in grid.collect()} == {"a", "b"}
    assert "Broadcast" not in grid._jdf.queryExecution().executedPlan().toString()
