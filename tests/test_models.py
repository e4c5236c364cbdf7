"""Test models against brute-force references, mathematical invariants and held-out days."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from stationlake.models import forecasts
from stationlake.models.gap_filling import fill_gaps
from stationlake.operators.days import plausible_tmax_days
from stationlake.queries import models
from stationlake.queries.baselines import MONTHLY_BASELINE_SQL
from stationlake.queries.climate import RAIN_READINGS_SQL
from stationlake.queries.live import SCORE_LIVE_LOCAL_ZONE_SQL
from stationlake.queries.readings import TMAX_READINGS_SQL
from stationlake.sources.tables import read_table
from stationlake.sources.workspace import materialize
from tests import awkward
from tests.builders import location, observation, collect_sorted_tuples, write_tables
from tests.compare import assert_matches_sql, run_sql

DAYS_SQL = f"""
SELECT station, date, avg(value_c) AS tmax FROM ({TMAX_READINGS_SQL})
WHERE value_c BETWEEN -90 AND 60 GROUP BY ALL"""

RAIN_DAYS_SQL = f"""
SELECT station, date, max(value_c) >= 10 AS wet FROM ({RAIN_READINGS_SQL}) GROUP BY ALL"""


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def mean_absolute_error(predicted: pd.Series, actual: pd.Series) -> float:
    return (predicted - actual).abs().mean()


def error_ratio_to_nearest_fill(
    filled_pdf: pd.DataFrame, train_pdf: pd.DataFrame
) -> float:
    """Return the MAE on held-out days divided by the MAE of copying the nearest training day."""
    holdout_pdf, train_pdf = (
        pdf.assign(n=pdf["date"].map(date.toordinal)).sort_values("n")
        for pdf in (filled_pdf[filled_pdf["kind"] == "hidden"], train_pdf)
    )
    joined_pdf = pd.merge_asof(
        holdout_pdf, train_pdf, on="n", by="station", direction="nearest"
    )
    actual = joined_pdf["tmax_x"]
    return mean_absolute_error(
        joined_pdf["estimated_tmax"], actual
    ) / mean_absolute_error(joined_pdf["tmax_y"], actual)


def write_perturbed_tables(tmp_path, should_perturb) -> str:
    """Write the edge-case tables, adding 11 to the observations that match the predicate."""
    tables = awkward.tables(seed=1)
    tables["observations"] = [
        (
            row | {"value_c": row["value_c"] + 11}
            if None not in row.values()
            and abs(row["value_c"]) < 40
            and should_perturb(row)
            else row
        )
        for row in tables["observations"]
    ]
    return write_tables(tmp_path, **tables)


def assert_same_estimates(left_df, right_df, join_keys, column):
    joined_pdf = left_df.toPandas().merge(right_df.toPandas(), on=join_keys)
    assert len(joined_pdf) > 5
    np.testing.assert_allclose(
        joined_pdf[f"{column}_x"], joined_pdf[f"{column}_y"], atol=1e-6
    )


def test_seasonal_curves_match_least_squares_fit(spark, data_dir):
    curves_pdf = (
        models.seasonal_curve_fit(spark, data_dir).toPandas().set_index("station")
    )
    expected = {}
    daily_pdf = run_sql(data_dir, f"SELECT *, dayofyear(date) AS n FROM ({DAYS_SQL})")
    for station, station_pdf in daily_pdf.groupby("station"):
        if station_pdf["n"].nunique() >= 30:
            angle = 2 * np.pi * station_pdf["n"] / 365.25
            design_matrix = np.column_stack(
                [np.ones(len(station_pdf)), np.cos(angle), np.sin(angle)]
            )
            coefficients = np.linalg.lstsq(
                design_matrix, station_pdf["tmax"], rcond=None
            )[0]
            rmse = np.sqrt(
                np.mean((station_pdf["tmax"] - design_matrix @ coefficients) ** 2)
            )
            expected[station] = [len(station_pdf), *coefficients, rmse]
    assert set(curves_pdf.index) == set(expected)
    for station, values in expected.items():
        np.testing.assert_allclose(
            curves_pdf.loc[station], values, rtol=1e-8, atol=1e-8
        )


def test_climate_clusters_converge_to_k_means_solution(spark, data_dir):
    result_df = models.climate_clusters(spark, data_dir)
    assert_matches_sql(
        result_df.select("station", "warmest", "coldest"),
        data_dir,
        f"""SELECT station, max(monthly_mean) AS warmest, min(monthly_mean) AS coldest
            FROM ({MONTHLY_BASELINE_SQL}) GROUP BY station""",
    )
    stations_pdf = result_df.toPandas()
    if stations_pdf.empty:
        return
    points = stations_pdf[["warmest", "coldest"]].to_numpy()
    assigned_centroids = stations_pdf[["centre_warmest", "centre_coldest"]].to_numpy()
    assert set(stations_pdf["cluster"]) == {0, 1, 2, 3}
    cluster_means = stations_pdf.groupby("cluster")[["warmest", "coldest"]].transform(
        "mean"
    )
    np.testing.assert_allclose(assigned_centroids, cluster_means)
    centroid_distances = np.linalg.norm(
        points[:, None] - assigned_centroids[None], axis=2
    )
    assert (
        centroid_distances.diagonal() <= centroid_distances.min(axis=1) + 0.01
    ).all()
    assert ((points - assigned_centroids) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize(
    "climates", [[5.0], [5.0, 5.0, 9.0], [1.0, 1.1, 1.2, 1.2, 1e6]]
)
def test_small_or_skewed_inputs_yield_one_cluster_per_distinct_climate(
    spark, tmp_path, climates
):
    rows = [
        observation("2020-1-1", value, station=f"S{i}")
        for i, value in enumerate(climates)
    ]
    clusters_df = models.climate_clusters(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert {row.cluster for row in clusters_df.collect()} == set(
        range(len(set(climates)))
    )


def test_network_series_solves_least_squares_problem(spark, data_dir):
    series_pdf = models.network_anomaly_series(spark, data_dir).toPandas()
    means_pdf = run_sql(
        data_dir,
        f"SELECT station, year, month, avg(value_c) AS x FROM ({TMAX_READINGS_SQL}) GROUP BY ALL",
    ).merge(series_pdf, "outer")
    adjusted_means = means_pdf["x"] - means_pdf["anomaly"]
    means_pdf["residual"] = adjusted_means - adjusted_means.groupby(
        [means_pdf["station"], means_pdf["month"]]
    ).transform("mean")
    month_groups = means_pdf.groupby(["year", "month"])
    assert (month_groups["residual"].mean().abs() < 1e-8).all()
    assert (month_groups["x"].count() == month_groups["stations"].first()).all()
    assert (series_pdf.groupby("month")["anomaly"].mean().abs() < 1e-8).all()


def test_adding_warmer_station_does_not_bias_network_anomaly(spark, tmp_path):
    rows = [observation(f"{year}-6-1", 10.0, station="cool") for year in (2000, 2001)]
    rows += [observation(f"{year}-6-1", 40.0, station="hot") for year in (2001, 2002)]
    series_df = models.network_anomaly_series(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert [row.anomaly for row in series_df.collect()] == pytest.approx([0, 0, 0])


def test_temperature_forecast_covers_all_consecutive_day_pairs(
    spark, data_dir, medium_dir
):
    result_df = models.forecast_next_day_tmax(spark, data_dir)
    assert_matches_sql(
        result_df.drop("predicted_tmax"),
        data_dir,
        f"""WITH days AS ({DAYS_SQL})
            SELECT d.station, d.date, p.tmax AS previous_tmax, d.tmax
            FROM days d JOIN days p ON p.station = d.station AND p.date = d.date - 1
            WHERE d.date >= '2024-01-01'""",
    )
    forecast_pdf = result_df.toPandas()
    assert np.isfinite(forecast_pdf["predicted_tmax"]).all()
    if data_dir == medium_dir:
        persistence_mae = mean_absolute_error(
            forecast_pdf["previous_tmax"], forecast_pdf["tmax"]
        )
        assert (
            mean_absolute_error(forecast_pdf["predicted_tmax"], forecast_pdf["tmax"])
            < 0.95 * persistence_mae
        )


def test_rain_forecast_covers_all_consecutive_day_pairs(spark, data_dir, medium_dir):
    result_df = models.forecast_wet_day(spark, data_dir)
    assert_matches_sql(
        result_df.drop("probability"),
        data_dir,
        f"""WITH days AS ({RAIN_DAYS_SQL})
            SELECT d.* FROM days d JOIN days p ON p.station = d.station AND p.date = d.date - 1
            WHERE d.date >= '2024-01-01'""",
    )
    forecast_pdf = result_df.toPandas()
    assert forecast_pdf["probability"].between(0, 1).all()
    if data_dir == medium_dir:
        base_rate = run_sql(
            data_dir, f"FROM ({RAIN_DAYS_SQL}) WHERE date < '2024-01-01'"
        )["wet"].mean()
        brier_score = ((forecast_pdf["probability"] - forecast_pdf["wet"]) ** 2).mean()
        assert brier_score < 0.95 * ((base_rate - forecast_pdf["wet"]) ** 2).mean()


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (models.forecast_next_day_tmax, "predicted_tmax"),
        (models.forecast_wet_day, "probability"),
    ],
)
def test_forecasts_do_not_leak_same_day_or_future_data(
    spark, awkward_dir, tmp_path, query, column
):
    perturbed_dir = write_perturbed_tables(
        tmp_path, lambda row: (row["year"], row["month"], row["day"]) >= (2024, 2, 20)
    )
    cutoff_filter = "date <= '2024-02-20'"
    original_df, perturbed_df = (
        query(spark, folder).where(cutoff_filter)
        for folder in (awkward_dir, perturbed_dir)
    )
    assert_same_estimates(original_df, perturbed_df, ["station", "date"], column)


def test_saved_model_forecasts_next_day_for_unseen_station(table, tmp_path):
    forecasts.train_tmax(plausible_tmax_days(table("observations", [])), str(tmp_path))
    today_df = plausible_tmax_days(
        table("observations", [observation("2024-5-1", 12.0)])
    )
    forecast_df = forecasts.forecast_tmax(
        today_df, str(tmp_path), since=date(2024, 5, 2)
    )
    assert collect_sorted_tuples(forecast_df, "date", "tmax", "predicted_tmax") == [
        (date(2024, 5, 2), None, 12.0)
    ]


def test_live_estimates_cover_held_out_requests(spark, data_dir, medium_dir):
    result_df = models.estimate_tmax_from_live(spark, data_dir)
    assert_matches_sql(
        result_df.drop("estimated_tmax"),
        data_dir,
        f"""SELECT DISTINCT request_id, r.station, r.date, value_c, tmax
            FROM ({SCORE_LIVE_LOCAL_ZONE_SQL}) r
            JOIN ({DAYS_SQL}) d ON d.station = r.station AND d.date = r.date::DATE
            WHERE day(r.date) % 5 = 0""",
    )
    estimates_pdf = result_df.toPandas()
    assert np.isfinite(estimates_pdf["estimated_tmax"]).all()
    if data_dir == medium_dir:
        unadjusted_mae = mean_absolute_error(
            estimates_pdf["value_c"], estimates_pdf["tmax"]
        )
        assert (
            mean_absolute_error(estimates_pdf["estimated_tmax"], estimates_pdf["tmax"])
            < 0.5 * unadjusted_mae
        )


def test_live_estimates_do_not_leak_held_out_days(spark, awkward_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(tmp_path, lambda row: row["day"] % 5 == 0)
    original_df, perturbed_df = (
        models.estimate_tmax_from_live(spark, folder)
        for folder in (awkward_dir, perturbed_dir)
    )
    assert_same_estimates(original_df, perturbed_df, ["request_id"], "estimated_tmax")


def test_gap_filling_covers_short_gaps_and_held_out_days(spark, data_dir, medium_dir):
    result_df = models.fill_missing_tmax(spark, data_dir)
    assert_matches_sql(
        result_df.drop("estimated_tmax"),
        data_dir,
        f"""WITH days AS (SELECT *, lead(date) OVER (PARTITION BY station ORDER BY date) - date AS n
                          FROM ({DAYS_SQL}))
            SELECT station, date, 'hidden' AS kind, tmax FROM days WHERE day(date) = 15
            UNION ALL
            SELECT station, date + unnest(range(1, n))::INT, 'gap', NULL FROM days WHERE n <= 16""",
    )
    filled_pdf = result_df.toPandas()
    train_pdf = run_sql(data_dir, f"FROM ({DAYS_SQL}) WHERE day(date) <> 15")
    assert (
        np.isfinite(filled_pdf["estimated_tmax"])
        == filled_pdf["station"].isin(train_pdf["station"])
    ).all()
    if data_dir == medium_dir:
        # The same dates are held out for all stations, so only a station's own history is usable.
        assert error_ratio_to_nearest_fill(filled_pdf, train_pdf) < 0.8


def test_forecast_is_independent_of_start_date(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        ("a", date(2024, 1, 1) + timedelta(i), rng.gauss(9, 4))
        for i in range(150)
        if i % 5 < 2
    ]
    daily_df = spark.createDataFrame(rows, "station string, date date, tmax double")
    forecasts.train_tmax(daily_df, str(tmp_path))
    since_january_df, since_april_df = (
        forecasts.forecast_tmax(daily_df, str(tmp_path), date(2024, month, 1))
        for month in (1, 4)
    )
    assert collect_sorted_tuples(
        since_january_df.where("date >= '2024-04-01'")
    ) == collect_sorted_tuples(since_april_df)


def test_gap_filling_improves_with_neighbouring_station_data(spark, medium_dir):
    daily_df = plausible_tmax_days(read_table(spark, medium_dir, "observations"))
    is_held_out = pmod(F.hash("station", "date"), lit(30)) == 0
    filled_pdf = fill_gaps(
        daily_df, read_table(spark, medium_dir, "locations"), is_held_out
    ).toPandas()
    assert (
        error_ratio_to_nearest_fill(filled_pdf, daily_df.where(~is_held_out).toPandas())
        < 0.7
    )


def test_gap_filling_scales_sort_partitions_with_row_count(spark, table, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    captured_dfs = {}
    rows = [
        (f"S{i}", date(2024, 1, day), float(i + day % 4))
        for i in range(3 * parallelism)
        for day in (1, 2, 5, 6, 8)
    ]
    daily_df = spark.createDataFrame(rows, "station string, date date, tmax double")
    locations_df = table("locations", [])
    expected_df = fill_gaps(daily_df, locations_df)
    monkeypatch.setattr(
        "stationlake.models.gap_filling.materialize",
        lambda df, label: materialize(captured_dfs.setdefault(label, df), label),
    )
    assert collect_sorted_tuples(
        fill_gaps(daily_df, locations_df, rows_per_task=5)
    ) == collect_sorted_tuples(expected_df)
    calendar_df = captured_dfs["gap-calendar"]
    # Expect one sort to detect the gaps and one to interpolate them from both sides.
    assert (
        calendar_df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 2
    )
    assert calendar_df.rdd.getNumPartitions() == 3 * parallelism


def test_gap_filling_does_not_leak_held_out_days(spark, awkward_dir, tmp_path):
    perturbed_dir = write_perturbed_tables(tmp_path, lambda row: row["day"] == 15)
    original_df, perturbed_df = (
        models.fill_missing_tmax(spark, folder)
        for folder in (awkward_dir, perturbed_dir)
    )
    assert_same_estimates(
        original_df, perturbed_df, ["station", "date"], "estimated_tmax"
    )


def test_station_with_only_held_out_days_has_null_estimate(spark, tmp_path):
    rows = [
        observation("2020-1-15", 4.0, station="a"),
        observation("2020-1-15", 4.0, station="b"),
    ]
    rows += [observation("2021-7-1", 8.0, station="b")]
    filled_df = models.fill_missing_tmax(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert collect_sorted_tuples(filled_df, "station", "estimated_tmax") == [
        ("a", None),
        ("b", 8.0),
    ]


@pytest.fixture(scope="module")
def town_with_a_move(tmp_path_factory) -> str:
    """Write tables for five stations with shared weather and regional warming.

    Station "a" relocates in July 2018, and station "e" starts reporting in January 2018.
    """
    rng = random.Random(5)
    rows = []
    weather_anomaly = 0.0
    for offset in range(6 * 365):
        day = date(2015, 1, 1) + timedelta(offset)
        weather_anomaly = 0.7 * weather_anomaly + rng.gauss(0, 2.5)
        seasonal_mean = 15 - 10 * math.cos(2 * math.pi * offset / 365.25)
        regional_tmax = seasonal_mean + weather_anomaly + 3 * (day.year > 2016)
        for station in "abcd" if day.year < 2018 else "abcde":
            relocation_shift = (
                2.0 if station == "a" and day >= date(2018, 7, 1) else 0.0
            )
            site_bias = 5.0 if station == "e" else 0.0
            value = regional_tmax + relocation_shift + site_bias + rng.gauss(0, 1)
            rows.append(observation(day.isoformat(), value, station=station))
    rows += [observation(day, 999.0, station="b") for day in ("2016-2-30", "2016-3-1")]
    locations = [location(name, 50 + i / 20, 8.0) for i, name in enumerate("abcde")]
    return write_tables(
        tmp_path_factory.mktemp("town"), observations=rows, locations=locations
    )


def test_break_is_detected_only_for_relocated_station(spark, town_with_a_move):
    (detected_break,) = models.station_breaks(spark, town_with_a_move).collect()
    assert detected_break.station == "a"
    assert abs(detected_break.break_date - date(2018, 7, 1)) <= timedelta(31)
    assert detected_break.shift == pytest.approx(2.0, abs=0.3)


def test_history_before_break_is_adjusted_to_current_level(spark, town_with_a_move):
    adjusted_pdf = models.homogenize_station_breaks(spark, town_with_a_move).toPandas()
    is_relocated = adjusted_pdf["station"] == "a"
    is_before_break = adjusted_pdf["date"] < date(2018, 6, 1)
    assert (
        adjusted_pdf.loc[
            ~is_relocated | (adjusted_pdf["date"] >= date(2018, 8, 1)), "adjustment"
        ]
        == 0
    ).all()
    assert (
        adjusted_pdf.loc[is_relocated & is_before_break, "adjustment"]
        .between(1.7, 2.3)
        .all()
    )
    np.testing.assert_allclose(
        adjusted_pdf["adjusted_tmax"],
        adjusted_pdf["measured_tmax"] + adjusted_pdf["adjustment"],
    )
    january_first_pdf = adjusted_pdf[
        is_relocated
        & adjusted_pdf["date"].map(lambda day: (day.month, day.day) == (1, 1))
    ]
    np.testing.assert_allclose(
        january_first_pdf["daily_mean"], january_first_pdf["adjusted_tmax"].mean()
    )


def test_homogenization_preserves_every_station_day(spark, data_dir):
    adjusted_df = models.homogenize_station_breaks(spark, data_dir)
    assert_matches_sql(
        adjusted_df.select("station", "date", "measured_tmax"),
        data_dir,
        f"""SELECT station, date, avg(value_c) AS measured_tmax
            FROM ({TMAX_READINGS_SQL}) GROUP BY ALL""",
    )
