"""Tests that approximate aggregates stay within their stated error bounds."""

import numpy as np
import pytest

from stationlake.queries import climate
from stationlake.queries.readings import READINGS_SQL, TMAX_READINGS_SQL
from tests.compare import run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_ranks_within(estimates, values, group_keys, count_col, error):
    groups = dict(iter(values.groupby(group_keys)["ranked"]))
    assert len(estimates) == len(groups)
    percentile_cols = [name for name in estimates.columns if name.startswith("p")]
    for row in estimates.to_dict("records"):
        group = groups[tuple(row[key] for key in group_keys)].to_numpy()
        assert row[count_col] == len(group)
        assert np.all(
            np.diff([group.min(), *(row[p] for p in percentile_cols), group.max()])
            > -2e-9
        )
        for name in percentile_cols:
            quantile = int(name[1:]) / 100
            assert (group < row[name] - 2e-9).sum() <= (quantile + error) * len(
                group
            ) + 1
            assert (group <= row[name] + 2e-9).sum() >= (quantile - error) * len(
                group
            ) - 1


def test_monthly_percentiles(spark, data_dir):
    values = run_sql(
        data_dir, f"SELECT *, value_c AS ranked FROM ({TMAX_READINGS_SQL})"
    )
    estimates = climate.approx_tmax_percentiles(spark, data_dir).toPandas()
    assert_ranks_within(estimates, values, ["station", "month"], "readings", error=0.01)


def test_yearly_anomaly_distribution(spark, data_dir):
    values = run_sql(
        data_dir, f"SELECT *, anomaly AS ranked FROM ({climate.DAILY_ANOMALIES_SQL})"
    )
    estimates = climate.approx_anomaly_distribution(spark, data_dir).toPandas()
    assert_ranks_within(estimates, values, ["year"], "station_days", error=0.002)


def test_network_coverage(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT element, year, count(*) AS readings, count(DISTINCT station) AS stations,
                   count(DISTINCT (station, date)) AS station_days
            FROM ({READINGS_SQL}) GROUP BY element, ROLLUP (year)""",
    )
    estimates = climate.approx_network_coverage(spark, data_dir).toPandas()
    merged = estimates.merge(
        exact, "outer", on=["element", "year"], suffixes=("", "_exact")
    )
    assert (merged["readings"] == merged["readings_exact"]).all()
    for name in ("stations", "station_days"):
        exact_counts = merged[f"{name}_exact"]
        assert (
            (merged[name] - exact_counts).abs() <= np.maximum(2, 0.05 * exact_counts)
        ).all()
