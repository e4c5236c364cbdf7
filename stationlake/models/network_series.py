"""Estimate one monthly anomaly series for a network of stations with different operating periods.

Each station-month mean is modelled as a fixed effect per station and calendar month, plus an
anomaly per year and month. Eliminating the fixed effects station by station leaves one linear
system per calendar month, with one unknown per year. Tasks compute partial sums of those systems,
whose size does not depend on the number of stations, and each system is then solved exactly.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, struct

from stationlake.functions.units import TMAX
from stationlake.operators.days import filter_valid_readings

_TERMS_SCHEMA = "month int, year int, other_year int, weight double, departure double, stations bigint"
_SERIES_SCHEMA = "year int, month int, stations bigint, anomaly double"


def network_anomalies(observations: DataFrame) -> DataFrame:
    """Return the least-squares anomaly of each year and month, zero-centred per calendar month."""
    means = (
        filter_valid_readings(observations, TMAX)
        .groupBy("station", "month", "year")
        .agg(avg("value_c").alias("mean"))
    )
    records = (
        means.groupBy("station", "month")
        .agg(collect_list(struct("year", "mean")).alias("record"))
        .select(
            "month",
            col("record.year").alias("years"),
            col("record.mean").alias("means"),
        )
    )
    terms = (
        records.mapInPandas(_normal_equation_terms, _TERMS_SCHEMA)
        .groupBy("month", "year", "other_year")
        .agg(*(F.sum(name).alias(name) for name in ("weight", "departure", "stations")))
    )
    return terms.groupBy("month").applyInPandas(_solve_min_norm, _SERIES_SCHEMA)


def _normal_equation_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield partial normal equations per batch, with right-hand sides stored on diagonal entries."""
    for batch in batches:
        for month, records in batch.groupby("month"):
            lengths = records["years"].map(len).to_numpy()
            record_idx = np.repeat(np.arange(len(records)), lengths)
            years, year_idx = np.unique(
                np.concatenate(records["years"].tolist()), return_inverse=True
            )
            means = np.concatenate(records["means"].tolist())
            departures = means - (np.bincount(record_idx, means) / lengths)[record_idx]

            coverage = np.zeros((len(records), len(years)))
            coverage[record_idx, year_idx] = 1
            overlap = (coverage / lengths[:, None]).T @ coverage
            row, column = np.nonzero(overlap)
            station_counts = np.bincount(year_idx)[row] * (row == column)
            yield pd.DataFrame(
                {
                    "month": month,
                    "year": years[row],
                    "other_year": years[column],
                    "weight": station_counts - overlap[row, column],
                    "departure": np.bincount(year_idx, departures)[row]
                    * (row == column),
                    "stations": station_counts,
                }
            )


def _solve_min_norm(terms: pd.DataFrame) -> pd.DataFrame:
    """Return the minimum-norm solution, which has zero mean over each connected set of years."""
    weights = terms.pivot(index="year", columns="other_year", values="weight").fillna(
        0.0
    )
    diagonal = terms[terms["year"] == terms["other_year"]].sort_values("year")
    anomalies = np.linalg.lstsq(
        weights.to_numpy(), diagonal["departure"].to_numpy(), rcond=1e-12
    )[0]
    return diagonal[["year", "month", "stations"]].assign(
        anomaly=anomalies - anomalies.mean()
    )
