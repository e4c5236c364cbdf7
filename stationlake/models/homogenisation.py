"""Homogenisation: detect and remove persistent level shifts, such as from a station relocation.

A station's monthly means are modelled as its own seasonality and level shifts plus a regional
signal, the median anomaly of its neighbours. Each iteration fits every station against that signal
over its whole record, gaps included, and proposes the additional breakpoint that best improves the
fit. The strongest candidates are added to their stations' models, which removes the spurious shifts
they induce in neighbours, and all stations are retested until no candidates remain.
"""

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    floor,
    isnotnull,
    lit,
    make_date,
    month,
    sort_array,
    struct,
    when,
    year,
)

from stationlake.functions.dates import month_number
from stationlake.functions.numbers import round_float_noise
from stationlake.operators.neighbours import neighbour_grid, neighbour_medians
from stationlake.sources.workspace import materialize

_CONVERGENCE_PASSES = 2
# A rolling median over this many months preserves any level shift that lasts a year.
_MEDIAN_MONTHS = 19
_NOISE_FLOOR_C = 0.01

# ``value`` is the month's anomaly and ``shift`` the level shift starting in that month. A candidate
# break's size (``proposed``) and attribution score (``blame``) are set on a station's first row only.
_FIT_SCHEMA = (
    "station string, month_no int, tmax double, value double, shift double, neighbours int, "
    "tested boolean, proposed double, blame double"
)


@dataclass(frozen=True)
class BreakDetectionConfig:
    """Thresholds for breakpoint detection.

    Attributes:
        min_days: Minimum days of data for a month to be included.
        min_months: Minimum months of overlap with neighbours for a station to be tested.
        lasting_months: Minimum segment length, in months.
        min_score: Minimum size of a shift, in standard errors.
    """

    radius_km: float = 100.0
    min_shift_c: float = 0.5
    min_score: float = 5.0
    min_days: int = 20
    min_months: int = 24
    lasting_months: int = 12


def detect_station_breaks(
    days: DataFrame,
    locations: DataFrame,
    rules: BreakDetectionConfig = BreakDetectionConfig(),
) -> DataFrame:
    """Return a ``tested`` flag and the ``breaks`` of each station with monthly ``tmax`` means.

    A break has the ``break_date`` of the first month at the new level, the ``shift``, and the
    number of ``neighbours`` that reported in that month.
    """
    fits = _compute_initial_fits(days, rules)
    stable_passes = 0
    station_ids = fits.select("station").distinct().hint("shuffle_hash")
    fit_locations = locations.join(station_ids, "station", "left_semi")
    grid = materialize(neighbour_grid(fit_locations, rules.radius_km), "neighbour-grid")
    for iteration in count():
        # Relax the tolerance each iteration so the strongest candidate is eventually accepted.
        refit = partial(_refit, rules=rules, wavering=0.05 * iteration)
        grouped = _with_neighbours(fits, fit_locations, grid, rules.radius_km).groupBy(
            "station"
        )
        fits = materialize(
            grouped.applyInPandas(lambda months: refit(months), _FIT_SCHEMA),
            "level-fits",
        )
        stable_passes = (
            stable_passes + 1 if fits.where(isnotnull("blame")).isEmpty() else 0
        )
        if stable_passes == _CONVERGENCE_PASSES:
            break
    month_no = col("month_no")
    break_date = make_date(floor(month_no / 12).cast("int"), month_no % 12 + 1, lit(1))
    shift = round_float_noise(col("shift")).alias("shift")
    break_struct = struct(break_date.alias("break_date"), shift, "neighbours")
    breaks = sort_array(
        collect_list(when(F.abs("shift") >= rules.min_shift_c, break_struct))
    )
    return fits.groupBy("station").agg(
        bool_or("tested").alias("tested"), breaks.alias("breaks")
    )


def remove_breaks(days: DataFrame, station_breaks: DataFrame) -> DataFrame:
    """Adjust daily summaries to each station's current level, adding ``adjustment`` and ``tested``.

    The latest segment is unchanged, so baselines built from the result are comparable with live
    readings. Where ``tested`` is false, a zero adjustment does not imply a homogeneous record.
    """
    later_breaks = F.filter("breaks", lambda brk: brk["break_date"] > col("date"))
    total_shift = aggregate(later_breaks, lit(0.0), lambda acc, brk: acc + brk["shift"])
    adjustment = col("adjustment")
    return (
        days.join(station_breaks.hint("shuffle_hash"), "station", "left")
        .withColumn("adjustment", coalesce(total_shift, lit(0.0)))
        .withColumns(
            {
                "tmax": col("tmax") + adjustment,
                "tmax_low": col("tmax_low") + adjustment,
                "tmax_sum": col("tmax_sum") + adjustment * col("tmax_count"),
                "tested": coalesce("tested", lit(False)),
            }
        )
        .drop("breaks")
    )


def _compute_initial_fits(days: DataFrame, rules: BreakDetectionConfig) -> DataFrame:
    month_no = month_number(year("date"), month("date")).cast("int").alias("month_no")
    months = days.groupBy("station", month_no).agg(
        avg("tmax").alias("tmax"), F.count("*").alias("days")
    )
    baseline = avg("tmax").over(Window.partitionBy("station", col("month_no") % 12))
    fits = months.where(col("days") >= rules.min_days).select(
        "station",
        "month_no",
        "tmax",
        (col("tmax") - baseline).alias("value"),
        *(
            lit(None).cast("double").alias(name)
            for name in ("shift", "proposed", "blame")
        ),
    )
    return materialize(fits, "level-fits")


def _with_neighbours(
    fits: DataFrame, locations: DataFrame, grid: DataFrame, radius_km: float
) -> DataFrame:
    """Add monthly ``neighbours`` and ``median``, and the top neighbour ``blame`` as ``rival``."""
    scores = fits.select(
        "station", lit(0).alias("month_no"), col("blame").alias("value")
    )
    # Month 0 is a sentinel, so one neighbour search covers both anomalies and attribution scores.
    values = fits.select(*scores.columns).unionByName(scores.dropna())
    neighbour_stats = neighbour_medians(
        values, locations, "month_no", radius_km, grid=grid
    )
    max_neighbour_score = when(col("month_no") == 0, col("highest")).alias("rival")
    neighbour_stats = neighbour_stats.select(
        "station", "month_no", "neighbours", "median", max_neighbour_score
    )
    return fits.drop("neighbours").join(
        neighbour_stats, ["station", "month_no"], "full"
    )


def _refit(
    months: pd.DataFrame, rules: BreakDetectionConfig, wavering: float
) -> pd.DataFrame:
    """Run one iteration for one station. With one row per month, the group size is bounded.

    ``wavering`` is the relative tolerance on a candidate shift's change between iterations.
    """
    max_neighbour_score, prev_shift, prev_score = (
        months[name].max() for name in ("rival", "proposed", "blame")
    )
    months = months[months["month_no"] > 0].sort_values("month_no", ignore_index=True)
    overlap = months[months["median"].notna()]
    result = months.drop(columns=["median", "rival"]).assign(
        proposed=np.nan, blame=np.nan
    )
    result["tested"] = len(overlap) >= rules.min_months
    if len(overlap) < rules.min_months:
        return result

    diff_series = (overlap["tmax"] - overlap["median"]).to_numpy()
    season = overlap["month_no"].to_numpy() % 12
    breakpoints = np.flatnonzero(overlap["shift"].notna())
    fit = _LevelShiftModel(diff_series, season, breakpoints)
    start, shift, score = fit.next_step(rules.lasting_months)
    # Damp the update by half: with a full update, stations fitted against each other would swap
    # their differences and oscillate. A new shift belongs to this station alone, so it is undamped.
    level = (fit.fitted + (overlap["tmax"] - overlap["value"]).to_numpy()) / 2
    if score >= rules.min_score and abs(shift) >= rules.min_shift_c:
        # A shift at one of n neighbours moves their median by up to about 2 / n of that shift.
        spillover = max_neighbour_score * min(
            1, 2 / overlap["neighbours"].iloc[start - 1 : start + 1].min()
        )
        if (
            abs(shift - prev_shift) <= wavering * abs(shift)
            and not prev_score < spillover
        ):
            breakpoints = np.sort(np.append(breakpoints, start))
            level += (
                _LevelShiftModel(diff_series, season, breakpoints).fitted - fit.fitted
            )
        else:
            # An isolated pair has equal scores; break the tie by which station's own series shifted.
            own_shift = _LevelShiftModel(
                overlap["tmax"].to_numpy(), season, np.append(breakpoints, start)
            ).shifts[-1]
            result.loc[0, ["proposed", "blame"]] = shift, score * (
                1 + np.tanh(own_shift / shift) / 20
            )
    result.loc[overlap.index, "value"] = overlap["tmax"] - level
    result.loc[overlap.index[breakpoints], "shift"] = _LevelShiftModel(
        level, season, breakpoints
    ).shifts
    return result


class _LevelShiftModel:
    """A least-squares fit with one intercept per calendar month and a step at each breakpoint.

    Outliers are clipped around the rolling median, which preserves steps of any size.
    """

    def __init__(self, series: np.ndarray, season: np.ndarray, breakpoints: np.ndarray):
        steps = np.arange(len(series))[:, None] >= breakpoints
        design = np.column_stack([steps, season[:, None] == np.unique(season)]).astype(
            float
        )
        self._design = design
        self._inverse = np.linalg.pinv(design)
        self._starts = breakpoints
        residuals = series - design @ (self._inverse @ series)
        dof_ratio = max(len(series) - design.shape[1], 1) / len(series)
        self._noise = max(
            1.05 * np.median(np.abs(np.diff(residuals))) / dof_ratio**0.5,
            _NOISE_FLOOR_C,
        )
        medians = (
            pd.Series(residuals)
            .rolling(_MEDIAN_MONTHS, 1, center=True)
            .median()
            .to_numpy()
        )
        clipped = (
            series
            - residuals
            + np.clip(residuals, medians - 3 * self._noise, medians + 3 * self._noise)
        )
        weights = self._inverse @ clipped
        self.fitted = design @ weights
        self.shifts = weights[: len(breakpoints)]
        self._rest = clipped - self.fitted

    def next_step(self, min_segment_length: int) -> tuple[int, float, float]:
        """Return the index, shift and score (in standard errors) of the best additional break."""

        def reverse_cumsum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values[::-1], axis=0)[::-1]

        indices = np.arange(len(self._rest))
        # Split each candidate step's sum of squares (ss) by what the current design explains.
        explained_ss = (
            reverse_cumsum(self._design) * reverse_cumsum(self._inverse.T)
        ).sum(axis=1)
        unexplained_ss = len(indices) - indices - explained_ss
        residual_sums = reverse_cumsum(self._rest)
        boundary_dist = np.abs(indices[:, None] - [0, *self._starts, len(indices)]).min(
            axis=1
        )
        unexplained_ss = np.where(
            (boundary_dist >= min_segment_length) & (unexplained_ss > 1),
            unexplained_ss,
            np.inf,
        )
        scores = np.abs(residual_sums) / np.sqrt(unexplained_ss) / self._noise
        best_idx = int(scores.argmax())
        return (
            best_idx,
            residual_sums[best_idx] / unexplained_ss[best_idx],
            scores[best_idx],
        )
