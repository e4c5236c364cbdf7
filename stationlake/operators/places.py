"""Station coordinates and nearest-neighbour search for stations with history."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stationlake.functions import geo
from stationlake.operators.frames import get_first_per_key, lookup_join
from stationlake.operators.live import score
from stationlake.sources.workspace import materialize

# Search grid: level 0 is the eight octants, and each level divides the cell side length by four.
_OCTANT_SIDE_KM = geo.EARTH_RADIUS_KM + 1
_SPLIT_FACTOR = 4
_MAX_LEVEL = 10
_SITES_PER_LEAF = 32

# Distances in kilometres are tied if they are equal when rounded to this many decimal places.
_TIE_DECIMALS = 6
_DISTANCE_TOLERANCE_KM = 10 ** (1 - _TIE_DECIMALS)


def placed(locations: DataFrame) -> DataFrame:
    """Filter to stations with valid coordinates and add their 3D position as ``site``."""
    lat, lon = col("lat"), col("lon")
    valid_locations = locations.filter(geo.has_valid_coordinates(lat, lon))
    return valid_locations.select(
        "station", "lat", "lon", geo.site(lat, lon).alias("site")
    )


def nearest(
    origins: DataFrame, targets: DataFrame, max_distance_km: float = math.inf
) -> DataFrame:
    """Find the exact ``nearest`` target and its ``distance_km`` for each origin.

    Both inputs need the columns returned by ``placed``. The search is branch-and-bound over
    successively finer grid cells: at each level, an origin prunes the cells whose minimum distance
    exceeds its best upper bound. This leaves a few leaf cells with a few sites each, regardless of
    target distance or density. Ties are broken by the lowest station ID. Origins with no target
    within ``max_distance_km`` are dropped.
    """
    sites = targets.groupBy(struct("lat", "lon", "site").alias("target")).agg(
        F.min("station").alias("nearest")
    )
    leaf_level = _find_leaf_level(sites)
    max_chord_km = lit(geo.chord_km(max_distance_km))
    candidates = origins.withColumns(
        {"reach": max_chord_km, "cube": explode(_octants())}
    )
    for level in range(1, leaf_level + 1):
        candidates = _refine_candidates(candidates, sites, level)
    distance = geo.great_circle_km(
        *map(col, ("lat", "lon", "target.lat", "target.lon"))
    )
    candidate_pairs = candidates.join(
        sites.withColumn("cube", _target_cube(leaf_level)), "cube"
    )
    distances = candidate_pairs.select(
        "station", "nearest", distance.alias("distance_km")
    )
    matches = get_first_per_key(
        distances, ["station"], [F.round("distance_km", _TIE_DECIMALS), "nearest"]
    )
    return matches.filter(col("distance_km") <= max_distance_km)


def find_nearest_history_station(
    locations: DataFrame, history: DataFrame, max_distance_km: float = math.inf
) -> DataFrame:
    """Match each station with valid coordinates to the nearest station in ``history``.

    A station that appears in ``history`` is matched to itself.
    """
    history_stations = (
        history.select("station").distinct().withColumn("has_history", lit(True))
    )
    stations = materialize(
        placed(locations).join(history_stations, "station", "left"), "places"
    )
    has_history = col("has_history").isNotNull()
    matches = nearest(
        stations.filter(~has_history), stations.filter(has_history), max_distance_km
    )
    return stations.join(matches, "station", "left").select(
        "station",
        when(has_history, col("station"))
        .otherwise(col("nearest"))
        .alias("history_station"),
        when(has_history, 0.0).otherwise(col("distance_km")).alias("distance_km"),
    )


def score_by_nearest_station(
    live: DataFrame,
    totals: DataFrame,
    locations: DataFrame,
    max_distance_km: float = 100.0,
) -> DataFrame:
    """Score live rows against their station's baselines, falling back to the nearest station's."""
    totals = materialize(totals, "baseline-totals")
    nearest_mapping = find_nearest_history_station(
        locations, totals, max_distance_km
    ).select("station", col("history_station").alias("baseline_station"))
    identity_mapping = totals.select(
        "station", col("station").alias("baseline_station")
    )
    baseline_mapping = identity_mapping.unionByName(nearest_mapping).distinct()
    return score(
        lookup_join(live, baseline_mapping, ["station"]),
        totals.withColumnRenamed("station", "baseline_station"),
        ["baseline_station"],
    )


def _octants() -> Column:
    def make_cell(indices: tuple[int, ...]) -> Column:
        axis_indices = zip(geo.AXES, indices, strict=True)
        return struct(
            *(lit(index).cast("bigint").alias(axis) for axis, index in axis_indices)
        )

    return array(*map(make_cell, product((-1, 0), repeat=3)))


def _target_cube(level: Column | int) -> Column:
    return geo.grid_cell(col("target.site"), _OCTANT_SIDE_KM / _SPLIT_FACTOR**level)


def _find_leaf_level(sites: DataFrame) -> int:
    """Return the coarsest level, up to ``_MAX_LEVEL``, with no cell over ``_SITES_PER_LEAF``."""
    levels = sites.withColumn("level", explode(sequence(lit(1), lit(_MAX_LEVEL - 1))))
    cell_counts = levels.groupBy("level", _target_cube(col("level"))).count()
    max_dense_level = (
        cell_counts.filter(col("count") > _SITES_PER_LEAF)
        .agg(F.max("level"))
        .first()[0]
    )
    return (max_dense_level or 0) + 1


def _refine_candidates(
    candidates: DataFrame, sites: DataFrame, level: int
) -> DataFrame:
    child_cells = sites.groupBy(
        _target_cube(level - 1).alias("cube"), _target_cube(level).alias("child")
    ).agg(geo.bounding_box(col("target.site")).alias("box"))
    site, box = col("site"), col("box")
    within_bound = (
        geo.min_box_distance_km(geo.point_box(site), box)
        <= col("reach") + _DISTANCE_TOLERANCE_KM
    )
    upper_bound = F.min(geo.max_distance_to_box_km(site, box)).over(
        Window.partitionBy("station")
    )
    return (
        candidates.join(child_cells, "cube")
        .filter(within_bound)
        .withColumn("reach", least("reach", upper_bound))
        .filter(within_bound)
        .select("station", "lat", "lon", "site", "reach", col("child").alias("cube"))
    )
