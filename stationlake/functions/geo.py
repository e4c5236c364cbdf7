"""Spherical distances and the 3D grid cells used as spatial join keys.

Sites are Earth-centered Cartesian points in kilometers. The Euclidean distance between two sites
increases monotonically with their great-circle distance, and a 3D grid needs no special handling
for the poles or the antimeridian.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    flatten,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return coalesce(lat.between(-90, 90) & lon.between(-180, 180), lit(False))


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance between two coordinates."""
    lat_term = sin(radians(other_lat - lat) / 2) ** 2
    lon_term = sin(radians(other_lon - lon) / 2) ** 2
    haversine = lat_term + cos(radians(lat)) * cos(radians(other_lat)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def site(lat: Column, lon: Column) -> Column:
    """Convert latitude and longitude to a Cartesian point ``(x, y, z)``."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return struct(
        (xy_radius * cos(radians(lon))).alias("x"),
        (xy_radius * sin(radians(lon))).alias("y"),
        (EARTH_RADIUS_KM * sin(radians(lat))).alias("z"),
    )


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the integer indices ``(x, y, z)`` of the grid cell that contains a point."""
    return struct(*(floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))


def overlapping_cells(box: Column, reach_km: float, cell_size_km: float) -> Column:
    """Return an array of the grid cells that overlap a box buffered by ``reach_km``."""
    xs, ys, zs = (
        sequence(
            floor((box["low"][axis] - reach_km) / cell_size_km),
            floor((box["high"][axis] + reach_km) / cell_size_km),
        )
        for axis in AXES
    )

    def build_cells(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(xs, lambda x: flatten(transform(ys, lambda y: build_cells(x, y))))
    )


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into their bounding box ``(low, high)``."""
    return struct(
        struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
    )


def point_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return struct(point.alias("low"), point.alias("high"))


def euclidean_distance_km(point: Column, other: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(point[axis] - other[axis] for axis in AXES)


def min_box_distance_km(box: Column, other: Column) -> Column:
    """Return the minimum Euclidean distance between two boxes."""
    return _euclidean_norm(
        greatest(
            box["low"][axis] - other["high"][axis],
            other["low"][axis] - box["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    )


def max_distance_to_box_km(point: Column, box: Column) -> Column:
    """Return the Euclidean distance from a point to the farthest corner of a box."""
    return _euclidean_norm(
        greatest(point[axis] - box["low"][axis], box["high"][axis] - point[axis])
        for axis in AXES
    )


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return sqrt(reduce(operator.add, (component**2 for component in components)))
