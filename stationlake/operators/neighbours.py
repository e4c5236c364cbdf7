"""Compare each station with its spatial neighbours without shuffling station pairs."""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    lit,
    log2,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from stationlake.functions import geo
from stationlake.operators.frames import min_per_slot
from stationlake.operators.places import placed
from stationlake.schemas import DATE

NEIGHBOUR_RADIUS_KM = 50.0

_BLOCK_LENGTH = 32
_STATIONS_PER_GROUP = 4_096
_MEDIANS = "station string, tick int, value double, neighbours int, median double, highest double"


def neighbour_medians(
    values: DataFrame,
    locations: DataFrame,
    time: str = "date",
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    *,
    for_unknown: bool = False,
    stations_per_group: int = _STATIONS_PER_GROUP,
    grid: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact median ``value`` of the other stations within a radius, per time step.

    ``values`` must be unique by ``station`` and ``time``, a date or integer column. Each row with a
    value and at least one neighbour is returned with the number of ``neighbours``, their ``median``
    and their ``highest`` value. With ``for_unknown``, time steps with no value are returned
    instead: null rows, and missing time steps in the same block as an existing row.

    Values are packed into blocks of 32 time steps, and each block is replicated to the one to eight
    grid cells that may have stations in range. A group is one cell for one block. If more than
    ``stations_per_group`` stations are in range of a cell, its blocks are split into shorter spans,
    down to a single time step, and the stations inside it are salted into buckets of about that
    size. Every bucket receives all the neighbours.

    For repeated searches, persist the ``neighbour_grid`` for the same locations and radius and pass
    it as ``grid``.
    """
    reach_km = geo.chord_km(radius_km)
    is_date = values.schema[time].dataType == DATE
    blocks = _pack_time_blocks(values, unix_date(time) if is_date else col(time))
    if grid is None:
        grid = neighbour_grid(locations, radius_km, stations_per_group)
    groups = _groups(blocks, grid)
    compute_medians = partial(
        _compute_neighbour_medians, reach_km=reach_km, for_unknown=for_unknown
    )
    return (
        groups.mapInArrow(compute_medians, _MEDIANS)
        .withColumn(time, date_from_unix_date("tick") if is_date else col("tick"))
        .drop("tick")
    )


def neighbour_grid(
    locations: DataFrame,
    radius_km: float,
    stations_per_group: int = _STATIONS_PER_GROUP,
) -> DataFrame:
    """Map each station with valid coordinates to the cells and salt buckets that need its values.

    ``cube`` is the grid cell and ``share`` is the salt bucket. ``asks`` marks the row in which the
    station's own neighbour statistics are computed.

    The joins use shuffle hash hints because Spark underestimates the size of exploded rows and
    would otherwise broadcast all the stations through the driver.
    """
    members = _cube_members(placed(locations), geo.chord_km(radius_km))
    split_exponent = ceil(log2(ceil(F.count("*") / stations_per_group)))
    cell_splits = members.groupBy("cube").agg(
        ceil(count_if("resident") / stations_per_group).alias("shares"),
        ceil(_BLOCK_LENGTH / 2**split_exponent).cast("int").alias("width"),
    )
    return (
        members.join(cell_splits.hint("shuffle_hash"), "cube")
        .withColumn("share", explode(sequence(lit(0), col("shares") - 1)))
        .withColumn(
            "asks", expr("resident AND pmod(xxhash64(station), shares) = share")
        )
        .select("station", "site", "cube", "share", "width", "asks")
    )


def flag_spatial_outliers(
    anomalies: DataFrame,
    locations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    tolerance_c: float = 8.0,
) -> DataFrame:
    """Flag station-days whose anomaly is more than ``tolerance_c`` from the neighbour median."""
    values = anomalies.select("station", "date", col("anomaly").alias("value"))
    return neighbour_medians(values, locations, "date", radius_km).select(
        "station",
        "date",
        col("value").alias("anomaly"),
        "neighbours",
        col("median").alias("neighbour_median"),
        (F.round(F.abs(col("value") - col("median")), 6) > tolerance_c).alias(
            "suspect"
        ),
    )


def _pack_time_blocks(values: DataFrame, tick: Column) -> DataFrame:
    return (
        values.withColumn("slot", pmod(tick, lit(_BLOCK_LENGTH)))
        .groupBy("station", floor(tick / _BLOCK_LENGTH).alias("block"))
        .agg(min_per_slot("value", "slot", range(_BLOCK_LENGTH)).alias("values"))
    )


def _groups(blocks: DataFrame, grid: DataFrame) -> DataFrame:
    """Collect ``members`` per cell, salt bucket and span of ``width`` steps from ``first_tick``."""
    span_values = F.slice("values", col("skipped") + 1, col("width")).alias("values")
    member = struct(
        when(col("asks"), col("station")).alias("station"), "site", "asks", span_values
    )
    first_tick = (col("block") * _BLOCK_LENGTH + col("skipped")).alias("first_tick")
    return (
        blocks.join(grid.hint("shuffle_hash"), "station")
        .withColumn(
            "skipped", explode(sequence(lit(0), lit(_BLOCK_LENGTH - 1), "width"))
        )
        .groupBy(first_tick, "cube", "share", "width")
        .agg(collect_list(member).alias("members"))
        .where(size("members") > 1)
        .select("first_tick", "width", "members")
    )


def _cube_members(places: DataFrame, reach_km: float) -> DataFrame:
    """Assign each station to its own cell, as ``resident``, and to any other cell in range.

    A cell is in range if the bounding box of its stations is within ``reach_km``.
    """
    side_km = 2 * reach_km
    site = col("site")
    own_cell = geo.grid_cell(site, side_km)
    cell_bounds = places.groupBy(own_cell.alias("cube")).agg(
        geo.bounding_box(site).alias("box")
    )
    candidate_cells = geo.overlapping_cells(geo.point_box(site), reach_km, side_km)
    return (
        places.withColumn("cube", explode(candidate_cells))
        .join(cell_bounds.hint("shuffle_hash"), "cube")
        .where(geo.min_box_distance_km(geo.point_box(site), col("box")) <= reach_km)
        .select("station", "site", "cube", (own_cell == col("cube")).alias("resident"))
    )


def _compute_neighbour_medians(
    batches: Iterator[pa.RecordBatch], reach_km: float, for_unknown: bool
) -> Iterator[pa.RecordBatch]:
    for width, batch in _split_batches_by_width(batches):
        groups = batch["members"]
        members = batch["members"].flatten()
        sites = np.column_stack(members.field("site").flatten())
        values = np.asarray(members.field("values").flatten()).reshape(-1, width)
        query_mask = np.asarray(members.field("asks"))[:, None] & (
            np.isnan(values) == for_unknown
        )
        is_query = query_mask.any(axis=1)

        count, median, maximum = stats = np.zeros((3, *values.shape))
        for start, stop in pairwise([0, *np.cumsum(groups.value_lengths())]):
            for neighbour_idx, query_idx in _group_by_neighbourhood(
                sites[start:stop], is_query[start:stop], reach_km
            ):
                row_idx = start + query_idx
                stats[:, row_idx] = _leave_one_out_stats(
                    values[start + neighbour_idx], values[row_idx]
                )

        member_idx, slot_idx = result_idx = np.nonzero(query_mask & (count > 0))
        first_tick = np.repeat(np.asarray(batch["first_tick"]), groups.value_lengths())[
            member_idx
        ]
        yield pa.record_batch(
            {
                "station": members.field("station").take(member_idx),
                "tick": (first_tick + slot_idx).astype(np.int32),
                "value": pa.array(values[result_idx], from_pandas=True),
                "neighbours": count[result_idx].astype(np.int32),
                "median": median[result_idx],
                "highest": maximum[result_idx],
            }
        )


def _split_batches_by_width(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        widths = np.asarray(batch["width"])
        for width in np.unique(widths):
            yield width, batch.filter(widths == width)


def _group_by_neighbourhood(
    sites: np.ndarray, is_query: np.ndarray, reach_km: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of each distinct neighbourhood and of the query stations that share it.

    Co-located or tightly clustered stations have the same neighbourhood, so it is sorted only once.
    """
    by_site = defaultdict(list)
    by_neighbourhood = defaultdict(list)
    for member_idx in np.flatnonzero(is_query):
        by_site[sites[member_idx].tobytes()].append(member_idx)
    for query_idx in by_site.values():
        in_range = ((sites - sites[query_idx[0]]) ** 2).sum(axis=1) <= reach_km**2
        by_neighbourhood[np.packbits(in_range).tobytes()] += query_idx
    for bitmask, query_idx in by_neighbourhood.items():
        yield np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8))), np.array(
            query_idx
        )


def _leave_one_out_stats(
    samples: np.ndarray, excluded: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the count, median and maximum per column, leaving out one ``excluded`` value.

    Missing values are NaN, which sorts last. Ranks at or after the excluded value are offset by
    one to skip it.
    """
    sorted_samples = np.sort(samples, axis=0)
    columns = np.arange(samples.shape[1])
    count = np.isfinite(samples).sum(axis=0) - np.isfinite(excluded)
    ranks = np.array([(count - 1) // 2, count // 2, count - 1])
    ranks += sorted_samples[ranks, columns] >= excluded
    median_low, median_high, maximum = sorted_samples[
        np.minimum(ranks, len(samples) - 1), columns
    ]
    return count, (median_low + median_high) / 2, maximum
