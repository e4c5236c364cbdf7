"""Detect warm events by clustering warm days across consecutive dates and neighbouring stations."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    exists,
    explode,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from stationlake.functions import geo
from stationlake.functions.flags import ABOVE
from stationlake.operators.components import connected_components
from stationlake.operators.days import repartition_by_station, tmax_days
from stationlake.operators.flagging import flag_days
from stationlake.operators.frames import consecutive_run_id
from stationlake.operators.neighbours import NEIGHBOUR_RADIUS_KM
from stationlake.operators.places import placed
from stationlake.sources.workspace import materialize


def detect_events(
    observations: DataFrame,
    locations: DataFrame,
    flag: str = ABOVE,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    sites_per_row: int = 512,
) -> DataFrame:
    """Return one row per cluster of station-days with daily ``flag``, connected in time or space.

    Each station's consecutive days are first grouped into spells, which form the graph's nodes.
    """
    spells = materialize(_find_spells(observations, flag), "spells")
    edges = _build_spell_edges(
        spells, placed(locations), geo.chord_km(radius_km), sites_per_row
    )
    components = connected_components(edges.repartitionByRange("date", "a"))
    event_stations = (
        spells.join(components.withColumnRenamed("node", "spell"), "spell", "left")
        .groupBy(coalesce("component", "spell").alias("event"), "station")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum(datediff("end_date", "start_date") + 1).alias("days"),
        )
    )
    return (
        event_stations.groupBy("event")
        .agg(
            F.min("start_date").alias("start_date"),
            min_by("station", struct("start_date", "station")).alias("first_station"),
            F.max("end_date").alias("end_date"),
            count("*").alias("stations"),
            F.sum("days").alias("station_days"),
        )
        .drop("event")
    )


def _find_spells(observations: DataFrame, flag: str) -> DataFrame:
    return (
        flag_days(repartition_by_station(tmax_days(observations)))
        .filter(col("daily_flag") == flag)
        .withColumn("run", consecutive_run_id("station"))
        .groupBy("station", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))
        .select(
            "station",
            "start_date",
            "end_date",
            monotonically_increasing_id().alias("spell"),
        )
    )


def _build_spell_edges(
    spells: DataFrame, station_sites: DataFrame, reach_km: float, sites_per_row: int
) -> DataFrame:
    """Build edges ``(a, b, date)`` connecting the spells; the edge count is linear in station-days.

    Grid cells are small enough that any two sites in a cell are neighbours. On each date, a cell's
    spells are linked to one representative, and two cells need only one edge between their
    representatives if any pair of their sites is within ``reach_km``. Bounding boxes and one sample
    site per cell resolve most pairs. For the rest, sites within ``reach_km`` of the other cell's
    bounding box are compared in batches of about ``sites_per_row``.
    """
    cell_size_km = reach_km / math.sqrt(3)
    station_cells = station_sites.select(
        "station", "site", geo.grid_cell(col("site"), cell_size_km).alias("cube")
    )
    spell_days = spells.join(station_cells, "station").withColumn(
        "date", explode(sequence(unix_date("start_date"), unix_date("end_date")))
    )
    cells = spell_days.groupBy("date", "cube").agg(
        F.min("spell").alias("a"),
        geo.bounding_box(col("site")).alias("box"),
        F.min("site").alias("sample"),
        ceil(count("*") / sites_per_row).alias("portions"),
    )
    cells = materialize(cells, "warm-cubes")
    cell_members = spell_days.join(cells.drop("box", "sample"), ["date", "cube"])

    candidate_pairs = _candidate_cell_pairs(
        station_cells.join(spells, "station", "left_semi"), reach_km, cell_size_km
    )
    other_cells = cells.drop("portions").toDF(
        "date", "other_cube", "b", "other_box", "other_sample"
    )
    cell_pairs = (
        cells.join(candidate_pairs, "cube")
        .join(other_cells, ["date", "other_cube"])
        .filter(geo.min_box_distance_km(col("box"), col("other_box")) <= reach_km)
    )
    samples_in_range = (
        geo.euclidean_distance_km(col("sample"), col("other_sample")) <= reach_km
    )
    site_batches = cell_members.groupBy(
        "date", "cube", pmod(xxhash64("site"), "portions")
    ).agg(collect_set("site").alias("sites"))
    verified_pairs = _filter_pairs_within_radius(
        cell_pairs.filter(~samples_in_range),
        site_batches.select("date", "cube", "sites"),
        reach_km,
    )
    return (
        cell_members.select("a", col("spell").alias("b"), "date")
        .unionByName(cell_pairs.filter(samples_in_range).select("a", "b", "date"))
        .unionByName(verified_pairs.select("a", "b", "date"))
        .filter(col("a") != col("b"))
    )


def _filter_pairs_within_radius(
    cell_pairs: DataFrame, site_batches: DataFrame, reach_km: float
) -> DataFrame:
    """Keep cell pairs where a site in one cell is within ``reach_km`` of a site in the other."""

    def filter_sites_near_box(sites_col: str, box_col: str) -> Column:
        return F.filter(
            sites_col,
            lambda site: geo.min_box_distance_km(geo.point_box(site), col(box_col))
            <= reach_km,
        )

    def has_neighbour(other_site: Column) -> Column:
        return exists(
            "sites",
            lambda site: geo.euclidean_distance_km(site, other_site) <= reach_km,
        )

    return (
        cell_pairs.join(site_batches, ["date", "cube"])
        .withColumn("sites", filter_sites_near_box("sites", "other_box"))
        .filter(size("sites") > 0)
        .join(
            site_batches.toDF("date", "other_cube", "other_sites"),
            ["date", "other_cube"],
        )
        .filter(exists(filter_sites_near_box("other_sites", "box"), has_neighbour))
    )


def _candidate_cell_pairs(
    station_cells: DataFrame, reach_km: float, cell_size_km: float
) -> DataFrame:
    """Pair non-empty cells whose sites may be within ``reach_km`` (at most 62 pairs per cell)."""
    bounding_boxes = station_cells.groupBy("cube").agg(
        geo.bounding_box(col("site")).alias("box")
    )
    nearby_cells = geo.overlapping_cells(col("box"), reach_km, cell_size_km)
    return (
        bounding_boxes.withColumn("other_cube", explode(nearby_cells))
        .filter(col("cube") < col("other_cube"))
        .join(bounding_boxes.toDF("other_cube", "other_box"), "other_cube")
        .filter(geo.min_box_distance_km(col("box"), col("other_box")) <= reach_km)
        .select("cube", "other_cube")
    )
