"""Geospatial analysis of user locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import evaluate_once
from recordflow.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    squared_chord,
    great_circle_km,
    unit_vector,
)
from recordflow.operators.components import with_component_totals
from recordflow.operators.lookup import lookup
from recordflow.operators.skew import materialize_if_large
from recordflow.workspace import materialize

_TIE_TOLERANCE_KM = 1e-6

# Only the four forward neighbours are needed; the other four emit their own edges to this cell.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def find_nearest_areas(
    users: DataFrame,
    areas: DataFrame,
    radius_km: float = 25.0,
    max_list_length: int = 10_000,
) -> DataFrame:
    """Find the nearest postal area within ``radius_km`` of each user with valid coordinates.

    Unmatched users get nulls. Each distinct area centre is indexed in the 3D grid cells that its
    radius overlaps (at most eight), so a user only looks up its own cell. A cell's centres are
    normally collected into one array, which avoids shuffling users when the directory is small.
    If any cell exceeds ``max_list_length``, centres are joined as rows instead.
    """
    # A chord is shorter than its arc, so the arc length is a safe bound along each axis.
    arc = radius_km / EARTH_RADIUS_KM
    position = F.col("position")
    centres = (
        areas.where(has_valid_coordinates())
        .groupBy("latitude", "longitude")
        .agg(
            F.min("area_id").alias("area_id"),
            F.min_by("country", "area_id").alias("country"),
        )
        .withColumn("position", unit_vector("latitude", "longitude"))
    )
    for axis in AXES:
        bounds = (
            F.floor((position[axis] + offset) / (2 * arc)) for offset in (-arc, arc)
        )
        centres = centres.withColumn(axis, F.explode(F.sequence(*bounds)))
    centres = centres.select(
        *AXES, F.struct("area_id", "country", "position.*").alias("area")
    )
    centres = materialize_if_large(centres, "centres")
    user_positions = (
        users.where(has_valid_coordinates())
        .select(
            "record_id",
            "nation",
            unit_vector("latitude", "longitude").alias("position"),
        )
        .withColumns({axis: F.floor(position[axis] / (2 * arc)) for axis in AXES})
    )
    fits_in_arrays = (
        centres.groupBy(*AXES).count().where(F.col("count") > max_list_length).isEmpty()
    )
    find_nearest = _find_nearest_by_array if fits_in_arrays else _find_nearest_by_join
    area = F.col("area")
    nation_matches = F.when(
        area.isNotNull(), F.col("nation").eqNullSafe(area["country"])
    )
    return find_nearest(user_positions, centres, radius_km).select(
        "record_id",
        "area.area_id",
        distance_km(position, area).alias("distance_km"),
        nation_matches.alias("nation_matches"),
    )


def find_dense_regions(
    users: DataFrame, cells_per_degree: int = 16, min_records: int = 3
) -> DataFrame:
    """Find grid cells with at least ``min_records`` users and group adjacent cells into regions."""
    cells = (
        users.where(has_valid_coordinates())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
            F.floor(F.col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
        )
        .agg(F.count("*").alias("records"))
        .where(F.col("records") >= min_records)
        .withColumn(
            "node", _encode_cell_id(F.col("cell_y").cast("long"), F.col("cell_x"))
        )
    )
    cells = materialize(cells, "cells")
    node = F.col("node")
    neighbour = F.explode(
        F.array(
            *(node + _encode_cell_id(dy, dx) for dy, dx in _FORWARD_NEIGHBOUR_OFFSETS)
        )
    )
    edges = cells.select(node.alias("a"), neighbour.alias("b")).join(
        cells.select(node.alias("b")), "b", "left_semi"
    )
    min_cell = F.min(F.struct("cell_y", "cell_x"))
    return with_component_totals(
        cells,
        edges,
        region_y=min_cell["cell_y"],
        region_x=min_cell["cell_x"],
        region_cells=F.count("*"),
        region_records=F.sum("records"),
    ).drop("node")


def _find_nearest_by_array(
    placed: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    cells = centres.groupBy(*AXES).agg(
        F.sort_array(F.collect_list("area")).alias("areas")
    )
    chords = F.transform("areas", lambda area: squared_chord(F.col("position"), area))
    match_pos = F.array_position(
        F.transform("chords", lambda chord: chord <= F.col("reach")), True
    )
    return (
        lookup(placed, materialize(cells, "cubes"), AXES)
        .withColumn("chords", chords)
        .withColumn(
            "reach",
            evaluate_once(_squared_chord_threshold(F.array_min("chords"), radius_km)),
        )
        .withColumn("area", F.get("areas", (match_pos - 1).cast("int")))
    )


def _find_nearest_by_join(
    placed: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Join and aggregate distinct positions twice: for the minimum distance, then for the area."""
    chord = squared_chord(F.col("position"), F.col("area"))
    positions = materialize_if_large(
        placed.select("position", *AXES).distinct(), "spots"
    )
    threshold = _squared_chord_threshold(F.min(chord), radius_km).alias("reach")
    thresholds = (
        lookup(positions, centres, AXES, "inner")
        .groupBy(*positions.columns)
        .agg(threshold)
    )
    nearest = (
        lookup(materialize(thresholds, "reaches"), centres, AXES, "inner")
        .where(chord <= F.col("reach"))
        .groupBy("position")
        .agg(F.min("area.area_id").alias("area_id"))
    )
    areas_by_id = centres.select("area.area_id", "area").distinct()
    nearest = lookup(materialize(nearest, "nearest"), areas_by_id, ["area_id"]).drop(
        "area_id"
    )
    return lookup(placed, nearest, ["position"])


def _squared_chord_threshold(min_squared_chord: Column, radius_km: float) -> Column:
    """Return the largest squared chord that is within the radius and ties with the nearest area."""
    threshold_km = F.least(
        great_circle_km(min_squared_chord) + _TIE_TOLERANCE_KM, F.lit(radius_km)
    )
    return (2 * F.sin(threshold_km / (2 * EARTH_RADIUS_KM))) ** 2


def _encode_cell_id(y: Column | int, x: Column | int) -> Column | int:
    return y * 2**32 + x
