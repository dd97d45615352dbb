"""Geographic segmentation using k-means on the sphere."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.common import nested_literal
from recordflow.functions.geo import (
    AXES,
    distance_km,
    has_valid_coordinates,
    unit_vector,
)
from recordflow.workspace import materialize

Centre = tuple[float, float]

_CELLS_PER_DEGREE = 4
_BLOCK_DEGREES = 10


def fit_centres(users: DataFrame, count: int = 12, seed: int = 0) -> list[Centre]:
    """Fit up to ``count`` (latitude, longitude) centres with a low sum of squared distances.

    Users are pre-aggregated into quarter-degree cells, so k-means iterates over at most a million
    weighted points. Because k-means can converge to a poor local optimum, its result is compared
    with the centroids and the midpoints of the densest ten-degree blocks. The candidate with the
    lowest exact cost over all users is returned.
    """
    positions = _with_position(users)
    cells = positions.groupBy(
        F.floor(F.col("latitude") * _CELLS_PER_DEGREE).alias("latitude"),
        F.floor(F.col("longitude") * _CELLS_PER_DEGREE).alias("longitude"),
    ).agg(
        F.count("*").alias("weight"),
        *(F.sum(f"position.{axis}").alias(axis) for axis in AXES),
    )
    cells = materialize(cells, "cells")
    candidates = _densest_block_centres(cells, count)
    if not candidates[0]:
        return []
    if count > 1:
        candidates.append(_k_means(cells, count, seed))
    costs = positions.agg(
        *(F.sum(_angle_to_nearest(centres) ** 2) for centres in candidates)
    ).first()
    return sorted(min(zip(costs, candidates))[1])


def assign_segments(users: DataFrame, centres: list[Centre]) -> DataFrame:
    """Return the nearest centre's index, position and distance per user with valid coordinates."""
    if not centres:
        return assign_segments(users, [(0.0, 0.0)]).where(F.lit(False))
    centre = F.get(nested_literal(centres, "array<array<double>>"), F.col("segment"))
    return (
        _with_position(users)
        .withColumn("chords", _squared_chords(centres))
        .withColumn(
            "segment",
            (F.array_position("chords", F.array_min("chords")) - 1).cast("int"),
        )
        .select(
            "record_id",
            "segment",
            centre[0].alias("centre_latitude"),
            centre[1].alias("centre_longitude"),
            distance_km(F.col("position"), unit_vector(centre[0], centre[1])).alias(
                "distance_km"
            ),
        )
    )


def _with_position(users: DataFrame) -> DataFrame:
    return users.where(has_valid_coordinates()).withColumn(
        "position", unit_vector("latitude", "longitude")
    )


def _densest_block_centres(cells: DataFrame, count: int) -> list[list[Centre]]:
    cells_per_block = _CELLS_PER_DEGREE * _BLOCK_DEGREES
    blocks = (
        cells.groupBy(
            F.floor(F.col("latitude") / cells_per_block).alias("north"),
            F.floor(F.col("longitude") / cells_per_block).alias("east"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("weight", *AXES)))
        .orderBy(F.desc("weight"), "north", "east")
        .take(count)
    )
    midpoints = [
        ((block.north + 0.5) * _BLOCK_DEGREES, (block.east + 0.5) * _BLOCK_DEGREES)
        for block in blocks
    ]
    return [
        [_vector_to_centre(*_to_vector(midpoint)) for midpoint in midpoints],
        [_vector_to_centre(block.x, block.y, block.z) for block in blocks],
    ]


def _k_means(cells: DataFrame, count: int, seed: int) -> list[Centre]:
    mean_position = array_to_vector(
        F.array(*(F.col(axis) / F.col("weight") for axis in AXES))
    )
    points = cells.select(mean_position.alias("features"), "weight")
    model = KMeans(k=count, seed=seed, weightCol="weight").fit(points)
    return [_vector_to_centre(*centre) for centre in model.clusterCenters()]


def _squared_chords(centres: list[Centre]) -> Column:
    """Return the squared Euclidean distance from ``position`` to each centre."""
    chord_exprs = []
    for centre in centres:
        deltas = [
            f"(position.{axis} - {coord!r}D)"
            for axis, coord in zip(AXES, _to_vector(centre))
        ]
        chord_exprs.append(" + ".join(f"{delta} * {delta}" for delta in deltas))
    return F.expr(f"array({', '.join(chord_exprs)})")


def _angle_to_nearest(centres: list[Centre]) -> Column:
    return 2 * F.asin(
        F.least(F.sqrt(F.array_min(_squared_chords(centres))) / 2, F.lit(1.0))
    )


def _to_vector(centre: Centre) -> tuple[float, float, float]:
    lat_rad, lon_rad = map(math.radians, centre)
    return (
        math.cos(lat_rad) * math.cos(lon_rad),
        math.cos(lat_rad) * math.sin(lon_rad),
        math.sin(lat_rad),
    )


def _vector_to_centre(x: float, y: float, z: float) -> Centre:
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))
