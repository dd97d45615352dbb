"""Geospatial expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are both in range; false for null and NaN."""
    in_range = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    return in_range.eqNullSafe(True)


def unit_vector(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert coordinates to an (x, y, z) struct, continuous across the antimeridian and poles."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def squared_chord(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance between unit vectors; preserves great-circle order."""
    dx, dy, dz = ((left[axis] - right[axis]) ** 2 for axis in AXES)
    return dx + dy + dz


def great_circle_km(chord_sq: Column) -> Column:
    """Convert a ``squared_chord`` value to great-circle distance in km."""
    return F.atan2(F.sqrt(chord_sq), F.sqrt(F.abs(4 - chord_sq))) * (
        2 * EARTH_RADIUS_KM
    )


def distance_km(left: Column, right: Column) -> Column:
    """Return the great-circle distance between unit vectors, equivalent to haversine distance."""
    return great_circle_km(squared_chord(left, right))
