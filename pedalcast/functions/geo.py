"""Coordinates and distances on a spherical Earth. Angles are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that a coordinate is in range and is not (0, 0), which trackers report when they have no GPS fix."""
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def distance_km(
    from_lat: Column, from_lng: Column, to_lat: Column, to_lng: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.pow(sin(radians(to_lat - from_lat) / 2), 2)
    lng_term = F.pow(sin(radians(to_lng - from_lng) / 2), 2)
    haversine = lat_term + cos(radians(from_lat)) * cos(radians(to_lat)) * lng_term
    return asin(sqrt(least(haversine, lit(1.0)))) * (2 * EARTH_RADIUS_KM)


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y` and `z`. A grid on these avoids edge cases at the poles and antimeridian."""
    axis_distance = cos(radians(latitude)) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * cos(radians(longitude)),
        "y": axis_distance * sin(radians(longitude)),
        "z": sin(radians(latitude)) * EARTH_RADIUS_KM,
    }
