"""Geospatial expressions for coordinates and distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def is_valid_position(lat: str, lng: str) -> Column:
    """Check that coordinates are non-null, in range and not (0, 0), which marks a bad GPS fix."""
    in_range = (F.abs(lat) <= 90) & (F.abs(lng) <= 180)
    return F.coalesce(in_range & ((F.col(lat) != 0) | (F.col(lng) != 0)), F.lit(False))


def great_circle_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Compute the haversine distance between two valid positions."""
    lat_term = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    lng_term = F.sin(F.radians(F.col(lng_b) - F.col(lng_a)) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lng_term**2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def has_valid_positions() -> Column:
    """Check that a trip's start and end positions are both valid."""
    return is_valid_position("start_lat", "start_lng") & is_valid_position(
        "end_lat", "end_lng"
    )


def trip_distance_km() -> Column:
    """Return a trip's start-to-end distance, or null if either position is invalid."""
    distance = great_circle_km("start_lat", "start_lng", "end_lat", "end_lng")
    return F.when(has_valid_positions(), distance)


def cartesian_metres(lat: str, lng: str) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``."""
    radius = EARTH_RADIUS_KM * 1000
    axis_distance = radius * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lng)),
        "y": axis_distance * F.sin(F.radians(lng)),
        "z": radius * F.sin(F.radians(lat)),
    }
