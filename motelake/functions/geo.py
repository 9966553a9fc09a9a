"""Distances on a spherical Earth. Coordinates are in degrees and lengths in metres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def haversine_distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Return the great-circle distance between two points, using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(F.col(latitude_b) - F.col(latitude_a)) / 2)
    sin_half_dlon = F.sin(F.radians(F.col(longitude_b) - F.col(longitude_a)) / 2)
    haversine = (
        sin_half_dlat**2
        + F.cos(F.radians(latitude_a)) * F.cos(F.radians(latitude_b)) * sin_half_dlon**2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z``, avoiding edge cases at the poles and antimeridian."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def chord_length_m(surface_distance: float) -> float:
    """Convert the great-circle distance ``surface_distance`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(surface_distance / (2 * EARTH_RADIUS_M))
