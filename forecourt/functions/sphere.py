"""Geometry helpers for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not the (0, 0) placeholder."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def distance_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    lat_term = F.pow(sin(radians(col(lat_b) - col(lat_a)) / 2), 2)
    lon_term = F.pow(sin(radians(col(lon_b) - col(lon_a)) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def unit_vector(
    latitude: Column | str, longitude: Column | str
) -> tuple[Column, Column, Column]:
    """Convert coordinates to a unit vector, avoiding edge cases at the poles and antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    return cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)


def chord_length(km: float) -> float:
    """Convert a great-circle distance in km to the Euclidean distance between unit vectors."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
