"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, greatest, least, lit, radians, sin, sqrt

from tarnhouse.domain import BoundingBox

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180


def is_in_box(box: BoundingBox, lat: Column, lon: Column) -> Column:
    """Check whether a point is inside the bounding box or on its boundary."""
    return lat.between(box.south, box.north) & lon.between(box.west, box.east)


def distance_m(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the great-circle distance between two points, in metres."""
    return _haversine_m(
        other_lat - lat, other_lon - lon, _cos_degrees(lat) * _cos_degrees(other_lat)
    )


def min_distance_to_box_m(lat: Column, lon: Column, box: Column) -> Column:
    """Return a lower bound on the distance to ``box``, a struct with ``BoundingBox`` fields."""
    delta_lat = greatest(box["south"] - lat, lat - box["north"], lit(0.0))
    delta_lon = greatest(box["west"] - lon, lon - box["east"], lit(0.0))
    return _haversine_m(
        delta_lat,
        delta_lon,
        _cos_degrees(lat)
        * least(_cos_degrees(box["south"]), _cos_degrees(box["north"])),
    )


def _cos_degrees(degrees: Column) -> Column:
    return cos(radians(degrees))


def _haversine_m(
    delta_lat: Column, delta_lon: Column, cos_lat_product: Column
) -> Column:
    haversine = (
        sin(radians(delta_lat) / 2) ** 2
        + cos_lat_product * sin(radians(delta_lon) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(haversine))
