"""Geospatial functions on a spherical Earth model. Coordinates are in degrees and distances in kilometres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Beyond this latitude, a bounding box would span a large part of the longitude range.
MAX_BOX_LATITUDE = 89.0


class Box(NamedTuple):
    """A latitude/longitude bounding box with inclusive bounds. It does not wrap at the antimeridian."""

    south: Column
    north: Column
    west: Column
    east: Column

    def holds(self, latitude: Column, longitude: Column) -> Column:
        return latitude.between(self.south, self.north) & longitude.between(
            self.west, self.east
        )

    def contains(self, other: "Box") -> Column:
        return self.holds(other.south, other.west) & self.holds(other.north, other.east)

    def overlaps(self, other: "Box") -> Column:
        return (
            (other.south <= self.north)
            & (other.north >= self.south)
            & (other.west <= self.east)
            & (other.east >= self.west)
        )


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and in range. Never returns null."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def has_bounding_box(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are non-null and the point is not too close to a pole."""
    return latitude.between(-MAX_BOX_LATITUDE, MAX_BOX_LATITUDE) & longitude.isNotNull()


def bounding_box(latitude: Column, longitude: Column, radius_km: float) -> Box:
    """Return the box extending ``radius_km`` from a point in each direction; see ``has_bounding_box``."""
    half_height = math.degrees(radius_km / EARTH_RADIUS_KM)
    half_width = F.degrees(
        math.asin(radius_km / EARTH_RADIUS_KM) / F.cos(F.radians(latitude))
    )
    return Box(
        latitude - half_height,
        latitude + half_height,
        longitude - half_width,
        longitude + half_width,
    )


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points."""
    return _great_circle_km(lat_b - lat_a, lon_b - lon_a, lat_a, lat_b)


def min_distance_to_box_km(latitude: Column, longitude: Column, box: Box) -> Column:
    """Return a lower bound on the distance to any point in the box, including across the antimeridian."""
    delta_lat = F.greatest(box.south - latitude, latitude - box.north, F.lit(0.0))
    lon_from_centre = F.abs(
        F.pmod(longitude - (box.west + box.east) / 2 + 180, 360) - 180
    )
    delta_lon = F.greatest(lon_from_centre - (box.east - box.west) / 2, F.lit(0.0))
    max_abs_lat = F.least(F.greatest(F.abs(box.south), F.abs(box.north)), F.lit(90.0))
    return _great_circle_km(delta_lat, delta_lon, latitude, max_abs_lat)


def _great_circle_km(
    delta_lat: Column, delta_lon: Column, lat_a: Column, lat_b: Column
) -> Column:
    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    haversine = _haversine(delta_lat) + cos_lat_product * _haversine(delta_lon)
    # Floating-point rounding can push the haversine of antipodal points just above 1, where asin is undefined.
    angle = 2 * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when((delta_lat + delta_lon).isNotNull(), EARTH_RADIUS_KM * angle)


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
