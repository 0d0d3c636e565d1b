"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt

# Arrival radii are defined on a sphere of this size, not on the mean radius of 6371 km.
EARTH_RADIUS_M = 6_367_000.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance in metres between two points given in degrees."""

    def haversine(start: Column, end: Column) -> Column:
        half_chord = sin((radians(end) - radians(start)) / 2)
        return half_chord * half_chord

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_central_angle = haversine(lat1, lat2) + cos_lat_product * haversine(lon1, lon2)
    return asin(sqrt(hav_central_angle)) * (2 * EARTH_RADIUS_M)
