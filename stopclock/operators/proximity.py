"""Spatial join of vehicle positions to nearby stops. This is the pipeline's largest join."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    xxhash64,
)

from stopclock.functions.geo import EARTH_RADIUS_M, haversine_m
from stopclock.settings import Settings

# Every search radius is scaled by this factor, so that floating-point error cannot drop a match.
_SAFETY_FACTOR = 1.01

# Latitude band width as a multiple of the search radius, wide enough that few stops span two bands.
_BAND_WIDTH_IN_RADII = 20

# Maximum number of hash slots broadcast by prefilter_near_stops.
_GRID_HASH_SLOTS = 1 << 21


def radius_in_degrees(settings: Settings) -> float:
    """Return the arrival radius in degrees of latitude."""
    return math.degrees(settings.arrival_radius_m / EARTH_RADIUS_M)


def _grid_index(degrees: Column, width: float) -> Column:
    return floor(degrees / width)


def _explode_grid_indices(
    degrees: Column, radius: Column | float, width: float
) -> Column:
    return explode(
        sequence(
            _grid_index(degrees - radius, width), _grid_index(degrees + radius, width)
        )
    )


def prefilter_near_stops(
    positions: DataFrame, stops: DataFrame, settings: Settings
) -> DataFrame:
    """Drop most positions between stops without a shuffle, keeping all within an arrival radius.

    Coordinates map to grid cells, which are hashed to a fixed number of slots. Only the slots of
    cells near a stop are broadcast, so the broadcast is bounded regardless of the number of stops.
    """
    radius = radius_in_degrees(settings) * _SAFETY_FACTOR

    def hash_cell(row: Column, column: Column) -> Column:
        return pmod(xxhash64(row, column), lit(_GRID_HASH_SLOTS))

    # A degree of longitude shrinks towards the poles, but no arrival lies outside the bounding box.
    lon_scale = cos(radians(F.abs("stop_lat") + radius))
    lon_radius = radius / greatest(
        lon_scale, lit(radius / settings.box_lon_degrees / _SAFETY_FACTOR)
    )
    stop_slots = (
        stops.withColumn("row", _explode_grid_indices(col("stop_lat"), radius, radius))
        .withColumn(
            "column", _explode_grid_indices(col("stop_lon"), lon_radius, radius)
        )
        .select(hash_cell(col("row"), col("column")).alias("slot"))
        .distinct()
    )
    position_slot = hash_cell(
        _grid_index(col("lat"), radius), _grid_index(col("lon"), radius)
    )
    return positions.join(
        broadcast(stop_slots), position_slot == col("slot"), "left_semi"
    )


@dataclass(frozen=True)
class ProximityJoin:
    """Join positions to stop times on feed, trip, latitude band and salt.

    Within a band, a position matches only a few of its trip's stops. A stop is replicated to every
    band within ``reach_degrees`` of it, so only pairs that are farther apart can be missed. To
    reduce skew, positions of the ``busy_trips`` are salted into ``lanes`` buckets, and their stops
    are replicated to each. There are no more such trips than tasks, which bounds their broadcast.

    The four columns are hashed into one join key, because Spark sorts a single number twice as
    fast. Feed and trip are then compared exactly, with ``BETWEEN`` so that they do not become sort
    keys again.
    """

    busy_trips: DataFrame
    reach_degrees: float

    @property
    def _band_width(self) -> float:
        return self.reach_degrees * _SAFETY_FACTOR * _BAND_WIDTH_IN_RADII

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.busy_trips), "trip_id", "left").fillna(1, "lanes")

    def visits(self, stop_times: DataFrame, stops: DataFrame) -> DataFrame:
        """Join stop times to stops and replicate them per band and salt, keyed by ``meeting``."""
        band = _explode_grid_indices(
            col("stop_lat"), self.reach_degrees * _SAFETY_FACTOR, self._band_width
        )
        banded_stop_times = stop_times.join(
            stops.withColumn("band", band), ["stop_id", "feed_id"]
        )
        return (
            self._with_lanes(banded_stop_times)
            .withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
            .withColumn("meeting", xxhash64("feed_id", "trip_id", "band", "lane"))
            .withColumnsRenamed({"feed_id": "stop_feed", "trip_id": "stop_trip"})
            .drop("band", "lane", "lanes")
        )

    def place(self, positions: DataFrame) -> DataFrame:
        """Add the salted join key, ``meeting``, to each position."""
        salt = pmod(F.hash("vehicle_id", "timestamp", "lat", "lon"), "lanes")
        join_key = xxhash64(
            "feed_id", "trip_id", _grid_index(col("lat"), self._band_width), salt
        )
        return self._with_lanes(positions).withColumn("meeting", join_key).drop("lanes")

    def pair(
        self, positions: DataFrame, visits: DataFrame, settings: Settings
    ) -> DataFrame:
        """Join positions to visits of the same feed and trip, within the stop's bounding box."""
        lat, lon, stop_lat, stop_lon = map(col, ("lat", "lon", "stop_lat", "stop_lon"))
        return (
            self.place(positions)
            .join(visits, "meeting")
            .filter(F.abs(lat - stop_lat) < settings.box_lat_degrees)
            .filter(F.abs(lon - stop_lon) < settings.box_lon_degrees)
            .filter("feed_id BETWEEN stop_feed AND stop_feed")
            .filter("trip_id BETWEEN stop_trip AND stop_trip")
            .withColumn("distance_m", haversine_m(lat, lon, stop_lat, stop_lon))
        )
