"""Expressions that map codes and measurements to human-readable labels."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, try_element_at, when

# GTFS route_type codes.
ROUTE_TYPES = {
    0: "Tram",
    1: "Metro",
    2: "Rail",
    3: "Bus",
    4: "Ferry",
    11: "Trolleybus",
    109: "Suburban Railway",
}

# GTFS location_type codes.
LOCATION_TYPES = {
    0: "Stop",
    1: "Station",
    2: "Entrance/Exit",
    3: "Generic Node",
    4: "Boarding Area",
}

# Time-of-day buckets and their hours, in report order.
PARTS_OF_DAY = {
    "Morning": range(5, 12),
    "Afternoon": range(12, 17),
    "Evening": range(17, 21),
    "Night": (*range(21, 24), *range(5)),
}

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Keywords that mark a condition as rainy, and the cloud cover below which dry weather is sunny.
WET_CONDITIONS = ("rain", "drizzle", "thunderstorm")
SUNNY_BELOW_PERCENT = 20


def _lookup(code: Column, labels: Mapping[int, str]) -> Column:
    entries = ", ".join(map(repr, chain.from_iterable(labels.items())))
    return try_element_at(expr(f"map({entries})"), code)


def route_type_label(code: Column) -> Column:
    """Map a route type to its transport mode, or ``Other`` if null or unrecognised."""
    return coalesce(_lookup(code, ROUTE_TYPES), lit("Other"))


def location_type_label(code: Column) -> Column:
    """Map a location type to its label, or ``Unknown`` if unrecognised. Null means 0, per GTFS."""
    return coalesce(_lookup(coalesce(code, lit(0)), LOCATION_TYPES), lit("Unknown"))


def weekday_label(weekday: Column) -> Column:
    """Map a weekday number to its label, from ``Mon`` (0) to ``Sun`` (6)."""
    return _lookup(weekday, dict(enumerate(WEEKDAYS)))


def part_of_day(hour: Column) -> Column:
    """Map an hour (0-23) to its time-of-day bucket."""
    return _lookup(
        hour, {h: label for label, hours in PARTS_OF_DAY.items() for h in hours}
    )


def weather_category(rain: Column, condition: Column, cloudiness: Column) -> Column:
    """Classify weather as ``Rainy``, else ``Sunny``, else ``Cloudy``. Nulls never match a rule."""
    is_rainy = (rain > 0) | lower(condition).rlike("|".join(WET_CONDITIONS))
    return (
        when(is_rainy, "Rainy")
        .when(cloudiness < SUNNY_BELOW_PERCENT, "Sunny")
        .otherwise("Cloudy")
    )
