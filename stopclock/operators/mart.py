"""The denormalised analytics view over the star schema."""

from __future__ import annotations

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stopclock.functions.clock import WEEKEND_DAYS, calendar_fields
from stopclock.functions.labels import (
    PARTS_OF_DAY,
    SUNNY_BELOW_PERCENT,
    WET_CONDITIONS,
    part_of_day,
    weather_category,
)
from stopclock.operators.dimensions import in_calendar
from stopclock.schemas import MART
from stopclock.settings import DEFAULTS, Settings


def delay_events(
    facts: DataFrame,
    dim_weather: DataFrame,
    dim_route: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the mart's rows: facts in the configured years with matching weather and route.

    The stop and vehicle dimensions are not joined, because most reports and the model need only
    their keys. Calendar fields are derived from the actual time, which is cheaper than joining a
    million-row time dimension. ``facts`` may be a streaming DataFrame.
    """
    category = weather_category(col("rain"), col("condition"), col("cloudiness"))
    weather = dim_weather.withColumnRenamed("id", "weather_id").drop("timestamp")
    routes = dim_route.selectExpr(
        "route_id", "short_name AS route_name", "type AS route_type"
    )
    return (
        facts.filter(in_calendar(col("actual_time"), settings))
        .withColumnRenamed("id", "event_id")
        # Never null here. Marking it non-nullable avoids a join null check that recomputes the key.
        .withColumn("weather_id", coalesce("weather_id", lit(0)))
        .join(weather.withColumn("weather_category", category), "weather_id")
        .join(routes, "route_id")
        .withColumns(calendar_fields(col("actual_time")))
        .withColumn("part_of_day", part_of_day(col("hour")))
    )


def analytics_master(
    events: DataFrame, dim_stop: DataFrame, dim_vehicle: DataFrame
) -> DataFrame:
    """Join stops and vehicles to :func:`delay_events` and return all 33 mart columns.

    The columns of an unmatched stop or vehicle are null, including its id.
    """
    stops = dim_stop.selectExpr(
        "stop_id", "name AS stop_name", "location_type AS stop_type"
    )
    vehicles = dim_vehicle.selectExpr(
        "id AS vehicle_key",
        "vehicle_id AS vehicle_natural_id",
        "model AS vehicle_model",
        "label AS vehicle_label",
        "license_plate",
    )
    return (
        events.withColumnRenamed("stop_id", "visited_stop")
        .join(stops, col("visited_stop") == col("stop_id"), "left")
        .join(vehicles, "vehicle_key", "left")
        .select(*MART)
    )


def analytics_master_sql(settings: Settings = DEFAULTS, prefix: str = "") -> str:
    """Return the SQL equivalent of :func:`analytics_master`, since a catalog stores views as SQL.

    Stops and vehicles are grouped by their keys. Spark then knows the keys are unique, and
    eliminates these joins from queries that do not use their columns.
    """
    cases = (
        f"WHEN hour IN {tuple(hours)} THEN '{part}'"
        for part, hours in PARTS_OF_DAY.items()
    )
    start_year = settings.start_year or MINYEAR
    end_year = settings.end_year or MAXYEAR
    return f"""
    WITH events AS (
        SELECT id AS event_id, delay_seconds, status, lat, lon, scheduled_time, actual_time,
               route_id, stop_id AS visited_stop, vehicle_key, weather_id,
               date(actual_time) AS date_iso, year(date_iso) AS year, month(date_iso) AS month,
               day(date_iso) AS day, hour(actual_time) AS hour, minute(actual_time) AS minute,
               weekday(date_iso) AS weekday, weekday IN {WEEKEND_DAYS} AS is_weekend,
               CASE {" ".join(cases)} END AS part_of_day
        FROM {prefix}fact_vehicle_event
        WHERE actual_time BETWEEN TIMESTAMP_NTZ '{start_year:04d}-01-01 00:00:00'
                              AND TIMESTAMP_NTZ '{end_year:04d}-12-31 23:59:59.999999'
    ), weather AS (
        SELECT id AS weather_id, temp, rain, wind_speed, condition, cloudiness, humidity,
               CASE WHEN rain > 0 OR lower(condition) RLIKE '{"|".join(WET_CONDITIONS)}'
                    THEN 'Rainy'
                    WHEN cloudiness < {SUNNY_BELOW_PERCENT} THEN 'Sunny'
                    ELSE 'Cloudy' END AS weather_category
        FROM {prefix}dim_weather
    ), routes AS (
        SELECT route_id, short_name AS route_name, type AS route_type FROM {prefix}dim_route
    ), stops AS (
        SELECT stop_id, any_value(name) AS stop_name, any_value(location_type) AS stop_type
        FROM {prefix}dim_stop GROUP BY stop_id
    ), vehicles AS (
        SELECT id, any_value(vehicle_id) AS vehicle_natural_id, any_value(model) AS vehicle_model,
               any_value(label) AS vehicle_label, any_value(license_plate) AS license_plate
        FROM {prefix}dim_vehicle GROUP BY id
    )
    SELECT {", ".join(MART)}
    FROM events JOIN weather USING (weather_id) JOIN routes USING (route_id)
    LEFT JOIN stops ON visited_stop = stop_id LEFT JOIN vehicles ON vehicle_key = id
    """
