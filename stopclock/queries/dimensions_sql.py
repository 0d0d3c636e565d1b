"""DuckDB reference queries for :mod:`stopclock.queries.dimensions`."""

from collections.abc import Sequence

from stopclock.queries.staging_sql import STAGE_VEHICLES


def nearest_hour_sql(timestamp: str) -> str:
    """Return SQL that rounds a timestamp to the nearest hour, rounding half to even."""
    return f"make_timestamp(round_even(epoch_us({timestamp}) / 3.6e9, 0)::BIGINT * 3600000000)"


def first_load_sql(table: str, column: str = "created_at") -> str:
    """Return SQL that filters a table to the rows before the first load's cutoff."""
    return f"(FROM {table} WHERE {column} < TIMESTAMP '2025-10-20')"


def upsert_sql(
    target_sql: str, source_sql: str, key: str, kept: Sequence[str] = ()
) -> str:
    """Return SQL for an upsert that updates all columns except those in ``kept``."""
    preserved_columns = ", ".join(f"stored.{name} AS {name}" for name in kept)
    return f"""
    WITH stored AS MATERIALIZED ({target_sql}), incoming AS MATERIALIZED ({source_sql})
    SELECT *, 'inserted' AS action FROM incoming ANTI JOIN stored USING ({key})
    UNION ALL BY NAME
    SELECT *, 'kept' AS action FROM stored ANTI JOIN incoming USING ({key})
    UNION ALL BY NAME
    SELECT incoming.* {f"REPLACE ({preserved_columns})" if kept else ""}, 'updated' AS action
    FROM incoming JOIN stored USING ({key})
    """


def dim_weather_sql(weather: str) -> str:
    """Return SQL that builds the weather dimension from the given staged weather."""
    return f"""
    SELECT DISTINCT ON (hour) hour AS timestamp, temp, rain, wind_speed, weather_main AS condition,
           humidity, cloudiness
    FROM (SELECT * RENAME (timestamp AS measured), {nearest_hour_sql("timestamp")} AS hour
          FROM {weather} WHERE timestamp IS NOT NULL)
    ORDER BY hour, measured, temp, rain, wind_speed, weather_main, humidity, cloudiness
    """


def _dim_vehicle_sql(positions: str) -> str:
    return f"""
    SELECT vehicle_id, model, label, license_plate FROM {positions} WHERE vehicle_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id
                               ORDER BY timestamp DESC NULLS LAST, model, label, license_plate) = 1
    """


def load_rank_sql(table: str, feeds: str = "gtfs_feeds") -> str:
    """Return SQL that joins staged rows to registered feeds and adds the feed's ``load_rank``."""
    return f"""
    (FROM {table}
     JOIN (SELECT id AS feed_id, row_number() OVER (ORDER BY loaded_at, id) AS load_rank
           FROM {feeds}) USING (feed_id))
    """


def dim_route_sql(ranked_routes: str) -> str:
    """Return SQL that builds the route dimension from staged routes with a ``load_rank``."""
    return f"""
    SELECT route_id, route_short_name AS short_name,
           CASE route_type WHEN 0 THEN 'Tram' WHEN 1 THEN 'Metro' WHEN 2 THEN 'Rail'
                           WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 11 THEN 'Trolleybus'
                           WHEN 109 THEN 'Suburban Railway' ELSE 'Other' END AS type
    FROM {ranked_routes} WHERE route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY route_id
                               ORDER BY load_rank DESC, route_short_name, route_type) = 1
    """


def dim_stop_sql(ranked_stops: str) -> str:
    """Return SQL that builds the stop dimension from staged stops with a ``load_rank``."""
    return f"""
    SELECT stop_id, stop_name AS name, stop_lat AS lat, stop_lon AS lon,
           CASE coalesce(s.location_type, 0)
               WHEN 0 THEN 'Stop' WHEN 1 THEN 'Station' WHEN 2 THEN 'Entrance/Exit'
               WHEN 3 THEN 'Generic Node' WHEN 4 THEN 'Boarding Area' ELSE 'Unknown'
           END AS location_type
    FROM {ranked_stops} s WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY stop_id
        ORDER BY load_rank DESC, stop_name, stop_lat, stop_lon, s.location_type) = 1
    """


DIM_WEATHER = dim_weather_sql("stg_weather")
DIM_VEHICLE = _dim_vehicle_sql("stg_vehicles")
DIM_ROUTE = dim_route_sql(load_rank_sql("stg_gtfs_routes"))
DIM_STOP = dim_stop_sql(load_rank_sql("stg_gtfs_stops"))

MERGE_DIM_WEATHER = upsert_sql(
    dim_weather_sql(first_load_sql("stg_weather")),
    DIM_WEATHER,
    "timestamp",
    kept=["wind_speed", "humidity", "cloudiness"],
)

MERGE_DIM_VEHICLE = upsert_sql(
    DIM_VEHICLE, _dim_vehicle_sql(f"({STAGE_VEHICLES})"), "vehicle_id"
)
