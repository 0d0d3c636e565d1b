"""DuckDB reference queries for :mod:`stopclock.queries.facts`."""

from stopclock.queries.dimensions_sql import (
    DIM_ROUTE,
    DIM_STOP,
    DIM_VEHICLE,
    DIM_WEATHER,
    first_load_sql,
    upsert_sql,
    nearest_hour_sql,
)
from stopclock.queries.reports_sql import top_delayed_routes_sql
from stopclock.queries.staging_sql import STAGE_VEHICLES, STAGE_WEATHER
from stopclock.queries.weather_sql import BACKFILL_OUTCOMES

_KEY_COLUMNS = "trip_id, stop_id, scheduled_time"
_FACT_COLUMNS = f"{_KEY_COLUMNS}, route_id, vehicle_id, actual_time, delay_seconds, lat, lon, status"
_IS_VALID_ARRIVAL_TIME = (
    "regexp_full_match(arrival_time, ' *[0-9]{1,3}:[0-9]{2}:[0-9]{2} *')"
)


def _clean_observations_sql(positions: str) -> str:
    return f"""
    SELECT vehicle_id, regexp_replace(p.trip_id, '^[^_]*_', '') AS trip_id,
           regexp_replace(p.route_id, '^[^_]*_', '') AS route_id, lat, lon, timestamp, status,
           ifnull(p.service_date, CAST(timestamp AS DATE)) AS service_date
    FROM {positions} p
    WHERE 0 NOT IN (lat, lon) AND length(p.trip_id) > 0 AND p.route_id IS NOT NULL
    """


def _resolve_feed_sql(positions: str, feeds: str) -> str:
    return f"""
    SELECT service_date, first(id ORDER BY loaded_at DESC, id DESC) AS feed_id,
           first(feed_version ORDER BY loaded_at DESC, id DESC) AS feed_version,
           count(*) AS covering_feeds, observations
    FROM (SELECT service_date, count(*) AS observations FROM ({_clean_observations_sql(positions)}) GROUP BY ALL)
    JOIN {feeds} ON feed_start_date <= service_date AND service_date <= feed_end_date
    GROUP BY service_date, observations
    """


def _stop_candidates_sql(positions: str, feeds: str) -> str:
    return f"""
    SELECT feed_id, vehicle_id, trip_id, route_id, service_date, timestamp, lat, lon, stop_id,
           arrival_time, status,
           2 * 6367000 * asin(sqrt(
               pow(sin((radians(stop_lat) - radians(lat)) / 2), 2)
               + cos(radians(lat)) * cos(radians(stop_lat))
                 * pow(sin((radians(stop_lon) - radians(lon)) / 2), 2))) AS distance_m
    FROM ({_clean_observations_sql(positions)})
    JOIN ({_resolve_feed_sql(positions, feeds)}) USING (service_date)
    JOIN stg_gtfs_stop_times USING (feed_id, trip_id)
    JOIN stg_gtfs_stops USING (feed_id, stop_id)
    WHERE abs(lat - stop_lat) < 0.002 AND abs(lon - stop_lon) < 0.003
    """


def _arrivals_sql(positions: str, feeds: str) -> str:
    return f"""
    SELECT {_FACT_COLUMNS}, distance_m
    FROM (SELECT *, timestamp AS actual_time,
                 service_date + to_seconds(parts[1] * 3600 + parts[2] * 60 + parts[3])
                     AS scheduled_time,
                 TRY_CAST(round((epoch_us(timestamp) - epoch_us(scheduled_time)) / 1e6) AS INTEGER)
                     AS delay_seconds
          FROM (SELECT *, TRY_CAST(string_split(trim(arrival_time), ':') AS BIGINT[]) AS parts
                FROM ({_stop_candidates_sql(positions, feeds)}) WHERE distance_m < 50 AND {_IS_VALID_ARRIVAL_TIME}))
    QUALIFY row_number() OVER (
        PARTITION BY {_KEY_COLUMNS}
        ORDER BY distance_m, actual_time, vehicle_id, route_id, lat, lon, status) = 1
    """


def _screened_arrivals_sql(
    positions: str = "stg_vehicles",
    weather: str = "stg_weather",
    feeds: str = "gtfs_feeds",
) -> str:
    return f"""
    SELECT *,
           CASE WHEN weather_hour IN (SELECT {nearest_hour_sql("timestamp")} FROM {weather}) IS NOT TRUE
                THEN 'no_weather'
                WHEN route_id IN (SELECT route_id FROM stg_gtfs_routes JOIN {feeds} ON id = feed_id)
                     IS NOT TRUE
                THEN 'unknown_route' END AS reason
    FROM (SELECT *, {nearest_hour_sql("actual_time")} AS weather_hour
          FROM ({_arrivals_sql(positions, feeds)}))
    """


def _facts_sql(**inputs: str) -> str:
    return f"SELECT {_FACT_COLUMNS} FROM ({_screened_arrivals_sql(**inputs)}) WHERE reason IS NULL"


def _resolved_facts_sql(**inputs: str) -> str:
    return f"""
    SELECT {_FACT_COLUMNS},
           if(year(actual_time) IN (2025, 2026), date_trunc('minute', actual_time), NULL)
               AS time_minute,
           weather_hour
    FROM ({_screened_arrivals_sql(**inputs)}) WHERE reason IS NULL
    """


def _upsert_facts_sql(target_sql: str) -> str:
    return upsert_sql(
        target_sql, _facts_sql(), _KEY_COLUMNS, kept=["route_id", "vehicle_id"]
    )


CLEAN_OBSERVATIONS = _clean_observations_sql("stg_vehicles")
RESOLVE_FEED = _resolve_feed_sql("stg_vehicles", "gtfs_feeds")
STOP_CANDIDATES = f"SELECT * EXCLUDE (status) FROM ({_stop_candidates_sql('stg_vehicles', 'gtfs_feeds')})"
STOP_ARRIVALS = _arrivals_sql("stg_vehicles", "gtfs_feeds")
ACCEPTED_ARRIVALS = _facts_sql()
BUILD_WAREHOUSE = _resolved_facts_sql()
RUN_ELT = _resolved_facts_sql(
    positions=f"({STAGE_VEHICLES})", weather=f"({STAGE_WEATHER})"
)

UNCOVERED_OBSERVATIONS = f"""
SELECT count(*) AS uncovered, count(*) - count(service_date) AS undated,
       count(DISTINCT service_date) AS service_dates,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM ({CLEAN_OBSERVATIONS}) ANTI JOIN ({RESOLVE_FEED}) USING (service_date)
"""

UNMATCHED_TRIPS = f"""
SELECT feed_id, trip_id, count(*) AS observations,
       min(service_date) AS first_date, max(service_date) AS last_date
FROM ({CLEAN_OBSERVATIONS}) JOIN ({RESOLVE_FEED}) USING (service_date)
ANTI JOIN stg_gtfs_stop_times USING (feed_id, trip_id)
GROUP BY ALL
"""

REJECTED_ARRIVALS = f"""
SELECT {_KEY_COLUMNS}, route_id, actual_time, delay_seconds, weather_hour, reason
FROM ({_screened_arrivals_sql()}) WHERE reason IS NOT NULL
"""

LOAD_FUNNEL = f"""
WITH candidates AS MATERIALIZED ({STOP_CANDIDATES}), screened AS MATERIALIZED ({_screened_arrivals_sql()})
SELECT 1 AS step, 'staged' AS stage, count(*) AS row_count FROM stg_vehicles
UNION ALL SELECT 2, 'clean', count(*) FROM ({CLEAN_OBSERVATIONS})
UNION ALL SELECT 3, 'with_feed', coalesce(sum(observations), 0)::BIGINT FROM ({RESOLVE_FEED})
UNION ALL SELECT 4, 'candidates', count(*) FROM candidates
UNION ALL SELECT 5, 'within_radius', count(*) FROM candidates WHERE distance_m < 50
UNION ALL SELECT 6, 'scheduled', count(*) FROM candidates WHERE distance_m < 50 AND {_IS_VALID_ARRIVAL_TIME}
UNION ALL SELECT 7, 'arrivals', count(*) FROM screened
UNION ALL SELECT 8, 'with_weather', count(*) FROM screened
          WHERE reason IS DISTINCT FROM 'no_weather'
UNION ALL SELECT 9, 'loaded', count(*) FROM screened WHERE reason IS NULL
"""

TOP_DELAYED_ROUTES_FROM_POSITIONS = top_delayed_routes_sql(f"""
SELECT route_id, short_name AS route_name, delay_seconds
FROM ({_facts_sql()}) JOIN ({DIM_ROUTE}) USING (route_id) WHERE year(actual_time) IN (2025, 2026)
""")

MERGE_FACTS = f"""
SELECT {_FACT_COLUMNS}, kept_id, action
FROM ({_upsert_facts_sql(f"SELECT {_FACT_COLUMNS} FROM fact_history")})
LEFT JOIN (SELECT {_KEY_COLUMNS}, id AS kept_id FROM fact_history) USING ({_KEY_COLUMNS})
"""

RELOAD_AFTER_LATE_ROWS = _upsert_facts_sql(
    _facts_sql(
        positions=first_load_sql("stg_vehicles"), weather=first_load_sql("stg_weather")
    )
)

RELOAD_AFTER_NEW_FEED = _upsert_facts_sql(
    _facts_sql(feeds=first_load_sql("gtfs_feeds", "loaded_at"))
)

_BACKFILLED_WEATHER = f"""
(SELECT timestamp FROM ({STAGE_WEATHER})
 UNION ALL SELECT timestamp FROM ({BACKFILL_OUTCOMES}) WHERE status = 'collected')
"""

BACKFILL_THEN_ELT = f"""
SELECT scheduled_time::DATE AS scheduled_date, count(*) AS facts,
       count(*) - count(loaded_anyway) AS admitted, avg(delay_seconds) AS mean_delay
FROM ({_facts_sql(positions=f"({STAGE_VEHICLES})", weather=_BACKFILLED_WEATHER)})
LEFT JOIN (SELECT {_KEY_COLUMNS}, true AS loaded_anyway FROM ({RUN_ELT})) USING ({_KEY_COLUMNS})
GROUP BY ALL
"""


def _orphan_count_sql(foreign_key: str, dimension_sql: str, dimension_key: str) -> str:
    return f"count({foreign_key}) FROM fact_history f ANTI JOIN ({dimension_sql}) d ON {foreign_key} = d.{dimension_key}"


def _duplicate_count_sql(table: str, key: str) -> str:
    return f"""
    coalesce(sum(copies - 1), 0)::BIGINT
    FROM (SELECT {key}, count(*) AS copies FROM {table} GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL
    """


INTEGRITY_VIOLATIONS = f"""
SELECT 'fact_time_unknown' AS rule, count(*) AS violations
FROM fact_history WHERE year(actual_time) NOT IN (2025, 2026)
UNION ALL SELECT 'fact_route_unknown', {_orphan_count_sql("f.route_id", DIM_ROUTE, "route_id")}
UNION ALL SELECT 'fact_stop_unknown', {_orphan_count_sql("f.stop_id", DIM_STOP, "stop_id")}
UNION ALL SELECT 'fact_vehicle_unknown', {_orphan_count_sql("f.vehicle_id", DIM_VEHICLE, "vehicle_id")}
UNION ALL SELECT 'fact_weather_unknown',
                 {_orphan_count_sql(nearest_hour_sql("f.actual_time"), DIM_WEATHER, "timestamp")}
UNION ALL SELECT 'fact_key_repeated', {_duplicate_count_sql("fact_history", _KEY_COLUMNS)}
UNION ALL SELECT 'feed_version_repeated', {_duplicate_count_sql("gtfs_feeds", "feed_version")}
UNION ALL SELECT 'route_repeated', {_duplicate_count_sql("stg_gtfs_routes", "feed_id, route_id")}
UNION ALL SELECT 'stop_repeated', {_duplicate_count_sql("stg_gtfs_stops", "feed_id, stop_id")}
UNION ALL SELECT 'route_id_null', count(*) - count(route_id) FROM stg_gtfs_routes
UNION ALL SELECT 'stop_id_null', count(*) - count(stop_id) FROM stg_gtfs_stops
UNION ALL SELECT 'feed_unknown', count(*)
FROM (SELECT feed_id FROM stg_gtfs_routes
      UNION ALL SELECT feed_id FROM stg_gtfs_stops
      UNION ALL SELECT feed_id FROM stg_gtfs_trips
      UNION ALL SELECT feed_id FROM stg_gtfs_stop_times)
WHERE feed_id NOT IN (SELECT id FROM gtfs_feeds)
"""
