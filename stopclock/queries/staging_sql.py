"""DuckDB SQL equivalents of the queries in :mod:`stopclock.queries.staging`."""

_TIME_ZONE = "'Europe/Budapest'"
_ISO_LOCAL_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"


def compact_date_sql(expr: str) -> str:
    """Build SQL that parses ``expr`` as a ``YYYYMMDD`` date, yielding NULL if it is invalid."""
    has_eight_digits = f"regexp_full_match({expr}, '[0-9]{{8}}')"
    return f"if({has_eight_digits}, try_strptime({expr}, '%Y%m%d')::DATE, NULL)"


def _json_double_sql(json_expr: str, json_path: str) -> str:
    return f"TRY_CAST({json_expr} ->> '{json_path}' AS DOUBLE)"


def _json_integer_sql(json_expr: str, json_path: str) -> str:
    return f"TRY_CAST(round({_json_double_sql(json_expr, json_path)}) AS INTEGER)"


def _parse_documents_sql(table: str) -> str:
    return rf"""
    SELECT *,
           CASE WHEN doc IS NULL THEN 'unreadable'
                WHEN stamp IS NOT NULL AND timestamp IS NULL THEN 'bad_timestamp' END AS flaw
    FROM (SELECT path,
                 CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
                      THEN body::JSON END AS doc,
                 doc ->> '$.metadata.timestamp' AS stamp,
                 CASE WHEN regexp_full_match(stamp, '{_ISO_LOCAL_PATTERN}(Z|[+-]\d\d:\d\d)')
                      THEN TRY_CAST(stamp AS TIMESTAMPTZ) END AS instant,
                 CASE WHEN regexp_full_match(stamp, '{_ISO_LOCAL_PATTERN}')
                      THEN TRY_CAST(stamp AS TIMESTAMP)
                      ELSE timezone({_TIME_ZONE}, instant) END AS timestamp
          FROM {table} WHERE suffix(path, '.json'))
    """


_VEHICLE_FILES = f"""
SELECT path, timestamp,
       CASE WHEN json_type(doc, '$.data.data.list') = 'ARRAY' THEN 'data.data.list'
            WHEN json_type(doc, '$.data.list') = 'ARRAY' THEN 'data.list' END AS list_at,
       if(list_at = 'data.list', json_extract(doc, '$.data.list[*]'),
          json_extract(doc, '$.data.data.list[*]')) AS vehicles,
       coalesce(flaw, if(list_at IS NULL, 'no_list', NULL)) AS reason
FROM ({_parse_documents_sql("vehicle_snapshots")})
"""

STAGE_VEHICLES = f"""
SELECT path, position::INTEGER AS position,
       v ->> 'vehicleId' AS vehicle_id, v ->> 'tripId' AS trip_id, v ->> 'routeId' AS route_id,
       {_json_double_sql("v", "$.location.lat")} AS lat, {_json_double_sql("v", "$.location.lon")} AS lon,
       {_json_integer_sql("v", "$.bearing")} AS bearing, {_json_double_sql("v", "$.speed")} AS speed,
       v ->> 'licensePlate' AS license_plate, v ->> 'label' AS label, v ->> 'model' AS model,
       v ->> 'status' AS status, timestamp,
       {compact_date_sql("v ->> 'serviceDate'")} AS service_date
FROM (SELECT path, timestamp, unnest(vehicles) AS v, unnest(range(len(vehicles))) AS position
      FROM ({_VEHICLE_FILES}) WHERE reason IS NULL)
"""

STAGE_WEATHER = f"""
SELECT path, timestamp,
       {_json_double_sql("doc", "$.data.main.temp")} AS temp,
       {_json_integer_sql("doc", "$.data.main.pressure")} AS pressure,
       {_json_integer_sql("doc", "$.data.main.humidity")} AS humidity,
       {_json_double_sql("doc", "$.data.wind.speed")} AS wind_speed,
       {_json_integer_sql("doc", "$.data.wind.deg")} AS wind_deg,
       if(json_exists(doc, '$.data.rain.1h'), {_json_double_sql("doc", "$.data.rain.1h")}, 0) AS rain,
       {_json_integer_sql("doc", "$.data.clouds.all")} AS cloudiness,
       doc ->> '$.data.weather[0].main' AS weather_main,
       doc ->> '$.data.weather[0].description' AS weather_description
FROM ({_parse_documents_sql("weather_snapshots")}) WHERE flaw IS NULL
"""

REJECTED_SNAPSHOTS = f"""
SELECT 'vehicles' AS archive, path, reason FROM ({_VEHICLE_FILES}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather', path, flaw FROM ({_parse_documents_sql("weather_snapshots")}) WHERE flaw IS NOT NULL
"""

VEHICLES_PER_SNAPSHOT = f"""
SELECT path, timestamp, list_at, len(vehicles) AS vehicles
FROM ({_VEHICLE_FILES}) WHERE reason IS NULL
"""

# DuckDB resolves an ambiguous DST time to its later occurrence. To get the earlier one, also
# convert the time an hour before, add the hour back and take the minimum.
SNAPSHOT_INDEX = f"""
SELECT path, timezone({_TIME_ZONE}, moment) AS timestamp, timestamp::DATE AS local_date,
       epoch_us(moment) // 1000000 AS epoch_seconds,
       epoch(timezone({_TIME_ZONE}, local_date + TIME '00:00:00'))::BIGINT AS day_start_epoch,
       epoch(timezone({_TIME_ZONE}, local_date + TIME '23:59:59'))::BIGINT AS day_end_epoch
FROM (SELECT path,
             coalesce(instant,
                      least(timezone({_TIME_ZONE}, timestamp),
                            timezone({_TIME_ZONE}, timestamp - INTERVAL 1 HOUR) + INTERVAL 1 HOUR))
                 AS moment
      FROM ({_parse_documents_sql("vehicle_snapshots")}) WHERE timestamp IS NOT NULL)
"""

ARCHIVE_STATS = """
SELECT count(*) FILTER (suffix(path, '.json')) AS total_files,
       coalesce(sum(strlen(body)) FILTER (suffix(path, '.json')), 0)::BIGINT AS total_bytes,
       round_even(total_bytes / 1048576, 2) AS total_size_mb,
       count(DISTINCT nullif(string_split(path, '/')[-2], '')) AS days_collected
FROM vehicle_snapshots
"""

LOAD_STAGING = f"""
SELECT table_name, coalesce(strftime(timestamp, '%Y-%m-%d'), 'unknown') AS day,
       count(*) AS row_count, count(DISTINCT timestamp) AS polls,
       min(timestamp) AS first_time, max(timestamp) AS last_time
FROM (SELECT 'stg_vehicles' AS table_name, timestamp FROM ({STAGE_VEHICLES})
      UNION ALL SELECT 'stg_weather', timestamp FROM ({STAGE_WEATHER}))
GROUP BY ALL
"""

RELOAD_STAGING_DATABASE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS distinct_rows,
           (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
            FROM (SELECT (COLUMNS(*) IS NULL)::INTEGER FROM {table})) AS null_cells,
           min(timestamp) AS first_time, max(timestamp) AS last_time
    FROM {table}
    """ for table in ("stg_vehicles", "stg_weather"))
