"""DuckDB SQL equivalents of the queries in :mod:`stopclock.queries.reports`."""

from stopclock.queries.dimensions_sql import (
    DIM_ROUTE,
    DIM_STOP,
    DIM_VEHICLE,
    DIM_WEATHER,
    nearest_hour_sql,
)
from stopclock.schemas import ANALYSIS_COLUMNS, MART

_DELAY_AGGREGATES = "count(*) AS events, avg(delay_seconds) AS mean_delay"
_WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
_WEATHER_COLUMNS = ["temp", "rain", "wind_speed", "humidity", "cloudiness"]
_NUMERIC_COLUMNS = [
    "delay_seconds",
    "year",
    "month",
    "day",
    "hour",
    "minute",
    "weekday",
    *_WEATHER_COLUMNS,
]
_TIME_COLUMNS = ["scheduled_time", "actual_time", "date_iso"]
_CORRELATION_COLUMNS = ["delay_seconds", *_WEATHER_COLUMNS, "hour", "weekday"]

ANALYTICS_MASTER = f"""
WITH facts AS (
    SELECT * RENAME (id AS event_id, stop_id AS visited), actual_time::DATE AS date_iso,
           year(actual_time)::INTEGER AS year, month(actual_time)::INTEGER AS month,
           day(actual_time)::INTEGER AS day, hour(actual_time)::INTEGER AS hour,
           minute(actual_time)::INTEGER AS minute, (isodow(actual_time) - 1)::INTEGER AS weekday,
           weekday >= 5 AS is_weekend,
           CASE WHEN hour < 5 OR hour > 20 THEN 'Night' WHEN hour < 12 THEN 'Morning'
                WHEN hour < 17 THEN 'Afternoon' ELSE 'Evening' END AS part_of_day,
           {nearest_hour_sql("actual_time")} AS timestamp
    FROM fact_history WHERE year(actual_time) IN (2025, 2026)
), weather AS (
    SELECT *, if(rain > 0 OR regexp_matches(condition, 'rain|drizzle|thunderstorm', 'i'), 'Rainy',
                 if(cloudiness < 20, 'Sunny', 'Cloudy')) AS weather_category
    FROM ({DIM_WEATHER})
), routes (route_id, route_name, route_type) AS ({DIM_ROUTE}
), stops (stop_id, stop_name, stop_lat, stop_lon, stop_type) AS ({DIM_STOP}
), vehicles (vehicle_natural_id, vehicle_model, vehicle_label, license_plate) AS ({DIM_VEHICLE})
SELECT {", ".join(MART)}
FROM facts JOIN weather USING (timestamp) JOIN routes USING (route_id)
LEFT JOIN stops ON visited = stop_id LEFT JOIN vehicles ON vehicle_id = vehicle_natural_id
"""

_WITH_MART = f"WITH mart AS MATERIALIZED ({ANALYTICS_MASTER})"


def top_delayed_routes_sql(events_sql: str) -> str:
    """Build SQL for the ten routes with the highest mean delay in ``events_sql``."""
    return f"""
    SELECT row_number() OVER (ORDER BY mean_delay DESC, route_id)::INTEGER AS rank, route_id,
           route_name, route_name || ' (' || route_id || ')' AS label, events, mean_delay
    FROM (SELECT route_id, route_name, {_DELAY_AGGREGATES} FROM ({events_sql}) GROUP BY ALL)
    WHERE route_name IS NOT NULL AND mean_delay IS NOT NULL
    QUALIFY rank <= 10
    """


TOP_DELAYED_ROUTES = top_delayed_routes_sql(ANALYTICS_MASTER)

_EMPTY_AS_NULL = [
    f"nullif({column}, '') AS {column}" for column in MART if MART[column] == "string"
]
EXPORT_MART_CSV = (
    f"{_WITH_MART} SELECT * REPLACE ({', '.join(_EMPTY_AS_NULL)}) FROM mart"
)

MART_SQL_VIEWS = f"""{_WITH_MART}
SELECT route_type, part_of_day, weather_category, {_DELAY_AGGREGATES}, count(DISTINCT route_id) AS routes
FROM mart GROUP BY ALL
"""

DELAY_ANALYSIS_REPORT = f"""{_WITH_MART}, items AS (
    SELECT delay_seconds, 'all' AS "all", hour::VARCHAR AS hour, weekday::VARCHAR AS weekday,
           part_of_day, weather_category, route_type, route_id,
           mart.hour || '/' || mart.weekday AS hour_weekday
    FROM mart
)
SELECT section, item, {_DELAY_AGGREGATES}
FROM (UNPIVOT items ON COLUMNS(* EXCLUDE (delay_seconds)) INTO NAME section VALUE item) GROUP BY ALL
"""

DELAY_BY_HOUR = f"{_WITH_MART} SELECT hour, {_DELAY_AGGREGATES} FROM mart GROUP BY hour"

DELAY_BY_WEEKDAY = f"""{_WITH_MART}
SELECT weekday, {_WEEKDAYS}[weekday + 1] AS weekday_label, {_DELAY_AGGREGATES} FROM mart GROUP BY weekday
"""

DELAY_BY_PART_OF_DAY = f"""{_WITH_MART}
SELECT position, part_of_day, count(event_id) AS events, avg(delay_seconds) AS mean_delay
FROM (VALUES (1, 'Morning'), (2, 'Afternoon'), (3, 'Evening'), (4, 'Night'))
     AS parts (position, part_of_day)
LEFT JOIN mart USING (part_of_day) GROUP BY ALL
"""

_WEEKDAY_MEANS = [
    f"avg(delay_seconds) FILTER (weekday = {weekday}) AS {label.lower()}"
    for weekday, label in enumerate(_WEEKDAYS)
]
DELAY_HOUR_WEEKDAY_PIVOT = f"""{_WITH_MART}
SELECT hour, {", ".join(_WEEKDAY_MEANS)} FROM mart WHERE delay_seconds IS NOT NULL GROUP BY hour
"""

DELAY_BY_WEATHER = f"""{_WITH_MART}
SELECT row_number() OVER (ORDER BY mean_delay, weather_category)::INTEGER AS rank, *
FROM (SELECT weather_category, {_DELAY_AGGREGATES} FROM mart GROUP BY ALL)
"""

DELAY_BY_ROUTE_TYPE = f"""{_WITH_MART}
SELECT *,
       row_number() OVER (ORDER BY mean_delay DESC NULLS LAST, route_type)::INTEGER AS delay_rank,
       row_number() OVER (ORDER BY events DESC, route_type)::INTEGER AS events_rank
FROM (SELECT route_type, {_DELAY_AGGREGATES} FROM mart GROUP BY ALL)
"""

DATASET_OVERVIEW = f"""{_WITH_MART}
SELECT count(*) AS row_count, min(date_iso) AS first_date, max(date_iso) AS last_date,
       count(DISTINCT route_id) AS routes, count(DISTINCT stop_id) AS stops,
       count(DISTINCT vehicle_natural_id) AS vehicles
FROM mart
"""

MISSING_VALUES = _WITH_MART + " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) - count({column}) AS missing FROM mart HAVING missing > 0
    """ for column in ANALYSIS_COLUMNS)


def _describe_column_sql(column: str, value_expr: str, stddev_expr: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count(x) AS value_count, favg(x) AS mean, {stddev_expr} AS std,
           min(x) AS min, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
           quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (SELECT {value_expr} AS x FROM mart)
    """


DESCRIBE_COLUMNS = _WITH_MART + " UNION ALL ".join(
    [
        _describe_column_sql(column, f"{column}::DOUBLE", "stddev_samp(x)")
        for column in _NUMERIC_COLUMNS
    ]
    + [
        _describe_column_sql(column, f"epoch_us({column}::TIMESTAMP) / 1e6", "NULL")
        for column in _TIME_COLUMNS
    ]
)

DELAY_SUMMARY = f"""{_WITH_MART}
SELECT count(delay_seconds) AS delays, avg(delay_seconds) AS mean_delay,
       median(delay_seconds) AS median_delay, stddev_samp(delay_seconds) AS std_delay,
       min(delay_seconds) AS min_delay, max(delay_seconds) AS max_delay
FROM mart
"""

DELAY_HISTOGRAM = f"""{_WITH_MART}, clipped AS (
    SELECT least(greatest(delay_seconds, -1800), 1800) AS x
    FROM mart WHERE delay_seconds IS NOT NULL
), span AS (
    SELECT if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low, max(x) + margin AS high
    FROM clipped HAVING count(*) > 0
), bins AS (
    SELECT bin, low + bin * (high - low) * 0.0125 AS lower_edge,
           low + (bin + 1) * (high - low) * 0.0125 AS upper_edge
    FROM (SELECT low, high, unnest(range(80))::INTEGER AS bin FROM span)
)
SELECT bin, lower_edge::DOUBLE AS lower_edge, upper_edge::DOUBLE AS upper_edge,
       (SELECT count(*) FROM clipped
        WHERE x >= bins.lower_edge AND (x < bins.upper_edge OR bin = 79)) AS events
FROM bins
"""

_WITH_FENCES = f"""{_WITH_MART}, fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM (SELECT delay_seconds AS x, quantile_cont(x, 0.25) OVER () AS q1,
                 quantile_cont(x, 0.75) OVER () AS q3
          FROM mart)
)"""

DELAY_BOX_STATS = f"""{_WITH_FENCES}
SELECT max(fenced.q1) AS q1, median(x) AS median, max(fenced.q3) AS q3,
       min(x) FILTER (x >= low) AS lower_whisker, max(x) FILTER (x <= high) AS upper_whisker,
       count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
FROM fenced
"""

DELAY_OUTLIERS = f"""{_WITH_FENCES}
SELECT x AS delay_seconds, if(x < low, 'low', 'high') AS side, count(*) AS events
FROM fenced WHERE x NOT BETWEEN low AND high GROUP BY ALL
"""

CORRELATION_MATRIX = _WITH_MART + " UNION ALL ".join(f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM mart WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """ for a in _CORRELATION_COLUMNS for b in _CORRELATION_COLUMNS)
