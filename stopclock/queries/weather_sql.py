"""DuckDB SQL equivalents of the queries in :mod:`stopclock.queries.weather`."""

from stopclock.queries.staging_sql import SNAPSHOT_INDEX

SNAPSHOTS_MISSING_WEATHER = f"""
SELECT path, replace(path, 'vehicles_', 'weather_') AS weather_path, local_date
FROM ({SNAPSHOT_INDEX})
WHERE weather_path NOT IN (SELECT path FROM weather_snapshots)
"""

BACKFILL_OUTCOMES = f"""
WITH snapshots AS (
    SELECT *, weather_path IN (SELECT path FROM weather_snapshots) AS is_present
    FROM (SELECT *, replace(path, 'vehicles_', 'weather_') AS weather_path FROM ({SNAPSHOT_INDEX}))
), readings AS (
    SELECT weather_date, unnest(readings) AS reading, unnest(range(len(readings))) AS place
    FROM weather_history
), nearest AS (
    SELECT path, reading.dt AS reading_dt, abs(reading.dt - epoch_seconds) AS gap_seconds,
           reading.main.temp AS temp
    FROM snapshots JOIN readings ON weather_date = local_date
    WHERE NOT is_present AND gap_seconds <= 3600
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY gap_seconds, place) = 1
)
SELECT path, weather_path,
       CASE WHEN is_present THEN 'present'
            WHEN reading_dt IS NULL THEN 'failed' ELSE 'collected' END AS status,
       reading_dt, gap_seconds, temp, local_date, timestamp
FROM snapshots LEFT JOIN nearest USING (path)
"""

BACKFILL_WEATHER = (
    f"SELECT * EXCLUDE (local_date, timestamp) FROM ({BACKFILL_OUTCOMES})"
)

BACKFILL_WEATHER_RECENT = f"""
SELECT * FROM ({BACKFILL_WEATHER})
WHERE string_split(path, '/')[-2] IN ('2025-11-21', '2025-11-22', '2025-11-23')
"""

WEATHER_BACKFILL_SUMMARY = f"""
SELECT local_date, count(*) AS snapshots,
       count(*) FILTER (status = 'present') AS present,
       count(*) FILTER (status = 'collected') AS collected,
       count(*) FILTER (status = 'failed') AS failed,
       local_date IN (SELECT weather_date
                      FROM (SELECT weather_date, unnest(readings) AS reading FROM weather_history)
                      WHERE reading.dt IS NOT NULL) AS history_found,
       max(gap_seconds) AS max_gap_seconds
FROM ({BACKFILL_OUTCOMES}) GROUP BY local_date
"""
