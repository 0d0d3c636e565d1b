"""DuckDB SQL equivalents of the queries in :mod:`stopclock.queries.timetables`."""

from stopclock.queries.dimensions_sql import (
    DIM_ROUTE,
    DIM_STOP,
    upsert_sql,
    dim_route_sql,
    dim_stop_sql,
)
from stopclock.queries.staging_sql import compact_date_sql
from stopclock.schemas import FEED_FILES

_CSV_FIELDS = """
[if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
 FOR cell IN regexp_extract_all(ltrim(line_text, chr(65279)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
"""


def _csv_records_sql(name: str) -> str:
    return f"""
    SELECT feed_dir, line_no, cells, [trim(name) FOR name IN first(cells) OVER file] AS names
    FROM (SELECT *, {_CSV_FIELDS} AS cells FROM feed_lines WHERE file_name = '{name}.txt')
    WINDOW file AS (PARTITION BY feed_dir ORDER BY line_no)
    QUALIFY row_number() OVER file > 1 AND line_text <> ''
    """


def _csv_field_sql(column: str) -> str:
    return f"nullif(cells[list_position(names, '{column}')], '')"


SCAN_FEED_INFO = f"""
WITH info AS (
    SELECT feed_dir, coalesce({_csv_field_sql("feed_version")}, feed_dir) AS feed_version,
           {compact_date_sql(_csv_field_sql("feed_start_date"))} AS feed_start_date,
           {compact_date_sql(_csv_field_sql("feed_end_date"))} AS feed_end_date
    FROM ({_csv_records_sql("feed_info")})
    QUALIFY row_number() OVER (PARTITION BY feed_dir ORDER BY line_no) = 1
), winners AS (
    SELECT max(feed_dir) FROM info
    WHERE feed_start_date IS NOT NULL AND feed_end_date IS NOT NULL GROUP BY feed_version
)
SELECT feed_dir,
       CASE WHEN feed_version IS NULL THEN 'no_info'
            WHEN feed_start_date IS NULL OR feed_end_date IS NULL THEN 'bad_dates'
            WHEN feed_dir IN (FROM winners) THEN 'loaded' ELSE 'superseded' END AS status,
       feed_version, feed_start_date, feed_end_date
FROM (SELECT DISTINCT feed_dir FROM feed_lines) LEFT JOIN info USING (feed_dir)
"""

_LOADED_FOLDERS = f"(FROM ({SCAN_FEED_INFO}) WHERE status = 'loaded')"


def _conform_sql(name: str) -> str:
    casts = (
        f"TRY_CAST({_csv_field_sql(c)} AS {dtype}) AS {c}"
        for c, dtype in FEED_FILES[name].items()
    )
    return f"""
    SELECT feed_version, {", ".join(casts)} FROM ({_csv_records_sql(name)}) JOIN {_LOADED_FOLDERS} USING (feed_dir)
    """


CONFORM_ROUTES = _conform_sql("routes")
CONFORM_STOPS = _conform_sql("stops")
CONFORM_TRIPS = _conform_sql("trips")
CONFORM_STOP_TIMES = _conform_sql("stop_times")

MERGE_FEED_REGISTRY = f"""
SELECT feed_version, id AS kept_id,
       coalesce(folder.feed_start_date, feed.feed_start_date) AS feed_start_date,
       coalesce(folder.feed_end_date, feed.feed_end_date) AS feed_end_date,
       row_number() OVER (ORDER BY feed_dir NULLS FIRST, loaded_at, id)::INTEGER AS load_rank,
       CASE WHEN id IS NULL THEN 'inserted' WHEN feed_dir IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM gtfs_feeds feed FULL JOIN {_LOADED_FOLDERS} folder USING (feed_version)
"""


def _rows_after_load_sql(name: str) -> str:
    return f"""
    SELECT feed_version, staged.* EXCLUDE (feed_id)
    FROM stg_gtfs_{name} staged JOIN gtfs_feeds ON id = feed_id
    WHERE feed_version NOT IN (SELECT feed_version FROM {_LOADED_FOLDERS})
    UNION ALL BY NAME {_conform_sql(name)}
    """


def _ranked_after_load_sql(name: str) -> str:
    return f"(FROM ({_rows_after_load_sql(name)}) JOIN ({MERGE_FEED_REGISTRY}) USING (feed_version))"


def _row_count_sql(name: str) -> str:
    return f"""
    (SELECT count(*) FROM ({_rows_after_load_sql(name)}) WHERE feed_version = feed.feed_version) AS {name}
    """


REPLACE_FEED = _rows_after_load_sql("trips")
MERGE_DIM_ROUTE = upsert_sql(
    DIM_ROUTE, dim_route_sql(_ranked_after_load_sql("routes")), "route_id"
)
MERGE_DIM_STOP = upsert_sql(
    DIM_STOP, dim_stop_sql(_ranked_after_load_sql("stops")), "stop_id"
)

LOAD_TIMETABLES = f"""
SELECT feed.feed_version, feed.feed_start_date, feed.feed_end_date, feed_dir AS source_dir,
       {", ".join(map(_row_count_sql, FEED_FILES))}
FROM ({MERGE_FEED_REGISTRY}) feed LEFT JOIN {_LOADED_FOLDERS} USING (feed_version)
"""


def _retirement_counts_sql(table: str, feed_id_col: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) FILTER (expired) AS rows_removed,
           count(*) FILTER (NOT expired) AS rows_left,
           count(DISTINCT {feed_id_col}) FILTER (NOT expired) AS feeds_left
    FROM (SELECT {feed_id_col},
                 {feed_id_col} IN (SELECT id FROM gtfs_feeds WHERE feed_end_date < '2025-10-15') AS expired
          FROM {table})
    """


RETIRE_FEED = " UNION ALL ".join(
    [_retirement_counts_sql("gtfs_feeds", "id")]
    + [_retirement_counts_sql(f"stg_gtfs_{name}", "feed_id") for name in FEED_FILES]
)
