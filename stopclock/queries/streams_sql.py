"""DuckDB SQL for the query in :mod:`stopclock.queries.streams` that has no batch equivalent."""

from stopclock.queries.reports_sql import ANALYTICS_MASTER

DELAY_DASHBOARD = f"""
SELECT date_iso, hour, route_type, count(*) AS events, avg(delay_seconds) AS mean_delay
FROM ({ANALYTICS_MASTER}) GROUP BY ALL
"""
