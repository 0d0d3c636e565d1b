"""DuckDB reference queries for :mod:`stopclock.queries.prediction` steps that need no model."""

from stopclock.queries.reports_sql import ANALYTICS_MASTER

_CYCLICAL_FEATURES = {
    f"{name}_{trig_fn}": f"{trig_fn}(2 * pi() * {name} / {period})"
    for name, period in (("hour", 24), ("minute", 60), ("weekday", 7), ("month", 12))
    for trig_fn in ("sin", "cos")
}
_BASE_FEATURES = [
    *_CYCLICAL_FEATURES,
    "temp",
    "rain",
    "wind_speed",
    "humidity",
    "cloudiness",
]
_SCALED_FEATURES = [*_BASE_FEATURES, "rain_x_rush"]


def _scaler_statistics_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS feature, favg(x) AS mean,
           if(stddev_pop(x) < 1e-9, 1, stddev_pop(x)) AS scale, count(*) - count({name}) AS filled
    FROM (SELECT {name}, coalesce({name}, 0)::DOUBLE AS x FROM assigned WHERE split = 'train')
    HAVING count(*) > 0
    """


def _standardise_sql(name: str) -> str:
    return f"""
    (coalesce({name}, 0) - (SELECT mean FROM scaler WHERE feature = '{name}'))
        / (SELECT scale FROM scaler WHERE feature = '{name}') AS {name}
    """


_PREDICTION_CTES = f"""
WITH mart AS MATERIALIZED ({ANALYTICS_MASTER}
), busiest AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, route_id)::INTEGER AS rank, route_id,
           count(*) AS events
    FROM mart GROUP BY route_id QUALIFY rank <= 50
), labelled AS MATERIALIZED (
    FROM mart SEMI JOIN busiest USING (route_id) WHERE delay_seconds IS NOT NULL
), indicators AS (
    SELECT (row_number() OVER (ORDER BY feature) - 1)::INTEGER AS position, feature,
           count(*) AS ones
    FROM (SELECT unnest(['rt_' || route_type, 'wc_' || weather_category]) AS feature FROM labelled)
    GROUP BY feature
), unscaled AS MATERIALIZED (
    SELECT event_id, route_id, scheduled_time, date_iso,
           least(greatest(delay_seconds, -1800), 1800) AS label,
           {", ".join(f"{expr} AS {name}" for name, expr in _CYCLICAL_FEATURES.items())},
           temp, coalesce(e.rain, 0) AS rain, wind_speed, humidity, cloudiness,
           e.is_weekend::INTEGER AS is_weekend,
           (hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 18)::INTEGER AS is_rush_hour,
           coalesce(e.rain, 0) * is_rush_hour AS rain_x_rush,
           [(name IN ('rt_' || route_type, 'wc_' || weather_category))::INTEGER FOR name IN names]
               AS one_hot
    FROM (SELECT *, (SELECT list(feature ORDER BY position) FROM indicators) AS names
          FROM labelled) e
), days AS (
    SELECT date_iso, day_index,
           CASE WHEN day_index <= 8 * n // 10 THEN 'train'
                WHEN day_index <= 9 * n // 10 THEN 'val' ELSE 'test' END AS split, events
    FROM (SELECT date_iso, (row_number() OVER (ORDER BY date_iso) - 1)::INTEGER AS day_index,
                 count(*) OVER () AS n, count(*) AS events
          FROM unscaled GROUP BY date_iso)
), assigned AS MATERIALIZED (
    FROM unscaled JOIN days USING (date_iso)
), scaler AS MATERIALIZED ({" UNION ALL ".join(map(_scaler_statistics_sql, _SCALED_FEATURES))}
), scaled AS (
    SELECT event_id, split, {", ".join(map(_standardise_sql, _SCALED_FEATURES))} FROM assigned
), vectors AS (
    SELECT event_id, split, route_id, label, scheduled_time, trip_id, stop_id,
           [{", ".join(_BASE_FEATURES)}, is_weekend, is_rush_hour, rain_x_rush]::FLOAT[]
               || one_hot::FLOAT[] AS vector
    FROM scaled
    JOIN (SELECT event_id, label, is_weekend, is_rush_hour, one_hot FROM unscaled) USING (event_id)
    JOIN fact_history ON id = event_id
), samples AS (
    SELECT event_id, split, route_id, label::FLOAT AS label,
           list(event_id) OVER earlier AS window_event_ids, list(vector) OVER earlier AS features
    FROM vectors
    WINDOW earlier AS (PARTITION BY split, route_id ORDER BY scheduled_time, trip_id, stop_id
                       ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 12
)
"""

BUSIEST_ROUTES = f"{_PREDICTION_CTES} FROM busiest"
FEATURE_TABLE = f"{_PREDICTION_CTES} FROM unscaled"
ONE_HOT_FEATURES = f"{_PREDICTION_CTES} FROM indicators"
TEMPORAL_SPLIT = f"{_PREDICTION_CTES} FROM days"
SCALER_STATISTICS = f"{_PREDICTION_CTES} FROM scaler"
STANDARD_SCALE = f"{_PREDICTION_CTES} FROM scaled"
ROUTE_SEQUENCES = f"{_PREDICTION_CTES} FROM samples"

MEAN_BASELINE = f"""{_PREDICTION_CTES}, training AS (
    SELECT count(*) AS size, avg(label::DOUBLE) AS mean FROM samples WHERE split = 'train'
)
SELECT (SELECT size FROM training) AS train_samples, count(*) AS test_samples,
       (SELECT mean FROM training) AS prediction, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse,
       if(min(label) < max(label), 1 - avg(miss * miss) / var_pop(label), NULL) AS r2
FROM (SELECT label, label - (SELECT mean FROM training) AS miss FROM samples WHERE split = 'test')
"""
