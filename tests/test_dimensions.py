"""Tests for dimension deduplication rules and incremental updates."""

import random
from datetime import datetime

from stopclock.operators import dimensions
from stopclock.schemas import FEEDS, POSITIONS, STAGING, WEATHER
from stopclock.settings import Settings
from stopclock.sources.layers import Warehouse
from tests.building import parse_timestamp, table, values


def build_dim_weather(spark, *rows):
    records = [
        dict(zip(("timestamp", "temp", "rain", "wind_speed"), row)) for row in rows
    ]
    return dimensions.dim_weather(table(spark, WEATHER, records))


def test_dim_weather_keeps_only_earliest_row_per_hour(spark):
    result_df = build_dim_weather(
        spark,
        (parse_timestamp("10-06 08:01"), 1.0, 1.0),
        (parse_timestamp("10-06 07:31"), None, 2.0),
        (parse_timestamp("10-06 09:00"), None, 0.0),
        (parse_timestamp("10-06 09:00"), 5.0, None),
        (None, 9.0, 9.0),
    )
    assert values(result_df, "timestamp", "temp", "rain") == [
        (parse_timestamp("10-06 08:00"), None, 2.0),
        (parse_timestamp("10-06 09:00"), 5.0, None),
    ]


def test_upsert_weather_updates_temperature_and_rain_but_not_wind(spark, warehouse):
    warehouse.upsert_weather(
        build_dim_weather(spark, (parse_timestamp("10-06 08:01"), 1.0, 1.0, 1.0))
    )
    (original_id,) = values(warehouse.dim_weather.read(), "id")
    warehouse.upsert_weather(
        build_dim_weather(spark, (parse_timestamp("10-06 07:45"), 2.0, None, 2.0))
    )
    stored_rows = values(
        warehouse.dim_weather.read(), "id", "temp", "rain", "wind_speed"
    )
    assert stored_rows == [(original_id, 2.0, None, 1.0)]


def test_dim_vehicle_matches_brute_force_despite_slot_collisions(spark, monkeypatch):
    rng = random.Random(3)
    timestamps = [
        None,
        parse_timestamp("10-06 08:00"),
        parse_timestamp("10-06 08:00:00.000001"),
        parse_timestamp("10-07 09:00"),
    ]
    vehicle_ids = [None, "", *map(str, range(150))]
    rows = [
        {"vehicle_id": rng.choice(vehicle_ids), "timestamp": rng.choice(timestamps)}
        | {
            column: rng.choice([None, "", "Z", "a", "ő"])
            for column in dimensions.VEHICLE_ATTRIBUTES
        }
        for _ in range(400)
    ]

    def sort_key(row):
        tiebreakers = [
            (row[column] is None, row[column])
            for column in dimensions.VEHICLE_ATTRIBUTES
        ]
        return -timestamps.index(row["timestamp"]), tiebreakers

    expected = {}
    for row in sorted(rows, key=sort_key):
        expected.setdefault(
            row["vehicle_id"], [row[column] for column in dimensions.VEHICLE_ATTRIBUTES]
        )
    del expected[None]

    for num_slots in (dimensions._VEHICLE_SLOTS, 40):
        monkeypatch.setattr(dimensions, "_VEHICLE_SLOTS", num_slots)
        actual = values(dimensions.dim_vehicle(table(spark, POSITIONS, rows)))
        assert {
            vehicle_id: attributes for _, vehicle_id, *attributes in actual
        } == expected


def test_route_and_stop_dimensions_use_latest_loaded_feed(spark):
    feed_load_times = [(1, "10-03 00:00"), (2, "10-03 00:00"), (3, "10-01 00:00")]
    feeds_df = table(
        spark,
        FEEDS,
        [
            {"id": feed_id, "loaded_at": parse_timestamp(time)}
            for feed_id, time in feed_load_times
        ],
    )
    routes = [
        (feed_id, "5", None, f"name {feed_id}", None, 3) for feed_id in (1, 2, 3, 99)
    ]
    routes += [(2, "5", None, None, None, 0), (3, "6"), (3, None), (99, "7")]
    stops = [
        (1, "s", "old", 1.0, 1.0, 1),
        (2, "s", None, 2.0, None, None),
        (2, "s", None, 3.0),
    ]
    result_df = dimensions.dim_route(
        table(spark, STAGING["stg_gtfs_routes"], routes), feeds_df
    )
    assert values(result_df) == [("5", "name 2", "Bus"), ("6", None, "Other")]
    result_df = dimensions.dim_stop(
        table(spark, STAGING["stg_gtfs_stops"], stops), feeds_df
    )
    assert values(result_df) == [("s", None, 2.0, None, "Stop")]


def test_extend_calendar_inserts_only_missing_minutes(spark, warehouse):
    single_year_warehouse = Warehouse(
        spark, warehouse.root, Settings(start_year=2025, end_year=2025)
    )
    assert single_year_warehouse.extend_calendar() == 365 * 1440
    assert warehouse.extend_calendar() == 0
    warehouse.upsert_weather(
        build_dim_weather(spark, (parse_timestamp("12-31 23:45"),))
    )
    assert warehouse.extend_calendar() == 365 * 1440
    assert warehouse.extend_calendar() == 0
    calendar_df = warehouse.dim_time.read()
    assert set(values(calendar_df.groupBy("date_iso").count(), "count")) == {1440}
    last_row = calendar_df.orderBy("id", ascending=False).first()
    assert last_row[1:-1] == (
        datetime(2026, 12, 31, 23, 59),
        2026,
        12,
        31,
        23,
        59,
        3,
        False,
    )
