"""Query tests on a small dataset with manually calculated expected values."""

import math

import pytest

from stopclock.operators.reports import delay_sections
from stopclock.queries import facts, prediction, reports, weather
from stopclock.sources.dataset import TABLES, Dataset
from tests.building import (
    parse_timestamp,
    parse_date,
    position,
    table,
    values,
    vehicle_body,
    weather_body,
)

BUS_POSITION = {
    "tripId": "AG_day",
    "routeId": "AG_0050",
    "location": {"lat": 47.5, "lon": 19.05},
}

# Time, temperature, rain, cloudiness and condition. 6 October is a Monday.
HOURLY_WEATHER = [
    ("10-06 08:00", 10.0, 0.5, 90, "Clouds"),
    ("10-07 08:00", 12.0, None, 19, "Clear"),
    ("10-11 12:00", 14.0, 0.0, 0, "light DRIZZLE"),
    ("10-11 18:00", None, 0.0, 20, "Snow"),
]

# Route, stop, vehicle, actual time and delay.
DELAY_HISTORY = [
    ("0050", "south", "AG_V1", "10-06 07:45", 60),
    ("0050", "south", "AG_gone", "10-06 08:15", None),
    ("0050", "north", "AG_V1", "10-07 08:00", 20),
    ("0050", "south", "AG_V1", "10-07 08:10", 30),
    ("3040", "south", "AG_V1", "10-11 12:00", 40),
    ("3040", "gone", None, "10-11 18:30", 4000),
    ("gone", "south", "AG_V1", "10-06 08:00", 1),  # Route is not in any feed
    (
        "0050",
        "south",
        "AG_V1",
        "10-06 08:31",
        1,
    ),  # No weather data for the nearest hour
]

INPUT_ROWS = {
    "gtfs_feeds": [
        (
            1,
            "a",
            parse_date("10-01"),
            parse_date("10-31"),
            parse_timestamp("10-01 00:00"),
        ),
        (
            2,
            "b",
            parse_date("10-07"),
            parse_date("10-31"),
            parse_timestamp("10-25 00:00"),
        ),
    ],
    "stg_gtfs_routes": [
        (1, "0050", None, "5", None, 3),
        (1, "3040", None, None, None, 109),
    ],
    "stg_gtfs_stops": [
        (feed_id, stop_id, stop_id, lat, 19.05)
        for feed_id in (1, 2)
        for stop_id, lat in (("south", 47.5), ("north", 47.51))
    ],
    "stg_gtfs_stop_times": [
        (1, "day", "08:00:00", None, "south"),
        (1, "day", "08:10:00", None, "north"),
        (1, "dropped", "09:00:00", None, "north"),
        (2, "day", "08:02:00", None, "south"),
        (2, "day", "08:10:00", None, "north"),
    ],
    "stg_vehicles": [
        position("10-06 08:01", 47.5),
        position("10-07 08:03", 47.5),
        position("10-07 08:12", 47.51),
        *(position(f"10-0{day} 09:00", 47.5, "AG_dropped") for day in (6, 7, 7, 9)),
    ],
    "stg_weather": [
        (parse_timestamp(time), temp, None, 50, 3.0, None, rain, clouds, condition)
        for time, temp, rain, clouds, condition in HOURLY_WEATHER
    ],
    "fact_history": [
        (
            fact_id,
            f"trip {fact_id}",
            stop_id,
            parse_timestamp(time),
            route_id,
            vehicle_id,
            parse_timestamp(time),
            delay,
        )
        for fact_id, (route_id, stop_id, vehicle_id, time, delay) in enumerate(
            DELAY_HISTORY
        )
    ],
    "vehicle_snapshots": [
        (
            f"{day}/vehicles_a.json",
            vehicle_body(f"2025-10-0{day}T08:03:00", [BUS_POSITION]),
        )
        for day in (6, 7, 8)
    ],
    # The malformed file is synthetic test data.
    "weather_snapshots": [
        ("6/weather_a.json", weather_body("2025-10-06T08:03:00")),
        ("8/weather_a.json", "<html>"),
    ],
    "weather_history": [
        (parse_date("10-07"), [{"dt": 1_759_816_800}]),
        (parse_date("10-08"), [{"dt": 1_759_903_200}]),
    ],
}

EXPECTED_ROWS = {
    facts.unmatched_trips: [
        (2, "dropped", 3, parse_date("10-07"), parse_date("10-09"))
    ],
    facts.backfill_then_elt: [
        (parse_date("10-06"), 1, 0, 180),
        (parse_date("10-07"), 1, 1, 60),
    ],
    weather.snapshots_missing_weather: [
        ("7/vehicles_a.json", "7/weather_a.json", parse_date("10-07"))
    ],
    reports.delay_by_hour: [(7, 1, 60), (8, 3, 25), (12, 1, 40), (18, 1, 4000)],
    reports.delay_by_weekday: [
        (0, "Mon", 2, 60),
        (1, "Tue", 2, 25),
        (5, "Sat", 2, 2020),
    ],
    reports.delay_by_weather: [
        (1, "Sunny", 2, 25),
        (2, "Rainy", 3, 50),
        (3, "Cloudy", 1, 4000),
    ],
    reports.delay_by_route_type: [
        ("Bus", 4, 110 / 3, 2, 1),
        ("Suburban Railway", 2, 2020, 1, 2),
    ],
    reports.delay_outliers: [(4000, "high", 1)],
    reports.dataset_overview: [(6, parse_date("10-06"), parse_date("10-11"), 2, 2, 1)],
    reports.missing_values: [
        ("delay_seconds", 1),
        ("rain", 2),
        ("route_name", 2),
        ("stop_id", 1),
        ("temp", 1),
        ("vehicle_natural_id", 2),
    ],
    prediction.one_hot_features: [
        (0, "rt_Bus", 3),
        (1, "rt_Suburban Railway", 2),
        (2, "wc_Cloudy", 1),
        (3, "wc_Rainy", 2),
        (4, "wc_Sunny", 2),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, schema in TABLES.items():
        table(spark, schema, INPUT_ROWS.get(name)).coalesce(1).write.parquet(
            f"{root}/{name}.parquet"
        )
    return str(root)


@pytest.mark.parametrize("query", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, folder, query):
    assert values(query(spark, folder)) == EXPECTED_ROWS[query]


def test_reload_keeps_old_and_new_fact_when_feed_changes_scheduled_time(spark, folder):
    result_df = facts.reload_after_new_feed(spark, folder)
    assert values(result_df, "scheduled_time", "delay_seconds", "action") == [
        (parse_timestamp("10-06 08:00"), 60, "updated"),
        (parse_timestamp("10-07 08:00"), 180, "kept"),
        (parse_timestamp("10-07 08:02"), 60, "inserted"),
        (parse_timestamp("10-07 08:10"), 120, "updated"),
    ]


def test_delay_sections_aggregate_same_events(spark, folder):
    rows = values(delay_sections(Dataset(spark, folder).delay_events()))
    actual = {(section, item): metrics for section, item, *metrics in rows}
    assert len(actual) == 1 + 4 + 3 + 3 + 3 + 2 + 2 + 5
    assert sum(event_count for event_count, _ in actual.values()) == 8 * 6
    assert actual["all", "all"] == [6, 830]
    assert actual["hour_weekday", "8/0"] == [1, None]
    assert actual["part_of_day", "Evening"] == [1, 4000]
    assert actual["route_id", "0050"] == [4, 110 / 3]


def test_features_for_rainy_monday_morning_and_saturday_evening(spark, folder):
    rows = {
        row.event_id: row for row in prediction.feature_table(spark, folder).collect()
    }
    assert sorted(rows) == [0, 2, 3, 4, 5]

    def encode_cyclical(*degrees):
        return [
            trig_fn(math.radians(angle))
            for angle in degrees
            for trig_fn in (math.sin, math.cos)
        ]

    assert rows[0][4:13] == pytest.approx([60, *encode_cyclical(105, 270, 0, 300)])
    assert rows[0][13:] == (10, 0.5, 3, 50, 90, 0, 1, 0.5, [1, 0, 0, 1, 0])
    assert rows[5][4:13] == pytest.approx(
        [1800, *encode_cyclical(270, 180, 1800 / 7, 300)]
    )
    assert rows[5][13:] == (None, 0, 3, 50, 20, 1, 1, 0, [0, 1, 1, 0, 0])
    assert (rows[2].rain, rows[4].is_rush_hour) == (0, 0)
