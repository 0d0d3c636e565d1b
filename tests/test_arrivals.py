"""Tests for matching vehicle positions to stops and loading arrivals into the fact table."""

import math
import random
from datetime import date, timedelta

import pytest

from stopclock.operators import arrivals, dimensions, funnel, proximity
from stopclock.plans.mart import check_integrity, read_tables
from stopclock.plans.warehouse import WarehouseReport, build_warehouse
from stopclock.schemas import (
    ARRIVAL_KEY,
    FACT_HISTORY,
    FEEDS,
    POSITIONS,
    STAGING,
    WEATHER,
)
from stopclock.settings import Settings
from stopclock.sources.layers import Warehouse
from tests.building import (
    parse_timestamp,
    parse_date,
    position,
    table,
    timetables,
    values,
)


def create_clean_observations_df(spark, *positions):
    return arrivals.clean_observations(table(spark, POSITIONS, positions))


def great_circle_distance_metres(lat1, lon1, lat2, lon2):
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6_367_000
        * math.asin(
            math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2
        )
    )


def test_clean_observations_requires_coordinates_trip_and_route(spark):
    time = "10-07 00:25"
    clean_df = create_clean_observations_df(
        spark,
        position(time, 47.5, "A_1_2", route_id="", service_date=parse_date("10-06")),
        position(time, 47.5, "A_"),
        position(None, 47.5, "12"),
        *(position(time, lat) for lat in (0.0, None)),
        *(position(time, 47.5, trip_id) for trip_id in ("", None)),
        position(time, 47.5, route_id=None),
        position(time, 47.5, lon=0.0),
    )
    assert values(clean_df, "trip_id", "route_id", "service_date") == [
        ("", "0050", parse_date("10-07")),
        ("12", "0050", None),
        ("1_2", "", parse_date("10-06")),
    ]


def test_feed_coverage_selects_latest_loaded_feed_valid_on_each_date(spark):
    feeds = [
        (
            1,
            "late",
            parse_date("10-07"),
            parse_date("10-07"),
            parse_timestamp("10-05 00:00"),
        ),
        (
            2,
            "early",
            parse_date("10-06"),
            parse_date("10-08"),
            parse_timestamp("10-01 00:00"),
        ),
        (
            3,
            "tied",
            parse_date("10-08"),
            parse_date("10-08"),
            parse_timestamp("10-01 00:00"),
        ),
        (
            4,
            "reversed",
            parse_date("10-31"),
            parse_date("10-01"),
            parse_timestamp("10-09 00:00"),
        ),
    ]
    times = [None, *(f"10-0{day} 08:00" for day in (6, 7, 7, 8, 9))]
    observations_df = create_clean_observations_df(
        spark, *(position(time, 47.5) for time in times)
    )
    coverage_df = arrivals.feed_coverage(observations_df, table(spark, FEEDS, feeds))
    assert values(coverage_df.dropna()) == [
        (parse_date("10-06"), 2, "early", 1, 1),
        (parse_date("10-07"), 1, "late", 2, 2),
        (parse_date("10-08"), 3, "tied", 2, 1),
    ]
    assert values(arrivals.uncovered_summary(coverage_df)) == [
        (2, 1, 1, parse_date("10-09"), parse_date("10-09"))
    ]


def test_open_ended_feed_is_resolved_only_for_observed_dates(spark):
    open_ended_feeds = [
        (
            feed_id,
            str(feed_id),
            parse_date("01-01"),
            date.max,
            parse_timestamp("01-01 00:00"),
        )
        for feed_id in range(3)
    ]
    schedule = timetables(spark)._replace(feeds=table(spark, FEEDS, open_ended_feeds))
    active_schedule = arrivals.in_force(
        create_clean_observations_df(spark, position("10-06 08:00", 47.5)), schedule
    )
    assert values(active_schedule.calendar) == [(parse_date("10-06"), 2)]
    assert active_schedule.stop_times.isEmpty()


def test_skewed_trip_is_distributed_across_join_keys(spark):
    trip_ids = ["day" if i % 3 == 0 else f"t{i % 50}" for i in range(3000)]
    times = (f"10-06 08:{i // 60:02d}:{i % 60:02d}" for i in range(3000))
    observations_df = create_clean_observations_df(
        spark,
        *(position(time, 47.5001, trip_id) for time, trip_id in zip(times, trip_ids)),
    )
    schedule = timetables(
        spark, [(trip_id, "08:00:00", "south") for trip_id in trip_ids]
    )

    proximity_join = proximity.ProximityJoin(
        arrivals.in_force(observations_df, schedule).busy_trips, 0.001
    )
    keyed_df = proximity_join.place(observations_df.selectExpr("*", "1L AS feed_id"))
    assert max(values(keyed_df.groupBy("meeting").count(), "count")) < 3000 / 7
    actual = values(
        arrivals.compute_stop_arrivals(observations_df, schedule),
        "trip_id",
        "delay_seconds",
    )
    assert actual == sorted(
        (trip_id, trip_ids.index(trip_id)) for trip_id in set(trip_ids)
    )
    assert arrivals.find_stop_detections(observations_df, schedule).count() == 3000


def test_position_matches_both_loop_visits_and_skips_invalid_stop_times(spark):
    arrival_times = ["08:00:00", " 8:40:00", "on request", None]
    loop_schedule = timetables(
        spark, [("day", time, "south") for time in arrival_times]
    )
    arrivals_df = arrivals.compute_stop_arrivals(
        create_clean_observations_df(spark, position("10-06 08:01", 47.5001)),
        loop_schedule,
    )
    assert values(arrivals_df, "delay_seconds") == [-2340, 60]


def test_distance_ties_are_broken_by_timestamp_then_vehicle_id(spark):
    common_fields = {"service_date": parse_date("10-06")}
    observations_df = create_clean_observations_df(
        spark,
        position(None, 47.5001, vehicle_id="A", **common_fields),
        position("10-06 08:02", 47.5001, vehicle_id="A"),
        position("10-06 08:01", 47.5001, vehicle_id=None),
        position("10-06 08:01", 47.5001, vehicle_id="B"),
        position("10-06 08:00", 47.5002, vehicle_id="A"),
    )
    arrivals_df = arrivals.compute_stop_arrivals(observations_df, timetables(spark))
    assert values(arrivals_df, "vehicle_id", "delay_seconds") == [("B", 60)]


@pytest.mark.parametrize(
    ("latitude", "radius"), [(47.5, 50), (-0.01, 50), (-70.0, 30), (-84.0, 400)]
)
def test_stop_arrivals_match_brute_force(spark, latitude, radius):
    rng = random.Random(4)
    stops = [
        (f"s{i}", latitude + i * 0.0007, 19 + rng.uniform(0, 0.002)) for i in range(80)
    ]
    stops += [
        stops[0],
        ("nowhere", None, None),
        ("far", math.inf, 1.0),
        ("void", math.nan, 1.0),
    ]
    stop_times = [
        (rng.choice("ab"), rng.randrange(20, 30), rng.choice(stops)[0])
        for _ in range(120)
    ]
    positions = []
    for second in range(600):
        _, lat, lon = rng.choice(stops[:80])
        position_fields = {
            "lon": lon + rng.gauss(0, 0.0005),
            "service_date": parse_date("10-06"),
        }
        time = f"10-06 20:{second // 60:02d}:{second % 60:02d}"
        positions.append(
            position(
                time, lat + rng.gauss(0, 0.0005), rng.choice("abc"), **position_fields
            )
        )
    positions += [*positions[:50], position("10-06 20:00", math.nan, "a")]

    candidate_pairs = sorted(
        (
            great_circle_distance_metres(
                observation["lat"], observation["lon"], lat, lon
            ),
            observation["timestamp"],
            trip_id,
            stop_id,
            hour,
        )
        for trip_id, hour, stop_id in stop_times
        for candidate_stop_id, lat, lon in stops
        if candidate_stop_id == stop_id and lat is not None
        for observation in positions
        if observation["trip_id"] == trip_id
        and abs(observation["lat"] - lat) < 0.002
        and abs(observation["lon"] - lon) < 0.003
    )
    expected_arrivals = {}
    for distance, time, trip_id, stop_id, hour in candidate_pairs:
        if distance < radius:
            expected_arrivals.setdefault(
                (
                    trip_id,
                    stop_id,
                    parse_timestamp("10-06 00:00") + timedelta(hours=hour),
                ),
                time,
            )

    inputs = (
        create_clean_observations_df(spark, *positions),
        timetables(
            spark,
            [
                (trip_id, f"{hour}:00:00", stop_id)
                for trip_id, hour, stop_id in stop_times
            ],
            stops,
        ),
        Settings(arrival_radius_m=radius),
    )
    distances = values(arrivals.find_stop_candidates(*inputs), "distance_m")
    assert distances == pytest.approx([pair[0] for pair in candidate_pairs], abs=1e-6)
    actual = values(
        arrivals.compute_stop_arrivals(*inputs), *ARRIVAL_KEY, "actual_time"
    )
    assert len(actual) > 50
    assert actual == sorted((*key, time) for key, time in expected_arrivals.items())


def test_load_funnel_counts_rows_at_each_stage(spark):
    schedule = timetables(
        spark, [("day", time, "south") for time in ("08:00:00", "08:00:00", "?")]
    )
    positions = [
        position("10-06 08:01", 47.5001),
        position("10-06 08:02", 47.501),
        position("10-07 08:01", 47.5001, route_id="AG_unknown"),
        position("10-07 08:02", 47.5002),
        position("10-08 08:01", 47.5001),
        position(None, 47.5001),
        position("10-06 08:01", 0.0),
    ]
    weather_df = table(
        spark,
        WEATHER,
        [(parse_timestamp("10-06 08:00"),), (parse_timestamp("10-07 08:00"),)],
    )
    dimension_dfs = dimensions.dim_weather(weather_df), dimensions.dim_route(
        schedule.routes, schedule.feeds
    )
    for rows, expected_counts in (
        (positions, [7, 6, 5, 15, 12, 8, 3, 2, 1]),
        ([], [0] * 9),
    ):
        funnel_df = funnel.compute_load_funnel(
            table(spark, POSITIONS, rows), schedule, *dimension_dfs
        )
        assert values(funnel_df) == list(
            zip(range(1, 10), funnel.STAGES, expected_counts)
        )


def test_rerun_upserts_facts_and_preserves_ids(spark, warehouse):
    def load_warehouse(positions, weather_days):
        weather_df = table(
            spark, WEATHER, [(parse_timestamp(f"{day} 08:00"),) for day in weather_days]
        )
        positions_df = table(spark, POSITIONS, positions)
        return build_warehouse(positions_df, weather_df, timetables(spark), warehouse)

    initial_positions = [
        position("10-06 08:01", 47.5002),
        position("10-07 08:02", 47.5002, vehicle_id=None),
        position("10-08 08:03", 47.5002, route_id="AG_unknown"),
        position(None, 47.5002),
    ]
    assert load_warehouse(initial_positions, ["10-06", "10-08"]) == WarehouseReport(
        4, 1, 1, 1, 1, 0
    )
    assert values(warehouse.rejected.read(), "reason") == [
        "no_weather",
        "unknown_route",
    ]
    (original_id,) = values(warehouse.facts.read(), "id")

    closer_position = position("10-06 08:04:10", 47.5001, vehicle_id="AG_V2")
    assert load_warehouse(
        [*initial_positions, closer_position], ["10-07"]
    ) == WarehouseReport(5, 1, 0, 1, 2, 0)
    facts_df = warehouse.resolved_facts()
    assert values(
        facts_df, "time_minute", "weather_hour", "vehicle_id", "delay_seconds"
    ) == [
        (parse_timestamp("10-06 08:04"), parse_timestamp("10-06 08:00"), "AG_V1", 250),
        (parse_timestamp("10-07 08:02"), parse_timestamp("10-07 08:00"), None, 120),
    ]
    assert values(warehouse.facts.read(), "scheduled_time", "id")[0][1] == original_id
    assert values(warehouse.rejected.read(), "reason") == ["unknown_route"]
    with pytest.raises(ValueError, match="empty fact table"):
        warehouse.import_facts(table(spark, FACT_HISTORY, []))


def test_fact_outside_calendar_is_reported_and_reaches_mart_after_extension(
    spark, warehouse
):
    settings = Settings(start_year=2024, end_year=2024)
    positions_df = table(spark, POSITIONS, [position("10-06 08:01", 47.5)])
    inputs = (
        positions_df,
        table(spark, WEATHER, [(parse_timestamp("10-06 08:00"),)]),
        timetables(spark),
    )
    outdated_warehouse = Warehouse(spark, warehouse.root, settings)
    assert build_warehouse(*inputs, outdated_warehouse).facts_outside_calendar == 1
    assert values(outdated_warehouse.resolved_facts(), "time_minute") == [None]
    assert outdated_warehouse.analytics_master().isEmpty()

    assert build_warehouse(*inputs, warehouse).facts_outside_calendar == 0
    assert values(warehouse.resolved_facts(), "time_minute") == [
        parse_timestamp("10-06 08:01")
    ]
    assert values(warehouse.analytics_master(), "delay_seconds") == [60]


def test_each_integrity_rule_detects_violations(spark, staging, warehouse, tmp_path):
    arrival_key = ("trip", "gone", parse_timestamp("10-06 08:00"))
    fact_rows = [
        (
            1,
            *arrival_key,
            "gone",
            "gone",
            parse_timestamp("10-06 08:00").replace(year=2024),
        ),
        (2, *arrival_key),
    ]
    staging_rows = {
        "gtfs_feeds": [(1, "v"), (2, "v")],
        "stg_gtfs_routes": [
            (1, "5"),
            (1, "5"),
            (1, "5"),
            (2, "5"),
            (1, None),
            (1, None),
        ],
        "stg_gtfs_stops": [(1, "s"), (1, "s"), (9, None)],
        "stg_gtfs_trips": [(9,), (9,)],
    }
    tables = read_tables(staging, warehouse) | {
        "fact_vehicle_event": dimensions.with_dimension_keys(
            table(spark, FACT_HISTORY, fact_rows)
        ),
        **{
            name: table(spark, STAGING[name], rows)
            for name, rows in staging_rows.items()
        },
    }
    violation_counts_df = check_integrity(
        tables, str(tmp_path / "violations"), Settings(start_year=2025)
    )
    assert dict(values(violation_counts_df)) == {
        "fact_route_unknown": 1,
        "fact_stop_unknown": 2,
        "fact_vehicle_unknown": 1,
        "fact_weather_unknown": 1,
        "fact_time_unknown": 1,
        "fact_key_repeated": 1,
        "feed_version_repeated": 1,
        "route_repeated": 2,
        "stop_repeated": 1,
        "route_id_null": 2,
        "stop_id_null": 1,
        "feed_unknown": 3,
    }
