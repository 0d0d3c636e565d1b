"""Tests for column expressions, covering edge cases and parity with Python implementations."""

import csv
import io
import random
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pandas as pd
import pytest
from pyspark.sql.functions import lit, transform, unix_seconds, when

from stopclock.functions import clock, geo, labels, numeric, text
from stopclock.settings import Settings
from tests.building import parse_timestamp, evaluate, parse_date, table

TIMEZONE = "Europe/Budapest"


def assert_expression_results(spark, expression, input_type, cases):
    assert dict(zip(cases, evaluate(spark, expression, input_type, cases))) == cases


def nearest_hour(moment):
    return clock.epoch_hour_to_timestamp(clock.nearest_epoch_hour(moment))


def test_nearest_hour_rounds_half_to_even(spark):
    cases = {
        parse_timestamp("10-06 10:30:00"): parse_timestamp("10-06 10:00"),
        parse_timestamp("10-06 10:30:00.000001"): parse_timestamp("10-06 11:00"),
        parse_timestamp("10-06 11:29:59.999999"): parse_timestamp("10-06 11:00"),
        parse_timestamp("10-06 11:30:00"): parse_timestamp("10-06 12:00"),
        parse_timestamp("10-06 23:30:00"): parse_timestamp("10-07 00:00"),
        parse_timestamp("03-09 02:10:00"): parse_timestamp("03-09 02:00"),
        None: None,
    }
    assert_expression_results(spark, nearest_hour, "timestamp_ntz", cases)


def test_hour_rounding_and_minute_flooring_match_pandas_at_microsecond_precision(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1900, 1, 1)
        + timedelta(minutes=30 * rng.randrange(5_000_000), microseconds=offset)
        for offset in (-1, 0, 1) * 500
    ]
    index = pd.DatetimeIndex(timestamps)

    def floor_to_minute(moment):
        return clock.epoch_minute_to_timestamp(clock.epoch_minute(moment))

    assert evaluate(spark, nearest_hour, "timestamp_ntz", timestamps) == list(
        index.round("h")
    )
    assert evaluate(spark, floor_to_minute, "timestamp_ntz", timestamps) == list(
        index.floor("min")
    )


def test_iso_timestamps_are_parsed_to_local_time(spark):
    cases = {
        "2025-10-26T00:30:00Z": parse_timestamp("10-26 02:30"),
        "2025-10-26T01:30:00+00:00": parse_timestamp("10-26 02:30"),
        "2025-10-06T08:02:30.600000+02:00": parse_timestamp("10-06 08:02:30.6"),
        "2025-10-06T01:00:00-0500": parse_timestamp("10-06 08:00"),
        "2025-10-06T06:00Z": parse_timestamp("10-06 08:00"),
        "2025-10-06T08:00+02": parse_timestamp("10-06 08:00"),
        "20251006T060000Z": parse_timestamp("10-06 08:00"),
        "2025-07-01 10:00:00,1234567": parse_timestamp("07-01 10:00:00.123456"),
        "2025-03-30T02:30:00": parse_timestamp("03-30 02:30"),
        "2025-03-09T02:30:00+01:00": parse_timestamp("03-09 02:30"),
    }
    invalid_inputs = [
        "2025-02-30T10:00:00",
        "2025-10-06T25:00:00",
        "2025-10-06",
        "2025",
        "now",
    ]
    cases |= dict.fromkeys([*invalid_inputs, "", None])
    assert_expression_results(
        spark, lambda col: clock.parse_local_time(col, TIMEZONE), "string", cases
    )


def test_ambiguous_and_nonexistent_times_use_offset_before_dst_transition(spark):
    timestamps = ["2025-10-26T02:30:00", "2025-03-30T02:30:00", "2025-10-26T03:00:00.9"]
    zone = ZoneInfo(TIMEZONE)
    cases = {
        ts: int(datetime.fromisoformat(ts).replace(tzinfo=zone).timestamp())
        for ts in timestamps
    }
    assert_expression_results(
        spark,
        lambda col: unix_seconds(clock.parse_instant(col, TIMEZONE)),
        "string",
        cases,
    )


def test_compact_date_requires_valid_yyyymmdd(spark):
    invalid_inputs = [
        "2025106",
        "",
        "20251399",
        "20250229",
        "2025-1-6",
        " 20251006",
        "00000101",
        None,
    ]
    cases = {"20251006": parse_date("10-06"), **dict.fromkeys(invalid_inputs)}
    assert_expression_results(spark, clock.compact_date, "string", cases)


def test_gtfs_times_can_exceed_24_hours(spark):
    def parse_gtfs_seconds(col):
        return when(clock.is_gtfs_time(col), clock.gtfs_time_to_seconds(col))

    cases = {
        "8:05:00": 29_100,
        " 24:00:00 ": 86_400,
        "49:10:07": 177_007,
        "100:00:00": 360_000,
    }
    cases |= dict.fromkeys(
        ["", "08:05", "--:--:--", "8:5:00", "1000:00:00", "8:05:00\n", None]
    )
    assert_expression_results(spark, parse_gtfs_seconds, "string", cases)


def test_delay_seconds_rounds_half_away_from_zero_and_returns_null_on_overflow(spark):
    cases = {
        parse_timestamp("10-06 08:00:02.5"): 3,
        parse_timestamp("10-06 08:00:02.499999"): 2,
        parse_timestamp("10-06 07:59:57.5"): -3,
        parse_timestamp("11-03 08:00"): 28 * 86_400,
        datetime(2200, 1, 1): None,
        None: None,
    }
    scheduled = clock.timestamp_ntz_lit(parse_timestamp("10-06 08:00"))
    assert_expression_results(
        spark,
        lambda actual: clock.delay_seconds(actual, scheduled),
        "timestamp_ntz",
        cases,
    )


def test_haversine_uses_6367_km_earth_radius(spark):
    def distance_from_south_stop(lat):
        return geo.haversine_m(lat, lit(19.05), lit(47.5), lit(19.05))

    distances = evaluate(
        spark, distance_from_south_stop, "double", [47.5, 47.5003, 47.5004498, 47.50045]
    )
    assert distances == pytest.approx([0, 33.338, 49.984, 50.006], abs=1e-3)


def test_strip_agency_prefix_removes_only_first_prefix(spark):
    cases = {"A_1_2": "1_2", "12": "12", "A_": "", "_é": "é", None: None}
    assert_expression_results(spark, text.strip_agency_prefix, "string", cases)


def test_parent_folder(spark):
    cases = {
        "c/2025-10-06/a.json": "2025-10-06",
        "d/a": "d",
        "a.json": None,
        "/a.json": None,
    }
    assert_expression_results(spark, text.parent_folder, "string", cases)


def test_numeric_casts_accept_only_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["n/a", "?", "", "NaN", "Infinity", "inf", "5d", "true", "1,5", None]
    )
    assert_expression_results(
        spark,
        text.to_double,
        "string",
        {"1.5": 1.5, " -2 ": -2, "1e3": 1000, "4.": 4, **invalid_cases},
    )
    assert_expression_results(
        spark,
        text.to_rounded_int,
        "string",
        {"2.5": 3, "-2.5": -3, "1e30": None, **invalid_cases},
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip_through_python_csv_writer(spark, quoting):
    rng = random.Random(2)
    records = [
        [
            "".join(rng.choices('a," \\ő#', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(500)
    ]
    records.append(['x,"' * 50_000, "NA"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)

    def parse_fields(line):
        return transform(text.split_csv(line), text.unquote)

    actual = evaluate(spark, parse_fields, "string", buffer.getvalue().splitlines())
    assert actual == [[field or None for field in record] for record in records]


def test_codes_map_to_labels(spark):
    route_types = {
        0: "Tram",
        11: "Trolleybus",
        109: "Suburban Railway",
        7: "Other",
        None: "Other",
    }
    assert_expression_results(spark, labels.route_type_label, "int", route_types)
    location_types = {None: "Stop", 2: "Entrance/Exit", 9: "Unknown"}
    assert_expression_results(spark, labels.location_type_label, "int", location_types)
    parts_of_day = (
        ["Night"] * 5
        + ["Morning"] * 7
        + ["Afternoon"] * 5
        + ["Evening"] * 4
        + ["Night"] * 3
    )
    assert_expression_results(
        spark, labels.part_of_day, "int", dict(enumerate(parts_of_day))
    )


def test_weather_categories(spark):
    cases = {
        (0.0, "DRIZZLE", 0): "Rainy",
        (None, "light rain", None): "Rainy",
        (0.1, "Clear", 0): "Rainy",
        (0.0, "Snow", 19): "Sunny",
        (0.0, "Clear", 20): "Cloudy",
        (None, None, None): "Cloudy",
    }
    weather_df = table(
        spark, {"rain": "double", "condition": "string", "clouds": "int"}, list(cases)
    )
    result_df = weather_df.select(
        labels.weather_category(
            weather_df.rain, weather_df.condition, weather_df.clouds
        )
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())


def test_clip_preserves_nulls(spark):
    cases = {-5000: -1800, 1801: 1800, 7: 7, None: None}
    assert_expression_results(
        spark, lambda delay: numeric.clip(delay, 1800), "int", cases
    )


def test_settings_are_read_from_toml_and_validated():
    settings = Settings.from_toml('zone = "Europe/Vienna"\noffice_hours = [8, 16]')
    assert settings == Settings(zone="Europe/Vienna", office_hours=(8, 16))
    with pytest.raises(TypeError):
        Settings.from_toml("radius = 50")
    with pytest.raises(ValueError, match="arrival_radius_m"):
        Settings(arrival_radius_m=0)
