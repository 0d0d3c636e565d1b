"""Tests for the on-disk poll archives and the weather backfill."""

import json
from datetime import datetime

import pytest
from stopclock.operators.snapshots import archive_stats, stage_vehicles, stage_weather
from stopclock.operators.weather import backfill_summary
from stopclock.plans.weather import backfill_weather
from stopclock.schemas import POLLS, WEATHER_HISTORY
from stopclock.sources.archive import Archive
from tests.building import (
    parse_timestamp,
    parse_date,
    table,
    values,
    vehicle_body,
    write_files,
)

NOON_EPOCH_SECONDS = int(
    datetime.fromisoformat("2025-10-06T12:00:00+02:00").timestamp()
)


@pytest.fixture
def vehicles(spark, tmp_path):
    return Archive(spark, str(tmp_path / "raw ő+1" / "vehicles"))


@pytest.fixture
def weather(spark, tmp_path):
    return Archive(spark, str(tmp_path / "weather"))


def create_polls_df(spark, *poll_times):
    payload = json.dumps(
        {"list": [{"label": "Hűvösvölgy"}]}, ensure_ascii=False, indent=1
    )
    failed_poll = (parse_timestamp("01-01 00:00"), None)
    return table(
        spark,
        POLLS,
        [*((parse_timestamp(time), payload) for time in poll_times), failed_poll],
    )


def create_weather_history_df(spark, *readings):
    return table(
        spark,
        WEATHER_HISTORY,
        [(parse_date("10-06"), list(readings)), (parse_date("10-07"), None)],
    )


def make_weather_reading(offset_seconds, temp, **extra_fields):
    return {
        "dt": None if offset_seconds is None else NOON_EPOCH_SECONDS + offset_seconds,
        "main": {"temp": temp},
        **extra_fields,
    }


def write_vehicle_files(archive, *poll_times):
    timestamps = [f"2025-{time.replace(' ', 'T')}+02:00" for time in poll_times]
    paths = [
        f"{timestamp[:10]}/vehicles_{timestamp[11:19].replace(':', '-')}.json"
        for timestamp in timestamps
    ]
    write_files(archive.root, dict(zip(paths, map(vehicle_body, timestamps))))


def test_documents_have_relative_paths_and_full_contents(vehicles):
    files = {
        "c 1+%/2025-10-06/vehicles_ő.json": '{\n"a": 1\n}\n',
        "loose.json.tmp": "{",
    }
    write_files(vehicles.root, files)
    assert dict(values(vehicles.documents())) == files
    assert values(vehicles.documents(["2025-10-06"]), "path") == list(files)[:1]


def test_backfill_uses_nearest_same_day_reading(spark, vehicles, weather):
    poll_times = ["10:59:59", "11:00:00", "12:30:00", "12:31:00", "13:00:00"]
    write_vehicle_files(
        vehicles,
        *(f"10-06 {time}" for time in poll_times),
        "10-07 00:00:00",
        "10-08 12:00:00",
    )
    # Simulate a corrupt weather file.
    write_files(weather.root, {"2025-10-06/weather_13-00-00.json": "<html>"})
    late_evening_reading = make_weather_reading(12 * 3600 - 60, 4.0)
    history_df = create_weather_history_df(
        spark,
        make_weather_reading(None, 0.0),
        make_weather_reading(3600, 1.0),
        make_weather_reading(0, 2.0),
        late_evening_reading,
    )

    report = backfill_weather(vehicles, weather, history_df)

    outcomes = values(report.outcomes, "path", "status", "gap_seconds", "temp")
    assert [row[1:] for row in outcomes] == [
        ("failed", None, None),
        ("collected", 3600, 2.0),
        ("collected", 1800, 1.0),
        ("collected", 1740, 1.0),
        ("present", None, None),
        ("failed", None, None),
        ("failed", None, None),
    ]
    assert (report.present, report.collected, report.failed, report.run_failed) == (
        1,
        3,
        3,
        False,
    )
    assert values(backfill_summary(report.outcomes, history_df)) == [
        (parse_date("10-06"), 5, 1, 3, 1, True, 3600),
        (parse_date("10-07"), 1, 0, 0, 1, False, None),
        (parse_date("10-08"), 1, 0, 0, 1, False, None),
    ]


def test_backfilled_documents_are_staged_like_polled_documents(
    spark, vehicles, weather
):
    write_vehicle_files(vehicles, "10-06 12:00:00", "10-06 14:00:00", "10-06 16:00:00")
    history_df = create_weather_history_df(
        spark,
        make_weather_reading(0, 1.5, rain='{"1h": 0.4}', weather=[{"main": "Eső"}]),
        make_weather_reading(7200, None, rain='{"1h": null}'),
        make_weather_reading(14400, 3.0),
    )
    backfill_weather(vehicles, weather, history_df)
    rerun_report = backfill_weather(vehicles, weather, history_df)
    assert (rerun_report.present, rerun_report.collected, rerun_report.run_failed) == (
        3,
        0,
        False,
    )
    staged_df = stage_weather(weather.documents())
    assert values(staged_df, "timestamp", "temp", "rain", "weather_main") == [
        (parse_timestamp("10-06 12:00"), 1.5, 0.4, "Eső"),
        (parse_timestamp("10-06 14:00"), None, None, None),
        (parse_timestamp("10-06 16:00"), 3.0, 0.0, None),
    ]


def test_recent_backfill_scans_only_folders_in_lookback_window(
    spark, vehicles, weather
):
    write_vehicle_files(
        vehicles, "10-06 12:00:00", "10-07 12:00:00", "10-08 12:00:00", "10-09 12:00:00"
    )
    # Deliberately invalid gzip, so the backfill would fail if it opened this file.
    write_files(vehicles.root, {"2025-10-06/unopened.json.gz": "plain"})
    assert vehicles.documents(["2025-10-07"]).count() == 1
    history_df = create_weather_history_df(spark, make_weather_reading(0, 1.0))
    report = backfill_weather(
        vehicles, weather, history_df, days_back=1, as_of=parse_date("10-08")
    )
    assert values(report.outcomes, "local_date") == [
        parse_date("10-07"),
        parse_date("10-08"),
    ]
    assert report.run_failed
    assert weather.documents().isEmpty()
