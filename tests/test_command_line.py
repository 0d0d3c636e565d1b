"""End-to-end CLI tests from JSON and CSV files to reports, using a week of hand-computed results."""

import re
import shutil
from datetime import timedelta

import pytest

from stopclock import schemas
from stopclock.cli import main
from stopclock.operators.dimensions import dim_weather
from stopclock.schemas import STAGING
from stopclock.sources.database import URL_SETTING, Database
from stopclock.sources.layers import Staging, Warehouse
from tests.building import (
    parse_timestamp,
    parse_date,
    table,
    values,
    vehicle_body,
    weather_body,
    write_files,
)

GTFS_NETWORK_FILES = {
    "stops.txt": "stop_id,stop_lat,stop_lon\nsouth,47.5,19.05\nnorth,47.51,19.05\n",
    "routes.txt": "route_id,route_short_name,route_type\n0050,5,3\n3040,4,0\n",
}
GTFS_FEED_FILES = {
    **{
        f"{feed}/{name}": text
        for feed in "ab"
        for name, text in GTFS_NETWORK_FILES.items()
    },
    "a/feed_info.txt": "feed_start_date,feed_end_date\n20251001,20251031\n",
    "a/stop_times.txt": "trip_id,stop_id,arrival_time\n"
    "day,south,08:00:00\nday,north,08:10:00\nowl,south,24:20:00\n",
    "b/feed_info.txt": "feed_start_date,feed_end_date\n20251007,20251130\n",
    "b/stop_times.txt": "arrival_time,stop_id,trip_id\n08:02:00,south,day\n",
}

# Poll time, service date, trip ID and latitude.
VEHICLE_POLLS = [
    (
        "10-06T08:01:00",
        "20251006",
        "AG_day",
        47.5003,
    ),  # superseded by the next poll, which is closer
    ("10-06T08:02:30.6", "20251006", "AG_day", 47.5001),
    ("10-06T08:09:00", "20251006", "AG_day", 47.5104498),  # 49.98 m from the stop
    (
        "10-07T00:25:00",
        "20251006",
        "AG_owl",
        47.5001,
    ),  # after midnight, still uses feed a
    (
        "10-07T08:03:00",
        None,
        "day",
        47.5001,
    ),  # service date derived from the timestamp, so uses feed b
    ("10-08T00:21:00", "20251007", "AG_owl", 47.5001),  # trip is missing from feed b
    ("10-08T08:03:00", "20251008", "AG_day", 47.5001),  # no matching weather reading
    ("10-09T08:03:00", "20251009", "AG_day", 47.50045),  # 50.01 m from the stop
    (
        "09-30T08:00:00",
        "20250930",
        "AG_day",
        47.5001,
    ),  # before the earliest feed start date
    ("10-06T08:05:00", "20251006", "AG_day", 0),
]

# Poll time, condition, cloudiness and rain.
WEATHER_READINGS = [
    ("10-06T08:01:00", "Rain", 90, 0.4),
    ("10-06T08:09:00", "Clear", 0, 0),
    ("10-07T00:25:00", "Clear", 19, 0),
    ("10-07T08:03:00", "Clouds", 20, 0),
]

EXPECTED_MART_ROWS = [
    (-60, "0050", "north", "AG_V1", "Morning", "Rainy"),
    (60, "0050", "south", "AG_V1", "Morning", "Cloudy"),
    (151, "0050", "south", "AG_V1", "Morning", "Rainy"),
    (300, "3040", "south", "AG_V1", "Night", "Sunny"),
]


def build_raw_file_path(source, poll_time):
    return f"raw/{source}/2025-{poll_time[:5]}/{source}_{poll_time[6:14].replace(':', '-')}.json"


def build_raw_files():
    files = {f"raw/timetables/{name}": text for name, text in GTFS_FEED_FILES.items()}
    for poll_time, service_date, trip_id, lat in VEHICLE_POLLS:
        vehicle = {
            "vehicleId": "AG_V1",
            "tripId": trip_id,
            "routeId": "AG_3040" if "owl" in trip_id else "AG_0050",
            "location": {"lat": lat, "lon": 19.05},
            "serviceDate": service_date,
        }
        files[build_raw_file_path("vehicles", poll_time)] = vehicle_body(
            f"2025-{poll_time}+02:00", [vehicle]
        )
    for poll_time, condition, clouds, rain in WEATHER_READINGS:
        reading = dict(
            weather=[{"main": condition}], clouds={"all": clouds}, rain={"1h": rain}
        )
        files[build_raw_file_path("weather", poll_time)] = weather_body(
            f"2025-{poll_time}+02:00", **reading
        )
    # Add a deliberately truncated file that sorts last.
    return files | {
        build_raw_file_path("vehicles", "10-10T00:00:00"): '{"metadata": {"time'
    }


def run(home, *args):
    return main(["--home", str(home), *map(str, args)])


def read_mart_rows(spark, warehouse_path):
    columns = (
        "route_id",
        "stop_id",
        "vehicle_natural_id",
        "part_of_day",
        "weather_category",
    )
    return values(
        Warehouse(spark, str(warehouse_path)).analytics_master(),
        "delay_seconds",
        *columns,
    )


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    home_dir = tmp_path_factory.mktemp("home")
    write_files(home_dir, build_raw_files())
    assert run(home_dir, "load-timetables") == 0
    assert run(home_dir, "run-elt") == 0
    return home_dir


def test_nightly_elt_produces_expected_facts(spark, home):
    staging = Staging(spark, f"{home}/staging")
    assert staging.vehicles.read().filter("created_at IS NOT NULL").count() == len(
        VEHICLE_POLLS
    )
    assert values(staging.rejected.read(), "reason") == ["unreadable"]
    assert read_mart_rows(spark, home / "warehouse") == EXPECTED_MART_ROWS
    assert run(home, "check-integrity") == 0


def test_elt_is_idempotent(spark, home, capsys):
    warehouse = Warehouse(spark, f"{home}/warehouse")
    tables = (
        warehouse.facts,
        warehouse.dim_vehicle,
        warehouse.dim_weather,
        warehouse.rejected,
    )
    rows_before = [values(stored_table.read()) for stored_table in tables]
    fact_files_before = warehouse.facts.read().inputFiles()
    assert run(home, "load-staging") == run(home, "build-warehouse") == 0
    assert [values(stored_table.read()) for stored_table in tables] == rows_before
    assert warehouse.facts.read().inputFiles() == fact_files_before
    assert spark.read.parquet(f"{home}/staging/stg_vehicles").count() == len(
        VEHICLE_POLLS
    )

    run(home, "superseded")
    superseded_paths = capsys.readouterr().out.split()
    assert any("stg_vehicles" in path for path in superseded_paths)
    assert all(
        "/_superseded/" in path and "fact_vehicle_event" not in path
        for path in superseded_paths
    )


def test_register_catalog_exposes_tables_and_mart_to_other_sessions(spark, home):
    assert run(home, "register-catalog") == run(home, "register-catalog") == 0
    new_session = spark.newSession()
    expected = values(Warehouse(spark, f"{home}/warehouse").analytics_master())
    assert values(new_session.table("stopclock.v_analytics_master")) == expected
    assert values(new_session.table("stopclock.stg_gtfs_stop_times"), "feed_id") == [
        1,
        1,
        1,
        2,
    ]


def test_mart_includes_facts_from_any_year_with_default_settings(spark, tmp_path):
    files_2027 = {
        name: text.replace("2025", "2027") for name, text in build_raw_files().items()
    }
    write_files(tmp_path, files_2027)
    assert run(tmp_path, "load-timetables") == run(tmp_path, "run-elt") == 0
    assert read_mart_rows(spark, tmp_path / "warehouse") == EXPECTED_MART_ROWS
    minutes = values(
        Warehouse(spark, f"{tmp_path}/warehouse").resolved_facts(), "time_minute"
    )
    assert {minute.year for minute in minutes} == {2027}


def test_stream_applies_late_arriving_feeds(spark, tmp_path, capsys):
    write_files(tmp_path, build_raw_files())
    for command in ("stream-elt", "load-timetables", "stream-elt"):
        assert run(tmp_path, command) == 0
    assert read_mart_rows(spark, tmp_path / "warehouse") == EXPECTED_MART_ROWS
    rejected_table = Warehouse(spark, f"{tmp_path}/warehouse").rejected
    assert values(rejected_table.read(), "reason") == ["no_weather"]

    updated_stop_times = GTFS_FEED_FILES["b/stop_times.txt"].replace(
        "08:02:00", "08:02:50"
    )
    write_files(tmp_path, {"raw/timetables/b/stop_times.txt": updated_stop_times})
    expected = sorted(
        [*EXPECTED_MART_ROWS, (10, "0050", "south", "AG_V1", "Morning", "Cloudy")]
    )
    for commands in (("load-timetables", "stream-elt"), ("run-elt", "stream-elt")):
        assert [run(tmp_path, command) for command in commands] == [0, 0]
        assert read_mart_rows(spark, tmp_path / "warehouse") == expected
        run(tmp_path, "sql", "SELECT count(*) AS n FROM stg_vehicles")
        assert f"|{len(VEHICLE_POLLS)} |" in capsys.readouterr().out


def test_report_and_sql_commands_query_mart(home, capsys):
    assert run(home, "export-csv") == run(home, "analyse") == 0
    stdout = capsys.readouterr().out
    assert stdout.index("4 (3040)|1     |300.0") < stdout.index("5 (0050)|3     |50.33")
    run(home, "sql", "SELECT sum(delay_seconds) FROM v_analytics_master")
    assert "451" in capsys.readouterr().out


def test_stream_matches_batch_and_loads_rejected_fact_after_backfill(
    spark, home, tmp_path
):
    write_files(tmp_path, build_raw_files())
    shutil.copytree(home / "staging", tmp_path / "staging")
    assert run(tmp_path, "stream-elt") == 0
    assert read_mart_rows(spark, tmp_path / "warehouse") == EXPECTED_MART_ROWS

    history_path = tmp_path / "history"
    reading = {"dt": 1_759_903_200, "clouds": {"all": 5.0}}
    table(
        spark, schemas.WEATHER_HISTORY, [(parse_date("10-08"), [reading])]
    ).write.parquet(str(history_path))
    assert (
        run(
            tmp_path,
            "backfill-weather",
            "recent",
            history_path,
            "--as-of",
            "2025-10-07",
        )
        == 1
    )
    assert run(tmp_path, "backfill-weather", "all", history_path) == 0
    assert run(tmp_path, "stream-elt") == 0
    recovered_row = (60, "0050", "south", "AG_V1", "Morning", "Sunny")
    assert read_mart_rows(spark, tmp_path / "warehouse") == sorted(
        [*EXPECTED_MART_ROWS, recovered_row]
    )


def test_polls_are_archived_and_counted(spark, tmp_path, capsys):
    polls = [
        (parse_timestamp("10-06 08:00"), '{"list": []}'),
        (parse_timestamp("10-07 08:00"), '{"list": []}'),
    ]
    table(spark, schemas.POLLS, polls).write.parquet(f"{tmp_path}/polls")
    assert (
        run(tmp_path, "archive-polls", tmp_path / "polls")
        == run(tmp_path, "archive-stats")
        == 0
    )
    assert re.search(r"\| +2\| +\d+\| +0.0\| +2\|", capsys.readouterr().out)


def test_model_trained_on_imported_history_scores_later_events(
    spark, home, tmp_path, capsys
):
    timestamps = [
        parse_timestamp("09-01 00:00") + timedelta(hours=3 * step)
        for step in range(240)
    ]
    history_rows = [
        (i, "day", "south", ts, "0050", "gone", ts, ts.hour * 10)
        for i, ts in enumerate(timestamps)
    ]
    table(spark, schemas.FACT_HISTORY, history_rows).write.parquet(
        f"{tmp_path}/history"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.upsert_weather(
        dim_weather(table(spark, STAGING["stg_weather"], list(zip(timestamps))))
    )
    warehouse.upsert_routes(Warehouse(spark, f"{home}/warehouse").dim_route.read())
    write_files(tmp_path, {"short.toml": "sequence_steps = 2"})

    assert run(tmp_path, "import-facts", tmp_path / "history") == 0
    assert run(tmp_path, "check-integrity") == 1
    assert (
        run(tmp_path, "--settings", tmp_path / "short.toml", "train", "--curves") == 0
    )
    assert re.search(r"learned\| +14\|", capsys.readouterr().out)
    assert run(tmp_path, "score", "2025-09-21") == 0
    assert re.search(r"samples +\| 78 ", capsys.readouterr().out)


def test_staging_is_copied_to_database_and_feeds_are_retired(spark, home, tmp_path):
    shutil.copytree(home / "staging", tmp_path / "staging")
    database = Database.embedded(spark)
    spark.conf.set(URL_SETTING, database.url)
    try:
        assert run(tmp_path, "copy-to-database") == 0
    finally:
        spark.conf.unset(URL_SETTING)
    assert database.read(spark, "stg_weather").count() == len(WEATHER_READINGS)

    assert run(tmp_path, "retire-feeds", "2025-11-01") == 0
    assert values(
        Staging(spark, f"{tmp_path}/staging").feeds.read(), "feed_version"
    ) == ["b"]
    assert values(
        spark.read.parquet(f"{tmp_path}/staging/stg_gtfs_stops"), "feed_id"
    ) == [2, 2]
