"""Streaming tests that feed input in batches, restarting from the checkpoint before each batch."""

import pytest

from stopclock.operators.snapshots import VEHICLES
from stopclock.schemas import (
    FACT_HISTORY,
    MART,
    POSITIONS,
    WEATHER,
    WEATHER_HISTORY,
    to_ddl,
)
from stopclock.sources.archive import Archive
from stopclock.sources.tables import Table
from stopclock.streaming import aggregates, elt, facts, snapshots
from stopclock.streaming.runner import Progress, await_all_queries
from tests.building import (
    parse_timestamp,
    parse_date,
    position,
    table,
    timetables,
    values,
    vehicle_body,
    weather_body,
    write_files,
)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, input_dir, schema):
        input_dir.mkdir()
        self.spark = spark
        self.path = str(input_dir)
        self.schema = schema
        self.stream = spark.readStream.schema(to_ddl(schema)).parquet(self.path)

    def deliver(self, *rows):
        if rows:
            table(self.spark, self.schema, rows).coalesce(1).write.mode(
                "append"
            ).parquet(self.path)


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def stop_once_before(monkeypatch):
    """Return a function that makes the named table's next load fail just before it is swapped in."""
    tables_to_fail = set()
    original_swap_in = Table._swap_in

    def swap_in_or_fail(target_table, *args):
        if target_table.name in tables_to_fail:
            tables_to_fail.remove(target_table.name)
            raise InterruptedError("stopped by the test")
        original_swap_in(target_table, *args)

    monkeypatch.setattr(Table, "_swap_in", swap_in_or_fail)
    return tables_to_fail.add


def test_each_input_file_is_staged_or_rejected_exactly_once(spark, tmp_path, progress):
    archive = Archive(spark, str(tmp_path / "archive"))
    staging = snapshots.StreamedStaging(spark, str(tmp_path / "staging"))
    body = vehicle_body("2025-10-06T08:00:00", [{"vehicleId": "a"}, {"vehicleId": "b"}])
    # The second file is deliberately truncated.
    for files in (
        {"d/1.json": body, "d/2.json": body[:20]},
        {"d/0_copy.json": body},
        {},
    ):
        write_files(archive.root, files)
        await_all_queries(
            *staging.start(archive.stream(files_per_batch=1), VEHICLES, progress)
        )
    assert (
        values(staging.read(VEHICLES), "path")
        == ["d/0_copy.json"] * 2 + ["d/1.json"] * 2
    )
    assert values(staging.rejected(VEHICLES)) == [
        ("vehicles", "d/2.json", "unreadable", body[:20])
    ]


def test_replayed_backfill_writes_each_document_once(
    spark, tmp_path, progress, stop_once_before
):
    vehicle_archive, weather_archive = (
        Archive(spark, str(tmp_path / name)) for name in ("vehicles", "weather")
    )
    outcomes = snapshots.backfill_outcomes(spark, str(tmp_path / "outcomes"))
    history_df = table(
        spark, WEATHER_HISTORY, [(parse_date("10-06"), [{"dt": 1_759_730_400}])]
    )

    def ingest_snapshot(name, timestamp):
        write_files(
            vehicle_archive.root, {f"d/vehicles_{name}.json": vehicle_body(timestamp)}
        )
        inputs = vehicle_archive.stream(), weather_archive, history_df
        await_all_queries(
            snapshots.stream_weather_backfill(*inputs, outcomes, progress)
        )

    stop_once_before("outcomes")
    with pytest.raises(Exception, match="stopped by the test"):
        ingest_snapshot("1", "2025-10-06T08:05:00")
    ingest_snapshot("2", "2025-10-06T12:00:00")
    actual = values(outcomes.read(), "status", "gap_seconds")
    assert actual == [("collected", 300), ("failed", None)]
    assert values(weather_archive.documents(), "path") == ["d/weather_1.json"]


def test_late_arriving_older_row_does_not_overwrite_dim_vehicle(
    spark, tmp_path, warehouse, progress
):
    source = FileStreamSource(spark, tmp_path / "positions", POSITIONS)
    steps = [
        ("10-07 08:00", "new", "new"),
        ("10-01 08:00", "a", "new"),
        ("10-08 08:00", None, None),
    ]
    for time, model, expected_model in steps:
        source.deliver(
            position(time, 0.0, model=model), position(None, 0.0, model="undated")
        )
        await_all_queries(
            aggregates.stream_dim_vehicle(source.stream, warehouse, progress)
        )
        assert values(warehouse.dim_vehicle.read(), "model") == [expected_model]


def test_late_arriving_earlier_row_updates_dim_weather_except_wind(
    spark, tmp_path, warehouse, progress
):
    source = FileStreamSource(spark, tmp_path / "weather", WEATHER)
    for time, reading, expected_temp in [
        ("08:10", 1.0, 1.0),
        ("07:40", 2.0, 2.0),
        ("08:00", 3.0, 2.0),
    ]:
        source.deliver(
            {
                "timestamp": parse_timestamp(f"10-06 {time}"),
                "temp": reading,
                "wind_speed": reading,
            },
            {},
        )
        await_all_queries(
            aggregates.stream_dim_weather(source.stream, warehouse, progress)
        )
        assert values(warehouse.dim_weather.read(), "temp", "wind_speed") == [
            (expected_temp, 1.0)
        ]


def test_dashboard_counts_replayed_batch_once(
    spark, tmp_path, progress, stop_once_before
):
    source = FileStreamSource(spark, tmp_path / "events", MART)
    dashboard = aggregates.delay_dashboard(spark, str(tmp_path / "dashboard"))

    def process_batch(*delays_by_hour):
        group_keys = {"date_iso": parse_date("10-06"), "route_type": "Bus"}
        source.deliver(
            *(
                {**group_keys, "hour": hour, "delay_seconds": delay}
                for hour, delay in delays_by_hour
            )
        )
        await_all_queries(
            aggregates.stream_delay_report(source.stream, dashboard, progress)
        )

    process_batch((8, 10), (9, None))
    stop_once_before("dashboard")
    with pytest.raises(Exception, match="stopped by the test"):
        process_batch((8, 30), (8, None))
    process_batch()
    assert values(dashboard.read(), "hour", "events", "mean_delay") == [
        (8, 3, 20.0),
        (9, 1, None),
    ]


def test_late_arriving_positions_and_weather_update_facts(
    spark, tmp_path, warehouse, progress, stop_once_before
):
    position_source = FileStreamSource(spark, tmp_path / "positions", POSITIONS)
    weather_source = FileStreamSource(spark, tmp_path / "weather", WEATHER)

    def run_and_get_delays():
        streams = position_source.stream, weather_source.stream
        await_all_queries(
            facts.stream_facts(*streams, timetables(spark), warehouse, progress)
        )
        return values(
            warehouse.facts.read(), "scheduled_date", "vehicle_id", "delay_seconds"
        )

    position_source.deliver(
        *(position(f"10-0{day} 08:01", 47.5002) for day in (6, 7, 8, 9))
    )
    weather_source.deliver(
        *((parse_timestamp(f"10-0{day} 08:00"),) for day in (6, 7, 8))
    )
    assert run_and_get_delays() == [
        (parse_date(f"10-0{day}"), "AG_V1", 60) for day in (6, 7, 8)
    ]
    initial_ids = values(warehouse.facts.read(), "scheduled_date", "id")

    position_source.deliver(
        position("10-06 08:02", 47.5001, vehicle_id="closer"),
        position("10-07 08:02", 47.5003, vehicle_id="farther"),
        position("10-08 09:00", 47.5001, vehicle_id="closer, but without weather"),
    )
    expected_delays = [
        (parse_date("10-06"), "AG_V1", 120),
        (parse_date("10-07"), "AG_V1", 60),
    ]
    weather_tables = warehouse.dim_weather, facts.FactLoader(warehouse).readings
    weather_files = [
        weather_table.read().inputFiles() for weather_table in weather_tables
    ]
    assert run_and_get_delays() == expected_delays
    assert [
        weather_table.read().inputFiles() for weather_table in weather_tables
    ] == weather_files
    assert values(warehouse.rejected.read(), "reason") == ["no_weather"] * 2

    weather_source.deliver((parse_timestamp("10-09 08:00"),))
    stop_once_before("fact_vehicle_event")
    with pytest.raises(Exception, match="stopped by the test"):
        run_and_get_delays()
    assert run_and_get_delays() == [
        *expected_delays,
        (parse_date("10-09"), "AG_V1", 60),
    ]
    assert values(warehouse.facts.read(), "scheduled_date", "id")[:2] == initial_ids[:2]


def test_imported_fact_is_preserved_when_positions_have_no_weather(
    spark, tmp_path, warehouse, progress
):
    position_source = FileStreamSource(spark, tmp_path / "positions", POSITIONS)
    streams = (
        position_source.stream,
        FileStreamSource(spark, tmp_path / "weather", WEATHER).stream,
    )
    history = [
        (
            7,
            "day",
            "south",
            parse_timestamp("10-06 08:00"),
            "0050",
            "AG_V1",
            parse_timestamp("10-06 08:01"),
            60,
        )
    ]
    warehouse.import_facts(table(spark, FACT_HISTORY, history))
    for latitude in (47.5004, 47.5003):
        position_source.deliver(position("10-06 09:00", latitude))
        await_all_queries(
            facts.stream_facts(*streams, timetables(spark), warehouse, progress)
        )
        assert values(warehouse.facts.read(), "id", "delay_seconds") == [(7, 60)]


def test_replayed_file_batch_is_staged_once(
    spark, tmp_path, staging, warehouse, progress, stop_once_before
):
    vehicle_archive, weather_archive = (
        Archive(spark, str(tmp_path / name)) for name in ("vehicles", "weather")
    )
    bus_position = {
        "tripId": "day",
        "routeId": "0050",
        "location": {"lat": 47.5, "lon": 19.05},
    }

    def ingest_snapshots(day):
        timestamp = f"2025-10-0{day}T08:01:00"
        write_files(
            vehicle_archive.root,
            {f"{day}.json": vehicle_body(timestamp, [bus_position])},
        )
        write_files(weather_archive.root, {f"{day}.json": weather_body(timestamp)})
        streams = vehicle_archive.stream(), weather_archive.stream()
        elt.stream_elt(*streams, staging, warehouse, progress, timetables(spark))

    ingest_snapshots(6)
    stop_once_before("fact_vehicle_event")
    with pytest.raises(Exception, match="stopped by the test"):
        ingest_snapshots(7)
    ingest_snapshots(7)
    assert staging.vehicles.read().count() == staging.weather.read().count() == 2
    assert values(warehouse.facts.read(), "delay_seconds") == [60, 60]


def test_empty_files_are_quarantined_once(
    spark, tmp_path, staging, warehouse, progress
):
    vehicle_archive, weather_archive = (
        Archive(spark, str(tmp_path / name)) for name in ("vehicles", "weather")
    )

    def run_and_get_quarantined_files():
        streams = (vehicle_archive.stream(), weather_archive.stream())
        archives = (vehicle_archive, weather_archive)
        elt.stream_elt(
            *streams, staging, warehouse, progress, timetables(spark), archives
        )
        assert staging.rejected.filled_by() == staging.vehicles.filled_by() is not None
        return values(
            staging.rejected.read().filter("reason = 'unreadable'"), "archive", "path"
        )

    # Simulate the files left behind by a crashed collector.
    write_files(
        vehicle_archive.root, {"1.json": "", "2.json": '{"metadata"', "3.json.tmp": ""}
    )
    expected_vehicle_files = [("vehicles", "1.json"), ("vehicles", "2.json")]
    assert run_and_get_quarantined_files() == expected_vehicle_files
    write_files(weather_archive.root, {"1.json": ""})
    assert run_and_get_quarantined_files() == [
        *expected_vehicle_files,
        ("weather", "1.json"),
    ]
