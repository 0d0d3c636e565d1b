"""Tests for table storage, scratch space, CSV export and JDBC reads and writes."""

import csv
import re
import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from stopclock.operators import dimensions
from stopclock.operators.merge import require_unique
from stopclock.plans.mart import export_mart_csv
from stopclock.runtime import scratch
from stopclock.runtime.folders import Folder
from stopclock.schemas import ARRIVALS, FACT_HISTORY, MART, STAGING
from stopclock.settings import Settings
from stopclock.sources.database import Database
from stopclock.sources.layers import Warehouse
from stopclock.sources.mart_csv import mart_csv, read_analysis_columns
from stopclock.sources.tables import UpsertAudit, Table, superseded_paths
from tests.building import parse_timestamp, parse_date, table, values, write_files

SCHEMA = {"day": "date", "key": "string", "revised": "int", "fixed": "int"}
MONDAY = parse_date("10-06")
TUESDAY = parse_date("10-07")


@pytest.fixture
def stored(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="day")


def superseded(target_table):
    return list(superseded_paths(target_table.spark, target_table.path))


def upsert(target_table, *rows):
    return target_table.upsert(
        table(target_table.spark, SCHEMA, rows), ["day", "key"], ["revised"]
    )


def read_parquet_directly(target_table):
    return values(target_table.spark.read.parquet(target_table.path), "key", "revised")


def visits(spark, trip_numbers, day="10-06"):
    return table(
        spark,
        ARRIVALS,
        [(f"trip {n}", "stop", parse_timestamp(f"{day} 08:00")) for n in trip_numbers],
    )


def test_upsert_updates_only_specified_columns_and_preserves_nulls(stored):
    upsert(stored, (MONDAY, "a", 1, None), (MONDAY, "b", 1, 1), (TUESDAY, "c", 1, 1))
    audit = UpsertAudit(stored)
    upsert(stored, (MONDAY, "a", None, 2), (MONDAY, "d", 2, 2))
    assert values(audit.rows(), "key", "revised", "fixed", "action") == [
        ("a", None, None, "updated"),
        ("b", 1, 1, "kept"),
        ("c", 1, 1, "kept"),
        ("d", 2, 2, "inserted"),
    ]


def test_upsert_rewrites_only_changed_partitions_and_parquet_read_is_current(stored):
    upsert(stored, (MONDAY, "a", 1), (TUESDAY, "b", None))
    tuesday_files = stored.read([TUESDAY]).inputFiles()
    assert upsert(stored, (MONDAY, "a", 2), (TUESDAY, "b", None, 5)) == 1
    assert stored.read([TUESDAY]).inputFiles() == tuesday_files
    assert read_parquet_directly(stored) == [("a", 2), ("b", None)]

    files = stored.read().inputFiles()
    assert upsert(stored, (MONDAY, "a", 2), (TUESDAY, "b", None)) == 0
    assert stored.read().inputFiles() == files


def test_upsert_joins_only_overlapping_partitions(spark, stored, monkeypatch):
    dataframe_cls = type(spark.range(0))
    joined_days = set()
    original_join = dataframe_cls.join

    def spy_join(left_df, right_df, *args):
        if not (left_df.isEmpty() or right_df.isEmpty()):
            for df in (left_df, right_df):
                joined_days.update(values(df, "day") if "day" in df.columns else ())
        return original_join(left_df, right_df, *args)

    upsert(stored, (MONDAY, "a", 1), (TUESDAY, "b", 1), (TUESDAY, "c", 1))
    audit = UpsertAudit(stored)
    monkeypatch.setattr(dataframe_cls, "join", spy_join)
    assert (
        upsert(
            stored, (TUESDAY, "c", 2), (TUESDAY, "d", 2), (parse_date("10-08"), "e", 2)
        )
        == 4
    )
    assert values(audit.rows(), "key", "revised", "action") == [
        ("a", 1, "kept"),
        ("b", 1, "kept"),
        ("c", 2, "updated"),
        ("d", 2, "inserted"),
        ("e", 2, "inserted"),
    ]
    assert joined_days == {TUESDAY}


def test_audit_tracks_new_partitions_and_noop_loads(stored):
    audit = UpsertAudit(stored)

    def upsert_and_audit(*rows):
        return upsert(stored, *rows), dict(values(audit.rows(), "key", "action"))

    row_a = (MONDAY, "a", 1)
    row_b = (TUESDAY, "b", 1)
    row_c = (parse_date("10-08"), "c", 1)
    assert upsert_and_audit(row_a) == (1, {"a": "inserted"})
    assert upsert_and_audit(row_a, row_b) == (1, {"a": "updated", "b": "inserted"})
    assert upsert_and_audit(row_c) == (1, {"a": "kept", "b": "kept", "c": "inserted"})
    assert upsert_and_audit(row_b, row_c) == (
        0,
        {"a": "kept", "b": "updated", "c": "updated"},
    )
    assert upsert_and_audit() == (0, {"a": "kept", "b": "kept", "c": "kept"})
    assert read_parquet_directly(stored) == [("a", 1), ("b", 1), ("c", 1)]


def test_replace_partitions_retains_superseded_rows_and_unrelated_files(spark, stored):
    upsert(stored, (MONDAY, "a", 1), (TUESDAY, "b", 1))
    write_files(stored.path, {"_notes.txt": "mine"})
    assert stored.replace_partitions(table(spark, SCHEMA, []), [TUESDAY]) == 0
    assert read_parquet_directly(stored) == [("a", 1)]
    assert values(spark.read.parquet(*superseded(stored)), "key") == ["b"]
    stored.drop_partitions([MONDAY])
    assert (
        stored.read().isEmpty()
        and Path(stored.path, "_notes.txt").read_text() == "mine"
    )


@pytest.mark.parametrize("moves", range(5))
def test_rerun_recovers_from_load_interrupted_at_any_step(stored, monkeypatch, moves):
    allowed_moves = iter(range(moves))
    original_move = Folder.move

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    upsert(stored, (MONDAY, "a", 1), (TUESDAY, "old", 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_fail)
        upsert(stored, (MONDAY, "a", 2), (TUESDAY, "b", 2))
    assert superseded(stored) == []
    if moves:
        with pytest.raises(RuntimeError, match="half replaced"):
            stored.read()
    else:
        assert read_parquet_directly(stored) == [("a", 1), ("old", 1)]
    upsert(stored, (MONDAY, "a", 2), (TUESDAY, "b", 2))
    assert read_parquet_directly(stored) == [("a", 2), ("b", 2), ("old", 1)]


def test_removing_superseded_paths_preserves_table_contents(stored, tmp_path):
    upsert(stored, (MONDAY, "a", 1), (TUESDAY, "b", 1))
    upsert(stored, (MONDAY, "a", 2))
    upsert(stored, (MONDAY, "c", 3))
    stale_paths = set(superseded(stored))

    def ignore_superseded(directory, names):
        return [name for name in names if f"{directory}/{name}" in stale_paths]

    pruned_table = replace(stored, path=str(tmp_path / "pruned"))
    shutil.copytree(stored.path, pruned_table.path, ignore=ignore_superseded)
    assert values(pruned_table.read()) == values(stored.read())
    assert superseded(pruned_table) == []


def test_fact_ids_are_deterministic_regardless_of_row_order(spark, tmp_path):
    def load_and_get_ids(name, arrivals_df):
        warehouse = Warehouse(spark, str(tmp_path / name))
        warehouse.upsert_facts(arrivals_df)
        return dict(values(warehouse.facts.read(), "trip_id", "id"))

    initial_ids = load_and_get_ids("first", visits(spark, range(500)))
    assert (
        load_and_get_ids("second", visits(spark, reversed(range(500))).repartition(3))
        == initial_ids
    )
    assert len(set(initial_ids.values())) == 500


def test_fact_id_assignment_preserves_dimension_keys_without_shuffling_them(
    spark, capsys
):
    times = [
        parse_timestamp("10-06 08:31"),
        parse_timestamp("10-06 08:31").replace(year=2024),
        None,
    ]
    history = [
        (
            n or None,
            f"trip {n}",
            "stop",
            parse_timestamp("10-06 08:00"),
            "route",
            f"V{n}" if n else None,
            time,
        )
        for n, time in enumerate(times)
    ]
    history_df = table(spark, FACT_HISTORY, history)
    settings = Settings(start_year=2025)
    facts_df = dimensions.with_dimension_keys(history_df, settings)
    with_ids_df = dimensions.with_fact_ids(facts_df, table(spark, {"id": "bigint"}, []))

    with_ids_df.explain("formatted")
    (shuffled_columns,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert not re.findall("time_id|weather_id|vehicle_key|slot", shuffled_columns)
    assert values(with_ids_df.drop("id")) == values(facts_df.drop("id"))


def test_hash_collisions_get_distinct_fact_ids_until_slots_are_exhausted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(dimensions, "_HASH_BITS", 0)
    warehouse.upsert_facts(visits(spark, range(5, 10)))
    initial_ids = set(values(warehouse.facts.read(), "trip_id", "id"))
    warehouse.upsert_facts(visits(spark, range(16)))
    assert initial_ids < set(values(warehouse.facts.read(), "trip_id", "id"))
    assert len(set(values(warehouse.facts.read(), "id"))) == 16
    with pytest.raises(PySparkException, match="share the id"):
        warehouse.upsert_facts(visits(spark, [16]))


def test_upsert_preserves_imported_ids_and_fails_on_id_collision(spark, warehouse):
    other_warehouse = Warehouse(spark, f"{warehouse.root}-elsewhere")
    other_warehouse.upsert_facts(visits(spark, [1], "10-07"))
    (colliding_id,) = values(other_warehouse.facts.read(), "id")
    scheduled_time = parse_timestamp("10-06 08:00")
    history = [
        (7, "trip 1", "stop", scheduled_time),
        (colliding_id, "other", "stop", scheduled_time),
    ]
    warehouse.import_facts(table(spark, FACT_HISTORY, history))
    warehouse.upsert_facts(visits(spark, [1]))
    with pytest.raises(PySparkException, match=f"share the id {colliding_id}"):
        warehouse.upsert_facts(visits(spark, [1], "10-07"))
    assert values(warehouse.facts.read(), "id") == [7, colliding_id]


def test_publish_text_fails_on_write_conflict(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert [folder.read_text(name) for name in folder.names()] == ["first"]


def test_load_fails_on_duplicate_id(spark, stored):
    validated_table = replace(stored, prepare=partial(require_unique, column="fixed"))
    with pytest.raises(PySparkException, match="share the fixed 5"):
        validated_table.replace(
            table(spark, SCHEMA, [(MONDAY, "a", 1, 5), (MONDAY, "b", 1, 5)])
        )
    assert validated_table.read().isEmpty()


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    checkpoint_dir = (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with scratch.materialized(spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert values(df, "id") == [0, 1, 2]
        assert all(
            file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
        )
    assert not any(file.exists() for file in files)


def test_local_scratch_space_and_embedded_database_are_rejected_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    unconfigured_cluster = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(unconfigured_cluster)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.embedded(unconfigured_cluster)


def test_read_analysis_columns_distinguishes_empty_string_from_null(spark, tmp_path):
    rows = [{"event_id": 1, "route_name": ""}, {"event_id": 2}]
    export_mart_csv(table(spark, MART, rows), str(tmp_path))
    actual = values(read_analysis_columns(spark, str(tmp_path)), "route_name", "temp")
    assert actual == [("", None), (None, None)]


def test_csv_export_round_trips_all_values(spark, tmp_path):
    texts = ["007", "NA", "null", ' a, "b" ', '"']
    texts += ["a\nb", "a\r\nb", "a\rb", "\\", '\\"', "#ő\t", " "]
    precision_fields = {
        "lat": 0.1 + 0.2,
        "lon": 1e-300,
        "actual_time": parse_timestamp("03-09 02:30:00.000001"),
    }
    rows = [
        {
            "event_id": i,
            "status": text,
            "license_plate": text,
            "is_weekend": True,
            **precision_fields,
        }
        for i, text in enumerate(texts)
    ]
    mart_df = table(spark, MART, rows)
    path = str(tmp_path)
    export_mart_csv(table(spark, MART, [{"event_id": -1}]), path)

    assert export_mart_csv(mart_df.fillna("", ["stop_name"]).coalesce(1), path) == len(
        texts
    )

    export = mart_csv(spark, path)
    assert values(export.read()) == values(mart_df)
    raw_df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    assert (raw_df.count(), raw_df.columns) == (len(texts), list(MART))
    (csv_path,) = Path(path).glob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == list(MART)
    assert [record[-1] for record in records] == texts


def test_jdbc_overwrite_preserves_ddl_and_supports_partitioned_reads(spark):
    database = Database.embedded(spark)
    schema = {"id": "int", "seen": "date"}
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(
        "CREATE TABLE visits (id INT PRIMARY KEY, seen DATE)"
    )
    rows = [(i, (MONDAY, parse_date("12-01"), None)[i % 3]) for i in range(80)]
    database.replace("visits", table(spark, schema, rows), schema)
    assert connection.getMetaData().getPrimaryKeys(None, None, "VISITS").next()

    assert (
        database.read(spark, "visits", "id").rdd.getNumPartitions()
        == database.connections
    )
    for partition_column in (None, "id", "seen"):
        assert (
            values(database.read(spark, "visits", partition_column), "id", "seen")
            == rows
        )
    assert values(
        database.read(spark, "(SELECT id FROM visits WHERE id < 2) few"), "id"
    ) == [0, 1]


def test_database_reads_connection_settings_from_session_config(spark):
    session = spark.newSession()
    with pytest.raises(ValueError, match="jdbc.url"):
        Database.from_session(session)
    # The URL and password are dummy values; no connection is opened.
    settings = {"url": "jdbc:example:db", "password": "made-up", "connections": "2"}
    for name, value in settings.items():
        session.conf.set(f"spark.stopclock.jdbc.{name}", value)
    database = Database.from_session(session)
    assert database == Database(
        "jdbc:example:db", {"password": "made-up"}, connections=2
    )
    assert "made-up" not in repr(database)
