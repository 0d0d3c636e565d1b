"""Tests for reading GTFS feed folders and for loading and retiring feeds."""

from datetime import datetime

from stopclock.operators import feeds
from stopclock.plans.timetables import load_timetables, register_feeds, retire_feeds
from stopclock.schemas import FEEDS, STAGING
from stopclock.sources.feed_folders import read_feed_folders
from tests.building import (
    parse_timestamp,
    feed_lines,
    parse_date,
    table,
    values,
    write_files,
)


def info(version, start="20251001", end="20251031"):
    return f"feed_version,feed_start_date,feed_end_date\n{version},{start},{end}"


def conform_feed_table(lines_df, table_name):
    return feeds.parse_feed_table(
        lines_df, table_name, feeds.loaded_folders(lines_df), tag="feed_version"
    )


def test_assigns_status_to_each_folder(spark):
    files = {
        "B/feed_info.txt": info("v1"),
        "a/feed_info.txt": info("v1", end="20251130") + "\nsecond,20260101,20260102",
        "b/feed_info.txt": info("v1", end="20261399"),
        "c/feed_info.txt": '\ufeff"feed_end_date", feed_start_date \n\n20251002,20251001',
        "d/feed_info.txt": "feed_version\n",
        "e/stops.txt": "stop_id\n1",
    }
    assert values(feeds.scan_feed_info(feed_lines(spark, files))) == [
        ("B", "superseded", "v1", parse_date("10-01"), parse_date("10-31")),
        ("a", "loaded", "v1", parse_date("10-01"), parse_date("11-30")),
        ("b", "bad_dates", "v1", parse_date("10-01"), None),
        ("c", "loaded", "c", parse_date("10-01"), parse_date("10-02")),
        ("d", "no_info", None, None, None),
        ("e", "no_info", None, None, None),
    ]


def test_parses_each_file_using_its_own_header(spark):
    files = {
        "a/feed_info.txt": info("a"),
        "a/stops.txt": "\ufeffstop_id,stop_name,stop_lat\n"
        '007,NA,47.5\n007,NA,47.5\n\n8," x, ""y"" ",?',
        "b/feed_info.txt": info("b"),
        "b/stops.txt": ' location_type ,remark,"stop_id"\n1,"a, b",9,surplus\n1.5,,""\n2',
        "unusable/stops.txt": "stop_id\n1",
    }
    stops_df = conform_feed_table(feed_lines(spark, files), "stops")
    assert values(
        stops_df, "feed_version", "stop_id", "stop_name", "stop_lat", "location_type"
    ) == [
        ("a", "007", "NA", 47.5, None),
        ("a", "007", "NA", 47.5, None),
        ("a", "8", ' x, "y" ', None, None),
        ("b", "9", None, None, 1),
        ("b", None, None, None, 2),
        ("b", None, None, None, None),
    ]


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    lines = ["stop_id", *(f"{stop_id:05d}" for stop_id in range(3000))]
    files = {"ő 1/stops.txt": "\r\n".join(lines), "ő 1/trips.txt": "x\n" * 900}
    ignored_files = dict.fromkeys(
        ["ő 1/other.txt", "ő 1/old/stops.txt", "stops.txt"], "x"
    )
    write_files(tmp_path, files | ignored_files)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2048)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    rows = values(read_feed_folders(session, str(tmp_path)))
    assert {row[:2] for row in rows} == {("ő 1", "stops.txt"), ("ő 1", "trips.txt")}
    assert [text for _, file_name, _, text in rows if file_name == "stops.txt"] == lines


def test_new_feeds_rank_after_existing_feeds_and_skip_orphaned_ids(spark, staging):
    date_range = parse_date("10-01"), parse_date("10-31")
    existing_feeds = [
        (3, "old", *date_range, parse_timestamp("09-01 00:00")),
        (1, "kept", *date_range, datetime(2999, 1, 1)),
    ]
    staging.feeds.replace(table(spark, FEEDS, existing_feeds))
    staging.feed_files["trips"].replace(
        table(spark, STAGING["stg_gtfs_trips"], [(4, "orphan")])
    )
    files = {
        "a/feed_info.txt": info("new"),
        "b/feed_info.txt": info("old", end="20251231"),
    }
    for _ in range(2):
        register_feeds(feeds.loaded_folders(feed_lines(spark, files)), staging)
        registry_df = feeds.with_load_rank(staging.feeds.read())
        assert values(
            registry_df, "load_rank", "feed_version", "id", "feed_end_date"
        ) == [
            (1, "kept", 1, parse_date("10-31")),
            (2, "new", 5, parse_date("10-31")),
            (3, "old", 3, parse_date("12-31")),
        ]


def test_replaces_reissued_feed_and_retires_expired_feed(
    spark, staging, warehouse, caplog
):
    initial_files = {
        "a/feed_info.txt": info("a"),
        "a/routes.txt": "route_id,route_short_name,route_type\n1,old,3\n2,dropped,0",
        "a/trips.txt": "trip_id\nin a",
        "b/feed_info.txt": info("b", end="20251014"),
        "b/routes.txt": "route_id,route_short_name,route_type\n1,newer,3",
        "b/trips.txt": "trip_id\nin b",
        "c/trips.txt": "trip_id\nin c",
    }
    load_timetables(feed_lines(spark, initial_files), staging, warehouse)
    assert values(warehouse.dim_route.read()) == [
        ("1", "newer", "Bus"),
        ("2", "dropped", "Tram"),
    ]
    assert "folder c: no_info" in caplog.text

    reissued_files = {"a2/feed_info.txt": info("a"), "a2/routes.txt": "route_id\n1"}
    load_timetables(feed_lines(spark, reissued_files), staging, warehouse)
    assert values(staging.feed_files["trips"].read(), "feed_id", "trip_id") == [
        (2, "in b")
    ]
    assert values(warehouse.dim_route.read()) == [
        ("1", None, "Other"),
        ("2", "dropped", "Tram"),
    ]

    assert retire_feeds(staging, parse_date("10-14")) == []
    assert retire_feeds(staging, parse_date("10-15")) == [2]
    assert values(staging.feeds.read(), "feed_version") == ["a"]
    assert values(staging.feed_files["routes"].read(), "feed_id") == [1]
    assert staging.feed_files["trips"].read().isEmpty()
