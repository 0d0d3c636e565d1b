"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from stopclock.queries import facts, prediction, reports, timetables
from tests.building import values
from tests.comparing import assert_same_rows


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that explains a query with auto-broadcast off, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1000)

    def explain(query):
        query(session, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        timetables.conform_stop_times,
        facts.stop_arrivals,
        reports.analytics_master,
        prediction.route_sequences,
    ],
)
def test_large_queries_avoid_cross_joins_python_udfs_and_single_partition(
    plan_of, query
):
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_of(query))


def test_stop_arrivals_uses_single_join_key_and_limits_rows_before_final_shuffle(
    plan_of,
):
    plan = plan_of(facts.stop_arrivals)
    assert re.search(r"SortMergeJoin \[meeting#\w+\], \[meeting#\w+\]", plan)
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)
    assert "Not(EqualTo(lat,0.0))" in plan and "license_plate" not in plan


def test_report_prunes_fact_columns_and_pushes_down_filters(plan_of):
    (scan,) = re.findall(".*fact_history.*", plan_of(reports.delay_by_hour))
    assert "struct<route_id:string,actual_time:timestamp_ntz,delay_seconds:int>" in scan
    assert "GreaterThanOrEqual(actual_time" in scan


def test_stop_times_are_filtered_to_active_feeds_and_shuffled_once(
    spark, data_dir, capsys
):
    feed_ids = sorted(set(values(facts.resolve_feed(spark, data_dir), "feed_id")))
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    facts.stop_arrivals(session, data_dir).explain()
    path_from_root = []
    for line in capsys.readouterr().out.split("\n"):
        node = line.lstrip(" :+-")
        path_from_root[(len(line) - len(node)) // 3 :] = [node]
        if "stg_gtfs_stop_times" in node:
            break
    assert f"In(feed_id, [{','.join(map(str, feed_ids))}])" in path_from_root[-1]
    path_from_join = "\n".join(path_from_root).partition("SortMergeJoin [meeting")[2]
    assert re.findall(r"^Exchange \w+\((\w+)", path_from_join, re.MULTILINE) == [
        "meeting"
    ]


def test_dimensions_are_broadcast_only_below_threshold(
    spark, data_dir, plan_of, capsys
):
    assert "BroadcastHashJoin" not in plan_of(reports.analytics_master)
    reports.analytics_master(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 4 and "hashpartitioning" not in plan


def test_view_registration_is_lazy_and_query_skips_unused_joins(
    spark, data_dir, capsys
):
    session = spark.newSession()
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    reports.mart_sql_views(session, data_dir).explain()
    plan = capsys.readouterr().out
    assert set(get_job_ids()) <= initial_job_ids
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 2
    view = session.table("v_analytics_master").toArrow()
    assert_same_rows(view, reports.analytics_master(spark, data_dir).toArrow())
