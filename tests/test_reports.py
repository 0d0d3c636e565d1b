"""Tests for statistics against NumPy and pandas, and for reports on sparse or edge-case marts."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from stopclock.operators import reports, statistics
from stopclock.schemas import MART
from tests.building import table, values


def create_mart_df(spark, delays):
    return table(spark, MART, list(enumerate(delays)))


def test_describe_matches_pandas(spark):
    rng = random.Random(5)
    columns = {
        "wide": [rng.uniform(-1e5, 1e5) for _ in range(402)],
        "hot": [rng.choice([7.0, 7.0, None, rng.gauss(0, 2000)]) for _ in range(402)],
        "offset": [1.76e9 + rng.random() for _ in range(402)],
        "four": [1.0, 2.0, 4.0, 9.0] + [None] * 398,
        "one": [3.0] + [None] * 401,
        "none": [None] * 402,
    }
    df = table(spark, dict.fromkeys(columns, "double"), list(zip(*columns.values())))
    summary_pdf = statistics.describe(
        df, {name: col(name) for name in columns}
    ).toPandas()
    expected = pd.DataFrame(columns, dtype=float).describe().T
    actual = summary_pdf.set_index("column_name").loc[expected.index]
    np.testing.assert_allclose(actual, expected, rtol=1e-14, atol=1e-7)


def test_approx_quartiles_are_within_rank_error_tolerance(spark):
    row_count = 300_000
    df = spark.range(row_count).selectExpr("id", "CAST(NULL AS int) AS none")
    id_stats, null_stats = values(statistics.approx_describe(df, ["id", "none"]))
    assert id_stats[:3] == ("id", row_count, 0) and id_stats[-1] == row_count - 1
    assert id_stats[3:6] == pytest.approx(
        [row_count / 4, row_count / 2, row_count * 3 / 4], abs=row_count / 1000
    )
    assert null_stats == ("none", 0, *[None] * 5)


def test_box_plot_whiskers_include_fence_values_and_exclude_outliers(spark):
    delays = [-6, -5, 10, 10, 15, 20, 35, 36, 36, None, 12, 13, 14, 11]
    assert values(reports.delay_box_stats(create_mart_df(spark, delays))) == [
        (10, 13, 20, -5, 35, 1, 2)
    ]


@pytest.mark.parametrize(
    "delays", [[5, 5], [-86_400, *range(-1800, 1801, 15), None], [0, 3, 160]]
)
def test_histogram_matches_numpy(spark, delays):
    clipped = np.clip([delay for delay in delays if delay is not None], -1800, 1800)
    counts, edges = np.histogram(clipped, bins=80)
    actual = values(reports.delay_histogram(create_mart_df(spark, delays)))
    np.testing.assert_allclose(
        actual, np.column_stack([range(80), edges[:-1], edges[1:], counts])
    )


def test_correlations_use_complete_pairs_and_are_null_for_constants(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(500):
        temp = rng.choice([None, -3.5, 8.25, 21.0])
        hour = rng.randrange(4)
        delay = rng.choice(
            [None, *[int(hour * 40 + (temp or 0) * 5 + rng.gauss(0, 50))] * 4]
        )
        rows.append(
            {
                "delay_seconds": delay,
                "temp": temp,
                "rain": 0.1,
                "hour": hour,
                "weekday": 3,
            }
        )
    mart_df = table(spark, MART, rows)
    actual = (
        reports.correlation_matrix(mart_df)
        .toPandas()
        .set_index(["column_a", "column_b"])
    )
    mart_pdf = mart_df.toPandas()[list(actual.index.levels[0])].astype(float)
    non_null_mask = mart_pdf.notna().astype(int)
    np.testing.assert_allclose(
        actual.correlation.unstack(), mart_pdf.corr(), atol=1e-12
    )
    np.testing.assert_array_equal(
        actual.pair_count.unstack(), non_null_mask.T @ non_null_mask
    )


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    mart_df = spark.range(50_000).selectExpr(
        "id AS event_id", "1 delay_seconds", "2 temp", "3 rain"
    )
    sampled_ids = values(reports.weather_delay_sample(mart_df), "event_id")
    assert len(set(sampled_ids)) == 5000
    assert np.abs(np.array(sampled_ids) / 50_000 - np.linspace(0, 1, 5000)).max() < 0.03
    assert (
        values(reports.weather_delay_sample(mart_df.repartition(3)), "event_id")
        == sampled_ids
    )
    assert (
        values(reports.weather_delay_sample(mart_df, seed=1), "event_id") != sampled_ids
    )
    assert reports.weather_delay_sample(mart_df.limit(7)).count() == 7


def test_approx_distinct_counts_shared_and_empty_ids_once(spark):
    mart_df = spark.range(200_000).selectExpr(
        "if(id < 100000, 'Bus', 'Tram') AS route_type",
        "'' AS route_id",
        "string(id % 60000) AS stop_id",
        "string(NULL) AS vehicle_natural_id",
    )
    expected_stop_count = pytest.approx(60_000, rel=0.03)
    assert values(reports.approx_distinct_entities(mart_df)) == [
        ("All", 200_000, 1, expected_stop_count, 0),
        ("Bus", 100_000, 1, expected_stop_count, 0),
        ("Tram", 100_000, 1, expected_stop_count, 0),
    ]


def test_top_delayed_routes_excludes_routes_without_name_or_delay(spark):
    routes = [
        ("b", "5", 10),
        ("a", "5", 10),
        ("a", "5", None),
        ("c", None, 99),
        ("d", "6", None),
    ]
    schema = {"route_id": "string", "route_name": "string", "delay_seconds": "int"}
    assert values(reports.top_delayed_routes(table(spark, schema, routes))) == [
        (1, "a", "5", "5 (a)", 2, 10.0),
        (2, "b", "5", "5 (b)", 1, 10.0),
    ]


def test_hour_weekday_pivot_always_has_seven_weekday_columns(spark):
    rows = [{"hour": 8, "weekday": 2, "delay_seconds": 4}, {"hour": 9, "weekday": 2}]
    pivot_df = reports.delay_hour_weekday_pivot(table(spark, MART, rows))
    assert values(pivot_df) == [(8, None, None, 4.0, None, None, None, None)]


def test_reports_handle_empty_mart(spark):
    empty_df = create_mart_df(spark, [])
    assert values(reports.delay_summary(empty_df)) == [(0, *[None] * 5)]
    assert values(reports.delay_box_stats(empty_df)) == [(*[None] * 5, 0, 0)]
    assert values(reports.dataset_overview(empty_df)) == [(0, None, None, 0, 0, 0)]
    assert values(reports.approx_distinct_entities(empty_df)) == [("All", 0, 0, 0, 0)]
    assert values(reports.delay_by_part_of_day(empty_df), "events") == [0] * 4
    matrix_df = reports.correlation_matrix(empty_df)
    assert values(matrix_df, "pair_count", "correlation") == [(0, None)] * 64
    for report in (
        reports.delay_histogram,
        reports.missing_values,
        reports.delay_sections,
    ):
        assert values(report(empty_df)) == []
