"""Load the star schema from staging."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from stopclock.operators import arrivals, dimensions
from stopclock.operators.arrivals import NO_WEATHER, UNKNOWN_ROUTE, Timetables
from stopclock.plans.timetables import refresh_network
from stopclock.runtime.scratch import materialized
from stopclock.runtime.session import run_concurrently
from stopclock.settings import Settings
from stopclock.sources.layers import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseReport:
    """Row counts for each load stage. Facts outside the calendar are excluded from the mart."""

    observations: int
    observations_without_feed: int
    arrivals_without_weather: int
    arrivals_on_unknown_routes: int
    facts: int
    facts_outside_calendar: int


def _count_outcomes(screened: DataFrame, settings: Settings) -> dict[str, int]:
    reason = col("reason")
    is_in_calendar = dimensions.in_calendar(col("actual_time"), settings)
    counts = screened.agg(
        count_if(reason == NO_WEATHER).alias("arrivals_without_weather"),
        count_if(reason == UNKNOWN_ROUTE).alias("arrivals_on_unknown_routes"),
        count_if(reason.isNull()).alias("facts"),
        count_if(reason.isNull() & ~is_in_calendar).alias("facts_outside_calendar"),
    )
    return counts.first().asDict()


def build_warehouse(
    positions: DataFrame,
    weather: DataFrame,
    timetables: Timetables,
    warehouse: Warehouse,
) -> WarehouseReport:
    """Upsert the dimensions, then one fact per inferred stop arrival.

    Arrivals without weather or on unknown routes are quarantined until a later run has the missing
    data. Facts are never deleted. ``positions`` must contain all rows for each service date it
    covers, because the closest position overwrites an existing fact unconditionally.
    """
    spark = warehouse.spark
    observations = arrivals.clean_observations(positions)

    def load_weather_and_calendar() -> None:
        warehouse.upsert_weather(dimensions.dim_weather(weather))
        warehouse.extend_calendar()

    active_timetables, *_ = run_concurrently(
        spark,
        partial(arrivals.in_force, observations, timetables),
        lambda: warehouse.upsert_vehicles(dimensions.dim_vehicle(positions)),
        load_weather_and_calendar,
        partial(refresh_network, timetables, warehouse),
    )

    inferred_arrivals = arrivals.compute_stop_arrivals(
        observations, active_timetables, warehouse.settings
    )
    dim_weather = warehouse.dim_weather.read()
    dim_route = warehouse.dim_route.read()
    with materialized(
        arrivals.validate_arrivals(inferred_arrivals, dim_weather, dim_route)
    ) as screened:
        *_, outcome_counts = run_concurrently(
            spark,
            partial(warehouse.upsert_facts, arrivals.accepted_arrivals(screened)),
            partial(warehouse.set_aside, screened),
            partial(_count_outcomes, screened, warehouse.settings),
        )

    report = WarehouseReport(
        active_timetables.observations,
        active_timetables.observations_without_feed,
        **outcome_counts,
    )
    has_excluded_rows = (
        report.observations_without_feed or sum(outcome_counts.values()) > report.facts
    )
    log.log(logging.WARNING if has_excluded_rows else logging.INFO, "%s", report)
    return report
