"""Incremental fact table updates from streaming positions and weather.

An arbitrarily late position may be the closest to its stop, so state can never expire. That state
is as large as the fact table, which is too large for a state store. The closest position so far is
instead stored in a table partitioned by scheduled date, and each micro-batch rewrites only the
affected partitions.

Every step takes a minimum or recomputes from stored state, so replaying a batch is idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from stopclock.operators import arrivals, dimensions
from stopclock.operators.arrivals import NO_WEATHER, UNKNOWN_ROUTE, Timetables
from stopclock.operators.merge import upsert
from stopclock.plans.timetables import refresh_network
from stopclock.runtime.scratch import materialized
from stopclock.runtime.session import run_concurrently
from stopclock.schemas import ARRIVAL_KEY, ARRIVALS, FEEDS, WEATHER
from stopclock.sources.layers import FACT_UPDATE_COLUMNS, Warehouse
from stopclock.sources.tables import Table, partition_values
from stopclock.streaming.runner import Progress

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "scheduled_date"


class FactLoader:
    """Applies batches of observations and weather to a warehouse, in any order."""

    def __init__(self, warehouse: Warehouse) -> None:
        def open_state_table(
            name: str, schema: dict[str, str], **options: object
        ) -> Table:
            path = f"{warehouse.root}/stream_state/{name}"
            table = Table(warehouse.spark, path, schema, **options)
            table.recover()
            return table

        self.warehouse = warehouse
        for table in (warehouse.facts, warehouse.dim_weather, warehouse.dim_route):
            table.recover()
        # ``inherited`` marks arrivals whose fact row existed before this stream first saw them.
        state_fields = {
            "distance_m": "double",
            "service_date": "date",
            "inherited": "boolean",
        }
        self.closest = open_state_table(
            "closest_positions",
            {**ARRIVALS, **state_fields, _PARTITION_COLUMN: "date"},
            partition_by=_PARTITION_COLUMN,
            rebalance=True,
        )
        reading_schema = {name: WEATHER[name] for name in dimensions.READING_ORDER}
        self.readings = open_state_table("earliest_readings", reading_schema)
        # Missing dimension keys (weather hours and routes) and the dates to reprocess for each.
        pending_schema = {
            "weather_hour": "timestamp_ntz",
            "route_id": "string",
            _PARTITION_COLUMN: "date",
        }
        self.waiting = open_state_table("awaited", pending_schema)
        self.matched_feeds = open_state_table("matched_feeds", FEEDS)

    def adopt(self, timetables: Timetables, positions: Table) -> None:
        """If the feed registry has changed, reprocess the service dates whose feed now differs.

        ``positions`` holds all positions processed so far, and is read only in that case.
        """
        old_feeds_df = self.matched_feeds.read()
        new_feeds_df = timetables.feeds
        old_feeds, new_feeds = (
            {feed.id: feed for feed in df.collect()}
            for df in (old_feeds_df, new_feeds_df)
        )
        has_run = self.matched_feeds.exists()
        if has_run and old_feeds == new_feeds:
            return
        refresh_network(timetables, self.warehouse)
        if has_run:
            observations = arrivals.clean_observations(positions.read())
            old_ids, new_ids = (
                _feed_by_date(observations, df) for df in (old_feeds_df, new_feeds_df)
            )
            stale_dates = [
                d
                for d, feed_id in new_ids.items()
                if feed_id in new_feeds
                and new_feeds[feed_id] != old_feeds.get(old_ids[d])
            ]
            reprocess_df = observations.filter(col("service_date").isin(stale_dates))
            affected_dates = self._take_observations(
                reprocess_df, timetables, outdated=stale_dates
            )
            self._revise_facts({*affected_dates, *self._admitted_dates()})
        self.matched_feeds.replace(new_feeds_df)

    def apply(
        self, observations: DataFrame, weather: DataFrame, timetables: Timetables
    ) -> None:
        """Process one micro-batch and update the facts for the affected dates."""
        affected_dates, _ = run_concurrently(
            self.warehouse.spark,
            partial(self._take_observations, observations, timetables),
            partial(self._take_weather, weather),
        )
        self._revise_facts({*affected_dates, *self._admitted_dates()})

    def _take_observations(
        self,
        observations: DataFrame,
        timetables: Timetables,
        outdated: Collection[date] = (),
    ) -> set[date]:
        """Merge new positions into the closest-position state and return the affected dates.

        State for the ``outdated`` service dates was matched to a different feed and is discarded.
        """
        active_timetables = arrivals.in_force(observations, timetables)
        if active_timetables.observations_without_feed:
            log.warning(
                "no feed covers %d positions",
                active_timetables.observations_without_feed,
            )
        if (
            active_timetables.observations
            == active_timetables.observations_without_feed
        ):
            return set()

        def select_closest(df: DataFrame) -> DataFrame:
            selected_df = arrivals.select_closest_detections(df, "service_date")
            return selected_df.withColumn(
                _PARTITION_COLUMN, col("scheduled_time").cast("date")
            )

        is_outdated = col("service_date").isin(list(outdated))
        detections = arrivals.find_stop_detections(
            observations, active_timetables, self.warehouse.settings
        )
        with materialized(select_closest(detections)) as closest_df:
            dates = set(partition_values(closest_df, _PARTITION_COLUMN))
            if outdated:
                dates.update(
                    partition_values(
                        self.closest.read().filter(is_outdated), _PARTITION_COLUMN
                    )
                )
            state_df = self.closest.read(dates)
            if set(map(str, dates)) & set(self.closest.partitions()):
                closest_df = select_closest(
                    closest_df.unionByName(
                        state_df.filter(~is_outdated).drop("inherited")
                    )
                )
            fact_keys = self.warehouse.facts.read(dates).selectExpr(
                *ARRIVAL_KEY, "true AS has_fact"
            )
            new_state_df = (
                closest_df.join(
                    state_df.select(*ARRIVAL_KEY, "inherited"), ARRIVAL_KEY, "left"
                )
                .join(fact_keys, ARRIVAL_KEY, "left")
                .withColumn("inherited", coalesce("inherited", "has_fact", lit(False)))
            )
            if dates:
                self.closest.replace_partitions(new_state_df, dates)
        return dates

    def _take_weather(self, weather: DataFrame) -> None:
        if weather.isEmpty():
            return
        all_readings = self.readings.read().unionByName(
            weather.select(*dimensions.READING_ORDER)
        )
        self.readings.replace(dimensions.earliest_readings(all_readings))
        self.warehouse.upsert_weather(dimensions.dim_weather(self.readings.read()))
        self.warehouse.extend_calendar()

    def _admitted_dates(self) -> list[date]:
        """Return the dates of rejected arrivals whose weather or route is now available."""
        if not self.waiting.exists():
            return []
        pending_df = self.waiting.read()
        weather_hours = self.warehouse.dim_weather.read().selectExpr(
            "timestamp AS weather_hour"
        )
        with_weather = pending_df.join(weather_hours, "weather_hour", "left_semi")
        with_route = pending_df.join(
            self.warehouse.dim_route.read(), "route_id", "left_semi"
        )
        return partition_values(with_weather.unionByName(with_route), _PARTITION_COLUMN)

    def _revise_facts(self, dates: Collection[date]) -> None:
        """Upsert the valid arrivals for these dates and quarantine the rejected ones.

        A rejected arrival's fact row is deleted, unless it is inherited and so cannot be rebuilt.
        """
        if not dates:
            return
        warehouse = self.warehouse
        reason = col("reason")
        dim_weather = warehouse.dim_weather.read()
        dim_route = warehouse.dim_route.read()
        validated_df = arrivals.validate_arrivals(
            self.closest.read(dates), dim_weather, dim_route
        )
        target_df = warehouse.facts.read(dates).withColumn(
            "reason", lit(None).cast("string")
        )
        changes_df = validated_df.filter(reason.isNull() | ~col("inherited"))
        source_df = dimensions.with_dimension_keys(changes_df, warehouse.settings)
        merged_df = upsert(
            target_df, source_df, ARRIVAL_KEY, [*FACT_UPDATE_COLUMNS, "reason"]
        )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.facts.replace_partitions,
                merged_df.filter(reason.isNull()),
                dates,
            ),
            partial(warehouse.set_aside, validated_df, dates),
        )

        # Written last so that a replay after a failure still finds the pending dates.
        pending_df = validated_df.filter(reason.isNotNull()).select(
            when(reason == NO_WEATHER, col("weather_hour")).alias("weather_hour"),
            when(reason == UNKNOWN_ROUTE, col("route_id")).alias("route_id"),
            _PARTITION_COLUMN,
        )
        other_dates_df = self.waiting.read().filter(
            ~col(_PARTITION_COLUMN).isin(list(dates))
        )
        self.waiting.replace(other_dates_df.unionByName(pending_df).distinct())


def _feed_by_date(
    observations: DataFrame, feeds: DataFrame
) -> dict[date | None, int | None]:
    coverage = arrivals.feed_coverage(observations, feeds)
    return dict(coverage.select("service_date", "feed_id").collect())


def stream_facts(
    positions: DataFrame,
    weather: DataFrame,
    timetables: Timetables,
    warehouse: Warehouse,
    runner: Progress,
) -> StreamingQuery:
    """Keep the facts and weather dimension consistent with a batch load, given fixed timetables.

    A closer position updates its fact row however late it arrives, and a farther one has no effect.
    Arrivals rejected for missing weather are loaded once it is available. Both inputs share one
    query, so each table has a single writer. Run
    :func:`~stopclock.streaming.aggregates.stream_dim_vehicle` alongside it.
    """
    refresh_network(timetables, warehouse)
    loader = FactLoader(warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        input_dfs = (
            batch_df.filter(isnotnull(name)).select(f"{name}.*")
            for name in batch_df.columns
        )
        loader.apply(*input_dfs, timetables)

    observations = arrivals.clean_observations(positions).select(
        struct("*").alias("observation")
    )
    readings = weather.select(struct(*dimensions.READING_ORDER).alias("reading"))
    combined_df = observations.unionByName(readings, allowMissingColumns=True)
    return runner.start(combined_df.writeStream.foreachBatch(process_batch), "facts")
