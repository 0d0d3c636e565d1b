"""Table definitions and load operations for the staging and warehouse layers."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stopclock import schemas
from stopclock.operators import dimensions, mart
from stopclock.operators.arrivals import Timetables, rejected_arrivals
from stopclock.operators.merge import require_unique
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.tables import Table

# Columns that an upsert may update. All other columns keep their originally inserted values.
WEATHER_UPDATE_COLUMNS = ["temp", "rain", "condition"]
FACT_UPDATE_COLUMNS = [
    "actual_time",
    "delay_seconds",
    "lat",
    "lon",
    "status",
    "time_id",
    "weather_id",
]


class Staging:
    """Typed copies of the raw inputs. GTFS tables are partitioned by feed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        def make_table(name: str, partition_by: str | None = None) -> Table:
            return Table(spark, f"{root}/{name}", schemas.STAGING[name], partition_by)

        self.spark = spark
        self.vehicles = make_table("stg_vehicles")
        self.weather = make_table("stg_weather")
        self.feeds = make_table("gtfs_feeds")
        self.feed_files = {
            name: make_table(f"stg_gtfs_{name}", "feed_id")
            for name in schemas.FEED_FILES
        }
        self.rejected = Table(
            spark, f"{root}/rejected_snapshots", schemas.REJECTED_SNAPSHOTS
        )

    def timetable_tables(self) -> dict[str, Table]:
        """Return the feed registry and the four GTFS tables, keyed by name."""
        return {table.name: table for table in (self.feeds, *self.feed_files.values())}

    def tables(self) -> dict[str, Table]:
        """Return all seven staging tables, keyed by name."""
        event_tables = {table.name: table for table in (self.vehicles, self.weather)}
        return event_tables | self.timetable_tables()

    def recover_timetables(self) -> None:
        """Recover incomplete writes left by an interrupted timetable job."""
        for table in self.timetable_tables().values():
            table.recover()

    def timetables(self) -> Timetables:
        gtfs_dfs = (
            self.feed_files[name].read() for name in ("routes", "stops", "stop_times")
        )
        return Timetables(self.feeds.read(), *gtfs_dfs)


class Warehouse:
    """The star schema. Facts are partitioned by scheduled date, which is part of their key."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.root = root
        self.settings = settings
        self.dim_time = Table(spark, f"{root}/dim_time", schemas.DIM_TIME)
        self.dim_weather = Table(spark, f"{root}/dim_weather", schemas.DIM_WEATHER)
        check_ids = partial(require_unique, column="id")
        self.dim_vehicle = Table(
            spark, f"{root}/dim_vehicle", schemas.DIM_VEHICLE, prepare=check_ids
        )
        self.dim_route = Table(spark, f"{root}/dim_route", schemas.DIM_ROUTE)
        self.dim_stop = Table(spark, f"{root}/dim_stop", schemas.DIM_STOP)
        self.facts = Table(
            spark,
            f"{root}/fact_vehicle_event",
            schemas.FACTS,
            partition_by="scheduled_date",
            prepare=lambda facts: dimensions.with_fact_ids(
                facts, self._borrowed_ids.read()
            ),
        )
        self.rejected = Table(
            spark,
            f"{root}/rejected_arrivals",
            {**schemas.REJECTED_ARRIVALS, "scheduled_date": "date"},
            partition_by="scheduled_date",
            rebalance=True,
        )
        self._borrowed_ids = Table(spark, f"{root}/borrowed_fact_ids", {"id": "bigint"})

    def tables(self) -> dict[str, Table]:
        """Return the five dimension tables and the fact table, keyed by name."""
        dim_tables = (self.dim_time, self.dim_weather, self.dim_vehicle)
        return {
            t.name: t for t in (*dim_tables, self.dim_route, self.dim_stop, self.facts)
        }

    def extend_calendar(self) -> int:
        """Append missing minutes of the calendar years to ``dim_time`` and return their count."""
        self.dim_time.recover()
        years = dimensions.calendar_years(self.dim_weather.read(), self.settings)
        existing = self.dim_time.read().filter(col("year").isin(years))
        existing_count = existing.count() if self.dim_time.exists() else 0
        if existing_count == sum(len(dimensions.minutes_of(year)) for year in years):
            return 0
        calendar = dimensions.dim_time(self.spark, years)
        return self.dim_time.append(calendar.join(existing, "id", "left_anti"))

    def upsert_weather(self, hourly_weather: DataFrame) -> None:
        self.dim_weather.upsert(hourly_weather, ["timestamp"], WEATHER_UPDATE_COLUMNS)

    def upsert_vehicles(self, vehicles: DataFrame) -> None:
        self.dim_vehicle.upsert(vehicles, ["vehicle_id"], dimensions.VEHICLE_ATTRIBUTES)

    def upsert_routes(self, routes: DataFrame) -> None:
        self.dim_route.upsert(routes, ["route_id"], ["short_name", "type"])

    def upsert_stops(self, stops: DataFrame) -> None:
        self.dim_stop.upsert(
            stops, ["stop_id"], ["name", "lat", "lon", "location_type"]
        )

    def upsert_facts(self, arrivals: DataFrame) -> None:
        """Upsert accepted arrivals. Updated facts keep their ID, route and vehicle."""
        facts = dimensions.with_dimension_keys(arrivals, self.settings)
        self.facts.upsert(facts, schemas.ARRIVAL_KEY, FACT_UPDATE_COLUMNS)

    def import_facts(self, history: DataFrame) -> int:
        """Import historical facts into an empty fact table, preserving their IDs."""
        self._borrowed_ids.recover()
        self.facts.recover()
        if self.facts.exists():
            raise ValueError("facts can only be imported into an empty fact table")
        facts = dimensions.with_dimension_keys(history, self.settings)
        if not (reserved_ids := dimensions.find_reserved_ids(facts)).isEmpty():
            self._borrowed_ids.replace(reserved_ids)
        return self.facts.replace(facts)

    def set_aside(
        self, validated_arrivals: DataFrame, dates: Iterable[date] | None = None
    ) -> None:
        """Overwrite the rejected arrivals table, or only the given scheduled date partitions."""
        rejected = rejected_arrivals(validated_arrivals)
        with_date = rejected.withColumn(
            "scheduled_date", col("scheduled_time").cast("date")
        )
        self.rejected.replace_partitions(with_date, dates)

    def delay_events(self) -> DataFrame:
        """Return the mart rows without the stop and vehicle attributes."""
        weather = self.dim_weather.read()
        routes = self.dim_route.read()
        return mart.delay_events(self.facts.read(), weather, routes, self.settings)

    def analytics_master(self) -> DataFrame:
        """Return the mart with all columns."""
        stops = self.dim_stop.read()
        vehicles = self.dim_vehicle.read()
        return mart.analytics_master(self.delay_events(), stops, vehicles)

    def resolved_facts(self) -> DataFrame:
        """Return the facts with surrogate keys resolved to vehicle ID, minute and weather hour.

        The time dimension scan is limited to the ``time_id`` range of the facts.
        """
        facts = self.facts.read().drop("vehicle_id")
        min_time_id, max_time_id = facts.agg(F.min("time_id"), F.max("time_id")).first()
        minutes = self.dim_time.read().filter(
            col("id").between(min_time_id, max_time_id)
        )
        lookups = (
            minutes.selectExpr("id AS time_id", "timestamp AS time_minute"),
            self.dim_weather.read().selectExpr(
                "id AS weather_id", "timestamp AS weather_hour"
            ),
            self.dim_vehicle.read().selectExpr("id AS vehicle_key", "vehicle_id"),
        )
        for lookup in lookups:
            facts = facts.join(lookup, lookup.columns[0], "left")
        return facts.select(*schemas.ARRIVALS, "time_minute", "weather_hour")
