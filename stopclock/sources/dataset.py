"""Input datasets stored as a folder of Parquet tables, each at ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stopclock import schemas
from stopclock.operators import dimensions, mart
from stopclock.operators.arrivals import Timetables
from stopclock.runtime.folders import escape_glob
from stopclock.runtime.scratch import materialize, scratch_path
from stopclock.runtime.session import run_concurrently
from stopclock.settings import Settings
from stopclock.sources.archive import Archive
from stopclock.sources.layers import Warehouse

TABLES: dict[str, schemas.Schema] = {
    "vehicle_snapshots": schemas.DOCUMENTS,
    "weather_snapshots": schemas.DOCUMENTS,
    "weather_history": schemas.WEATHER_HISTORY,
    "feed_lines": schemas.FEED_LINES,
    **schemas.STAGING,
    "fact_history": schemas.FACT_HISTORY,
}

# Year range covered by queries over a dataset.
STUDY_SETTINGS = Settings(start_year=2025, end_year=2026)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty scratch warehouse for the study's year range."""
    return Warehouse(spark, scratch_path(spark), STUDY_SETTINGS)


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables and derives the dimensions and mart without a warehouse."""

    spark: SparkSession
    root: str
    settings: Settings = STUDY_SETTINGS

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self._path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. The path is a glob so that single-file tables also work."""
        root = escape_glob(self.root)
        reader = self.spark.readStream.schema(schemas.to_ddl(TABLES[name]))
        return reader.option("maxFileAge", "36500d").parquet(
            f"{root}/{{{name}}}.parquet"
        )

    def archives(self) -> tuple[Archive, Archive]:
        """Return the vehicle and weather archives. New documents go to a scratch folder."""
        root = scratch_path(self.spark)
        return (
            Archive(self.spark, f"{root}/vehicles", landed=self["vehicle_snapshots"]),
            Archive(self.spark, f"{root}/weather", landed=self["weather_snapshots"]),
        )

    def timetables(self) -> Timetables:
        gtfs_dfs = (
            self[f"stg_gtfs_{name}"] for name in ("routes", "stops", "stop_times")
        )
        return Timetables(self["gtfs_feeds"], *gtfs_dfs)

    def dim_weather(self) -> DataFrame:
        return dimensions.dim_weather(self["stg_weather"])

    def dim_vehicle(self) -> DataFrame:
        return dimensions.dim_vehicle(self["stg_vehicles"])

    def dim_route(self) -> DataFrame:
        return dimensions.dim_route(self["stg_gtfs_routes"], self["gtfs_feeds"])

    def dim_stop(self) -> DataFrame:
        return dimensions.dim_stop(self["stg_gtfs_stops"], self["gtfs_feeds"])

    def facts(self) -> DataFrame:
        return dimensions.with_dimension_keys(self["fact_history"], self.settings)

    def lookups(self) -> list[DataFrame]:
        """Return the weather and route dimensions, which determine which arrivals become facts."""
        return self._for_joins(self.dim_weather, self.dim_route)

    def delay_events(self) -> DataFrame:
        """Return the mart rows without the stop and vehicle attributes."""
        return mart.delay_events(self.facts(), *self.lookups(), self.settings)

    def analytics_master(self) -> DataFrame:
        """Return the mart with all columns."""
        weather, routes, stops, vehicles = self._for_joins(
            self.dim_weather, self.dim_route, self.dim_stop, self.dim_vehicle
        )
        events = mart.delay_events(self.facts(), weather, routes, self.settings)
        return mart.analytics_master(events, stops, vehicles)

    def tables(self) -> dict[str, DataFrame]:
        """Return the staging and warehouse tables as lazy DataFrames, keyed by table name."""
        weather = self.dim_weather()
        years = dimensions.calendar_years(weather, self.settings)
        return {
            **{name: self[name] for name in schemas.STAGING},
            "dim_time": dimensions.dim_time(self.spark, years),
            "dim_weather": weather,
            "dim_vehicle": self.dim_vehicle(),
            "dim_route": self.dim_route(),
            "dim_stop": self.dim_stop(),
            "fact_vehicle_event": self.facts(),
        }

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def _for_joins(self, *builders: Callable[[], DataFrame]) -> list[DataFrame]:
        """Materialize dimensions so that Spark chooses join strategies from their actual sizes.

        The planner overestimates the size of aggregates and would otherwise shuffle the fact table
        even when joining a small dimension.
        """
        tasks = (lambda build=build: materialize(build()) for build in builders)
        return run_concurrently(self.spark, *tasks)
