"""The command line: one subcommand per job, for a scheduler to call."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stopclock import schemas
from stopclock.operators.evaluation import PREDICTIONS_SCHEMA, residual_analysis
from stopclock.operators.snapshots import archive_stats
from stopclock.plans import (
    analysis,
    elt,
    mart,
    prediction,
    staging,
    timetables,
    warehouse,
    weather,
)
from stopclock.runtime.session import session_builder
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.archive import Archive
from stopclock.sources.database import Database
from stopclock.sources.feed_folders import read_feed_folders
from stopclock.sources.layers import Staging, Warehouse
from stopclock.sources.tables import Table, superseded_paths
from stopclock.streaming.elt import stream_elt
from stopclock.streaming.runner import Progress

# Where everything lies under --home, unless an option of the same name says otherwise.
LOCATIONS = {
    "vehicle_archive": "raw/vehicles",
    "weather_archive": "raw/weather",
    "feeds": "raw/timetables",
    "staging": "staging",
    "warehouse": "warehouse",
    "output": "output",
}


class Commands:
    """The subcommands. Each returns a true value if the run has to count as failed."""

    def __init__(
        self, spark: SparkSession, options: Namespace, settings: Settings
    ) -> None:
        self.spark = spark
        self.options = options
        self.settings = settings
        self.vehicle_archive = Archive(spark, options.vehicle_archive)
        self.weather_archive = Archive(spark, options.weather_archive)
        self.staging = Staging(spark, options.staging)
        self.warehouse = Warehouse(spark, options.warehouse, settings)
        self.export = f"{options.output}/mart_csv"

    def _input(self, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self.options.input
        )

    def _staged_events(self) -> tuple[DataFrame, DataFrame]:
        return self.staging.vehicles.read(), self.staging.weather.read()

    def archive_polls(self) -> None:
        """File a Parquet table of polled_at and payload in the vehicle archive."""
        staging.archive_polls(
            self._input(schemas.POLLS), self.vehicle_archive, self.settings
        )

    def archive_stats(self) -> None:
        """Show the size of the vehicle archive."""
        archive_stats(self.vehicle_archive.documents()).show()

    def backfill_weather(self) -> bool:
        """File weather for the snapshots that lack it, from a Parquet table of daily readings."""
        report = weather.backfill_weather(
            self.vehicle_archive,
            self.weather_archive,
            self._input(schemas.WEATHER_HISTORY),
            self.settings,
            days_back=self.options.days_back if self.options.mode == "recent" else None,
            as_of=self.options.as_of,
        )
        return report.run_failed

    def load_timetables(self) -> None:
        """Load the timetable folders into staging and the route and stop dimensions."""
        lines = read_feed_folders(self.spark, self.options.feeds)
        timetables.load_timetables(lines, self.staging, self.warehouse)

    def retire_feeds(self) -> None:
        """Take the feeds that ended before a date out of staging."""
        timetables.retire_feeds(self.staging, self.options.cutoff)

    def load_staging(self) -> None:
        """Reload the staged positions and weather from the archives."""
        documents = self.vehicle_archive.documents(), self.weather_archive.documents()
        staging.load_staging(*documents, self.staging, self.settings)

    def copy_to_database(self) -> None:
        """Replace the staged positions and weather in the database at spark.stopclock.jdbc.url."""
        staging.reload_staging_database(
            *self._staged_events(), Database.from_session(self.spark)
        )

    def import_facts(self) -> None:
        """Start the fact table from a Parquet table of facts that were stored elsewhere."""
        self.warehouse.import_facts(self._input(schemas.FACT_HISTORY))

    def build_warehouse(self) -> None:
        """Upsert the dimensions and the facts from staging."""
        warehouse.build_warehouse(
            *self._staged_events(), self.staging.timetables(), self.warehouse
        )

    def run_elt(self) -> None:
        """The nightly run: load-staging, then build-warehouse."""
        elt.run_elt(
            self.vehicle_archive, self.weather_archive, self.staging, self.warehouse
        )

    def stream_elt(self) -> None:
        """Like run-elt, but take in only the files that have landed since the last time."""
        stream_elt(
            self.vehicle_archive.stream(self.options.files_per_batch),
            self.weather_archive.stream(self.options.files_per_batch),
            self.staging,
            self.warehouse,
            Progress(
                f"{self.options.warehouse}/stream_state/progress", self.options.every
            ),
            archives=(self.vehicle_archive, self.weather_archive),
        )

    def check_integrity(self) -> bool:
        """Count the rows that break each key constraint, and fail if there are any."""
        tables = mart.read_tables(self.staging, self.warehouse)
        counts = mart.check_integrity(
            tables, f"{self.options.output}/violations", self.settings
        )
        counts.show(truncate=False)
        return not counts.filter("violations > 0").isEmpty()

    def register_catalog(self) -> None:
        """Enter the stored tables and the mart in Spark's catalog, for other tools to query."""
        mart.register_catalog(self.staging, self.warehouse, self.options.database)

    def sql(self) -> None:
        """Run one statement against the staging, warehouse and mart views."""
        mart.register_views(
            mart.read_tables(self.staging, self.warehouse), self.settings
        )
        self.spark.sql(self.options.statement).show(self.options.rows, truncate=False)

    def export_csv(self) -> None:
        """Export the mart as CSV."""
        mart.export_mart_csv(self.warehouse.analytics_master(), self.export)

    def analyse(self) -> None:
        """Write all report tables on the latest CSV export."""
        output = f"{self.options.output}/reports"
        tables = analysis.analyse_delays(self.spark, self.export, output, self.settings)
        tables["top_delayed_routes"].orderBy("rank").show(truncate=False)

    def train(self) -> None:
        """Train the delay model, and compare it with the mean baseline on held-out days."""
        events = self.warehouse.delay_events()
        output = f"{self.options.output}/study"
        tables = prediction.train_and_evaluate(
            events, output, self.settings, self.options.curves
        )
        tables["model_metrics"].show()

    def score(self) -> None:
        """Apply the saved model to the events from a date on, to see whether it still holds."""
        events = self.warehouse.delay_events().filter(
            col("scheduled_date") >= self.options.since
        )
        model = f"{self.options.output}/study/model"
        scores = Table(self.spark, f"{self.options.output}/scores", PREDICTIONS_SCHEMA)
        scores.replace(prediction.score_events(events, model, self.settings))
        residual_analysis(scores.read()).show(vertical=True)

    def superseded(self) -> None:
        """List the paths that no table uses any more, for a retention job to remove."""
        for root in (self.options.staging, self.options.warehouse, self.options.output):
            for path in superseded_paths(self.spark, root):
                print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stopclock", description=__doc__)
    parser.add_argument("--home", required=True, help="the folder that holds all data")
    parser.add_argument(
        "--settings", type=Path, help="a TOML file that overrides settings"
    )
    for name, default in LOCATIONS.items():
        parser.add_argument(
            f"--{name.replace('_', '-')}", help=f"default: HOME/{default}"
        )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(run: Callable[[Commands], bool | None]) -> ArgumentParser:
        command = commands.add_parser(run.__name__.replace("_", "-"), help=run.__doc__)
        command.set_defaults(run=run)
        return command

    add(Commands.archive_polls).add_argument("input")
    add(Commands.archive_stats)
    backfill = add(Commands.backfill_weather)
    backfill.add_argument("mode", choices=["all", "recent"])
    backfill.add_argument("input")
    backfill.add_argument("--days-back", type=int, default=2)
    backfill.add_argument("--as-of", type=date.fromisoformat, help="default: today")
    add(Commands.load_timetables)
    add(Commands.retire_feeds).add_argument("cutoff", type=date.fromisoformat)
    add(Commands.load_staging)
    add(Commands.copy_to_database)
    add(Commands.import_facts).add_argument("input")
    add(Commands.build_warehouse)
    add(Commands.run_elt)
    stream = add(Commands.stream_elt)
    stream.add_argument("--every", help='keep running, e.g. "5 minutes"')
    stream.add_argument(
        "--files-per-batch", type=int, default=10_000, help="of each archive"
    )
    add(Commands.check_integrity)
    add(Commands.register_catalog).add_argument("--database", default="stopclock")
    sql = add(Commands.sql)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=100, help="the most rows to print")
    add(Commands.export_csv)
    add(Commands.analyse)
    add(Commands.train).add_argument(
        "--curves", action="store_true", help="add learning curves"
    )
    add(Commands.score).add_argument("since", type=date.fromisoformat)
    add(Commands.superseded)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand, and return the exit status."""
    options = _build_parser().parse_args(arguments)
    for name, default in LOCATIONS.items():
        setattr(options, name, getattr(options, name) or f"{options.home}/{default}")
    settings = (
        Settings.from_toml(options.settings.read_text())
        if options.settings
        else DEFAULTS
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stopclock").setLevel(logging.INFO)
    has_failed = options.run(
        Commands(session_builder().getOrCreate(), options, settings)
    )
    return 1 if has_failed else 0
