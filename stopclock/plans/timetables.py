"""Load and retire GTFS feed versions."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stopclock.functions.clock import local_now
from stopclock.operators import dimensions, feeds
from stopclock.operators.arrivals import Timetables
from stopclock.runtime.scratch import materialize
from stopclock.runtime.session import run_concurrently
from stopclock.schemas import FEED_FILES
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.layers import Staging, Warehouse
from stopclock.sources.tables import partition_values

log = logging.getLogger(__name__)


def register_feeds(
    folders: DataFrame, staging: Staging, settings: Settings = DEFAULTS
) -> None:
    """Upsert the folders' feed versions into the registry, marking them most recently loaded."""
    staging.recover_timetables()
    # Staged rows may reference an unregistered feed id; a new feed must not reuse that id.
    staged_feed_ids = [
        int(feed_id)
        for table in staging.feed_files.values()
        for feed_id in table.partitions()
    ]
    now = local_now(settings.zone)
    entries = feeds.build_registry_entries(
        folders, staging.feeds.read(), now, max(staged_feed_ids, default=0)
    )
    staging.feeds.upsert(
        entries, ["id"], ["feed_start_date", "feed_end_date", "loaded_at"]
    )


def stage_feeds(
    lines: DataFrame,
    staging: Staging,
    settings: Settings = DEFAULTS,
    files: Collection[str] = tuple(FEED_FILES),
) -> DataFrame:
    """Register the valid feed folders and overwrite their partitions in the staging tables.

    If a folder is missing a file, its feed ends up with no rows in that table. The registry is
    written first, so a retry assigns each version the same id. Returns the loaded folders.
    """
    folders = materialize(feeds.loaded_folders(lines))
    register_feeds(folders, staging, settings)
    registered_feeds = staging.feeds.read().selectExpr("feed_version", "id AS feed_id")
    folders = folders.join(registered_feeds, "feed_version")
    feed_ids = partition_values(folders, "feed_id")

    def stage_table(table_name: str) -> None:
        parsed_df = feeds.parse_feed_table(lines, table_name, folders, tag="feed_id")
        row_count = staging.feed_files[table_name].replace_partitions(
            parsed_df, feed_ids
        )
        log.info("staged %d %s of %d feeds", row_count, table_name, len(feed_ids))

    run_concurrently(
        staging.spark, *(partial(stage_table, table_name) for table_name in files)
    )
    return folders


def refresh_network(timetables: Timetables, warehouse: Warehouse) -> None:
    """Upsert the route and stop dimensions. Later feeds take precedence; no rows are deleted."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.upsert_routes(
            dimensions.dim_route(timetables.routes, timetables.feeds)
        ),
        lambda: warehouse.upsert_stops(
            dimensions.dim_stop(timetables.stops, timetables.feeds)
        ),
    )


def _warn_about_skipped_folders(lines: DataFrame) -> None:
    skipped_folders = feeds.scan_feed_info(lines).filter(col("status") != feeds.LOADED)
    for folder in skipped_folders.toLocalIterator():
        log.warning(
            "skipping the timetable folder %s: %s", folder.feed_dir, folder.status
        )


def load_timetables(
    lines: DataFrame, staging: Staging, warehouse: Warehouse
) -> DataFrame:
    """Load feed folders into staging and the dimensions, and return the loaded folders.

    ``lines`` comes from :func:`stopclock.sources.feed_folders.read_feed_folders`.
    """
    folders, _ = run_concurrently(
        staging.spark,
        partial(stage_feeds, lines, staging, warehouse.settings),
        partial(_warn_about_skipped_folders, lines),
    )
    refresh_network(staging.timetables(), warehouse)
    return folders


def retire_feeds(staging: Staging, cutoff: date) -> list[int]:
    """Delete feeds that ended before ``cutoff`` from staging, and return their ids.

    Partitions are dropped without rewriting data. The registry is updated last, so a retry after
    an interruption still finds the expired feeds.
    """
    staging.recover_timetables()
    registry = staging.feeds.read()
    has_expired = col("feed_end_date") < cutoff
    expired_ids = partition_values(registry.filter(has_expired), "id")
    if expired_ids:
        for table in staging.feed_files.values():
            table.drop_partitions(expired_ids)
        staging.feeds.replace(registry.filter(~has_expired))
    log.info("retired %d feeds", len(expired_ids))
    return sorted(expired_ids)
