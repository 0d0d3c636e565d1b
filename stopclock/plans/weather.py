"""Backfill the weather archive for vehicle snapshots with missing weather."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame

from stopclock.functions.clock import local_now
from stopclock.operators import weather
from stopclock.operators.snapshots import snapshot_index
from stopclock.runtime.scratch import materialize
from stopclock.settings import DEFAULTS, Settings
from stopclock.sources.archive import Archive

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """Snapshot counts by backfill status, plus the per-snapshot outcomes."""

    present: int
    collected: int
    failed: int
    outcomes: DataFrame = field(repr=False)

    @property
    def run_failed(self) -> bool:
        """Whether weather was missing and none could be backfilled. Partial gaps are expected."""
        return self.failed > 0 and self.collected == 0


def backfill_weather(
    vehicle_archive: Archive,
    weather_archive: Archive,
    history: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    days_back: int | None = None,
    as_of: date | None = None,
) -> BackfillReport:
    """Backfill missing snapshot weather with the nearest same-day hourly reading in ``history``.

    All snapshots are scanned unless ``days_back`` limits the scan to the date folders for ``as_of``
    (today by default) and that many preceding days. Existing documents are never modified.
    """
    date_folders = None
    if days_back is not None:
        end_date = as_of or local_now(settings.zone).date()
        date_folders = [
            str(end_date - timedelta(days=offset)) for offset in range(days_back + 1)
        ]

    weather_archive.create()
    index = snapshot_index(vehicle_archive.documents(date_folders), settings)
    existing_weather = weather_archive.documents(date_folders)
    outcomes = materialize(
        weather.match_weather(index, existing_weather, history, settings)
    )
    report = BackfillReport(*outcomes.agg(*weather.status_counts()).first(), outcomes)
    if report.collected:
        weather_archive.add(weather.weather_documents(outcomes, settings))
    log.log(logging.ERROR if report.run_failed else logging.INFO, "%s", report)
    return report
