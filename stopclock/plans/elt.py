"""Nightly ELT job, from the raw archives to the fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from stopclock.operators.arrivals import Timetables
from stopclock.plans.staging import StagingReport, load_staging
from stopclock.plans.warehouse import WarehouseReport, build_warehouse
from stopclock.sources.archive import Archive
from stopclock.sources.layers import Staging, Warehouse


@dataclass(frozen=True)
class EltReport:
    """Row counts from the staging and warehouse loads."""

    staging: StagingReport
    warehouse: WarehouseReport


def run_elt(
    vehicle_archive: Archive,
    weather_archive: Archive,
    staging: Staging,
    warehouse: Warehouse,
    timetables: Timetables | None = None,
) -> EltReport:
    """Reload staging from both archives, then load the warehouse from the staged data.

    Timetables are loaded by a separate job; by default, those in ``staging`` are used.
    """
    documents = vehicle_archive.documents(), weather_archive.documents()
    staging_report = load_staging(*documents, staging, warehouse.settings)
    positions = staging.vehicles.read()
    weather = staging.weather.read()
    warehouse_report = build_warehouse(
        positions, weather, timetables or staging.timetables(), warehouse
    )
    return EltReport(staging_report, warehouse_report)
