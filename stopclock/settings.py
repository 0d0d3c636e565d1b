"""Configuration shared by all jobs."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """City- and study-specific configuration, with defaults for Budapest."""

    # All stored timestamps are wall-clock times in this time zone.
    zone: str = "Europe/Budapest"

    # Inclusive year bounds for the time dimension and the mart. Derived from the data if unset.
    start_year: int | None = None
    end_year: int | None = None

    # Polling is less frequent during office hours on working days. Days start at Monday = 0.
    polling_weekend: tuple[int, ...] = (4, 5, 6)
    office_hours: tuple[int, int] = (9, 17)
    office_interval_minutes: int = 15
    usual_interval_minutes: int = 5

    # Weather backfill source and location, and the maximum gap between a reading and its snapshot.
    weather_source: str = "hourly history"
    place: str = "Budapest"
    place_lat: float = 47.4973
    place_lon: float = 19.0408
    max_reading_gap_seconds: int = 3600

    # Positions in a stop's bounding box are candidates; those within the radius are arrivals.
    box_lat_degrees: float = 0.002
    box_lon_degrees: float = 0.003
    arrival_radius_m: float = 50.0

    # Delay prediction model parameters.
    model_routes: int = 50
    clip_seconds: int = 1800
    sequence_steps: int = 12
    max_epochs: int = 5
    patience: int = 2

    def __post_init__(self) -> None:
        if self.start_year and self.end_year and self.end_year < self.start_year:
            raise ValueError("end_year must not lie before start_year")
        for name in _POSITIVE_FIELDS:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    @property
    def fixed_years(self) -> range:
        """The inclusive range of configured years, or an empty range if either bound is unset."""
        has_bounds = self.start_year and self.end_year
        return range(self.start_year, self.end_year + 1) if has_bounds else range(0)

    @classmethod
    def from_toml(cls, text: str) -> Settings:
        """Parse overrides from a flat TOML document. Unknown keys raise an error."""
        overrides = tomllib.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )


_POSITIVE_FIELDS = (
    "box_lat_degrees",
    "box_lon_degrees",
    "arrival_radius_m",
    "model_routes",
    "clip_seconds",
    "sequence_steps",
    "max_epochs",
    "patience",
)

DEFAULTS = Settings()
