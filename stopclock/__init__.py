"""Transit punctuality analytics on Spark: from vehicle positions to delay reports and forecasts."""

from stopclock.settings import Settings

__all__ = ["Settings"]
