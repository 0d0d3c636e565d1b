"""Numeric column helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, sin, when


def clip(value: Column, limit: int) -> Column:
    """Clip a value to ``[-limit, limit]``. Preserves nulls, unlike ``least`` and ``greatest``."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def encode_cyclic(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a cyclic value as sine and cosine, so the end of a cycle is adjacent to its start."""
    angle = value * math.tau / period
    return sin(angle), cos(angle)
