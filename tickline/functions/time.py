"""Tick arithmetic in event time, on microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def floor_tick(ts: Column, origin_us: int, tick_us: int) -> Column:
    """Tick number b = floor((ts - origin) / tick) + 1, exact in integer arithmetic."""
    d = F.unix_micros(ts) - F.lit(origin_us)
    return ((d - F.pmod(d, F.lit(tick_us))) / F.lit(tick_us)).cast("long") + F.lit(1)
