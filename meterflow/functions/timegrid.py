"""Hourly UTC grid arithmetic on timestamps, done in integer microseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def epoch_us(day: str) -> int:
    """Microseconds since the epoch of ``day`` 00:00 UTC ('YYYY-MM-DD')."""
    d = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    return int(d.timestamp()) * 1_000_000


def grid_hours(start: str, end: str) -> int:
    """Hours from ``start`` 00:00 to ``end`` 23:00 inclusive."""
    return (epoch_us(end) - epoch_us(start)) // HOUR_US + 24


def on_grid(time: Column, start: str, end: str) -> Column:
    """True where ``time`` is exactly on an hour within the grid."""
    us = F.unix_micros(time)
    lo, hi = epoch_us(start), epoch_us(end) + 23 * HOUR_US
    return (us >= F.lit(lo)) & (us <= F.lit(hi)) & ((us - F.lit(lo)) % F.lit(HOUR_US) == 0)


def grid_pos(time: Column, start: str) -> Column:
    """0-based hour position of an on-grid ``time``."""
    return ((F.unix_micros(time) - F.lit(epoch_us(start))) / F.lit(HOUR_US)).cast("long")


def pos_time(pos: Column, start: str) -> Column:
    """Timestamp of grid position ``pos``."""
    return F.timestamp_micros(F.lit(epoch_us(start)) + pos * F.lit(HOUR_US))
