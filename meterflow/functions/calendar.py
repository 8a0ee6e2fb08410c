"""Calendar, season and cyclical encodings of a UTC timestamp."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by month number.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def hour(time: Column) -> Column:
    return F.hour(time)


def dow_monday0(time: Column) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(time)


def dow_sunday0(time: Column) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(time) - 1


def is_weekend(time: Column) -> Column:
    """1 on Saturday and Sunday (UTC), else 0."""
    return (F.weekday(time) >= 5).cast("int")


def season(month: Column) -> Column:
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = month.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def cyclical(time: Column) -> dict[str, Column]:
    """Sine and cosine of hour of day (period 24) and day of year (period 365)."""
    h = F.hour(time).cast("double")
    d = F.dayofyear(time).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(F.lit(two_pi) * h / F.lit(24.0)),
        "hour_cos": F.cos(F.lit(two_pi) * h / F.lit(24.0)),
        "doy_sin": F.sin(F.lit(two_pi) * d / F.lit(365.0)),
        "doy_cos": F.cos(F.lit(two_pi) * d / F.lit(365.0)),
    }


def calendar_columns(time: Column) -> dict[str, Column]:
    return {
        "hour": F.hour(time),
        "dow": dow_monday0(time),
        "month": F.month(time),
        "is_weekend": is_weekend(time),
    }
