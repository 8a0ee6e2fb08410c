"""Energy-domain scalar formulas: degree-hours, turbine power curve, sub-meter
reconciliation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEATING_BASE_C = 18.0
COOLING_BASE_C = 24.0
RATED_KW = 3600.0
CUT_IN_MS, RATED_MS, CUT_OUT_MS = 3.0, 12.0, 25.0
SUBMETER_CAP = 0.92


def heating_degree(t: Column, base: float = HEATING_BASE_C) -> Column:
    """max(base - t, 0); NULL for a NULL temperature."""
    return F.when(t.isNotNull(), F.greatest(F.lit(base) - t, F.lit(0.0)))


def cooling_degree(t: Column, base: float = COOLING_BASE_C) -> Column:
    """max(t - base, 0); NULL for a NULL temperature."""
    return F.when(t.isNotNull(), F.greatest(t - F.lit(base), F.lit(0.0)))


def heating_degree_zero_null(t: Column, base: float = HEATING_BASE_C) -> Column:
    """greatest(base - t, 0) with NULL counted as 0, as a stored view computes it."""
    return F.coalesce(F.greatest(F.lit(base) - t, F.lit(0.0)), F.lit(0.0))


def cooling_degree_zero_null(t: Column, base: float = COOLING_BASE_C) -> Column:
    return F.coalesce(F.greatest(t - F.lit(base), F.lit(0.0)), F.lit(0.0))


def theoretical_power(ws: Column, rated: float = RATED_KW, cut_in: float = CUT_IN_MS,
                      rated_speed: float = RATED_MS, cut_out: float = CUT_OUT_MS) -> Column:
    """Rated power curve: cubic from cut-in to rated speed, flat to cut-out, else 0."""
    cubic = F.lit(rated) * F.pow((ws - F.lit(cut_in)) / F.lit(rated_speed - cut_in), F.lit(3.0))
    return (
        F.when(ws.isNull(), F.lit(None).cast("double"))
        .when((ws >= cut_in) & (ws < rated_speed), cubic)
        .when((ws >= rated_speed) & (ws < cut_out), F.lit(rated))
        .otherwise(F.lit(0.0))
    )


def submeter_scale(main: Column, subs: list[Column], cap_share: float = SUBMETER_CAP) -> Column:
    """Factor that brings the sub-meter sum down to ``cap_share`` of the main meter.

    1.0 where the sum is within the cap or any of the inputs is NULL.
    """
    cap = F.lit(cap_share) * main
    tot = subs[0]
    for s in subs[1:]:
        tot = tot + s
    return F.when(cap.isNotNull() & tot.isNotNull() & (tot > cap),
                  cap / F.greatest(tot, F.lit(1e-9))).otherwise(F.lit(1.0))
