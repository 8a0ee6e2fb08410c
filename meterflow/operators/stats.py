"""Aggregate helpers: NULL-safe Pearson correlation and equal-width histograms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-NULL; NULL for fewer than two
    pairs or a side without variance (never raises under ANSI mode). A spread
    within the rounding of the values counts as none."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    sx, sy = F.stddev_samp(xs), F.stddev_samp(ys)
    cov = F.covar_samp(xs, ys)
    varies = (sx > 1e-12 * F.max(F.abs(xs))) & (sy > 1e-12 * F.max(F.abs(ys)))
    r = F.least(F.greatest(cov / F.nullif(sx * sy, F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))
    return F.when((F.count(xs) >= 2) & varies, r)


def equal_width_bin(e: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 1..bins of ``e`` in [lo, hi]; the maximum falls in the last bin; all in bin 1 if lo = hi."""
    width = (hi - lo) / F.lit(bins)
    k = F.floor((e - lo) / width).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(k, F.lit(1)), F.lit(bins)))
