"""Seasonal robust anomaly detection, labelled fault injection and scoring.

Group statistics (medians and MADs per series, hour of day and month) are
grouped aggregates joined back, never whole-series windows, so a group of any
size aggregates partially before the shuffle. Seeded draws come from hashes of
(seed, series, position), so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.session import reused

MAD_SCALE = 1.4826
SUSTAINED_Z, SUSTAINED_RESID = 3.5, 0.30
SPIKE_Z, SPIKE_RESID = 6.0, 0.6
SEED = 20260626
EDGE_ROWS = 1000
MIN_ROWS = 2010
OUTAGES, OUTAGE_LEN, OUTAGE_FACTOR = 8, (3, 6), (0.02, 0.07)
SPIKES, SPIKE_FACTOR = 5, (3.2, 4.5)


def uniform(*parts: Column | str | int) -> Column:
    """Deterministic uniform draw in [0, 1) from the hash of ``parts``."""
    cols = [F.lit(p) if isinstance(p, (int, str)) and not (isinstance(p, str) and p.startswith("@")) else p
            for p in parts]
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52)))


def robust_z(df: DataFrame, key: str = "source_id", value: str = "active_power_kwh",
             approx_accuracy: int | None = None) -> DataFrame:
    """Adds ``resid`` and ``z`` against the median of the same (series, UTC hour, UTC month).

    z = resid / (1.4826 * MAD); z = 0 where MAD is 0 or the value is NULL. With
    ``approx_accuracy`` the medians are ``percentile_approx`` values (rank error
    at most n / accuracy) for groups too large for exact medians.
    """
    g = [key, "_h", "_m"]
    d = df.withColumns({"_h": F.hour("time"), "_m": F.month("time")})
    v = F.col(value)

    def med(c):
        if approx_accuracy:
            return F.percentile_approx(c, 0.5, approx_accuracy)
        return F.median(c)

    m = d.groupBy(*g).agg(med(v).alias("_med"))
    stats = (d.select(*g, value).join(m, g).groupBy(*g)
             .agg(F.first("_med").alias("_med"), med(F.abs(v - F.col("_med"))).alias("_mad")))
    out = d.join(stats, g, "left")
    resid = v - F.col("_med")
    z = F.when(v.isNull() | (F.col("_mad") == 0) | F.col("_mad").isNull(), F.lit(0.0)) \
        .otherwise(resid / (F.lit(MAD_SCALE) * F.col("_mad")))
    return out.withColumns({"resid": resid, "z": z}).drop("_h", "_m", "_med", "_mad")


def sustained(df: DataFrame, key: str = "source_id") -> DataFrame:
    """``base`` = |z| > 3.5 and |resid| > 0.3; ``sustained`` = base shared by the previous or next row."""
    base = F.coalesce((F.abs("z") > SUSTAINED_Z) & (F.abs("resid") > SUSTAINED_RESID), F.lit(False))
    w = Window.partitionBy(key).orderBy("time")
    out = df.withColumn("base", base)
    neighbour = F.lag("base", 1, False).over(w) | F.lead("base", 1, False).over(w)
    return out.withColumn("sustained", F.col("base") & neighbour)


def detect(df: DataFrame, key: str = "source_id", value: str = "active_power_kwh") -> DataFrame:
    """Flags sustained deviations or single hard spikes; returns (key, time, value, is_anomaly)."""
    s = sustained(robust_z(df, key, value), key)
    spike = F.coalesce((F.abs("z") > SPIKE_Z) & (F.abs("resid") > SPIKE_RESID), F.lit(False))
    return s.select(key, "time", F.col(value).alias("value"), (F.col("sustained") | spike).alias("is_anomaly"))


def positions(df: DataFrame, key: str = "source_id") -> DataFrame:
    """0-based row position ``pos`` and series length ``n`` per key in time order."""
    w = Window.partitionBy(key).orderBy("time")
    out = df.withColumn("pos", F.row_number().over(w) - 1)
    n = out.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return out.join(n, key)


def _draw_rows(series: DataFrame, key: str, kind: str, count: int, seed: int) -> DataFrame:
    """``count`` distinct positions in [EDGE, n - EDGE), uniformly without replacement.

    Positions are ranked by a seeded hash per series and the first ``count``
    kept: a per-series top-k over the eligible rows.
    """
    eligible = series.filter((F.col("pos") >= EDGE_ROWS) & (F.col("pos") < F.col("n") - EDGE_ROWS))
    r = uniform(F.lit(seed), F.lit(kind), F.col(key), F.col("pos"))
    w = Window.partitionBy(key).orderBy(r, "pos")
    return (eligible.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= count)
            .select(key, "pos", "_rank"))


def inject_faults(series: DataFrame, key: str = "source_id", value: str = "active_power_kwh",
                  seed: int = SEED, min_rows: int = MIN_ROWS) -> DataFrame:
    """Labelled back-test faults: 8 outages of 3-6 rows scaled by 0.02-0.07 and 5
    one-row spikes scaled by 3.2-4.5, away from both ends; overlaps multiply.

    Returns (key, time, value, truth) for series with more than ``min_rows`` rows.
    The numbered rows and the few faults are stored: the first are read for each
    kind of fault, the second are small enough to leave the rows where they are.
    """
    s = reused(positions(series.select(key, "time", value), key).filter(F.col("n") > min_rows))
    factors = reused(_fault_rows(fault_events(s, key, seed)).groupBy(key, "pos").agg(F.product("factor").alias("_f")))
    out = s.join(factors, [key, "pos"], "left")
    return out.select(key, "time", (F.col(value) * F.coalesce("_f", F.lit(1.0))).alias("value"),
                      F.col("_f").isNotNull().alias("truth"))


def fault_events(s: DataFrame, key: str = "source_id", seed: int = SEED) -> DataFrame:
    """The faults drawn for series with positions ``pos`` and length ``n``: (key, kind, pos, n_rows, factor)."""
    lo, hi = OUTAGE_LEN
    out_starts = _draw_rows(s, key, "outage", OUTAGES, seed)
    length = (F.lit(lo) + F.floor(uniform(F.lit(seed), F.lit("len"), F.col(key), F.col("pos"))
                                  * F.lit(hi - lo + 1))).cast("int")
    f_lo, f_hi = OUTAGE_FACTOR
    factor = F.lit(f_lo) + uniform(F.lit(seed), F.lit("depth"), F.col(key), F.col("pos")) * F.lit(f_hi - f_lo)
    outages = out_starts.select(key, F.lit("outage").alias("kind"), "pos", length.alias("n_rows"), factor.alias("factor"))
    s_lo, s_hi = SPIKE_FACTOR
    spikes = _draw_rows(s, key, "spike", SPIKES, seed).select(
        key, F.lit("spike").alias("kind"), "pos", F.lit(1).alias("n_rows"), (F.lit(s_lo) + uniform(F.lit(seed), F.lit("height"), F.col(key), F.col("pos"))
                     * F.lit(s_hi - s_lo)).alias("factor"))
    return outages.unionByName(spikes)


def _fault_rows(events: DataFrame) -> DataFrame:
    """One row for each position that a fault covers; ``first`` is where the fault begins."""
    return events.withColumn("first", F.col("pos")).withColumn(
        "pos", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n_rows") - 1)))


def event_scores(events: DataFrame, flags: DataFrame, key: str = "source_id") -> DataFrame:
    """Whether and how late each fault was noticed.

    ``flags`` holds (key, time, is_anomaly) for the series that ``events`` were
    drawn for. Each fault is an event of its own, also where faults overlap:
    ``event_id`` numbers the outages from 1 in time order, then the spikes.
    """
    rows = positions(flags, key).select(key, "pos", "time", "is_anomaly")
    seen = _fault_rows(events).join(rows, [key, "pos"]).groupBy(key, "kind", "first", "n_rows").agg(
        F.min("time").alias("start_time"), F.min(F.when(F.col("is_anomaly"), F.col("pos") - F.col("first"))).alias("delay_rows"))
    number = F.row_number().over(Window.partitionBy(key, "kind").orderBy("first"))
    return seen.select(
        key, (number + F.when(F.col("kind") == "spike", OUTAGES).otherwise(0)).alias("event_id"), "kind", "start_time",
        F.col("n_rows").cast("long").alias("n_rows"), F.col("delay_rows").isNotNull().alias("detected"), F.col("delay_rows").cast("long").alias("delay_rows"))


def scores(flags: DataFrame, key: str = "source_id") -> DataFrame:
    """Confusion counts, precision, recall (denominators floored at 1) and F1 per series."""
    f, t = F.col("is_anomaly"), F.col("truth")
    c = flags.groupBy(key).agg(
        F.count_if(f & t).alias("tp"), F.count_if(f & ~t).alias("fp"),
        F.count_if(~f & t).alias("fn"), F.count_if(~f & ~t).alias("tn"))
    p = F.round(F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1)), 2)
    r = F.round(F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1)), 2)
    c = c.withColumns({"precision": p, "recall": r})
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")), 2))
    return c.withColumn("f1", f1).select(
        key, (F.col("tp") + F.col("fn")).cast("long").alias("injected"),
        (F.col("tp") + F.col("fp")).cast("long").alias("flagged"),
        *[F.col(x).cast("long") for x in ("tp", "fp", "fn", "tn")], "precision", "recall", "f1")


def context_window(flags: DataFrame, key: str = "source_id", radius: int = 400) -> DataFrame:
    """Rows around flag number floor(f / 3) of each series (positions c - r to c + r - 1),
    or positions 0 to 2r - 1 when nothing is flagged."""
    w = Window.partitionBy(key).orderBy("time")
    p = flags.withColumns({"_pos": F.row_number().over(w) - 1,
                           "_k": F.sum(F.col("is_anomaly").cast("int")).over(w) - 1})
    f = p.groupBy(key).agg(F.count_if("is_anomaly").alias("_f"))
    centre = (p.filter("is_anomaly").join(f, key)
              .filter(F.col("_k") == F.floor(F.col("_f") / 3)).select(key, F.col("_pos").alias("_c")))
    p = p.join(centre, key, "left")
    lo = F.when(F.col("_c").isNull(), F.lit(0)).otherwise(F.greatest(F.col("_c") - radius, F.lit(0)))
    hi = F.when(F.col("_c").isNull(), F.lit(2 * radius - 1)).otherwise(F.col("_c") + radius - 1)
    return p.filter((F.col("_pos") >= lo) & (F.col("_pos") <= hi)).select(key, "time", "value", "is_anomaly")


def inject_defects(series: DataFrame, key: str = "source_id", value: str = "active_power_kwh",
                   seed: int = SEED) -> DataFrame:
    """Seeded data defects: floor(0.4%) NULLs, then max(3, floor(0.05%)) spikes at
    3-6 times the series maximum, then floor(0.3%) rows removed. ``defect`` is
    the last change a row received ('null', 'spike' or 'none')."""
    s = series.select(key, "time", value)
    stats = s.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max(value).alias("_max"))
    d = s.join(stats, key)
    ranks = {}
    for kind in ("null", "spike", "drop"):
        r = uniform(F.lit(seed), F.lit(kind), F.col(key), F.unix_micros("time"))
        ranks[kind] = F.row_number().over(Window.partitionBy(key).orderBy(r, "time"))
    d = d.withColumns({f"_r_{k}": v for k, v in ranks.items()})
    n = F.col("n")
    is_null = F.col("_r_null") <= F.floor(n * 0.004)
    is_spike = F.col("_r_spike") <= F.least(F.greatest(F.lit(3), F.floor(n * 0.0005)), n)
    dropped = F.col("_r_drop") <= F.floor(n * 0.003)
    factor = F.lit(3.0) + uniform(F.lit(seed), F.lit("factor"), F.col(key), F.unix_micros("time")) * F.lit(3.0)
    v = (F.when(is_spike, F.col("_max") * factor).when(is_null, F.lit(None).cast("double"))
         .otherwise(F.col(value)))
    defect = F.when(is_spike, "spike").when(is_null, "null").otherwise("none")
    return d.filter(~dropped).select(key, "time", v.alias(value), defect.alias("defect"))
