"""Cleaning raw readings into hourly series: first-arrival deduplication, MAD
despiking, hourly grid alignment, short-gap interpolation, completeness scores.

Every operator is keyed by the series column, so any number of meters, turbines
or stations is cleaned in one job. Grids are never materialised in the cleaning
path: a gap can only be filled within ``limit`` rows of the last reading before
it, so each reading spawns at most ``limit`` candidate rows and the work grows
with the readings, not with the grid.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.timegrid import grid_hours, grid_pos, on_grid, pos_time
from meterflow.schemas import CONSUMPTION_MEASURES, GENERATION_MEASURES, WEATHER_MEASURES
from meterflow.session import reused

MAD_SCALE = 1.4826
DESPIKE_Z = 6.0
ZERO_MAD = 1e-9
GAP_LIMIT = 3
GRID_START = "2023-01-01"
GRID_END = "2024-12-31"


@dataclass(frozen=True)
class SeriesSpec:
    """How one dataset is cleaned: its key, arrival order and measures."""

    key: str
    order: str
    primary: str
    measures: tuple[str, ...]
    static: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    time: str = "time"
    start: str = GRID_START
    end: str = GRID_END
    limit: int = GAP_LIMIT

    @property
    def grid_rows(self) -> int:
        return grid_hours(self.start, self.end)

    @property
    def value_columns(self) -> list[str]:
        return [*self.measures, *self.carried, *self.static]


CONSUMPTION = SeriesSpec("source_id", "seq_no", "active_power_kwh", CONSUMPTION_MEASURES)
GENERATION = SeriesSpec("source_id", "seq_no", "power_kw", GENERATION_MEASURES)
WEATHER = SeriesSpec("station_id", "obs_id", "tavg_c", WEATHER_MEASURES,
                     static=("source_station",), carried=("sky_cond",))


def dedup_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` value.

    Rows sharing keys and order value are copies, so the choice among them does
    not matter. The kept row stays even if its measures are NULL. Written as
    ``row_number() = 1``, which Spark plans with a partial group limit before
    the shuffle, so re-deliveries collapse map-side; the keys include the
    timestamp, so a busy series spreads over all partitions.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("_first", F.row_number().over(w)).filter(F.col("_first") == 1).drop("_first")


def series_median(df: DataFrame, key: str | list[str], value: Column | str, name: str) -> DataFrame:
    """Exact median per key (even counts average the middle two); no row for keys without a value.

    Approximate quantiles just below and above the middle bracket the median.
    Values under the bracket are only counted and those over it left out, so a
    series with very many readings never has all its values in one task.
    The brackets are stored, so that Spark knows how small they are and does not
    gather each series' values to join them.
    """
    keys = [key] if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    rows = df.select(*keys, v.alias("_v")).filter(F.col("_v").isNotNull())
    bracket = reused(rows.groupBy(*keys).agg(
        F.percentile_approx("_v", [0.49, 0.51], 10000).alias("_bracket"), F.count("_v").alias("_n")))
    inside = F.when(F.col("_v") >= F.col("_bracket")[0], F.col("_v"))
    counts = (rows.join(bracket, keys).filter(F.col("_v") <= F.col("_bracket")[1])
              .groupBy(*keys, "_n", inside.alias("_v")).agg(F.count(F.lit(1)).alias("_rows")))
    rank = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()))
    ranked = counts.withColumn("_rank", rank)
    middle = ranked.groupBy(*keys).agg(
        F.min(F.when(2 * F.col("_rank") >= F.col("_n"), F.col("_v"))).alias("_low"),
        F.min(F.when(2 * F.col("_rank") > F.col("_n"), F.col("_v"))).alias("_high"))
    return middle.select(*keys, F.when(F.col("_low") == F.col("_high"), F.col("_low"))
                         .otherwise(0.5 * F.col("_low") + 0.5 * F.col("_high")).alias(name))


def spread(df: DataFrame, key: str, col: str) -> DataFrame:
    """Median and MAD of ``col`` over every row of a series. ``df`` is read several times."""
    med = reused(series_median(df, key, col, "_med"))
    mad = series_median(df.select(key, col).join(med, key), key, F.abs(F.col(col) - F.col("_med")), "_mad")
    return med.join(mad, key)


def despike_mad(df: DataFrame, key: str, col: str, z: float = DESPIKE_Z, scale: float = MAD_SCALE,
                zero_mad: float = ZERO_MAD, stored_spread: DataFrame | None = None) -> DataFrame:
    """Null out ``col`` where |v - median| / (scale * MAD) > z, per ``key``.

    Median and MAD cover every row of the series; ``stored_spread`` has them if
    they are known. A MAD of 0 is replaced by ``zero_mad``, so a series that is
    mostly one constant loses every other value. Adds the boolean ``is_spike``.
    """
    # Stored, so that Spark knows how small they are and leaves the readings where they are.
    out = df.join(reused(spread(df, key, col)) if stored_spread is None else stored_spread, key, "left")
    mad_eff = F.when(F.col("_mad") == 0, F.lit(zero_mad)).otherwise(F.col("_mad"))
    robust = F.abs(F.col(col) - F.col("_med")) / (F.lit(scale) * mad_eff)
    spike = F.coalesce(F.col(col).isNotNull() & (robust > F.lit(z)), F.lit(False))
    return (out.withColumn("is_spike", spike)
            .withColumn(col, F.when(F.col("is_spike"), F.lit(None).cast("double"))
                        .otherwise(F.col(col)))
            .drop("_med", "_mad"))


def _pairs(col: str, pos: str) -> Column:
    return F.when(F.col(col).isNotNull(), F.struct(F.col(pos).alias("p"), F.col(col).alias("v")))


def interpolate_linear(df: DataFrame, key: str, pos: str, cols: list[str] | tuple[str, ...],
                       limit: int = GAP_LIMIT) -> DataFrame:
    """Linear fill of the first ``limit`` positions of every interior NULL run.

    Works per column and per ``key`` in ``pos`` order. Positions need not be
    contiguous: a missing position counts as NULL, so the slope always spans the
    whole gap (0, _, _, _, _, _, 6 becomes 0, 1, 2, 3, _, _, 6). Runs at either
    end stay NULL. Uses a running ``last`` and ``lead ... ignore nulls``, both
    linear in the series length.
    """
    w = Window.partitionBy(key).orderBy(pos)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df
    for c in cols:
        out = out.withColumn(f"_pt_{c}", _pairs(c, pos))
    for c in cols:
        prev = F.last(F.col(f"_pt_{c}"), ignorenulls=True).over(before)
        nxt = F.expr(f"lead(_pt_{c}, 1, null, true)").over(w)
        out = out.withColumn(f"_prev_{c}", prev).withColumn(f"_next_{c}", nxt)
    for c in cols:
        p0, a = F.col(f"_prev_{c}.p"), F.col(f"_prev_{c}.v")
        p1, b = F.col(f"_next_{c}.p"), F.col(f"_next_{c}.v")
        p = F.col(pos)
        fill = a + (b - a) * (p - p0) / (p1 - p0)
        cond = (F.col(c).isNull() & F.col(f"_prev_{c}").isNotNull()
                & F.col(f"_next_{c}").isNotNull() & ((p - p0) <= F.lit(limit)))
        out = out.withColumn(c, F.when(cond, fill).otherwise(F.col(c)))
    return out.drop(*[f"_{k}_{c}" for c in cols for k in ("pt", "prev", "next")])


def fill_forward_backward(df: DataFrame, key: str, pos: str, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Each NULL takes the latest earlier non-NULL value, else the earliest later one."""
    w = Window.partitionBy(key).orderBy(pos)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = df
    for c in cols:
        out = out.withColumn(c, F.coalesce(
            F.col(c), F.last(F.col(c), ignorenulls=True).over(before),
            F.expr(f"lead({c}, 1, null, true)").over(w)))
    return out


def on_grid_rows(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Rows exactly on an hour of the grid, with their 0-based position ``pos``."""
    t = F.col(spec.time)
    return df.filter(on_grid(t, spec.start, spec.end)).withColumn("pos", grid_pos(t, spec.start))


def gap_candidates(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """On-grid rows plus, after each, up to ``limit`` absent hours before the next row.

    Absent hours are all NULL. Hours further into a gap can never be filled,
    so they are not generated; nor are hours after a series' last reading.
    """
    w = Window.partitionBy(spec.key).orderBy("pos")
    room = F.lead("pos").over(w) - F.col("pos") - F.lit(1)
    with_room = df.withColumn("_room", room)
    with_room = with_room.withColumn("_room", F.when(
        F.col("_room").isNotNull(), F.least(F.lit(spec.limit), F.col("_room"))).otherwise(F.lit(0)))
    exploded = with_room.withColumn("_k", F.explode(F.sequence(F.lit(0), F.col("_room").cast("int"))))
    cols = [F.col(spec.key), (F.col("pos") + F.col("_k")).alias("pos")]
    for c in spec.value_columns:
        cols.append(F.when(F.col("_k") == 0, F.col(c)).alias(c))
    return exploded.select(*cols)


def clean_despiked(despiked: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Align despiked rows to the hourly grid, fill short gaps, score and drop long gaps.

    Returns one row per kept grid hour with the measures, carried and static
    columns and ``completeness`` (1.0 original, 0.5 imputed).
    """
    grid = gap_candidates(on_grid_rows(despiked, spec), spec)
    grid = grid.withColumn("_present", F.col(spec.primary).isNotNull())
    filled = interpolate_linear(grid, spec.key, "pos", spec.measures, spec.limit)
    if spec.static:
        filled = fill_forward_backward(filled, spec.key, "pos", spec.static)
    kept = filled.filter(F.col(spec.primary).isNotNull())
    completeness = F.when(F.col("_present"), F.lit(1.0)).otherwise(F.lit(0.5))
    return kept.select(
        spec.key, pos_time(F.col("pos"), spec.start).alias(spec.time),
        *spec.measures, *spec.carried, *spec.static, completeness.alias("completeness"))


def cleaning_stats(despiked: DataFrame, clean: DataFrame, spec: SeriesSpec, dataset: str) -> DataFrame:
    """Per-series cleaning report from the despiked rows and the cleaned rows.

    ``raw_rows`` counts deduplicated rows (off-hour and out-of-range included);
    ``spikes_removed`` counts the values despiking removed;
    ``long_gaps_masked = grid_rows - clean_rows``; ``gaps_imputed`` counts the
    kept rows that were imputed. Series with rows but no kept hour are listed
    with zero clean rows and a NULL mean completeness.
    """
    raw = despiked.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("is_spike")).alias("spikes_removed"))
    kept = clean.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if(F.col("completeness") < 1.0).alias("gaps_imputed"),
        F.round(F.avg("completeness"), 4).alias("mean_completeness"))
    grid = F.lit(spec.grid_rows).cast("long")
    clean_rows = F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long")
    return raw.join(kept, spec.key, "left").select(
        F.lit(dataset).alias("dataset"),
        F.col(spec.key).cast("long").alias("series_id"),
        F.col("raw_rows").cast("long"), grid.alias("grid_rows"),
        F.col("spikes_removed").cast("long"),
        F.coalesce(F.col("gaps_imputed"), F.lit(0)).cast("long").alias("gaps_imputed"),
        (grid - clean_rows).alias("long_gaps_masked"),
        clean_rows.alias("clean_rows"),
        F.col("mean_completeness"))


def align_to_grid(df: DataFrame, key: str, cols: list[str], start: str = GRID_START,
                  end: str = GRID_END, time: str = "time", keys: DataFrame | None = None) -> DataFrame:
    """Full hourly grid per key with ``cols`` from the row exactly at that hour, else NULL.

    Covers the series of ``keys``, by default those of ``df``. Each row is followed
    by the absent hours before the next one, so only the readings are shuffled and
    sorted, never the grid.
    """
    spec = SeriesSpec(key, "", cols[0], tuple(cols), time=time, start=start, end=end)
    rows = on_grid_rows(df, spec).filter(F.col(key).isNotNull()).select(key, "pos", *cols)
    # One row before the grid leads the hours before a series' first reading, or all of them if it has none.
    heads = (df if keys is None else keys).select(key).distinct().withColumn("pos", F.lit(-1).cast("long"))
    following = F.lead("pos", 1, spec.grid_rows).over(Window.partitionBy(key).orderBy("pos"))
    led = heads.unionByName(rows, allowMissingColumns=True).withColumn("_absent", following - F.col("pos") - 1)
    first, last = F.when(F.col("pos") < 0, F.lit(1)).otherwise(F.lit(0)), F.greatest(F.col("_absent"), F.lit(0)).cast("int")
    hours = led.withColumn("_k", F.explode(F.when(first <= last, F.sequence(first, last))))
    pos = F.col("pos") + F.col("_k")
    return hours.select(key, pos.alias("pos"), pos_time(pos, start).alias("time"), *[F.when(F.col("_k") == 0, F.col(c)).alias(c) for c in cols])


def hourly_mean(df: DataFrame, key: str, measures: list[str] | tuple[str, ...], start: str,
                end_exclusive: str, time: str = "time") -> DataFrame:
    """Downsample to hourly means per key; ``n_readings`` counts the rows in the hour."""
    t = F.col(time)
    kept = df.filter((t >= F.lit(start).cast("timestamp")) & (t < F.lit(end_exclusive).cast("timestamp")))
    return (kept.groupBy(key, F.date_trunc("hour", t).alias(time))
            .agg(*[F.avg(c).alias(c) for c in measures], F.count(F.lit(1)).alias("n_readings")))
