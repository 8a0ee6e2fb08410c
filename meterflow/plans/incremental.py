"""Incremental jobs: quarantine, idempotent merges, trailing-window refresh,
per-source watermarks and streaming daily rollups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.timegrid import on_grid
from meterflow.operators import cleaning as cl
from meterflow.operators.rollups import monthly_from_daily
from meterflow.plans import inputs
from meterflow.schemas import METER_READINGS
from meterflow.sources.store import Store, write_counted
from meterflow.sources.tables import stream_raw
from meterflow.streaming import rollups as sr

GRID_START, GRID_END = cl.GRID_START, cl.GRID_END
MERGE_CUTOFF = "2024-07-01 00:00:00"
REFRESH_AS_OF = "2024-07-01 00:00:00"
REFRESH_START_DAYS, REFRESH_END_HOURS, REFRESH_LATE_DAYS = 3, 1, 3
RAW_COLUMNS = [f.name for f in METER_READINGS.fields]
MERGED_COLUMNS = ["source_id", "time", "seq_no", "active_power_kwh", "reactive_power_kvarh", "voltage_v",
                  "intensity_a", "sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh", "received_at"]


def quarantine_reasons(readings: DataFrame, sources: DataFrame, start: str = GRID_START,
                       end_exclusive: str = "2025-01-01") -> DataFrame:
    """Adds ``reason``: the first rule a reading breaks, NULL for an accepted reading.

    Order: unknown_source, out_of_range, off_grid (hourly sources only),
    duplicate (not the first arrival of its series and time), missing_value.
    """
    dim = sources.select("source_id", F.col("native_resolution").alias("_res")).dropDuplicates(["source_id"])
    r = readings.join(dim, "source_id", "left").withColumn("_known", F.col("_res").isNotNull())
    t = F.col("time")
    first = F.row_number().over(Window.partitionBy("source_id", "time").orderBy("seq_no"))
    r = r.withColumn("_rank", first)
    in_range = (t >= F.lit(start).cast("timestamp")) & (t < F.lit(end_exclusive).cast("timestamp"))
    on_hour = F.unix_micros(t) % F.lit(3_600_000_000) == 0
    reason = (F.when(~F.col("_known"), "unknown_source")
              .when(~in_range, "out_of_range")
              .when((F.col("_res") == "1 h") & ~on_hour, "off_grid")
              .when(F.col("_rank") > 1, "duplicate")
              .when(F.col("active_power_kwh").isNull(), "missing_value"))
    return r.withColumn("reason", reason).drop("_res", "_known", "_rank")


def quarantine_bad_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable readings with the reason; accepted rows are passed on to their own table."""
    store = Store.for_input(spark, tables_dir)
    checked = quarantine_reasons(inputs.raw(spark, tables_dir, "meter_readings"),
                                 inputs.raw(spark, tables_dir, "meter_sources"))
    store.replace(checked, "readings_checked")
    checked = store.read(spark, "readings_checked")
    store.replace(checked.filter(F.col("reason").isNotNull()), "readings_quarantine")
    store.replace(checked.filter(F.col("reason").isNull()).drop("reason"), "readings_accepted")
    return store.read(spark, "readings_quarantine").select(*RAW_COLUMNS, "reason")


def _usable(readings: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, quarantined rows with reason) for the hourly readings table."""
    ids = sources.select("source_id").distinct().withColumn("_known", F.lit(True))
    r = readings.join(ids, "source_id", "left")
    t = F.col("time")
    in_range = (t >= F.lit(GRID_START).cast("timestamp")) & (t < F.lit(GRID_END).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    reason = (F.when(F.col("_known").isNull(), "unknown_source")
              .when(~F.coalesce(in_range, F.lit(False)), "out_of_range")
              .when(~on_grid(t, GRID_START, GRID_END), "off_hour"))
    r = r.withColumn("reason", reason).drop("_known")
    return r.filter(F.col("reason").isNull()).drop("reason"), r.filter(F.col("reason").isNotNull())


def new_arrivals(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The batch's first arrivals for (source_id, time) keys not yet stored.

    Stored rows are never replaced, so a batch that was merged has none left.
    """
    firsts = cl.dedup_first(batch, ["source_id", "time"], "seq_no")
    new = firsts.join(stored.select("source_id", "time"), ["source_id", "time"], "left_anti")
    return new.select(*stored.columns)


def merge_new_readings(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Upsert the readings received after ``cutoff`` into the stored hourly readings table.

    Only keys that are new are written; files already stored stay as they are.
    """
    store = Store.for_input(spark, tables_dir)
    readings = inputs.raw(spark, tables_dir, "meter_readings")
    ok, bad = _usable(readings, inputs.raw(spark, tables_dir, "meter_sources"))
    store.replace(bad, "readings_merge_quarantine")
    c = F.lit(cutoff).cast("timestamp")
    initial = cl.dedup_first(ok.filter(F.col("received_at") < c), ["source_id", "time"], "seq_no")
    store.replace(initial.select(*MERGED_COLUMNS), "hourly_readings")
    batch = ok.filter(F.col("received_at") >= c)
    store.append(new_arrivals(store.read(spark, "hourly_readings"), batch), "hourly_readings")
    return store.read(spark, "hourly_readings").select(*MERGED_COLUMNS)


def refreshed_days(rows: DataFrame, refresh_at: str, rollup=sr.consumption_daily,
                   start_days: int = REFRESH_START_DAYS, end_hours: int = REFRESH_END_HOURS) -> DataFrame:
    """What one refresh at ``refresh_at`` (R) writes: the buckets in [R - start_days, R - end_hours),
    computed from the first arrivals received by R."""
    at = dt.datetime.fromisoformat(refresh_at)
    # The first and last whole day, as times that a scan can compare with the statistics of its files.
    since = lambda t: dt.datetime.combine(t.date(), dt.time()) + dt.timedelta(days=t.time() > dt.time())
    lo, hi = since(at - dt.timedelta(days=start_days)), since(at - dt.timedelta(hours=end_hours))
    seen = rows.filter((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)) & (F.col("received_at") <= F.lit(at)))
    return rollup(cl.dedup_first(seen, ["source_id", "time"], "seq_no"))


def refreshed_state(rows: DataFrame, as_of: str, rollup=sr.consumption_daily,
                    late_days: int = REFRESH_LATE_DAYS) -> DataFrame:
    """The stored rollup after a refresh at every midnight up to ``as_of``.

    Day D was last recomputed at min(D + late_days, as_of), so it counts the
    first arrivals received by then; days from ``as_of`` on were never built.
    """
    a = F.lit(as_of).cast("timestamp")
    day = F.date_trunc("day", "time")
    last_refresh = F.least(day + F.expr(f"INTERVAL {late_days} DAYS"), a)
    seen = rows.filter((day < a) & (F.col("received_at") <= last_refresh))
    return rollup(cl.dedup_first(seen, ["source_id", "time"], "seq_no"))


def _write_buckets(store: Store, rollup: DataFrame, bucket: str, name: str, all_of_them: bool = False,
                   settled_before: dt.datetime | None = None) -> None:
    """Store a rollup in one folder per bucket; folders of buckets that ``rollup`` lacks stay unless it has all.

    Days before ``settled_before`` are never written again, so they share a folder per month.
    """
    folder = F.date_format(bucket, "yyyy-MM-dd")
    if settled_before:
        folder = F.when(F.col(bucket) < F.lit(settled_before), F.date_format(bucket, "yyyy-MM")).otherwise(folder)
    laid = rollup.withColumn("d", folder).repartition("d", bucket)
    write_counted(laid, store.path(name), partition_by=["d"], partitionOverwriteMode="static" if all_of_them else "dynamic")


def _last_refresh(spark: SparkSession, store: Store, name: str) -> dt.datetime | None:
    """Midnight of the last refresh of the stored rollup ``name``; None before the first."""
    mark = f"{name}_refreshed_at"
    if store.exists(spark, name) and store.exists(spark, mark):
        return dt.datetime.fromisoformat(store.read(spark, mark).first()[0])
    return None


def _mark_refresh(spark: SparkSession, store: Store, name: str, as_of: str) -> None:
    store.replace(spark.range(1).select(F.lit(as_of).alias("refreshed_at")), f"{name}_refreshed_at")


def _refresh(spark: SparkSession, tables_dir: str, raw_name: str, rollup, as_of: str, name: str) -> DataFrame:
    """Bring the stored daily rollup ``name`` to the refresh at midnight ``as_of``.

    The first run builds what a refresh on every earlier night would have left.
    Later ones catch up night by night and rewrite only the days in each window.
    A run at the last refresh's own time repeats it and so changes nothing.
    """
    store = Store.for_input(spark, tables_dir)
    rows, _ = _usable(inputs.raw(spark, tables_dir, raw_name), inputs.raw(spark, tables_dir, "meter_sources"))
    night, last = dt.datetime.fromisoformat(as_of), _last_refresh(spark, store, name)
    if last is None or last > night:
        _write_buckets(store, refreshed_state(rows, as_of, rollup), "day", name, all_of_them=True,
                       settled_before=night - dt.timedelta(days=REFRESH_START_DAYS))
    else:
        for late in range(min(1, (night - last).days), (night - last).days + 1):
            at = str(last + dt.timedelta(days=late))
            _write_buckets(store, refreshed_days(rows, at, rollup), "day", name)
    _mark_refresh(spark, store, name, as_of)
    return store.read(spark, name)


def refresh_rollup(spark: SparkSession, tables_dir: str, as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Daily consumption rollup as maintained by a nightly three-day trailing refresh."""
    daily = _refresh(spark, tables_dir, "meter_readings", sr.consumption_daily, as_of, "consumption_daily_refreshed")
    return daily.select("day", "source_id", "total_kwh", "mean_kw", "peak_kw", "min_kw", "n_rows")


def refresh_months(spark: SparkSession, store: Store, daily: DataFrame, as_of: str) -> DataFrame:
    """Bring the stored monthly consumption to the refresh at midnight ``as_of``, from ``daily`` as it stands then.

    A refresh recomputes the months that began in the two months before it. All
    nights since the last one count, so a pause leaves no month out. The first
    run, and one for a night before the last refresh, build all months.
    """
    name, at, month = "consumption_monthly_refreshed", F.lit(as_of).cast("timestamp"), F.date_trunc("month", "day")
    last = _last_refresh(spark, store, name)
    anew = last is None or last > dt.datetime.fromisoformat(as_of)
    months = daily.filter(month < at - F.expr("INTERVAL 1 DAY"))
    if not anew:
        months = months.filter(month >= F.lit(str(last)).cast("timestamp") - F.expr("INTERVAL 2 MONTHS"))
    _write_buckets(store, monthly_from_daily(months), "month", name, all_of_them=anew)
    _mark_refresh(spark, store, name, as_of)
    return store.read(spark, name)


def nightly_refresh(spark: SparkSession, tables_dir: str, as_of: str = REFRESH_AS_OF) -> DataFrame:
    """Monthly consumption and daily generation after the refresh at ``as_of``.

    Daily consumption comes first, as the months are summed from it.
    """
    store = Store.for_input(spark, tables_dir)
    daily = refresh_rollup(spark, tables_dir, as_of)
    generation = _refresh(spark, tables_dir, "turbine_scada", sr.generation_daily, as_of, "generation_daily_refreshed")
    nothing = F.lit(None).cast("double")
    return refresh_months(spark, store, daily, as_of).select(
        F.lit("consumption_monthly").alias("rollup"), F.col("month").alias("bucket"), "source_id", "total_kwh", "mean_kw",
        "peak_kw", nothing.alias("capacity_factor"), nothing.alias("mean_wind_ms")).unionByName(generation.select(
            F.lit("generation_daily").alias("rollup"), F.col("day").alias("bucket"), "source_id",
            F.col("gen_kwh").alias("total_kwh"), "mean_kw", "peak_kw", "capacity_factor", "mean_wind_ms"))


def _stream_rollup(spark: SparkSession, tables_dir: str, raw_name: str, measures: list[str],
                   rollup, name: str) -> DataFrame:
    """Bring the stored rollup up to date with the files that arrived since the last run."""
    store = Store.for_input(spark, tables_dir)
    inputs.raw(spark, tables_dir, raw_name)
    root = store.path(f"streams/{name}")
    upsert = sr.DailyUpsert(root, inputs.raw(spark, tables_dir, "meter_sources"), measures, rollup,
                            GRID_START, GRID_END)
    sr.run_daily_stream(stream_raw(spark, tables_dir, raw_name), upsert, f"{root}/_checkpoint")
    return spark.read.parquet(upsert.daily_path).drop("d")


def streaming_daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter daily rollup kept current by a checkpointed stream with 3 days of lateness."""
    from meterflow.schemas import CONSUMPTION_MEASURES
    out = _stream_rollup(spark, tables_dir, "meter_readings", list(CONSUMPTION_MEASURES),
                         sr.consumption_daily, "consumption_daily")
    return out.select("day", "source_id", "total_kwh", "mean_kw", "peak_kw", "min_kw", "n_rows")


def streaming_generation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine daily generation rollup kept current by a checkpointed stream."""
    from meterflow.schemas import GENERATION_MEASURES
    out = _stream_rollup(spark, tables_dir, "turbine_scada", list(GENERATION_MEASURES),
                         sr.generation_daily, "generation_daily")
    return out.select("day", "source_id", "gen_kwh", "mean_kw", "peak_kw", "capacity_factor", "mean_wind_ms")


def advance_marks(candidates: DataFrame, sources: DataFrame, marks: DataFrame, run_at: str) -> tuple[DataFrame, DataFrame]:
    """(rows to load, new marks) for a watermark-based incremental load.

    A reading belongs to the mark whose source equals the meter's name exactly.
    Rows newer than the mark load; all rows load without a mark or with a NULL one.
    """
    named = candidates.join(sources.select("source_id", F.col("name").alias("source")), "source_id")
    m = marks.select("source", F.col("last_loaded_ts").alias("_mark"), F.col("updated_at").alias("_upd"))
    j = named.join(m, "source", "left")
    load = j.filter(F.col("_mark").isNull() | (F.col("time") > F.col("_mark")))
    loaded = load.groupBy("source").agg(F.count(F.lit(1)).alias("rows_loaded"), F.max("time").alias("_max"))
    out = m.join(loaded, "source", "full")
    n = F.coalesce("rows_loaded", F.lit(0)).cast("long")
    changed = n > 0
    return load.drop("_mark", "_upd", "source"), out.select(
        "source", n.alias("rows_loaded"),
        F.when(changed, F.greatest("_mark", "_max")).otherwise(F.col("_mark")).alias("last_loaded_ts"),
        F.when(changed, F.lit(run_at).cast("timestamp")).otherwise(F.col("_upd")).alias("updated_at"))


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load readings newer than each source's mark, append them, then replace the marks.

    The marks of the last run apply; the input's only start the first one. A run
    that stopped between the two writes is repeated without loading a row twice.
    """
    store = Store.for_input(spark, tables_dir)
    readings = inputs.raw(spark, tables_dir, "meter_readings")
    sources = inputs.raw(spark, tables_dir, "meter_sources")
    t = F.col("time")
    in_years = (t >= F.lit(GRID_START).cast("timestamp")) & (t < F.lit("2025-01-01").cast("timestamp"))
    known = readings.filter(in_years).join(sources.select("source_id"), "source_id", "left_semi")
    candidates = cl.dedup_first(known, ["source_id", "time"], "seq_no")
    run_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    known_marks = inputs.raw(spark, tables_dir, "ingest_marks")
    if store.exists(spark, "ingest_marks"):
        known_marks = store.read(spark, "ingest_marks").select(*known_marks.columns)
    load, marks = advance_marks(candidates, sources, known_marks, run_at)
    marks = inputs.reused(marks)
    new = load.select(*RAW_COLUMNS)
    if store.exists(spark, "ingested_readings"):
        new = new.join(store.read(spark, "ingested_readings").select("source_id", "time"), ["source_id", "time"], "left_anti")
    store.append(new.select(*RAW_COLUMNS), "ingested_readings")
    store.replace(marks, "ingest_marks")
    return store.read(spark, "ingest_marks")
