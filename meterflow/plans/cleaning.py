"""Cleaning jobs: raw readings, SCADA rows and weather observations into hourly
series, plus the single cleaning steps on their own."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timegrid import pos_time
from meterflow.operators import cleaning as cl
from meterflow.plans import inputs
from meterflow.schemas import CLEAN_CONSUMPTION, CLEAN_GENERATION, CLEAN_WEATHER, CLEANING_REPORT
from meterflow.sources.store import Store

CLEAN_SCHEMAS = {"consumption": CLEAN_CONSUMPTION, "generation": CLEAN_GENERATION,
                 "weather": CLEAN_WEATHER}


def _store_clean(spark: SparkSession, tables_dir: str, dataset: str, by_month: bool) -> DataFrame:
    """Clean one dataset, store it (by month where asked) with its report, read it back."""
    store = Store.for_input(spark, tables_dir)
    clean, report = inputs.cleaned(spark, tables_dir, dataset), inputs.cleaning_stats(spark, tables_dir, dataset)
    name = f"clean_{dataset}"
    if by_month:
        clean = clean.withColumn("ym", F.date_format("time", "yyyy-MM"))
        store.replace(clean, name, partition_by=["ym"])
    else:
        store.replace(clean, name)
    store.replace(report, f"cleaning_report_{dataset}", fmt="json")
    cols = [f.name for f in CLEAN_SCHEMAS[dataset].fields]
    return store.read(spark, name).select(*cols)


def clean_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hourly load per meter; stored partitioned by month with its report."""
    return _store_clean(spark, tables_dir, "consumption", by_month=True)


def clean_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hourly turbine output per turbine; stored by month with its report."""
    return _store_clean(spark, tables_dir, "generation", by_month=True)


def clean_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned hourly weather per station, times parsed to UTC; stored with its report."""
    return _store_clean(spark, tables_dir, "weather", by_month=False)


def cleaning_report_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs.clean_all(spark, tables_dir)
    return reduce(DataFrame.unionByName, [inputs.cleaning_stats(spark, tables_dir, ds) for ds in inputs.SPECS])


def cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning did per dataset and series: rows read, grid size, spikes,
    imputed and masked hours, rows kept and mean completeness."""
    return cleaning_report_frame(spark, tables_dir).select(
        *[F.col(f.name).cast(f.dataType) for f in CLEANING_REPORT.fields])


def normalize_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation times with assorted offsets parsed to UTC (NULL when invalid)."""
    from meterflow.functions.timeparse import parse_utc
    wx = inputs.raw(spark, tables_dir, "weather_obs")
    return wx.select("obs_id", "station_id", parse_utc(F.col("obs_time")).alias("time"))


def dedup_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived reading per meter and timestamp, all raw columns."""
    return inputs.deduped(spark, tables_dir, "consumption")


def despike_mad(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-series MAD despiking of each meter's load."""
    return inputs.despiked(spark, tables_dir, "consumption").select(
        "source_id", "time", "active_power_kwh", "is_spike")


def align_hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hour of the reporting span for every meter, NULL where no reading sits exactly on it."""
    d = inputs.despiked(spark, tables_dir, "consumption")
    return cl.align_to_grid(d, "source_id", ["active_power_kwh"]).select(
        "source_id", "time", "active_power_kwh")


def _interpolated_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full grid after gap filling, with the readings in ``_orig``; gaps are filled before the grid is spread out."""
    d = inputs.despiked(spark, tables_dir, "consumption")
    spec = replace(cl.CONSUMPTION, measures=("active_power_kwh",))
    rows = cl.gap_candidates(cl.on_grid_rows(d, spec), spec).withColumn("_orig", F.col("active_power_kwh"))
    filled = cl.interpolate_linear(rows, "source_id", "pos", ["active_power_kwh"])
    timed = filled.withColumn("time", pos_time(F.col("pos"), spec.start))
    return cl.align_to_grid(timed, "source_id", ["active_power_kwh", "_orig"], keys=d)


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full hourly grid with short interior gaps filled linearly (at most 3 hours in)."""
    return _interpolated_grid(spark, tables_dir).select("source_id", "time", "active_power_kwh")


def completeness_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid hour scored 1.0 original, 0.5 imputed or 0.0 missing."""
    g = _interpolated_grid(spark, tables_dir)
    score = (F.when(F.col("_orig").isNotNull(), F.lit(1.0))
             .when(F.col("active_power_kwh").isNotNull(), F.lit(0.5)).otherwise(F.lit(0.0)))
    return g.select("source_id", "time", score.alias("completeness"))


def drop_long_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid hours whose load is present after gap filling."""
    return (_interpolated_grid(spark, tables_dir).filter(F.col("active_power_kwh").isNotNull())
            .select("source_id", "time", "active_power_kwh"))


def fill_static_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's role label carried forward, then backward, over its full hourly grid."""
    d = inputs.deduped(spark, tables_dir, "weather")
    grid = cl.align_to_grid(d, "station_id", ["source_station"])
    filled = cl.fill_forward_backward(grid, "station_id", "pos", ["source_station"])
    return filled.select("station_id", "time", "source_station")


def hourly_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-hourly and off-hour readings averaged into hourly rows per meter."""
    from meterflow.schemas import CONSUMPTION_MEASURES
    d = inputs.deduped(spark, tables_dir, "consumption")
    return cl.hourly_mean(d, "source_id", CONSUMPTION_MEASURES, "2023-01-01", "2025-01-01")
