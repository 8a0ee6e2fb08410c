"""Rollup jobs: daily and monthly consumption, daily generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import rollups as ru
from meterflow.plans import inputs
from meterflow.plans.features import stored_daily
from meterflow.sources.store import Store

DAILY_COLUMNS = ("source_id", "day", "total_kwh", "mean_kw", "peak_kw", "min_kw", "peak_hour", "par",
                 "load_factor", "temp_c", "hdh", "sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh")


def daily_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_daily(spark, tables_dir).select(*DAILY_COLUMNS)


def monthly_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ru.monthly_rollup(inputs.cleaned(spark, tables_dir, "consumption"))


def generation_daily_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ru.generation_daily(inputs.cleaned(spark, tables_dir, "generation"))


def daily_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and UTC day, empty days included; stored as consumption_daily."""
    store = Store.for_input(spark, tables_dir)
    store.replace(daily_frame(spark, tables_dir), "consumption_daily")
    return store.read(spark, "consumption_daily").select(*DAILY_COLUMNS)


def daily_peak_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day, the hour of the peak load (earliest on ties)."""
    return ru.daily_rollup(_clean_as_features(spark, tables_dir)).select("source_id", "day", "peak_hour")


def daily_load_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day, peak-to-average ratio and load factor."""
    return ru.daily_rollup(_clean_as_features(spark, tables_dir)).select(
        "source_id", "day", "mean_kw", "peak_kw", "par", "load_factor")


def daily_weather_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and day, mean temperature and summed heating degree-hours."""
    return daily_frame(spark, tables_dir).select("source_id", "day", "temp_c", "hdh")


def _clean_as_features(spark, tables_dir):
    from pyspark.sql import functions as F
    c = inputs.cleaned(spark, tables_dir, "consumption")
    return c.withColumns({"tavg_c": F.lit(None).cast("double"), "hdh": F.lit(None).cast("double")})


def daily_rollup_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-view daily rollup: days with rows only, with mean completeness."""
    return ru.daily_rollup_by_source(inputs.cleaned(spark, tables_dir, "consumption"))


def monthly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and month, empty months included; stored as consumption_monthly."""
    store = Store.for_input(spark, tables_dir)
    store.replace(monthly_frame(spark, tables_dir), "consumption_monthly")
    return store.read(spark, "consumption_monthly")


def monthly_from_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup of the stored-view daily rollup."""
    return ru.monthly_from_daily(daily_rollup_by_source(spark, tables_dir))


def generation_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine and UTC day, empty days included; stored as generation_daily."""
    store = Store.for_input(spark, tables_dir)
    store.replace(generation_daily_frame(spark, tables_dir), "generation_daily")
    return store.read(spark, "generation_daily")
