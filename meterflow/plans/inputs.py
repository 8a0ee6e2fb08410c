"""Inputs shared by the jobs: raw tables, deduplicated, despiked and cleaned series."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow import __version__
from meterflow.functions.timeparse import parse_utc
from meterflow.operators import cleaning as cl
from meterflow.session import fit_shuffles, prepare, reused, ship_package
from meterflow.sources.store import Store
from meterflow.sources.tables import file_state, read_raw, table_path

SPECS = {"consumption": cl.CONSUMPTION, "generation": cl.GENERATION, "weather": cl.WEATHER}
RAW_OF = {"consumption": "meter_readings", "generation": "turbine_scada", "weather": "weather_obs"}


def raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    ship_package(spark)
    fit_shuffles(spark, file_state(spark, table_path(tables_dir, name))[0])
    return read_raw(spark, tables_dir, name)


def weather_timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather observations with ``time`` parsed to UTC; unparseable times dropped."""
    wx = raw(spark, tables_dir, "weather_obs")
    return (wx.withColumn("time", parse_utc(F.col("obs_time"))).filter(F.col("time").isNotNull())
            .drop("obs_time"))


def deduped(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """First arrival per (series, time): smallest seq_no, or obs_id for weather."""
    spec = SPECS[dataset]
    if dataset == "weather":
        df = weather_timed(spark, tables_dir)
    else:
        df = raw(spark, tables_dir, RAW_OF[dataset])
    return cl.dedup_first(df, [spec.key, "time"], spec.order)


def derived(spark: SparkSession, tables_dir: str, name: str, datasets: tuple[str, ...],
            make: Callable[[], DataFrame], by_month: str | None = None) -> DataFrame:
    """The stored table ``name``, built by ``make`` unless it is there and up to date.

    A table belongs to one state of the raw tables behind ``datasets`` and of
    the cleaning rules; once they change, it is built again. Each writer has its
    own folder, so jobs that start at the same time do not disturb each other.
    With ``by_month``, a time column, the table has one folder per UTC month,
    named in the column ``ym``, and a filter on it reads those months only.
    """
    prepare(spark)
    ship_package(spark)
    store = Store.for_input(spark, tables_dir)
    files = [file_state(spark, table_path(tables_dir, RAW_OF[d])) for d in datasets]
    fit_shuffles(spark, max(size for size, _, _ in files))
    state = repr((__version__, list(zip([SPECS[d] for d in datasets], files))))
    folder = f"{name}-{hashlib.sha1(state.encode()).hexdigest()[:16]}"
    done = store.finished(spark, f"{folder}/*")
    if not done:
        done = [f"{folder}/{uuid.uuid4().hex}"]
        table = make()
        if by_month:
            table = table.withColumn("ym", F.date_format(by_month, "yyyy-MM")).sortWithinPartitions("ym", "source_id", by_month)
        store.replace(table, done[0], partition_by=["ym"] if by_month else None)
    found = store.read(spark, done[0])
    return found.withColumn("ym", F.col("ym").cast("string")) if by_month else found


def despiked(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """First arrivals with spikes removed and marked in ``is_spike``; cleaning, its report and its single steps start here.

    The first arrivals are stored once, with what cleaning needs of them, and
    apart from them the median and spread of each series. Spikes are marked
    whenever the rows are read.
    """
    spec = SPECS[dataset]
    firsts = derived(spark, tables_dir, f"first_arrivals/{dataset}", (dataset,), lambda: deduped(
        spark, tables_dir, dataset).select(spec.key, spec.time, *spec.value_columns))
    spread = derived(spark, tables_dir, f"spread/{dataset}", (dataset,), lambda: cl.spread(firsts, spec.key, spec.primary))
    return cl.despike_mad(firsts, spec.key, spec.primary, stored_spread=spread)


def cleaned(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Cleaned hourly series of ``dataset``: 'consumption', 'generation' or 'weather'."""
    return derived(spark, tables_dir, f"clean_series/{dataset}", (dataset,), lambda: cl.clean_despiked(
        despiked(spark, tables_dir, dataset), SPECS[dataset]))


def cleaning_stats(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """What cleaning did to each series of ``dataset``."""
    return derived(spark, tables_dir, f"cleaning_stats/{dataset}", (dataset,), lambda: cl.cleaning_stats(
        despiked(spark, tables_dir, dataset), cleaned(spark, tables_dir, dataset), SPECS[dataset], dataset))


def clean_all(spark: SparkSession, tables_dir: str) -> None:
    """Bring all cleaned series and their reports up to date, side by side, as none of them fills a cluster alone."""
    prepare(spark)
    ship_package(spark)
    with ThreadPoolExecutor(len(SPECS)) as pool:
        list(pool.map(lambda dataset: cleaning_stats(spark, tables_dir, dataset), SPECS))
