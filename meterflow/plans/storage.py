"""Storage jobs: stored fact, dimension and feature tables, exports and round
trips, month-partitioned layout and compaction, constraints, inventory, audit."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.timeparse import parse_utc
from meterflow.operators import anomalies as an
from meterflow.operators import features as ft
from meterflow.operators import forecasting as fc
from meterflow.operators import rollups as ru
from meterflow.plans import inputs
from meterflow.plans.cleaning import CLEAN_SCHEMAS, cleaning_report_frame
from meterflow.plans.forecasting import best_model_of, forecasts_of, judged_metrics
from meterflow.plans.reports import feature_summary
from meterflow.schemas import CLEAN_CONSUMPTION, CLEANING_REPORT, RAW_TABLES
from meterflow.sources import catalog
from meterflow.sources import files
from meterflow.sources.store import Store

COMPACT_AFTER_DAYS = 90
COMPACT_AS_OF = "2024-12-31"
FACT_TABLES = {"consumption": "meter_readings", "generation": "turbine_scada", "weather": "weather_obs"}


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A SQL projection text run against the raw readings registered as consumption_raw."""
    inputs.raw(spark, tables_dir, "meter_readings").createOrReplaceTempView("consumption_raw")
    return spark.sql("SELECT source_id, time, active_power_kwh FROM consumption_raw")


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned consumption exported as CSV with a header and read back with its schema."""
    store = Store.for_input(spark, tables_dir)
    path = store.path("exports/clean_consumption_csv")
    files.write_csv(inputs.cleaned(spark, tables_dir, "consumption"), path)
    return files.read_csv(spark, path, CLEAN_CONSUMPTION)


def load_feed(spark: SparkSession, path: str, store: Store) -> DataFrame:
    """Load a raw CSV feed of meter readings: sound rows into one stored table, damaged lines into another; returns both."""
    store.replace(files.read_feed(spark, path, RAW_TABLES["meter_readings"]), "feed_lines")
    lines = store.read(spark, "feed_lines")
    store.replace(lines.filter("line is null").drop("reason", "line"), "feed_readings")
    store.replace(lines.filter("line is not null").select("reason", "line"), "feed_damaged_lines")
    return store.read(spark, "feed_readings").unionByName(store.read(spark, "feed_damaged_lines"), allowMissingColumns=True)


def raw_parquet_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather observations persisted unchanged as Parquet and read back."""
    store = Store.for_input(spark, tables_dir)
    store.replace(inputs.raw(spark, tables_dir, "weather_obs"), "raw_weather_obs")
    return store.read(spark, "raw_weather_obs", schema=RAW_TABLES["weather_obs"])


def report_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning statistics saved as a JSON report and reloaded with a declared schema."""
    store = Store.for_input(spark, tables_dir)
    path = store.path("reports/cleaning_report_json")
    files.write_json(cleaning_report_frame(spark, tables_dir), path)
    return files.read_json(spark, path, CLEANING_REPORT)


def store_dimensions(spark: SparkSession, tables_dir: str, store: Store) -> None:
    store.replace(inputs.raw(spark, tables_dir, "meter_sources"), "data_source")
    store.replace(inputs.raw(spark, tables_dir, "stations"), "station")


def dimension_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source and station metadata stored as data_source and station; returns data_source."""
    store = Store.for_input(spark, tables_dir)
    store_dimensions(spark, tables_dir, store)
    return store.read(spark, "data_source", schema=RAW_TABLES["meter_sources"])


AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("rows_read", T.LongType()), T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_updated", T.LongType()), T.StructField("rows_rejected", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per raw table loaded into an empty hourly fact table, appended to load_audit."""
    from functools import reduce
    store = Store.for_input(spark, tables_dir)
    run_id = uuid.uuid4().hex
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    parts = []
    for dataset, raw_name in FACT_TABLES.items():
        spec = inputs.SPECS[dataset]
        df = inputs.raw(spark, tables_dir, raw_name)
        if dataset == "weather":
            # Unparseable observation times count as rejected rows.
            df = df.withColumn("time", parse_utc(F.col("obs_time")))
        parts.append(catalog.load_counts(df, raw_name, spec.key, "time", spec.start, spec.end))
    counts = reduce(DataFrame.unionByName, parts)
    counts = inputs.reused(counts)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = counts.select(
        F.lit(run_id).alias("run_id"), "source", "rows_read", "rows_inserted", "rows_updated", "rows_rejected",
        F.lit("success").alias("status"), F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(ended).cast("timestamp").alias("ended_at"))
    store.append(rows, "load_audit")
    return store.read(spark, "load_audit", schema=AUDIT_SCHEMA).filter(F.col("run_id") == run_id)


def write_month_partitioned(df: DataFrame, path: str, key: str = "source_id", time: str = "time") -> int:
    """One folder per UTC month ``ym``; files range-partitioned and sorted by key, newest first.

    Range partitioning on (ym, key, time desc) makes every file a contiguous,
    sorted slice of its month, so a large month spreads over many tasks.
    """
    from meterflow.sources.store import write_counted
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid = (df.withColumn("ym", F.date_format(time, "yyyy-MM"))
            .repartitionByRange(n, "ym", key, F.col(time).desc())
            .sortWithinPartitions("ym", key, F.col(time).desc()))
    return write_counted(laid, path, partition_by=["ym"], partitionOverwriteMode="static")


def partitioned_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned consumption stored by month, clustered by meter and newest first; read back."""
    store = Store.for_input(spark, tables_dir)
    write_month_partitioned(inputs.cleaned(spark, tables_dir, "consumption"), store.path("consumption_by_month"))
    store.replace(spark.createDataFrame([], "ym string"), "consumption_by_month_compacted")
    cols = [f.name for f in CLEAN_CONSUMPTION.fields]
    return store.read(spark, "consumption_by_month").select(*cols, F.col("ym").cast("string"))


def compact_months(spark: SparkSession, store: Store, table: str, as_of: str = COMPACT_AS_OF,
                   after_days: int = COMPACT_AFTER_DAYS) -> DataFrame:
    """Rewrite old month partitions zstd-compressed and sorted by (source_id, time).

    A month is old when its end is at or before ``as_of - after_days``. Old
    months not yet compacted are copied to a staging folder first, then swapped
    in with a dynamic partition overwrite, so the table is never read and
    overwritten by the same job. A log of compacted months makes reruns no-ops.
    """
    log_name = f"{table}_compacted"
    cutoff = (dt.date.fromisoformat(as_of) - dt.timedelta(days=after_days)).isoformat()
    data = store.read(spark, table).withColumn("ym", F.col("ym").cast("string"))
    month_end = F.add_months(F.to_date(F.concat(F.col("ym"), F.lit("-01"))), 1)
    done = store.read(spark, log_name).select("ym")
    todo = (data.select("ym").distinct().filter(month_end <= F.lit(cutoff).cast("date"))
            .join(done, "ym", "left_anti"))
    months = [r.ym for r in todo.collect()]
    if months:
        staging = store.path(f"_staging/{table}-{uuid.uuid4().hex}")
        old = data.filter(F.col("ym").isin(months))
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (old.repartitionByRange(n, "ym", "source_id", "time").sortWithinPartitions("ym", "source_id", "time")
         .write.mode("overwrite").option("compression", "zstd").partitionBy("ym").parquet(staging))
        staged = spark.read.parquet(staging).withColumn("ym", F.col("ym").cast("string"))
        (staged.repartitionByRange(n, "ym", "source_id", "time").sortWithinPartitions("ym", "source_id", "time")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("ym").parquet(store.path(table)))
        store.append(spark.createDataFrame([(m,) for m in months], "ym string"), log_name)
    after = store.read(spark, table).withColumn("ym", F.col("ym").cast("string"))
    old_flag = month_end <= F.lit(cutoff).cast("date")
    return after.groupBy("ym").agg(F.count(F.lit(1)).cast("long").alias("rows")).withColumn(
        "compacted", old_flag)


def compact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month partitions older than 90 days before as_of rewritten compressed and sorted.

    Works on the table that ``partitioned_sink`` stored, and stores it first if there is none.
    """
    store = Store.for_input(spark, tables_dir)
    if not (store.exists(spark, "consumption_by_month") and store.exists(spark, "consumption_by_month_compacted")):
        partitioned_sink(spark, tables_dir)
    return compact_months(spark, store, "consumption_by_month")


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL keys, duplicate series-hour keys and ids missing from the dimension, per raw table."""
    from functools import reduce
    sources = inputs.raw(spark, tables_dir, "meter_sources")
    stations = inputs.raw(spark, tables_dir, "stations")
    wx = inputs.raw(spark, tables_dir, "weather_obs").withColumn("time", parse_utc(F.col("obs_time")))
    parts = [
        catalog.constraint_counts(inputs.raw(spark, tables_dir, "meter_readings"), "meter_readings",
                                  "source_id", "time", sources, "source_id"),
        catalog.constraint_counts(inputs.raw(spark, tables_dir, "turbine_scada"), "turbine_scada",
                                  "source_id", "time", sources, "source_id"),
        catalog.constraint_counts(wx, "weather_obs", "station_id", "time", stations, "station_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def table_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every input table."""
    names = ["meter_readings", "turbine_scada", "weather_obs", "meter_sources", "stations", "ingest_marks"]
    return catalog.inventory({n: inputs.raw(spark, tables_dir, n) for n in names})


def _audit_rows(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(name, int(n), "success") for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_loaded long, status string")


def store_facts_counts(spark: SparkSession, tables_dir: str, store: Store) -> dict[str, int]:
    counts = {}
    inputs.clean_all(spark, tables_dir)
    for dataset in FACT_TABLES:
        clean = inputs.cleaned(spark, tables_dir, dataset)
        if dataset != "weather":
            clean = clean.withColumn("ym", F.date_format("time", "yyyy-MM"))
            counts[dataset] = store.replace(clean, dataset, partition_by=["ym"])
        else:
            counts[dataset] = store.replace(clean, dataset)
    store_dimensions(spark, tables_dir, store)
    return counts


def store_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned facts and dimensions stored by full replace; one audit row per fact table."""
    store = Store.for_input(spark, tables_dir)
    counts = store_facts_counts(spark, tables_dir, store)
    audit = _audit_rows(spark, counts)
    store.append(audit.withColumn("loaded_at", F.current_timestamp()), "fact_load_audit")
    return audit


def stored_clean(spark: SparkSession, store: Store, dataset: str) -> DataFrame:
    cols = [f.name for f in CLEAN_SCHEMAS[dataset].fields]
    return store.read(spark, dataset).select(*cols)


def build_feature_counts(spark: SparkSession, store: Store) -> dict[str, int]:
    """Feature table and rollups from the stored cleaned facts; feature stats as JSON."""
    load = stored_clean(spark, store, "consumption")
    wx = stored_clean(spark, store, "weather")
    gen = stored_clean(spark, store, "generation")
    counts = {"consumption_features_hourly": store.replace(ft.hourly_features(load, wx), "consumption_features_hourly")}
    feats = store.read(spark, "consumption_features_hourly")
    counts["consumption_daily"] = store.replace(ru.daily_rollup(feats), "consumption_daily")
    counts["consumption_monthly"] = store.replace(ru.monthly_rollup(load), "consumption_monthly")
    counts["generation_daily"] = store.replace(ru.generation_daily(gen), "generation_daily")
    stats = feature_summary(feats, store.read(spark, "consumption_daily"), store.read(spark, "consumption_monthly"))
    store.replace(stats, "feature_stats_json", fmt="json")
    return counts


def build_feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly features and the daily, monthly and generation-daily rollups stored; their row counts."""
    store = Store.for_input(spark, tables_dir)
    store_facts_counts(spark, tables_dir, store)
    counts = build_feature_counts(spark, store)
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, rows long")


def full_refresh(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    """Clean, store, features, models, anomalies: each stage reads the previous stage's tables."""
    store = Store.for_input(spark, tables_dir)
    counts = store_facts_counts(spark, tables_dir, store)
    store.replace(cleaning_report_frame(spark, tables_dir), "cleaning_report_json", fmt="json")
    counts.update(build_feature_counts(spark, store))
    feats = store.read(spark, "consumption_features_hourly")
    split = inputs.reused(fc.chronological_split(fc.supervised(feats)))
    counts["forecasts"] = store.replace(forecasts_of(split), "forecasts")
    counts["evaluation_summary"] = store.replace(judged_metrics(store.read(spark, "forecasts"), split), "evaluation_summary")
    store.replace(best_model_of(store.read(spark, "evaluation_summary"), split), "model_stats_json", fmt="json")
    load = stored_clean(spark, store, "consumption").select("source_id", "time", "active_power_kwh")
    injected = inputs.reused(an.inject_faults(load))
    flags = an.detect(injected.select("source_id", "time", F.col("value").alias("active_power_kwh")))
    counts["anomaly_flags"] = store.replace(flags, "anomaly_flags")
    scored = store.read(spark, "anomaly_flags").join(injected.select("source_id", "time", "truth"),
                                                      ["source_id", "time"])
    store.replace(an.scores(scored), "anomaly_stats_json", fmt="json")
    return counts


def full_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole refresh in dependency order; one audit row per table written."""
    store = Store.for_input(spark, tables_dir)
    counts = full_refresh(spark, tables_dir)
    audit = _audit_rows(spark, counts)
    store.append(audit.withColumn("loaded_at", F.current_timestamp()), "fact_load_audit")
    return audit
