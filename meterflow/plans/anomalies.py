"""Anomaly jobs: robust seasonal z-scores, flags, injected-fault back-tests and the
tables behind the anomaly page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import anomalies as an
from meterflow.operators.cleaning import GRID_END, GRID_START
from meterflow.plans import inputs
from meterflow.sources.store import Store
from meterflow.sources.tables import stream_raw
from meterflow.streaming.anomalies import JUDGED, judge_arrivals
from meterflow.streaming.rollups import usable

APPROX_ACCURACY = 10000


def _clean(spark, tables_dir):
    return inputs.cleaned(spark, tables_dir, "consumption").select("source_id", "time", "active_power_kwh")


def seasonal_robust_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust z of each hour's load against its (meter, hour of day, month) median."""
    return an.robust_z(_clean(spark, tables_dir)).select(
        "source_id", "time", F.col("active_power_kwh").alias("value"), "resid", "z")


def approx_robust_z(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust seasonal z with approximate group medians, for very large groups."""
    return an.robust_z(_clean(spark, tables_dir), approx_accuracy=APPROX_ACCURACY).select(
        "source_id", "time", F.col("active_power_kwh").alias("value"), "z")


def sustained_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Large robust deviations shared by a neighbouring row of the same meter."""
    return an.sustained(an.robust_z(_clean(spark, tables_dir))).select("source_id", "time", "base", "sustained")


def detections(spark, tables_dir):
    return an.detect(_clean(spark, tables_dir))


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter anomaly flags; stored as anomaly_flags."""
    store = Store.for_input(spark, tables_dir)
    store.replace(detections(spark, tables_dir), "anomaly_flags")
    return store.read(spark, "anomaly_flags")


def inject_labelled_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned load with seeded outages and spikes, labelled for back-testing."""
    return an.inject_faults(_clean(spark, tables_dir))


def _backtest(spark, tables_dir):
    injected = inputs.reused(an.inject_faults(_clean(spark, tables_dir)))
    flags = an.detect(injected.select("source_id", "time", F.col("value").alias("active_power_kwh")))
    return flags.join(injected.select("source_id", "time", "truth"), ["source_id", "time"])


def detector_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter detector counts, precision, recall, F1 and confusion matrix on injected faults."""
    return an.scores(_backtest(spark, tables_dir))


def anomaly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inject faults, detect, store the flags and score the detector per meter."""
    store = Store.for_input(spark, tables_dir)
    store.replace(_backtest(spark, tables_dir), "anomaly_backtest")
    bt = store.read(spark, "anomaly_backtest")
    store.replace(bt.select("source_id", "time", "value", "is_anomaly"), "anomaly_flags")
    s = an.scores(bt)
    return s.select("source_id", F.col("injected").alias("injected_anomaly_hours"),
                    F.col("flagged").alias("flagged_hours"), F.col("tp").alias("true_positives"),
                    F.col("fp").alias("false_positives"), F.col("fn").alias("false_negatives"),
                    "precision", "recall")


def fault_event_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per injected fault, whether the detector noticed it and after how many rows; recall and delay per meter stored."""
    series = _clean(spark, tables_dir)
    injected = inputs.reused(an.inject_faults(series))
    flags = an.detect(injected.select("source_id", "time", F.col("value").alias("active_power_kwh")))
    drawn = an.fault_events(inputs.reused(an.positions(series).filter(F.col("n") > an.MIN_ROWS)))
    store = Store.for_input(spark, tables_dir)
    store.replace(an.event_scores(drawn, flags), "fault_events")
    events = store.read(spark, "fault_events")
    store.replace(events.groupBy("source_id").agg(
        F.avg(F.col("detected").cast("int")).alias("recall"), F.avg("delay_rows").alias("mean_delay_rows")), "fault_event_summary")
    return events


def online_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for readings as they arrive, each judged against its meter's history so far; appended to a stored table."""
    inputs.raw(spark, tables_dir, "meter_readings")
    root = Store.for_input(spark, tables_dir).path("streams/judged_readings")
    readings = usable(stream_raw(spark, tables_dir, "meter_readings"), inputs.raw(spark, tables_dir, "meter_sources"), GRID_START, GRID_END)
    judge_arrivals(readings, f"{root}/judged", f"{root}/_checkpoint")
    return spark.read.schema(JUDGED).parquet(f"{root}/judged")


def anomalies_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter flag counts for each of the 24 hours, zero-filled."""
    d = detections(spark, tables_dir)
    counts = d.filter("is_anomaly").groupBy("source_id", F.hour("time").alias("hour")).agg(
        F.count(F.lit(1)).alias("flags"))
    spine = d.select("source_id").distinct().withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return spine.join(counts, ["source_id", "hour"], "left").select(
        "source_id", F.col("hour").cast("int"), F.coalesce("flags", F.lit(0)).cast("long").alias("flags"))


def anomaly_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged hours with minute-precision UTC time text and the value."""
    return detections(spark, tables_dir).filter("is_anomaly").select(
        "source_id", F.date_format("time", "yyyy-MM-dd HH:mm").alias("timestamp_text"), "value")


def anomaly_context_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter the rows around a representative anomaly, for the timeline chart."""
    return an.context_window(detections(spark, tables_dir))


def inject_data_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned load corrupted with seeded NULLs, spikes and dropped rows."""
    return an.inject_defects(_clean(spark, tables_dir))
