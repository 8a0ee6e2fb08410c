"""Statistics per series are joined, and stored tables read, without moving or copying the rows once more."""

import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import anomalies as an
from meterflow.operators.cleaning import series_median
from meterflow.operators import features as ft
from meterflow.plans import forecasting, inputs, reports
from meterflow.session import PARTITION_BYTES, fit_shuffles, prepare


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_medians_leave_the_readings_where_they_are(spark):
    df = spark.createDataFrame([(k, float(v)) for k in (1, 2) for v in range(9)], "k long, v double")
    median = series_median(df, "k", "v", "m")
    assert "SortMergeJoin" not in plan(median)
    assert {tuple(r) for r in median.collect()} == {(1, 4.0), (2, 4.0)}


def test_faults_are_drawn_once(spark):
    start = dt.datetime(2024, 1, 1)
    load = spark.createDataFrame([(1, start + dt.timedelta(hours=h), 1.0) for h in range(2100)],
                                 "source_id long, time timestamp, active_power_kwh double")
    injected = an.inject_faults(load)
    assert "Window" not in plan(injected)
    assert injected.count() == 2100 and 0 < injected.filter("truth").count() == injected.filter("value != 1.0").count()


def test_correlations_read_the_stored_features(spark, sf01):
    files = reports.weather_correlations(spark, sf01).inputFiles()
    assert files and all("/features/hourly-" in f for f in files)


def test_large_files_are_read_in_small_tasks(spark, tmp_path):
    prepare(spark)
    path = str(tmp_path / "t")
    spark.range(0, 6_000_000, 1, 4).select(F.rand(1).alias("x")).write.parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffles_of_large_tables_start_with_more_partitions(spark):
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(name, None)
    rows = lambda: spark.range(3_000_000).select("id", *[F.rand(i).alias(f"r{i}") for i in range(3)]).repartition("id").rdd.getNumPartitions()
    prepare(spark)
    # Jobs on larger tables may have raised it before.
    spark.conf.unset(name)
    try:
        few = rows()
        fit_shuffles(spark, 40 * PARTITION_BYTES)
        many = rows()
        fit_shuffles(spark, 10)
        assert few <= 4 < many == rows()
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def test_calendar_columns_are_not_sorted_with_the_load(spark):
    """What the time alone tells is added above the window, not below it."""
    load = spark.createDataFrame([], "source_id long, time timestamp, active_power_kwh double, reactive_power_kvarh double, voltage_v double, "
                                     "intensity_a double, sub_kitchen_kwh double, sub_laundry_kwh double, sub_climate_kwh double, completeness double")
    weather = spark.createDataFrame([], "station_id long, time timestamp, tavg_c double, tmax_c double, tmin_c double, wind_speed_ms double, precip_mm double")
    nodes = ft.hourly_features(load, weather)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in nodes and "SIN(" in nodes.partition("Window")[0] and "SIN(" not in nodes.partition("Window")[2]


def test_models_share_stored_supervised_rows(spark, sf01):
    files = forecasting.supervised_frame(spark, sf01).inputFiles()
    assert files and all("/supervised_rows-" in f for f in files)


def test_a_split_is_no_copy_of_the_supervised_rows(spark, sf01):
    rows = set(forecasting.supervised_frame(spark, sf01).inputFiles())
    assert rows <= set(forecasting.split_frame(spark, sf01).inputFiles())


def test_feature_summary_reads_the_cleaned_load(spark, sf01):
    summary = reports.feature_stats_frame(spark, sf01)
    assert "Window" not in plan(summary) and all("/clean_series/" in f for f in summary.inputFiles())


def test_first_arrivals_are_stored_once_with_what_cleaning_needs(spark, sf01):
    rows = inputs.despiked(spark, sf01, "consumption")
    assert any("/first_arrivals/" in f for f in rows.inputFiles()) and not {"received_at", "seq_no"} & set(rows.columns)
