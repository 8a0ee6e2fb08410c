"""Smoothing with any weight, correlation of constant series, odd times, empty tables and repeated loads."""

import math

from pyspark.sql import functions as F

from meterflow.functions.timeparse import parse_utc
from meterflow.operators.features import exponential_smoothing
from meterflow.operators.forecasting import chronological_split
from meterflow.operators.stats import pearson
from meterflow.plans.incremental import incremental_ingest
from meterflow.session import prepare
from meterflow.sources.catalog import inventory
from meterflow.sources.store import Store


def test_smoothing_matches_a_loop_for_any_weight(spark):
    values = [None if i % 97 == 0 else 10 + math.sin(i) for i in range(2000)]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k long, time long, x double")
    for alpha in (0.28, 0.01):
        y, want = None, []
        for v in values:
            y = y if v is None else v if y is None else (1 - alpha) * y + alpha * v
            want.append(y)
        got = [r.smoothed for r in exponential_smoothing(df, "k", "x", alpha).orderBy("time").collect()]
        assert got[0] is None and all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(got[1:], want[1:]))


def test_constant_series_and_single_pairs_have_no_correlation(spark):
    rows = [("flat", sum([0.05] * n) / n, float(n)) for n in range(1, 25)] + [("one", 1.0, 2.0)] + [
        ("line", float(n), -2.0 * n) for n in range(5)]
    df = spark.createDataFrame(rows, "k string, x double, y double")
    got = {r.k: r.r for r in df.groupBy("k").agg(pearson(F.col("x"), F.col("y")).alias("r")).collect()}
    assert got["flat"] is None and got["one"] is None and math.isclose(got["line"], -1.0)


def test_second_60_is_no_time(spark):
    df = spark.createDataFrame([("2023-05-01T13:00:60Z",), ("2023-05-01T13:00:59Z",)], "t string")
    assert [r[0] is None for r in df.select(parse_utc(F.col("t"))).collect()] == [True, False]


def test_empty_table_is_listed(spark):
    assert [tuple(r) for r in inventory({"Empty": spark.range(0)}).collect()] == [("empty", 0)]


def test_second_ingest_loads_nothing(spark, sf01, tmp_path):
    spark.conf.set("spark.meterflow.store", str(tmp_path))
    try:
        first = incremental_ingest(spark, sf01).agg(F.sum("rows_loaded")).first()[0]
        assert first == Store(str(tmp_path)).read(spark, "ingested_readings").count() > 0
        assert incremental_ingest(spark, sf01).agg(F.sum("rows_loaded")).first()[0] == 0
        assert first == Store(str(tmp_path)).read(spark, "ingested_readings").count()
    finally:
        spark.conf.unset("spark.meterflow.store")


def test_statistics_of_a_series_do_not_move_its_rows(spark):
    hours = spark.range(1_000_000).select((F.col("id") % 3).alias("source_id"), F.timestamp_seconds(F.col("id") * 1200).alias("time"), F.rand(1).alias("load"))
    split = chronological_split(hours)
    assert "Exchange hashpartitioning" not in split._jdf.queryExecution().executedPlan().toString()
    assert split.count() == 1_000_000 and split.filter("split = 'test'").count() == 60 * 24 * 3


def test_shuffled_rows_are_read_in_small_tasks(spark):
    prepare(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(3_000_000).select("id", *[F.rand(i).alias(f"r{i}") for i in range(3)])
        assert rows.repartition("id").rdd.getNumPartitions() >= 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
