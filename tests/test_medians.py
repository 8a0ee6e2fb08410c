"""Exact medians of series of any length, and one cleaning for many readers."""

import random
import statistics

from pyspark.sql import functions as F

from meterflow.operators.cleaning import series_median
from meterflow.plans import inputs


def test_medians_are_exact_for_short_long_and_tied_series(spark):
    rng = random.Random(3)
    series = {n: [rng.gauss(0, 1) for _ in range(n)] for n in (1, 2, 3, 4, 5, 50, 51, 999, 30000, 30001)}
    series |= {-1: [0.05] * 4000 + [rng.random() for _ in range(3999)], -2: [1.0] * 10 + [2.0] * 10, -3: [None, 7.0, None]}
    rows = [(k, v) for k, values in series.items() for v in values] + [(-4, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.m for r in series_median(df, "k", "v", "m").collect()}
    assert got == {k: statistics.median([v for v in values if v is not None]) for k, values in series.items()}


def test_cleaned_series_are_stored_until_the_raw_table_changes(spark, sf01, tmp_path):
    raw = tmp_path / "raw"
    path = str(raw / "turbine_scada.parquet")
    one = inputs.raw(spark, sf01, "turbine_scada").filter(F.col("source_id").isNotNull())
    ids = [r[0] for r in one.select("source_id").distinct().orderBy("source_id").limit(2).collect()]
    one.filter(F.col("source_id") == ids[0]).write.parquet(path)
    spark.conf.set("spark.meterflow.store", str(tmp_path / "store"))
    try:
        first = inputs.cleaned(spark, str(raw), "generation")
        assert first.inputFiles() == inputs.cleaned(spark, str(raw), "generation").inputFiles()
        one.filter(F.col("source_id") == ids[1]).write.mode("append").parquet(path)
        assert inputs.cleaned(spark, str(raw), "generation").select("source_id").distinct().count() == 2
    finally:
        spark.conf.unset("spark.meterflow.store")
