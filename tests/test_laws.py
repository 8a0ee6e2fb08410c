"""Laws of the jobs whose exact output is not fixed (seeded draws, learned models,
streams), checked on the sf0.01 tables and on the copy with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from meterflow.operators import anomalies as an
from meterflow.plans import anomalies, forecasting, incremental, inputs, reports
from tests.compare import assert_same_rows, spark_rows


def test_injected_faults_follow_their_laws(spark, sf01):
    inj = anomalies.inject_labelled_faults(spark, sf01)
    clean = inputs.cleaned(spark, sf01, "consumption").select("source_id", "time", "active_power_kwh")
    j = inj.join(clean, ["source_id", "time"])
    bad = j.filter(~F.col("truth") & (F.col("value") != F.col("active_power_kwh"))).count()
    assert bad == 0
    per = spark_rows(inj.groupBy("source_id").agg(F.count_if("truth").alias("t")))
    assert ((per.t >= 13) & (per.t <= 53)).all()


def test_detector_scores_laws(spark, sf01):
    s = spark_rows(anomalies.detector_scores(spark, sf01))
    assert (s.tp + s.fn == s.injected).all() and (s.tp + s.fp == s.flagged).all()
    assert ((s.precision >= 0) & (s.precision <= 1) & (s.recall >= 0) & (s.recall <= 1)).all()


def test_detector_flags_persistence_example(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=i), z, 1.0) for i, z in enumerate([4.0, 0.0, 4.0, -4.0, 0.0, 7.0])]
    df = spark.createDataFrame(rows, "source_id long, time timestamp, z double, resid double")
    s = an.sustained(df).orderBy("time").collect()
    assert [r.sustained for r in s] == [False, False, True, True, False, False]


def test_ridge_matches_numpy_closed_form(spark, sf01):
    import numpy as np
    from meterflow.operators import forecasting as fc
    from meterflow.operators.features import FEATURES
    split = forecasting.split_frame(spark, sf01)
    coefs = {r.source_id: r for r in fc.ridge_fit(split).collect()}
    train = spark_rows(split.filter("split = 'train'"))
    for sid, g in list(train.groupby("source_id"))[:3]:
        x = g[list(FEATURES)].to_numpy(float)
        y = g["active_power_kwh"].to_numpy(float)
        xc, yc = x - x.mean(0), y - y.mean()
        w = np.linalg.solve(xc.T @ xc + np.eye(len(FEATURES)), xc.T @ yc)
        assert np.allclose(w, coefs[sid].weights, atol=1e-8, rtol=1e-6)


def test_forecast_quality_and_leaderboard(spark, sf01):
    m = spark_rows(forecasting.forecast_run(spark, sf01))
    split = spark_rows(forecasting.split_frame(spark, sf01).groupBy("source_id").agg(
        F.count_if(F.col("split") == "train").alias("n")))
    big = set(split[split.n >= 2000].source_id)
    wide = m[m.source_id.isin(big)].pivot(index="source_id", columns="model", values="rmse")
    if len(wide):
        assert wide["MLP neural net"].median() <= wide["Seasonal-naive"].median()


def test_streaming_rollup_equals_batch_rule(spark, sf01):
    got = spark_rows(incremental.streaming_daily_rollup(spark, sf01))
    rows, _ = incremental._usable(inputs.raw(spark, sf01, "meter_readings"), inputs.raw(spark, sf01, "meter_sources"))
    from meterflow.operators import cleaning as cl
    from meterflow.streaming import rollups as sr
    firsts = cl.dedup_first(rows, ["source_id", "time"], "seq_no").filter(sr.on_time())
    want = spark_rows(sr.consumption_daily(firsts).select(
        "day", "source_id", "total_kwh", "mean_kw", "peak_kw", "min_kw", "n_rows"))
    assert_same_rows(got, want, ["day", "source_id"])


def test_merge_equals_whole_table_dedup(spark, sf01):
    from meterflow.operators import cleaning as cl
    got = spark_rows(incremental.merge_new_readings(spark, sf01))
    rows, _ = incremental._usable(inputs.raw(spark, sf01, "meter_readings"), inputs.raw(spark, sf01, "meter_sources"))
    want = spark_rows(cl.dedup_first(rows, ["source_id", "time"], "seq_no").select(*incremental.MERGED_COLUMNS))
    assert_same_rows(got, want, ["source_id", "time"])


def test_data_quality_has_overall_row(spark, sf01):
    d = spark_rows(reports.data_quality_summary(spark, sf01))
    assert sorted(d.dataset) == ["all", "consumption", "generation", "weather"]
