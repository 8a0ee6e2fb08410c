"""Operators without reference SQL, checked against direct pandas loops."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from meterflow.operators import anomalies as an
from meterflow.operators import features as ft
from meterflow.plans import anomalies, reports, storage
from tests.compare import spark_rows


def _loop_smooth(xs, alpha=0.28):
    out, y = [], None
    for x in xs:
        if x is not None and not (isinstance(x, float) and np.isnan(x)):
            y = x if y is None else (1 - alpha) * y + alpha * x
        out.append(y)
    return out


def test_exponential_smoothing_matches_loop(spark):
    rng = np.random.default_rng(7)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for k in (1, 2):
        for i in range(400):
            v = None if (i < 3 and k == 2) or rng.random() < 0.1 else float(rng.uniform(0, 20))
            rows.append((k, t0 + dt.timedelta(hours=i), v))
    df = spark.createDataFrame(rows, "source_id long, time timestamp, wind_speed_ms double")
    got = spark_rows(ft.exponential_smoothing(df, "source_id", "wind_speed_ms")).sort_values(["source_id", "time"])
    for k, g in got.groupby("source_id"):
        want = _loop_smooth([None if pd.isna(x) else x for x in g.wind_speed_ms])
        for a, b in zip(g.smoothed, want):
            assert (b is None and pd.isna(a)) or abs(a - b) < 1e-9


def test_context_window_matches_loop(spark, sf01):
    flags = spark_rows(anomalies.detections(spark, sf01))
    got = spark_rows(an.context_window(anomalies.detections(spark, sf01)))
    for sid, g in flags.sort_values("time").groupby("source_id"):
        g = g.reset_index(drop=True)
        pos = list(g.index[g.is_anomaly])
        if pos:
            c = pos[len(pos) // 3]
            lo, hi = max(0, c - 400), c + 399
        else:
            lo, hi = 0, 799
        want = set(g.time[lo:hi + 1])
        assert set(got[got.source_id == sid].time) == want


def test_data_defects_laws(spark, sf01):
    from meterflow.plans import inputs
    clean = spark_rows(inputs.cleaned(spark, sf01, "consumption").select("source_id", "time", "active_power_kwh"))
    got = spark_rows(anomalies.inject_data_defects(spark, sf01))
    for sid, g in clean.groupby("source_id"):
        n = len(g)
        out = got[got.source_id == sid]
        assert len(out) == n - int(np.floor(0.003 * n))
        merged = out.merge(g, on=["source_id", "time"], suffixes=("", "_orig"))
        none = merged[merged.defect == "none"]
        assert (none.active_power_kwh == none.active_power_kwh_orig).all()
        sp = merged[merged.defect == "spike"]
        mx = g.active_power_kwh.max()
        assert ((sp.active_power_kwh >= 3 * mx - 1e-9) & (sp.active_power_kwh <= 6 * mx + 1e-9)).all()


def test_bounded_sample_laws(spark, sf01):
    got = spark_rows(reports.bounded_sample(spark, sf01, n=50))
    assert got.groupby("source_id").size().max() <= 50
    assert not got.duplicated(["source_id", "time"]).any()
    again = spark_rows(reports.bounded_sample(spark, sf01, n=50))
    assert set(map(tuple, got[["source_id", "time"]].values)) == set(map(tuple, again[["source_id", "time"]].values))


def test_compaction_rerun_changes_nothing(spark, sf01):
    first = spark_rows(storage.compact_history(spark, sf01)).sort_values("ym").reset_index(drop=True)
    from meterflow.sources.store import Store
    second = spark_rows(storage.compact_months(spark, Store.for_input(spark, sf01), "consumption_by_month"))
    second = second.sort_values("ym").reset_index(drop=True)
    assert first.equals(second)
    assert first.rows.sum() == spark_rows(storage.partitioned_sink(spark, sf01)).shape[0]
