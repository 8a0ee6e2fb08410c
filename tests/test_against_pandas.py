"""Jobs without reference SQL against direct pandas code, on tables with odd rows and meters of every length."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators.features import FEATURES, TARGET
from meterflow.plans import anomalies, cleaning, features, forecasting, incremental, inputs, reports, rollups, storage
from meterflow.schemas import CONSUMPTION_MEASURES, RAW_TABLES
from meterflow.sources.store import Store
from tests.conftest import data_dir

HOUR = pd.Timedelta(hours=1)
GRID = pd.date_range("2023-01-01", "2024-12-31 23:00", freq="h")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def run(spark, odd):
    """Rows of a job on the odd tables, run once."""
    done = {}

    def rows(job, *args):
        if (job, args) not in done:
            done[job, args] = job(spark, odd, *args).toPandas()
        return done[job, args].copy()

    return rows


@pytest.fixture(scope="module")
def raw(spark, odd):
    return lambda name: inputs.raw(spark, odd, name).toPandas()


@pytest.fixture(scope="module")
def load(run):
    return run(cleaning.clean_consumption).sort_values(["source_id", "time"], ignore_index=True)


@pytest.fixture(scope="module")
def split(run):
    """Supervised rows with their split, from the stored feature table."""
    rows = run(features.hourly_features).dropna(subset=[*FEATURES, TARGET])
    rows["split_time"] = rows.groupby("source_id").time.transform("max") - pd.Timedelta(days=60)
    rows["split"] = np.where(rows.time <= rows.split_time, "train", "test")
    return rows.sort_values(["source_id", "time"], ignore_index=True)


def same(got, want, keys, places=1e-9):
    """Equal rows in any order, found by their keys or else by all columns."""
    in_order = lambda rows: rows[list(want.columns)].sort_values(keys or list(want.columns), ignore_index=True)
    pd.testing.assert_frame_equal(in_order(got), in_order(want), check_dtype=False, check_names=False, rtol=1e-9, atol=places)


def test_single_cleaning_steps(run, raw):
    despiked = run(cleaning.despike_mad)
    parts = {s: g.set_index("time").active_power_kwh.reindex(GRID) for s, g in despiked.groupby("source_id")}
    grid = pd.concat(parts, names=["source_id", "time"]).rename("active_power_kwh")
    same(run(cleaning.align_hourly_grid), grid.reset_index(), ["source_id", "time"])
    filled = pd.concat({s: v.interpolate(limit=3, limit_area="inside") for s, v in parts.items()}, names=["source_id", "time"]).rename("active_power_kwh")
    score = pd.Series(np.select([grid.notna(), filled.notna()], [1.0, 0.5], 0.0), grid.index, name="completeness")
    same(run(cleaning.completeness_score), score.reset_index(), ["source_id", "time"])
    same(run(cleaning.drop_long_gaps), filled.dropna().reset_index(), ["source_id", "time"])


def test_station_labels_are_carried(run, raw):
    times = run(cleaning.normalize_utc)
    first = raw("weather_obs").merge(times[["obs_id", "time"]], on="obs_id").dropna(subset=["time"]).sort_values("obs_id").drop_duplicates(["station_id", "time"])
    want = pd.concat({s: g.set_index("time").source_station.reindex(GRID).ffill().bfill() for s, g in first.groupby("station_id")}, names=["station_id", "time"])
    same(run(cleaning.fill_static_columns), want.reset_index(), ["station_id", "time"])


def test_hourly_means_of_busy_meters(run):
    rows = run(cleaning.dedup_timestamps)
    rows = rows[(rows.time >= GRID[0]) & (rows.time < GRID[-1] + HOUR)]
    by_hour = rows.groupby(["source_id", rows.time.dt.floor("h")])
    want = by_hour[list(CONSUMPTION_MEASURES)].mean().join(by_hour.size().rename("n_readings")).reset_index()
    same(run(cleaning.hourly_resample), want, ["source_id", "time"])


def test_feature_view_has_sunday_first_and_short_frames(run, load):
    got = run(features.feature_view_sql).sort_values(["source_id", "time"], ignore_index=True)
    by = load.groupby("source_id")[TARGET]
    assert (got.dow == (load.time.dt.dayofweek + 1) % 7).all() and (got.is_weekend == load.time.dt.dayofweek.ge(5)).all()
    for column, want in {"lag_24h": by.shift(24), "roll_24h_mean": by.transform(lambda v: v.rolling(24, min_periods=1).mean()),
                         "roll_24h_std": by.transform(lambda v: v.rolling(24, min_periods=2).std())}.items():
        np.testing.assert_allclose(got[column].astype(float), want, atol=1e-6)


def test_supervised_rows_and_split(run, split):
    same(run(forecasting.supervised_rows), split[["source_id", "time", *FEATURES, TARGET]], ["source_id", "time"])
    same(run(forecasting.chronological_split), split[["source_id", "time", "split", "split_time"]], ["source_id", "time"])
    naive = split[split.split == "test"].rename(columns={TARGET: "actual", "lag_168h": "prediction"})
    same(run(forecasting.seasonal_naive), naive[["source_id", "time", "actual", "prediction"]], ["source_id", "time"])


def test_scaling_keeps_meters_without_train_rows(run, split):
    x = split[list(FEATURES)].astype(float)
    train = x[split.split == "train"].groupby(split.source_id)
    mean, sd = train.mean().reindex(split.source_id), train.std(ddof=0).replace(0, 1).reindex(split.source_id)
    want = pd.DataFrame((x.to_numpy() - mean.to_numpy()) / sd.to_numpy(), columns=list(FEATURES))
    want = pd.concat([split[["source_id", "time", "split"]], want], axis=1)
    assert want.lag_1h.isna().any()
    got = run(forecasting.standard_scale).sort_values(["source_id", "time"], ignore_index=True)
    assert len(got) == len(want)
    np.testing.assert_allclose(got[list(FEATURES)].astype(float), want[list(FEATURES)], rtol=1e-6, atol=1e-6)


def test_lookback_sequences(run, split):
    got = run(forecasting.lookback_sequences)
    sizes = split.groupby(["source_id", "split"]).size()
    assert len(got) == (sizes - 168).clip(lower=0).sum()
    scaled = run(forecasting.standard_scale).sort_values("time")
    for row in got.sample(5, random_state=1).itertuples():
        before = scaled[(scaled.source_id == row.source_id) & (scaled.split == row.split) & (scaled.time < row.time)].tail(168)
        np.testing.assert_allclose(np.array([list(s) for s in row.seq], float), before[list(FEATURES)].to_numpy(float), atol=1e-9)


def errors(table):
    """Published error figures per meter and model."""
    names = {"seasonal_naive": "Seasonal-naive", "ridge": "Ridge regression", "mlp": "MLP neural net"}
    long = table.melt(["source_id", "time", "actual"], list(names), "model", "p").dropna(subset=["p"])
    long["model"], e = long.model.map(names), (long.p - long.actual).abs()
    figures = pd.DataFrame({"source_id": long.source_id, "model": long.model, "mae": e, "rmse": e**2, "mape": 100 * e / long.actual.abs().clip(lower=0.3)})
    out = figures.groupby(["source_id", "model"]).mean()
    out["rmse"] = np.sqrt(out.rmse)
    return out.reset_index()


def test_forecast_figures(run, split):
    table = run(forecasting.forecast_table)
    assert len(table) == (split.split == "test").sum()
    want, got = errors(table), run(forecasting.forecast_metrics)
    both = want.merge(got, on=["source_id", "model"], suffixes=("", "_got"))
    assert len(both) == len(want) == len(got)
    for figure, places in {"mae": 3, "rmse": 3, "mape": 1}.items():
        assert (both[figure] - both[f"{figure}_got"]).abs().max() <= 0.5001 * 10**-places
    order = {"Seasonal-naive": 0, "Ridge regression": 1, "MLP neural net": 2}
    ranked = got.assign(o=got.model.map(order)).sort_values(["source_id", "rmse", "o"])
    ranked["rank"] = ranked.groupby("source_id").cumcount() + 1
    same(run(forecasting.model_leaderboard), ranked.drop(columns="o"), ["source_id", "rank"])
    best, summary = ranked[ranked["rank"] == 1], run(forecasting.best_model_summary)
    same(summary.rename(columns={"best_model": "model", "best_rmse": "rmse"}), best[["source_id", "model", "rmse"]], ["source_id"])
    trained = set(split[split.split == "train"].source_id)
    same(run(forecasting.forecast_run), got[got.source_id.isin(trained)], ["source_id", "model"])
    last = table.sort_values("time").groupby("source_id").tail(168)
    same(run(forecasting.final_week), last, ["source_id", "time"])


def test_forecast_charts(run):
    table = run(forecasting.forecast_table)
    charts = {"Seasonal-naive": "seasonal_naive", "Ridge regression": "ridge"}
    pairs, bars = run(forecasting.predicted_vs_actual), run(forecasting.residual_histogram).set_index(["source_id", "model", "bin"])["count"]
    for model, column in charts.items():
        rows = table.dropna(subset=["actual", column])
        want = rows[["source_id", "time", "actual"]].assign(predicted=rows[column])
        same(pairs[pairs.model == model], want, ["source_id", "time"])
        for source, g in rows.groupby("source_id"):
            e = g[column] - g.actual
            counts = np.histogram(e, 40, (e.min(), e.max()))[0] if e.max() > e.min() else np.array([len(e)] + [0] * 39)
            # An error right at an edge may fall on either side of it.
            assert bars[source, model].sum() == len(e) and np.abs(bars[source, model].sort_index().to_numpy() - counts).sum() <= 4


def test_neural_forecast_is_about_as_good_as_ridge(spark):
    tables = data_dir("sf0.1")
    train = forecasting.chronological_split(spark, tables).filter("split = 'train'").groupBy("source_id").count().filter("count >= 2000")
    long = [r.source_id for r in train.collect()]
    assert len(long) > 20
    metrics = forecasting.forecast_run(spark, tables).filter(F.col("source_id").isin(long)).toPandas()
    median = metrics.groupby("model").rmse.median()
    assert median["MLP neural net"] <= 1.1 * median["Ridge regression"]


def robust(load):
    keys = [load.source_id, load.time.dt.hour, load.time.dt.month]
    v = load[TARGET]
    resid = v - v.groupby(keys).transform("median")
    mad = resid.abs().groupby(keys).transform("median")
    return resid, np.where(mad == 0, 0, resid / (1.4826 * mad.where(mad != 0, 1)))


def flagged(load):
    resid, z = robust(load)
    base = pd.Series((np.abs(z) > 3.5) & (resid.abs() > 0.3), load.index)
    near = base.groupby(load.source_id)
    return base & (near.shift(1, fill_value=False) | near.shift(-1, fill_value=False)) | (np.abs(z) > 6) & (resid.abs() > 0.6)


def test_detection(run, load):
    resid, z = robust(load)
    want = load[["source_id", "time"]].assign(value=load[TARGET], resid=resid, z=z)
    same(run(anomalies.seasonal_robust_z), want, ["source_id", "time"], places=1e-6)
    flags = load[["source_id", "time"]].assign(value=load[TARGET], is_anomaly=flagged(load))
    same(run(anomalies.detect_anomalies), flags, ["source_id", "time"])
    bad = flags[flags.is_anomaly]
    log = bad[["source_id"]].assign(timestamp_text=bad.time.dt.strftime("%Y-%m-%d %H:%M"), value=bad.value)
    same(run(anomalies.anomaly_log), log, ["source_id", "timestamp_text"])
    hours = bad.groupby(["source_id", bad.time.dt.hour]).size().reindex(pd.MultiIndex.from_product([load.source_id.unique(), range(24)]), fill_value=0)
    got = run(anomalies.anomalies_by_hour).set_index(["source_id", "hour"])["flags"]
    assert got.to_dict() == hours.to_dict()
    # Groups of under 10,000 values have exact medians up to the middle pair.
    near = run(anomalies.approx_robust_z).merge(want, on=["source_id", "time"])
    assert len(near) == len(want) and (np.sign(near.z_x) == np.sign(near.z_y)).mean() > 0.9


def test_fault_events_and_scores(run, load):
    injected = run(anomalies.inject_labelled_faults).sort_values(["source_id", "time"], ignore_index=True)
    flags = injected.assign(is_anomaly=flagged(injected.rename(columns={"value": TARGET})))
    events = run(anomalies.fault_event_scores)
    assert (events.groupby("source_id").event_id.agg(sorted).map(lambda ids: ids == list(range(1, 14)))).all()
    assert ((events.kind == "spike") == (events.event_id > 8)).all()
    assert events[events.kind == "outage"].n_rows.between(3, 6).all() and (events[events.kind == "spike"].n_rows == 1).all()
    covered = set()
    for e in events.itertuples():
        rows = flags[(flags.source_id == e.source_id) & (flags.time >= e.start_time)].head(e.n_rows)
        seen = np.flatnonzero(rows.is_anomaly)
        assert rows.truth.all() and e.detected == bool(len(seen)) and (e.delay_rows == seen[0] if len(seen) else pd.isna(e.delay_rows))
        covered |= set(rows.index)
    assert covered == set(flags.index[flags.truth])
    assert not events.duplicated(["source_id", "kind", "start_time"]).any()
    scores = run(anomalies.anomaly_run).set_index("source_id")
    for source, g in flags.groupby("source_id"):
        assert scores.true_positives[source] == (g.truth & g.is_anomaly).sum() and scores.flagged_hours[source] == g.is_anomaly.sum()


def test_readings_are_judged_on_arrival(run, raw):
    rows = raw("meter_readings")
    rows = rows[rows[TARGET].notna() & rows.source_id.isin(raw("meter_sources").source_id) & rows.time.isin(GRID)].sort_values(["received_at", "seq_no"])
    history, suspicious, want = {}, {}, []
    for source, time, value in zip(rows.source_id, rows.time, rows[TARGET]):
        if (source, time) in suspicious:
            continue
        past = history.setdefault((source, time.hour, time.month), [])
        expected, z, resid = np.nan, np.nan, 0.0
        if len(past) >= 7:
            expected = np.median(past)
            mad, resid = np.median(np.abs(np.array(past) - expected)), value - expected
            z = resid / (1.4826 * mad) if mad else 0.0
        suspicious[source, time] = odd = bool(abs(z) > 3.5 and abs(resid) > 0.3)
        alarm = odd and suspicious.get((source, time - HOUR), False) or bool(abs(z) > 6 and abs(resid) > 0.6)
        want.append((source, time, value, expected, z, odd, alarm))
        past.append(value)
    want = pd.DataFrame(want, columns=["source_id", "time", "value", "expected", "z", "suspicious", "is_anomaly"])
    got = run(anomalies.online_anomaly_detection)
    same(got.drop(columns="z"), want.drop(columns="z"), ["source_id", "time"])
    both = got.merge(want, on=["source_id", "time"])
    assert want.is_anomaly.any() and (both.z_x - both.z_y).abs().max() <= 0.00051


def test_a_restart_judges_only_new_readings(spark, tmp_path):
    """Made-up meter: ten quiet days arrive, then after a restart a day with two wild hours and a repeat."""
    import datetime as dt
    start, cells = dt.datetime(2024, 3, 1), [None] * 6
    names = [f.name for f in RAW_TABLES["meter_readings"].fields]
    row = lambda day, hour, load: (7, day * 24 + hour, start + dt.timedelta(days=day, hours=hour), load, *cells, start + dt.timedelta(days=day, hours=hour + 1))
    add = lambda rows: spark.createDataFrame(rows, RAW_TABLES["meter_readings"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "meter_readings.parquet"))
    spark.createDataFrame([(7, "mtr-7", "consumption", None, None, "1 h")], RAW_TABLES["meter_sources"]).write.parquet(str(tmp_path / "meter_sources.parquet"))
    add([row(d, h, 1 + 0.01 * d) for d in range(10) for h in range(24)])
    judge = lambda: anomalies.online_anomaly_detection(spark, str(tmp_path)).toPandas().sort_values("time", ignore_index=True)
    first = judge()
    assert len(first) == 240 and not first.is_anomaly.any() and first.expected.isna().sum() == 7 * 24 and len(judge()) == 240 and names
    add([row(9, 23, 50.0), *[row(10, h, 9.0 if h < 2 else 1.05) for h in range(24)]])
    again = judge()
    pd.testing.assert_frame_equal(again[:240], first)
    assert list(again.time[again.is_anomaly]) == [start + dt.timedelta(days=10), start + dt.timedelta(days=10, hours=1)]


def test_consumption_page(run, spark, odd):
    rows = run(features.hourly_features)
    rows = rows[(rows.time >= "2024-01-01") & (rows.time < "2024-07-01") & (rows.is_weekend == 0)]
    month, by = rows.time.dt.strftime("%Y-%m"), ["source_id", "panel", "series", "x"]
    rows = rows.assign(panel="", hour=rows.hour.astype(str), dow=rows.dow.astype(str), month=month, none="", no_x="", weekday="Weekday")

    def panel(name, series, x, value, how):
        out = rows.groupby(["source_id", series, x])[value].agg(how).reset_index()
        return out.set_axis(["source_id", "series", "x", "value"], axis=1).assign(panel=name)

    parts = [panel("profile", "weekday", "hour", TARGET, "mean"), panel("heatmap", "dow", "hour", TARGET, "mean"), panel("monthly", "season", "month", TARGET, "sum")]
    for label, column in reports.CIRCUITS:
        parts.append(panel("submeter", "none", "month", column, "sum").assign(series=label))
    for name, column, how in (("hours", TARGET, "count"), ("mean_load", TARGET, "mean"), ("peak_load", TARGET, "max"), ("mean_temp", "tavg_c", "mean")):
        parts.append(panel("kpi", "none", "no_x", column, how).assign(series=name))
    days = run(rollups.daily_rollup).dropna(subset=["temp_c", "total_kwh"])
    days = days[(days.day >= "2024-01-01") & (days.day < "2024-07-01")]
    days = days[days.groupby("source_id").day.transform("size") > 2].assign(panel="temperature", x=lambda d: d.day.dt.strftime("%Y-%m-%d"))
    parts.append(days.melt(["source_id", "panel", "x"], ["temp_c", "total_kwh"], "series", "value"))
    same(run(reports.consumption_page), pd.concat(parts)[[*by, "value"]], by)
    plan = features.features_between(spark, odd, "2024-01-01", "2024-06-30")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ym" in plan


def test_weather_statistics(run):
    hours, days = run(features.hourly_features), run(rollups.daily_rollup).dropna(subset=["temp_c", "total_kwh"])
    got = run(reports.weather_correlations).set_index("source_id")
    trend = run(reports.temperature_trend)
    for source, g in hours.groupby("source_id"):
        pairs = g[[TARGET, "tavg_c"]].dropna()
        if len(pairs) > 2 and pairs.std().min() > 1e-6:
            assert got.r_load_temp_hourly[source] == pytest.approx(pairs.corr().iloc[0, 1], abs=0.00051)
    for source, g in days.groupby("source_id"):
        lines = trend[trend.source_id == source].sort_values("point")
        if len(g) < 3 or g.temp_c.nunique() < 2:
            assert lines.empty
            continue
        slope, intercept = np.polyfit(g.temp_c, g.total_kwh, 1)
        points = np.linspace(g.temp_c.min(), g.temp_c.max(), 100)
        np.testing.assert_allclose(lines.fitted_kwh, intercept + slope * points, rtol=1e-6, atol=1e-6)


def test_quarantine(run, raw):
    rows, sources = raw("meter_readings").sort_values("seq_no", kind="stable"), raw("meter_sources").set_index("source_id").native_resolution
    resolution = rows.source_id.map(sources)
    reason = np.select([~rows.source_id.isin(sources.index), (rows.time < GRID[0]) | (rows.time >= GRID[-1] + HOUR),
                        (resolution == "1 h") & (rows.time != rows.time.dt.floor("h")), rows.duplicated(["source_id", "time"]), rows[TARGET].isna()],
                       ["unknown_source", "out_of_range", "off_grid", "duplicate", "missing_value"], "")
    same(run(incremental.quarantine_bad_readings), rows.assign(reason=reason)[reason != ""], [])


def test_full_refresh_counts_what_single_jobs_return(run, spark, odd, tmp_path):
    expected = {"consumption": cleaning.clean_consumption, "generation": cleaning.clean_generation, "weather": cleaning.clean_weather,
                "consumption_features_hourly": features.hourly_features, "consumption_daily": rollups.daily_rollup,
                "consumption_monthly": rollups.monthly_rollup, "generation_daily": rollups.generation_daily,
                "forecasts": forecasting.forecast_table, "evaluation_summary": forecasting.forecast_run, "anomaly_flags": anomalies.inject_labelled_faults}
    expected = {name: len(run(job)) for name, job in expected.items()}
    spark.conf.set("spark.meterflow.store", str(tmp_path))
    try:
        for _ in range(2):
            audit = storage.full_refresh_run(spark, odd).toPandas()
            assert audit.set_index("table_name").rows_loaded.to_dict() == expected and (audit.status == "success").all()
        store = Store(str(tmp_path))
        assert {name: store.read(spark, name).count() for name in expected} == expected
        facts = storage.store_facts(spark, odd).toPandas().set_index("table_name").rows_loaded
        assert facts.to_dict() == {k: expected[k] for k in ("consumption", "generation", "weather")}
        tables = storage.build_feature_tables(spark, odd).toPandas().set_index("table_name").rows
        assert tables.to_dict() == {k: v for k, v in expected.items() if k in tables.index} and len(tables) == 4
    finally:
        spark.conf.unset("spark.meterflow.store")


def test_audit_and_headline(run, raw):
    audit = run(storage.load_audit).set_index("source")
    rows = raw("meter_readings")
    usable = rows[rows.time.isin(GRID)]
    keys = usable.drop_duplicates(["source_id", "time"])
    assert audit.loc["meter_readings", ["rows_read", "rows_inserted", "rows_updated", "rows_rejected"]].tolist() == [
        len(rows), len(keys), len(usable) - len(keys), len(rows) - len(usable)]
    kpis, stats = run(reports.headline_kpis), run(reports.feature_stats)
    assert len(kpis) == len(stats)
    best = run(forecasting.best_model_summary).set_index("source_id").best_model
    assert kpis.set_index("source_id").best_model.dropna().to_dict() == best.to_dict()


def test_empty_tables_keep_their_row(spark, tmp_path):
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    empty = str(tmp_path)
    assert [(r.rows, r.duplicate_rows) for r in storage.constraint_check(spark, empty).collect()] == [(0, 0)] * 3
    assert [(r.rows_read, r.rows_rejected) for r in storage.load_audit(spark, empty).collect()] == [(0, 0)] * 3
    quality = reports.data_quality_summary(spark, empty).collect()
    assert sorted((r.dataset, r.raw_rows, r.clean_rows) for r in quality) == [(d, 0, 0) for d in ("all", "consumption", "generation", "weather")]
