"""Stored tables after reruns: right rows, and nothing rewritten that did not change."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.plans import anomalies, incremental, incremental_sql, storage
from meterflow.schemas import METER_READINGS
from meterflow.sources.store import Store
from meterflow.streaming.anomalies import MIN_HISTORY, deviations
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("spark.meterflow.store", str(tmp_path / "store"))
    yield Store(str(tmp_path / "store"))
    spark.conf.unset("spark.meterflow.store")


def files(store, name):
    return {os.path.join(folder, f) for folder, _, found in os.walk(store.path(name)) for f in found if f.endswith(".parquet")}


def day_of(path):
    return path.split("d=")[1][:10]


def test_refreshed_rollups_match_sql_and_reruns_leave_other_days_alone(spark, sf01, duck, store):
    got = spark_rows(incremental.nightly_refresh(spark, sf01))
    assert_same_rows(got, duck_rows(duck, incremental_sql.NIGHTLY_REFRESH_SQL), ["rollup", "bucket", "source_id"])
    before = files(store, "consumption_daily_refreshed")
    again = spark_rows(incremental.refresh_rollup(spark, sf01))
    assert_same_rows(again, duck_rows(duck, incremental_sql.REFRESH_ROLLUP_SQL), ["day", "source_id"])
    changed = {day_of(p) for p in before ^ files(store, "consumption_daily_refreshed")}
    assert changed == {"2024-06-28", "2024-06-29", "2024-06-30"}


def test_refreshes_catch_up_night_by_night(spark, sf01, duck, store):
    incremental.refresh_rollup(spark, sf01, "2024-06-29 00:00:00")
    got = spark_rows(incremental.refresh_rollup(spark, sf01, "2024-07-01 00:00:00"))
    assert_same_rows(got, duck_rows(duck, incremental_sql.REFRESH_ROLLUP_SQL), ["day", "source_id"])


def test_months_of_a_pause_are_caught_up(spark, store):
    """One made-up meter with 1 kWh a day; a day of February arrives after the refresh of 1 March."""
    days = [dt.datetime(2023, 12, 1) + dt.timedelta(days=i) for i in range(213)]
    late = dt.datetime(2024, 2, 29)

    def refresh(as_of):
        seen = [(7, d, 1.0, 1.0, 1.0) for d in days if d < dt.datetime.fromisoformat(as_of) and (d != late or as_of > "2024-03-02")]
        daily = spark.createDataFrame(seen, "source_id long, day timestamp, total_kwh double, mean_kw double, peak_kw double")
        return {str(r.month)[:7]: r.total_kwh for r in incremental.refresh_months(spark, store, daily, as_of).collect()}

    assert refresh("2024-03-01 00:00:00") == {"2023-12": 31, "2024-01": 31, "2024-02": 28}
    whole = {"2023-12": 31, "2024-01": 31, "2024-02": 29, "2024-03": 31, "2024-04": 30, "2024-05": 31, "2024-06": 30}
    assert refresh("2024-07-01 00:00:00") == whole
    before = files(store, "consumption_monthly_refreshed")
    assert refresh("2024-07-01 00:00:00") == whole
    assert {day_of(p) for p in before ^ files(store, "consumption_monthly_refreshed")} == {"2024-05-01", "2024-06-01"}


def test_merged_batch_has_no_new_arrivals_left(spark, sf01, store):
    rows = incremental.merge_new_readings(spark, sf01)
    assert rows.count() == rows.select("source_id", "time").distinct().count() > 0
    assert incremental.new_arrivals(rows, rows).count() == 0
    reasons = store.read(spark, "readings_merge_quarantine").select("reason").distinct().collect()
    assert {r.reason for r in reasons} == {"unknown_source", "out_of_range", "off_hour"}


def test_compaction_runs_once(spark, sf01, store):
    first = storage.compact_history(spark, sf01)
    rows, before = sorted(first.collect()), files(store, "consumption_by_month")
    assert sorted(storage.compact_history(spark, sf01).collect()) == rows
    assert files(store, "consumption_by_month") == before


def test_stream_resumes_where_it_stopped(spark, tmp_path, store):
    """Two deliveries of one made-up meter; the second has a repeat, a late row and a new hour."""
    day = dt.datetime(2024, 3, 1)

    def deliver(rows):
        full = [(7, seq, day + dt.timedelta(hours=hour), kwh, None, None, None, None, None, None, day + dt.timedelta(days=came))
                for seq, hour, kwh, came in rows]
        spark.createDataFrame(full, METER_READINGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "meter_readings.parquet"))

    spark.createDataFrame([(7, "mtr-7", "consumption", None, None, "1 h")], (
        "source_id long, name string, domain string, provider string, license string, native_resolution string")).write.parquet(
        str(tmp_path / "meter_sources.parquet"))
    deliver([(1, 0, 2.0, 1), (2, 1, 3.0, 1)])
    total = lambda: [(r.total_kwh, r.n_rows) for r in incremental.streaming_daily_rollup(spark, str(tmp_path)).collect()]
    assert total() == [(5.0, 2)]
    staged = lambda: os.path.exists(store.path("streams/consumption_daily/_staging"))
    assert not staged()
    assert total() == [(5.0, 2)]
    deliver([(2, 1, 3.0, 1), (3, 2, 4.0, 2), (4, 3, 9.0, 6)])
    assert total() == [(9.0, 3)]
    assert staged()
    late = store.read(spark, "streams/consumption_daily/late_rows")
    assert [r.seq_no for r in late.select("seq_no").collect()] == [4]
    assert late.agg(F.sum("active_power_kwh")).first()[0] == 9.0


def test_files_that_wait_share_a_micro_batch(spark, tmp_path, store):
    """One made-up meter; each of its four readings comes in a file of its own."""
    day = dt.datetime(2024, 3, 1)
    for hour in range(4):
        row = (7, hour, day + dt.timedelta(hours=hour), 1.0, None, None, None, None, None, None, day + dt.timedelta(hours=hour + 1))
        spark.createDataFrame([row], METER_READINGS).coalesce(1).write.mode("append").parquet(str(tmp_path / "meter_readings.parquet"))
    spark.createDataFrame([(7, "mtr-7", "consumption", None, None, "1 h")], (
        "source_id long, name string, domain string, provider string, license string, native_resolution string")).write.parquet(
        str(tmp_path / "meter_sources.parquet"))
    assert [r.n_rows for r in incremental.streaming_daily_rollup(spark, str(tmp_path)).collect()] == [4]
    assert anomalies.online_anomaly_detection(spark, str(tmp_path)).count() == 4
    commits = lambda name: [f for f in os.listdir(store.path(f"streams/{name}/_checkpoint/commits")) if f.isdigit()]
    assert commits("consumption_daily") == commits("judged_readings") == ["0"]


def test_loads_are_judged_against_all_earlier_ones():
    loads = np.random.default_rng(5).normal(2, 1, 40).round(1)
    for known in (0, 3, 20):
        expected, z = deviations(loads, known)
        for i in range(known, len(loads)):
            past = loads[:i]
            if i < MIN_HISTORY:
                assert np.isnan(expected[i - known]) and np.isnan(z[i - known])
                continue
            mad = np.median(np.abs(past - np.median(past)))
            assert expected[i - known] == np.median(past)
            assert np.isclose(z[i - known], (loads[i] - np.median(past)) / (1.4826 * mad) if mad else 0)
