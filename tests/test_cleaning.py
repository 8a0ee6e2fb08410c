import datetime as dt

from pyspark.sql import functions as F

from meterflow.operators import cleaning as cl
from meterflow.plans import cleaning, cleaning_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _series(spark, values, start="2023-01-01 00:00:00"):
    t0 = dt.datetime.fromisoformat(start)
    rows = [(1, i, t0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "source_id long, pos long, time timestamp, v double")


def test_interpolate_fills_first_three_of_a_long_gap(spark):
    df = _series(spark, [None, 0.0, None, None, None, None, None, 6.0, None])
    out = cl.interpolate_linear(df, "source_id", "pos", ["v"]).orderBy("pos")
    got = [r.v for r in out.collect()]
    assert got == [None, 0.0, 1.0, 2.0, 3.0, None, None, 6.0, None]


def test_interpolate_short_gap_between_sparse_positions(spark):
    rows = [(1, 0, 1.0), (1, 3, 4.0)]
    df = spark.createDataFrame(rows, "source_id long, pos long, v double")
    spec = cl.SeriesSpec("source_id", "", "v", ("v",))
    cand = cl.gap_candidates(df, spec)
    out = cl.interpolate_linear(cand, "source_id", "pos", ["v"]).orderBy("pos")
    assert [(r.pos, r.v) for r in out.collect()] == [(0, 1.0), (1, 2.0), (2, 3.0), (3, 4.0)]


def test_grid_covers_every_hour_and_only_readings_are_shuffled(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [(1, t0 + dt.timedelta(hours=h), float(h)) for h in (2, 3, 30, 47)] + [(2, t0, 5.0), (3, t0 + dt.timedelta(minutes=5), 7.0), (None, t0, 1.0)]
    df = spark.createDataFrame(rows, "source_id long, time timestamp, v double")
    grid = cl.align_to_grid(df, "source_id", ["v"], "2023-01-01", "2023-01-02")
    got = {(r.source_id, r.pos): (r.time, r.v) for r in grid.collect()}
    want = {(k, h): (t0 + dt.timedelta(hours=h), None) for k in (1, 2, 3, None) for h in range(48)}
    want |= {(1, h): (t0 + dt.timedelta(hours=h), float(h)) for h in (2, 3, 30, 47)} | {(2, 0): (t0, 5.0)}
    assert got == want and grid.count() == len(want)
    plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Generate") < plan.index("Window")


def test_despike_removes_spike_and_zero_mad_rule(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (1, 100.0),
                                (2, 0.0), (2, 0.0), (2, 0.0), (2, 0.0), (2, 1.0)], "k long, v double")
    out = cl.despike_mad(df, "k", "v").collect()
    spikes = sorted((r.k, r["is_spike"]) for r in out if r["is_spike"])
    assert spikes == [(1, True), (2, True)]


def test_dedup_keeps_first_arrival_even_when_null(spark):
    t = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame([(1, 2, t, 5.0), (1, 1, t, None), (1, 1, t, None)],
                               "source_id long, seq_no long, time timestamp, v double")
    out = cl.dedup_first(df, ["source_id", "time"], "seq_no").collect()
    assert len(out) == 1 and out[0].v is None and out[0].seq_no == 1


def test_clean_consumption_matches_reference_sql(spark, sf01, duck):
    got = spark_rows(cleaning.clean_consumption(spark, sf01))
    want = duck_rows(duck, cleaning_sql.CLEAN_CONSUMPTION_SQL)
    assert_same_rows(got, want, ["source_id", "time"])


def test_clean_generation_matches_reference_sql(spark, sf01, duck):
    got = spark_rows(cleaning.clean_generation(spark, sf01))
    want = duck_rows(duck, cleaning_sql.CLEAN_GENERATION_SQL)
    assert_same_rows(got, want, ["source_id", "time"])


def test_clean_weather_matches_reference_sql(spark, sf01, duck):
    got = spark_rows(cleaning.clean_weather(spark, sf01))
    want = duck_rows(duck, cleaning_sql.CLEAN_WEATHER_SQL)
    assert_same_rows(got, want, ["station_id", "time"])


def test_cleaning_report_matches_reference_sql_and_law(spark, sf01, duck):
    got = spark_rows(cleaning.cleaning_report(spark, sf01))
    want = duck_rows(duck, cleaning_sql.CLEANING_REPORT_SQL)
    assert_same_rows(got, want, ["dataset", "series_id"])
    assert (got.grid_rows == got.clean_rows + got.long_gaps_masked).all()


def test_normalize_utc_offsets(spark):
    from meterflow.functions.timeparse import parse_utc
    texts = ["2023-05-01T13:00:00Z", "2023-05-01 14:00:00+01:00", "2023-05-01T13:00",
             "2023-05-01T08:00:00-05:00", "2024-13-45T99:00:00Z", "N/A", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_utc(F.col("s")).alias("t")).collect()]
    want = dt.datetime(2023, 5, 1, 13, 0)
    assert got[:4] == [want] * 4 and got[4:] == [None] * 4
