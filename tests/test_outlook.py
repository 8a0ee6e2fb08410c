"""Forecasts made from what is known, against plain pandas and with later rows changed."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.operators import outlook
from meterflow.operators.features import FEATURES, TARGET
from meterflow.plans import forecasting, inputs


def rmse(rows, column):
    return float(np.sqrt(((rows[column] - rows.actual) ** 2).mean()))


def test_day_ahead_sees_nothing_of_the_day_or_later(spark, sf01):
    load = inputs.cleaned(spark, sf01, "consumption").select("source_id", "time", TARGET)
    ends = load.groupBy("source_id").agg(F.max("time").alias("end"), F.count("time").alias("n"))
    source, end = ends.orderBy(F.desc("n")).first()[:2]
    one = load.filter(F.col("source_id") == source)
    day = dt.datetime.combine(end.date() - dt.timedelta(days=20), dt.time())
    later = one.withColumn(TARGET, F.when(F.col("time") >= F.lit(day), F.col(TARGET) * 7 + 3).otherwise(F.col(TARGET)))
    before, after = (outlook.day_ahead(x).toPandas().set_index("time").prediction.sort_index() for x in (one, later))
    known = before.index < day + dt.timedelta(days=1)
    pd.testing.assert_series_equal(before[known], after[known])
    assert known.sum() > 500 and (before[~known] - after[~known]).abs().max() > 0.1


def test_day_ahead_beats_last_week(spark, sf01):
    got = forecasting.day_ahead_forecast(spark, sf01).toPandas()
    load = inputs.cleaned(spark, sf01, "consumption").select("source_id", "time", F.col(TARGET).alias("week_ago")).toPandas()
    assert got.prediction.notna().all() and (got.issued_at == got.time.dt.floor("D")).all()
    train = load.groupby("source_id").time.apply(lambda t: (t <= t.max() - pd.Timedelta(days=60)).sum())
    assert set(got.source_id) == set(train[train >= 168].index)
    load["time"] += pd.Timedelta(hours=168)
    both = got.merge(load, on=["source_id", "time"])
    better = [rmse(g, "prediction") <= 0.9 * rmse(g, "week_ago") for _, g in both.groupby("source_id")]
    assert np.mean(better) >= 0.5


def test_pooled_forecast_covers_new_meters(spark, sf01):
    got = forecasting.pooled_forecast(spark, sf01).toPandas()
    naive = forecasting.seasonal_naive(spark, sf01).toPandas().rename(columns={"prediction": "naive"}).drop(columns="actual")
    split = forecasting.chronological_split(spark, sf01).toPandas()
    both = got.merge(naive, on=["source_id", "time"])
    assert len(both) == len(got) == (split.split == "test").sum() and got.prediction.notna().all()
    new = both[~both.source_id.isin(split[split.split == "train"].source_id)]
    per = new.groupby("source_id").apply(lambda g: pd.Series([rmse(g, "prediction"), rmse(g, "naive")]), include_groups=False)
    assert len(per) > 10 and per[0].median() <= 0.9 * per[1].median()


def test_pooled_forecast_without_train_rows_repeats_last_week(spark):
    t0 = dt.datetime(2024, 1, 1)
    names = [*FEATURES, TARGET]
    rows = [(1, t0 + dt.timedelta(hours=i), "test", *[float(i + k) for k in range(len(names))]) for i in range(5)]
    frame = spark.createDataFrame(rows, "source_id long, time timestamp, split string, " + ", ".join(f"{n} double" for n in names))
    assert sorted(r.prediction for r in outlook.pooled(frame).collect()) == [float(i + names.index("lag_168h")) for i in range(5)]


def test_monthly_models_equal_a_fit_on_all_earlier_rows(spark, sf01):
    from meterflow.operators import forecasting as fc
    from meterflow.operators.features import with_rolling
    from meterflow.plans.features import features_frame
    rows = fc.supervised(with_rolling(features_frame(spark, sf01), include_current=False)).toPandas()
    got = forecasting.monthly_model_registry(spark, sf01).toPandas().set_index(["source_id", "month", "model"])
    assert (got.groupby(level=[0, 1]).serving.sum() == 1).all()
    seen = 0
    for source, g in rows.groupby("source_id"):
        months, serves = g.time.dt.to_period("M").dt.to_timestamp(), "Seasonal-naive"
        for month in sorted(months.unique())[1:]:
            train, test = g[months < month], g[months == month]
            x, y = train[list(FEATURES)].to_numpy(float), train[TARGET].to_numpy()
            w = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(len(FEATURES)), (x - x.mean(0)).T @ (y - y.mean()))
            ridge = y.mean() + (test[list(FEATURES)].to_numpy(float) - x.mean(0)) @ w
            errors = {"Ridge regression": ridge - test[TARGET], "Seasonal-naive": test["lag_168h"] - test[TARGET]}
            for model, e in errors.items():
                row = got.loc[(source, month, model)]
                assert (row.train_rows, row.test_rows) == (len(train), len(test)) and row.serving == (model == serves)
                assert row.rmse == pytest.approx(np.sqrt((e**2).mean()), abs=0.0011)
                seen += 1
            serves = "Ridge regression" if got.loc[(source, month, "Ridge regression")].rmse < got.loc[(source, month, "Seasonal-naive")].rmse else "Seasonal-naive"
    assert seen == len(got)
