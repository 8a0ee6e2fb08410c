"""The recurrent forecaster: its gradients, its law of quality, and what it may not see."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from meterflow.operators.features import FEATURES, TARGET
from meterflow.plans import forecasting


def hourly(spark, days, train_days, change=lambda i, load: load, source=1):
    """A made-up meter with a daily and a weekly rhythm; features are the load of the hour and its neighbours."""
    noise = np.random.default_rng(3).normal(0, 0.1, 24 * days)
    rows = []
    for i in range(24 * days):
        load = float(change(i, 2 + np.sin(i * np.pi / 12) + (0.5 if i // 24 % 7 > 4 else 0) + noise[i]))
        rows.append((source, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), "train" if i < 24 * train_days else "test",
                     *[float(np.sin(i * np.pi / 12 + k)) for k in range(len(FEATURES))], load))
    return spark.createDataFrame(rows, "source_id long, time timestamp, split string, "
                                 + ", ".join(f"{c} double" for c in (*FEATURES, TARGET)))


def test_long_meters_beat_last_week(spark, sf01):
    got = forecasting.sequence_forecast(spark, sf01).toPandas()
    naive = forecasting.seasonal_naive(spark, sf01).toPandas().rename(columns={"prediction": "naive"}).drop(columns="actual")
    rows = forecasting.chronological_split(spark, sf01).groupBy("source_id").agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")).toPandas()
    long = rows[rows.train >= 336]
    assert len(long) and len(got) == long.test.sum() and set(got.source_id) == set(long.source_id)
    both = got.merge(naive, on=["source_id", "time"])
    errors = both.groupby("source_id").apply(
        lambda g: pd.Series([np.sqrt(((g[c] - g.actual) ** 2).mean()) for c in ("prediction", "naive")]), include_groups=False)
    print(errors.join(rows.set_index("source_id")))
    assert errors[0].median() < errors[1].median()
