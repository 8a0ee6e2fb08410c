"""Forecasts that use only what is known when they are made.

``day_ahead`` predicts the next day's hours at midnight from each series' own
past. ``pooled`` predicts the next hour of every series, also of those without
a training period, from what all series have in common. ``monthly_models``
trains a model for every month from the rows before it.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.operators.features import FEATURES, TARGET
from meterflow.operators.forecasting import HOLDOUT_DAYS, RIDGE_ALPHA, linear, ridge_fit
from meterflow.session import reused

MIN_ROWS = 168
#: Training rows at which a series' own departure from the common model counts half.
TRUST_ROWS = 500
SMALL_LOAD = 0.01

#: What is known of an hour at the midnight before it: the same hour of earlier days, and whole days.
DAY_FEATURES = ("last_day", "last_week", "week_mean", "month_mean", "same_weekday", "day_before", "week_before",
                "hour_sin", "hour_cos", "is_weekend")
#: What is known of an hour when it begins, relative to the mean of the 24 rows before it.
HOUR_FEATURES = ("lag_1h", "lag_24h", "lag_168h", "roll_24h_std", "hour_sin", "hour_cos", "doy_sin", "doy_cos", "is_weekend", "hdh", "cdh")


def with_day_features(load: DataFrame, key: str = "source_id", value: str = TARGET) -> DataFrame:
    """``load`` with ``DAY_FEATURES``, all from days before that of the row; only a first day has none.

    What is missing takes the place of the next wider mean.
    """
    rows = load.withColumns({"_day": F.unix_date(F.to_date("time")), "_hour": F.hour("time"), **cal.cyclical(F.col("time")), **cal.calendar_columns(F.col("time"))})
    hours = Window.partitionBy(key, "_hour").orderBy("_day")
    weekdays = Window.partitionBy(key, "_hour", "dow").orderBy("_day")
    days = Window.partitionBy(key).orderBy("_day")
    mean = lambda window, first, last=-1: F.avg(value).over(window.rangeBetween(first, last))
    ever = mean(days, Window.unboundedPreceding)
    rows = rows.withColumns({"_month": F.coalesce(mean(hours, -28), mean(hours, Window.unboundedPreceding), ever)})
    rows = rows.withColumns({"_week": F.coalesce(mean(hours, -7), "_month"), "_recent": F.coalesce(mean(days, -7), ever)})
    return rows.withColumns({
        "month_mean": F.col("_month"), "week_mean": F.col("_week"), "last_day": F.coalesce(mean(hours, -1), "_week"),
        "last_week": F.coalesce(mean(hours, -7, -7), "_week"), "same_weekday": F.coalesce(mean(weekdays, -28), "_month"),
        "day_before": F.coalesce(mean(days, -1), "_recent"), "week_before": F.col("_recent")}).drop(
        "_day", "_hour", "_month", "_week", "_recent")


def day_ahead(load: DataFrame, key: str = "source_id", value: str = TARGET, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Forecast each whole UTC day of the last ``days`` at its midnight.

    One linear model per series, fitted on the rows before that period; series
    with fewer than a week of them are left out. Returns (key, issued_at, time,
    actual, prediction).
    """
    split = load.groupBy(key).agg((F.max("time") - dt.timedelta(days=days)).alias("_split"))
    # A series has at most one row per hour, so its rows fit one window whatever the fleet's size.
    rows = with_day_features(load.select(key, "time", value), key, value).join(split, key)
    issued = F.date_trunc("day", "time")
    rows = reused(rows.withColumns({"issued_at": issued, "split": F.when(F.col("time") <= F.col("_split"), "train").when(issued > F.col("_split"), "test")}))
    enough = rows.filter("split = 'train'").groupBy(key).count().filter(F.col("count") >= MIN_ROWS).select(key)
    fitted = ridge_fit(rows.na.drop(subset=list(DAY_FEATURES)), key, features=DAY_FEATURES, target=value)
    return rows.filter("split = 'test'").join(enough, key, "left_semi").join(fitted, key).select(
        key, "issued_at", "time", F.col(value).alias("actual"), F.greatest(linear(DAY_FEATURES), F.lit(0.0)).alias("prediction"))


def pooled(split: DataFrame, key: str = "source_id") -> DataFrame:
    """Forecast every test row of ``split`` from one model of all series' train rows.

    ``split`` has the columns of ``HOUR_FEATURES``, ``roll_24h_mean`` (both
    rolling columns without the current row), the load, and ``split``. Loads are
    relative to the day before, so a large meter teaches a small one. A series
    with train rows of its own moves away from the common model by a second one,
    fitted on what the first leaves over; its weight grows with its rows. Without
    any train rows the load 168 rows earlier is the forecast. Returns (key,
    time, actual, prediction).
    """
    scale = F.greatest("roll_24h_mean", F.lit(SMALL_LOAD))
    relative = {c: F.col(c) / scale for c in ("lag_1h", "lag_24h", "lag_168h", "roll_24h_std")}
    rows = split.withColumns({"_scale": scale, "_load": F.col(TARGET) / scale, "_naive": F.col("lag_168h"), "_all": F.lit(0).cast("long"), **relative})
    common = ridge_fit(rows, "_all", features=HOUR_FEATURES, target="_load")
    rows = rows.join(F.broadcast(common.drop("train_rows")), "_all", "left").withColumn("_common", linear(HOUR_FEATURES)).drop("intercept", "weights")
    own = ridge_fit(rows.withColumn("_left", F.col("_load") - F.col("_common")), key, features=HOUR_FEATURES, target="_left")
    test = rows.filter("split = 'test'").join(own, key, "left")
    trust = F.col("train_rows") / (F.col("train_rows") + TRUST_ROWS)
    found = (F.col("_common") + F.coalesce(trust * linear(HOUR_FEATURES), F.lit(0.0))) * F.col("_scale")
    return test.select(key, "time", F.col(TARGET).alias("actual"), F.coalesce(F.greatest(found, F.when(found.isNotNull(), 0.0)), "_naive").alias("prediction"))


def monthly_models(rows: DataFrame, key: str = "source_id", alpha: float = RIDGE_ALPHA) -> DataFrame:
    """Weights of a ridge regression for each month of a series, fitted on all rows before the month.

    ``rows`` has ``FEATURES``, the load and ``month``. Each month is summed up
    once; the sums before a month give its model, so old rows are read once
    however many months follow. Returns (key, month, train_rows, intercept,
    weights) for months with earlier rows.
    """
    columns = [*FEATURES, TARGET]
    k = len(columns)
    centre = rows.groupBy(key).agg(*[F.avg(c).alias(f"_c{i}") for i, c in enumerate(columns)])
    d = [F.col(c) - F.col(f"_c{i}") for i, c in enumerate(columns)]
    sums = rows.join(centre, key).groupBy(key, "month").agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.first(f"_c{i}") for i in range(k)]).alias("centre"),
        F.array(*[F.sum(x) for x in d]).alias("sums"), F.array(*[F.sum(d[i] * d[j]) for i in range(k) for j in range(i, k)]).alias("products"))

    def solve(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("month")
        n, total, products, out = 0, np.zeros(k), np.zeros((k, k)), []
        for m in months.itertuples(index=False):
            if n:
                spread = products - np.outer(total, total) / n
                weights = np.linalg.solve(spread[:-1, :-1] + alpha * np.eye(k - 1), spread[:-1, -1])
                mean = m.centre + total / n
                out.append((getattr(m, key), m.month, n, mean[-1] - weights @ mean[:-1], weights))
            upper = np.zeros((k, k))
            upper[np.triu_indices(k)] = m.products
            n, total, products = n + m.n, total + m.sums, products + upper + np.triu(upper, 1).T
        return pd.DataFrame(out, columns=[key, "month", "train_rows", "intercept", "weights"])

    return sums.groupBy(key).applyInPandas(solve, f"{key} long, month timestamp, train_rows long, intercept double, weights array<double>")


def model_registry(rows: DataFrame, models: DataFrame, key: str = "source_id") -> DataFrame:
    """Error of each month's model and of repeating last week, and which of the two should serve that month.

    The one that did better in the series' latest earlier month serves; the
    simple one does so at first and on a tie.
    """
    load = F.col(TARGET)
    rmse = lambda p: F.round(F.sqrt(F.avg((p - load) * (p - load))), 3)
    months = rows.join(models, [key, "month"]).groupBy(key, "month").agg(
        F.first("train_rows").alias("train_rows"), F.count(load).alias("test_rows"), rmse(F.col("lag_168h")).alias("naive"), rmse(linear(FEATURES)).alias("ridge"))
    better = F.coalesce(F.lag(F.col("ridge") < F.col("naive")).over(Window.partitionBy(key).orderBy("month")), F.lit(False))
    both = F.array(*[F.struct(F.lit(name).alias("model"), F.col(c).alias("rmse"), (better == F.lit(serves)).alias("serving"))
                     for name, c, serves in (("Seasonal-naive", "naive", False), ("Ridge regression", "ridge", True))])
    return months.withColumn("_both", both).select(key, "month", "train_rows", "test_rows", F.inline("_both")).select(
        key, "month", "model", "train_rows", "test_rows", "rmse", "serving")
