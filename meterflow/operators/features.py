"""Hourly feature columns: calendar, season, cyclical terms, lags, rolling
statistics, weather attachment and degree-hours.

Lags, frames and neighbours count rows, not clock hours: after a dropped gap
``lag_24h`` may reach further back than 24 hours. All windows are partitioned
by the series key; an hourly series over a fixed reporting span has a bounded
number of rows, so every window partition stays small however many series run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.energy import (
    cooling_degree, cooling_degree_zero_null, heating_degree, heating_degree_zero_null)
from meterflow.schemas import WEATHER_MEASURES

LAGS = (1, 24, 168)
ROLL_ROWS = 24
PRIMARY_STATION = 1
FEATURES = (
    "lag_1h", "lag_24h", "lag_168h", "roll_24h_mean", "roll_24h_std",
    "hour_sin", "hour_cos", "doy_sin", "doy_cos", "is_weekend", "hdh", "cdh",
)
TARGET = "active_power_kwh"


def series_window(key: str = "source_id", time: str = "time") -> Window:
    return Window.partitionBy(key).orderBy(time)


def with_calendar(df: DataFrame, time: str = "time") -> DataFrame:
    """hour, dow (Monday = 0), month and is_weekend (0/1) in UTC."""
    t = F.col(time)
    return df.withColumns(cal.calendar_columns(t))


def with_season(df: DataFrame, time: str = "time", name: str = "season") -> DataFrame:
    return df.withColumn(name, cal.season(F.month(F.col(time))))


def with_cyclical(df: DataFrame, time: str = "time") -> DataFrame:
    return df.withColumns(cal.cyclical(F.col(time)))


def with_lags(df: DataFrame, key: str = "source_id", value: str = TARGET, lags=LAGS,
              time: str = "time") -> DataFrame:
    """``lag_{n}h``: the value ``n`` rows earlier in the series, NULL when absent."""
    w = series_window(key, time)
    return df.withColumns({f"lag_{n}h": F.lag(F.col(value), n).over(w) for n in lags})


def with_rolling(df: DataFrame, key: str = "source_id", value: str = TARGET, rows: int = ROLL_ROWS,
                 partial: bool = False, include_current: bool = True, time: str = "time") -> DataFrame:
    """Trailing mean and sample standard deviation over ``rows`` rows.

    With ``partial=False`` both are NULL until the frame is full; with
    ``partial=True`` shorter frames at the start count (the deviation is NULL
    for a one-row frame). ``include_current=False`` ends the frame one row
    earlier, for forecasting without the target in its own features.
    """
    end = 0 if include_current else -1
    frame = series_window(key, time).rowsBetween(end - rows + 1, end)
    v = F.col(value)
    mean, std, n = F.avg(v).over(frame), F.stddev_samp(v).over(frame), F.count(v).over(frame)
    if not partial:
        full = n == F.lit(rows)
        mean, std = F.when(full, mean), F.when(full, std)
    return df.withColumns({f"roll_{rows}h_mean": mean, f"roll_{rows}h_std": std})


def station_weather(clean_weather: DataFrame, station_id: int = PRIMARY_STATION) -> DataFrame:
    """One station's cleaned weather, keyed by time."""
    return (clean_weather.filter(F.col("station_id") == F.lit(station_id))
            .select("time", *WEATHER_MEASURES))


def attach_weather(load: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Join one station's hourly weather onto every load row at the same hour.

    The station side holds at most one row per hour of the reporting span, a
    fixed bound independent of the number of meters, so it is broadcast.
    """
    return load.join(F.broadcast(weather), "time", how)


def with_degree_hours(df: DataFrame, temp: str = "tavg_c", null_as_zero: bool = False) -> DataFrame:
    t = F.col(temp)
    if null_as_zero:
        return df.withColumns({"hdh": heating_degree_zero_null(t), "cdh": cooling_degree_zero_null(t)})
    return df.withColumns({"hdh": heating_degree(t), "cdh": cooling_degree(t)})


HOURLY_FEATURE_COLUMNS = (
    "source_id", "time", "active_power_kwh", "reactive_power_kvarh", "voltage_v", "intensity_a",
    "sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh", "completeness",
    "hour", "dow", "month", "is_weekend", "season",
    "hour_sin", "hour_cos", "doy_sin", "doy_cos",
    "lag_1h", "lag_24h", "lag_168h", "roll_24h_mean", "roll_24h_std",
    "tavg_c", "tmax_c", "tmin_c", "wind_speed_ms", "precip_mm", "hdh", "cdh",
)


def hourly_features(clean_load: DataFrame, clean_weather: DataFrame,
                    station_id: int = PRIMARY_STATION, include_current: bool = True) -> DataFrame:
    """The hourly feature table: cleaned load plus calendar, cyclical, lag,
    rolling, weather and degree-hour columns. Lags and rolling statistics share
    one window sort; what the time alone tells is added after it, so that it is
    not shuffled and sorted too."""
    df = with_lags(clean_load)
    df = with_rolling(df, include_current=include_current)
    df = with_calendar(df)
    df = with_season(df)
    df = with_cyclical(df)
    df = attach_weather(df, station_weather(clean_weather, station_id))
    df = with_degree_hours(df)
    return df.select(*HOURLY_FEATURE_COLUMNS)


def feature_view(clean_load: DataFrame) -> DataFrame:
    """Stored-view form of the features: Sunday-based weekday, boolean weekend,
    partial rolling frames and no weather."""
    t = F.col("time")
    df = clean_load.withColumns({
        "hour": F.hour(t), "dow": cal.dow_sunday0(t), "month": F.month(t),
    }).withColumn("is_weekend", F.col("dow").isin(0, 6))
    df = with_season(df)
    df = with_cyclical(df)
    df = with_lags(df)
    df = with_rolling(df, partial=True)
    return df.select(
        "source_id", "time", "active_power_kwh", "sub_kitchen_kwh", "sub_laundry_kwh",
        "sub_climate_kwh", "completeness", "hour", "dow", "month", "is_weekend", "season",
        "hour_sin", "hour_cos", "doy_sin", "doy_cos", "lag_1h", "lag_24h", "lag_168h",
        "roll_24h_mean", "roll_24h_std")


def exponential_smoothing(df: DataFrame, key: str, value: str, alpha: float = 0.28,
                          time: str = "time", name: str = "smoothed", block: int = 128) -> DataFrame:
    """y = (1 - alpha) * previous y + alpha * x, started by the first non-NULL x (y = x).

    A NULL x keeps the previous y; rows before the first value are NULL. Steps
    are rows. Values are smoothed within blocks of ``block`` values; what earlier
    blocks left, faded by the values since, is then added. No value is cut off,
    whatever the weight.
    """
    beta = F.lit(1.0 - alpha)
    run = Window.partitionBy(key).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    x = F.col(value)
    rows = df.withColumn("_c", F.count(x).over(run))
    fold = lambda terms, fade: F.aggregate(terms, F.lit(0.0), lambda acc, t: acc * fade + t)
    term = F.when(F.col("_c") == 1, x).otherwise(x * alpha)
    vals = rows.filter(x.isNotNull()).select(key, "_c", term.alias("_t"), F.floor((F.col("_c") - 1) / block).alias("_block"))
    inside = Window.partitionBy(key, "_block").orderBy("_c").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("_own", fold(F.collect_list("_t").over(inside), beta))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = vals.groupBy(key, "_block").agg(F.max_by("_own", "_c").alias("_last")).select(
        key, "_block", fold(F.collect_list("_last").over(before), F.pow(beta, F.lit(block))).alias("_carried"))
    faded = F.col("_carried") * F.pow(beta, F.col("_c") - F.col("_block") * block)
    smoothed = vals.join(carried, [key, "_block"]).select(key, "_c", (F.col("_own") + faded).alias(name))
    return rows.join(smoothed, [key, "_c"], "left").drop("_c")
