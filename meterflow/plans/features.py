"""Feature jobs over the cleaned series: calendar and cyclical columns, lags,
rolling statistics, weather attachment, turbine and sub-meter formulas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.energy import submeter_scale, theoretical_power as power_curve
from meterflow.operators import features as ft
from meterflow.operators import rollups as ru
from meterflow.plans import inputs
from meterflow.sources.store import Store

CALIBRATION_TARGET_KW = 1.092
CALIBRATION_BOUNDS = (0.076, 9.0)
CALIBRATION_CEILING = 9.5


def _clean(spark, tables_dir):
    return inputs.cleaned(spark, tables_dir, "consumption")


def new_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly features, not stored: a job that needs few of them moves only what these are made of."""
    return ft.hourly_features(_clean(spark, tables_dir), inputs.cleaned(spark, tables_dir, "weather"))


def stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly feature table, with its month in ``ym``; built again once its input has changed."""
    return inputs.derived(
        spark, tables_dir, "features/hourly", ("consumption", "weather"),
        lambda: new_features(spark, tables_dir), by_month="time")


def features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly feature table."""
    return stored_features(spark, tables_dir).select(*ft.HOURLY_FEATURE_COLUMNS)


def features_between(spark: SparkSession, tables_dir: str, lo: str, hi: str) -> DataFrame:
    """Hourly feature rows whose UTC date lies from ``lo`` to ``hi``; only the months in between are read."""
    t = F.col("time")
    inside = (t >= F.lit(lo).cast("timestamp")) & (t < F.lit(hi).cast("timestamp") + F.expr("INTERVAL 1 DAY"))
    return stored_features(spark, tables_dir).filter(F.col("ym").between(lo[:7], hi[:7]) & inside)


def stored_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily rollup of the feature table, with its month in ``ym``; built again once its input has changed."""
    return inputs.derived(spark, tables_dir, "features/daily", ("consumption", "weather"),
                          lambda: ru.daily_rollup(features_frame(spark, tables_dir)), by_month="day")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """hour, dow (Monday = 0), month and weekend flag of each cleaned load row."""
    return ft.with_calendar(_clean(spark, tables_dir)).select(
        "source_id", "time", "hour", "dow", "month", "is_weekend")


def season_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meteorological season of each cleaned load row."""
    return ft.with_season(_clean(spark, tables_dir)).select("source_id", "time", "season")


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sine and cosine of hour of day and day of year for each cleaned load row."""
    return ft.with_cyclical(_clean(spark, tables_dir)).select(
        "source_id", "time", "hour_sin", "hour_cos", "doy_sin", "doy_cos")


def degree_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heating and cooling degree-hours of every cleaned station hour."""
    wx = inputs.cleaned(spark, tables_dir, "weather")
    return ft.with_degree_hours(wx).select("station_id", "time", "tavg_c", "hdh", "cdh")


def theoretical_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected turbine output for the measured wind speed, from the rated power curve."""
    d = inputs.deduped(spark, tables_dir, "generation")
    return d.select("source_id", "time", "wind_speed_ms",
                    power_curve(F.col("wind_speed_ms")).alias("expected_kw"))


def reconcile_submeters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-meters scaled down in proportion where they exceed 92% of the main meter."""
    d = inputs.deduped(spark, tables_dir, "consumption")
    subs = ["sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh"]
    d = d.withColumn("_f", submeter_scale(F.col("active_power_kwh"), [F.col(c) for c in subs]))
    return d.select("source_id", "time", "active_power_kwh",
                    *[(F.col(c) * F.col("_f")).alias(c) for c in subs])


def calibrate_to_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's cleaned load clipped, rescaled to the target mean and clipped again."""
    lo, hi = CALIBRATION_BOUNDS
    c = _clean(spark, tables_dir).select(
        "source_id", "time", F.least(F.greatest(F.col("active_power_kwh"), F.lit(lo)), F.lit(hi)).alias("x"))
    means = c.groupBy("source_id").agg(F.avg("x").alias("_m"))
    y = F.col("x") * F.lit(CALIBRATION_TARGET_KW) / F.col("_m")
    return c.join(means, "source_id").select(
        "source_id", "time",
        F.least(F.greatest(y, F.lit(lo)), F.lit(CALIBRATION_CEILING)).alias("active_power_kwh"))


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's load 1, 24 and 168 rows earlier."""
    return ft.with_lags(_clean(spark, tables_dir)).select(
        "source_id", "time", "lag_1h", "lag_24h", "lag_168h")


def rolling_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-row trailing mean and sample deviation, NULL until 24 rows exist."""
    return ft.with_rolling(_clean(spark, tables_dir)).select(
        "source_id", "time", "roll_24h_mean", "roll_24h_std")


def rolling_stats_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """24-row trailing mean and sample deviation over whatever rows exist."""
    return ft.with_rolling(_clean(spark, tables_dir), partial=True).select(
        "source_id", "time", "roll_24h_mean", "roll_24h_std")


def exponential_smoothing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each turbine's hourly wind speed smoothed with weight 0.28 on the newest value."""
    g = inputs.cleaned(spark, tables_dir, "generation")
    return ft.exponential_smoothing(g, "source_id", "wind_speed_ms").select(
        "source_id", "time", "wind_speed_ms", "smoothed")


def hourly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly feature table, stored as consumption_features_hourly."""
    store = Store.for_input(spark, tables_dir)
    store.replace(features_frame(spark, tables_dir), "consumption_features_hourly")
    return store.read(spark, "consumption_features_hourly").select(*ft.HOURLY_FEATURE_COLUMNS)


def _weather(spark, tables_dir):
    return ft.station_weather(inputs.cleaned(spark, tables_dir, "weather"))


def weather_left_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary-station weather attached to every cleaned load row, kept without a match."""
    load = _clean(spark, tables_dir).select("source_id", "time", "active_power_kwh")
    return ft.attach_weather(load, _weather(spark, tables_dir)).select(
        "source_id", "time", "active_power_kwh", "tavg_c", "tmax_c", "tmin_c", "wind_speed_ms",
        "precip_mm")


def weather_inner_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    load = _clean(spark, tables_dir).select("source_id", "time", "active_power_kwh")
    joined = ft.attach_weather(load, _weather(spark, tables_dir), how="inner")
    return ft.with_degree_hours(joined, null_as_zero=True).select(
        "time", "source_id", "active_power_kwh", "tavg_c", "tmax_c", "tmin_c", "wind_speed_ms",
        "precip_mm", "hdh", "cdh")


def weather_inner_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and weather for hours present on both sides; stored as consumption_weather_hourly."""
    store = Store.for_input(spark, tables_dir)
    store.replace(weather_inner_frame(spark, tables_dir), "consumption_weather_hourly")
    return store.read(spark, "consumption_weather_hourly")


def sort_chronological(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned load ordered by meter and time, with each row's 1-based position."""
    c = _clean(spark, tables_dir).select("source_id", "time", "active_power_kwh")
    pos = F.row_number().over(Window.partitionBy("source_id").orderBy("time")).cast("long")
    return c.withColumn("pos", pos).orderBy("source_id", "time")


def feature_view_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-view form of the hourly features (Sunday-based weekday, partial frames, no weather)."""
    return ft.feature_view(_clean(spark, tables_dir))


def moving_average_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-row mean of each meter's daily energy."""
    daily = stored_daily(spark, tables_dir).select("source_id", "day", "total_kwh")
    return ru.trailing_mean(daily, "source_id", "day", "total_kwh", 30, "ma_30d")
