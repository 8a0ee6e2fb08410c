"""Daily and monthly rollups of hourly series.

Rollups that include empty buckets build a per-series spine from the series'
first to last bucket (a generator per series, never a cross join) and left
join the grouped aggregates onto it. Grouping runs partial aggregation before
the shuffle, so only one small row per series and bucket crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.energy import RATED_KW

SUBMETERS = ("sub_kitchen_kwh", "sub_laundry_kwh", "sub_climate_kwh")


def bucket_spine(df: DataFrame, key: str, bucket: Column, unit: str, name: str) -> DataFrame:
    """Every bucket (``unit`` 'day' or 'month') from each series' first to last bucket."""
    bounds = df.groupBy(key).agg(F.min(bucket).alias("_lo"), F.max(bucket).alias("_hi"))
    step = F.expr("INTERVAL 1 DAY") if unit == "day" else F.expr("INTERVAL 1 MONTH")
    return bounds.select(key, F.explode(F.sequence("_lo", "_hi", step)).alias(name))


def day_of(time: Column) -> Column:
    return F.date_trunc("day", time)


def month_of(time: Column) -> Column:
    return F.date_trunc("month", time)


def _ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den != 0, num / den)


def peak_hour(value: Column, hour: Column) -> Column:
    """Hour of the largest value in the group; the earliest hour wins ties."""
    return F.max_by(hour, F.struct(value, -hour))


def daily_rollup(features: DataFrame, key: str = "source_id") -> DataFrame:
    """Per series and UTC day, empty days included: energy, mean, peak and
    minimum load, peak hour, peak ratios, temperature, heating degree-hours and
    sub-meter totals."""
    day = day_of(F.col("time"))
    v = F.col("active_power_kwh")
    agg = features.groupBy(key, day.alias("day")).agg(
        F.sum(v).alias("total_kwh"), F.avg(v).alias("mean_kw"), F.max(v).alias("peak_kw"),
        F.min(v).alias("min_kw"), peak_hour(v, F.hour("time")).alias("peak_hour"),
        F.avg("tavg_c").alias("temp_c"), F.sum("hdh").alias("hdh"),
        *[F.sum(c).alias(c) for c in SUBMETERS])
    spine = bucket_spine(features, key, day, "day", "day")
    out = spine.join(agg, [key, "day"], "left")
    return out.select(
        key, "day", F.coalesce("total_kwh", F.lit(0.0)).alias("total_kwh"),
        "mean_kw", "peak_kw", "min_kw", F.col("peak_hour").cast("int").alias("peak_hour"),
        _ratio(F.col("peak_kw"), F.col("mean_kw")).alias("par"),
        _ratio(F.col("mean_kw"), F.col("peak_kw")).alias("load_factor"),
        "temp_c", F.coalesce("hdh", F.lit(0.0)).alias("hdh"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in SUBMETERS])


def daily_rollup_by_source(clean: DataFrame, key: str = "source_id") -> DataFrame:
    """Stored-view daily rollup: only days with rows; sub-meter sums NULL when all NULL."""
    v = F.col("active_power_kwh")
    return clean.groupBy(day_of(F.col("time")).alias("day"), key).agg(
        F.sum(v).alias("total_kwh"), F.avg(v).alias("mean_kw"), F.max(v).alias("peak_kw"),
        F.min(v).alias("min_kw"), F.sum("sub_kitchen_kwh").alias("kitchen_kwh"),
        F.sum("sub_laundry_kwh").alias("laundry_kwh"), F.sum("sub_climate_kwh").alias("climate_kwh"),
        F.avg("completeness").alias("mean_completeness"))


def monthly_rollup(clean: DataFrame, key: str = "source_id", value: str = "active_power_kwh") -> DataFrame:
    """Per series and UTC month, empty months included: total, mean of hours, peak."""
    month = month_of(F.col("time"))
    v = F.col(value)
    agg = clean.groupBy(key, month.alias("month")).agg(
        F.sum(v).alias("total_kwh"), F.avg(v).alias("mean_kw"), F.max(v).alias("peak_kw"))
    spine = bucket_spine(clean, key, month, "month", "month")
    return spine.join(agg, [key, "month"], "left").select(
        key, "month", F.coalesce("total_kwh", F.lit(0.0)).alias("total_kwh"), "mean_kw", "peak_kw")


def monthly_from_daily(daily: DataFrame, key: str = "source_id") -> DataFrame:
    """Rollup of the daily rollup: summed totals, mean of daily means, max of daily peaks."""
    return daily.groupBy(month_of(F.col("day")).alias("month"), key).agg(
        F.sum("total_kwh").alias("total_kwh"), F.avg("mean_kw").alias("mean_kw"),
        F.max("peak_kw").alias("peak_kw"))


def generation_daily(clean_gen: DataFrame, key: str = "source_id", rated_kw: float = RATED_KW) -> DataFrame:
    """Per turbine and UTC day, empty days included: energy, mean and peak output,
    capacity factor (mean over rated power) and mean wind speed."""
    day = day_of(F.col("time"))
    p = F.col("power_kw")
    agg = clean_gen.groupBy(key, day.alias("day")).agg(
        F.sum(p).alias("gen_kwh"), F.avg(p).alias("mean_kw"), F.max(p).alias("peak_kw"),
        F.avg("wind_speed_ms").alias("mean_wind_ms"))
    spine = bucket_spine(clean_gen, key, day, "day", "day")
    return spine.join(agg, [key, "day"], "left").select(
        key, "day", F.coalesce("gen_kwh", F.lit(0.0)).alias("gen_kwh"), "mean_kw", "peak_kw",
        (F.col("mean_kw") / F.lit(rated_kw)).alias("capacity_factor"), "mean_wind_ms")


def generation_daily_rows(rows: DataFrame, key: str = "source_id", rated_kw: float = RATED_KW) -> DataFrame:
    """Generation daily rollup over days with rows only (the stored-view form)."""
    p = F.col("power_kw")
    return rows.groupBy(day_of(F.col("time")).alias("day"), key).agg(
        F.sum(p).alias("gen_kwh"), F.avg(p).alias("mean_kw"), F.max(p).alias("peak_kw"),
        (F.avg(p) / F.lit(rated_kw)).alias("capacity_factor"),
        F.avg("wind_speed_ms").alias("mean_wind_ms"))


def trailing_mean(df: DataFrame, key: str, order: str, value: str, rows: int, name: str) -> DataFrame:
    """Mean of ``value`` over the current and up to ``rows - 1`` earlier rows."""
    frame = Window.partitionBy(key).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(name, F.avg(F.col(value)).over(frame))
