"""Report jobs: the tables behind the dashboard's figures and KPI rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import calendar as cal
from meterflow.functions.energy import RATED_KW
from meterflow.operators.stats import pearson
from meterflow.operators import rollups as ru
from meterflow.plans import inputs
from meterflow.plans.inputs import reused
from meterflow.plans.features import features_between, features_frame, new_features, stored_daily
from meterflow.plans.rollups import daily_frame, generation_daily_frame, monthly_frame
from meterflow.sources.store import Store

EVENING_HOURS = (17, 21)
FEATURE_STATS_SCHEMA = (
    "source_id long, hourly_rows long, daily_rows long, monthly_rows long, par_mean double, "
    "load_factor_mean double, median_peak_hour int, evening_peak_share double, daily_total_mean_kwh double")
SELECTION = {"lo": "2024-01-01", "hi": "2024-06-30", "day_type": "Weekend"}
CIRCUITS = (("Kitchen", "sub_kitchen_kwh"), ("Laundry", "sub_laundry_kwh"), ("Climate", "sub_climate_kwh"))


def feature_summary(feats: DataFrame, daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per meter: rows of the hourly, daily and monthly feature tables, and the usual shape of its days."""
    hourly_n = feats.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("hourly_rows"))
    monthly_n = monthly.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("monthly_rows"))
    lo, hi = EVENING_HOURS
    d = daily.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("daily_rows"),
        F.round(F.avg("par"), 2).alias("par_mean"),
        F.round(F.avg("load_factor"), 3).alias("load_factor_mean"),
        F.floor(F.median("peak_hour")).cast("int").alias("median_peak_hour"),
        F.round(F.lit(100.0) * F.count_if(F.col("peak_hour").between(lo, hi)) / F.count(F.lit(1)), 1)
        .alias("evening_peak_share"),
        F.round(F.avg("total_kwh"), 1).alias("daily_total_mean_kwh"))
    out = d.join(hourly_n, "source_id", "left").join(monthly_n, "source_id", "left")
    return out.select(
        "source_id", F.coalesce("hourly_rows", F.lit(0)).cast("long").alias("hourly_rows"),
        F.col("daily_rows").cast("long"), F.coalesce("monthly_rows", F.lit(0)).cast("long").alias("monthly_rows"),
        "par_mean", "load_factor_mean", "median_peak_hour", "evening_peak_share", "daily_total_mean_kwh")


def feature_stats_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = new_features(spark, tables_dir)
    return feature_summary(feats, ru.daily_rollup(feats), ru.monthly_rollup(feats))


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter summary of the feature tables; also written as a JSON report."""
    store = Store.for_input(spark, tables_dir)
    store.replace(feature_stats_frame(spark, tables_dir), "feature_stats_json", fmt="json")
    return store.read(spark, "feature_stats_json", fmt="json", schema=FEATURE_STATS_SCHEMA)


def weather_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter Pearson r of load with temperature (hourly, daily) and of daily energy with HDH."""
    feats = features_frame(spark, tables_dir)
    hourly = feats.groupBy("source_id").agg(
        F.round(pearson(F.col("active_power_kwh"), F.col("tavg_c")), 3).alias("r_load_temp_hourly"))
    daily = ru.daily_rollup(feats)
    with_t = F.col("temp_c").isNotNull()
    d = daily.groupBy("source_id").agg(
        F.round(pearson(F.col("mean_kw"), F.col("temp_c")), 3).alias("r_load_temp_daily"),
        F.round(pearson(F.when(with_t, F.col("total_kwh")), F.when(with_t, F.col("hdh"))), 3)
        .alias("r_load_hdh_daily"))
    return d.join(hourly, "source_id", "left").select(
        "source_id", "r_load_temp_hourly", "r_load_temp_daily", "r_load_hdh_daily")


def temperature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter least-squares line of daily energy on temperature, r, and 100 points on the line."""
    days = daily_frame(spark, tables_dir).filter(F.col("temp_c").isNotNull() & F.col("total_kwh").isNotNull())
    fit = days.groupBy("source_id").agg(
        F.regr_slope("total_kwh", "temp_c").alias("slope"),
        F.regr_intercept("total_kwh", "temp_c").alias("intercept"),
        pearson(F.col("total_kwh"), F.col("temp_c")).alias("r"),
        F.min("temp_c").alias("_lo"), F.max("temp_c").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    fit = fit.filter((F.col("_n") >= 3) & (F.col("_hi") > F.col("_lo")))
    pts = fit.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(99))))
    t = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(99.0)
    return pts.select("source_id", F.col("point").cast("int"), t.alias("temp_c"),
                      (F.col("intercept") + F.col("slope") * t).alias("fitted_kwh"),
                      "slope", "intercept", "r")


def load_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter mean load by hour of day, weekdays against weekends."""
    f = features_frame(spark, tables_dir)
    v = F.col("active_power_kwh")
    return f.groupBy("source_id", "hour").agg(
        F.avg(F.when(F.col("is_weekend") == 0, v)).alias("weekday_kw"),
        F.avg(F.when(F.col("is_weekend") == 1, v)).alias("weekend_kw"))


def weekday_hour_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter mean load as a weekday by hour matrix, all seven weekdays present."""
    f = features_frame(spark, tables_dir)
    wide = f.groupBy("source_id", "dow").pivot("hour", list(range(24))).agg(F.avg("active_power_kwh"))
    wide = wide.select("source_id", "dow", *[F.col(str(h)).alias(f"h{h:02d}") for h in range(24)])
    spine = f.select("source_id").distinct().withColumn("dow", F.explode(F.sequence(F.lit(0), F.lit(6))))
    return spine.join(wide, ["source_id", "dow"], "left").select(
        "source_id", F.col("dow").cast("int"), *[f"h{h:02d}" for h in range(24)])


def monthly_by_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter total energy per calendar month with its season."""
    f = features_frame(spark, tables_dir)
    m = f.groupBy("source_id", F.date_trunc("month", "time").alias("month")).agg(
        F.sum("active_power_kwh").alias("total_kwh"))
    return m.select("source_id", "month", cal.season(F.month("month")).alias("season"), "total_kwh")


def submeter_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter monthly kitchen, laundry and climate energy in long form."""
    f = features_frame(spark, tables_dir)
    m = f.groupBy("source_id", F.date_trunc("month", "time").alias("month")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(label) for label, c in CIRCUITS])
    return m.unpivot(["source_id", "month"], [label for label, _ in CIRCUITS], "circuit", "kwh")


def selection_kpis(spark: SparkSession, tables_dir: str, lo: str = SELECTION["lo"],
                   hi: str = SELECTION["hi"], day_type: str = SELECTION["day_type"]) -> DataFrame:
    """Per meter dashboard figures for a date range and day type."""
    f = features_frame(spark, tables_dir)
    d = F.to_date("time")
    sel = d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    if day_type == "Weekend":
        sel = sel & (F.col("is_weekend") == 1)
    elif day_type == "Weekday":
        sel = sel & (F.col("is_weekend") == 0)
    v = F.col("active_power_kwh")
    return f.groupBy("source_id").agg(
        F.min(d).alias("first_day"), F.max(d).alias("last_day"),
        F.count_if(sel).cast("long").alias("hours"),
        F.avg(F.when(sel, v)).alias("mean_load"), F.max(F.when(sel, v)).alias("peak_load"),
        F.avg(F.when(sel, F.col("tavg_c"))).alias("mean_temp"))


def consumption_page(spark: SparkSession, tables_dir: str, lo: str = SELECTION["lo"], hi: str = SELECTION["hi"],
                     day_type: str = "Weekday") -> DataFrame:
    """Every figure of the consumption page for UTC dates [lo, hi] and a day type ('All', 'Weekday' or 'Weekend').

    One row per meter and value: ``panel`` (kpi, profile, heatmap, monthly,
    submeter, temperature), ``series`` and ``x`` within it, and ``value``. All
    hourly panels come from one pass over the months in range of the stored
    feature table; the temperature panel reads the stored daily rollup.
    """
    hours = features_between(spark, tables_dir, lo, hi)
    if day_type != "All":
        hours = hours.filter(F.col("is_weekend") == int(day_type == "Weekend"))
    load = F.col("active_power_kwh")
    keys = ["source_id", "is_weekend", "dow", "hour", "season", "ym"]
    groups = hours.groupingSets(
        [["source_id"], ["source_id", "is_weekend", "hour"], ["source_id", "dow", "hour"], ["source_id", "season", "ym"]], *keys).agg(
        F.count(load).cast("double").alias("hours"), F.avg(load).alias("mean_load"), F.max(load).alias("peak_load"),
        F.avg("tavg_c").alias("mean_temp"), F.sum(load).alias("total"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(label) for label, c in CIRCUITS],
        *[F.grouping(k).alias(f"no_{k}") for k in keys[1:]])
    hour, row = F.col("hour").cast("string"), lambda panel, series, x, value: F.struct(
        F.lit(panel).alias("panel"), series.alias("series"), x.alias("x"), value.alias("value"))
    kind = F.when(F.col("is_weekend") == 1, "Weekend").otherwise("Weekday")
    figures = (F.when(F.col("no_ym") == 0, F.array(row("monthly", F.col("season"), F.col("ym"), F.col("total")),
                                                   *[row("submeter", F.lit(c), F.col("ym"), F.col(c)) for c, _ in CIRCUITS]))
               .when(F.col("no_dow") == 0, F.array(row("heatmap", F.col("dow").cast("string"), hour, F.col("mean_load"))))
               .when(F.col("no_hour") == 0, F.array(row("profile", kind, hour, F.col("mean_load"))))
               .otherwise(F.array(*[row("kpi", F.lit(k), F.lit(""), F.col(k)) for k in ("hours", "mean_load", "peak_load", "mean_temp")])))
    days = stored_daily(spark, tables_dir).filter(
        F.col("ym").between(lo[:7], hi[:7]) & F.to_date("day").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
        & F.col("temp_c").isNotNull() & F.col("total_kwh").isNotNull())
    days = days.join(days.groupBy("source_id").count().filter("count > 2").select("source_id"), "source_id", "left_semi")
    points = days.select("source_id", F.date_format("day", "yyyy-MM-dd").alias("x"), "temp_c", "total_kwh").unpivot(
        ["source_id", "x"], ["temp_c", "total_kwh"], "series", "value")
    return groups.select("source_id", F.inline(figures)).unionByName(
        points.select("source_id", F.lit("temperature").alias("panel"), "series", "x", "value"))


def capacity_factor_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine mean daily capacity factor in percent per calendar month, years pooled."""
    g = generation_daily_frame(spark, tables_dir).filter(F.col("capacity_factor").isNotNull())
    return g.groupBy("source_id", F.month("day").alias("month")).agg(
        (F.lit(100.0) * F.avg("capacity_factor")).alias("cf_pct"))


def generation_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine mean capacity factor, rated capacity, mean and peak output."""
    g = inputs.cleaned(spark, tables_dir, "generation").groupBy("source_id").agg(
        F.avg("power_kw").alias("mean_output_kw"), F.max("power_kw").alias("peak_output_kw"))
    cf = generation_daily_frame(spark, tables_dir).groupBy("source_id").agg(
        F.round(F.lit(100.0) * F.avg("capacity_factor"), 1).alias("cf_mean_pct"))
    return g.join(cf, "source_id", "left").select(
        "source_id", "cf_mean_pct", F.lit(RATED_KW / 1000.0).alias("rated_mw"),
        "mean_output_kw", "peak_output_kw")


def empirical_power_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per turbine mean output per 1 m/s wind bin (halves to even), over all rows."""
    g = inputs.cleaned(spark, tables_dir, "generation").filter(
        F.col("wind_speed_ms").isNotNull() & F.col("power_kw").isNotNull())
    return g.groupBy("source_id", F.bround("wind_speed_ms", 0).cast("int").alias("ws_bin")).agg(
        F.avg("power_kw").alias("mean_kw"), F.count(F.lit(1)).alias("n"))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset raw against clean rows and completeness percent, plus an overall row.

    Completeness weighs every kept row the same; the overall row averages the
    three datasets' percentages without weights.
    """
    from functools import reduce
    parts = []
    for ds in inputs.SPECS:
        clean, report = inputs.cleaned(spark, tables_dir, ds), inputs.cleaning_stats(spark, tables_dir, ds)
        raw = report.agg(F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"))
        kept = clean.agg(F.count(F.lit(1)).alias("clean_rows"), F.round(F.lit(100.0) * F.avg("completeness"), 2).alias("completeness_pct"))
        parts.append(raw.join(kept).select(F.lit(ds).alias("dataset"), "*"))
    per = reduce(DataFrame.unionByName, parts)
    overall = per.groupBy(F.lit("all").alias("dataset")).agg(
        F.sum("raw_rows").alias("raw_rows"), F.sum("clean_rows").alias("clean_rows"),
        F.round(F.avg("completeness_pct"), 2).alias("completeness_pct"))
    return per.unionByName(overall)


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter one row of headline load, model and coverage figures."""
    from meterflow.plans.forecasting import best_model_frame
    fs = feature_stats_frame(spark, tables_dir)
    rep = inputs.cleaning_stats(spark, tables_dir, "consumption").select(
        F.col("series_id").alias("source_id"), F.col("mean_completeness").alias("completeness"))
    best = best_model_frame(spark, tables_dir).select(
        "source_id", "best_model", "best_mape", "rmse_gain_pct")
    return fs.join(rep, "source_id", "left").join(best, "source_id", "left").select(
        "source_id", "daily_total_mean_kwh", "median_peak_hour", "evening_peak_share", "par_mean",
        "load_factor_mean", "completeness", "best_model", "best_mape", "rmse_gain_pct")


DATE_RANGE = ("2024-01-01", "2024-03-31")
SAMPLE_ROWS, SAMPLE_SEED = 5000, 1


def filter_date_range(spark: SparkSession, tables_dir: str, lo: str = DATE_RANGE[0],
                      hi: str = DATE_RANGE[1]) -> DataFrame:
    """Hourly feature rows whose UTC date lies in [lo, hi], every hour of hi included; other months are not read."""
    return features_between(spark, tables_dir, lo, hi).select("source_id", "time", "active_power_kwh", "is_weekend")


def filter_day_type(spark: SparkSession, tables_dir: str, day_type: str = "Weekday") -> DataFrame:
    """Hourly feature rows of all days, weekdays only or weekends only."""
    f = features_frame(spark, tables_dir)
    if day_type == "Weekday":
        f = f.filter(F.col("is_weekend") == 0)
    elif day_type == "Weekend":
        f = f.filter(F.col("is_weekend") == 1)
    return f.select("source_id", "time", "active_power_kwh", "is_weekend")


def bounded_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """Per turbine at most ``n`` seeded random rows with wind speed and power, for scatter plots.

    Rows are ranked per turbine by a hash of (seed, turbine, time): a uniform
    draw without replacement that does not depend on partitioning.
    """
    from pyspark.sql import Window
    g = inputs.cleaned(spark, tables_dir, "generation").filter(
        F.col("wind_speed_ms").isNotNull() & F.col("power_kw").isNotNull())
    r = F.xxhash64(F.lit(seed), F.col("source_id"), F.unix_micros("time"))
    w = Window.partitionBy("source_id").orderBy(r, "time")
    return (g.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select("source_id", "time", "wind_speed_ms", "power_kw"))
