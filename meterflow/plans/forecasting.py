"""Forecasting jobs: supervised rows, chronological split, per-meter models,
the hold-out forecast table and its metrics and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.operators import forecasting as fc
from meterflow.operators import outlook, recurrent
from meterflow.operators.features import FEATURES, TARGET, with_rolling
from meterflow.operators.stats import equal_width_bin
from meterflow.plans.features import features_frame, new_features
from meterflow.plans.inputs import cleaned, derived, reused
from meterflow.sources.store import Store

CHART_MODELS = (("Seasonal-naive", "seasonal_naive"), ("Ridge regression", "ridge"))
HISTOGRAM_BINS = 40
FINAL_ROWS = 168
SEQUENCE_ROWS = 168


def supervised_frame(spark, tables_dir):
    """The stored supervised rows, which every model reads; made of the cleaned load alone, without the other measures."""
    return derived(spark, tables_dir, "supervised_rows", ("consumption", "weather"),
                   lambda: fc.supervised(new_features(spark, tables_dir)))


def split_frame(spark, tables_dir):
    """Supervised rows with their split, which is told from the time of each row and so not stored."""
    return fc.chronological_split(supervised_frame(spark, tables_dir))


def supervised_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly feature rows with all twelve features and the target present."""
    return supervised_frame(spark, tables_dir)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's supervised rows labelled train, or test in the final 60 days."""
    return split_frame(spark, tables_dir).select("source_id", "time", "split", "split_time")


def _naive(split):
    return split.filter(F.col("split") == "test").select(
        "source_id", "time", F.col(TARGET).alias("actual"), F.col("lag_168h").alias("prediction"))


def seasonal_naive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter hold-out forecast: the load 168 rows earlier."""
    return _naive(split_frame(spark, tables_dir))


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's features standardised with its train rows' mean and population sd."""
    return fc.standard_scale(split_frame(spark, tables_dir)).select(
        "source_id", "time", "split", *FEATURES)


def ridge_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter ridge regression on the unscaled features; coefficients stored as a table."""
    split = split_frame(spark, tables_dir)
    store = Store.for_input(spark, tables_dir)
    store.replace(fc.ridge_fit(split), "ridge_coefficients")
    return fc.ridge_predict(split, store.read(spark, "ridge_coefficients"))


def mlp_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter neural regressor on scaled features; network weights stored as a table."""
    store = Store.for_input(spark, tables_dir)
    scaled = fc.standard_scale(split_frame(spark, tables_dir))
    store.replace(fc.mlp_forecast(scaled), "mlp_predictions")
    pred = store.read(spark, "mlp_predictions")
    store.replace(pred.select("source_id", "weights").filter("weights is not null"), "mlp_weights")
    return pred.select("source_id", "time", "actual", "prediction")


def forecasts_of(split: DataFrame) -> DataFrame:
    """Hold-out rows with the actual load and each model's prediction (wide)."""
    test = split.filter(F.col("split") == "test").select(
        "source_id", "time", F.col(TARGET).alias("actual"), F.col("lag_168h").alias("seasonal_naive"))
    ridge = fc.ridge_predict(split, reused(fc.ridge_fit(split))).select(
        "source_id", "time", F.col("prediction").alias("ridge"))
    mlp = fc.mlp_forecast(fc.standard_scale(split)).select("source_id", "time", F.col("prediction").alias("mlp"))
    return test.join(ridge, ["source_id", "time"], "left").join(mlp, ["source_id", "time"], "left").select(
        "source_id", "time", "actual", "seasonal_naive", "ridge", "mlp")


def forecast_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hold-out forecasts; models are trained only once their input has changed."""
    return derived(spark, tables_dir, "hold_out_forecasts", ("consumption", "weather"),
                   lambda: forecasts_of(split_frame(spark, tables_dir)))


def forecast_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide hold-out table, stored as forecasts."""
    store = Store.for_input(spark, tables_dir)
    store.replace(forecast_frame(spark, tables_dir), "forecasts")
    return store.read(spark, "forecasts")


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and model MAE, RMSE and floored MAPE; stored as evaluation_summary."""
    store = Store.for_input(spark, tables_dir)
    store.replace(forecast_frame(spark, tables_dir), "forecasts")
    metrics = fc.forecast_metrics(store.read(spark, "forecasts"))
    store.replace(metrics, "evaluation_summary")
    return store.read(spark, "evaluation_summary")


def judged_metrics(table: DataFrame, split: DataFrame) -> DataFrame:
    """Hold-out errors of the meters that have train rows."""
    return fc.forecast_metrics(table.join(split.filter("split = 'train'").select("source_id").distinct(), "source_id", "left_semi"))


def best_model_of(metrics: DataFrame, split: DataFrame) -> DataFrame:
    order = fc.model_order(F.col("model"))
    best = metrics.groupBy("source_id").agg(
        F.min_by(F.struct("model", "rmse", "mape"), F.struct("rmse", order)).alias("_b"),
        F.max(F.when(F.col("model") == "Seasonal-naive", F.col("rmse"))).alias("_naive"))
    facts = split.groupBy("source_id").agg(
        F.to_date(F.max("split_time")).alias("split_date"),
        F.count_if(F.col("split") == "train").cast("long").alias("train_hours"),
        F.count_if(F.col("split") == "test").cast("long").alias("test_hours"))
    gain = F.when(F.col("_naive") != 0, F.round(F.lit(100.0) * (F.lit(1.0) - F.col("_b.rmse") / F.col("_naive")), 0))
    return best.join(facts, "source_id", "left").select(
        "source_id", F.col("_b.model").alias("best_model"), F.col("_b.rmse").alias("best_rmse"),
        F.col("_b.mape").alias("best_mape"), gain.alias("rmse_gain_pct"), "split_date",
        "train_hours", "test_hours", F.lit(fc.HOLDOUT_DAYS).alias("test_days"))


def best_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_frame(spark, tables_dir)
    return best_model_of(fc.forecast_metrics(forecast_frame(spark, tables_dir)), split)


def best_model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter best model by rounded RMSE, gain over naive and split facts; JSON report."""
    store = Store.for_input(spark, tables_dir)
    store.replace(best_model_frame(spark, tables_dir), "model_stats_json", fmt="json")
    schema = ("source_id long, best_model string, best_rmse double, best_mape double, rmse_gain_pct double, "
              "split_date date, train_hours long, test_hours long, test_days int")
    return store.read(spark, "model_stats_json", fmt="json", schema=schema)


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter models ranked by hold-out RMSE; ties go to the earlier model."""
    m = fc.forecast_metrics(forecast_frame(spark, tables_dir))
    w = Window.partitionBy("source_id").orderBy("rmse", fc.model_order(F.col("model")))
    return m.withColumn("rank", F.row_number().over(w).cast("int"))


def final_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter the last 168 hold-out forecast rows."""
    f = forecast_frame(spark, tables_dir)
    w = Window.partitionBy("source_id").orderBy(F.col("time").desc())
    return f.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= FINAL_ROWS).drop("_r")


def _chart_long(spark, tables_dir):
    f = forecast_frame(spark, tables_dir)
    long = f.unpivot(["source_id", "time", "actual"], [c for _, c in CHART_MODELS], "_col", "predicted")
    names = F.create_map(*[x for name, col in CHART_MODELS for x in (F.lit(col), F.lit(name))])
    return f, long.withColumn("model", names[F.col("_col")]).drop("_col")


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter and model counts of hold-out errors in 40 equal-width bins, empty bins as 0."""
    _, long = _chart_long(spark, tables_dir)
    e = long.filter(F.col("predicted").isNotNull()).withColumn("e", F.col("predicted") - F.col("actual"))
    rng = e.groupBy("source_id", "model").agg(F.min("e").alias("lo"), F.max("e").alias("hi"))
    binned = e.join(rng, ["source_id", "model"]).withColumn(
        "bin", equal_width_bin(F.col("e"), F.col("lo"), F.col("hi"), HISTOGRAM_BINS))
    counts = binned.groupBy("source_id", "model", "bin").agg(F.count(F.lit(1)).alias("count"))
    spine = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(HISTOGRAM_BINS))))
    return spine.join(counts, ["source_id", "model", "bin"], "left").select(
        "source_id", "model", F.col("bin").cast("int"), "lo", "hi",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def predicted_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter complete (actual, predicted) pairs with the range of actuals."""
    f, long = _chart_long(spark, tables_dir)
    rng = f.groupBy("source_id").agg(F.min("actual").alias("actual_min"), F.max("actual").alias("actual_max"))
    pairs = long.filter(F.col("actual").isNotNull() & F.col("predicted").isNotNull())
    return pairs.join(rng, "source_id").select(
        "source_id", "time", "model", "actual", "predicted", "actual_min", "actual_max")


def lookback_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """168-row look-back sequences of scaled features per meter and split, current row excluded."""
    scaled = fc.standard_scale(split_frame(spark, tables_dir))
    w = Window.partitionBy("source_id", "split").orderBy("time")
    feats = F.array(*[F.col(c).cast("double") for c in FEATURES])
    seq = F.collect_list(feats).over(w.rowsBetween(-SEQUENCE_ROWS, -1))
    out = scaled.select("source_id", "time", "split", F.col(TARGET).alias("y"),
                        seq.alias("seq"), F.row_number().over(w).alias("_r"))
    return out.filter(F.col("_r") > SEQUENCE_ROWS).select("source_id", "time", "split", "seq", "y")


def sequence_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter recurrent forecasts of the hold-out hours, each from the 168 rows before it; stored while the input is unchanged."""
    return derived(spark, tables_dir, "sequence_forecasts", ("consumption", "weather"),
                   lambda: recurrent.sequence_forecast(fc.standard_scale(split_frame(spark, tables_dir))))


def day_ahead_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every meter's next day of hourly load, forecast each midnight of the final 60 days from what is known by then."""
    return outlook.day_ahead(cleaned(spark, tables_dir, "consumption"))


def pooled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hold-out hours of every meter, also of new ones, forecast from what all meters have in common."""
    known = with_rolling(features_frame(spark, tables_dir), include_current=False)
    return outlook.pooled(reused(fc.chronological_split(fc.supervised(known))))


def monthly_model_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every month's load model per meter, its error on that month and whether it should serve; weights stored."""
    known = with_rolling(features_frame(spark, tables_dir), include_current=False)
    rows = reused(fc.supervised(known).withColumn("month", F.date_trunc("month", "time")))
    store = Store.for_input(spark, tables_dir)
    store.replace(outlook.monthly_models(rows), "monthly_model_weights")
    return outlook.model_registry(rows, store.read(spark, "monthly_model_weights"))


def forecast_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit all three models per meter, store forecasts, evaluation summary and model report.

    Meters need train and test rows; the others are in the forecasts only.
    """
    store = Store.for_input(spark, tables_dir)
    split = split_frame(spark, tables_dir)
    store.replace(forecast_frame(spark, tables_dir), "forecasts")
    store.replace(judged_metrics(store.read(spark, "forecasts"), split), "evaluation_summary")
    metrics = store.read(spark, "evaluation_summary")
    store.replace(best_model_of(metrics, split), "model_stats_json", fmt="json")
    return metrics.select("source_id", "model", "mae", "rmse", "mape")
