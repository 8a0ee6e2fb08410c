"""Tables kept current from each night's arrivals alone.

A night adds a small part to a table (sums of a day, sketches of a load's
range) and never rewrites what is there; the parts merge when the table is
read. Late readings therefore cost no more than punctual ones. The parts of one
run lie in a folder named for its last night, which counts once it is complete:
a run that stopped is repeated, and one for nights already in adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.timegrid import on_grid
from meterflow.operators.cleaning import GRID_END, GRID_START
from meterflow.plans import inputs
from meterflow.sources.store import Store

#: Size of the sketches of a load's range: ranks are within 0.5 percent, and exact for up to this many loads.
SKETCH_SIZE = 800
USUAL_RANGE = (0.05, 0.5, 0.95)


class Parts:
    """A stored table made of one folder of parts per run."""

    def __init__(self, spark: SparkSession, store: Store, name: str, schema: str):
        self.spark, self.store, self.name, self.schema = spark, store, name, schema

    def last_night(self) -> str | None:
        runs = self.store.finished(self.spark, f"{self.name}/*")
        return runs[-1].rpartition("/")[2] if runs else None

    def read(self) -> DataFrame:
        runs = self.store.finished(self.spark, f"{self.name}/*")
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.store.path, runs))

    def add(self, arrivals: DataFrame, through: str | None, make: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``make`` makes of the arrivals after the last night, up to and with the night ``through``."""
        night, last = F.to_date("received_at"), self.last_night()
        # Compared as timestamps, so that files with older arrivals only are skipped.
        if last:
            arrivals = arrivals.filter(F.col("received_at") >= F.date_add(F.lit(last).cast("date"), 1).cast("timestamp"))
        if through:
            arrivals = arrivals.filter(F.col("received_at") < F.date_add(F.lit(through).cast("date"), 1).cast("timestamp"))
        newest = arrivals.agg(F.max(night)).first()[0]
        if newest:
            self.store.replace(make(arrivals.withColumn("batch", night)), f"{self.name}/{through or newest}")


def _first_arrivals(arrivals: DataFrame) -> DataFrame:
    """The row that arrived first for each series and time."""
    rest = [c for c in arrivals.columns if c not in ("source_id", "time")]
    first = arrivals.groupBy("source_id", "time").agg(F.min_by(F.struct(*rest), F.struct("received_at", "seq_no")).alias("_first"))
    return first.select("source_id", "time", "_first.*")


def daily_parts(arrivals: DataFrame, stored: DataFrame) -> DataFrame:
    """What each night adds to each day: counted hours that no earlier night had, with their sum and peak.

    ``hours`` has bit h set for hour h of the day, so an hour that was counted is recognised without its reading.
    """
    first = _first_arrivals(arrivals.select("source_id", "time", "active_power_kwh", "received_at", "seq_no", "batch"))
    first = inputs.reused(first.withColumn("day", F.date_trunc("day", "time")))
    bit = F.call_function("shiftleft", F.lit(1), F.hour("time"))
    earliest = first.agg(F.min("day")).first()[0]
    counted = stored.filter(F.col("day") >= F.lit(earliest)).groupBy("source_id", "day").agg(F.bit_or("hours").alias("_counted"))
    new = first.join(counted, ["source_id", "day"], "left").filter(F.coalesce(F.col("_counted"), F.lit(0)).bitwiseAND(bit) == 0)
    load = F.col("active_power_kwh")
    return new.groupBy("day", "source_id", "batch").agg(
        F.bit_or(bit).alias("hours"), F.count("time").alias("n_rows"), F.sum(load).alias("total_kwh"), F.max(load).alias("peak_kw"))


def restated_days(parts: DataFrame) -> DataFrame:
    """Each day's energy now and as published the night after, with the later nights that changed it."""
    late = F.col("batch") > F.date_add(F.to_date("day"), 1)
    return parts.groupBy("day", "source_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_kwh").alias("total_kwh"), F.max("peak_kw").alias("peak_kw"),
        F.sum(F.when(~late, F.col("total_kwh"))).alias("published_kwh"), F.count_if(late).alias("restatements"),
        F.max("batch").alias("last_batch"))


def daily_restatements(spark: SparkSession, tables_dir: str, through: str | None = None) -> DataFrame:
    """Daily energy per meter, current with all arrivals however late, and what changed after publication.

    Adds the nights since the last run, up to ``through`` (a date; by default all).
    """
    readings = inputs.raw(spark, tables_dir, "meter_readings").filter(on_grid(F.col("time"), GRID_START, GRID_END)).join(
        inputs.raw(spark, tables_dir, "meter_sources").select("source_id").distinct(), "source_id", "left_semi")
    parts = Parts(spark, Store.for_input(spark, tables_dir), "daily_energy_parts",
                  "day timestamp, source_id long, batch date, hours int, n_rows long, total_kwh double, peak_kw double")
    parts.add(readings, through, lambda arrivals: daily_parts(arrivals, parts.read()))
    return restated_days(parts.read())


def load_baselines(spark: SparkSession, tables_dir: str, through: str | None = None) -> DataFrame:
    """The usual range of load per meter, hour of day and month, from sketches that each night adds to.

    Adds the nights since the last run, up to ``through`` (a date; by default
    all). Corrections don't count; they are told by the times already seen, not
    by the old readings.
    """
    store = Store.for_input(spark, tables_dir)
    inside = (F.col("time") >= F.lit(GRID_START).cast("timestamp")) & (F.col("time") < F.date_add(F.lit(GRID_END).cast("date"), 1).cast("timestamp"))
    readings = inputs.raw(spark, tables_dir, "meter_readings").filter(inside).select(
        "source_id", "time", "active_power_kwh", "received_at", "seq_no")
    seen = Parts(spark, store, "load_times_seen", "source_id long, time timestamp, active_power_kwh double")

    def unseen(arrivals: DataFrame) -> DataFrame:
        earliest = arrivals.agg(F.min("time")).first()[0]
        known = seen.read().filter(F.col("time") >= F.lit(earliest)).select("source_id", "time")
        return _first_arrivals(arrivals).join(known, ["source_id", "time"], "left_anti").select("source_id", "time", "active_power_kwh")

    sketches = Parts(spark, store, "load_sketches", "source_id long, hour int, month int, readings long, loads binary")
    seen.add(readings, through, unseen)
    for run in store.finished(spark, f"{seen.name}/*"):
        night = run.rpartition("/")[2]
        if night > (sketches.last_night() or ""):
            loads = store.read(spark, run).filter("active_power_kwh is not null")
            store.replace(loads.groupBy("source_id", F.hour("time").alias("hour"), F.month("time").alias("month")).agg(
                F.count("time").alias("readings"), F.kll_sketch_agg_double("active_power_kwh", F.lit(SKETCH_SIZE)).alias("loads")),
                f"{sketches.name}/{night}")
    merged = sketches.read().groupBy("source_id", "hour", "month").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("loads", F.lit(SKETCH_SIZE)).alias("loads"))
    points = F.kll_sketch_get_quantile_double("loads", F.array(*map(F.lit, USUAL_RANGE)))
    return merged.withColumn("points", points).select(
        "source_id", "hour", "month", "readings", *[F.col("points")[i].alias(name) for i, name in enumerate(("low", "typical", "high"))])
