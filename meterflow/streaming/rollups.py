"""Streaming daily rollups with a lateness rule, upserted into stored tables.

Each micro-batch (``foreachBatch``) does three things:

1. rows whose day ended more than the allowed lateness before they arrived
   go to a side table of late rows, one folder per batch;
2. the remaining usable rows are merged into a stored table of first
   arrivals, partitioned by month: for each (series, time) the smallest
   sequence number wins, whichever batch brought it, so replaying a batch
   after a restart changes nothing;
3. the daily rollup is recomputed for the months the batch touched only and
   swapped in with a dynamic partition overwrite.

Merges with stored months go through a staging folder so a table is never read
and overwritten by the same write; months that are new are written at once. The query is checkpointed, so a restart resumes after the
last committed batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.timegrid import on_grid

LATENESS_DAYS = 3


def usable(rows: DataFrame, sources: DataFrame, start: str, end: str) -> DataFrame:
    """Rows exactly on an hour within the grid whose series is in the dimension."""
    ids = sources.select("source_id").distinct()
    return rows.filter(on_grid(F.col("time"), start, end)).join(ids, "source_id", "left_semi")


def on_time(lateness_days: int = LATENESS_DAYS):
    """Counted when received before the day's end plus the lateness."""
    day = F.date_trunc("day", F.col("time"))
    return F.col("received_at") < day + F.expr(f"INTERVAL {lateness_days + 1} DAYS")


def _write_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions present in ``df`` at ``path``, which ``df`` does not read."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def _swap_partitions(df: DataFrame, path: str, staging_root: str, partition: str) -> None:
    """Replace the partitions present in ``df`` at ``path``, staging the rows first."""
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").partitionBy(partition).parquet(staging)
    _write_partitions(df.sparkSession.read.parquet(staging), path, partition)


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """For each series and time the row with the smallest sequence number."""
    rest = [c for c in rows.columns if c not in ("source_id", "time")]
    return (rows.groupBy("source_id", "time")
            .agg(F.min_by(F.struct(*rest), F.col("seq_no")).alias("_k"))
            .select("source_id", "time", *[F.col(f"_k.{c}").alias(c) for c in rest]))


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # a table that has not been written yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


class DailyUpsert:
    """The ``foreachBatch`` body of a streaming daily rollup."""

    def __init__(self, root: str, sources: DataFrame, measures: list[str],
                 rollup: Callable[[DataFrame], DataFrame], start: str, end: str,
                 lateness_days: int = LATENESS_DAYS):
        self.root = root.rstrip("/")
        self.sources = sources
        self.measures = measures
        self.rollup = rollup
        self.start, self.end = start, end
        self.lateness_days = lateness_days

    @property
    def arrivals_path(self) -> str:
        return f"{self.root}/first_arrivals"

    @property
    def daily_path(self) -> str:
        return f"{self.root}/daily"

    @property
    def late_path(self) -> str:
        return f"{self.root}/late_rows"

    def arrivals_schema(self) -> str:
        cols = ", ".join(f"{m} double" for m in self.measures)
        return f"source_id long, time timestamp, seq_no long, {cols}, received_at timestamp, d string"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = usable(batch, self.sources, self.start, self.end).withColumn(
            "d", F.date_format("time", "yyyy-MM"))
        late = rows.filter(~on_time(self.lateness_days))
        # A batch that is replayed after a stop replaces its own late rows.
        late.write.mode("overwrite").parquet(f"{self.late_path}/epoch={epoch_id}")
        fresh = rows.filter(on_time(self.lateness_days)).select(
            "source_id", "time", "seq_no", *self.measures, "received_at", "d")
        days = [r.d for r in fresh.select("d").distinct().collect()]
        if not days:
            return
        stored = _read_or_empty(spark, self.arrivals_path, self.arrivals_schema()).filter(F.col("d").isin(days))
        known = [r.d for r in stored.select("d").distinct().collect()]
        if known:
            both = stored.unionByName(fresh.filter(F.col("d").isin(known)))
            _swap_partitions(_first_arrivals(both), self.arrivals_path, f"{self.root}/_staging", "d")
        if len(known) < len(days):
            _write_partitions(_first_arrivals(fresh.filter(~F.col("d").isin(known))), self.arrivals_path, "d")
        touched = spark.read.schema(self.arrivals_schema()).parquet(self.arrivals_path).filter(F.col("d").isin(days))
        daily = self.rollup(touched).withColumn("d", F.date_format("day", "yyyy-MM"))
        _write_partitions(daily, self.daily_path, "d")


def run_daily_stream(stream: DataFrame, upsert: DailyUpsert, checkpoint: str) -> None:
    """Process every available file once (``availableNow``) and wait for it."""
    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def consumption_daily(rows: DataFrame) -> DataFrame:
    v = F.col("active_power_kwh")
    return rows.groupBy(F.date_trunc("day", "time").alias("day"), "source_id").agg(
        F.sum(v).alias("total_kwh"), F.avg(v).alias("mean_kw"), F.max(v).alias("peak_kw"),
        F.min(v).alias("min_kw"), F.count(F.lit(1)).alias("n_rows"))


def generation_daily(rows: DataFrame, rated_kw: float = 3600.0) -> DataFrame:
    p = F.col("power_kw")
    return rows.groupBy(F.date_trunc("day", "time").alias("day"), "source_id").agg(
        F.sum(p).alias("gen_kwh"), F.avg(p).alias("mean_kw"), F.max(p).alias("peak_kw"),
        (F.avg(p) / F.lit(rated_kw)).alias("capacity_factor"), F.avg("wind_speed_ms").alias("mean_wind_ms"))
