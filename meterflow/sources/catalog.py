"""Table-level checks over raw fact tables: inventory, constraints, load audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.timegrid import on_grid


def row_count(df: DataFrame, name: str) -> DataFrame:
    """(table_name, rows) for one table, 0 if it is empty."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def inventory(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [row_count(df, name.lower()) for name, df in tables.items()])


def constraint_counts(df: DataFrame, name: str, key: str, time: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows, NULL keys, duplicate (key, time) rows and ids missing from the dimension.

    Duplicates come from a grouped count per key pair; orphans from a left
    anti join against the dimension's distinct ids.
    """
    k, t = F.col(key), F.col(time)
    keyed = df.filter(k.isNotNull() & t.isNotNull())
    dups = keyed.groupBy(key, time).agg(F.count(F.lit(1)).alias("_c")).agg(F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    ids = dim.select(F.col(dim_key).alias(key)).distinct()
    orphans = df.join(ids, key, "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
    base = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(k.isNull() | t.isNull()).alias("null_keys"))
    # Three frames of one row each, also for an empty table.
    return base.join(dups).join(orphans).select(F.lit(name).alias("table_name"), F.col("rows").cast("long"), F.col("null_keys").cast("long"),
                      F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
                      F.coalesce("orphan_rows", F.lit(0)).cast("long").alias("orphan_rows"))


def load_counts(df: DataFrame, source: str, key: str, time: str, start: str, end: str) -> DataFrame:
    """Rows read, inserted, updated (key already loaded) and rejected for one load."""
    t = F.col(time)
    ok = t.isNotNull() & F.col(key).isNotNull() & on_grid(t, start, end)
    good = df.filter(ok)
    inserted = good.select(key, time).distinct().agg(F.count(F.lit(1)).alias("rows_inserted"))
    totals = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("rows_rejected"))
    ins = F.col("rows_inserted")
    return totals.join(inserted).select(F.lit(source).alias("source"), F.col("rows_read").cast("long"), ins.cast("long").alias("rows_inserted"),
                      (F.col("rows_read") - ins - F.col("rows_rejected")).cast("long").alias("rows_updated"),
                      F.col("rows_rejected").cast("long"))
