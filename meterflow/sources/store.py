"""Stored tables: idempotent full replace, row counts observed during the write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterflow.session import store_root


class Store:
    """A folder of Parquet tables, one sub-folder per table name."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, tables_dir: str) -> "Store":
        return cls(store_root(spark, tables_dir))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether table ``name`` was written to its end."""
        sc = spark.sparkContext
        done = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/_SUCCESS")
        return done.getFileSystem(sc._jsc.hadoopConfiguration()).exists(done)

    def finished(self, spark: SparkSession, pattern: str) -> list[str]:
        """Names of the tables matching ``pattern`` that were written to their end."""
        sc = spark.sparkContext
        marks = sc._jvm.org.apache.hadoop.fs.Path(f"{self.path(pattern)}/_SUCCESS")
        found = marks.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(marks) or []
        folder = pattern.rpartition("/")[0]
        return sorted(f"{folder}/{mark.getPath().getParent().getName()}" for mark in found)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options: str) -> int:
        """Replace table ``name`` whole with ``df``; returns the rows written.

        The count is an ``Observation`` on the write itself, so no second pass
        runs. A rerun, also after a failed run, writes the same table again.
        """
        return write_counted(df, self.path(name), mode="overwrite", partition_by=partition_by,
                             fmt=fmt, partitionOverwriteMode="static", **options)

    def append(self, df: DataFrame, name: str, fmt: str = "parquet") -> int:
        return write_counted(df, self.path(name), mode="append", fmt=fmt)

    def read(self, spark: SparkSession, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        reader = spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))


def write_counted(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None, fmt: str = "parquet", **options: str) -> int:
    """Write ``df`` to ``path`` and return the number of rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode).format(fmt)
    for k, v in options.items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0))
