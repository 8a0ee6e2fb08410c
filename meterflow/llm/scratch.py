"""Intermediate tables of one run, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import ship_package, work_root


class Scratch:
    """Writes frames that several later steps read; they outlive lost executors.

    ``drop`` deletes a table as soon as no later step reads it. Tables behind a
    returned frame stay until the checkpoint folder is cleared.
    """

    def __init__(self, spark: SparkSession):
        ship_package(spark)
        self.spark = spark
        self.root = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
        self.tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{len(self.tables)}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self.tables.append((out, path))
        return out

    def drop(self, *frames: DataFrame) -> None:
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for df, path in self.tables:
            if any(df is x for x in frames):
                folder = hadoop.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
