"""Contiguous shards of nearly equal size, by prefix sums over the whole corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.sources.tables import table_path

SHARDS = 24
ROW_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents into shards 0 to ``shards - 1`` of nearly equal bytes, in the order of their ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document counts the UTF-8 bytes of its text, none if null, and 8 more. It
    goes to the shard in whose equal part of the total its middle byte falls, so
    a shard differs from an equal part by less than one document. Returns one
    row per input row: ``doc_id``, ``size``, ``text_crc32``, ``law`` (bytes),
    ``shard``, ``slot`` (place in the shard, from 0), ``grown_shard`` (null).
    Rows without an id come first; repeated rows are separate rows; an empty
    table gives none.

    Ids are range-partitioned and sorted once. Only each partition's total is
    summed in one task; the running sums inside partitions are then shifted by
    what comes before.
    """
    scratch = Scratch(docs.sparkSession)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    rows = scratch.save(docs.select(F.col("doc_id"), size.alias("size"), F.crc32("text").alias("text_crc32")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "text_crc32", "size"]
    dealt = scratch.save(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    scratch.drop(rows)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("size").alias("rows"))
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = dealt.withColumns({"upto": F.sum("size").over(within), "row": F.count("size").over(within)}).join(offsets, "part")
    middle = F.col("bytes_before") + F.col("upto") - F.col("size") / 2
    placed = scratch.save(placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("row")).alias("row"),
        F.least(F.floor(middle * shards / F.col("total")), F.lit(shards - 1)).cast("int").alias("shard")))
    first = placed.groupBy("shard").agg(F.min("row").alias("first_row"))
    return placed.join(first, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("row") - F.col("first_row")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` in 24 shards of nearly equal bytes."""
    return balanced_shards(spark.read.parquet(table_path(tables_dir, "documents")))
