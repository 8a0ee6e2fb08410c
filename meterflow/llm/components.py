"""Connected components of a graph given as links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every id in ``links`` (a, b); root is the smallest id it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours and itself to
    the smallest. Each step is a grouped minimum and a join, so a node with
    very many neighbours is never gathered in one task.
    """
    edges = scratch.save(links.filter("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (large.join(least, "u").filter("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(least.withColumnRenamed("low", "v")).distinct())
        step = scratch.save(small)
        scratch.drop(edges)
        edges = step
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
