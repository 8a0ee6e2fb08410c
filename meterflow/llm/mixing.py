"""A training mixture: whole documents drawn so that each source comes near its share of all words."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.session import prepare
from meterflow.sources.tables import table_path

WORD = "[^\\x20\\x09-\\x0D]+"
#: Weights of the sources, in the order of their names, over and over.
WEIGHTS = (1, 2, 3)
#: Copies of a document that the mixture holds at most.
MOST_COPIES = 3
#: Documents of a source that are balanced together at first.
BLOCK_DOCS = 20_000
#: The longest documents of a source, which are decided last and together.
WAITING = 12
SEED = 13
_SURE = 1e-9


def source_targets(sizes: DataFrame, scratch: Scratch) -> DataFrame:
    """One row per source: its number, ``source_size`` and ``target``, the words that the mixture wants of it.

    ``sizes`` needs ``source`` and ``size``. Sources are numbered by code point,
    null last, and share all words by their weights, up to ``MOST_COPIES`` times
    their own; what is above goes to the others by weight until none is above.
    """
    spark = sizes.sparkSession
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("size").alias("docs"))
    order = [F.col("source").isNull(), F.col("source")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = scratch.save(per.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("part").agg(F.count("docs").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    number = F.col("first") + F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int")).cast("double")
    sources = scratch.save(dealt.join(first, "part").select(
        "source", "source_size", "docs", number.alias("source_no"), weight.alias("weight")))
    per_weight, full = 0.0, -1
    while True:
        above = F.col("weight") * per_weight > F.col("source_size") * MOST_COPIES
        found = sources.agg(F.sum("source_size"), F.count_if(above), F.sum(F.when(above, F.col("source_size"))),
                            F.sum(F.when(~above, F.col("weight")))).first()
        if found[1] == full or not found[3]:
            break
        full, per_weight = found[1], (found[0] - MOST_COPIES * (found[2] or 0)) / found[3]
    return sources.withColumn("target", F.least(F.col("source_size") * float(MOST_COPIES), F.col("weight") * per_weight))


def _step(units: list[list], rng: random.Random) -> None:
    """Move the chances of three documents until one is 0 or 1; the words and documents that they stand for stay the same."""
    a, b, c = (u[1] for u in units)
    way = [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0]
    room = lambda sign: min(((1 - u[2]) if sign * w > 0 else u[2]) / abs(w) for u, w in zip(units, way) if w)
    up, down = room(1), room(-1)
    move = up if rng.random() * (up + down) < down else -down
    for u, w in zip(units, way):
        u[2] += move * w


def _land(units: list[list]) -> None:
    """Decide the last documents of a source together: of all ways, the one nearest to the words and documents due."""
    if not units:
        return
    size, chance = np.array([[u[1], u[2]] for u in units], float).T
    takes = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    off = np.abs(takes @ size - size @ chance) / max(size.mean(), 1) + np.abs(takes.sum(1) - chance.sum()) / len(units)
    for u, t in zip(units, takes[np.argmin(off)]):
        u[2] = float(t)


def _balance(last: bool):
    """Runs through sorted rows (doc_id, size, chance, source_no, block, copies) and moves chances to 0 or 1.

    The longest documents of a block wait, and so do up to two that the others
    leave open: in the last pass they land together, before it they go on to it.
    """

    def batch_of(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

    def balance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, waiting, units, rng, schema = None, [], [], None, None
        for batch in batches:
            schema, done = batch.schema, []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[3:5] != group:
                    if last:
                        _land(waiting + units)
                    done += waiting + units
                    group, waiting, units, rng = row[3:5], [], [], random.Random(f"{SEED} {row[3]} {row[4]}")
                (units if len(waiting) == WAITING else waiting).append(list(row))
                while len(units) == 3:
                    _step(units, rng)
                    for u in units:
                        if u[2] < _SURE or u[2] > 1 - _SURE:
                            u[2] = float(round(u[2]))
                            done.append(u)
                    units = [u for u in units if u[2] not in (0.0, 1.0)]
            yield batch_of(done, schema)
        if group:
            if last:
                _land(waiting + units)
            yield batch_of(waiting + units, schema)

    return balance


def _flight(rows: DataFrame, last: bool) -> DataFrame:
    """One pass over each block of a source, from the longest document to the shortest."""
    sorted_rows = rows.repartition("source_no", "block").sortWithinPartitions(
        "source_no", "block", F.desc("size"), "doc_id", "chance")
    return sorted_rows.mapInArrow(_balance(last), rows.schema)


def mix_sources(docs: DataFrame) -> DataFrame:
    """How often a mixture takes each document, so that every source comes near its target.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. A document's size is its number of words. Within a source each
    document is due equally often, ``target / source_size`` times: the whole
    part is taken for sure, and the rest is a chance that is moved to 0 or 1 in
    balanced steps, which keep the source's expected words and documents. Blocks
    of a source go first, side by side; what they leave open is balanced
    together, and the last few documents are decided by the nearest sums.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``,
    ``target``, ``taken`` (words, copies counted), ``source`` and ``copies`` (0
    to 3). Null texts have size 0, null sources are a source of their own,
    repeated rows are separate documents and an empty table gives none. The same
    rows give the same mixture, however they are partitioned.
    """
    scratch = Scratch(prepare(docs.sparkSession))
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = scratch.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")))
    targets = scratch.save(source_targets(sizes, scratch))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("docs") / BLOCK_DOCS)
    rows = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", (due - F.floor(due)).alias("chance"), "source_no",
        F.pmod(F.xxhash64("doc_id", "size"), blocks).alias("block"), F.floor(due).alias("copies"))
    flown = scratch.save(_flight(rows, last=False))
    undecided = ~F.col("chance").isin(0.0, 1.0)
    rest = _flight(flown.filter(undecided).withColumn("block", F.lit(0).cast("long")), last=True)
    copies = (F.col("copies") + F.col("chance")).cast("int")
    return flown.filter(~undecided).unionByName(rest).join(targets, "source_no").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "source", copies.alias("copies"))


def mix_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture of all ``documents`` with sources weighing 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(table_path(tables_dir, "documents")))
