"""Repeated sentences and lines across documents: the earliest copy stays, runs of later ones are cut out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.llm.words import mix, span_hashes, text_blocks
from meterflow.sources.tables import table_path

#: Words that a run of repeated sentences needs to be cut; single short ones recur by chance.
MIN_WORDS = 30
#: A sentence with more than one in this many of all copies is joined apart, so at most this many are.
HOT_SHARE = 10_000
_STOP, _BLANK = np.zeros((2, 256), bool)
_STOP[list(b".!?")] = True
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def _sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every sentence with a word: its number among them, character offsets, words and digest.

    A sentence ends at a line feed, or after ``.``, ``!`` or ``?`` and a blank.
    """
    names = ["doc_id", "line", "begin", "end", "n_words", "digest", "digest2"]
    for batch in batches:
        for words in text_blocks(batch.column(1)):
            data = words.data
            stops = np.flatnonzero(_STOP[data[:-1]] & _BLANK[data[1:]]) + 1
            stops = stops[~np.isin(stops, words.offsets)] + 1
            cuts = np.unique(np.concatenate([words.offsets, np.flatnonzero(data == 0x0A) + 1, stops]))
            first = np.searchsorted(words.starts, cuts)
            full = np.flatnonzero(first[1:] > first[:-1])
            doc = np.searchsorted(words.offsets, cuts[full], side="right") - 1
            chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            new = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, bool)
            at = np.arange(len(doc))
            line = at - np.maximum.accumulate(np.where(new, at, 0)) if len(doc) else at
            begin, end = first[full], first[full + 1]
            base = chars[words.offsets[doc]]
            yield pa.record_batch([
                batch.column(0).take(pa.array(doc + words.row)), pa.array(line.astype(np.int32)),
                pa.array((chars[cuts[full]] - base).astype(np.int32)), pa.array((chars[cuts[full + 1]] - base).astype(np.int32)),
                pa.array((end - begin).astype(np.int32)), pa.array(span_hashes(words.hashes, begin, end).view(np.int64)),
                pa.array(span_hashes(mix(words.hashes + np.uint64(1)), begin, end).view(np.int64))], names=names)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Sentences and lines that occur earlier, in documents with smaller ids or further up.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Lines are
    split into sentences, as a copied passage often begins within a line or is
    broken differently. Sentences are equal if their words are, without regard
    to the case of A-Z and to white space. Returns every later copy: ``doc_id``,
    ``begin`` and ``end`` (character offsets in the text as given, the end
    exclusive; blank lines before another repeated sentence belong to the copy),
    ``n_words``, and ``cut``: whether it stands in an unbroken run of repeated
    sentences with ``min_words`` words or more. Null and empty texts, rows
    without an id and empty tables give none; repeated rows count once.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    lines = scratch.save(docs.mapInArrow(
        _sentences, "doc_id long, line int, begin int, end int, n_words int, digest long, digest2 long"))
    digest = ["digest", "digest2"]
    first = scratch.save(lines.groupBy(*digest).agg(
        F.min(F.struct("doc_id", "line")).alias("kept"), F.count("line").alias("copies")).filter("copies > 1"))
    hot = F.col("copies") > lines.count() / HOT_SHARE
    known = lines.join(F.broadcast(first.filter(hot).drop("copies")), digest, "left")
    others = known.filter("kept is null").drop("kept").join(first.filter(~hot).drop("copies"), digest)
    repeats = known.filter("kept is not null").unionByName(others).filter("kept != struct(doc_id, line)").select(
        "doc_id", "line", "begin", "end", "n_words").distinct()
    run = F.col("line") - F.row_number().over(Window.partitionBy("doc_id").orderBy("line"))
    whole = Window.partitionBy("doc_id", "run")
    return repeats.withColumn("run", run).select(
        "doc_id", "begin", F.coalesce(F.lead("begin").over(whole.orderBy("line")), "end").alias("end"), "n_words",
        (F.sum("n_words").over(whole) >= min_words).alias("cut"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents that repeat sentences, and what remains of them.

    Returns ``doc_id``, ``repeated`` (offsets of every later copy), ``removed``
    (those in runs of ``min_words`` words or more) and the remaining ``text``.
    """
    span = F.struct("begin", "end", "n_words")
    found = repeated_lines(docs, min_words).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("repeated"), F.sort_array(F.collect_list(F.when(F.col("cut"), span))).alias("removed"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").dropDuplicates(["doc_id"]).join(found, "doc_id")
    gaps = F.arrays_zip(F.concat(F.array(F.lit(0)), F.col("removed.end")).alias("begin"),
                        F.concat(F.col("removed.begin"), F.array(F.length("text"))).alias("end"))
    rest = F.transform(gaps, lambda g: F.substring("text", g["begin"] + 1, g["end"] - g["begin"]))
    return rows.select("doc_id", "repeated", "removed", F.concat_ws("", rest).alias("text"))


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` that repeat lines of earlier ones, with what was removed and what remains."""
    return without_repeated_lines(spark.read.parquet(table_path(tables_dir, "documents")))
