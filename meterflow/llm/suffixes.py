"""Repeated passages between and within documents, by a sparse suffix array.

Suffixes are kept only where a word's four-word hash is the smallest of its
neighbourhood, a choice that depends on the passage alone, so copies keep the
same suffixes. Any passage of ``MIN_WORDS`` words holds a kept suffix with
``PREFIX_WORDS`` words of the passage to its right. Suffixes are sorted by the
hash of that prefix. Around those whose neighbour has an equal one, every window
of ``MIN_WORDS`` words is matched with the first place that holds it, and
matches that overlap are joined to passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.scratch import Scratch
from meterflow.llm.words import span_hashes, text_blocks
from meterflow.sources.tables import table_path

MIN_WORDS = 50
SEED_WORDS = 4
NEIGHBOURHOOD = 16
PREFIX_WORDS = MIN_WORDS - NEIGHBOURHOOD + 1


def _sliding(values: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over every NEIGHBOURHOOD values in a row."""
    width = 1
    while width < NEIGHBOURHOOD:
        values = reduce(values[:-width], values[width:])
        width *= 2
    return values


def _kept(seeds: np.ndarray) -> np.ndarray:
    """Positions whose seed is the least of some neighbourhood that holds them."""
    if len(seeds) < NEIGHBOURHOOD:
        return np.zeros(0, np.int64)
    least = _sliding(seeds, np.minimum)
    pad = np.zeros(NEIGHBOURHOOD - 1, np.uint64)
    return np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), np.maximum) == seeds)


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0)
        for words in text_blocks(batch.column(1)):
            prefixes, at = words.windows(PREFIX_WORDS)
            if not len(at):
                continue
            seeds, seed_at = words.windows(SEED_WORDS)
            kept = np.zeros(len(words.hashes), bool)
            kept[seed_at[_kept(seeds)]] = True
            chosen = kept[at]
            prefixes, at = prefixes[chosen], at[chosen]
            doc = np.searchsorted(words.bounds, at, side="right") - 1
            yield pa.record_batch([pa.array(prefixes.view(np.int64)), ids.take(pa.array(doc + words.row)),
                                   pa.array((at - words.bounds[doc]).astype(np.int32))], names=["prefix", "doc_id", "word"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent suffixes with equal prefixes, and the partition's first and last suffix."""
    names = ["prefix", "doc_id", "word", "copy_of", "copy_word", "edge"]
    part, last = TaskContext.get().partitionId(), None

    def rows(prefix, doc, word, other, other_word, edge):
        return pa.record_batch([pa.array(prefix, pa.int64()), pa.array(doc, pa.int64()), pa.array(word, pa.int32()),
                                pa.array(other, pa.int64()), pa.array(other_word, pa.int32()),
                                pa.array(edge, pa.int64())], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, doc, word = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if last is None:
            yield rows(prefix[:1], doc[:1], word[:1], [None], [None], [2 * part])
        else:
            prefix, doc, word = (np.concatenate([[a], b]) for a, b in zip(last, (prefix, doc, word)))
        last = prefix[-1], doc[-1], word[-1]
        same = np.flatnonzero(prefix[1:] == prefix[:-1])
        none = np.full(len(same), None)
        yield rows(prefix[same], doc[same + 1], word[same + 1], doc[same], word[same], none)
    if last is not None:
        yield rows(*([x] for x in last), [None], [None], [2 * part + 1])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of MIN_WORDS words that may hold a suffix asked for: rows (doc_id, text, suffixes).

    A window that the document itself holds further up comes with that place.
    """
    for batch in batches:
        for words in text_blocks(batch.column(1)):
            for i in range(len(words)):
                low, n = int(words.bounds[i]), int(words.bounds[i + 1] - words.bounds[i]) - MIN_WORDS + 1
                suffixes = batch.column(2)[words.row + i].values.to_numpy()
                at = np.unique(suffixes[:, None] - np.arange(NEIGHBOURHOOD))
                at = at[(at >= 0) & (at < n)]
                if not len(at):
                    continue
                window = span_hashes(words.hashes, at + low, at + low + MIN_WORDS)
                order = np.argsort(window, kind="stable")
                again = np.flatnonzero(window[order[1:]] == window[order[:-1]])
                copy, new = np.zeros(len(at), np.int32), np.ones(len(at), bool)
                copy[order[again + 1]], new[order[again + 1]] = at[order[again]], False
                yield pa.record_batch([pa.array(window.view(np.int64)), batch.column(0).take(pa.array(np.full(len(at), words.row + i))),
                                       pa.array(at.astype(np.int32)), pa.array(copy, mask=new)],
                                      names=["window", "doc_id", "word", "copy_word"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages made of overlapping windows: rows (doc_id, copy_of, shift, words in order)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        word = batch.column(3).flatten().to_numpy()
        row = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths().to_numpy())
        cut = np.flatnonzero((np.diff(row) > 0) | (np.diff(word) > MIN_WORDS)) + 1
        first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(word)]]) - 1
        of = pa.array(row[first])
        yield pa.record_batch([
            batch.column(0).take(of), pa.array(word[first]), pa.array((word[last] - word[first] + MIN_WORDS).astype(np.int32)),
            batch.column(1).take(of), pa.array((word[first] - batch.column(2).to_numpy()[row[first]]).astype(np.int32))],
            names=["doc_id", "first_word", "n_words", "copy_of", "copy_word"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of at least 50 words that an earlier document, or the same one, holds already.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    compare without regard to the case of A-Z and to white space. Returns rows
    that cover every such passage: ``doc_id``, ``first_word`` (from 0),
    ``n_words``, and the earlier copy as ``copy_of`` and ``copy_word``; earlier
    means a smaller id, or a smaller position. A passage whose parts stand in
    different documents first has a row for each; rows may overlap. Texts that
    are null or short, rows without an id and empty tables give none; repeated
    rows count once.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    suffixes = scratch.save(docs.mapInArrow(_suffixes, "prefix long, doc_id long, word int"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["prefix", "doc_id", "word"]
    found = scratch.save(suffixes.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        _neighbours, "prefix long, doc_id long, word int, copy_of long, copy_word int, edge long"))
    scratch.drop(suffixes)
    # Two rows for each partition, in the order of the sort: neighbours across its borders.
    before = lambda c: F.lag(c).over(Window.orderBy("edge"))
    edges = found.filter("edge is not null").select(
        "edge", "doc_id", "word", before("doc_id").alias("copy_of"), before("word").alias("copy_word"),
        (before("prefix") == F.col("prefix")).alias("same")).filter("same and edge % 2 = 0")
    pairs = found.filter("edge is null").select("doc_id", "word", "copy_of", "copy_word").unionByName(
        edges.select("doc_id", "word", "copy_of", "copy_word")).filter("doc_id != copy_of or word != copy_word")
    # Both sides: which copies are neighbours here says nothing about how far each pair agrees.
    sides = F.array(F.struct("doc_id", "word"), F.struct(F.col("copy_of").alias("doc_id"), F.col("copy_word").alias("word")))
    wanted = pairs.select(F.explode(sides).alias("side")).groupBy("side.doc_id").agg(F.collect_set("side.word").alias("suffixes"))
    windows = scratch.save(docs.join(wanted, "doc_id").mapInArrow(_windows, "window long, doc_id long, word int, copy_word int"))
    new = windows.filter("copy_word is null").drop("copy_word")
    first = new.groupBy("window").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.max("doc_id").alias("last")).filter(
        "last > first.doc_id").drop("last")
    across = new.join(first, "window").filter("doc_id > first.doc_id").select(
        "doc_id", "word", F.col("first.doc_id").alias("copy_of"), F.col("first.word").alias("copy_word"))
    within = windows.filter("copy_word is not null").select("doc_id", "word", F.col("doc_id").alias("copy_of"), "copy_word")
    # Windows of two documents at a constant distance belong to one alignment.
    return across.unionByName(within).groupBy("doc_id", "copy_of", (F.col("word") - F.col("copy_word")).alias("shift")).agg(
        F.sort_array(F.collect_set("word")).alias("words")).mapInArrow(
        _passages, "doc_id long, first_word int, n_words int, copy_of long, copy_word int")


@F.pandas_udf(T.StringType())
def _without(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Each text without the words in its cuts; what remains keeps its bytes."""
    out = texts.copy()
    for words in text_blocks(pa.array(texts, pa.string())):
        for i in range(len(words)):
            spans = cuts.iloc[words.row + i]
            if spans is None or not len(spans):
                continue
            keep = np.ones(int(words.offsets[i + 1] - words.offsets[i]), bool)
            first, base = words.bounds[i], words.offsets[i]
            for s in spans:
                low, to = first + s["first_word"], first + s["first_word"] + s["n_words"]
                end = words.starts[to] if to < words.bounds[i + 1] else words.offsets[i + 1]
                keep[words.starts[low] - base:end - base] = False
            out.iloc[words.row + i] = words.data[base:words.offsets[i + 1]][keep].tobytes().decode()
    return out


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text``, all rows and columns kept.

    The first copy of a passage stays. A text that repeats as a whole becomes empty.
    """
    found = repeated_passages(docs)
    cuts = found.groupBy(F.col("doc_id").alias("_cut_doc")).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("_cuts"))
    joined = docs.join(cuts, docs.doc_id.cast("long") == cuts._cut_doc, "left")
    text = F.when(F.col("_cuts").isNotNull(), _without(docs.text, F.col("_cuts"))).otherwise(docs.text)
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def repeated_passages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of ``documents`` that an earlier document holds already."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
