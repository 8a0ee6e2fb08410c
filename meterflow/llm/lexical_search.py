"""Ranked search for texts by the words they share, through an index of documents grouped by length.

A document's score for a word depends on how often the word occurs in it and on
its length class m alone. So the index keeps documents of equal m together
(strata), and for each word of a stratum its documents by falling frequency: the
most that a stratum can add to a score is known before any document is looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.llm.words import Words, spans, text_blocks
from meterflow.sources.tables import table_path

TOP = 20
#: Entries (a word of a document) that a task gathers before it writes their strata.
STRATA_ENTRIES = 2_000_000
#: Texts searched for in one pass over the index, about.
TEXTS_PER_PASS = 1000
#: Scores that a task holds at once.
SCORES = 4_000_000

INDEX = "m long, documents binary, words binary, first binary, frequencies binary, entries binary"


def length_class(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """m of documents with ``n`` words, among ``documents`` with ``total`` words: 100 at the mean length."""
    return 75 + 25 * n * documents // total


def impact(frequency: np.ndarray, m: int) -> np.ndarray:
    """What a word of weight 1 adds to the score of a document that holds it ``frequency`` times."""
    return 1_000_000_000 * frequency // (1000 * frequency + 12 * m)


def weight(documents: int, holding: int) -> int:
    """Weight of a word that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _entries(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word and frequency for every distinct word of each text in a block."""
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    kinds, kind = np.unique(words.hashes, return_inverse=True)
    both, frequency = np.unique(text * max(len(kinds), 1) + kind, return_counts=True)
    return both // max(len(kinds), 1), kinds[both % max(len(kinds), 1)], frequency


def _strata(m: np.ndarray, ids: np.ndarray, text: np.ndarray, word: np.ndarray, frequency: np.ndarray) -> pa.RecordBatch:
    """Index rows for the gathered documents: one for each m."""
    order = np.lexsort((-frequency, word, m[text]))
    text, word, frequency = text[order], word[order], frequency[order]
    by_m = np.argsort(m, kind="stable")
    place = np.empty(len(m), np.int32)
    classes, low, size = np.unique(m[by_m], return_index=True, return_counts=True)
    place[by_m] = np.arange(len(m)) - np.repeat(low, size)
    cuts = np.searchsorted(m[text], classes)
    rows = []
    for value, at, n, begin, end in zip(classes, low, size, cuts, np.append(cuts[1:], len(text))):
        first = np.flatnonzero(np.append(True, word[begin + 1:end] != word[begin:end - 1]))
        rows.append((int(value), ids[by_m[at:at + n]].tobytes(), word[begin + first].tobytes(), np.append(first, end - begin).astype("<i4").tobytes(),
                     frequency[begin:end].astype("<i4").tobytes(), place[text[begin:end]].tobytes()))
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), *[pa.binary()] * 5])],
                           names=["m", "documents", "words", "first", "frequencies", "entries"])


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a word, and their words."""
    for batch in batches:
        n = [np.diff(words.bounds) for words in text_blocks(batch.column(0), plain=True)]
        yield pa.record_batch([[sum(int((x > 0).sum()) for x in n)], [sum(int(x.sum()) for x in n)]], names=["documents", "total"])


def build_index(docs: DataFrame, documents: int, total: int) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``): rows of one length class, with the words that their documents hold.

    Each task indexes its own documents, so nothing is shuffled; a class has as
    many rows as needed and no limit. ``documents`` and ``total`` count the
    documents with a word and their words. Binary columns pack little-endian
    integers: 64-bit document ids and ascending word hashes, then 32-bit values:
    where each word's entries start, their frequencies and document numbers.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, entries = [], 0, 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in text_blocks(batch.column(1), plain=True):
                n = np.diff(words.bounds)
                full = n > 0
                text, word, frequency = _entries(words)
                held.append((length_class(n[full], documents, total), ids[words.row:words.row + len(words)][full],
                             np.cumsum(full)[text] - 1 + texts, word, frequency))
                texts, entries = texts + int(full.sum()), entries + len(text)
                if entries >= STRATA_ENTRIES:
                    yield _strata(*map(np.concatenate, zip(*held)))
                    held, texts, entries = [], 0, 0
        if texts:
            yield _strata(*map(np.concatenate, zip(*held)))

    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


class Wanted:
    """Texts to search for: their words, and how often each text holds each word."""

    def __init__(self, items: pa.Table):
        blocks = [(_entries(words), words.row) for words in text_blocks(items.column("text"), plain=True)]
        parts = [(text + row, word, count) for (text, word, count), row in blocks] or [np.zeros((3, 0), np.int64)]
        self.items = items.column("item_id").to_numpy()
        self.item, word, self.count = map(np.concatenate, zip(*parts))
        self.words, self.word = np.unique(word.astype(np.uint64), return_inverse=True)
        self.weights = np.zeros(len(self.words), np.int64)


def _found(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` words an index row holds, and where."""
    at = np.minimum(np.searchsorted(words, wanted), len(words) - 1)
    hit = np.flatnonzero(words[at] == wanted)
    return hit, at[hit]


def _held_by(wanted: Broadcast):
    """Number of documents with each wanted word, summed over a task's part of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(wanted.value.words), np.int64)
        for batch in batches:
            for words, first in zip(*(c.to_pylist() for c in batch.columns)):
                hit, at = _found(np.frombuffer(words, np.uint64), wanted.value.words)
                sums[hit] += np.diff(np.frombuffer(first, np.int32))[at]
        hit = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(hit), pa.array(sums[hit])], names=["word", "holding"])

    return count


class _Best:
    """The documents found so far that score highest for each item."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, np.int64)
        self.item = self.score = self.document = np.zeros(0, np.int64)

    def add(self, item: np.ndarray, score: np.ndarray, document: np.ndarray) -> None:
        item, score, document = (np.concatenate(x) for x in ((self.item, item), (self.score, score), (self.document, document)))
        order = np.lexsort((document, -score, item))
        item = item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        keep = order[rank < self.top]
        self.least[item[rank == self.top - 1]] = score[order[rank == self.top - 1]]
        self.item, self.score, self.document = item[rank < self.top], score[keep], document[keep]


def _search(wanted: Broadcast, top: int):
    """The best documents of a task's part of the index for each item."""

    def scores(best: _Best, want: Wanted, row: dict, use: np.ndarray, hit: np.ndarray, at: np.ndarray) -> None:
        """Score the documents of one index row for some items; ``use`` are the items' words that the row holds."""
        m, documents = row["m"], np.frombuffer(row["documents"], np.int64)
        first, frequency = np.frombuffer(row["first"], np.int32), np.frombuffer(row["frequencies"], np.int32)
        entry = np.frombuffer(row["entries"], np.int32)
        kinds, kind = np.unique(frequency, return_inverse=True)
        impacts = impact(kinds.astype(np.int64), m)[kind]
        where = np.full(len(want.words), -1)
        where[hit] = at
        live = np.unique(want.item[use])
        step = max(1, SCORES // len(documents))
        for begin in range(0, len(live), step):
            part = live[begin:begin + step]
            some = use[(want.item[use] >= part[0]) & (want.item[use] <= part[-1])]
            total = np.zeros(len(part) * len(documents), np.int64)
            for lot in np.split(some, np.flatnonzero(np.diff(np.cumsum(np.diff(first)[where[want.word[some]]]) // SCORES)) + 1):
                word = where[want.word[lot]]
                n = np.diff(first)[word]
                places = spans(first[word], n)
                cell = np.repeat(np.searchsorted(part, want.item[lot]) * len(documents), n) + entry[places]
                np.add.at(total, cell, np.repeat(want.weights[want.word[lot]] * want.count[lot], n) * impacts[places])
            good = np.flatnonzero(total >= np.repeat(best.least[part], len(documents)))
            best.add(part[good // len(documents)], total[good], documents[good % len(documents)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        want = wanted.value
        best = _Best(len(want.items), top)
        for batch in batches:
            bounds = []
            for row in batch.to_pylist():
                hit, at = _found(np.frombuffer(row["words"], np.uint64), want.words)
                highest = np.frombuffer(row["frequencies"], np.int32)[np.frombuffer(row["first"], np.int32)[at]]
                most = np.zeros(len(want.words), np.int64)
                most[hit] = want.weights[hit] * impact(highest.astype(np.int64), row["m"])
                bound = np.zeros(len(want.items), np.int64)
                np.add.at(bound, want.item, most[want.word] * want.count)
                bounds.append((int(bound.sum()), bound, row, hit, at))
            for _, bound, row, hit, at in sorted(bounds, key=lambda b: -b[0]):
                held = np.zeros(len(want.words), bool)
                held[hit] = True
                use = np.flatnonzero(held[want.word] & (bound >= best.least)[want.item])
                if len(use):
                    scores(best, want, row, use, hit, at)
        yield pa.record_batch([pa.array(want.items[best.item]), pa.array(best.document), pa.array(best.score)],
                              names=["item_id", "doc_id", "score"])

    return search


def search_index(index: DataFrame, items: DataFrame, documents: int, top: int = TOP) -> DataFrame:
    """The ``top`` documents of an index for each of ``items`` (``item_id``, ``text``).

    About 1,000 texts are searched for at a time: their words go to all tasks,
    which read their part of the index stratum by stratum, from the highest
    possible score down. A stratum is skipped for the texts that already have
    enough documents above its bound, which loses none.
    """
    spark = index.sparkSession
    items = items.filter("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text"))
    passes = math.ceil(items.count() / TEXTS_PER_PASS) or 1
    found = []
    for number in range(passes):
        want = Wanted(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toArrow())
        counts = index.select("words", "first").mapInArrow(_held_by(spark.sparkContext.broadcast(want)), "word long, holding long")
        for row in counts.groupBy("word").agg(F.sum("holding").alias("holding")).collect():
            want.weights[row.word] = weight(documents, row.holding)
        found.append(index.mapInArrow(_search(spark.sparkContext.broadcast(want), top), "item_id long, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return reduce(DataFrame.unionAll, found).withColumn("rank", rank).filter(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")


def similar_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """Rank all documents for each item by the words they share; rare words and short documents count more.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` ``item_id`` and ``text``;
    other columns are ignored. ASCII punctuation and white space separate words,
    and A-Z count as a-z. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``: the ``top`` documents above 0, or all if fewer; equal scores by
    ascending id. Null and empty texts and rows without an id find nothing and
    are not found; repeated documents get a rank each; of items with one id the
    first text counts; empty tables give no rows.
    """
    scratch = Scratch(docs.sparkSession)
    sizes = docs.filter("doc_id is not null").select("text").mapInArrow(_sizes, "documents long, total long")
    documents, total = sizes.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(1))).first()
    index = scratch.save(build_index(docs, documents, total))
    return search_index(index, items, documents, top)


def similar_documents_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most similar ``documents`` for each item of ``benchmark``."""
    read = lambda name: spark.read.parquet(table_path(tables_dir, name))
    return similar_documents(read("documents"), read("benchmark"))
