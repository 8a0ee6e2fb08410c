"""Documents that hold benchmark items, found by spaced seeds and confirmed word by word.

A seed is a fixed mask that reads five of up to nine words, so a passage is
found although words under the gaps were replaced. The masks are chosen so that
one at least fits, wherever a quarter of the words were replaced in an item of 9
to 20 words. Items and documents that share a seed are aligned there, and the
alignment counts where enough words of the item, or of a long enough part, agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.llm.words import Words, mix, text_blocks
from meterflow.sources.tables import table_path

MASKS = ("111011", "11001011", "101111", "111100001", "11110001", "11111")
MIN_ITEM = 9
MIN_OVERLAP = 13
EQUAL_PERCENT = 75
#: Slots of the filter that spares seeds no item has from the shuffle: at most so many bytes, whatever the benchmark.
FILTER_SLOTS = 1 << 22

_CARED = [np.flatnonzero(np.frombuffer(m.encode(), np.uint8) == ord("1")) for m in MASKS]
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, (len(MASKS), max(map(len, MASKS))), dtype=np.uint64) | np.uint64(1)


def _seeds(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the seeds of all windows of its length, and which lie within one text."""
    for mask, cared, factors in zip(MASKS, _CARED, _FACTORS):
        n = len(words.hashes) - len(mask) + 1
        if n <= 0:
            continue
        inside = np.ones(n, bool)
        for b in words.bounds[1:-1]:
            inside[max(0, b - len(mask) + 1):b] = False
        seed = np.zeros(n, np.uint64)
        for j in cared:
            seed += words.hashes[j:j + n] * factors[j]
        yield mix(seed), inside


def _document_seeds(filter_slots: Broadcast | None, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(seed, id, word) of every window that passes the filter; all without one."""
    for batch in batches:
        for words in text_blocks(batch.column(1), plain=True):
            for seeds, inside in _seeds(words):
                if filter_slots is not None:
                    inside = inside & filter_slots.value[seeds & np.uint64(FILTER_SLOTS - 1)]
                at = np.flatnonzero(inside)
                doc = np.searchsorted(words.bounds, at, side="right") - 1
                yield pa.record_batch([pa.array(seeds[at].view(np.int64)), batch.column(0).take(pa.array(doc + words.row)),
                                       pa.array((at - words.bounds[doc]).astype(np.int32))], names=["seed", "id", "word"])


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of each item; null for one too short to prove anything."""
    for batch in batches:
        hashes = [w.hashes[w.bounds[i]:w.bounds[i + 1]].tobytes() for w in text_blocks(batch.column(1), plain=True) for i in range(len(w))]
        hashes = [h if len(h) >= 8 * MIN_ITEM else None for h in hashes]
        yield pa.record_batch([batch.column(0), pa.array(hashes, pa.binary())], names=["item", "item_words"])


def _agreement(equal: np.ndarray) -> tuple[int, int]:
    """Start and end of the longest stretch between equal words that has enough of them."""
    gain = np.concatenate([[0], np.cumsum(np.where(equal, 100, 0) - EQUAL_PERCENT)])
    starts, ends = np.flatnonzero(equal), np.flatnonzero(equal) + 1
    if not len(starts):
        return 0, 0
    # The most gain at an end or any later one falls from end to end, so the last end that suffices is found by bisection.
    later = np.maximum.accumulate(gain[ends][::-1])[::-1]
    last = ends[np.searchsorted(-later, -gain[starts], side="right") - 1]
    best = int(np.argmax(last - starts))
    return int(starts[best]), int(last[best])


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed overlaps of rows (doc_id, text, hits)."""
    for batch in batches:
        rows = []
        for words in text_blocks(batch.column(1), plain=True):
            for i in range(len(words)):
                own = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                for hit in batch.column(2)[words.row + i].as_py():
                    item, shift = np.frombuffer(hit["item_words"], np.uint64), hit["shift"]
                    low, high = max(0, -shift), min(len(item), len(own) - shift)
                    equal = item[low:high] == own[low + shift:high + shift]
                    whole = len(equal) == len(item) and 100 * equal.sum() >= EQUAL_PERCENT * len(item)
                    start, end = (0, len(item)) if whole else _agreement(equal)
                    if end - start >= min(MIN_OVERLAP, len(item)):
                        rows.append((batch.column(0)[words.row + i].as_py(), hit["item"], low + shift + start,
                                     end - start, int(equal[start:end].sum())))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of at least 13 words between documents and benchmark items.

    Both frames need an id (``doc_id``, ``item_id``) and ``text``; other columns
    are ignored. Words compare without regard to the case of A-Z, punctuation
    and white space. One word in four may differ, be it of the whole item or of a
    part of at least 13 words. Items of 9 to 12 words must match as a whole; shorter ones prove nothing and are left out, as are null texts
    and rows without an id. Returns the longest overlap for each document and
    item: ``doc_id``, ``item_id``, ``first_word`` (from 0), ``n_words``,
    ``n_equal``. Without any, also for empty tables, there are no rows.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), "text").filter("item is not null")
    schema = "seed long, id long, word int"
    item_seeds = scratch.save(items.mapInArrow(partial(_document_seeds, None), schema).distinct())
    slots = item_seeds.select(F.col("seed").bitwiseAND(FILTER_SLOTS - 1).cast("int").alias("slot")).distinct().toArrow()
    used = np.zeros(FILTER_SLOTS, bool)
    used[slots.column(0).to_numpy()] = True
    doc_seeds = docs.mapInArrow(partial(_document_seeds, docs.sparkSession.sparkContext.broadcast(used)), schema)
    shared = doc_seeds.alias("d").join(item_seeds.alias("i"), "seed").select(
        F.col("d.id").alias("doc_id"), F.col("i.id").alias("item"), (F.col("d.word") - F.col("i.word")).alias("shift")).distinct()
    hits = shared.join(items.mapInArrow(_item_words, "item long, item_words binary").filter("item_words is not null"), "item").groupBy("doc_id").agg(
        F.collect_set(F.struct("item", "shift", "item_words")).alias("hits"))
    found = docs.join(hits, "doc_id").mapInArrow(
        _overlaps, "doc_id long, item_id long, first_word int, n_words int, n_equal int")
    longest = F.max(F.struct("n_equal", "n_words", "first_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(longest).select(
        "doc_id", "item_id", "best.first_word", "best.n_words", "best.n_equal")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows without an id stay."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs.doc_id.cast("long") == found._found, "left_anti")


def contaminated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps of all of ``documents`` with the items of ``benchmark``."""
    return contaminated(spark.read.parquet(table_path(tables_dir, "documents")),
                        spark.read.parquet(table_path(tables_dir, "benchmark")))
