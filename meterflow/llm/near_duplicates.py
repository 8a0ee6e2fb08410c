"""Near-duplicate documents: MinHash tables keyed by pairs of smaller hashes, every link confirmed.

Two documents are linked where the Jaccard similarity of their sets of five-word
shingles is at least 0.75. A document gets two collections of ``SIDE`` keys of
``WIDTH`` minhashes each; every pair of a key from the one and a key from the
other names a table, so ``SIDE ** 2`` tables cost ``2 * SIDE * WIDTH`` minhashes
instead of ``2 * SIDE ** 2 * WIDTH``. A pair at the threshold shares no table
once in 3,000 times, one at 0.85 once in four million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import components
from meterflow.llm.scratch import Scratch
from meterflow.llm.words import mix, span_hashes, text_blocks
from meterflow.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SIDE, WIDTH = 16, 3
PAIRS_PER_ENTRY = 32
#: Texts that Spark hands to Python at once; each running task holds several copies of them on both sides.
BATCH_BYTES = 8 << 20
#: Length of a folded shingle set: 32 numbers of 64 bits.
FOLDED = 32

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2 * SIDE * WIDTH, 2), dtype=np.uint64) | np.uint64(1)
_SKETCH = "doc_id long, n_shingles long, set_hash string, left array<long>, right array<long>"


def _shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle."""
    for words in text_blocks(texts):
        hashes, starts = words.windows(SHINGLE_WORDS)
        cuts = np.searchsorted(starts, words.bounds)
        for i in range(len(words)):
            if cuts[i] < cuts[i + 1]:
                found = np.sort(hashes[cuts[i]:cuts[i + 1]])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                whole = words.hashes[words.bounds[i]:words.bounds[i + 1]]
                yield span_hashes(whole, np.array([0]), np.array([len(whole)])) if len(whole) else whole


def _minhashes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per hash function, one column per non-empty set."""
    out = np.empty((len(_SEEDS), len(bounds)), np.uint64)
    buffer = np.empty_like(shingles)
    for k, (a, b) in enumerate(_SEEDS):
        np.multiply(shingles, a, out=buffer)
        np.add(buffer, b, out=buffer)
        np.minimum.reduceat(buffer, bounds, out=out[k])
    return out


def _keys(minhashes: np.ndarray) -> np.ndarray:
    """A key for each WIDTH minhashes: (set, 2 * SIDE)."""
    parts = minhashes.reshape(2 * SIDE, WIDTH, -1)
    key = np.arange(2 * SIDE, dtype=np.uint64)[:, None] + np.zeros(parts.shape[2], np.uint64)
    for k in range(WIDTH):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, k])
    return key.T


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_shingle_sets(batch.column(1)))
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        left, right, names = [None] * len(sets), [None] * len(sets), [None] * len(sets)
        full, at = np.flatnonzero(sizes), 0
        while at < len(full):
            to = at + max(1, int(np.searchsorted(np.cumsum(sizes[full[at:]]), 1 << 15)))
            some = full[at:to]
            flat = np.concatenate([sets[i] for i in some])
            bounds = np.cumsum(sizes[some]) - sizes[some]
            for i, key, total, mixed in zip(some, _keys(_minhashes(flat, bounds)).view(np.int64),
                                            np.add.reduceat(flat, bounds), np.bitwise_xor.reduceat(mix(flat), bounds)):
                left[i], right[i], names[i] = key[:SIDE], key[SIDE:], f"{sizes[i]:x}.{total:x}.{mixed:x}"
            at = to
        yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(names, pa.string()),
                               pa.array(left, pa.list_(pa.int64())), pa.array(right, pa.list_(pa.int64()))],
                              names=["doc_id", "n_shingles", "set_hash", "left", "right"])


def _folded(shingles: np.ndarray) -> np.ndarray:
    """A bit for each of 64 * FOLDED cells: whether an odd number of shingles falls into it."""
    cells = np.bincount((mix(shingles) >> np.uint64(32)).astype(np.int64) % (64 * FOLDED), minlength=64 * FOLDED)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, batch.num_rows, 256):
            part = batch.slice(lo, 256)
            sets = list(_shingle_sets(part.column(1)))
            yield pa.record_batch([part.column(0), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64())),
                                   pa.array([_folded(x) for x in sets], pa.list_(pa.int64()))],
                                  names=["doc_id", "shingles", "folded"])


def _compared(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) with the Jaccard distance of their whole shingle sets, and whether it makes a link."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a").select(
        "a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"),
        F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return scratch.save(both.select("a", "b", (1 - F.col("common") / union).alias("distance"),
                                    (100 * F.col("common") >= SIMILARITY_PERCENT * union).alias("linked")))


def _apart(one: str, other: str) -> Column:
    """Whether the distances of two documents to a third one rule a link between them out."""
    most = 1 - SIMILARITY_PERCENT / 100 + 1e-9
    return (F.col(f"{one}.low") - F.col(f"{other}.high") > most) | (F.col(f"{other}.low") - F.col(f"{one}.high") > most)


def _too_different(folded: str, other: str, sizes: Column) -> Column:
    """Whether two folded sets differ in more cells than linked sets of these sizes can differ in shingles.

    Shingles that both sets hold cancel out, so each differing cell stands for at least one that only one set holds.
    """
    cells = sum(F.bit_count(F.col(folded)[i].bitwiseXOR(F.col(other)[i])) for i in range(FOLDED))
    return (100 + SIMILARITY_PERCENT) * cells > (100 - SIMILARITY_PERCENT) * sizes


def _sized(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose sizes alone rule the similarity out."""
    return pairs.filter(100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b")).select("a", "b").distinct()


def _table_entries(unique: DataFrame) -> DataFrame:
    """(key, doc, n) for each table in which a document can meet another one.

    A table key pairs a left with a right key, so documents whose left key is
    their own alone are left out before the pairs are formed.
    """
    left = unique.select("doc_id", F.explode("left").alias("left_key"))
    shared = left.groupBy("left_key").count().filter("count > 1").select("left_key")
    paired = left.join(shared, "left_key").join(unique.select("doc_id", "n_shingles", "right"), "doc_id")
    return paired.select(F.explode(F.transform("right", lambda r: F.xxhash64("left_key", r))).alias("key"),
                         F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"))


def _meetings(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Two sides whose join on ``key`` has every pair between components of a table.

    One side leaves out each table's largest component, so the join makes at
    most twice as many pairs as there are between components.
    """
    others = entries.select("key", F.col("one").alias("other"), F.col("root").alias("other_root"), F.col("folded").alias("other_folded"))
    return entries.filter("root != largest.root"), others


def _links(docs: DataFrame, unique: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all documents linked through any shared table.

    Comparing all members of a table would grow with the square of its size.
    Each round compares them with one leader instead. What that joins is one
    component; a table stays in play only for members of different components,
    without its leader, and the next leader comes from its smallest component.
    The distances to the first leader rule most other pairs out, as those of
    near copies to anything else are nearly the same. Once the pairs left
    between components are few enough for each entry, they
    are compared outright, so no link is lost. How many are few enough doubles
    with each round, so the rounds grow with the logarithm of a table's size.
    """
    entries = _table_entries(unique)
    tables = entries.groupBy("key").agg(F.min(F.struct("doc", "n")).alias("leader"), F.count("n").alias("size")).filter("size > 1")
    entries = scratch.save(entries.join(tables.select("key", "leader"), "key"))
    pairs = scratch.save(_sized(entries.filter("doc != leader.doc").select(
        F.col("leader.doc").alias("a"), F.col("doc").alias("b"), F.col("leader.n").alias("n_a"), F.col("n").alias("n_b"))))
    wanted = entries.select(F.col("doc").alias("doc_id")).distinct()
    sets = scratch.save(docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(
        _sets, "doc_id long, shingles array<long>, folded array<long>"))
    compared = _compared(pairs, sets, scratch)
    links = compared.filter("linked").select("a", "b")
    # How far each member is from the leader: known, or at least what their sizes tell.
    members = entries.filter("doc != leader.doc").join(
        compared, (F.col("leader.doc") == F.col("a")) & (F.col("doc") == F.col("b")), "left")
    by_size = 1 - F.least("n", "leader.n") / F.greatest("n", "leader.n")
    entries = members.select("key", F.struct(
        "doc", "n", F.coalesce("distance", by_size).alias("low"), F.coalesce("distance", F.lit(1.0)).alias("high")).alias("one"))
    seen, few = pairs, PAIRS_PER_ENTRY
    while True:
        roots = components(links, scratch)
        grouped = entries.join(roots, F.col("one.doc") == F.col("node"), "left").select(
            "key", "one", F.coalesce("root", "one.doc").alias("root"))
        sizes = grouped.groupBy("key", "root").agg(F.count("one").alias("size"), F.min("one").alias("first"))
        tables = sizes.groupBy("key").agg(
            F.sum("size").alias("all"), F.sum(F.col("size") * F.col("size")).alias("within"), F.max("size").alias("most"),
            F.min(F.struct("size", "first", "root")).alias("least"), F.max(F.struct("size", "root")).alias("largest")).filter("all > most")
        entries = scratch.save(grouped.join(tables.select("key", "least", "largest"), "key"))
        across, left = tables.agg(F.sum((F.col("all") * F.col("all") - F.col("within")) / 2), F.sum("all")).first()
        if not left:
            return links
        if across <= few * left:
            ones, others = _meetings(entries.join(sets.select(F.col("doc_id").alias("doc"), "folded"), F.col("one.doc") == F.col("doc")))
            # Of two members outside the largest component, each meets the other.
            met = ones.join(others, "key").filter("root != other_root and (one.doc < other.doc or other_root = largest.root)").filter(
                ~_too_different("folded", "other_folded", F.col("one.n") + F.col("other.n")))
        else:
            met = entries.filter("root != least.root").withColumn("other", F.col("least.first"))
        met = met.filter(~_apart("one", "other")).select(
            F.least("one.doc", "other.doc").alias("a"), F.greatest("one.doc", "other.doc").alias("b"),
            F.col("one.n").alias("n_a"), F.col("other.n").alias("n_b"))
        pairs = scratch.save(_sized(met).join(seen, ["a", "b"], "left_anti"))
        links = scratch.save(links.unionByName(_compared(pairs, sets, scratch).filter("linked").select("a", "b")))
        if across <= few * left:
            return links
        seen, few = scratch.save(seen.unionByName(pairs)), 2 * few
        entries = entries.filter("one.doc != least.first.doc").select("key", "one")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (it is that smallest id). Texts that are null or have no word are
    linked with nothing; rows without an id get no component and are kept;
    repeated rows share their component. An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.save(docs.mapInArrow(_sketches, _SKETCH))
    # Documents with the same set of shingles are one class; only its first goes on.
    known = sketches.filter("doc_id is not null and set_hash is not null")
    classes = scratch.save(known.groupBy("set_hash").agg(F.min("doc_id").alias("first")))
    unique = known.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    roots = components(_links(docs.filter("doc_id is not null"), unique, scratch), scratch)
    classes = classes.join(roots, F.col("first") == F.col("node"), "left").select(
        "set_hash", F.coalesce("root", "first").alias("class_root"))
    component = F.coalesce("class_root", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_hash").join(classes, "set_hash", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with the first document of each group only; rows without an id stay."""
    dropped = near_duplicates(docs).filter("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs.doc_id.cast("long") == dropped._dropped, "left_anti")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all of ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
