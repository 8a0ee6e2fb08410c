"""Languages of documents, each seen as a mixture of the languages known.

The share of each language in a document is fitted to its letter sequences by
expectation-maximisation. A document gets the set of languages that explains it
best after a charge for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.scratch import Scratch
from meterflow.llm.words import byte_blocks
from meterflow.sources.tables import table_path

#: Hash slots for sequences of three bytes. A model holds so many numbers for each language.
SLOTS = 1 << 15
SMOOTHING = 0.5
STEPS = 12
#: Charge for each further language, times the logarithm of the number of sequences.
CHARGE = 3.0
UNKNOWN = "und"
MIN_SCORE = 0.5

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[:128] = 32
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)


def _sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all three-byte sequences and the text that each belongs to; other ASCII than letters is a blank."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    b = _FOLD[data]
    slot = ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1]) * np.uint32(0x85EBCA77) + b[2:]) * np.uint32(0xC2B2AE3D)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = (text[:-2] == text[2:]) & ((b[:-2] != 32) | (b[1:-1] != 32))
    return (slot[inside] >> np.uint32(17)).astype(np.int64), text[:-2][inside]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, slot, n) summed over a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for row, data, offsets in byte_blocks(batch.column(1)):
            slot, text = _sequences(data, offsets)
            names, code = np.unique(langs[row:row + len(offsets) - 1], return_inverse=True)
            found = np.bincount(code[text] * SLOTS + slot, minlength=len(names) * SLOTS).reshape(-1, SLOTS)
            for name, n in zip(names.tolist(), found):
                totals[name] = totals.get(name, 0) + n
    for name, n in totals.items():
        at = np.flatnonzero(n)
        yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], names=["lang", "slot", "n"])


class LanguageModel:
    """Probabilities of letter sequences for each language, from all labelled texts given.

    ``labelled`` needs ``text`` and ``lang``; rows without either are left out.
    The driver gets the summed counts only: ``SLOTS`` for each language.
    """

    def __init__(self, labelled: DataFrame):
        Scratch(labelled.sparkSession)
        counts = (labelled.filter("lang is not null and text is not null").select("lang", "text")
                  .mapInArrow(_counts, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
        names, code = np.unique(np.array(counts.column("lang").to_pylist(), str), return_inverse=True)
        table = np.full((SLOTS, len(names)), SMOOTHING)
        table[counts.column("slot").to_numpy(), code] += counts.column("n").to_numpy()
        self.names = names.tolist()
        self.likelihood = (table / table.sum(axis=0)).astype(np.float32) if self.names else table

    def mixtures(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each language in each text, 0 for those not in its set; all 0 without letters."""
        shares = np.zeros((len(offsets) - 1, len(self.names)), np.float32)
        slot, text = _sequences(data, offsets)
        if not len(slot) or not self.names:
            return shares
        both, n = np.unique(text * SLOTS + slot, return_counts=True)
        text, slot = both // SLOTS, both % SLOTS
        rows, first = np.unique(text, return_index=True)
        p, n = self.likelihood[slot], n.astype(np.float32)
        total = np.add.reduceat(n, first)
        charge = CHARGE * np.log(total + 1)
        alone = np.add.reduceat(n[:, None] * np.log(p), first)
        best = alone.max(axis=1)
        chosen = (alone == best[:, None]).astype(np.float32)
        chosen /= chosen.sum(axis=1, keepdims=True)
        fitted, fit = self._fit(p, n, first, total, np.ones_like(alone))
        # More languages never explain less than fewer do, so only texts that gain the charge can have a larger set.
        open_rows = np.flatnonzero(fit - charge > best)
        order = np.argsort(-fitted, axis=1)
        value = best.copy()
        for size in range(2, len(self.names) + 1):
            if not len(open_rows):
                break
            allowed = np.zeros((len(open_rows), len(self.names)), np.float32)
            np.put_along_axis(allowed, order[open_rows, :size], 1, axis=1)
            width = np.diff(np.append(first, len(n)))[open_rows]
            places = np.arange(int(width.sum())) + np.repeat(first[open_rows] - (np.cumsum(width) - width), width)
            part, fit_part = self._fit(p[places], n[places], np.cumsum(width) - width, total[open_rows], allowed)
            worth = fit_part - (size - 1) * charge[open_rows]
            better = worth > value[open_rows]
            value[open_rows[better]], chosen[open_rows[better]] = worth[better], part[better]
            open_rows = open_rows[fit[open_rows] - size * charge[open_rows] > value[open_rows]]
        shares[rows] = chosen
        return shares

    @staticmethod
    def _fit(p: np.ndarray, n: np.ndarray, first: np.ndarray, total: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed languages after expectation-maximisation, and the log likelihood."""
        width = np.diff(np.append(first, len(n)))
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            joint = p * np.repeat(share, width, axis=0)
            joint *= (n / joint.sum(axis=1))[:, None]
            share = np.add.reduceat(joint, first) / total[:, None]
        mixed = (p * np.repeat(share, width, axis=0)).sum(axis=1)
        return share, np.add.reduceat(n * np.log(mixed), first)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages) for each row of ``docs``, from its ``text`` alone.

    ``languages`` maps each language of the text to its share; the largest is
    ``lang_pred`` with its share as ``score``. Texts that are null or have no
    letter, and all texts if the model knows no language, are ``und`` with score
    0; a letter or two alone could be any language, each with an equal share. Repeated rows and rows without an id are treated as any other.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = known.value.names
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column(1)):
                shares = known.value.mixtures(data, offsets)
                shares[(shares.sum(axis=1) == 0) & (np.diff(offsets) > 0)] = 1 / max(1, len(names))
                found = [sorted(((float(s), names[k]) for k, s in enumerate(x) if s > 0), reverse=True) for x in shares]
                yield pa.record_batch([
                    batch.column(0).slice(row, len(found)),
                    pa.array([x[0][1] if x else UNKNOWN for x in found], pa.string()),
                    pa.array([min(1.0, x[0][0]) if x else 0.0 for x in found]),
                    pa.array([[(name, s) for s, name in x] for x in found], pa.map_(pa.string(), pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages"])

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", letters.alias("text")).mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, languages map<string,double>")


def held_out() -> Column:
    """A quarter of all documents, chosen by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language cannot be told: no letter, or no language with half of the text."""
    model = LanguageModel(docs)
    found = identify_languages(docs, model).filter((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_SCORE))
    rejected = found.select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, docs.doc_id == rejected._rejected, "left_anti")


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each of ``documents``, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify_languages(docs, LanguageModel(docs.filter(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "languages")
