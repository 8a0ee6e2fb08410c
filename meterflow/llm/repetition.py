"""Periodic runs: stretches of a text that repeat the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterflow.llm.words import Words, spans, text_blocks
from meterflow.session import ship_package

#: A run has at least this many words and three periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: Matching words that every run's diagonal holds: 24 words with a period of 8 leave 16 that equal the one 8 before.
SEED = 16


def _names(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense numbers for equal keys, and which keys occur more than once."""
    _, number, count = np.unique(keys, return_inverse=True, return_counts=True)
    return number, count[number] > 1


def periodic_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a block of texts, by start, then period.

    A diagonal is a lag at which successive words equal earlier ones; one that
    ends after enough matches is a run. A word's earlier occurrences are looked
    up together with the words that follow: only windows that occur before can
    lie on a long diagonal, and all other words drop out at once. Windows double
    in length, and those of length L serve the lags from L / 2 to L. A run's
    window is then always nearest to its copy one period earlier, so one earlier
    occurrence per word is enough, also where a word fills a whole text.
    """
    n = len(words.starts)
    text = np.repeat(np.arange(len(words), dtype=np.int64), np.diff(words.bounds))
    kind, _ = _names(words.hashes)
    number, again = _names(text * (n + 1) + kind)
    at = np.flatnonzero(again)
    # Number of the window that starts at each word; -1 if it does not recur in its text.
    window = np.full(n + 1, -1, np.int64)
    window[at] = number[at]
    length, found = 1, []
    while len(at):
        if length >= SEED:
            order = np.argsort(window[at], kind="stable")
            same = window[at[order[1:]]] == window[at[order[:-1]]]
            lag = np.zeros(len(at), np.int64)
            lag[order[1:][same]] = (at[order[1:]] - at[order[:-1]])[same]
            lag[(lag > length) | ((lag <= length // 2) & (length > SEED))] = 0
            ends = np.flatnonzero(np.append((at[1:] != at[:-1] + 1) | (lag[1:] != lag[:-1]), True))
            begins = np.concatenate([[0], ends[:-1] + 1])
            period = lag[begins]
            size = ends - begins + length + period
            run = (period > 0) & (size >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
            found.append(np.stack([at[begins] - period, size, period])[:, run])
        at = at[at + length < n]
        at = at[window[at + length] >= 0]
        number, again = _names(window[at] * (n + 1) + window[at + length])
        at = at[again]
        window = np.full(n + 1, -1, np.int64)
        window[at] = number[again]
        length *= 2
    start, size, period = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((period, start))
    return start[order], size[order], period[order]


def _collapsed(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one blank."""
    lengths = (words.ends - words.starts)[kept] + 1
    joined = np.append(words.data, np.uint8(0x20))[spans(words.starts[kept], lengths)]
    blanks = np.cumsum(lengths) - 1
    joined[blanks] = 0x20
    count = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    full = np.flatnonzero(np.diff(count))
    joined = np.delete(joined, blanks[count[full + 1] - 1])
    size = np.zeros(len(words), np.int64)
    size[full] = np.add.reduceat(lengths, count[full]) - 1 if len(full) else 0
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(np.concatenate([[0], np.cumsum(size)])),
                                            pa.py_buffer(joined)).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in text_blocks(batch.column(1), cased=True):
            start, size, period = periodic_runs(words)
            n = len(words.starts)
            again = np.bincount(start + period, minlength=n + 1) - np.bincount(start + size, minlength=n + 1)
            text = np.searchsorted(words.bounds, start, side="right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[text]), pa.array(size), pa.array(period)],
                                              ["start", "length", "period"])
            offsets = np.searchsorted(start, words.bounds).astype(np.int32)
            yield pa.record_batch([
                batch.column(0).slice(words.row, len(words)), pa.array(np.diff(words.bounds)),
                pa.ListArray.from_arrays(pa.array(offsets), runs), _collapsed(words, np.cumsum(again)[:n] == 0)],
                names=["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find stretches of three periods and 24 words or more, and keep one period of each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    what white space separates, and their case counts. Returns one row per input
    row: ``doc_id``, ``n_words``, ``runs`` (``start`` from 0, ``length`` and
    smallest ``period`` in words; by start, then period) and ``collapsed``, the
    words that no run repeats, joined by one blank. Runs are as long as their
    period holds; they may overlap. Null and empty texts have no run and
    collapse to an empty text; repeated rows are separate rows; an empty table
    gives none. Texts are judged one by one, so nothing is shuffled.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(
        _collapse, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
                   "runs array<struct<start: long, length: long, period: long>>, collapsed string")
