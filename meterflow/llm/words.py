"""Vectorised words and word windows of Arrow text columns, as 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Texts are hashed a block at a time,
so memory follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 16
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_OTHER = np.arange(256) < 0x80
_OTHER[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_BYTE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CASED = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** i modulo 2 ** 64 for i below n at least; kept per process."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK + 1), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if len(table) <= 8 * BLOCK:
            _powers[base] = table
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any bits of the result serve as a hash."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of several runs of elements, one run after the other."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each span; the spans' starts ascend.

    A running polynomial sum gives every span in constant time, whatever its length.
    """
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = max(at + 1, int(np.searchsorted(starts, first + BLOCK)))
        last = int(ends[at:to].max())
        part = values[first:last]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _power_table(_BASE, len(part))[:len(part)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = (sums[e] - sums[s]) * _power_table(_BASE_INVERSE, len(part) + 1)[s]
        at = to
    return mix(out)


class Words:
    """Words of consecutive texts: their hashes and byte offsets, text after text.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``row + i``; ``data`` holds the bytes.
    """

    def __init__(self, row: int, data: np.ndarray, offsets: np.ndarray, plain: bool = False, cased: bool = False):
        self.row, self.data, self.offsets = row, data, offsets
        inside = ~(_OTHER if plain else _SPACE)[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        before = np.empty(len(data), bool)
        after = np.empty(len(data), bool)
        if len(data):
            before[0], after[-1] = False, False
            before[1:], after[:-1] = inside[:-1], inside[1:]
        self.starts = np.flatnonzero(inside & (cut[:-1] | ~before))
        self.ends = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = self._hash(_CASED if cased else _BYTE)

    def _hash(self, values: np.ndarray) -> np.ndarray:
        out = [np.empty(0, np.uint64)]
        at = 0
        while at < len(self.starts):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + BLOCK)))
            lo, hi = int(self.starts[at]), int(self.ends[to - 1])
            out.append(span_hashes(values[self.data[lo:hi]], self.starts[at:to] - lo, self.ends[at:to] - lo))
            at = to
        return np.concatenate(out)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words within a text, and where each starts."""
        n = np.maximum(np.diff(self.bounds) - length + 1, 0)
        starts = np.arange(int(n.sum())) + np.repeat(self.bounds[:-1] - (np.cumsum(n) - n), n)
        return span_hashes(self.hashes, starts, starts + length), starts


def byte_blocks(texts: pa.Array, block: int = BLOCK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """An Arrow string column as (first row, bytes, offsets), about ``block`` bytes or one text at a time; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block)) - 1)
        yield row, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def text_blocks(texts: pa.Array, plain: bool = False, cased: bool = False) -> Iterator[Words]:
    """Words of an Arrow string column, a block at a time.

    With ``plain``, ASCII punctuation and symbols separate words as white space
    does; with ``cased``, A-Z and a-z differ.
    """
    for row, data, offsets in byte_blocks(texts):
        yield Words(row, data, offsets, plain, cased)
