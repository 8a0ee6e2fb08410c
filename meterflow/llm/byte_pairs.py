"""Byte-pair encoding of whole texts, by replaying all merges over many pieces of text at once.

Distinct pieces are encoded together: an index from merge rank to the places
where that pair stands is emptied in rank order, and each merge updates the
index for its two neighbours only. A task keeps the pieces that it has encoded,
so that later texts replay merges for new pieces alone.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.llm.words import byte_blocks, span_hashes, spans
from meterflow.session import ship_package
from meterflow.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: How a text splits into pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are encoded together; memory grows with them.
BLOCK_BYTES = 4 << 20
#: Encoded pieces that a task keeps at most; with more, it starts over.
KNOWN_PIECES = 1_000_000

_SALT = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Merges:
    """A vocabulary as lookup tables: byte to token, pair of tokens to merged token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.byte_token = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.tokens = max(ranks.values()) + 1
        pairs = sorted((ranks[word[:i]] * self.tokens + ranks[word[i:]], rank) for word, rank in ranks.items()
                       for i in range(1, len(word)) if word[:i] in ranks and word[i:] in ranks)
        self.pairs, merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.merged = merged.astype(np.int32)
        words = [b""] * self.tokens
        for word, rank in ranks.items():
            words[rank] = word
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(words), np.uint8)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, or -1."""
        pair = left.astype(np.int64) * self.tokens + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], np.int32(-1))

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of pieces, whose bytes follow each other in ``data``, and where each piece's tokens start and end."""
        ends = np.cumsum(lengths)
        token = self.byte_token[data]
        n = len(token)
        piece = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[ends - 1], before[ends - lengths] = n, -1
        rank = np.full(n + 1, -1, np.int32)
        index: dict[int, list[np.ndarray]] = {}
        due: list[int] = []

        def note(places: np.ndarray) -> None:
            """Index the pairs that now start at ``places``."""
            right = after[places]
            rank[places[right == n]] = -1
            places, right = places[right < n], right[right < n]
            rank[places] = found = self.rank(token[places], token[right])
            known = found >= 0
            both = np.sort(found[known].astype(np.int64) << 32 | places[known])
            found, places = (both >> 32).astype(np.int32), both.astype(np.int32)
            cuts = [0, *(np.flatnonzero(found[1:] != found[:-1]) + 1).tolist(), len(found)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if low < high:
                    r = int(found[low])
                    if r not in index:
                        index[r] = []
                        heapq.heappush(due, r)
                    index[r].append(places[low:high])

        note(np.arange(n, dtype=np.int32))
        while due:
            r = heapq.heappop(due)
            places = np.concatenate(index.pop(r))
            places = np.sort(places[rank[places] == r])
            if not len(places):
                continue
            # One merge per piece and pass: a merge may open a pair of lower rank, which then comes first.
            new = np.ones(len(places), bool)
            new[1:] = piece[places[1:]] != piece[places[:-1]]
            first = places[new]
            if len(first) < len(places):
                index[r] = [places[~new]]
                heapq.heappush(due, r)
            gone = after[first]
            token[first], token[gone], rank[gone] = r, -1, -1
            after[first] = after[gone]
            follows = first[after[first] < n]
            before[after[follows]] = follows
            leads = before[first]
            note(np.concatenate([first, leads[leads >= 0]]))
        live = token >= 0
        counts = np.concatenate([[0], np.cumsum(live)])
        return token[live], counts[np.concatenate([[0], ends])]


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For each code point: 0 other, 1 letter, 2 number, 3 white space."""
    kinds = np.zeros(0x110000, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for m in regex.finditer(pattern, every):
            low, high = ord(m[0][0]), ord(m[0][-1])
            kinds[low:high + 1] = kind
    return kinds


def piece_starts(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where the pieces of ``PIECES`` start in texts that follow each other as code points."""
    n = len(codes)
    kind = _kinds()[codes]
    fresh = np.zeros(n + 1, bool)
    fresh[text_starts] = fresh[n] = True
    start = fresh.copy()
    start[1:n] |= kind[1:] != kind[:-1]
    # The last white space of a run before other text is a piece of its own, or a blank joins that text.
    last = np.flatnonzero((kind == 3) & start[1:] & ~fresh[1:])
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False
    # An apostrophe that begins a piece takes the letters of a contraction with it.
    quote = np.flatnonzero((codes == 0x27) & start[:n] & start[1:] & ~fresh[1:])
    for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
        hit = quote[quote + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            hit = hit[(codes[hit + k] == ord(letter)) & ~fresh[hit + k]]
        start[hit + 1] = False
        start[hit + len(ending) + 1] = True
    return np.flatnonzero(start[:n])


def _pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Binary Arrow values that follow each other in one array."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


class Encoder:
    """Encodes texts block by block and keeps the tokens of the pieces that it has seen."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self._forget()

    def _forget(self) -> None:
        self.known, self.tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.counts = np.zeros((2, 0), np.int64)

    def _learn(self, pieces: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Encode pieces, given by their hashes and places in ``data``, that are not known yet."""
        tokens, bounds = self.merges.encode(data[spans(starts, lengths)], lengths)
        order = np.argsort(known := np.concatenate([self.known, pieces]))
        self.known = known[order]
        self.starts = np.concatenate([self.starts, bounds[:-1] + len(self.tokens)])[order]
        self.counts = np.concatenate([self.counts, np.diff(bounds)])[order]
        self.tokens = np.concatenate([self.tokens, tokens])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts that follow each other in ``data``, and where each text's ids end."""
        if not len(data):
            return np.zeros(0, "<u4"), np.zeros(len(offsets) - 1, np.int64)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        full = offsets[:-1][np.diff(offsets) > 0]
        starts = heads[piece_starts(codes, np.searchsorted(heads, full))]
        lengths = np.diff(np.append(starts, len(data)))
        pieces, first, number = np.unique(span_hashes(_SALT[data], starts, starts + lengths), return_index=True, return_inverse=True)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        new = np.searchsorted(self.known, pieces, side="right") == np.searchsorted(self.known, pieces)
        if new.any():
            self._learn(pieces[new], data, starts[first[new]], lengths[first[new]])
        at = np.searchsorted(self.known, pieces)[number]
        ids = self.tokens[spans(self.starts[at], self.counts[at])].astype("<u4")
        return ids, np.concatenate([[0], np.cumsum(self.counts[at])])[np.searchsorted(starts, offsets[1:])]


def decode(merges: Merges, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that token ids stand for, and where each text's bytes end."""
    lengths = merges.lengths[ids]
    return merges.bytes[spans(merges.starts[ids], lengths)], np.concatenate([[0], np.cumsum(lengths)])[ends]


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``token_ids``, ``n_tokens`` and ``decoded`` for the whole ``text``.

    ``token_ids`` packs the ids as little-endian unsigned 32-bit integers and
    ``decoded`` holds the bytes that they stand for. Null and empty texts have no
    token; repeated rows are encoded each; an empty table gives none. Other
    columns stay, but for earlier ones of these three names.
    """
    ship_package(docs.sparkSession)
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(rank_file)))
    docs = docs.drop("token_ids", "n_tokens", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(merges.value)
        for batch in batches:
            for row, data, offsets in byte_blocks(batch.column("text"), BLOCK_BYTES):
                ids, ends = encoder.encode(data, offsets)
                rows = batch.slice(row, len(ends))
                yield pa.record_batch([*rows.columns, _pack(ids, ends), pa.array(np.diff(ends, prepend=0)), _pack(*decode(merges.value, ids, ends))],
                                      names=[*rows.schema.names, "token_ids", "n_tokens", "decoded"])

    added = T.StructType().add("token_ids", "binary").add("n_tokens", "long").add("decoded", "binary")
    return docs.mapInArrow(encode, T.StructType(docs.schema.fields + added.fields))


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: number of tokens, and digests of its ids and of the bytes they decode to."""
    return encode_documents(docs.select("doc_id", "text"), rank_file).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_digests_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` encoded with the multilingual vocabulary in $TOKENIZER_DIR and decoded again."""
    return token_digests(spark.read.parquet(table_path(tables_dir, "documents")),
                         os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
