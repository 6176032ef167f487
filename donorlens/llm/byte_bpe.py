"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is cut into pre-tokens by the vocabulary's split pattern.  A minimal
perfect hash over the vocabulary resolves pre-tokens that are whole entries;
the others are merged pair by pair, lowest rank first, with a heap over
linked bytes.  Results are remembered per task in caches of fixed size.
"""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern that the .tiktoken rank files were made for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Entries of each cache, about 150 bytes apiece.
CACHE_ENTRIES = 250_000


def read_ranks(lines: list[bytes]) -> list[bytes]:
    """Vocabulary entries in rank order from the lines of a .tiktoken file."""
    pairs = [line.split() for line in lines if line.strip()]
    entries = [b""] * len(pairs)
    for token, rank in pairs:
        entries[int(rank)] = base64.b64decode(token)
    return entries


class PerfectHash:
    """Minimal perfect hash from vocabulary entries to their ranks.

    Keys fall into small buckets; each bucket, largest first, gets the first
    seed that sends all its keys to free slots.  A lookup reads one seed and
    compares one entry.
    """

    def __init__(self, entries: list[bytes]):
        self.entries = entries
        size = self.size = len(entries)
        self.buckets = max(1, size // 3)
        members: list[list[int]] = [[] for _ in range(self.buckets)]
        hashes = [self._hash(entry) for entry in entries]
        for rank, h in enumerate(hashes):
            members[h % self.buckets].append(rank)
        self.seeds = [0] * self.buckets
        self.slots = [-1] * size
        for bucket in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            if not members[bucket]:
                break
            seed = 0
            while True:
                places = {self._slot(hashes[rank], seed) for rank in members[bucket]}
                if len(places) == len(members[bucket]) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for rank in members[bucket]:
                self.slots[self._slot(hashes[rank], seed)] = rank

    @staticmethod
    def _hash(key: bytes) -> int:
        return zlib.crc32(key) | zlib.crc32(key, 0x5BD1E995) << 32

    def _slot(self, h: int, seed: int) -> int:
        x = (h + seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
        x = (x ^ x >> 32) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF
        return (x ^ x >> 32) % self.size

    def rank(self, key: bytes) -> int | None:
        if not self.size:
            return None
        h = self._hash(key)
        rank = self.slots[self._slot(h, self.seeds[h % self.buckets])]
        return rank if self.entries[rank] == key else None


class _Cache(dict):
    """Remembers ``make(key)``; starts afresh when full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= CACHE_ENTRIES:
            self.clear()
        value = self[key] = self.make(key)
        return value


#: A space between white space and more of it (or the end): the split pattern
#: joins such runs, so they can't be cut at that space.
_LONG_GAP = regex.compile(r"\s (?:\s|\Z)").search


class ByteBpe:
    """Encoder from text to ids, packed as little-endian uint32."""

    def __init__(self, table: PerfectHash, pattern: str = SPLIT_PATTERN):
        self.entries, self.table = table.entries, table
        self.ranks = {entry: rank for rank, entry in enumerate(table.entries)}
        self.split = regex.compile(pattern).findall
        self.cuts_at_spaces = pattern == SPLIT_PATTERN
        self.pieces = _Cache(self._piece)
        self.after_space = _Cache(lambda chunk: self._split_and_join(" " + chunk))

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        rank = self.table.rank(data)
        return struct.pack("<I", rank) if rank is not None else self._merge(data)

    def _split_and_join(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def _merge(self, data: bytes) -> bytes:
        """Merge neighbours, lowest rank first and leftmost among equals."""
        n, rank_of = len(data), self.ranks.get
        end = list(range(1, n + 1))  # of the part that begins here; 0 once merged away
        before = list(range(-1, n))  # where the part before begins
        heap = [
            r << 32 | i for i in range(n - 1) if (r := rank_of(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            left = lowest & 0xFFFFFFFF
            right = end[left]
            if not right or right == n:
                continue
            stop = end[right]
            if rank_of(data[left:stop]) != lowest >> 32:
                continue  # one of the two has grown since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (r := rank_of(data[left : end[stop]])) is not None:
                    heappush(heap, r << 32 | left)
            if left:
                start = before[left]
                if (r := rank_of(data[start:stop])) is not None:
                    heappush(heap, r << 32 | start)
        ids, i = [], 0
        while i < n:
            ids.append(rank_of(data[i : end[i]]))
            i = end[i]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text``; words are looked up with the space before them,
        since the split pattern always cuts at a lone space."""
        if not self.cuts_at_spaces or _LONG_GAP(text):
            return self._split_and_join(text)
        first, *rest = text.split(" ")
        return self._split_and_join(first) + b"".join(map(self.after_space.__getitem__, rest))


def decode_ids(entries: list[bytes], packed: bytes) -> bytes:
    return b"".join(map(entries.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_codecs: dict[tuple[int, str], ByteBpe] = {}


def _codec(vocabulary, pattern: str) -> ByteBpe:
    """One encoder for each worker process, so that its caches last."""
    key = (vocabulary.id if hasattr(vocabulary, "id") else id(vocabulary), pattern)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(vocabulary.value, pattern)
    return _codecs[key]


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the lookup table of the .tiktoken rank file at ``path``.

    The file lies where the program starts.  Its size is that of the
    vocabulary, whatever the input.
    """
    with open(path, "rb") as lines:
        return spark.sparkContext.broadcast(PerfectHash(read_ranks(lines.readlines())))


def _with_binary(df: DataFrame, source: str, target: str, convert) -> DataFrame:
    """``df`` and a binary column ``target`` made from ``source`` batch by batch."""
    work = df.drop(target)
    schema = work.withColumn(target, F.lit(None).cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array(convert(batch.column(source)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, target])

    return work.mapInArrow(run, schema)


def encode(df: DataFrame, vocabulary: Broadcast, text: str = "text", ids: str = "ids",
           pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``: the text's token ids as packed little-endian uint32.

    ``vocabulary`` comes from ``load_vocabulary``.  A null or empty text has
    no ids (an empty value, not null).  Special tokens are ordinary text.  An
    input column named like ``ids`` is replaced.
    """

    def convert(column: pa.Array) -> list[bytes]:
        codec = _codec(vocabulary, pattern)
        return [codec.encode(value.as_py() or "") for value in column]

    return _with_binary(df, text, ids, convert)


def decode(df: DataFrame, vocabulary: Broadcast, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add ``decoded``: the bytes that the packed ``ids`` stand for (null: empty)."""

    def convert(column: pa.Array) -> list[bytes]:
        entries = vocabulary.value.entries
        return [decode_ids(entries, value.as_py() or b"") for value in column]

    return _with_binary(df, ids, decoded, convert)
