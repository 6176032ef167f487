"""Packing documents into training sequences of bounded length.

Each document's ids, with an end mark, stay in one piece unless they exceed a
whole sequence.  Pieces are placed one by one into the open sequence where they
leave the least room.  A fixed number of sequences is open at a time; the
lengths of free room that they have are the bits of one number, so the best
fit is its lowest bit from the piece's length on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.chunk_ids import ChunkIds, Remembered, byte_level_ids, chunks, slices
from donorlens.llm.pinning import pin
from donorlens.sources.storage import checkpoint_root

CAPACITY = 1024
#: Sequences that a task keeps open.
OPEN_SEQUENCES = 8192
#: Pieces that one task places, so that it fills several thousand sequences.
PIECES_PER_TASK = 16_384


class OpenSequences:
    """Best fit among at most ``most`` open sequences of ``capacity``."""

    def __init__(self, capacity: int, most: int = OPEN_SEQUENCES):
        self.capacity, self.most = capacity, most
        self.rooms = 0  # bit r is set while some open sequence has room for r more
        self.with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open, self.numbers = 0, count()

    def _take(self, room: int) -> int:
        """Take out a sequence with that room."""
        number = self.with_room[room].pop()
        if not self.with_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``length``, and the piece's offset there."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} does not fit into a sequence of {self.capacity}")
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)  # the fullest one closes
            room, number = self.capacity, next(self.numbers)
        if room > length:
            self.with_room[room - length].append(number)
            self.rooms |= 1 << room - length
            self.open += 1
        return number, self.capacity - room


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences but for the first."""
    first = (total - 1) % capacity + 1
    return [first, *[capacity] * ((total - first) // capacity)]


#: One for each worker process, so that it lasts from task to task.
_encoders: dict[int, tuple[ChunkIds, Remembered]] = {}


def token_pieces(df: DataFrame, tokenizer: str, end: int, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """Cut every text's ids, followed by ``end``, into pieces of at most ``capacity``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file where the
    program starts.  ``text`` gives way to ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length`` and ``ids`` (packed little-endian
    uint32); input columns with these names are replaced.  A null or empty text
    is the end mark alone.  Strings that look like special tokens are ordinary text.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = file.read()
    name, shared = hash(description), df.sparkSession.sparkContext.broadcast(description)
    made = ("piece integer", "start long", "length long", "ids binary")
    rows = df.select(text, *(F.col(f"`{c}`") for c in df.columns if c not in {text, *(m.split()[0] for m in made)}))
    schema = rows.drop(text).schema
    for column in made:
        schema.add(*column.split())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _encoders:
            _encoders.clear()
            encoder = byte_level_ids(shared.value)
            _encoders[name] = encoder, Remembered(lambda new: encoder.of_chunks(new)[0])
        encoder, inner = _encoders[name]
        mark = np.array([end], "<u4").tobytes()
        for part, texts in slices(batches, 0):
            cuts = [chunks(value) for value in texts]
            inner.learn(c[1:] for c in cuts)
            # The first chunk of a text has no space before it.
            starts = [np.array(ids, "<u4").tobytes() for ids in encoder.encode([c[0] for c in cuts])]
            source, piece, start, length, ids = [], [], [], [], []
            for row, (first, cut_text) in enumerate(zip(starts, cuts, strict=True)):
                packed, at = b"".join([first, *map(inner.known.__getitem__, cut_text[1:]), mark]), 0
                for number, size in enumerate(cut_lengths(len(packed) // 4, capacity)):
                    source.append(row)
                    piece.append(number)
                    start.append(at)
                    length.append(size)
                    ids.append(packed[4 * at : 4 * (at + size)])
                    at += size
            kept = part.select(part.schema.names[1:]).take(pa.array(source, pa.int64()))
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([*kept.columns, *columns], schema.names)

    return rows.mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece goes.

    Every sequence is filled without gaps from 0 and never beyond ``capacity``;
    a longer piece, or one without length, is an error.  Columns named like the
    new ones are replaced.  ``pieces`` are stored once, so that a repeated task
    places the same rows in the same order: long ones first, as short ones
    still find room later.
    """
    checkpoint_root(pieces.sparkSession)
    stored = pieces.drop("sequence_id", "offset").transform(pin)
    schema = stored.schema.add("sequence_id", "long").add("offset", "long")
    tasks = max(1, stored.count() // PIECES_PER_TASK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, first = OpenSequences(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [sequences.place(size) for size in batch.column(length).to_pylist()]
            numbers, offsets = pa.array([first + n for n, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, numbers, offsets], schema.names)

    return stored.coalesce(tasks).sortWithinPartitions(F.desc(length)).mapInArrow(place, schema)
