"""Removal of passages that repeat anywhere in a collection, to the byte.

Positions are ranked by growing prefixes, as in prefix doubling, and leave as
soon as no other position shares theirs.  The first round ranks only sampled
positions: the position with the smallest hash in each stretch, so equal
stretches of LENGTH bytes choose the same one wherever they stand.  Of
positions with equal ranks, those stay that are also equal some way further
around.  A later round ranks every position left over by its whole LENGTH
bytes.  Each time
Spark sorts (rank, position) rows, and every position but the first of its
rank is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.llm.batches import bound_batches, in_parts
from donorlens.llm.hashing import RunningHash, mix
from donorlens.llm.pinning import pin
from donorlens.llm.row_numbers import for_each_row
from donorlens.sources.storage import checkpoint_root

LENGTH = 100
#: Prefix by which sampled positions are ranked first.
CORE = 24
#: Any LENGTH bytes around a core hold one of the REACHES passages of AROUND
#: bytes that start 0, STEP, 2 * STEP, ... bytes before it.
REACHES = 4
STEP = (LENGTH - CORE) // REACHES
AROUND = LENGTH - STEP
_PLACE_BITS = 24
_CHUNK = 1 << (_PLACE_BITS - 1)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:])


def sample_positions(data: bytes) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows that choose the same position.

    Returns core hash, hash of the whole stretch, its start, its end, and a row
    of 32-bit hashes of the REACHES passages around the core.  Every window of
    LENGTH bytes lies in exactly one stretch, and equal stretches have equal
    hashes.
    """
    n = len(data) - LENGTH + 1
    if n < 1:
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2 + (np.empty((0, REACHES), np.uint32),)
    running = RunningHash(data)
    cores, places, firsts, lasts = [], [], [], []
    for base in range(0, n, _CHUNK):
        count = min(_CHUNK, n - base)
        core = running.windows(CORE, base, base + count + LENGTH - CORE)
        place = np.arange(len(core), dtype=np.uint64)
        chosen = _sliding_min((core >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | place, LENGTH - CORE + 1)
        chosen &= np.uint64((1 << _PLACE_BITS) - 1)
        first = np.flatnonzero(np.diff(chosen, prepend=~np.uint64(0)))
        cores.append(core[chosen[first]])
        places.append(chosen[first].astype(np.int64) + base)
        firsts.append(first + base)
        lasts.append(np.append(first[1:], count) - 1 + base)
    start, end = np.concatenate(firsts), np.concatenate(lasts) + LENGTH
    rank, place = running.spans(start, end), np.concatenate(places)
    around = np.empty((len(rank), REACHES), np.uint32)
    for i in range(REACHES):
        first = place - i * STEP
        inside = (first >= start) & (first + AROUND <= end)
        # No window of the stretch holds a passage that leaves it: a number of its own serves.
        around[:, i] = mix(rank + np.uint64(i))
        around[inside, i] = running.spans(first[inside], first[inside] + AROUND)
    return np.concatenate(cores), rank, start, end, around


def merge_spans(start: np.ndarray, end: np.ndarray, owner: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Join overlapping or touching spans of the same owner."""
    if owner is None:
        owner = np.zeros(len(start), np.int64)
    if not len(start):
        return start, end, owner
    order = np.lexsort((start, owner))
    start, end, owner = start[order], end[order], owner[order]
    new_owner = np.diff(owner, prepend=owner[0] - 1) != 0
    # Spans of one owner are kept apart from the next one's by a shift.
    shift = (np.cumsum(new_owner) - 1) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1]))
    return start[first], np.append(reach[first[1:] - 1], reach[-1]) - shift[first], owner[first]


def _first_of_each(rank: np.ndarray, owner: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which rows are the earliest of their rank."""
    order = np.lexsort((start, owner, rank))
    first = np.zeros(len(rank), bool)
    first[order] = np.diff(rank[order], prepend=~rank[order][:1]) != 0
    return first


_RANKED = "core long, rank long, id long, start int, end int"


def _ranked(rank, owner, start, end, core=None, around=None) -> pa.RecordBatch:
    """Rows to be sorted by Spark.

    Rows that repeat an earlier one in the same batch need no sorting; they
    are joined to spans without a rank, each with a core of its own.  Without
    ``core`` the rank is in that column.
    """
    first = _first_of_each(rank, owner, start)
    s, e, o = merge_spans(start[~first], end[~first], owner[~first])
    own = mix(o.astype(np.uint64) << np.uint64(24) ^ s.astype(np.uint64))
    known = np.arange(first.sum() + len(s)) >= first.sum()
    ranks = np.zeros(len(known), np.int64)
    if core is not None:
        ranks[~known] = rank[first].view(np.int64)
    columns = [
        pa.array(np.concatenate(((rank if core is None else core)[first], own)).view(np.int64)),
        pa.array(ranks, mask=known), pa.array(np.concatenate((owner[first], o))),
        pa.array(np.concatenate((start[first], s)), pa.int32()), pa.array(np.concatenate((end[first], e)), pa.int32()),
    ]
    names = ["core", "rank", "id", "start", "end"]
    if around is not None:
        pairs = np.concatenate((around[first], np.zeros((len(s), REACHES), np.uint32))).view(np.int64)
        columns += [pa.array(pair) for pair in pairs.T]
        names += [f"around{i}" for i in range(REACHES // 2)]
    return pa.RecordBatch.from_arrays(columns, names)


def _span_arrays(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and ends of each row's spans (null: none)."""
    column = column.fill_null([])
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    start, end = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in column.flatten().flatten())
    for a, b in zip(np.append(0, ends[:-1]), ends, strict=True):
        yield start[a:b], end[a:b]


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        found, owners = [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            found.append(sample_positions(text.as_py() or b""))
            owners.append(np.full(len(found[-1][0]), key, np.int64))
        if found:
            core, rank, start, end, around = (np.concatenate(c) for c in zip(*found, strict=True))
            # Ranks are kept to 40 bits for the core; a chance meeting only costs a comparison.
            yield _ranked(rank, np.concatenate(owners), start, end, core >> np.uint64(24), around)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        ranks, owners, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for key, text, (start, end) in zip(batch.column(0).to_pylist(), batch.column(1), _span_arrays(batch.column(2)), strict=True):
            counts = end - start - LENGTH + 1
            at = np.arange(counts.sum()) + np.repeat(start - np.cumsum(counts) + counts, counts)
            ranks.append(RunningHash(text.as_py()).spans(at, at + LENGTH))
            starts.append(at)
            owners.append(np.full(len(at), key, np.int64))
        start = np.concatenate(starts)
        yield _ranked(np.concatenate(ranks), np.concatenate(owners), start, start + LENGTH)


def _whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The span widened to the characters that it cuts through."""
    while start > 0 and start < len(data) and data[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(data) and data[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def _remove(batches: Iterator[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        kept, removed = [], []
        for text, (start, end) in zip(batch.column(1), _span_arrays(batch.column(2)), strict=True):
            data, at, parts = text.as_py() or b"", 0, []
            start, end, _ = merge_spans(start, end)
            pairs = list(zip(start.tolist(), end.tolist(), strict=True))
            if whole_characters:
                pairs = [_whole_characters(data, s, e) for s, e in pairs]
            for s, e in pairs:
                parts.append(data[at:s])
                at = e
            kept.append(b"".join([*parts, data[at:]]))
            removed.append([{"start": s, "end": e} for s, e in pairs])
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, spans_type)], ["id", "kept", "removed"]
        )


def _by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


@for_each_row
def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """``key``, ``kept`` (binary) and ``removed`` (spans of bytes) for every document.

    A byte goes when some LENGTH bytes over it also start earlier: in a
    document with a smaller key, or further ahead in the same one.  Texts are
    compared as UTF-8 as they stand in the input, so a first occurrence always
    stays.  A null text counts as empty; texts shorter than LENGTH stay whole.
    Keys are integers; rows with equal keys stay apart.  With ``whole_characters`` a character that a
    cut goes through is removed too, so that ``kept`` is text again.
    """
    checkpoint_root(df.sparkSession)
    bound_batches(df.sparkSession)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))

    of_core = Window.partitionBy("core")
    in_order = of_core.orderBy("rank", "id", "start")
    # A window that two positions share holds one of the passages around their cores.
    pairs = [f"around{i}" for i in range(REACHES // 2)]
    passages = [half for pair in pairs for half in (F.col(pair).bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(pair, 32))]
    alike = [F.count("*").over(Window.partitionBy("core", "repeat", passage)) > 1 for passage in passages]
    ranked = (
        rows.mapInArrow(_sampled, _RANKED + "".join(f", {pair} long" for pair in pairs))
        .withColumn("several", F.min("rank").over(of_core) < F.max("rank").over(of_core))
        .withColumn("repeat", F.col("rank").isNull() | F.coalesce(F.lag("rank").over(in_order) == F.col("rank"), F.lit(False)))
        .where("repeat or several")
        .withColumn("alike", reduce(or_, alike))
        .where("repeat or alike").select("id", "start", "end", "repeat").transform(pin)
    )
    unsure = ranked.where("not repeat")
    left_over = rows.join(_by_document(unsure), "id").mapInArrow(_windows, _RANKED)
    by_rank = Window.partitionBy("core").orderBy("id", "start")
    windows = left_over.withColumn("place", F.row_number().over(by_rank)).where("rank is null or place > 1")
    repeats = ranked.where("repeat").select("id", "start", "end").unionByName(windows.select("id", "start", "end")).transform(pin)
    return (
        rows.join(_by_document(repeats), "id", "left")
        .mapInArrow(partial(_remove, whole_characters=whole_characters), "id long, kept binary, removed array<struct<start: long, end: long>>")
        .withColumnRenamed("id", key)
    )
