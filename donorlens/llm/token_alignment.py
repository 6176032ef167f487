"""Alignment of the tokens that two tokenizers make of the same texts.

Both token lists are known by the byte offsets at which tokens end.  Where the
ends agree token by token, lists run along a diagonal: probes of doubling
length compare them at the present shift and jump the whole stretch at once.
Only where they disagree are tokens walked through singly, until both sides end
together again at a new shift.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.batches import in_parts
from donorlens.llm.chunk_ids import ChunkIds, Remembered, byte_level_ids, chunks_after_space, piece_ids, slices
from donorlens.llm.pinning import pin
from donorlens.sources.storage import checkpoint_root

#: Most kinds of links whose counts are sent to every task; the others are joined.
KNOWN_LINKS = 1 << 20
#: Characters of the texts that are aligned together, and of the chunks that are remembered.
TOGETHER, MOST_REMEMBERED = 1_000_000, 4_000_000
_OF_B = np.uint32(1 << 31)


def align_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of the offsets that both have.

    Both lists rise and end with the same offset.
    """
    first_a, first_b, lengths = [], [], []
    i, j, n = 0, 0, len(a)
    while i < n:
        end_a, end_b = a[i], b[j]
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = a[i]
            else:
                j += 1
                end_b = b[j]
        run, step = 1, 1
        while i + run < n and a[i + run : i + run + step] == b[j + run : j + run + step]:
            run += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i + run : i + run + step] == b[j + run : j + run + step]:
                run += step
        run = min(run, n - i)  # the last probe may have reached over the end
        first_a.append(i)
        first_b.append(j)
        lengths.append(run)
        i += run
        j += run
    lengths = np.array(lengths, np.int64)
    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return tuple(np.repeat(np.array(first, np.int64), lengths) + inside for first in (first_a, first_b))


def overlaps(closes_a: np.ndarray, closes_b: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, in order.

    ``a`` and ``b`` are the offsets at which tokens end; ``closes_*`` mark those
    that both have.  Each end but a shared one starts one more pair.
    """
    ends = np.concatenate((a, b[~closes_b]))
    order = np.argsort(ends, kind="stable")
    from_a = order < len(a)
    # At a shared end both sides move on.
    moves_b = ~from_a
    moves_b[from_a] = closes_a
    return np.cumsum(from_a) - from_a, np.cumsum(moves_b) - moves_b


def _numbers(size: int, last: str) -> np.ndarray:
    """Decimal numbers below ``size``, each with a comma and each with ``last``."""
    return np.array([[f"{i},", f"{i}{last}"] for i in range(size)], f"S{len(str(size)) + 1}")


class Aligner:
    """Aligns the tokens of two ``ChunkIds``."""

    def __init__(self, a: ChunkIds, b: ChunkIds):
        self.sides = a, b
        self.chunks = Remembered(self._of_chunks, MOST_REMEMBERED)
        self.altered: set[str] = set()
        self.written = _numbers(len(a.entries), "|"), _numbers(len(b.entries), ";")

    def _of_chunks(self, new: set[str]) -> dict[str, bytes]:
        """Both sides' ids of each chunk in a row, those of b with the highest bit set."""
        (a, altered_a), (b, altered_b) = (side.of_chunks(new) for side in self.sides)
        self.altered |= altered_a | altered_b
        return {chunk: a[chunk] + (np.frombuffer(b[chunk], "<u4") | _OF_B).tobytes() for chunk in new}

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of all texts in a row, and where each text's end."""
        cuts = [chunks_after_space(text) if text else [] for text in texts]
        self.chunks.learn(cuts)
        if self.altered:
            cuts = [cut if self.altered.isdisjoint(cut) else [] for cut in cuts]
        packed = [b"".join(map(self.chunks.known.__getitem__, cut)) for cut in cuts]
        ends = np.cumsum([len(text) // 4 for text in packed])
        ids = np.frombuffer(b"".join(packed), "<u4")
        of_b = ids >= _OF_B
        ends_b = np.append(0, np.cumsum(of_b))[ends]
        return [ids[~of_b].astype(np.int64), (ids[of_b] & ~_OF_B).astype(np.int64)], [ends - ends_b, ends_b]

    def __call__(self, texts: list[str]) -> list[pa.Array]:
        """``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` of each text."""
        (a, b), (last_a, last_b) = self._tokens(texts)
        # Texts follow each other without a gap, so that one pass aligns them all.
        offsets = [np.cumsum(side.lengths[ids]) for side, ids in zip(self.sides, (a, b), strict=True)]
        end_a, end_b = align_ends(*(side.tolist() for side in offsets))
        groups = np.searchsorted(end_a, last_a)

        closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
        closes_a[end_a] = closes_b[end_b] = True
        # Each group is written with the tokens of b after those of a.
        before, after = np.append(0, end_b + 1), np.append(end_a + 1, len(a))
        place_a = np.arange(len(a)) + before[np.cumsum(closes_a) - closes_a]
        place_b = np.arange(len(b)) + after[np.cumsum(closes_b) - closes_b]
        text = np.empty(len(a) + len(b), max(w.dtype for w in self.written))
        text[place_a], text[place_b] = self.written[0][a, closes_a.view(np.int8)], self.written[1][b, closes_b.view(np.int8)]
        sizes = np.cumsum(np.append(0, np.char.str_len(text)))
        text, cuts = text.tobytes().replace(b"\0", b"").decode(), np.append(0, sizes[last_a + last_b]).tolist()

        link_a, link_b = overlaps(closes_a, closes_b, *offsets)
        links = (a[link_a] << 32 | b[link_b]).tobytes()
        parts = np.append(0, 8 * np.searchsorted(link_a, last_a)).tolist()
        counts = [np.diff(ends, prepend=0) for ends in (last_a, last_b, groups)]
        return [
            *map(pa.array, counts),
            pa.array([text[s : max(s, e - 1)] for s, e in pairwise(cuts)], pa.string()),
            pa.array([links[s:e] for s, e in pairwise(parts)], pa.binary()),
        ]


#: One for each worker process, so that it lasts from task to task.
_aligners: dict[int, Aligner] = {}


def align_texts(df: DataFrame, byte_level: str, pieces: str, text: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers over each text with a space before it.

    ``byte_level`` (a) is the path of a byte-level tokenizer's JSON file and
    ``pieces`` (b) that of a ``sentencepiece`` model, where the program starts.
    ``text`` gives way to ``n_a``, ``n_b`` and ``n_groups``; ``groups``, the ids
    of each smallest stretch that both sides cut out, as ``a1,a2|b1;a3|b2,b3``;
    and ``links``, all pairs of tokens that share bytes, as packed int64 (a's id
    times 2**32 plus b's).  Input columns with these names are replaced.  A text
    that is null or empty, or that a tokenizer changes, has no tokens.
    """
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = a.read(), b.read()
    name, shared = hash(files), df.sparkSession.sparkContext.broadcast(files)
    made = ("n_a long", "n_b long", "n_groups long", "groups string", "links binary")
    rows = df.select(text, *(F.col(f"`{c}`") for c in df.columns if c not in {text, *(m.split()[0] for m in made)}))
    schema = rows.drop(text).schema
    for column in made:
        schema.add(*column.split())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _aligners:
            _aligners.clear()
            _aligners[name] = Aligner(byte_level_ids(shared.value[0]), piece_ids(shared.value[1]))
        for part, texts in slices(batches, 0, TOGETHER):
            yield pa.RecordBatch.from_arrays([*part.columns[1:], *_aligners[name](texts)], schema.names)

    return rows.mapInArrow(align, schema)


def _links(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(_links(batch.column(0)), return_counts=True))), ["link", "n"])


def score_links(aligned: DataFrame, key: str) -> DataFrame:
    """How common each row's links are in the whole table.

    Returns ``key``, ``n_links``, ``count_sum`` (how often each link's pair of
    ids is linked anywhere, summed over the row's links) and ``n_best`` (links
    that are the most common one of their b token).  ``aligned`` comes from
    ``align_texts`` and is read several times, so it should be stored; ``key``
    is a distinct integer from 0.
    """
    checkpoint_root(aligned.sparkSession)
    counts = aligned.select("links").mapInArrow(_count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).transform(pin)
    total = counts.agg(F.sum("n")).first()[0] or 0
    # One row for each entry of b's vocabulary.
    b_id = F.col("link").bitwiseAND(0xFFFFFFFF)
    best = counts.groupBy(b_id.alias("b")).agg(F.max("n").alias("most"))
    judged = counts.join(F.broadcast(best), b_id == F.col("b")).select("link", "n", (F.col("n") == F.col("most")).alias("is_best"))
    # No more than KNOWN_LINKS kinds can have this share of all links.
    frequent = judged.where(F.col("n") * KNOWN_LINKS >= total).orderBy("link").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in frequent))
    schema = "key long, link long, times long, n_links long, count_sum long, n_best long"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, n, is_best = shared.value
        for batch in in_parts(batches):
            keys, links = batch.column(0).to_numpy(), _links(batch.column(1))
            sizes = np.array([len(value) // 8 for value in batch.column(1).to_pylist()])
            at = np.minimum(np.searchsorted(kinds, links), max(0, len(kinds) - 1))
            known = kinds[at] == links if len(kinds) else np.zeros(len(links), bool)
            ends = np.append(0, np.cumsum(sizes))
            sums = []
            for values in (n, is_best):
                so_far = np.zeros(len(links) + 1, np.int64)
                np.cumsum(np.where(known, values[at], 0) if len(kinds) else 0 * links, out=so_far[1:])
                sums.append(np.diff(so_far[ends]))
            # A row's sums travel with a link that no join finds.
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, -1 - keys, 0 * keys, sizes, *sums)], names)
            rare, zero = links[~known], np.zeros((~known).sum(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.repeat(keys, sizes)[~known], rare, zero + 1, zero, zero, zero)], names)

    names = [column.split()[0] for column in schema.split(", ")]
    rare = judged.where(F.col("n") * KNOWN_LINKS < total)
    found = aligned.select(F.col(key).cast("long"), "links").mapInArrow(look_up, schema)
    return (
        found.join(rare, "link", "left").groupBy("key").agg(
            F.sum("n_links").alias("n_links"),
            F.sum(F.col("count_sum") + F.coalesce(F.col("times") * F.col("n"), F.lit(0))).alias("count_sum"),
            F.sum(F.col("n_best") + F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
        ).withColumnRenamed("key", key)
    )
