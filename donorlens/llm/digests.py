"""Fingerprints of texts from their least probable passages.

Every window of WINDOW bytes has an entropy; how rarely that entropy occurs in
the collection says how characteristic the window is.  The rarest window of
each stretch becomes a feature.  Windows also reach over both ends of a text,
so that short texts have as many for their length as long ones.  Features go into a chain of Bloom filters,
a new one when the last is full.  The more bits two chains share beyond
chance, the more text they have in common.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.hashing import RunningHash, mix

WINDOW, STRETCH = 16, 16
#: Texts have at least about so many stretches; those of short ones are shorter.
LEAST_STRETCHES = 4
FILTER_BITS, FEATURES, HASHES = 2048, 128, 5
LEVELS = 256
#: Windows below this entropy (bits a byte), such as rules and padding, say nothing.
LEAST_ENTROPY = 2.0

_TERMS = np.array([round(c * np.log2(c) * 1024) if c else 0 for c in range(WINDOW + 1)], np.int64)
_STEPS = np.diff(_TERMS, prepend=0)


def entropy_levels(data: bytes) -> np.ndarray:
    """Entropy of each window, as a level from 0 to LEVELS - 1.

    A step to the next window changes two byte counts; they follow from how
    often each byte recurs in the WINDOW - 1 bytes after and before it.
    """
    codes = np.frombuffer(data, np.uint8)
    if len(codes) < WINDOW:
        return np.empty(0, np.int64)
    after, before = np.ones(len(codes), np.uint8), np.ones(len(codes), np.uint8)
    for lag in range(1, WINDOW):
        same = (codes[:-lag] == codes[lag:]).view(np.uint8)
        after[:-lag] += same
        before[lag:] += same
    total = np.empty(len(codes) - WINDOW + 1, np.int64)
    total[0] = _TERMS[np.bincount(codes[:WINDOW])].sum()
    total[1:] = _STEPS[before[WINDOW:]] - _STEPS[after[: len(codes) - WINDOW]]
    np.cumsum(total, out=total)
    highest = int(_TERMS[WINDOW])
    return (highest - total) * (LEVELS - 1) // highest


def _with_margins(data: bytes) -> bytes:
    """``data`` with room for windows that hold only its first or last bytes."""
    margin = bytes(WINDOW - 1)
    return margin + data + margin if data else data


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts += np.bincount(entropy_levels(_with_margins(text.as_py() or b"")), minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], ["level", "n"])


def fit_rarity(df: DataFrame, text: str = "text") -> np.ndarray:
    """Order of the entropy levels, from 0 for the rarest in all texts of ``df``."""
    rows = (
        df.select(F.col(text).cast("binary")).mapInArrow(_count_levels, "level long, n long")
        .groupBy("level").agg(F.sum("n").alias("n")).collect()
    )
    counts = np.zeros(LEVELS, np.int64)
    for row in rows:
        counts[row["level"]] = row["n"]
    counts[: round(LEAST_ENTROPY / np.log2(WINDOW) * LEVELS)] = np.iinfo(np.int64).max
    order = np.empty(LEVELS, np.int64)
    order[np.argsort(counts, kind="stable")] = np.arange(LEVELS)
    return order


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    width = min(width, len(values))
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :])


def fingerprint(data: bytes, rarity: np.ndarray) -> np.ndarray:
    """The text's filters, one row of 64-bit words each; none for an empty text."""
    if not data:
        return np.empty((0, FILTER_BITS // 64), np.uint64)
    stretch = min(STRETCH, 1 + len(data) // LEAST_STRETCHES)
    data = _with_margins(data)
    rank = rarity[entropy_levels(data)].astype(np.uint64) << np.uint64(56)
    chosen = _sliding_min(rank | RunningHash(data).windows(WINDOW) >> np.uint64(8), stretch)
    features = mix(chosen[np.flatnonzero(np.diff(chosen, prepend=~chosen[:1]))])
    chain = np.arange(len(features)) // FEATURES
    bits = np.zeros((chain[-1] + 1, FILTER_BITS), np.uint8)
    for k in range(HASHES):
        bits[chain, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(bits, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shorter chain's bits found in the other, beyond chance (0 to 1)."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_b = np.bitwise_count(b).sum(1, dtype=np.int64)
    total = 0.0
    for row in a:
        ones = int(np.bitwise_count(row).sum())
        common = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        most, chance = np.minimum(ones, ones_b), ones * ones_b / FILTER_BITS
        floor = chance + 0.1 * (most - chance)
        total += float(np.clip((common - floor) / (most - floor), 0, 1).max())
    return total / len(a)


def as_string(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


#: Documents in a part, unless that makes more than MOST_PARTS of them.
PART_ROWS, MOST_PARTS = 4096, 2000


def _with_successor(df: DataFrame, key: str, text: str) -> DataFrame:
    """Rows in parts sorted by key; each part ends with the next one's first row.

    That row is marked ``guest``.  After the last part comes the first, so
    every document finds its successor inside its own part.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    ids = rows.select("id")
    parts = min(MOST_PARTS, max(1, ids.count() // PART_ROWS))
    cuts = sorted(set(ids.approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts))) if parts > 1 else []
    # Cuts are doubles, so they are compared as such on both sides.
    part = F.lit(0)
    if cuts:
        cut = F.array(*[F.lit(c) for c in cuts])
        part = F.size(F.filter(cut, lambda c: c <= F.col("id").cast("double")))
    first = {r["part"]: r["id"] for r in ids.withColumn("part", part).groupBy("part").agg(F.min("id").alias("id")).collect()}
    if not first:
        return rows.select("id", "text", F.lit(0).alias("part"), F.lit(False).alias("guest"))
    order = sorted(first)
    host = {first[p]: order[i - 1] for i, p in enumerate(order)}
    hosts = F.create_map(*[F.lit(x) for pair in host.items() for x in pair])
    own = F.struct(part.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(F.element_at(hosts, F.col("id")).alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("id").isin(list(host)), F.array(own, guest)).otherwise(F.array(own))
    dealt = rows.withColumn("place", F.explode(places)).select("id", "text", "place.*")
    return dealt.repartition("part").sortWithinPartitions("part", "guest", "id")


RESULT = (
    "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_edits(df: DataFrame, rarity: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited one, and compare.

    The edited text has its second half replaced by as many characters from
    the start of the next document by key; the first follows the last.  A null
    text counts as empty; empty texts have an empty fingerprint, alike to each
    other only.  Keys are distinct integers.
    """
    shared = df.sparkSession.sparkContext.broadcast(rarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found = []
            for key, value, part, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                value = value or ""
                now = (key, value, fingerprint(value.encode(), shared.value), part, guest)
                if before is not None and before[3] == part and not before[4]:
                    found.append(compared(before, now))
                before = now
            columns = list(zip(*found, strict=True)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64()]
            names = [x.split()[0] for x in RESULT.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def compared(this: tuple, following: tuple) -> tuple:
        value, half = this[1], len(this[1]) // 2
        edited = (value[: len(value) - half] + following[1][:half]).encode()
        prints = fingerprint(edited, shared.value)
        return (
            this[0], len(value), hashlib.sha256(edited).hexdigest(), as_string(this[2]), as_string(prints),
            likeness(this[2], prints), likeness(this[2], following[2]),
        )

    return _with_successor(df, key, text).mapInArrow(run, RESULT).withColumnRenamed("id", key)
