"""Similarity join of texts by the Jaccard similarity of their word shingles.

Candidates come from PartEnum signatures.  Sets are put into bands of similar
size.  In each band the shingle domain is split into partitions by hash, and
a signature is the content of one partition.  Two sets that are similar enough
differ in fewer partitions than either fills, so they share a signature, and
the smallest few signatures of each set are enough to find one.  Each set also
has a bitmap that says which buckets hold an odd number of its shingles.  Two
bitmaps differ in no more bits than the sets do in shingles, which rules out
most candidates; the others are compared exactly.

Groups of near copies share most signatures.  Comparing all members with each
other is avoided by comparing them with a few members first and joining those
that link; only members that stay apart are compared further.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from donorlens.llm.batches import bound_batches, in_parts
from donorlens.llm.components import connected_components
from donorlens.llm.hashing import mix, word_shingles
from donorlens.llm.joins import join_texts
from donorlens.llm.pinning import pin
from donorlens.llm.row_numbers import for_each_row
from donorlens.sources.storage import checkpoint_root

SHINGLE_WORDS = 5
#: Two sets link when 100 * |intersection| >= SIMILARITY * |union|.
SIMILARITY = 75
#: Members of a bucket that the others are compared with in the first pass,
#: and how many times as many each further pass takes.
FIRST_HUBS, MORE_HUBS = 128, 32
#: 64-bit words of the short bitmap by which pairs are ruled out as they are formed.
SKETCH_WORDS = 8
SAMPLE_TEXTS, MOST_COMMON = 16_384, 1_000_000
#: Signatures that a task sends on together, which bounds its memory.
SIGNATURES_TOGETHER = 100_000


def _largest_difference(n: int, most: int) -> int:
    """Most elements in which a set of ``n`` can differ from a similar one of up to ``most``."""
    other = min(most, 100 * n // SIMILARITY)
    return (100 - SIMILARITY) * (n + other) // (100 + SIMILARITY)


def _last_if(common: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that come after all others where ``common`` holds."""
    return hashes >> np.uint64(1) | common.astype(np.uint64) << np.uint64(63)


def signatures(shingles: np.ndarray, common: np.ndarray = np.empty(0, np.uint64)) -> np.ndarray:
    """PartEnum signatures of a set, given as sorted distinct hashes.

    Partitions that hold nothing but ``common`` shingles (sorted) are used
    last, so that passages shared by many texts bring few of them together.
    Any list serves, if all sets use the same.

    Bands hold sizes from 2**b up to, not including, 2**(b + 1).  A set that
    has similar ones in the next band gives signatures for that one too.
    """
    n = len(shingles)
    if not n:
        return shingles
    band = n.bit_length()
    is_common = np.zeros(n, bool)
    if len(common):
        is_common = common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    found = []
    for b in (band, band + 1):
        most = (1 << b) - 1
        if b > band and 100 * n < SIMILARITY * (1 << (b - 1)):
            break
        differ = _largest_difference(n, most)
        partitions = np.uint64(max(16, most // 3))
        place = shingles % partitions
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=partitions))
        # The content of each partition that holds anything, as one number.
        content = mix(np.add.reduceat(mix(shingles[order] + np.uint64(b)), first) ^ place[order][first])
        content = _last_if(np.logical_and.reduceat(is_common[order], first), content)
        if len(content) > differ:
            found.append(np.partition(content, differ)[: differ + 1])
        else:
            # Too few partitions hold anything to be sure of a common one with a
            # set like this one: add single shingles, of which similar sets share more.
            apart = n - -(-SIMILARITY * n // 100) + 1
            found += [content, np.partition(_last_if(is_common, mix(shingles ^ np.uint64(b))), apart - 1)[:apart]]
    return np.concatenate(found)


def odd_buckets(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of the buckets that hold an odd number of shingles, as 64-bit words.

    There are two to four buckets for each shingle, a power of two.
    """
    bits = max(64 * SKETCH_WORDS, 2 << len(shingles).bit_length())
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def _folded(bitmap: np.ndarray, words: int) -> np.ndarray:
    """The bitmap for fewer buckets."""
    return np.bitwise_xor.reduce(bitmap.reshape(-1, words), axis=0)


def _may_be_similar(a: bytes, size_a: int, b: bytes, size_b: int) -> bool:
    """False if the bitmaps alone show that the sets differ too much."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    words = min(len(x), len(y))
    differ = int(np.bitwise_count(_folded(x, words) ^ _folded(y, words)).sum())
    return (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (size_a + size_b)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sizes, keys, bitmaps, sketches = [], [], [], []
        for text in batch.column(1):
            shingles = word_shingles(text.as_py(), SHINGLE_WORDS)
            sizes.append(len(shingles))
            keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
            bitmap = odd_buckets(shingles)
            bitmaps.append(bitmap.tobytes())
            sketches.append(_folded(bitmap, SKETCH_WORDS).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bitmaps, pa.binary()),
             pa.array(sketches, pa.list_(pa.int64()))],
            ["id", "n_shingles", "set_key", "bitmap", "sketch"],
        )


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        keep = [_may_be_similar(*pair) for pair in zip(*(c.to_pylist() for c in batch.columns[2:]), strict=True)]
        mask = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([c.filter(mask) for c in batch.columns[:2]], ["src", "dst"])


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets = [word_shingles(text.as_py(), SHINGLE_WORDS) for text in batch.column(1)]
        found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["shingle", "n"])


def common_shingles(rows: DataFrame, total: int) -> np.ndarray:
    """Shingles of several texts in a sample of about SAMPLE_TEXTS, at most MOST_COMMON.

    They only decide which signatures are used first, not what is found.
    """
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(max(1, total // SAMPLE_TEXTS))) == 0)
    counts = sample.mapInArrow(_count_shingles, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    frequent = counts.where("n > 3").orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas()
    return np.sort(frequent["shingle"].to_numpy(np.int64).view(np.uint64))


def _sign(batches: Iterator[pa.RecordBatch], common: Broadcast) -> Iterator[pa.RecordBatch]:
    """Signatures of each set that the task has not seen before."""
    seen: set[bytes] = set()
    signs, ids, waiting = [], [], 0

    def gathered() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(signs).view(np.int64)), pa.array(np.concatenate(ids))], ["sign", "id"])

    for batch in in_parts(batches):
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            shingles = word_shingles(text.as_py(), SHINGLE_WORDS)
            name = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
            if name not in seen:
                seen.add(name)
                signs.append(signatures(shingles, common.value))
                ids.append(np.full(len(signs[-1]), key, np.int64))
                waiting += len(signs[-1])
            if waiting >= SIGNATURES_TOGETHER:
                yield gathered()
                signs, ids, waiting = [], [], 0
    if waiting:
        yield gathered()


def _shingle_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        sets = [word_shingles(text.as_py(), SHINGLE_WORDS).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingle sets are similar enough."""
    for batch in in_parts(batches):
        left, right, sets_l, sets_r = batch.columns
        keep = []
        for a, b in zip(sets_l, sets_r, strict=True):
            x, y = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            at = np.minimum(np.searchsorted(y, x), len(y) - 1)
            common = int((y[at] == x).sum())
            keep.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
        mask = pa.array(keep, pa.bool_())
        yield pa.RecordBatch.from_arrays([left.filter(mask), right.filter(mask)], ["src", "dst"])


@for_each_row
def link_documents(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest key reachable over links, the document's
    own included.  White space separates words and A-Z count as a-z; a text
    with fewer than five words is one shingle, and one without words links
    with nothing.  Keys are integers; rows with equal keys stay apart.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    bound_batches(spark)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    described = rows.mapInArrow(
        _describe, "id long, n_shingles long, set_key binary, bitmap binary, sketch array<long>"
    ).transform(pin)
    copies = (
        described.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    same = described.join(copies, "set_key").where("id > first").select(F.col("id").alias("src"), F.col("first").alias("dst"))

    common = spark.sparkContext.broadcast(common_shingles(rows, described.count()))
    shared = F.min("id").over(Window.partitionBy("sign")) < F.max("id").over(Window.partitionBy("sign"))
    buckets = (
        rows.mapInArrow(partial(_sign, common=common), "sign long, id long").withColumn("shared", shared).where("shared").drop("shared").transform(pin)
    )

    def with_both(pairs: DataFrame, table: DataFrame, *names: str) -> DataFrame:
        for end in ("src", "dst"):
            columns = [F.col(name).alias(f"{name}_{end}") for name in names]
            pairs = pairs.join(table.select(F.col("id").alias(end), *columns), end)
        return pairs.select("src", "dst", *(f"{name}_{end}" for end in ("src", "dst") for name in names))

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that link, each compared once."""
        left = with_both(pairs, described, "bitmap", "n_shingles").mapInArrow(_plausible, "src long, dst long").transform(pin)
        ids = left.select(F.explode(F.array("src", "dst")).alias("id")).distinct().transform(pin)
        sets = join_texts(rows, ids, "id", "left_semi", ids.count()).mapInArrow(_shingle_column, "id long, shingles binary").transform(pin)
        return with_both(left, sets, "shingles").mapInArrow(_similar, "src long, dst long").transform(pin)

    # Most members of a group link with the smallest id that they share a signature with.
    smallest = F.min("id").over(Window.partitionBy("sign"))
    first_pairs = (
        buckets.withColumn("src", smallest).groupBy(F.col("id").alias("dst")).agg(F.min("src").alias("src")).where("src < dst")
    )
    links = same.unionByName(linked(first_pairs))
    parts = connected_components(links, "src", "dst")
    sketches = described.select("id", F.col("n_shingles").alias("n"), *(F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)))
    differ = sum((F.bit_count(F.col(f"s{i}").bitwiseXOR(F.col(f"hub_s{i}"))) for i in range(SKETCH_WORDS)), F.lit(0))
    may_link = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (F.col("n") + F.col("hub_n"))
    hubs = FIRST_HUBS
    while True:
        # What matters in a bucket are documents of different components.
        open_ = (
            buckets.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
            .withColumn("apart", F.min("part").over(Window.partitionBy("sign")) < F.max("part").over(Window.partitionBy("sign")))
            .where("apart").drop("apart")
            .withColumn("place", F.row_number().over(Window.partitionBy("sign").orderBy("id")))
        ).transform(pin)
        if open_.isEmpty():
            break
        members = open_.join(sketches, "id")
        hub = members.where(F.col("place") <= hubs).select("sign", *(F.col(c).alias(f"hub_{c}") for c in members.columns if c != "sign"))
        pairs = (
            members.join(hub, "sign").where("part != hub_part and place > hub_place").where(may_link)
            .select(F.col("hub_id").alias("src"), F.col("id").alias("dst")).distinct()
        )
        found = linked(pairs)
        if not found.isEmpty():
            links = links.unionByName(found)
            parts = connected_components(links, "src", "dst")
        # Hubs have now met every other member of their buckets.
        buckets = open_.where(F.col("place") > hubs).select("sign", "id")
        hubs *= MORE_HUBS
    return (
        described.select("id", "n_shingles").join(parts, "id", "left")
        .select(F.col("id").alias(key), "n_shingles", F.coalesce("part", "id").alias("component_id"))
    )
