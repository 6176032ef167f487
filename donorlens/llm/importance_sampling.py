"""Choosing documents that read like a target set, by importance resampling.

Two generative models of hashed word n-grams are counted, one over the target
texts and one over all texts.  A document's importance weight is the ratio of
its probabilities under the two, and a sample without replacement in
proportion to the weights is the top k after adding seeded Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.hashing import RunningHash, mix
from donorlens.llm.pinning import pin
from donorlens.operators.ordering import global_rank
from donorlens.sources.storage import checkpoint_root

BUCKETS = 1 << 16
#: Added to every bucket's count in both models.
SMOOTHING = 0.5
#: Most texts that the target model is learnt from.
MOST_TARGETS = 500_000

#: Letters and digits (and bytes of longer characters) are 1, other visible bytes 2.
_KINDS = np.array([1 if chr(b).isalnum() or b > 127 else 0 if b <= 32 else 2 for b in range(256)], np.uint8)


def ngram_buckets(text: bytes | None) -> np.ndarray:
    """Buckets of the text's words, runs of symbols, and neighbouring pairs of them."""
    data = (text or b"").lower()
    kinds = _KINDS[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    if not len(edges):
        return np.empty(0, np.int64)
    start, end = edges[:-1], edges[1:]
    word = kinds[start] > 0
    single = RunningHash(data).spans(start[word], end[word])
    pair = mix(single[:-1] * np.uint64(3) + single[1:])
    return (np.concatenate((single, pair)) % np.uint64(BUCKETS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of the task's target texts and of all its texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for text, target in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            found = np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
            counts[1] += found
            if target:
                counts[0] += found
    bucket = np.flatnonzero(counts[1])
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (bucket, *counts[:, bucket])], ["bucket", "target", "every"])


def fit(df: DataFrame, targets: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of the two models for each bucket.

    All of ``df`` is counted as the raw text.  The target texts are those whose
    ``key`` is in ``targets``, or MOST_TARGETS of them, chosen by hash, if there are
    more: so many are enough for BUCKETS counts, and texts need not be moved to
    find them.  Without target texts every ratio is that of smoothing alone.
    """
    chosen = targets.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(MOST_TARGETS)
    df = df.select(key, text).join(F.broadcast(chosen.withColumn("is_target", F.lit(True))), key, "left")
    counts = (
        df.select(F.col(text).cast("binary"), "is_target")
        .mapInArrow(_count, "bucket long, target long, every long")
        .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("every").alias("every")).toPandas()
    )
    models = np.full((2, BUCKETS), SMOOTHING)
    models[:, counts["bucket"]] += counts[["target", "every"]].to_numpy().T
    return np.log(models[0] / models[0].sum()) - np.log(models[1] / models[1].sum())


def resample(df: DataFrame, ratios: np.ndarray, share: float, key: str = "doc_id", text: str = "text",
             seed: int = 42) -> DataFrame:
    """``key``, ``log_weight`` and ``selected`` for every document.

    ``share`` of all documents, rounded, are selected.  Empty and null texts
    have weight 1 (log 0).  Reruns with the same seed agree.
    """
    checkpoint_root(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(shared.value[ngram_buckets(text.as_py())].sum()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())], ["id", "log_weight"])

    weighed = df.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary")).mapInArrow(
        weigh, "id long, log_weight double"
    ).transform(pin)
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = weighed.withColumn("_noisy", F.col("log_weight") - F.log(-F.log(uniform)))
    ranked, total = global_rank(noisy, [F.desc("_noisy"), F.col("id")], "_place")
    return ranked.select(
        F.col("id").alias(key), "log_weight", (F.col("_place") < round(share * total)).alias("selected")
    )
