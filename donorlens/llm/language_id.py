"""Language identification with bit-sliced Bloom filters.

Training counts each language's byte n-grams and keeps those typical of it.
They go into one table of bitmasks: an n-gram sets its language's bit in a few
hashed slots, so the AND of those slots names every language that has the
n-gram.  A text's language is the one whose n-grams fill the largest share of
the text, after taking off the share that false positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.hashing import mix

UNDETERMINED = "und"
#: An n-gram belongs to a language from this share of the language's n-grams on ...
LEAST_SHARE = 2e-5
#: ... unless it is this many times as common in another language.
RIVAL_FACTOR = 4.0
SLOTS, HASHES = 1 << 20, 3

#: Everything but ASCII letters and bytes of longer characters becomes a space.
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def _ngrams(text: str) -> np.ndarray:
    """Codes of the lower-cased text's 4-byte windows, with a space at each end."""
    data = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8)
    if len(data) < 4:
        data = np.concatenate((data, np.full(4 - len(data), 32, np.uint8)))
    pairs = data[:-1].astype(np.uint32) << np.uint32(8) | data[1:]
    grams = pairs[:-2] << np.uint32(16) | pairs[2:]
    return grams[(pairs[:-2] != 0x2020) & (pairs[2:] != 0x2020)]


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    for k in range(HASHES):
        yield (h >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)


@dataclass
class LanguageModel:
    """Bitmask table; bit ``i`` of word ``w`` stands for ``languages[64 * w + i]``."""

    languages: list[str]
    masks: np.ndarray  # (words, SLOTS) uint64
    false_positives: np.ndarray  # by language

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """How many of ``grams`` each language has."""
        counts = []
        for first, masks in zip(range(0, len(self.languages), 64), self.masks, strict=True):
            found = np.full(len(grams), ~np.uint64(0))
            for slots in _slots(grams):
                found &= masks[slots]
            values, times = np.unique(found, return_counts=True)
            for bit in range(min(64, len(self.languages) - first)):
                counts.append(times[(values >> np.uint64(bit)) & np.uint64(1) == 1].sum())
        return np.array(counts, float)

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = _ngrams(text)
        rate = self.hits(grams) / max(1, len(grams))
        rate = np.clip((rate - self.false_positives) / (1 - self.false_positives), 0, 1)
        best = int(rate.argmax())
        return self.languages[best], float(rate[best])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language of each few million n-grams."""
    waiting: dict[str, list[np.ndarray]] = {}
    size = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, parts in waiting.items():
            grams, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"],
            )
        waiting.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            grams = _ngrams(text.as_py())
            waiting.setdefault(lang, []).append(grams)
            size += len(grams)
            if size > 4_000_000:
                yield from counted()
                size = 0
    yield from counted()


def train(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn the languages of ``labelled`` from all its texts.

    Rows with a null text or language are passed over; without any others the
    model knows no language and every prediction is ``und``.  The driver gets
    at most ``1 / LEAST_SHARE`` n-grams for each language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = (
        rows.mapInArrow(_count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    typical = (
        counts.join(F.broadcast(totals), "lang")
        .select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
        .where(F.col("share") >= LEAST_SHARE)
        .toPandas()
    )
    languages = sorted(typical["lang"].unique())
    highest = typical.groupby("gram")["share"].transform("max")
    typical = typical[typical["share"] * RIVAL_FACTOR >= highest]
    masks = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    false_positives = np.zeros(len(languages))
    for i, name in enumerate(languages):
        grams = typical["gram"][typical["lang"] == name].to_numpy(np.uint64)
        bit = np.uint64(1) << np.uint64(i % 64)
        for slots in _slots(grams):
            masks[i // 64, slots] |= bit
        false_positives[i] = ((masks[i // 64] & bit) != 0).mean() ** HASHES
    return LanguageModel(languages, masks, false_positives)


def identify(df: DataFrame, model: LanguageModel, text: str = "text",
             prediction: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each whole text's language and score, the share of its n-grams that
    the language explains (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.  Input
    columns named like the new ones are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    work = df.drop(prediction, score)
    schema = work.withColumns({prediction: F.lit(""), score: F.lit(0.0)}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(value.as_py()) for value in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x for x, _ in found], pa.string()),
                 pa.array([x for _, x in found], pa.float64())],
                [*batch.schema.names, prediction, score],
            )

    return work.mapInArrow(run, schema)
