"""Mining of phrases whose words occur together more often than apart.

Every task counts the word sequences in its texts.  Sorted, they are the paths
of an acyclic automaton: each begins with the words that it shares with the one
before, and weights at the ends say how often it occurs.  The sorted paths of
all texts are cut into ranges, each task's automaton along with them, and the
automata of one range are united by adding up their weights.  The weight of a
shorter phrase is the sum over all paths that begin with it.  Frequent phrases
are then composed with the table of their parts' counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.chunk_ids import slices
from donorlens.llm.hashing import RunningHash, mix
from donorlens.llm.pinning import pin
from donorlens.sources.storage import checkpoint_root

UNKNOWN = "und"
#: Characters of the texts that are hashed together.
TOGETHER = 1_000_000
#: Word positions that one automaton is built from, and the bits for its distinct words.
SHARD_WORDS, WORD_BITS = 1 << 20, 21
#: Word positions of all texts in one range, about.
RANGE_WORDS = 1 << 21
#: Texts, about, from which the bounds of ranges are taken.
SAMPLE_TEXTS = 16_384
#: Parts with more than this share of all counts are sent to every task.
HOT_SHARE = 1 / 65_536
#: Groups that each language's phrases are ranked in first.
RANK_GROUPS = 256

_KINDS = np.zeros(256, np.uint8)
_KINDS[[9, 32]] = 1
_KINDS[[*b".,;:!?", *range(10, 14)]] = 2


def _language_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Words:
    """The words of some texts in order; ``keys`` tell words and languages apart."""

    def __init__(self, texts: list[str], langs: list[str]):
        self.data = b"\n".join(text.encode() for text in texts).lower() + b"\n"
        kinds = _KINDS[np.frombuffer(self.data, np.uint8)]
        edges = np.flatnonzero(np.diff(kinds == 0, prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kinds == 2)[self.start]
        lengths = np.array([len(text.encode()) + 1 for text in texts])
        self.text = np.searchsorted(np.cumsum(lengths), self.start, side="right")
        hashes = np.array([_language_hash(lang) for lang in langs], np.uint64)
        # Keys are above 0, which stands for the end of a path.
        self.keys = np.maximum(mix(RunningHash(self.data).spans(self.start, self.end) + hashes[self.text]), np.uint64(1))


def _words(batches: Iterator[pa.RecordBatch], together: int = TOGETHER) -> Iterator[tuple[Words, list[str]]]:
    for part, texts in slices(batches, 1, together):
        langs = [UNKNOWN if lang is None else lang for lang in part.column(0).to_pylist()]
        yield Words(texts, langs), langs


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each word, and of all words of each language (with a null text)."""
    for words, langs in _words(batches):
        keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
        texts = [words.data[s:e].decode() for s, e in zip(words.start[first].tolist(), words.end[first].tolist(), strict=True)]
        named = [langs[i] for i in words.text[first].tolist()]
        totals: dict[str, int] = {}
        for lang, size in zip(langs, np.bincount(words.text, minlength=len(langs)).tolist(), strict=True):
            totals[lang] = totals.get(lang, 0) + size
        yield pa.RecordBatch.from_arrays(
            [pa.array([*keys.view(np.int64).tolist(), *[0] * len(totals)]), pa.array([*named, *totals], pa.string()),
             pa.array([*texts, *[None] * len(totals)], pa.string()), pa.array([*n.tolist(), *totals.values()])],
            ["key", "lang", "word", "n"])


def _paths(keys: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word and the two after it in its piece (0: none)."""
    second, third = np.zeros_like(keys), np.zeros_like(keys)
    second[:-1] = np.where(pieces[1:] == pieces[:-1], keys[1:], 0)
    third[:-2] = np.where(pieces[2:] == pieces[:-2], keys[2:], 0)
    return keys, second, third


def _place(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """A number that rises with the order of paths, below 2**63."""
    shift = np.uint64
    return ((first >> shift(40) << shift(39)) | (second >> shift(44) << shift(19)) | (third >> shift(45))).astype(np.int64)


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, _ in _words(batches):
        yield pa.RecordBatch.from_arrays([pa.array(_place(*_paths(words.keys, words.pieces))[::16])], ["place"])


#: An automaton: its words; and for each depth the words on its arcs, as places
#: among them, with the number of arcs that follow each (at the end: its weight).
AUTOMATON = "words array<long>, " + ", ".join(f"arcs{d} array<int>, next{d} array<int>" for d in (1, 2, 3))


def build(paths: tuple[np.ndarray, ...], weights: np.ndarray) -> list[np.ndarray]:
    """The columns of ``AUTOMATON`` for distinct sorted paths."""
    words, ids = np.unique(np.concatenate(paths), return_inverse=True)
    first, second, third = np.split(ids.astype(np.int32), 3)
    new1 = np.diff(first, prepend=-1) != 0
    new2 = new1 | (np.diff(second, prepend=-1) != 0)
    at2 = np.flatnonzero(new2)
    at1 = np.flatnonzero(new1[at2])
    return [
        words.view(np.int64), first[new1], np.diff(at1, append=len(at2)), second[new2], np.diff(at2, append=len(first)), third, weights,
    ]


def expand(automaton: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """All paths of an automaton, and their weights."""
    words, arcs1, next1, arcs2, next2, arcs3, weights = automaton
    words = words.view(np.uint64)
    return words[np.repeat(np.repeat(arcs1, next1), next2)], words[np.repeat(arcs2, next2)], words[arcs3], weights


def _shards(batches: Iterator[pa.RecordBatch], bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Automata of the task's texts, cut at the bounds of ranges."""
    kinds = [pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 6]
    names = ["range", *(column.split()[0] for column in AUTOMATON.split(", "))]
    bits, mask = np.uint64(WORD_BITS), np.uint64((1 << WORD_BITS) - 1)

    def built(keys: np.ndarray, pieces: np.ndarray, starts: int) -> Iterator[pa.RecordBatch]:
        """Automata of the paths from the first ``starts`` words."""
        words, ids = np.unique(np.append(keys, np.uint64(0)), return_inverse=True)
        if len(words) > mask:
            half = starts // 2
            yield from built(keys[: half + 2], pieces[: half + 2], half)
            yield from built(keys[half:], pieces[half:], starts - half)
            return
        first, second, third = (path[:starts] for path in _paths(ids[:-1].astype(np.uint64), pieces))
        paths, weights = np.unique(first << bits << bits | second << bits | third, return_counts=True)
        paths = words[paths >> bits >> bits], words[paths >> bits & mask], words[paths & mask]
        ranges = np.searchsorted(bounds, _place(*paths), side="right")
        for s, e in pairwise(np.flatnonzero(np.diff(ranges, prepend=-1, append=-1)).tolist()):
            columns = build(tuple(path[s:e] for path in paths), weights[s:e])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges[s : s + 1], pa.int64()), *(pa.array([c], kind) for c, kind in zip(columns, kinds, strict=True))], names)

    waiting, size, pieces = [], 0, 0
    for words, _ in _words(batches):
        waiting.append((words.keys, words.pieces + pieces))
        pieces += len(words.data)
        size += len(words.keys)
        if size >= SHARD_WORDS:
            yield from built(*(np.concatenate(c) for c in zip(*waiting, strict=True)), size)
            waiting, size = [], 0
    if size:
        yield from built(*(np.concatenate(c) for c in zip(*waiting, strict=True)), size)


def unite(automata: list[list[np.ndarray]]) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """All distinct paths of the automata in order, with their weights added up."""
    *paths, weights = (np.concatenate(c) for c in zip(*map(expand, automata), strict=True))
    words = np.unique(np.concatenate([automaton[0].view(np.uint64) for automaton in automata]))
    first, second, third = (np.searchsorted(words, path) for path in paths)
    start = first * len(words) + second
    order = np.lexsort((third, start))
    start, third = start[order], third[order]
    new = np.flatnonzero((np.diff(start, prepend=-1) != 0) | (np.diff(third, prepend=-1) != 0))
    return tuple(path[order[new]] for path in paths), np.add.reduceat(weights[order].astype(np.int64), new)


def _frequent(group: pa.Table, bounds: np.ndarray, least: int) -> pa.Table:
    """Phrases of a range with at least ``least`` occurrences, or that other ranges may have too."""
    columns = [[row.values.to_numpy(zero_copy_only=False) for row in group[c.split()[0]]] for c in AUTOMATON.split(", ")]
    (first, second, third), weights = unite(list(zip(*columns, strict=True)))
    zero, last = np.zeros(1, np.uint64), ~np.zeros(1, np.uint64)
    new = np.flatnonzero((np.diff(first, prepend=zero) != 0) | (np.diff(second, prepend=zero) != 0))
    pairs = first[new], second[new], np.zeros(len(new), np.uint64), np.add.reduceat(weights, new)
    inside = np.searchsorted(bounds, _place(*pairs[:2], zero), side="right") == np.searchsorted(bounds, _place(*pairs[:2], last), side="right")
    found = []
    for (*path, n), keep in ((pairs, (pairs[3] >= least) | ~inside), ((first, second, third, weights), (weights >= least) & (third > 0))):
        keep &= path[1] > 0
        found.append([*(p[keep].view(np.int64) for p in path), n[keep]])
    return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], names=["w1", "w2", "w3", "n"])


def count_phrases(rows: DataFrame, positions: int, least: int) -> DataFrame:
    """``w1``, ``w2``, ``w3`` (0: none) and ``n`` of phrases in ``rows`` (lang, text) with ``n >= least``."""
    ranges = positions // RANGE_WORDS + 1
    texts = rows.count()
    sample = rows.sample(min(1.0, SAMPLE_TEXTS / max(1, texts)), seed=0).mapInArrow(_sample, "place long")
    shares = [i / ranges for i in range(1, ranges)]
    # The bounds decide which task counts a phrase, not what is found.
    found = sample.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] if shares else None
    bounds = np.unique(np.array(found or [], np.int64))
    automata = rows.mapInArrow(lambda batches: _shards(batches, bounds), f"range long, {AUTOMATON}")
    counted = automata.groupBy("range").applyInArrow(lambda group: _frequent(group, bounds, least), "w1 long, w2 long, w3 long, n long")
    return counted.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _score(a: str, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) with exact products."""
    wide = [F.col(a).cast("decimal(15,0)"), left.cast("decimal(15,0)"), right.cast("decimal(15,0)")]
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide[0] * wide[0], wide[1] * wide[2])


def _with_parts(phrases: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Compose phrases with the counts of their parts: words ``n1``.. and pairs ``n12``, ``n23``."""
    pair = lambda one, two: F.xxhash64(one, two)
    known = words.where("key != 0").unionByName(
        phrases.where("w3 = 0").select(pair("w1", "w2").alias("key"), "n"), allowMissingColumns=True
    ).withColumnRenamed("n", "known").transform(pin)
    part = lambda name, key: F.struct(F.lit(name).alias("part"), key.alias("key"))
    two = [part("1", F.col("w1")), part("2", F.col("w2"))]
    three = [*two, part("3", F.col("w3")), part("12", pair("w1", "w2")), part("23", pair("w2", "w3"))]
    parts = phrases.select("*", F.explode(F.when(F.col("w3") == 0, F.array(*two)).otherwise(F.array(*three))).alias("p")).select("w1", "w2", "w3", "n", "p.*")
    # Fewer than 3 / HOT_SHARE parts are this common; the others are in few phrases each.
    hot = F.col("known") > HOT_SHARE * total
    marked = parts.join(F.broadcast(known.where(hot)), "key", "left")
    rest = marked.where("known is null").select(parts.columns).join(known.where(~hot), "key")
    found = marked.where("known is not null").unionByName(rest)
    of = lambda name, column: F.max(F.when(F.col("part") == name, F.col(column)))
    return found.groupBy("w1", "w2", "w3", "n").agg(
        of("1", "lang").alias("lang"), *(of(p, "known").alias(f"n{p}") for p in ("1", "2", "3", "12", "23")), *(of(p, "word").alias(f"t{p}") for p in "123")
    )


def mine(df: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, cover: int = 50, most: int = 2000) -> DataFrame:
    """Each language's ``most`` best phrases of two or three words.

    White space separates words, and ``.,;:!?`` and line ends separate pieces,
    which phrases do not cross; A-Z count as a-z.  A phrase occurs ``a >= least``
    times and has the score floor(1000000 * a * a / (l * r)) for the cut into two
    parts, with ``l`` and ``r`` occurrences, where it is lowest (ties: the first
    such cut).  A phrase inside a longer one that has at least ``cover`` percent of its
    occurrences is left out.  Returns ``lang`` (null: ``und``), ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  A null text counts as empty; repeated rows count repeatedly.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    words = (
        rows.mapInArrow(_count_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least).transform(pin)
    )
    sizes = words.where("key = 0").select("lang", F.col("n").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    phrases = count_phrases(rows, total, least).transform(pin)
    judged = _with_parts(phrases, words, total).withColumnRenamed("n", "a")
    whole = F.col("w3") == 0
    early, late = _score("a", F.col("n1"), F.when(whole, F.col("n2")).otherwise(F.col("n23"))), _score("a", F.col("n12"), F.col("n3"))
    cut_late = ~whole & (late < early)
    longer = (
        phrases.where("w3 != 0").select(F.explode(F.array(F.struct("w1", "w2", "n"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n"))).alias("p"))
        .groupBy("p.w1", "p.w2").agg(F.max("p.n").alias("longer")).withColumn("w3", F.lit(0).cast("long"))
    )
    scored = judged.join(longer, ["w1", "w2", "w3"], "left").where(F.coalesce(100 * F.col("longer") < cover * F.col("a"), F.lit(True))).select(
        "lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a",
        F.when(cut_late, F.col("n12")).otherwise(F.col("n1")).alias("l"),
        F.when(cut_late, F.col("n3")).when(whole, F.col("n2")).otherwise(F.col("n23")).alias("r"),
        F.when(cut_late, late).otherwise(early).alias("score"),
    )
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most)
    return best.join(F.broadcast(sizes), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("size").alias("n"), "score")
