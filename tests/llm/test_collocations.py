import re
from collections import Counter

import numpy as np
import pytest

from donorlens.llm import collocations


def expected(rows: list[tuple], least: int, cover: int = 50, most: int = 2000) -> list[tuple]:
    """Phrases by plain counting in Python."""
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        n = sum(count for words, count in f.items() if len(words) == 1)
        candidates = {words: a for words, a in f.items() if len(words) > 1 and a >= least}
        scored = []
        for words, a in candidates.items():
            inside = lambda longer: any(longer[i : i + len(words)] == words for i in range(len(longer) - len(words) + 1))
            if any(len(other) > len(words) and inside(other) and 100 * b >= cover * a for other, b in candidates.items()):
                continue
            cuts = [(10**6 * a * a // (f[words[:k]] * f[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), f[words[:k]], f[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(result)


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up texts with few words, so that phrases repeat, among odd ones."""
    rng = np.random.default_rng(1)
    words = ["New", "york", "city", "a", "of", "the", "É", "x y", "naïve", "12"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]
    texts = ["".join(words[min(9, int(rng.exponential(2)))] + gaps[rng.integers(10)] for _ in range(rng.integers(0, 60))) for _ in range(400)]
    odd = [None, "", "  ", ".", "a", "New York", "x" * 3000, "of the " * 2000, "nul\x00 byte\x1c here"]
    return [(text, [None, "en", "fr", "und", ""][i % 5]) for i, text in enumerate([*texts, *odd, *texts[:40]])]


def check(spark, rows, least, **options):
    df = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(3)
    assert sorted(map(tuple, collocations.mine(df, least=least, **options).collect())) == expected(rows, least, **options)


def test_phrases_equal_plain_counting(spark, rows):
    check(spark, rows, 5)
    check(spark, rows, 10, most=7)


def test_ranges_that_cut_through_phrases_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_WORDS", 200)
    monkeypatch.setattr(collocations, "HOT_SHARE", 0.1)
    check(spark, rows, 5)


def test_automata_of_few_words_change_nothing(rows):
    texts = [text or "" for text, _ in rows]
    words = collocations.Words(texts, ["en"] * len(texts))
    paths = np.stack(collocations._paths(words.keys, words.pieces))
    distinct, weights = np.unique(paths, axis=1, return_counts=True)
    one = collocations.build(tuple(distinct), weights)
    assert all((a == b).all() for a, b in zip(collocations.expand(one), (*distinct, weights), strict=True))
    united, sums = collocations.unite([one, one])
    assert (np.stack(united) == distinct).all() and (sums == 2 * weights).all()


def test_no_texts(spark):
    assert collocations.mine(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_019, 3_000_000_021, 3_000_000_023
    df = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    score = df.select(collocations._score("a", df.l, df.r)).first()[0]
    assert score == 10**6 * a * a // (left * right)
