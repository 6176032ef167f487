import random
import re

import numpy as np
import pytest

from donorlens.llm import jaccard_join, joins
from donorlens.llm.components import connected_components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Sizes and components from comparing all pairs."""
    sets = {i: shingle_set(t) for i, t in texts.items()}
    part = {i: i for i in texts}

    def root(i):
        while part[i] != i:
            i = part[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                part[y] = x
    return {i: (len(sets[i]), root(i)) for i in texts}


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: chains of edits, shared passages, copies and odd texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    passage = [word() for _ in range(30)]
    found = {}
    for _ in range(40):
        words = [word() for _ in range(rng.randint(1, 120))]
        if rng.random() < 0.4:
            words[5:5] = passage
        for _ in range(rng.randint(1, 8)):
            found[len(found)] = " ".join(words)
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.3:
                words += [word() for _ in range(len(words) // 6)]
    for odd in (None, "", " \n", "one", "ONE", "one two three four", "One  two\tthree\nfour", "é É", "x " * 500, "x " * 90):
        found[len(found)] = odd
    return found


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_components_equal_brute_force(spark, texts, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_documents(df).collect()}
    assert found == brute_force(texts)


def test_similar_sets_share_a_signature():
    """Random pairs just above the threshold, of all sizes and differences in size."""
    rng = np.random.default_rng(5)
    for _ in range(4000):
        union = int(rng.integers(1, 300))
        common = -(-75 * union // 100)
        left = int(rng.integers(0, union - common + 1))
        items = rng.integers(0, 2**63, union).astype(np.uint64)
        a, b = items[: common + left], np.concatenate((items[:common], items[common + left :]))
        a, b = np.unique(a), np.unique(b)
        for common in (np.empty(0, np.uint64), np.sort(items[::3]), np.sort(items)):
            assert np.intersect1d(jaccard_join.signatures(a, common), jaccard_join.signatures(b, common)).size
        bitmaps = [x for s in (a, b) for x in (jaccard_join.odd_buckets(s).tobytes(), len(s))]
        assert jaccard_join._may_be_similar(*bitmaps)


def test_members_apart_within_a_large_group(spark):
    """Made-up edits of one text: most link, some lie just outside."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(60)]
    texts = {}
    for i in range(300):
        words = list(original)
        for _ in range(rng.choice((0, 1, 1, 2, 2, 3, 4, 5))):
            words[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    expected = brute_force(texts)
    assert len({part for _, part in expected.values()}) > 20
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.link_documents(df).collect()} == expected


def test_empty_table(spark):
    assert jaccard_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r["id"]: r["part"] for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_the_choice_of_common_shingles_does_not_change_the_links(spark, texts, monkeypatch, share):
    every = np.unique(np.concatenate([jaccard_join.word_shingles((t or "").encode(), 5) for t in texts.values()]))
    common = np.sort(np.random.default_rng(1).permutation(every)[: int(share * len(every))])
    monkeypatch.setattr(jaccard_join, "common_shingles", lambda rows, total: common)
    found = jaccard_join.link_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(texts)
