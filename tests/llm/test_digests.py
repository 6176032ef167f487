import math
import random
from collections import Counter

import numpy as np
import pytest

from donorlens.llm import digests


def test_entropy_levels_equal_the_definition():
    data = "".join(random.Random(1).choices("aaabbc defgh\n", k=400)).encode() + b"-" * 70
    for i, level in enumerate(digests.entropy_levels(data)):
        window = data[i : i + digests.WINDOW]
        entropy = sum(n / len(window) * math.log2(len(window) / n) for n in Counter(window).values())
        assert level == pytest.approx(entropy / math.log2(digests.WINDOW) * 255, abs=1.1)


def test_every_document_meets_its_successor(spark, odd_documents, monkeypatch, sha):
    monkeypatch.setattr(digests, "PART_ROWS", 4)
    rarity = digests.fit_rarity(odd_documents)
    rows = {r["doc_id"]: r for r in digests.compare_with_edits(odd_documents, rarity).collect()}
    texts = [r["text"] or "" for r in odd_documents.orderBy("doc_id").collect()]
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)]
        assert rows[i]["n_chars"] == len(text)
        assert rows[i]["edited_sha256"] == sha((text[: len(text) - half] + following[:half]).encode())
        assert 0 <= rows[i]["near_edited"] <= 1 and 0 <= rows[i]["near_next"] <= 1
    by_text = {}
    for i, text in enumerate(texts):
        assert by_text.setdefault(text, rows[i]["fingerprint"]) == rows[i]["fingerprint"]
    assert rows[6]["near_next"] == 1  # the same text twice


def test_likeness_follows_the_text_in_common(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = digests.compare_with_edits(documents, digests.fit_rarity(documents)).where("n_chars > 1000").toPandas()
    assert rows["near_edited"].median() > 0.3 and rows["near_next"].median() < 0.1
    assert (rows["near_edited"] > rows["near_next"]).mean() > 0.97


def test_short_texts_are_like_their_edited_copies(spark):
    words = "".join(random.Random(2).choices("etaoinshrdlu   ", k=40_000))  # made up for the test
    texts = [(i, words[100 * i : 100 * i + 12 + i % 88]) for i in range(400)]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    rows = digests.compare_with_edits(documents, digests.fit_rarity(documents)).toPandas()
    for _, alike in rows.groupby(rows["n_chars"] // 25):
        assert alike["near_edited"].median() > 0.15 and alike["near_next"].median() < 0.05
    assert (rows["near_edited"] > rows["near_next"]).mean() > 0.95


def test_empty_and_single_row_tables(spark):
    schema = "doc_id long, text string"
    rarity = digests.fit_rarity(spark.createDataFrame([], schema))
    assert digests.compare_with_edits(spark.createDataFrame([], schema), rarity).count() == 0
    only = digests.compare_with_edits(spark.createDataFrame([(1, "abc")], schema), rarity).first()
    assert only["near_next"] == 1 and np.isfinite(only["near_edited"])
