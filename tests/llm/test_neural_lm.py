import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from donorlens.llm import neural_lm, queries


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def check_counts(rows, texts, training):
    counts = Counter(t for i in training for t in tokens(texts[i]))
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        own = tokens(texts[r["doc_id"]])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert np.isfinite(r["score"]) and r["score"] < 0


@pytest.mark.parametrize("known_words", [1 << 20, 50])
def test_counts_and_gain_on_held_out_texts(spark, sf01, monkeypatch, known_words):
    monkeypatch.setattr(neural_lm, "KNOWN_WORDS", known_words)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = queries.document_probabilities(spark, sf01).collect()
    assert len(rows) == len(texts)
    check_counts(rows, texts, [r["doc_id"] for r in rows if not r["held_out"]])
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.97 * sum(r["base_score"] for r in held)


def test_odd_and_missing_training_texts(odd_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    for marked in (odd_documents.withColumn("t", F.col("doc_id") % 2 == 0), odd_documents.withColumn("t", F.lit(False))):
        rows = neural_lm.score(marked, "t").collect()
        assert len(rows) == len(texts)
        if any(r["train_tokens"] for r in rows):
            check_counts(rows, texts, [i for i in texts if i % 2 == 0])


def test_class_probabilities_sum_to_one():
    model = neural_lm.LogBilinear(np.ones(neural_lm.CLASSES))
    contexts = np.zeros((neural_lm.CLASSES, neural_lm.CONTEXT), int)
    logs = model.log_probabilities(np.arange(neural_lm.CLASSES), contexts)
    assert np.exp(logs).sum() == pytest.approx(1, rel=1e-5)


def test_every_position_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(neural_lm, "CHUNK", 7)
    texts = ["one", None, "two words", "a b c d e f g h i j k l m n o p", ""]  # made up for the test
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string").select("id", F.col("text").cast("binary"))
    _, counts = neural_lm.count_words(rows)
    batch = pa.RecordBatch.from_arrays([pa.array(range(5)), pa.array(texts, pa.binary())], ["id", "text"])
    contexts, targets = map(np.concatenate, zip(*neural_lm.positions(iter([batch]), counts), strict=True))
    expected = np.concatenate([counts.units(*neural_lm.words_and_endings((t or "").encode())) for t in texts])
    assert targets.tolist() == expected.tolist() and len(contexts) == sum(len(tokens(t)) for t in texts)


def test_frequent_words_are_units_of_their_own(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", F.col("text").cast("binary"))
    few, all_words = (neural_lm.count_words(rows)[1] for rows in (texts.where("doc_id % 8 = 0"), texts))
    assert 128 < len(few.top) < len(all_words.top)
    assert all_words.unit_tokens.sum() == all_words.tokens and all_words.unit_words.sum() == all_words.distinct


def test_each_of_many_units_is_learnt():
    model, rng = neural_lm.LogBilinear(np.ones(1000)), np.random.default_rng(1)
    following = rng.permutation(1000)
    for _ in range(300):
        contexts = rng.integers(1000, size=(2000, neural_lm.CONTEXT))
        model.learn(contexts, following[contexts[:, -1]], rng)
    contexts = rng.integers(1000, size=(2000, neural_lm.CONTEXT))
    assert model.log_probabilities(following[contexts[:, -1]], contexts).mean() > np.log(1 / 1000) + 1
    every = model.log_probabilities(np.arange(1000), np.repeat(contexts[:1], 1000, 0))
    assert np.exp(every).sum() == pytest.approx(1, rel=1e-4)


def test_runs_of_any_length_are_added_up():
    rng = np.random.default_rng(2)
    rows = np.sort(np.repeat(np.arange(40), rng.integers(1, 12, 40)))
    values, order = rng.normal(size=(len(rows), 3)), rng.permutation(len(rows))
    first = np.flatnonzero(np.diff(rows, prepend=-1))
    sums = neural_lm._add_runs(values, order, first)
    assert np.allclose(sums, [values[order[rows == i]].sum(0) for i in range(40)])
    assert np.allclose(neural_lm._add_runs(values[:2], np.array([1, 0]), np.array([0, 1])), values[[1, 0]])
