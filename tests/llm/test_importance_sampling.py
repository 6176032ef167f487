import math
import re
from collections import Counter

import pytest

from donorlens.llm import importance_sampling, queries


def test_held_out_quality_labels(spark, sf01):
    found = queries.quality_sample(spark, sf01).join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").toPandas()
    held = found[found["held_out"]]
    ranks = held["log_weight"].rank()
    good = held["quality"] == 1
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.85
    assert held.loc[good, "selected"].mean() > 0.9


def test_size_of_the_sample_and_odd_texts(odd_documents):
    ratios = importance_sampling.fit(odd_documents, odd_documents.where("doc_id > 8"))
    rows = importance_sampling.resample(odd_documents, ratios, 0.4).collect()
    assert len(rows) == 15 and sum(r["selected"] for r in rows) == 6
    assert {r["log_weight"] for r in rows if r["doc_id"] in (0, 1, 2, 3)} == {0.0}
    assert importance_sampling.resample(odd_documents.limit(0), ratios, 0.4).count() == 0


def test_weights_equal_counting_each_ngram(spark):
    """Made-up texts with few distinct n-grams, so that no two share a bucket."""
    texts = ["Good text, good words", "good good words", "bad 12 words", "bad bad", None, "", "..."]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    targets = spark.createDataFrame([(0,), (1,), (1,), (99,), (None,)], "doc_id long")

    def ngrams(text):
        words = re.findall(r"[a-z0-9]+|[^a-z0-9\s]+", (text or "").lower())
        return Counter([*words, *zip(words, words[1:], strict=False)])

    every = sum(map(ngrams, texts), Counter())
    good = ngrams(texts[0]) + ngrams(texts[1])
    size = importance_sampling.BUCKETS * importance_sampling.SMOOTHING
    share = lambda counts, gram: (counts[gram] + importance_sampling.SMOOTHING) / (counts.total() + size)
    found = importance_sampling.resample(df, importance_sampling.fit(df, targets), 0.5).collect()
    for row in found:
        expected = sum(n * math.log(share(good, g) / share(every, g)) for g, n in ngrams(texts[row.doc_id]).items())
        assert row.log_weight == pytest.approx(expected)
