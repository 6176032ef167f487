import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlens.llm import queries, topk_search


def brute_force(vectors, asked, k):
    width = max(map(len, vectors.values()), default=0)
    full = {i: list(v) + [0] * (width - len(v)) for i, v in vectors.items()}
    found = {}
    for q in asked:
        scored = sorted((-sum(a * b for a, b in zip(full[q], v)), i) for i, v in full.items() if i != q)
        found[q] = [(i, -s) for s, i in scored[:k]]
    return found


def as_dict(rows, key):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r[key], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


@pytest.mark.parametrize("sizes", [(8192, 2048, 128), (40, 10, 4)])
def test_best_scores_equal_brute_force(spark, monkeypatch, sizes):
    """Clustered points, many of them equal, some short, in large and in tiny blocks."""
    for name, size in zip(("BLOCK_ROWS", "GROUP_ROWS", "LEAF_ROWS"), sizes, strict=True):
        monkeypatch.setattr(topk_search, name, size)
    rng = np.random.default_rng(4)
    centers = rng.integers(-200, 200, (6, 8))
    vectors = {i: (centers[i % 6] + rng.integers(-9, 9, 8)).tolist() for i in range(400)}
    vectors |= {i: [50] * 8 for i in range(400, 520)} | {520: [], 521: [7], 522: [0] * 8}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>").repartition(4)
    asked = [i for i in vectors if i % 13 == 0]
    found = topk_search.search(df, F.col("vec_id") % 13 == 0, 5).collect()
    assert as_dict(found, "vec_id") == brute_force(vectors, asked, 5)


def test_table_of_embeddings(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/embeddings.parquet").collect()
    vectors = {r["vec_id"]: [int(np.floor(256 * float(x))) for x in r["embedding"]] for r in rows}
    found = queries.nearest_embeddings(spark, sf01).collect()
    assert as_dict(found, "vec_id") == brute_force(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0]), (1, None), (2, [None]), (3, [float("nan")]), (4, [float("inf")]), (5, [2.0]), (6, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    good = df.where(topk_search.usable(F.col("embedding")))
    assert {r["vec_id"] for r in good.collect()} == {0, 5, 6}
    found = topk_search.search(good.withColumnRenamed("embedding", "vector"), F.col("vec_id") == 0, 5)
    assert as_dict(found.collect(), "vec_id") == {0: [(5, 2), (6, 0)]}
    assert topk_search.search(good.limit(0).withColumnRenamed("embedding", "vector"), F.lit(True), 5).count() == 0
