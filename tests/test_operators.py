"""Golden cases, brute-force comparisons and invariants for the operators."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from donorlens.functions.columns import rounded_percent, strip_blanks, utc_date
from donorlens.operators import stats
from donorlens.operators.impute import impute_iterative, impute_mean, impute_median
from donorlens.operators.ordering import global_rank, ntile, running_sums, split_first_rest
from donorlens.operators.sampling import (
    approximate_neighbours,
    exact_neighbours,
    smote,
    stratified_folds,
)


def test_global_rank_is_a_total_order_under_any_partitioning(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3]), rnd.random()) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k int, v double").repartition(7)
    ranked, total = global_rank(df, [F.col("k").asc_nulls_last(), F.col("v"), F.col("id")], "r", partitions=5)
    got = ranked.orderBy("r").select("id").toPandas()["id"].tolist()
    pdf = pd.DataFrame(rows, columns=["id", "k", "v"])
    pdf["k_null"] = pdf["k"].isna()
    expected = pdf.sort_values(["k_null", "k", "v", "id"])["id"].tolist()
    assert total == 500
    assert got == expected
    assert sorted(ranked.select("r").toPandas()["r"]) == list(range(500))


@pytest.mark.parametrize("n", [0, 1, 3, 14, 15, 101])
def test_ntile_sizes_differ_by_at_most_one_larger_first(spark, n):
    df = spark.range(n).withColumn("v", F.col("id") % 7)
    out = ntile(df, [F.col("v"), F.col("id")], 4, "q").toPandas()
    if n == 0:
        assert out.empty
        return
    sizes = out.groupby("q").size().reindex(range(1, 5), fill_value=0).tolist()
    assert sum(sizes) == n
    assert max(sizes) - min(sizes) <= 1
    assert sizes == sorted(sizes, reverse=True)
    # consecutive buckets along the order
    ordered = out.sort_values(["v", "id"])["q"].tolist()
    assert ordered == sorted(ordered)


def test_split_first_rest_gives_the_odd_row_to_the_second_half(spark):
    out = split_first_rest(spark.range(7), [F.col("id")], "half").orderBy("id").toPandas()
    assert out["half"].tolist() == [1, 1, 1, 2, 2, 2, 2]


def test_running_sums_match_pandas(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 5), rnd.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, a long, b long")
    out = running_sums(df, [F.col("id").desc()], ["a", "b"], partitions=4).toPandas().sort_values("id", ascending=False)
    pdf = pd.DataFrame(rows, columns=["id", "a", "b"]).sort_values("id", ascending=False)
    assert out["cum_a"].tolist() == pdf["a"].cumsum().tolist()
    assert out["cum_b"].tolist() == pdf["b"].cumsum().tolist()


def test_describe_golden(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = {r["statistic"]: r["value"] for r in stats.describe_numeric(df, ["x"]).collect()}
    assert got["mean"] == pytest.approx(4.0)
    assert got["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (got["25%"], got["50%"], got["75%"]) == pytest.approx((1.75, 2.5, 4.75))
    assert (got["min"], got["max"]) == (1.0, 10.0)


def test_describe_empty_and_single_values(spark):
    df = spark.createDataFrame([(None, 5.0)], "a double, b double")
    got = {(r["column_name"], r["statistic"]): r["value"] for r in stats.describe_numeric(df, ["a", "b"]).collect()}
    assert len(got) == 14
    assert all(got[("a", s)] is None for s in stats.DESCRIBE_STATS)
    assert got[("b", "std")] is None and got[("b", "50%")] == 5.0


def test_exact_quantiles_match_numpy(spark):
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 50, size=257).astype(float)
    df = spark.createDataFrame([("c", float(v)) for v in values], "column_name string, value double")
    got = {r["p"]: r["quantile"] for r in stats.exact_quantiles(df, [0.1, 0.25, 0.5, 0.9]).collect()}
    for p, q in got.items():
        assert q == pytest.approx(np.percentile(values, p * 100))


def test_histogram_golden_and_constant(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (None,)], "age double")
    got = stats.histogram(df, "age", bins=2).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in got] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    const = stats.histogram(spark.createDataFrame([(3.0,), (3.0,)], "age double"), "age", bins=2).collect()
    assert sum(r["count"] for r in const) == 2
    assert stats.histogram(spark.createDataFrame([(None,)], "age double"), "age").count() == 0


def test_density_matches_brute_force(spark):
    ages = [61.0, 70.0, 70.0, 74.0, 80.0, 85.0, 92.0]
    df = spark.createDataFrame([(a,) for a in ages], "age double")
    got = stats.density_curve(df, "age", points=50, bins=20).orderBy("point").toPandas()
    a = np.array(ages)
    s = a.std(ddof=1)
    h = s * len(a) ** (-0.2)
    w = (a.max() - a.min()) / 20
    xs = np.linspace(a.min(), a.max(), 50)
    expected = [w * np.sum(np.exp(-0.5 * ((x - a) / h) ** 2) / (math.sqrt(2 * math.pi) * h)) for x in xs]
    assert got["x"].tolist() == pytest.approx(xs.tolist())
    assert got["density"].tolist() == pytest.approx(expected)
    assert stats.density_curve(spark.createDataFrame([(1.0,), (1.0,)], "age double"), "age").count() == 0


def test_null_rates_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, "x"), (None, None), (4, "y")], "a long, b string")
    got = {r["column_name"]: r["null_fraction"] for r in stats.null_rates(df).collect()}
    assert got == {"a": 0.25, "b": 0.5}
    assert stats.null_rates(df.where("false")).count() == 0


def test_value_shares_sum_to_one(spark):
    df = spark.createDataFrame([("Y", "N"), ("N", "N"), ("Y", "None")], "f1 string, f2 string")
    out = stats.value_shares(df, ["f1", "f2"]).toPandas()
    assert out.groupby("flag")["share"].sum().tolist() == pytest.approx([1.0, 1.0])
    assert out.set_index(["flag", "value"]).loc[("f1", "Y"), "count"] == 2


PR_GOLDEN = [(1, 0.9), (0, 0.9), (1, 0.6), (0, 0.2)]


def test_imputer_goldens(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0), (5, None)], "family_id long, birth_year double")
    assert impute_mean(df, ["birth_year"]).where("family_id = 5").first()["birth_year"] == 4.0
    assert impute_median(df, ["birth_year"]).where("family_id = 5").first()["birth_year"] == 2.5
    assert impute_iterative(df, ["birth_year"]).where("family_id = 5").first()["birth_year"] == 4.0
    empty = spark.createDataFrame([(1, None)], "family_id long, birth_year double")
    assert impute_mean(empty, ["birth_year"]).first()["birth_year"] is None


def test_iterative_imputer_uses_the_other_columns(spark):
    rows = [(i, float(i), 2.0 * i + 1 if i % 5 else None) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    out = impute_iterative(df, ["y"], predictors=["x"], reg_param=0.0).toPandas().set_index("id")
    assert out.loc[10, "y"] == pytest.approx(21.0, abs=1e-3)
    assert out.loc[11, "y"] == 23.0


def test_stratified_folds_golden_and_laws(spark):
    rows = [(i, 1 if i < 6 else 0) for i in range(15)]
    df = spark.createDataFrame(rows, "family_id long, bequest_received int")
    out = stratified_folds(df, "bequest_received", "family_id", 3, 42).toPandas()
    assert sorted(out["family_id"]) == list(range(15))
    counts = out.groupby(["bequest_received", "fold"]).size()
    assert counts.loc[0].tolist() == [3, 3, 3] and counts.loc[1].tolist() == [2, 2, 2]
    again = stratified_folds(df.repartition(3), "bequest_received", "family_id", 3, 42).toPandas()
    assert out.sort_values("family_id")["fold"].tolist() == again.sort_values("family_id")["fold"].tolist()
    # shuffled: not simply consecutive ids per fold
    assert out.sort_values("family_id")["fold"].tolist() != sorted(out["fold"].tolist())


def _points(spark, n, dims=3, seed=5):
    rnd = np.random.default_rng(seed)
    data = rnd.normal(size=(n, dims)).round(2)
    data[3] = data[4]  # a duplicate point: distance ties
    return spark.createDataFrame([(i, data[i].tolist()) for i in range(n)], "id long, feat array<double>"), data


def _brute_knn(data, k):
    out = {}
    for i in range(len(data)):
        d = np.sqrt(((data - data[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(data)) if j != i)
        out[i] = [j for _, j in order[:k]]
    return out


def test_exact_neighbours_match_brute_force_across_blocks(spark):
    pts, data = _points(spark, 120)
    got = exact_neighbours(pts, 5, block_rows=25).toPandas()
    expected = _brute_knn(data, 5)
    for qid, grp in got.groupby("qid"):
        assert grp.sort_values("j")["nid"].tolist() == expected[qid]
    assert got["qid"].nunique() == 120


def test_few_points_are_searched_in_one_step(spark):
    """No search in blocks; the neighbours are the same, also of equal points."""
    pts = spark.range(120).select("id", F.array(*(F.pmod(F.xxhash64("id", F.lit(i)), F.lit(7)).cast("double") for i in (1, 2))).alias("feat"))
    few, blocks = exact_neighbours(pts, 5), exact_neighbours(pts, 5, block_rows=10)
    assert few._jdf.queryExecution().executedPlan().toString().count("CoGroup") == 1
    rows = few.orderBy("qid", "j").collect()
    assert len(rows) == 600 and rows == blocks.orderBy("qid", "j").collect()


def test_approximate_neighbours_are_exact_when_windows_cover_everything(spark):
    pts, data = _points(spark, 60)
    got = approximate_neighbours(pts, 4, projections=2, window=64).toPandas()
    expected = _brute_knn(data, 4)
    for qid, grp in got.groupby("qid"):
        assert grp.sort_values("j")["nid"].tolist() == expected[qid]


def test_approximate_neighbours_recall_with_small_windows(spark):
    pts, data = _points(spark, 400, dims=2)
    got = approximate_neighbours(pts, 5, projections=6, window=20).toPandas()
    expected = _brute_knn(data, 5)
    hits = sum(len(set(g["nid"]) & set(expected[q])) for q, g in got.groupby("qid"))
    assert hits / (400 * 5) > 0.8


def test_smote_golden_counts_and_segments(spark):
    rnd = np.random.default_rng(2)
    rows = [(i, 0, rnd.normal(size=3).round(3).tolist()) for i in range(20)]
    rows += [(100 + i, 1, (rnd.normal(size=3) + 3).round(3).tolist()) for i in range(6)]
    df = spark.createDataFrame(rows, "family_id long, bequest_received int, features array<double>")
    out = smote(df, k=5, seed=42).toPandas()
    synthetic = out[out["synthetic"]]
    assert len(synthetic) == 14
    assert (synthetic["bequest_received"] == 1).all()
    assert len(out[~out["synthetic"]]) == 26
    assert (out["bequest_received"] == 1).sum() == (out["bequest_received"] == 0).sum()
    minority = {fid: np.array(f) for fid, y, f in rows if y == 1}
    ids = sorted(minority)
    data = np.vstack([minority[i] for i in ids])
    knn = _brute_knn(data, 5)
    for _, row in synthetic.iterrows():
        x = minority[row["family_id"]]
        s = np.array(row["features"])
        candidates = [data[j] for j in knn[ids.index(row["family_id"])]]
        on_segment = []
        for z in candidates:
            d = z - x
            u = float(np.dot(s - x, d) / np.dot(d, d)) if np.dot(d, d) else 0.0
            on_segment.append(0 <= u < 1 and np.allclose(x + u * d, s, atol=1e-9))
        assert any(on_segment)
    # deficit spread evenly: 14 over 6 rows is 2 or 3 each
    per_row = synthetic.groupby("family_id").size()
    assert set(per_row.tolist()) <= {2, 3}
    again = smote(df.repartition(4), k=5, seed=42).where("synthetic").toPandas()

    def rows_of(frame):
        return sorted(tuple(np.round(f, 9)) for f in frame["features"])

    assert rows_of(synthetic) == rows_of(again)


def test_smote_needs_two_minority_rows_and_shrinks_k(spark):
    one = spark.createDataFrame(
        [(1, 0, [0.0]), (2, 0, [1.0]), (3, 1, [5.0])], "family_id long, bequest_received int, features array<double>"
    )
    with pytest.raises(ValueError):
        smote(one).collect()
    three = spark.createDataFrame(
        [(i, 0, [float(i)]) for i in range(8)] + [(10, 1, [10.0]), (11, 1, [11.0]), (12, 1, [13.0])],
        "family_id long, bequest_received int, features array<double>",
    )
    out = smote(three, k=5).toPandas()
    assert out["synthetic"].sum() == 5


def test_rounded_percent_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (1, 0), (1, 200000)], "n long, d long")
    got = [r[0] for r in df.select(rounded_percent("n", "d")).collect()]
    assert [None if v is None else float(v) for v in got] == [12.5, 33.33, 66.67, 0.0, None, 0.0]
    half = spark.createDataFrame([(1, 16)], "n long, d long").select(rounded_percent("n", "d")).first()[0]
    assert float(half) == 6.25


def test_utc_date_ignores_session_zone(spark):
    from datetime import datetime, timezone

    df = spark.createDataFrame([(datetime(2020, 1, 1, 23, 30, tzinfo=timezone.utc),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = df.select(utc_date("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(got) == "2020-01-01"


def test_strip_blanks(spark):
    df = spark.createDataFrame([(" \t a b \n",), (" x ",)], "s string")
    assert [r[0] for r in df.select(strip_blanks("s")).collect()] == ["a b", "x"]


def test_rounded_percent_matches_decimal_half_up_on_many_pairs(spark):
    from decimal import ROUND_HALF_UP, Decimal

    rnd = random.Random(19)
    pairs = [(rnd.randint(-10**6, 10**6), rnd.choice([1, 3, 7, 8, 16, 4096, rnd.randint(1, 10**7)])) for _ in range(400)]
    pairs += [(1, 800), (3, 800), (-1, 800), (5, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r["n"], r["d"]): r["p"] for r in df.select("n", "d", rounded_percent("n", "d").alias("p")).collect()}
    for n, d in pairs:
        if d == 0:
            assert got[(n, d)] is None
            continue
        exact = (Decimal(100) * Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[(n, d)] == exact, (n, d, got[(n, d)], exact)


def test_neighbour_search_with_a_third_of_points_identical(spark):
    rnd = np.random.default_rng(9)
    data = rnd.normal(size=(90, 3)).round(3)
    data[:30] = data[0]  # a hot point: a third of all rows share one feature vector
    pts = spark.createDataFrame([(i, data[i].tolist()) for i in range(90)], "id long, feat array<double>")
    expected = _brute_knn(data, 5)
    exact = exact_neighbours(pts, 5, block_rows=16).toPandas()
    for qid, grp in exact.groupby("qid"):
        assert grp.sort_values("j")["nid"].tolist() == expected[qid]
    approx = approximate_neighbours(pts, 5, projections=3, window=8).toPandas()
    assert approx.groupby("qid").size().eq(5).all() and approx["qid"].nunique() == 90
    hot = approx[approx["qid"] < 30]
    assert (hot["dist"] == 0).all()
