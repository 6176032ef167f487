"""Stratified folds and SMOTE oversampling, distributed.

Folds come from a global rank by (label, seeded hash, id), so each label's
rows are dealt round-robin into the folds without a per-label window.

SMOTE needs each minority row's k nearest minority neighbours.  The exact
search orders rows by their distance to one point and cuts them into blocks.
By the triangle inequality two rows are at least as far apart as these
distances differ, so the neighbours found in a row's own block bound the other
blocks that can hold a closer one, and only these are compared with it.  Rows with equal
features are searched once.  Two blocks meet in one cogrouped task, which keeps
the k closest candidates per row; memory per task is bounded by the block size.

The approximate search replaces the blocks with L random
projections: rows are ranked along each projection and only rows in the same
or an adjacent window of ``window`` ranks are compared.  Ranks are unique,
so no window grows with duplicate or skewed values.

Synthetic rows derive their neighbour choice and interpolation factor from
seeded hashes of (id, copy), so a rerun gives the same rows under any
partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.columns import row_hash_unit
from donorlens.operators.ordering import global_rank

NEIGHBOUR_SCHEMA = "qid long, nid long, dist double, nfeat array<double>"
#: So many blocks of points need no order by distance: comparing all of them costs less.
FEW_BLOCKS = 4


def stratified_folds(df: DataFrame, label: str, id_col: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: per label, fold sizes differ by at most one; shuffled by a seeded hash."""
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked, _ = global_rank(keyed, [F.col(label), F.col("_h"), F.col(id_col)], "_r")
    starts = ranked.groupBy(label).agg(F.min("_r").alias("_start"))
    # One row per label value: a size bound set by the label domain, not the data.
    return (
        ranked.join(F.broadcast(starts), label)
        .withColumn("fold", F.pmod(F.col("_r") - F.col("_start"), F.lit(k)).cast("int"))
        .drop("_h", "_r", "_start")
    )


def _neighbour_frame(qids, nids, dists, feats) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "qid": pd.Series(qids, dtype="int64"),
            "nid": pd.Series(nids, dtype="int64"),
            "dist": pd.Series(dists, dtype="float64"),
            "nfeat": pd.Series(feats, dtype=object),
        }
    )


def _block_topk(k: int, with_self: bool = False):
    """Per (query block, candidate block): the k closest candidates of each query."""

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return _neighbour_frame([], [], [], [])
        q = np.vstack(queries["feat"].to_numpy()).astype(float)
        c = np.vstack(candidates["cfeat"].to_numpy()).astype(float)
        qid = queries["id"].to_numpy()
        cid = candidates["cid"].to_numpy()
        out_q, out_n, out_d, out_f = [], [], [], []
        most = min(k, len(c)) - 1
        step = max(1, 4_000_000 // c.size)
        for lo in range(0, len(q), step):
            diff = q[lo : lo + step, None, :] - c[None, :, :]
            dist = np.sqrt(np.einsum("ijk,ijk->ij", diff, diff))
            if not with_self:
                dist[qid[lo : lo + step, None] == cid[None, :]] = np.inf
            reach = np.partition(dist, most, axis=1)[:, most]
            for row, d in enumerate(dist):
                near = np.flatnonzero((d <= reach[row]) & np.isfinite(d))
                idx = near[np.lexsort((cid[near], d[near]))[:k]]
                out_q.extend([qid[lo + row]] * len(idx))
                out_n.extend(cid[idx].tolist())
                out_d.extend(d[idx].tolist())
                out_f.extend(c[idx].tolist())
        return _neighbour_frame(out_q, out_n, out_d, out_f)

    return run


def _keep_k_best(cands: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("qid").orderBy("dist", "nid")
    ranked = cands.dropDuplicates(["qid", "nid"]).withColumn("j", F.row_number().over(best) - 1)
    return ranked.where(F.col("j") < k).select("qid", "j", "nid", "dist", "nfeat")


def _other_blocks(bounds: np.ndarray):
    """Send each query to the blocks whose distances ``bounds`` (lowest, highest) come within its reach."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for queries in batches:
            # Distances are rounded, hence a little more reach.
            reach = queries["reach"].to_numpy() * (1 + 1e-9) + 1e-9 * (1 + queries["d"].to_numpy())
            first = np.searchsorted(bounds[1], queries["d"].to_numpy() - reach, side="left")
            last = np.searchsorted(bounds[0], queries["d"].to_numpy() + reach, side="right")
            queries["cb"] = [[b for b in range(lo, hi) if b != own] for lo, hi, own in zip(first, last, queries["qb"], strict=True)]
            yield queries[["qb", "cb", "id", "feat"]]

    return run


def _nearest_of_few(distinct: DataFrame, k: int, groups: int) -> DataFrame:
    """The k nearest of each first copy among all points, which are few enough for one task."""
    queries = distinct.where("copy = 1").select(F.pmod(F.xxhash64("id"), F.lit(groups)).alias("qb"), "id", "feat")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    candidates = distinct.select(every.alias("cb"), F.col("id").alias("cid"), F.col("feat").alias("cfeat"))
    search = _block_topk(k, with_self=True)
    found = queries.groupBy("qb").cogroup(candidates.groupBy("cb")).applyInPandas(lambda a, b: search(a, b), NEIGHBOUR_SCHEMA)
    return _keep_k_best(found, k)


def _nearest_by_blocks(distinct: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The same for any number of points, from blocks of ``block_rows`` that can hold near ones."""
    corner = [r["x"] for r in distinct.select(F.posexplode("feat").alias("i", "x")).groupBy("i").agg(F.min("x").alias("x")).orderBy("i").collect()]
    from_corner = F.zip_with("feat", F.array(*map(F.lit, corner)), lambda a, b: (a - b) * (a - b))
    placed = distinct.withColumn("d", F.sqrt(F.aggregate(from_corner, F.lit(0.0), lambda total, x: total + x)))
    ranked, _ = global_rank(placed, ["d", "id"], "_r")
    keyed = ranked.withColumn("b", F.floor(F.col("_r") / F.lit(block_rows)).cast("int")).drop("_r").checkpoint()
    # One pair of numbers for each block.
    ends = keyed.groupBy("b").agg(F.min("d"), F.max("d")).orderBy("b").collect()
    bounds = np.array([tuple(r)[1:] for r in ends]).reshape(-1, 2).T

    candidates = keyed.select(F.col("b").alias("cb"), F.col("id").alias("cid"), F.col("feat").alias("cfeat"))
    queries = keyed.where("copy = 1").select(F.col("b").alias("qb"), "id", "feat", "d")
    search = _block_topk(k, with_self=True)
    inside = (
        queries.select("qb", "id", "feat").groupBy("qb").cogroup(candidates.groupBy("cb"))
        .applyInPandas(lambda a, b: search(a, b), NEIGHBOUR_SCHEMA).checkpoint()
    )
    reach = inside.groupBy("qid").agg(F.when(F.count("*") >= k, F.max("dist")).otherwise(float("inf")).alias("reach"))
    spread = (
        queries.join(reach, F.col("id") == F.col("qid")).select("qb", "id", "feat", "d", "reach")
        .mapInPandas(_other_blocks(bounds), "qb int, cb array<int>, id long, feat array<double>")
        .withColumn("cb", F.explode("cb")).checkpoint()
    )
    pairs = spread.select(F.col("qb").alias("for_qb"), F.col("cb").alias("of_cb")).distinct()
    wanted = candidates.join(pairs, F.col("cb") == F.col("of_cb")).drop("cb")
    outside = (
        spread.groupBy("qb", "cb").cogroup(wanted.groupBy("for_qb", "of_cb"))
        .applyInPandas(lambda a, b: search(a, b), NEIGHBOUR_SCHEMA)
    )
    return _keep_k_best(inside.unionByName(outside), k)


def neighbour_lists(points: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """``id``, ``feat`` and ``near``: each point's k nearest others as ``(dist, nid, nfeat)``, closest first.

    Up to ``FEW_BLOCKS`` blocks of points are compared with each other at once.
    """
    # Of equal points only the first k + 1 can be among anyone's k nearest.
    copy = F.row_number().over(Window.partitionBy("feat").orderBy("id"))
    distinct = points.select("id", "feat", copy.alias("copy")).where(F.col("copy") <= k + 1)
    # A point is its own nearest, hence one more.
    if points.count() <= FEW_BLOCKS * block_rows:
        best = _nearest_of_few(distinct, k + 1, 2 * FEW_BLOCKS)
    else:
        best = _nearest_by_blocks(distinct, k + 1, block_rows)
    lists = best.groupBy("qid").agg(F.array_sort(F.collect_list(F.struct("dist", "nid", "nfeat"))).alias("near"))
    of_feature = distinct.where("copy = 1").select("id", "feat").join(lists.hint("merge"), F.col("id") == F.col("qid")).select("feat", "near")
    others = F.slice(F.filter("near", lambda other: other["nid"] != F.col("id")), 1, k)
    return points.select("id", "feat").join(of_feature.hint("merge"), "feat").select("id", "feat", others.alias("near"))


def exact_neighbours(points: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
    """``(qid, j, nid, dist, nfeat)``: the k nearest other points of each point (Euclidean).

    ``points`` has ``id`` (unique) and ``feat`` (array<double>).  Ties in
    distance go to the smaller id.
    """
    lists = neighbour_lists(points, k, block_rows)
    return lists.select(F.col("id").alias("qid"), F.posexplode("near").alias("j", "n")).select("qid", "j", "n.nid", "n.dist", "n.nfeat")


def approximate_neighbours(
    points: DataFrame, k: int, projections: int = 4, window: int = 256, seed: int = 42
) -> DataFrame:
    """Approximate k nearest neighbours from random-projection rank windows.

    Each point is compared with the points ranked in its own and the adjacent
    windows along each of ``projections`` random directions; the k closest of
    those candidates are kept.  Work per point is bounded by
    ``3 * window * projections`` distances.
    """
    dims = len(points.select("feat").first()["feat"])
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(projections, dims))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    proj_cols = [
        F.struct(
            F.lit(l).alias("l"),
            F.aggregate(
                F.zip_with(F.col("feat"), F.array(*[F.lit(float(x)) for x in directions[l]]), lambda a, b: a * b),
                F.lit(0.0),
                lambda acc, x: acc + x,
            ).alias("p"),
        )
        for l in range(projections)
    ]
    projected = points.select("id", "feat", F.explode(F.array(*proj_cols)).alias("pr")).select(
        "id", "feat", F.col("pr.l").alias("l"), F.col("pr.p").alias("p")
    )
    ranked, _ = global_rank(projected, [F.col("l"), F.col("p"), F.col("id")], "_r")
    starts = ranked.groupBy("l").agg(F.min("_r").alias("_start"))
    located = ranked.join(F.broadcast(starts), "l").withColumn(
        "w", F.floor((F.col("_r") - F.col("_start")) / F.lit(window)).cast("long")
    )
    queries = located.select(F.col("l").alias("ql"), F.col("w").alias("qw"), "id", "feat")
    cands = located.select(
        F.col("l").alias("cl"),
        F.explode(F.array(F.col("w") - 1, F.col("w"), F.col("w") + 1)).alias("cw"),
        F.col("id").alias("cid"),
        F.col("feat").alias("cfeat"),
    )
    found = (
        queries.groupBy("ql", "qw")
        .cogroup(cands.groupBy("cl", "cw"))
        .applyInPandas(lambda a, b: _block_topk(k)(a, b), NEIGHBOUR_SCHEMA)
    )
    return _keep_k_best(found, k)


def smote(
    df: DataFrame,
    features: str = "features",
    label: str = "bequest_received",
    id_col: str = "family_id",
    k: int = 5,
    seed: int = 42,
    method: str = "exact",
    block_rows: int = 2048,
    window: int = 256,
    minority: int = 1,
) -> DataFrame:
    """Oversample class ``minority`` with synthetic rows until both classes are equal.

    Fewer than two rows of that class are an error; a class that is not the
    smaller one stays as it is.

    Returns every input row (``synthetic`` false) plus synthetic minority rows
    ``x + u * (z - x)``, with ``z`` one of x's ``k`` nearest minority
    neighbours and ``u`` in [0, 1).  The deficit is spread evenly: every
    minority row makes ``deficit // m`` rows and a seeded selection of
    ``deficit % m`` rows makes one more.  ``method`` is 'exact' or 'approximate'.
    """
    base = df.select(F.col(id_col).alias("id"), F.col(label).alias("y"), F.col(features).alias("feat"))
    counts = {r["y"]: r["n"] for r in base.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = df.select(
        F.col(id_col), F.lit(False).alias("synthetic"), F.col(label), F.col(features)
    )
    m = counts.get(minority, 0)
    if m < 2:
        raise ValueError("SMOTE needs at least two minority rows")
    deficit = max((n for y, n in counts.items() if y != minority), default=0) - m
    if deficit <= 0:
        return originals
    k_eff = min(k, m - 1)
    points = base.where(F.col("y") == minority).select("id", "feat").checkpoint(eager=True)
    if method == "exact":
        near = neighbour_lists(points, k_eff, block_rows).drop("feat")
    elif method == "approximate":
        near = approximate_neighbours(points, k_eff, window=window, seed=seed).groupBy(F.col("qid").alias("id")).agg(
            F.array_sort(F.collect_list(F.struct("dist", "nid", "nfeat"))).alias("near")
        )
    else:
        raise ValueError(f"unknown neighbour method {method!r}")
    per_row, extra = divmod(deficit, m)
    order, _ = global_rank(
        points.withColumn("_h", F.xxhash64(F.lit(seed), F.col("id"))), [F.col("_h"), F.col("id")], "_r"
    )
    copies = F.lit(per_row) + F.when(F.col("_r") < F.lit(extra), 1).otherwise(0)
    # Each row meets its neighbours before it is multiplied.
    made = order.select("id", "feat", copies.alias("_copies")).where("_copies > 0").join(near.hint("merge"), "id").where(F.size("near") > 0)
    made = made.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    chosen = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("copy"), F.lit("neighbour")), F.size("near")).cast("int")
    paired = made.select("id", "feat", F.col("near")[chosen]["nfeat"].alias("nfeat"), row_hash_unit(seed, F.col("id"), F.col("copy"), F.lit("gap")).alias("u"))
    synthetic = paired.select(
        F.col("id").alias(id_col),
        F.lit(True).alias("synthetic"),
        F.lit(minority).cast(df.schema[label].dataType).alias(label),
        F.zip_with("feat", "nfeat", lambda a, b: a + F.col("u") * (b - a)).alias(features),
    )
    return originals.unionByName(synthetic)
