"""Exact top-k search by inner product with cover trees on both sides.

Vectors are dealt into cells around sampled pivots, and queries into groups
in the same way.  The pivots' own scores give every query a first bound, so
whole cells that no query of a group can use are never sent to it.  Each
remaining pair of a group and a block of a cell is searched by one task, which
builds a cover tree over either side and skips pairs of nodes whose covering
radii rule out any score as good as the group's worst kth one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The choice of pivots changes speed only; every vector is searched.
PIVOTS = 64
BLOCK_ROWS, GROUP_ROWS = 8192, 2048
LEAF_ROWS, BRANCHES = 128, 8
_NO_ID = np.iinfo(np.int64).max


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


@dataclass
class Node:
    """A ball around ``center`` that covers ``rows``; leaves have no children."""

    center: np.ndarray
    norm: float
    radius: float
    rows: np.ndarray
    children: list[Node]


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """Cover each node's rows with balls around rows that lie farthest apart."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    distance = np.linalg.norm(own - own[0], axis=1)
    node = Node(own[0], float(np.linalg.norm(own[0])), float(distance.max()), rows, [])
    if len(rows) > LEAF_ROWS and node.radius > 0:
        nearest = np.zeros(len(rows), int)
        for child in range(1, BRANCHES):
            farthest = int(distance.argmax())
            if distance[farthest] == 0:
                break
            to_new = np.linalg.norm(own - own[farthest], axis=1)
            closer = to_new < distance
            nearest[closer], distance[closer] = child, to_new[closer]
        node.children = [cover_tree(points, rows[nearest == c]) for c in np.unique(nearest)]
    return node


class DualTreeSearch:
    """The ``k`` best rows of ``data`` for each query, leaving out a query's own id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray,
                 k: int, floor: np.ndarray):
        self.queries, self.query_ids, self.data, self.ids, self.k = queries, query_ids, data, ids, k
        self.floor = floor
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), _NO_ID)
        if len(queries) and len(data):
            self._visit(cover_tree(queries), [cover_tree(data)])

    def _bound(self, q: Node, d: Node) -> float:
        """No row of ``d`` scores higher with a query of ``q``."""
        bound = q.center @ d.center + q.radius * d.norm + d.radius * q.norm + q.radius * d.radius
        return bound + 1e-9 * (abs(bound) + 1)

    def _worst(self, q: Node) -> float:
        return np.maximum(self.scores[q.rows, -1], self.floor[q.rows]).min()

    def _visit(self, q: Node, nodes: list[Node]) -> None:
        for bound, _, d in sorted(((self._bound(q, d), i, d) for i, d in enumerate(nodes)), key=lambda x: -x[0]):
            if bound < self._worst(q):
                break
            if q.children and (not d.children or q.radius >= d.radius):
                for child in q.children:
                    self._visit(child, [d])
            elif d.children:
                self._visit(q, d.children)
            else:
                self._compare(q.rows, d.rows)

    def _compare(self, rows: np.ndarray, others: np.ndarray) -> None:
        scores = self.queries[rows] @ self.data[others].T
        ids = np.broadcast_to(self.ids[others], scores.shape)
        scores[ids == self.query_ids[rows, None]] = -np.inf
        scores = np.hstack((self.scores[rows], scores))
        ids = np.where(np.isinf(scores), _NO_ID, np.hstack((self.found[rows], ids)))
        best = np.lexsort((ids, -scores), axis=-1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(ids, best, 1)


def _nearest(points: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    squares = (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.linalg.norm(points - pivots[cell], axis=1)


def search(data: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``query_id``, ``rank``, the found row's ``key`` and ``score`` (long).

    ``vector`` is an array of whole numbers whose products stay below 2**53.
    Rows where ``is_query`` holds are searched for among all rows but
    themselves.  Ties go to the smaller key.  Shorter vectors count as ending
    in zeros.  With fewer than ``k`` other rows all are returned.
    """
    spark = data.sparkSession
    rows = data.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("v"), is_query.alias("q"))
    # Of equal vectors only the k + 1 smallest ids can be among a query's best.
    alike = Window.partitionBy("v").orderBy("id")
    others = rows.withColumn("place", F.row_number().over(alike)).where(F.col("place") <= k + 1).select("id", "v")
    queries = rows.where("q").select("id", "v")

    picked = others.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    pivots = matrix(pd.Series([r["v"] for r in picked]), width)
    pivot_ids = np.array([r["id"] for r in picked], np.int64)
    groups = min(len(picked), -(-queries.count() // GROUP_ROWS))
    if not groups:
        return spark.createDataFrame([], f"query_id long, rank int, `{key}` long, score long")

    def place_data(batches):
        for batch in batches:
            batch["cell"], batch["distance"] = _nearest(matrix(batch["v"], width), pivots)
            yield batch

    def place_queries(batches):
        for batch in batches:
            points = matrix(batch["v"], width)
            batch["cell"], batch["distance"] = _nearest(points, pivots[:groups])
            scores = points @ pivots.T
            scores[batch["id"].to_numpy()[:, None] == pivot_ids] = -np.inf
            batch["floor"] = np.sort(scores, 1)[:, -k] if len(pivots) >= k else -np.inf
            yield batch

    placed = others.mapInPandas(place_data, "id long, v array<long>, cell int, distance double")
    asked = queries.mapInPandas(place_queries, "id long, v array<long>, cell int, distance double, floor double")
    cells = placed.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).collect()
    asking = asked.groupBy("cell").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n"), F.min("floor").alias("floor")
    ).collect()

    # Pairs of a query cell and a data cell that may hold a good enough score: at most PIVOTS squared.
    pairs = []
    for g in asking:
        for c in cells:
            a, b = pivots[g["cell"]], pivots[c["cell"]]
            bound = a @ b + g["radius"] * np.linalg.norm(b) + c["radius"] * np.linalg.norm(a) + g["radius"] * c["radius"]
            if bound + 1e-9 * (abs(bound) + 1) >= g["floor"]:
                pairs.append((g["cell"], -(-g["n"] // GROUP_ROWS), c["cell"], -(-c["n"] // BLOCK_ROWS)))
    plan = spark.createDataFrame(pairs, "query_cell int, query_blocks long, data_cell int, data_blocks long")

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side that it has to meet."""
        met = df.withColumnRenamed("cell", f"{own}_cell").drop("distance").join(F.broadcast(plan), f"{own}_cell")
        return met.withColumn(f"{own}_block", F.pmod(F.xxhash64("id"), f"{own}_blocks")).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1))
        ).drop("query_blocks", "data_blocks")

    def best_of_blocks(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        found = DualTreeSearch(
            matrix(q["v"], width), q["id"].to_numpy(), matrix(d["v"], width), d["id"].to_numpy(), k, q["floor"].to_numpy()
        ) if len(q) and len(d) else None
        if found is None:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        keep = found.found != _NO_ID
        return pd.DataFrame({
            "query_id": np.repeat(q["id"].to_numpy(), keep.sum(1)), "id": found.found[keep],
            "score": found.scores[keep].astype(np.int64),
        })

    names = ["query_cell", "query_block", "data_cell", "data_block"]
    found = (
        in_blocks(asked, "query", "data").groupBy(*names)
        .cogroup(in_blocks(placed, "data", "query").groupBy(*names))
        .applyInPandas(best_of_blocks, "query_id long, id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
