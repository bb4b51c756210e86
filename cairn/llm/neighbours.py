"""Nearest-neighbour search with vantage-point trees.

The vectors are dealt into shards of bounded size, each with a tree of its own.
A tree node splits its vectors by their distance to one of them, the vantage
point.  By the triangle inequality, the far side of a split can't hold a nearer
neighbour if the query is further from the border than from its worst neighbour
so far.  ``relaxation`` multiplies that bound: 1 searches exactly, less skips more.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128


def distances(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Euclidean distances of each query to each vector, some queries at a time."""
    out, step = np.empty((len(queries), len(vectors))), max(1, (1 << 21) // max(1, vectors.size))
    for i in range(0, len(queries), step):
        out[i:i + step] = np.sqrt(((queries[i:i + step, None] - vectors[None]) ** 2).sum(axis=-1))
    return out


class VantagePointTree:
    """Tree over the rows of ``vectors``; ``ids`` break ties between equal distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.repeated = len(np.unique(ids)) < len(ids)
        self.root = self._build(np.arange(len(ids)), np.random.default_rng(len(ids)))

    def _build(self, rows: np.ndarray, random: np.random.Generator):
        if len(rows) <= LEAF:
            return rows
        point = self.vectors[random.choice(rows)]
        far = distances(point[None], self.vectors[rows])[0]
        border = np.median(far)
        inside = far < border
        if not inside.any():  # half of the vectors are equal to the point
            inside[: len(rows) // 2] = True
            return None, 0.0, self._build(rows[inside], random), self._build(rows[~inside], random)
        return point, border, self._build(rows[inside], random), self._build(rows[~inside], random)

    def search(self, own: np.ndarray, queries: np.ndarray, k: int,
               relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest of each query, but for the query's own id.

        Of an id with several vectors only the nearest takes a place."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if not len(active):
                return
            if isinstance(node, np.ndarray):
                near = distances(queries[active], self.vectors[node])
                near[own[active][:, None] == self.ids[node][None]] = np.inf
                better = (near <= best[active, -1:]).any(axis=1)
                active, near = active[better], near[better]
                both = np.hstack([best[active], near])
                ids = np.hstack([found[active], np.broadcast_to(self.ids[node], near.shape)])
                if self.repeated:
                    order = np.lexsort((both, ids), axis=-1)
                    both, ids = np.take_along_axis(both, order, 1), np.take_along_axis(ids, order, 1)
                    both[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
                order = np.lexsort((ids, both), axis=-1)[:, :k]
                best[active] = np.take_along_axis(both, order, 1)
                found[active] = np.take_along_axis(ids, order, 1)
                return
            point, border, inner, outer = node
            if point is None:
                visit(inner, active)
                visit(outer, active)
                return
            gap = distances(queries[active], point[None])[:, 0] - border
            near, far = active[gap < 0], active[gap >= 0]
            visit(inner, near)
            visit(outer, far)
            visit(outer, near[-gap[gap < 0] <= relaxation * best[near, -1]])
            visit(inner, far[gap[gap >= 0] <= relaxation * best[far, -1]])

        visit(self.root, np.arange(len(queries)))
        return best, found


def usable(vector: Column) -> Column:
    """Whether a vector has a length to compare: finite components only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, *, k: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding", relaxation: float = 1.0, shard_rows: int = 16_384,
            query_rows: int = 16_384) -> DataFrame:
    """The ``k`` nearest vectors of every query row among all other rows.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    Euclidean distance in double precision; equal distances rank by id.  Vectors
    that are NULL, zero or hold NULL or non-finite components take no part, nor do
    rows without an id.  Repeated rows count once; of an id with several vectors the
    nearest counts.  Vectors are compared with others of the same length only.
    """
    rows = vectors.where(F.col(vec_id).isNotNull() & usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.size(vector).alias("dims"), F.coalesce(is_query, F.lit(False)).alias("query"))
    total, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(1, ceil(total / shard_rows)), max(1, ceil(queries / query_rows))

    def dealt(df: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id", "v", F.lit(own)), F.lit(n)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    keys = ["dims", "shard", "block"]
    candidates = dealt(rows.drop("query"), "shard", shards, "block", blocks).groupBy(*keys)
    asked = dealt(rows.where("query").drop("query"), "block", blocks, "shard", shards).groupBy(*keys)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            def matrix(t: pa.Table) -> np.ndarray:
                flat = t["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                return flat.reshape(t.num_rows, -1)

            own, ids, points = right["id"].to_numpy(), left["id"].to_numpy(), matrix(left)
            order = np.lexsort((*points.T, ids))  # repeated rows lie side by side
            ids, points = ids[order], points[order]
            new = np.append(True, (ids[1:] != ids[:-1]) | (points[1:] != points[:-1]).any(axis=1))
            tree = VantagePointTree(ids[new], points[new])
            score, found = tree.search(own, matrix(right), k, relaxation)
            real = np.isfinite(score)
            out = {"query_id": np.repeat(own, k)[real.ravel()], "vec_id": found[real], "score": score[real]}
        return pa.table({n: pa.array(v, t) for (n, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.float64()))})

    hits = candidates.cogroup(asked).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    hits = hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
