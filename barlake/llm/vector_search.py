"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import saved

_LEAF_ROWS = 64

_FOUND = "query_id long, vec_id long, score double"


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = 8192,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    Both tables have an id and an array of numbers.  A query's own row (its id)
    is no candidate; equal scores go to the smaller id.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score`` (double, exact for whole-number
    components as long as it stays below 2^53); fewer than ``k`` rows if there
    are fewer candidates.  Rows with a null id, a null vector or a null or
    non-finite component take no part; a shorter vector counts as filled up
    with zeros.

    Vectors are dealt into shards of about ``shard_rows`` and queries into
    blocks of that size.  Each shard has a ball tree, searched by branch and
    bound.  A block starts in one shard; the k-th best scores it finds there go
    along to all the others, where they prune from the start.
    """
    vectors, queries = (_usable(t, id_col, vector_col) for t in (vectors, queries))
    shards, blocks = (max(1, math.ceil(t.count() / shard_rows)) for t in (vectors, queries))
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    home = F.pmod("block", F.lit(shards))
    every_block = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))

    first = saved(
        _searched(every_block.where(F.col("shard") == home),
                  asked.withColumn("shard", home).withColumn("least", F.lit(None).cast("double")), k),
        "first-shard",
    )
    reached = first.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") >= k)
    informed = asked.join(reached.select(F.col("query_id").alias("id"), "least"), "id", "left")
    others = _searched(every_block.where(F.col("shard") != home),
                       informed.withColumn("shard", every_shard).where(F.col("shard") != home), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = first.unionByName(others).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    numbers = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return numbers.where(F.col("id").isNotNull() & finite)


def _searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    def search(left, right):
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        size = max(_width(left), _width(right))
        tree = BallTree(left["id"].to_numpy(), _matrix(left, size))
        least = right["least"].to_numpy()
        return tree.search(right["id"].to_numpy(), _matrix(right, size), k, np.nan_to_num(least, nan=-np.inf))

    groups = ["shard", "block"]
    return vectors.groupBy(*groups).cogroup(queries.groupBy(*groups)).applyInArrow(search, _FOUND)


def _width(table: pa.Table) -> int:
    return max((len(v) for v in table["vector"]), default=0)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    lists = table["vector"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


class BallTree:
    """Vectors in nested balls, cut in half along the direction of widest spread."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray) -> tuple:
        part = self.vectors[rows]
        centre = part.mean(axis=0)
        radius = np.sqrt(((part - centre) ** 2).sum(axis=1).max())
        if len(rows) <= _LEAF_ROWS or not radius:
            return centre, radius, np.sort(rows), None
        far = part[((part - centre) ** 2).sum(axis=1).argmax()]
        side = np.argsort((part - centre) @ (far - centre), kind="stable")
        half = len(rows) // 2
        return centre, radius, None, (self._node(rows[side[:half]]), self._node(rows[side[half:]]))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> pa.Table:
        """The best ``k`` of each query that reach the score ``least`` it already has."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        scores = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), len(self.ids))
        least = least.copy()

        def bound(node, active):
            # No vector in the ball can score more; rounding must not hide one.
            top = queries[active] @ node[0] + lengths[active] * node[1]
            return top + 1e-9 * (np.abs(top) + lengths[active] * (node[1] + 1))

        def visit(node, active):
            active = active[bound(node, active) >= least[active]]
            if not len(active):
                return
            _, _, rows, halves = node
            if halves is None:
                new = queries[active] @ self.vectors[rows].T
                new[query_ids[active][:, None] == self.ids[rows]] = -np.inf
                all_scores = np.hstack([scores[active], new])
                all_rows = np.hstack([found[active], np.broadcast_to(rows, new.shape)])
                best = np.lexsort((all_rows, -all_scores))[:, :k]
                scores[active] = np.take_along_axis(all_scores, best, 1)
                found[active] = np.take_along_axis(all_rows, best, 1)
                least[active] = np.maximum(least[active], scores[active, k - 1])
                return
            nearer = bound(halves[0], active) >= bound(halves[1], active)
            for group, order in ((active[nearer], halves), (active[~nearer], halves[::-1])):
                for half in order:
                    if len(group):
                        visit(half, group)

        visit(self.root, np.arange(len(queries)))
        query, place = np.nonzero(scores > -np.inf)
        return pa.table({"query_id": query_ids[query], "vec_id": self.ids[found[query, place]],
                         "score": scores[query, place]})
