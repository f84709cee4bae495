"""Approximate search for the nearest vectors through a few random projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.vector_arrays import matrix

_LEAF_ROWS = 128
_QUERY_ROWS = 512
_FOUND = "query_id long, vec_id long, score double"


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    certainty: float = 0.95,
    dimensions: int = 8,
    shard_rows: int = 16_384,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, nearly always.

    Each of a query's true neighbours is found with a probability of at least
    ``certainty``; scores are exact, in double precision.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the smaller
    id.  A query's own row (its id) is no candidate, and queries with fewer
    than ``k`` candidates get them all.  Rows with a null id, and vectors that
    are null, zero or hold a null or non-finite entry take no part.  A shorter
    vector counts as filled up with zeros.  Rows that share an id are all
    searched; as queries they return their neighbours once for each row.

    Vectors are dealt into shards of about ``shard_rows``.  One more entry gives
    all vectors of a shard the same length, which makes the largest inner
    product the smallest distance.  Projected on ``dimensions`` (an even number)
    normally distributed directions, a squared distance becomes that distance
    times a chi-square variable.  A kd-tree over the projections yields each
    query's candidates by projected distance, and they are verified on the whole
    vectors.  The search stops once a vector closer than the k-th best so far
    would, with probability ``certainty``, have had a smaller projection than
    those still to come.

    A shard's tree is built once, in one task, and all queries stream past it in
    blocks, so memory doesn't grow with their number.
    """
    vectors, queries = (_usable(t, id_col, vector_col) for t in (vectors, queries))
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0)
    shards = max(1, math.ceil(n / shard_rows))
    number = F.row_number().over(Window.partitionBy("id").orderBy("vector"))
    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                           F.lit(0).alias("row"), "id", "vector")
    asked = queries.withColumn("row", number).select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "row", "id", "vector")
    # Within a shard the vectors (row 0) come before the queries.
    streams = dealt.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", F.col("row") > 0)
    found = streams.mapInArrow(_searched(k, width, certainty, dimensions), "row int, " + _FOUND)
    order = Window.partitionBy("query_id", "row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    numbers = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return numbers.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def _searched(k: int, width: int, certainty: float, dimensions: int):
    """A function over batches sorted by shard, each shard's vectors before its queries."""
    reach = chi_square_quantile(certainty, dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            shards, rows = batch["shard"].to_numpy(), batch["row"].to_numpy()
            ids, table = batch["id"].to_numpy(), matrix(batch["vector"], width)
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(rows > 0) != 0)) + 1
            for at in np.split(np.arange(len(ids)), cuts):
                if not len(at):
                    continue
                if shards[at[0]] != shard:
                    shard, parts, tree = shards[at[0]], [], None
                if not rows[at[0]]:
                    parts.append((ids[at], table[at]))
                    continue
                if tree is None and parts:
                    tree = ProjectionTree(*(np.concatenate(p) for p in zip(*parts)), dimensions, seed=int(shard))
                    parts = []
                for block in np.split(at, range(_QUERY_ROWS, len(at), _QUERY_ROWS)) if tree else []:
                    query, vec_ids, scores = tree.search(ids[block], table[block], k, reach)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(rows[block][query]), pa.array(ids[block][query]), pa.array(vec_ids), pa.array(scores)],
                        ["row", "query_id", "vec_id", "score"])

    return run


def chi_square_quantile(probability: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below."""
    def below(x: float) -> float:
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        return 1 - math.exp(-x / 2) * total

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class ProjectionTree:
    """Vectors in the boxes of a kd-tree over their random projections."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, dimensions: int, seed: int):
        lengths = (vectors**2).sum(axis=1)
        self.longest = lengths.max()
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, dimensions))
        projected = vectors @ self.directions[:-1] + np.sqrt(self.longest - lengths)[:, None] * self.directions[-1]
        leaves = list(_leaves(projected, np.arange(len(ids))))
        order = np.concatenate(leaves)
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.append(0, np.cumsum([len(rows) for rows in leaves]))
        self.lows = np.array([projected[rows].min(axis=0) for rows in leaves])
        self.highs = np.array([projected[rows].max(axis=0) for rows in leaves])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best ``k`` found for each query, as its place, the vector's id and the score."""
        points = queries @ self.directions[:-1]
        away = np.zeros((len(ids), len(self.lows)))
        for d in range(points.shape[1]):
            p = points[:, d, None]
            away += np.maximum(0, np.maximum(self.lows[:, d] - p, p - self.highs[:, d])) ** 2
        order = np.argsort(away, axis=1, kind="stable")
        lengths = (queries**2).sum(axis=1)
        found = np.empty(0, int), np.empty(0, int), np.empty(0)
        least = np.full(len(ids), -np.inf)
        active, done, step = np.arange(len(ids)), 0, 1
        while len(active) and done < order.shape[1]:
            nearest = order[active, done: done + step]
            found = self._verified(np.repeat(active, nearest.shape[1]), nearest.ravel(), ids, queries, least, found, k)
            query, _, scores = found
            full = np.bincount(query, minlength=len(ids)) >= k
            worst = np.full(len(ids), np.inf)
            np.minimum.at(worst, query, scores)
            least = np.where(full, worst, -np.inf)
            done += step
            step = max(1, done // 4)
            if done < order.shape[1]:
                # Squared distance of the k-th best, and the smallest projected one to come.
                kth = np.maximum(0, lengths[active] + self.longest - 2 * least[active])
                active = active[away[active, order[active, done]] <= reach * kth]
        query, rows, scores = found
        return query, self.ids[rows], scores

    def _verified(self, query, leaf, ids, queries, least, found, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``found`` with the vectors of these leaves that are among their query's best."""
        better = [found]
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            of, at = query[group], leaf[group[0]]
            rows = slice(self.starts[at], self.starts[at + 1])
            scores = queries[of] @ self.vectors[rows].T
            # Rounding must not hide a vector that ties with the k-th best.
            slack = 1e-12 * (1 + np.abs(scores))
            i, j = np.nonzero((scores + slack >= least[of][:, None]) & (ids[of][:, None] != self.ids[rows]))
            q, r = of[i], j + rows.start
            # Summed row by row, so that equal vectors score the same to the last digit.
            better.append((q, r, (queries[q] * self.vectors[r]).sum(axis=1)))
        query, rows, scores = (np.concatenate(part) for part in zip(*better))
        order = np.lexsort((self.ids[rows], -scores, query))
        query, rows, scores = query[order], rows[order], scores[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return query[best], rows[best], scores[best]


def _leaves(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of nearby points, cut at the median of the widest side; equal points stay together."""
    part = points[rows]
    spread = part.max(axis=0) - part.min(axis=0)
    side = part[:, spread.argmax()]
    middle = np.median(side)
    left = side <= middle if (side > middle).any() else side < middle
    if len(rows) <= _LEAF_ROWS or not left.any():
        yield rows
        return
    yield from _leaves(points, rows[left])
    yield from _leaves(points, rows[~left])
