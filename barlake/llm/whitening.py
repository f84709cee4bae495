"""Whitening of whole-number embeddings along their leading principal components."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.eigenvalues import leading_eigenpairs
from barlake.llm.scratch import saved
from barlake.llm.vector_arrays import matrix


@dataclass
class Whitening:
    """What all vectors have in common: their number, sums and covariance.

    ``centre`` holds whole numbers next to the means, which keep products small.
    """

    n: int
    sums: list[int]
    centre: np.ndarray
    covariance: np.ndarray
    variances: np.ndarray
    directions: np.ndarray


def whiten(
    vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector's place along the ``components`` directions of greatest variance.

    ``vectors`` has an id and an array of whole numbers, such as quantised
    embeddings.  The directions are unit eigenvectors of the covariance of all
    vectors (divisor n), numbered from 1 by falling variance.  Returns a row for
    each vector and component:

    * the id and ``component``,
    * ``n``, the number of vectors,
    * ``deviation``, the exact sum over dimensions of ``(n*x - sum)^2``; null
      if it passes 64 bits,
    * ``whitened``, the centred vector's projection over the standard deviation
      along the component,
    * ``explained``, the component's share of the total variance,
    * ``identity_error``, the largest difference between the covariance of all
      whitened vectors and the identity.

    Null vectors and vectors with a null entry are left out; repeated rows
    count and return each time.  A shorter vector counts as filled up with
    zeros.  Directions without variance are no components, so fewer come back
    if the vectors span fewer dimensions, and none if they are all equal.

    Products are summed around whole numbers near the means: the covariance is
    exact as long as each sum of products stays below 2^53.  Tasks send one sum
    for each pair of dimensions, and only those sums reach the driver.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull()))
    fit = fit_whitening(usable, components)
    found = len(fit.variances)
    names = [f"c{i}" for i in range(found)]
    rows = saved(usable.mapInArrow(_projected(fit), ", ".join(
        [f"id {usable.schema['id'].dataType.simpleString()}", "deviation long", *(f"{c} double" for c in names)])), "whitened")
    pairs = list(combinations_with_replacement(range(found), 2))
    covariances = rows.agg(F.count("*"), *(F.covar_pop(names[i], names[j]) for i, j in pairs)).first()[1:]
    error = max((abs(v - (i == j)) for v, (i, j) in zip(covariances, pairs) if v is not None), default=None)
    total = float(np.trace(fit.covariance))
    listed = F.array(*(F.struct(F.lit(i + 1).alias("component"), F.col(c).alias("whitened"),
                                F.lit(float(fit.variances[i]) / total).alias("explained")) for i, c in enumerate(names)))
    empty = "array<struct<component:int,whitened:double,explained:double>>"
    return rows.withColumn("of", F.explode(listed if names else F.array().cast(empty))).select(
        F.col("id").alias(id_col), "of.component", F.lit(fit.n).cast("long").alias("n"), "deviation",
        "of.whitened", "of.explained", F.lit(error).cast("double").alias("identity_error"))


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """Sums, covariance and leading components of ``vectors`` (``id``, ``vector``)."""
    per_place = vectors.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(
        F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"))
    counted = {r["i"]: int(r["sum"]) for r in per_place.collect()}
    n = vectors.count()
    sums = [counted[i] for i in sorted(counted)]
    centre = np.array([round(s / n) for s in sums], np.int64)
    width = len(sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            near = (matrix(batch["vector"], width, np.int64) - centre).astype(float)
            total += near.T @ near
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "product"])

    moments = np.zeros((width, width))
    for r in vectors.mapInArrow(products, "i long, j long, product double").groupBy("i", "j").agg(
            F.sum("product").alias("product")).collect():
        moments[r["i"], r["j"]] = r["product"]
    off = np.array([s - n * int(c) for s, c in zip(sums, centre)], float) / max(n, 1)
    covariance = moments / max(n, 1) - np.outer(off, off)
    variances, directions = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, centre, covariance, variances, directions)


def _projected(fit: Whitening):
    """A function that projects batches of vectors on the components."""
    n, centre, width = fit.n, fit.centre, len(fit.sums)
    rest = np.array([s - n * int(c) for s, c in zip(fit.sums, centre)], np.int64)
    scaled = fit.directions / np.sqrt(fit.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = matrix(batch["vector"], width, np.int64) - centre
            placed = (near - rest / max(n, 1)) @ scaled
            size = ((near * float(n) - rest) ** 2).sum(axis=1)
            with np.errstate(over="ignore"):
                deviation = ((near * n - rest) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(deviation, mask=size > 2.0**63 * (1 - 1e-9)), *(pa.array(c) for c in placed.T)],
                ["id", "deviation", *(f"c{i}" for i in range(placed.shape[1]))])

    return run
