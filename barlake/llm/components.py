"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.scratch import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it reaches.

    Returns ``node`` and ``component``.  Edges with a null end and loops are
    ignored.  Each round points every node's neighbours at the smallest node
    around it, first the larger neighbours and then the smaller ones, until
    every component is a star around its smallest node; the number of rounds
    grows with the logarithm of the longest path.  Minima are combined before
    they are shuffled, so a node with very many neighbours stays cheap.
    """
    links = saved(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    state = _state(links)
    while state[0]:
        links = saved(_point_smaller(_point_larger(links)), "edges")
        before, state = state, _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _state(links: DataFrame) -> tuple:
    """Number of edges and a checksum, equal for equal sets of edges."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def _point_larger(links: DataFrame) -> DataFrame:
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("least"))
    return (
        around.join(least, "a").where("b > a")
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
    )


def _point_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()
