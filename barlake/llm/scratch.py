"""Intermediate tables in the shared folder, so a lost executor costs one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below ``spark.checkpoint.dir`` and read it back.

    The result has no lineage to recompute, is columnar and compressed, and
    its size on disk tells the planner which joins may broadcast it.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_small(big: DataFrame, small: DataFrame, on, how: str = "inner", most_rows: int = 1_000_000) -> DataFrame:
    """Join a table of texts with a saved table, without moving the texts if that is small.

    ``small`` comes from :func:`saved`, so counting it reads file footers only.
    Up to ``most_rows`` rows it is broadcast; beyond that both sides are
    shuffled, with the same result.
    """
    return big.join(F.broadcast(small) if small.count() <= most_rows else small, on, how)
