"""Clean the symbol directory and derive the list of symbols to request."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import security_class
from barlake.session import checkpointed


def drop_test_issues(listings: DataFrame) -> DataFrame:
    """Lines whose test flag is exactly 'N' (case-sensitive, untrimmed).

    Test listings go, and so do lines with a null or unknown flag, which
    removes the file's trailer line.  Repeated lines stay repeated.
    """
    return listings.where(F.col("test_issue") == "N")


def classify_securities(directory: DataFrame) -> DataFrame:
    """Each cleaned line's class: 'stock', 'etf' or 'neither'."""
    return directory.select(
        "line_no", "symbol", "etf", security_class("etf").alias("security_class")
    )


def count_symbols(directory: DataFrame) -> DataFrame:
    """Lines kept, and the non-null symbols among them (repeats counted)."""
    return directory.agg(
        F.count(F.lit(1)).alias("line_count"), F.count("symbol").alias("symbol_count")
    )


def symbol_universe(directory: DataFrame) -> DataFrame:
    """Symbols to request: the NASDAQ spelling of every cleaned line, unchanged."""
    return directory.select("line_no", F.col("nasdaq_symbol").alias("symbol"))


def ordered_positions(df: DataFrame, order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``position``, the 1-based rank of each row by a unique ``order_col``.

    The rows are range-partitioned on ``order_col`` and numbered within each
    partition; each partition's starting offset comes from a running sum
    over the per-partition counts, a table with one row per partition that
    is broadcast back.  No step gathers the rows into a single task.  The
    partitioned rows are checkpointed: range bounds come from a sample, so
    numbers and counts must not each partition the rows anew.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = checkpointed(df.repartitionByRange(n, order_col).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order_col))
    )
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_base"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_base") + F.col("_local")).cast("bigint"))
        .drop("_part", "_local", "_base")
    )


def slice_symbols(universe: DataFrame, offset: int = 0, limit: int | None = 3000) -> DataFrame:
    """A download batch: ``limit`` symbols from position ``offset`` in file order.

    A limit of None or 0 means every row after ``offset``.  Positions are
    1-based over the whole list, in ``line_no`` order, and null symbols hold
    positions like any other.
    """
    numbered = ordered_positions(universe, "line_no")
    cond = F.col("position") > offset
    if limit:
        cond = cond & (F.col("position") <= offset + limit)
    return numbered.where(cond).select("line_no", "symbol", "position")


def preview(df: DataFrame, n: int = 20, order_by: str = "line_no") -> DataFrame:
    """The first ``n`` rows by ``order_by``, as a connectivity check shows them."""
    return df.orderBy(order_by).limit(n)


def spelling_mismatches(directory: DataFrame, bars: DataFrame) -> DataFrame:
    """Lines whose exchange and request spellings differ, with the bars tagged the request way.

    Such bars are stored under ``nasdaq_symbol`` but the fact tables match
    on ``symbol``, so they reach neither table; ``bar_count`` says how many.
    """
    lines = directory.where(
        F.col("symbol").isNotNull()
        & F.col("nasdaq_symbol").isNotNull()
        & (F.col("symbol") != F.col("nasdaq_symbol"))
    ).select("line_no", "symbol", "nasdaq_symbol")
    counts = bars.groupBy(F.col("symbol").alias("nasdaq_symbol")).agg(
        F.count(F.lit(1)).alias("bar_count")
    )
    return lines.join(counts, "nasdaq_symbol", "left").select(
        "line_no",
        "symbol",
        "nasdaq_symbol",
        F.coalesce(F.col("bar_count"), F.lit(0)).cast("bigint").alias("bar_count"),
    )
