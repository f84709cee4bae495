"""Relational building blocks models are written with."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate relations by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def filter_equals(model: DataFrame, column: str, value) -> DataFrame:
    """A model built on another: its rows whose ``column`` equals ``value``."""
    return model.where(F.col(column) == F.lit(value))
