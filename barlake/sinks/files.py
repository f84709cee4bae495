"""File writers: staged CSV copies and one CSV folder per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barlake.schemas import BARS, BAR_COLUMNS

# Options of every CSV the library writes: a header row, blanks kept as written.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, uri: str, sep: str = ",") -> None:
    """Write ``df`` as CSV with a header, replacing any previous copy at ``uri``.

    Leading and trailing blanks are kept (names in the directory carry them).
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("sep", sep).csv(uri)


def write_bars_per_symbol(bars: DataFrame, root: str) -> None:
    """Write each symbol's bars to its own CSV folder under ``root``.

    Folders are ``symbol=<SYMBOL>`` (Spark escapes characters that are unsafe
    in paths and restores them on read).  Rewriting replaces only the folders
    of symbols present in ``bars``; other symbols' folders stay as they are.
    Each symbol's rows go to one task, so every folder gets a single file;
    merged bars hold one row per symbol and trading day, which bounds what a
    task writes for one symbol.
    """
    spread = bars.repartition("symbol").sortWithinPartitions("symbol", "transaction_date")
    (
        spread.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy("symbol")
        .csv(root)
    )


def read_bars_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Read folders written by :func:`write_bars_per_symbol`.

    The schema is given, so the symbol taken from the folder name stays text
    (``001`` is not turned into a number).
    """
    schema = T.StructType([f for f in BARS.fields])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(root)
        .select(BAR_COLUMNS)
    )
