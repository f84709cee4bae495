"""Readers for the delivered text files: the symbol directory and staged bar CSVs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake import schemas
from barlake.functions.columns import decoded_file_name
from barlake.operators.directory import ordered_positions


def normalized_name(name: str) -> str:
    """A raw header name lower-cased, with each space turned into '_'."""
    return name.lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalized header name."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_order``, a sortable key that follows the lines' order in their files.

    Spark reads a file in byte-range splits and keeps each split's lines in
    order within a task.  The key is (file path, split start, increasing id
    within the task), so sorting on it restores file order even though the
    splits were read in parallel and packed into tasks by size.
    """
    return df.withColumn(
        "_file_order",
        F.struct(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("id"),
        ),
    )


DIRECTORY_FILE_SCHEMA = T.StructType(
    [T.StructField(h, T.StringType(), True) for h in schemas.DIRECTORY_FILE_HEADERS]
)


def read_symbol_directory(spark: SparkSession, path: str) -> DataFrame:
    """The exchange's pipe-delimited symbol directory, typed, trailer line included.

    Header names are normalized (``Round Lot Size`` becomes
    ``round_lot_size``); ``round_lot_size`` is a double and everything else
    text.  Empty fields read as null, while tickers such as ``NA`` stay text.
    The feed does not quote fields, so quote characters are read as text.
    ``line_no`` is each data line's 1-based position in the file.  The header
    is checked against the expected names, so a reordered file is an error
    rather than silently misread.
    """
    raw = (
        spark.read.schema(DIRECTORY_FILE_SCHEMA)
        .option("sep", "|")
        .option("quote", "\u0000")
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    ordered = ordered_positions(with_file_order(raw), "_file_order")
    typed = normalize_headers(ordered.drop("_file_order"))
    return typed.select(
        F.col("position").alias("line_no"),
        *[
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schemas.LISTINGS.fields
            if f.name != "line_no"
        ],
    )


def read_csv(spark: SparkSession, uri: str, schema: T.StructType | None = None) -> DataFrame:
    """One CSV (file or folder) with a header, typed by ``schema`` or by inference.

    Inference scans the data once more and is meant for exploration; jobs pass
    a schema.  Remote stores work through their Hadoop filesystem URI
    (``s3a://bucket/key`` with the ``spark.hadoop.fs.s3a.*`` settings).
    """
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(uri)


def read_staged_directory(spark: SparkSession, uri: str, infer: bool = True) -> DataFrame:
    """The staged cleaned directory, with inferred types (as the load job reads it)."""
    return normalize_headers(read_csv(spark, uri, None if infer else schemas.LISTINGS))


def _relative_source(root: str) -> F.Column:
    """Object path below ``root``, decoded from the file URI Spark reports."""
    path = decoded_file_name(F.col("_metadata.file_path"))
    base = root.rstrip("/").split("://", 1)[-1]
    return F.regexp_extract(path, "^.*?" + _escape_regex(base) + "/(.*)$", 1)


def _escape_regex(text: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in text)


def _read_layout(spark: SparkSession, root: str, folder: str, schema: T.StructType) -> DataFrame:
    """Objects of one layout; a lake without that layout's folder gives no rows."""
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("recursiveFileLookup", True)
    )
    try:
        return reader.csv(f"{root.rstrip('/')}/{folder}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema).withColumn(
            "_metadata",
            F.struct(
                F.lit(None).cast("string").alias("file_path"),
                F.lit(None).cast("timestamp").alias("file_modification_time"),
            ),
        )


def read_bar_lake(spark: SparkSession, root: str, with_write_time: bool = False) -> DataFrame:
    """Every staged bar CSV under ``root``, in both layouts, as one relation.

    ``symbol_hist/<SYMBOL>`` objects carry a trailing symbol column;
    ``hist/<SYMBOL>.csv`` objects have none and get a null symbol (recover it
    from ``source_file``).  Headers must match their layout, checked by name.
    Volume stays text exactly as written: frames with gaps write whole
    numbers as ``20.0``, which a whole-number type would read as null.
    ``source_file`` is the object's path below the root.  With
    ``with_write_time`` a ``written_at`` column carries each object's
    modification time, the delivery time of a lake that records no other.
    """
    newer = _read_layout(spark, root, "symbol_hist", schemas.BAR_FILE_SCHEMA)
    older = _read_layout(spark, root, "hist", schemas.BAR_FILE_SCHEMA_NO_SYMBOL).withColumn(
        "symbol", F.lit(None).cast("string")
    )
    out = []
    for part in (newer, older):
        out.append(
            part.select(
                F.col("Date").alias("transaction_date"),
                F.col("Open").alias("open"),
                F.col("High").alias("high"),
                F.col("Low").alias("low"),
                F.col("Close").alias("close"),
                F.col("Adj Close").alias("adj_close"),
                F.col("Volume").alias("volume"),
                "symbol",
                _relative_source(root).alias("source_file"),
                *(
                    [F.col("_metadata.file_modification_time").alias("written_at")]
                    if with_write_time
                    else []
                ),
            )
        )
    return out[0].unionByName(out[1])


def staged_lines_from_lake(lake: DataFrame) -> DataFrame:
    """Shape rows of :func:`read_bar_lake` (read ``with_write_time``) as staged lines.

    Volume text becomes a number through a decimal, so ``20.0`` reads as 20.
    The object's write time stands in for the download time, so the bar load
    keeps the newest object's values for each symbol and day.
    """
    return lake.select(
        "source_file",
        F.col("transaction_date").alias("trade_date"),
        "open",
        "high",
        "low",
        "close",
        "adj_close",
        F.col("volume").try_cast("decimal(38,6)").cast("double").alias("volume"),
        "symbol",
        F.lit(None).cast("bigint").alias("fetch_id"),
        F.col("written_at").alias("fetched_at"),
    )
