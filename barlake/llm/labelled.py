"""Bounded samples of labelled texts, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str, text_col: str) -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of their ids.

    ``labels`` has columns ``id`` and ``label``; null ones are dropped.  The
    chosen ids, bounded by ``rows``, are sent to every task that reads texts.
    """
    chosen = labels.where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id").limit(rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("id", "text", "label")


def fitted(sample: DataFrame, fit: Callable[[pa.Table], bytes]) -> bytes:
    """Run ``fit`` on the whole bounded sample in one task; return its model."""

    def run(batches):
        model = fit(pa.Table.from_batches(list(batches), _SAMPLE).sort_by("id"))
        yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.binary())})

    narrow = sample.select(F.col("id").cast("long"), F.col("text").cast("string"), F.col("label").cast("double"))
    found = narrow.repartition(1).mapInArrow(run, "model binary").first()
    # Spark starts no task for a sample that it knows to be empty.
    return bytes(found[0]) if found else fit(_SAMPLE.empty_table())


_SAMPLE = pa.schema([("id", pa.int64()), ("text", pa.string()), ("label", pa.float64())])
