"""Near-duplicate texts by a MinHash join on sets of word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.scratch import saved
from barlake.llm.shingles import band_hashes, band_layout, shingle_hashes

# Texts hashed at a time, so that their arrays stay in the processor's cache.
_BATCH_TEXTS = 256

# Shared n-grams multiplied at a time when a block's sets are compared.
_BATCH_SHINGLES = 2048


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.8,
    words: int = 5,
    recall: float = 0.999,
    block_size: int = 1_000_000,
) -> DataFrame:
    """Group texts whose sets of word n-grams have a Jaccard similarity of ``threshold``.

    Returns one row per input row: the id, ``class_id`` (the smallest id among
    the texts linked with this one, directly or through others) and
    ``n_links`` (other documents at least that similar, copies included).

    Identical texts are compared once.  Texts that agree on a MinHash band
    become candidates; all pairs among connected candidates are then verified
    on their full sets, in blocks of at most ``block_size`` n-grams (a text
    counts 1,000 extra, which bounds their number), so no group has to fit in
    one task and no pair becomes a row.  ``recall`` is the least probability
    that a pair exactly at the threshold becomes a candidate.

    Texts without words, null ones included, have a class of their own and no
    links.  A null id gets a null class.  Rows that share an id share a class.
    """
    bands, rows = band_layout(threshold, recall)
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")
    ).withColumns({"key": F.xxhash64("text"), "key2": F.xxhash64(F.lit(1), "text")})

    def signatures(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(start, _BATCH_TEXTS)
                shingles, starts = shingle_hashes(part["text"], words)
                sizes = np.diff(starts)
                found = band_hashes(shingles, starts, bands, rows).view(np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(np.where(sizes > 0, bands, 0))), pa.int32()), found.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["key"], part["key2"], pa.array(sizes, pa.int64()), lists],
                    ["id", "key", "key2", "size", "bands"])

    signed = saved(
        texts.mapInArrow(signatures, "id long, key long, key2 long, size long, bands array<long>"), "signatures")
    known = signed.where("id is not null")
    copies = known.groupBy("key", "key2").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = known.join(copies, ["key", "key2"]).where("id = first and size > 0")

    # Each band value points its texts at the smallest of them.
    banded = firsts.select("id", F.posexplode("bands").alias("band", "value"))
    buckets = banded.groupBy("band", "value").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(buckets, ["band", "value"]).select(F.col("id").alias("a"), "b"))

    links = _verified(texts, firsts, groups, threshold, words, block_size)
    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    result = (
        copies.join(counts.withColumnRenamed("id", "first"), "first", "left")
        .join(classes.withColumnRenamed("node", "first"), "first", "left")
        .select("key", "key2", F.coalesce("component", "first").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    worded = F.col("size") > 0
    return signed.join(result, ["key", "key2"], "left").select(
        F.col("id").alias(id_col),
        F.when(worded | F.col("id").isNull(), F.when(F.col("id").isNotNull(), F.col("class_id")))
        .otherwise(F.col("id")).alias("class_id"),
        F.when(worded & F.col("id").isNotNull(), F.col("n_links")).otherwise(0).alias("n_links"),
    )


def _verified(texts, firsts, groups, threshold, words, block_size) -> DataFrame:
    """Compare all texts of each candidate group, block against block.

    Returns for each text and block it is linked in: ``id``, ``n_links``, and
    ``root``, the smallest text that its links in this block lead to.
    """
    members = firsts.join(groups.withColumnRenamed("node", "id"), "id").select("id", "component", "size", "copies")
    parts = members.groupBy("component").agg(F.ceil(F.sum(F.col("size") + 1000) / block_size).alias("parts"))
    dealt = (
        members.join(parts, "component")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select("id", "copies", "component", "part",
                F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))
    )

    def compare(key, table):
        return _links(table, key[1].as_py() == key[2].as_py(), threshold, words)

    return saved(
        texts.select("id", "text").join(saved(dealt, "members"), "id")
        .groupBy("component", "p", "q").applyInArrow(compare, "id long, n_links long, root long"),
        "links",
    )


def _links(table: pa.Table, within: bool, threshold: float, words: int) -> pa.Table:
    ids = table["id"].to_numpy()
    common, sizes = _intersections(*shingle_hashes(table["text"].combine_chunks(), words))
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= ids[:, None] != ids[None, :]
    roots = np.where(linked, ids[None, :], ids[:, None]).min(axis=1, initial=np.iinfo(np.int64).max)
    while len(ids):
        lower = np.minimum(roots, np.where(linked, roots[None, :], roots[:, None]).min(axis=1))
        if np.array_equal(lower, roots):
            break
        roots = lower
    if not within:  # links inside one part are counted where it meets itself
        part = table["part"].to_numpy()
        linked &= part[:, None] != part[None, :]
    found = linked @ table["copies"].to_numpy()
    keep = linked.any(axis=1)
    return pa.table({"id": ids[keep], "n_links": pa.array(found[keep], pa.int64()), "root": roots[keep]})


def _intersections(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams that each two sets share, and the size of each set."""
    n = len(starts) - 1
    owner = np.repeat(np.arange(n), np.diff(starts))
    order = np.lexsort((owner, shingles))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    once = new.copy()
    once[1:] |= owner[1:] != owner[:-1]
    column, owner = np.cumsum(new)[once] - 1, owner[once]
    sizes = np.bincount(owner, minlength=n).astype(np.float32)
    shared = np.bincount(column, minlength=1) > 1
    keep = shared[column] if len(column) else np.empty(0, bool)
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(shared.sum()), _BATCH_SHINGLES):
        lo, hi = np.searchsorted(column, [start, start + _BATCH_SHINGLES])
        present = np.zeros((n, _BATCH_SHINGLES), np.float32)
        present[owner[lo:hi], column[lo:hi] - start] = 1
        common += present @ present.T
    return common, sizes
