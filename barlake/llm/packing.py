"""Packing of tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import saved
from barlake.llm.text_arrays import text_bytes
from barlake.llm.tokenizing import word_ids

_RANKED_TOGETHER = 200_000


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every document, followed by ``end_id``, in sequences of ``length`` tokens.

    Documents longer than a sequence are cut into pieces of ``length`` tokens,
    of which the last may be shorter; no other document is cut.  Pieces go
    from long to short, each into the fullest sequence that still has room.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (tokens of
    the document before it), ``length``, ``ids_crc32`` (of its token ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` (its place
    there, without gaps).  Null and empty texts are one piece of one token.

    Best-fit decreasing sees nothing of a piece but its length, so it runs on
    the number of pieces of each length: a table of ``length`` rows, whatever
    the size of the corpus.  ``tokenizer`` is a file that executors can read.
    """
    pieces = saved(_pieces(docs, tokenizer, length, end_id, id_col, text_col), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = best_fit(counts, length)
    spread = max(1, math.ceil(sum(counts.values()) / _RANKED_TOGETHER))
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches):
        plan = shared.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            rank = batch["rank"].to_numpy()
            row = plan[np.searchsorted(keys, batch["length"].to_numpy() << 44 | rank, "right") - 1]
            columns = [batch[name] for name in (id_col, "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                [*(id_col, "piece", "start", "length", "ids_crc32"), "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return _ranked(pieces, id_col, spread).mapInArrow(place, f"{schema}, sequence_id long, offset long")


def _pieces(docs, tokenizer, length, end_id, id_col, text_col) -> DataFrame:
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        words = word_ids(tokenizer)
        for batch in batches:
            data, starts = text_bytes(batch[1])
            rows = []
            for i in range(batch.num_rows):
                ids = words.of_text(data[starts[i]: starts[i + 1]].tobytes()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at: at + 4 * length]
                    rows.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            found = np.array(rows, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays(
                [batch[0].take(pa.array(found[:, 0])), pa.array(found[:, 1].astype(np.int32)),
                 *(pa.array(found[:, k]) for k in (2, 3, 4))],
                [id_col, "piece", "start", "length", "ids_crc32"])

    narrow = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def _ranked(pieces: DataFrame, id_col: str, spread: int) -> DataFrame:
    """Number the pieces of each length from 0.

    A common length is split into ``spread`` groups, numbered apart and then
    shifted by the sizes of the groups before.
    """
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(spread)))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "group").orderBy(id_col, "piece")
    return (
        grouped.withColumn("row", F.row_number().over(within)).join(shifts, ["length", "group"])
        .withColumn("rank", F.col("row").cast("long") - 1 + F.col("shift"))
    )


class _Capacities:
    """A segment tree that finds the least capacity with open sequences in logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.filled = np.zeros(2 * self.leaves, bool)

    def set(self, capacity: int, filled: bool) -> None:
        node = capacity + self.leaves
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] or self.filled[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest open capacity of at least ``least``."""
        node = least + self.leaves
        while not self.filled[node]:
            while node & 1:  # a right child: its parent has nothing further right
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        return node - self.leaves


def best_fit(counts: dict[int, int], length: int) -> np.ndarray:
    """Best-fit decreasing over the number of pieces of each length.

    Returns rows (piece length, first rank, first sequence, offset), ordered by
    length and rank: pieces from that rank on go to consecutive sequences.
    Sequences of equal free space are alike, so runs of them are filled at once.
    """
    tree, open_runs, plan, used = _Capacities(length), {}, [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            free = tree.tightest(size)
            if free is None:
                free, first, many = length, used, -(-left // (length // size))
                used += many
            else:
                first, many = open_runs[free].pop()
                tree.set(free, bool(open_runs[free]))
            each = free // size  # the tightest sequence stays the tightest until it is full
            full = min(many, left // each)
            rest = left - full * each if full < many else 0
            for run, start, into in ((full, first, each), (min(rest, 1), first + full, rest)):
                if run:
                    for layer in range(into):
                        plan.append((size, rank, start, length - free + layer * size))
                        rank += run
                    _open(tree, open_runs, free - into * size, start, run)
                    left -= run * into
            spare = many - full - min(rest, 1)
            if spare:
                _open(tree, open_runs, free, first + many - spare, spare)
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _open(tree: _Capacities, open_runs: dict, free: int, first: int, many: int) -> None:
    if free:
        open_runs.setdefault(free, []).append((first, many))
        tree.set(free, True)
