"""Removal of passages that already occur earlier in the corpus.

A passage is a window of consecutive words.  Texts are grouped into chunks of
neighbouring ids.  A count-min sketch over all windows finds those that may
repeat; only they are compared exactly.  The sketch is cut into slices: every
chunk sends each slice the cells it touches, the slice merges the chunks'
sketches and answers with one bit per cell.  Nothing grows on the driver, no
task holds the whole sketch, and a passage that occurs everywhere is sent
once per chunk.
"""

from __future__ import annotations

import math
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.text_arrays import mix, text_bytes, window_hashes, window_positions, word_hashes

SKETCH_ROWS = 2

# Positions of windows within a chunk take 27 bits, which leaves 36 for cells.
# Larger sketches are sorted without packing.
_INDEX_BITS = 27
_PACKED_CELLS = 1 << 36
_INDEX_MASK = (1 << _INDEX_BITS) - 1

_MESSAGE = "slice int, chunk int, payload binary"
_REPLY = "chunk int, slice int, payload binary"
_BYTES = pa.binary()


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_bytes: int = 16 << 20,
    slice_cells: int = 1 << 24,
) -> DataFrame:
    """Drop every word covered by a window of words that starts earlier too.

    Words are runs of characters other than ASCII white space, unchanged.
    "Earlier" means in a text with a smaller id, or earlier in the same text;
    windows are judged on the input, not on what is left of it.

    Returns one row per input row: the id, ``text`` (the kept words joined by
    one space), ``n_words`` and ``n_removed`` (long).  A null text counts as
    empty; texts shorter than the window stay whole; a null id comes before
    all others; rows that share an id are taken in order of their texts.

    ``chunk_bytes`` is the amount of text one task works on, ``slice_cells``
    the number of counters in a slice of the sketch.  Raise both with the
    memory of the executors on large clusters: messages number chunks times
    slices.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    chunks, n_slices, bounds = _plan(texts, chunk_bytes, slice_cells)

    @F.pandas_udf("int")
    def chunk_of(ids: pd.Series) -> pd.Series:
        keys = ids.fillna(np.iinfo(np.int64).min).astype("int64")
        return pd.Series(np.searchsorted(bounds, keys, "right").astype("int32"))

    parted = texts.withColumn("chunk", chunk_of("id") if chunks > 1 else F.lit(0)).repartition(chunks, "chunk")
    by_chunk = parted.groupBy("chunk")

    def touch(key, table):
        chunk = _Chunk(table, window)
        return _messages(key[0].as_py(), (m for row in range(SKETCH_ROWS)
                                          for m in chunk.touched(row, n_slices, slice_cells)))

    touched = by_chunk.applyInArrow(touch, _MESSAGE)
    repeated = touched.groupBy("slice").applyInArrow(
        lambda table: _merge_cells(table, slice_cells), _REPLY)

    def send(key, table, replies):
        chunk = _Chunk(table, window)
        found = chunk.estimated_repeated(replies, n_slices, slice_cells)
        # The chunk also leaves itself a note, so the last pass needs no sketch.
        note = (-1 - key[0].as_py(), np.packbits(found).tobytes())
        return _messages(key[0].as_py(), [note, *chunk.candidates(found).sent(n_slices)])

    sent = by_chunk.cogroup(repeated.groupBy("chunk")).applyInArrow(send, _MESSAGE)
    known = sent.groupBy("slice").applyInArrow(_merge_windows, _REPLY)

    def clean(key, table, replies):
        chunk = _Chunk(table, window)
        answers = _answers(replies)
        note = np.frombuffer(answers[-1 - key[0].as_py()], np.uint8)
        found = chunk.candidates(np.unpackbits(note, count=len(chunk.hashes)).astype(bool))
        return chunk.cleaned(found.repeats(answers, n_slices))

    return (
        by_chunk.cogroup(known.groupBy("chunk"))
        .applyInArrow(clean, "id long, text string, n_words long, n_removed long")
        .withColumnRenamed("id", id_col)
    )


def _plan(texts: DataFrame, chunk_bytes: int, slice_cells: int) -> tuple[int, int, np.ndarray]:
    """Number of chunks and slices, and the ids at which chunks begin."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, math.ceil(total / chunk_bytes))
    # A word takes over six bytes, so this is some three cells for each window.
    n_slices = max(1, math.ceil(total / 2 / slice_cells))
    if chunks == 1:
        return 1, n_slices, np.empty(0, np.int64)
    shares = [i / chunks for i in range(1, chunks)]
    found = texts.agg(F.percentile_approx("id", F.array(*map(F.lit, shares)), F.lit(20 * chunks))).first()[0]
    return chunks, n_slices, np.unique(np.array(found or [], np.int64))


def _answers(replies: pa.Table) -> dict[int, bytes]:
    return dict(zip(replies["slice"].to_pylist(), replies["payload"].to_pylist(), strict=True))


def _messages(chunk: int, found) -> pa.Table:
    slices, payloads = [], []
    for number, payload in found:
        slices.append(number)
        payloads.append(payload)
    return pa.table({"slice": pa.array(slices, pa.int32()), "chunk": pa.array([chunk] * len(slices), pa.int32()),
                     "payload": pa.array(payloads, _BYTES)})


class _Chunk:
    """The texts of one chunk in id order, with the hashes of their words."""

    def __init__(self, table: pa.Table, window: int):
        self.window = window
        table = table.select(["id", "text"]).combine_chunks()
        self.table = table.sort_by([("id", "ascending")]) if table["id"].null_count == 0 and (
            len(table) == len(table["id"].unique())) else _sorted_with_ties(table)
        self.words, self.firsts = word_hashes(self.table["text"])
        self.starts = window_positions(self.firsts, window)
        self.hashes = window_hashes(self.words, window)[self.starts]

    def _cells(self, row: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order of the windows by cell, their cells, and which differ from the one before."""
        spread = mix(self.hashes + np.uint64(row)) >> np.uint64(24)  # 40 bits
        cell = (spread.astype(np.float64) * (cells / 2.0**40)).astype(np.int64)
        if cells <= _PACKED_CELLS:
            # One sort of (cell, position) packed in 64 bits is much faster than argsort.
            packed = np.sort((cell << _INDEX_BITS) | np.arange(len(cell)))
            order, cell = packed & _INDEX_MASK, packed >> _INDEX_BITS
        else:
            order = np.argsort(cell, kind="stable")
            cell = cell[order]
        new = np.ones(len(cell), bool)
        new[1:] = cell[1:] != cell[:-1]
        return order, cell, new

    def touched(self, row: int, n_slices: int, slice_cells: int):
        """This chunk's sketch row, as the touched cells of each slice."""
        _, cell, new = self._cells(row, n_slices * slice_cells)
        at = np.flatnonzero(new)
        often = np.diff(np.append(at, len(cell))) > 1
        cell = cell[at]
        edges = np.searchsorted(cell, np.arange(n_slices + 1) * slice_cells)
        for number, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if hi > lo:
                yield row * n_slices + number, _pack(cell[lo:hi] - number * slice_cells, often[lo:hi])

    def estimated_repeated(self, replies: pa.Table, n_slices: int, slice_cells: int) -> np.ndarray:
        """Marks the windows whose cells were touched more than once in every sketch row."""
        answer = _answers(replies)
        keep = np.ones(len(self.hashes), bool)
        for row in range(SKETCH_ROWS):
            order, cell, new = self._cells(row, n_slices * slice_cells)
            unique = cell[new]
            edges = np.searchsorted(unique, np.arange(n_slices + 1) * slice_cells)
            bits = [np.unpackbits(np.frombuffer(answer[row * n_slices + i], np.uint8), count=hi - lo)
                    for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if hi > lo]
            if bits:
                keep[order] &= np.concatenate(bits).astype(bool)[np.cumsum(new) - 1]
        return keep

    def candidates(self, keep: np.ndarray) -> _Candidates:
        starts = self.starts[keep]
        return _Candidates(starts, self.hashes[keep], window_hashes(self.words, self.window, 1)[starts])

    def cleaned(self, repeated: np.ndarray) -> pa.Table:
        edge = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edge, repeated, 1)
        np.add.at(edge, repeated + self.window, -1)
        kept = np.cumsum(edge[:-1]) == 0
        counts = np.add.reduceat(np.append(~kept, False), self.firsts[:-1], dtype=np.int64)
        n_words = np.diff(self.firsts)
        counts = np.where(n_words > 0, counts, 0) if len(n_words) else np.empty(0, np.int64)
        data, starts = text_bytes(self.table["text"])
        texts = []
        for i, removed in enumerate(counts):
            words = data[starts[i]: starts[i + 1]].tobytes().split()
            if removed:
                words = compress(words, kept[self.firsts[i]: self.firsts[i + 1]])
            texts.append(b" ".join(words))
        return pa.table({"id": self.table["id"], "text": pa.array(texts, _BYTES).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(counts, pa.int64())})


class _Candidates:
    """Windows that may repeat, in text order, with 96 bits of hash each."""

    def __init__(self, starts: np.ndarray, high: np.ndarray, low: np.ndarray):
        self.starts = starts
        low = (low >> np.uint64(32)).astype(np.uint32)
        self.order = _exact_order(high, low)
        self.high, self.low = high[self.order], low[self.order]
        self.first = _differs(self.high, self.low)

    def _edges(self, high: np.ndarray, n_slices: int) -> np.ndarray:
        bounds = np.array([(i << 64) // n_slices for i in range(n_slices)], np.uint64)
        return np.append(np.searchsorted(high, bounds), len(high))

    def sent(self, n_slices: int):
        """Each different window once, grouped by range of hashes."""
        high, low = self.high[self.first], self.low[self.first]
        edges = self._edges(high, n_slices)
        for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if hi > lo:
                yield i, high[lo:hi].tobytes() + low[lo:hi].tobytes()

    def repeats(self, answer: dict[int, bytes], n_slices: int) -> np.ndarray:
        """First words of all windows that start earlier too, in this chunk or another."""
        edges = self._edges(self.high[self.first], n_slices)
        bits = [np.unpackbits(np.frombuffer(answer[i], np.uint8), count=hi - lo)
                for i, (lo, hi) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if hi > lo]
        if not bits:
            return np.empty(0, np.int64)
        earlier = np.concatenate(bits).astype(bool)[np.cumsum(self.first) - 1]
        return self.starts[self.order[earlier | ~self.first]]


def _sorted_with_ties(table: pa.Table) -> pa.Table:
    order = table.to_pandas().sort_values(["id", "text"], na_position="first", kind="stable").index
    return table.take(pa.array(order))


def _exact_order(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """A stable order that puts equal (high, low) next to each other."""
    order = np.argsort(high)
    new = np.ones(len(high), np.int64)
    new[1:] = high[order][1:] != high[order][:-1]
    if np.any((new[1:] == 0) & (low[order][1:] != low[order][:-1])):
        return np.lexsort((low, high))
    return np.sort((np.cumsum(new) << 32) | order) & 0xFFFFFFFF


def _differs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    new = np.ones(len(high), bool)
    new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    return new


def _pack(cells: np.ndarray, often: np.ndarray) -> bytes:
    """Sorted cells as steps of one byte each, with the few long steps apart."""
    steps = np.diff(cells, prepend=0)
    far = np.flatnonzero(steps > 254)
    near = steps.copy()
    near[far] = 255
    head = np.array([len(cells), len(far)], np.int64).tobytes()
    return head + steps[far].tobytes() + near.astype(np.uint8).tobytes() + np.packbits(often).tobytes()


def _unpack(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    size, n_far = np.frombuffer(payload, np.int64, 2)
    far = np.frombuffer(payload, np.int64, n_far, 16)
    at = 16 + 8 * n_far
    steps = np.frombuffer(payload, np.uint8, size, at).astype(np.int64)
    steps[steps == 255] = far
    return np.cumsum(steps), np.unpackbits(np.frombuffer(payload, np.uint8, -1, at + size), count=size).astype(bool)


def _merge_cells(table: pa.Table, slice_cells: int) -> pa.Table:
    """Add up the chunks' sketches of one slice; answer which cells count two or more."""
    count = np.zeros(slice_cells, np.uint8)
    payloads = table["payload"].to_pylist()
    for payload in payloads:
        cells, often = _unpack(payload)
        count[cells] = np.minimum(count[cells] + np.where(often, 2, 1), 2)
    bits = [np.packbits(count[_unpack(payload)[0]] > 1).tobytes() for payload in payloads]
    return pa.table({"chunk": table["chunk"], "slice": table["slice"], "payload": pa.array(bits, _BYTES)})


def _merge_windows(table: pa.Table) -> pa.Table:
    """Answer for each chunk which of its windows occur in an earlier chunk."""
    if table["slice"][0].as_py() < 0:
        return table.select(["chunk", "slice", "payload"])
    table = table.sort_by("chunk")
    payloads = table["payload"].to_pylist()
    sizes = [len(p) // 12 for p in payloads]
    high = np.concatenate([np.frombuffer(p, np.uint64, n) for p, n in zip(payloads, sizes, strict=True)])
    low = np.concatenate([np.frombuffer(p, np.uint32, n, 8 * n) for p, n in zip(payloads, sizes, strict=True)])
    order = _exact_order(high, low)
    earlier = np.empty(len(high), bool)
    earlier[order] = ~_differs(high[order], low[order])
    bits = [np.packbits(part).tobytes() for part in np.split(earlier, np.cumsum(sizes)[:-1])]
    return pa.table({"chunk": table["chunk"], "slice": table["slice"], "payload": pa.array(bits, _BYTES)})
