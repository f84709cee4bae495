"""A text quality score from word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.labelled import fitted, labelled_sample
from barlake.llm.linear_model import sigmoid, train_ftrl
from barlake.llm.text_arrays import PUNCTUATION, SPACE, window_hashes, window_positions, word_hashes

TABLE_BITS = 20

_BATCH_TEXTS = 512

# The n-grams: words and pairs of words as written, and runs of punctuation
# and pairs of them, with a seed that keeps their hashes apart.
_PARTS_WORDS = PUNCTUATION
_PARTS_MARKS = SPACE | ~PUNCTUATION
_KINDS = ((_PARTS_WORDS, 1, 11), (_PARTS_WORDS, 2, 12), (_PARTS_MARKS, 1, 13), (_PARTS_MARKS, 2, 14))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 20_000,
) -> DataFrame:
    """Score every text from 0 to 1; higher means label 1 is likelier.

    ``labels`` (``id``, ``label`` 0 or 1) marks texts to learn from.  At most
    ``sample_rows`` of them, chosen by a hash of the id, fit a logistic
    regression over hashed word n-grams; every whole text is then scored as a
    sparse dot product.  Returns the id and ``score`` (double), one row per
    input row.  Null and empty texts get the model's prior; without any
    labels every score is 0.5.
    """
    model = fitted(labelled_sample(docs, labels, sample_rows, id_col, text_col), _fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        weights = np.frombuffer(shared.value, np.float32)
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(start, _BATCH_TEXTS)
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(_scores(part[1], weights), pa.float64())], [id_col, "score"])

    narrow = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(score, f"`{id_col}` {kind}, score double")


def _ngrams(texts):
    """Feature numbers of each kind of n-gram, and where each text's begin."""
    words = {}
    for separator, length, seed in _KINDS:
        if id(separator) not in words:
            words[id(separator)] = word_hashes(texts, separator)
        hashes, firsts = words[id(separator)]
        positions = window_positions(firsts, length)
        found = window_hashes(hashes, length, seed)[positions]
        if length == 2:  # "a a" says the same about a text whatever the word
            found[hashes[positions] == hashes[positions + 1]] = np.uint64(seed) << np.uint64(50)
        found >>= np.uint64(64 - TABLE_BITS)
        yield found.astype(np.int64), np.searchsorted(positions, firsts)


def _scores(texts, weights: np.ndarray) -> np.ndarray:
    total = np.full(len(texts), float(weights[-1]))
    for features, starts in _ngrams(texts):
        sums = np.append(0, np.cumsum(weights[features], dtype=np.float64))[starts]
        total += np.diff(sums) / np.sqrt(np.maximum(np.diff(starts), 1))
    return sigmoid(total)


def _fit(sample: pa.Table) -> bytes:
    size = (1 << TABLE_BITS) + 1  # the last weight is the intercept
    if not len(sample):
        return np.zeros(size, np.float32).tobytes()
    texts = sample["text"].combine_chunks()
    examples = []
    for first in range(0, len(texts), _BATCH_TEXTS):
        part = texts.slice(first, _BATCH_TEXTS)
        rows: list[tuple[list, list]] = [([[size - 1]], [[1]]) for _ in range(len(part))]
        for features, starts in _ngrams(part):
            for (found, values), lo, hi in zip(rows, starts[:-1], starts[1:], strict=True):
                at, counts = np.unique(features[lo:hi], return_counts=True)
                found.append(at)
                values.append(counts / np.sqrt(max(hi - lo, 1)))
        examples += [(np.concatenate(at, dtype=np.int32), np.concatenate(values, dtype=np.float32)) for at, values in rows]
    return train_ftrl(examples, sample["label"].to_numpy(), size).astype(np.float32).tobytes()
