"""Toxicity by weak supervision.

Many weak voters look for terms in a text: lexicons hold whole words,
patterns hold beginnings of words, which catch inflected forms.  A generative
label model estimates how often each voter is right and which voters merely
repeat each other, and turns their votes into one posterior label per text.
A sparse linear classifier learns from those posteriors and scores the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.labelled import fitted, labelled_sample
from barlake.llm.linear_model import sigmoid, train_ftrl
from barlake.llm.text_arrays import PUNCTUATION, mix, word_hashes

# Beginnings of words, in bytes, that patterns may match.
PREFIXES = (4, 5, 6)

# Voters per kind of term; each gets a share of the terms found.
VOTERS = 6

_BATCH_TEXTS = 512
_FILTER_BITS = 22


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 20_000,
) -> DataFrame:
    """Score every text from 0 to 1; higher means toxic is likelier.

    ``labels`` (``id``, ``label`` 0 or 1) marks texts to learn from; at most
    ``sample_rows`` of them, chosen by a hash of the id, are used.  Returns the
    id and ``score`` (double), one row per input row, from the whole text.
    Null and empty texts hold no toxic term and get the lowest score a text
    can get without evidence; without toxic labels every score is 0.
    """
    model = fitted(labelled_sample(docs, labels, sample_rows, id_col, text_col), _fit)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        terms = _Terms(np.frombuffer(shared.value, np.uint64)[::2])
        weights = np.frombuffer(shared.value, np.float64)[1::2]
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH_TEXTS):
                part = batch.slice(start, _BATCH_TEXTS)
                owner, term = terms.found(part[1])
                total = weights[-1] + np.bincount(owner, weights[term], part.num_rows)
                yield pa.RecordBatch.from_arrays([part[0], pa.array(sigmoid(total), pa.float64())], [id_col, "score"])

    narrow = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    kind = narrow.schema[0].dataType.simpleString()
    return narrow.mapInArrow(score, f"`{id_col}` {kind}, score double")


def _term_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginnings, one row for each kind of term."""
    return word_hashes(pc.utf8_lower(texts), PUNCTUATION, PREFIXES)


def _batches(texts: pa.Array):
    return (texts.slice(i, _BATCH_TEXTS) for i in range(0, len(texts), _BATCH_TEXTS))


class _Terms:
    """A sorted list of term hashes with a bitmap that rules most words out."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self.near = np.zeros(1 << _FILTER_BITS, bool)
        self.near[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def found_in_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`found`, a few texts at a time."""
        parts = [self.found(part) for part in _batches(texts)]
        owners = [owner + i * _BATCH_TEXTS for i, (owner, _) in enumerate(parts)]
        return np.concatenate(owners), np.concatenate([term for _, term in parts])

    def found(self, texts) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct pair of a text and a term that it holds."""
        hashes, firsts = _term_hashes(texts)
        row, word = np.nonzero(self.near[hashes >> np.uint64(64 - _FILTER_BITS)])
        hits = hashes[row, word]
        term = np.minimum(np.searchsorted(self.hashes, hits), max(len(self.hashes) - 1, 0))
        same = self.hashes[term] == hits if len(self.hashes) else np.zeros(0, bool)
        owner = np.searchsorted(firsts, word[same], "right") - 1
        pairs = np.unique(owner * (len(self.hashes) + 1) + term[same])
        return np.divmod(pairs, len(self.hashes) + 1)


def _fit(sample: pa.Table) -> bytes:
    texts = sample["text"]
    # Combining a single chunk would copy all texts.
    texts = texts.chunk(0) if texts.num_chunks == 1 else texts.combine_chunks()
    labels = sample["label"].to_numpy() > 0.5
    hashes, kinds = _telling_terms(texts, labels)
    if not len(hashes):
        return _model(np.zeros(1, np.uint64), np.array([-30.0]))
    owner, term = _Terms(hashes).found_in_all(texts)
    votes = np.zeros((len(texts), VOTERS * (1 + len(PREFIXES))), bool)
    voter = kinds * VOTERS + (mix(hashes) % np.uint64(VOTERS)).astype(np.int64)
    votes[owner, voter[term]] = True
    # No voter can tell how many toxic texts all of them miss; the labels can.
    heard = votes.any(axis=1)
    posterior = np.full(len(texts), labels[~heard].mean() if not heard.all() else 0.0)
    posterior[heard] = label_model(votes[heard][:, votes.any(axis=0)], labels[heard].mean())
    # Every text also has the intercept, whose number follows the last term's.
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    rows = []
    for lo, hi in zip(starts[:-1], starts[1:], strict=True):
        at = np.append(term[lo:hi], len(hashes))
        rows.append((at, np.ones(len(at))))
    weights = train_ftrl(rows, posterior, len(hashes) + 1, epochs=10, alpha=1.0, l1=0.01, l2=0.01)
    return _model(np.append(hashes, np.uint64(2**64 - 1)), weights)


def _model(hashes: np.ndarray, weights: np.ndarray) -> bytes:
    return np.stack([hashes, weights.view(np.uint64)], axis=1).tobytes()


def _telling_terms(texts, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of toxic texts that clean ones hardly have, and the kind of each.

    A term needs at least a hundred times the share of toxic texts that it has of
    clean ones, and so many toxic texts that not one term would have them all
    by chance.
    """
    found, kinds = [], []
    share = labels.mean() if len(labels) else 0
    for kind in range(1 + len(PREFIXES)):
        # Only terms of toxic texts can qualify, so those of clean ones are counted and not kept.
        known = list(_different_terms(texts, labels, kind))
        if not known:
            continue
        terms, toxic = np.unique(np.concatenate(known), return_counts=True)
        clean = np.zeros(len(terms))
        for row in _different_terms(texts, ~labels, kind) if len(terms) else ():
            at = np.minimum(np.searchsorted(terms, row), len(terms) - 1)
            clean[at[terms[at] == row]] += 1
        least, often = 3, np.sort(toxic + clean)
        while (len(often) - np.searchsorted(often, least)) * share ** (least - 1) > 1:
            least += 1
        keep = (toxic >= least) & (toxic / labels.sum() >= 100 * clean / max((~labels).sum(), 1))
        found.append(terms[keep])
        kinds.append(np.full(keep.sum(), kind))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes, kinds = np.concatenate(found), np.concatenate(kinds)
    order = np.argsort(hashes)
    return hashes[order], kinds[order]


def _different_terms(texts: pa.Array, chosen: np.ndarray, kind: int):
    """The different terms of one kind in each of the chosen texts."""
    for i, part in enumerate(_batches(texts)):
        start = i * _BATCH_TEXTS
        hashes, firsts = _term_hashes(part.filter(pa.array(chosen[start: start + len(part)])))
        for lo, hi in zip(firsts[:-1], firsts[1:], strict=True):
            yield np.unique(hashes[kind, lo:hi])


def label_model(votes: np.ndarray, share: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of label 1 for each row of votes, without labels.

    A voter says yes or abstains, and at least one speaks on every row.
    Expectation maximisation estimates how often each voter speaks in either
    class, starting from ``share`` positive rows.
    Voters that agree more than their accuracies explain repeat each other:
    their correlation within the classes is measured in every round and
    divides their weight, so that a group of copies counts as one voter.
    """
    x = votes.astype(np.float64)
    share = float(np.clip(share, 0.01, 0.99))
    posterior = np.full(len(x), share) ** (1 / x.sum(axis=1))
    for _ in range(rounds):
        yes = [(w @ x + prior * 2) / (w.sum() + 2) for w, prior in ((posterior, 0.5), (1 - posterior, 0.01))]
        yes = np.clip(yes, 1e-4, 1 - 1e-4)
        expected = posterior[:, None] * yes[0] + (1 - posterior[:, None]) * yes[1]
        rest = x - expected
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        correlation = np.clip((rest.T @ rest) / len(x) / np.outer(spread, spread), 0, 1)
        weight = 1 / np.maximum(correlation.sum(axis=0), 1)
        new = sigmoid(np.log(share / (1 - share)) + x @ (weight * np.log(yes[0] / yes[1])))
        if np.abs(new - posterior).max() < 1e-4:
            break
        posterior = new
        share = float(np.clip(posterior.mean(), 0.01, 0.99))
    return posterior
