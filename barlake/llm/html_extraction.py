"""Extraction of the main text of web pages."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.page_blocks import Block, page_blocks
from barlake.llm.training_pages import MARK, training_pages

TRAINING_PAGES = 600


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, to all columns of ``pages``.

    A page is a chain of text blocks.  A conditional random field, which looks
    at the elements around each block, its text and its neighbours' labels,
    tells main text from menus, notices, comments and the like.  Blocks of main
    text are joined by a line break, each with single spaces and decoded
    character references.  Null and empty pages, and pages without main text,
    give an empty text.  An existing column ``text`` is replaced.
    """
    model = pages.sparkSession.sparkContext.broadcast(trained_model())

    @F.pandas_udf("string")
    def extract(column):
        return column.map(lambda page: main_text(page, model.value) if page else "")

    return pages.withColumn("text", extract(F.col(html_col).cast("string")))


def main_text(page: str, model: ChainModel) -> str:
    blocks = page_blocks(page)
    return "\n".join(b.text for b, main in zip(blocks, model.decode(features(blocks)), strict=True) if main)


def features(blocks: list[Block]) -> list[list[str]]:
    """What the model sees of each block."""
    found = []
    for i, block in enumerate(blocks):
        n_words = block.text.count(" ") + 1
        found.append([
            "any", *{f"in {tag}" for tag in block.path}, *{f"named {name}" for name in block.names},
            f"tag {block.path[-1] if block.path else ''}",
            f"words {min(n_words, 64).bit_length()}",
            f"links {(4 * block.linked + len(block.text) - 1) // len(block.text)}",
            f"ends {block.text[-1] if block.text[-1] in '.!?:' else ''}",
            "first" if not i else "last" if i == len(blocks) - 1 else "middle",
            "copyright" if "©" in block.text else "",
        ])
    return found


class ChainModel:
    """A linear chain of blocks with label 1 (main text) or 0.

    ``weights`` has for each feature its evidence for label 1; ``steps[a, b]``
    is the score of label b after label a.
    """

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def decode(self, found: list[list[str]]) -> list[int]:
        """The most likely labels (Viterbi)."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        zero = one = 0.0
        back = []
        for i, names in enumerate(found):
            score = sum([self.weights.get(name, 0.0) for name in names])
            if i:
                back.append((zero + s00 < one + s10, zero + s01 < one + s11))
                zero, one = max(zero + s00, one + s10), max(zero + s01, one + s11)
            one += score
        labels = [int(one > zero)] if found else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


@lru_cache(maxsize=1)
def trained_model(pages: int = TRAINING_PAGES, epochs: int = 12, rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Fit the chain by gradient ascent on the likelihood of the labelled pages."""
    names: dict[str, int] = {}
    examples = []
    for page in training_pages(pages):
        blocks = page_blocks(page)
        labels = np.array([b.text.startswith(MARK) for b in blocks], int)
        plain = [b._replace(text=b.text.lstrip(MARK) or "-") for b in blocks]
        examples.append(([np.array([names.setdefault(n, len(names)) for n in row]) for row in features(plain)], labels))
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    squares, step_squares = np.full(len(names), 1e-2), np.full((2, 2), 1e-2)
    order = np.random.default_rng(3)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            rows, labels = examples[i]
            single, pairs = _expected(np.array([weights[row].sum() for row in rows]), steps)
            gradient = -decay * weights
            for row, error in zip(rows, labels - single, strict=True):
                gradient[row] += error
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            squares += gradient**2
            step_squares += (seen - pairs) ** 2
            weights += rate * gradient / np.sqrt(squares)
            steps += rate * (seen - pairs) / np.sqrt(step_squares)
    return ChainModel({name: float(weights[k]) for name, k in names.items()}, steps)


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per block, and expected counts of label pairs."""
    n = len(scores)
    emit = np.exp(np.clip(np.stack([-scores / 2, scores / 2], axis=1), -30, 30))
    step = np.exp(steps)
    forward, backward = np.empty((n, 2)), np.ones((n, 2))
    forward[0] = emit[0] / emit[0].sum()
    for i in range(1, n):
        forward[i] = forward[i - 1] @ step * emit[i]
        forward[i] /= forward[i].sum()
    for i in range(n - 2, -1, -1):
        backward[i] = step @ (emit[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    single = both[:, 1] / both.sum(axis=1)
    pairs = forward[:-1, :, None] * step * (emit[1:] * backward[1:])[:, None, :]
    return single, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
