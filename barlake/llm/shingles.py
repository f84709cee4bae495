"""Sets of word n-grams and their MinHash signatures, for whole text columns."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.compute as pc

from barlake.llm.text_arrays import PUNCTUATION, mix, window_hashes, window_positions, word_hashes


def shingle_hashes(texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``words`` words, and where each text's begin.

    Case and ASCII punctuation don't count.  A text with fewer words is one
    run of all its words; a text without words has none.
    """
    hashes, firsts = word_hashes(pc.utf8_lower(texts), PUNCTUATION)
    n_words = np.diff(firsts)
    sizes = np.where(n_words >= words, n_words - words + 1, np.minimum(n_words, 1))
    starts = np.append(0, np.cumsum(sizes))
    out = np.empty(starts[-1], np.uint64)
    short = np.flatnonzero((n_words > 0) & (n_words < words))
    whole = np.ones(len(out), bool)
    whole[starts[short]] = False
    out[whole] = window_hashes(hashes, words)[window_positions(firsts, words)]
    for i in short:
        out[starts[i]] = window_hashes(hashes[firsts[i]: firsts[i + 1]], int(n_words[i]), 7)[0]
    return out, starts


def band_layout(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """The number of bands and of rows per band for a target recall.

    Two sets of similarity s agree on a band of r rows with probability s^r.
    The longest rows that reach ``recall`` at ``threshold`` within
    ``most_hashes`` hash functions give the fewest false candidates.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows)))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hash functions can't reach recall {recall} at {threshold}")
    return best


def band_hashes(shingles: np.ndarray, starts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per band for every non-empty set, as an array (sets, bands)."""
    seeds = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    starts = starts[:-1][np.diff(starts) > 0]
    out = np.zeros((len(starts), bands), np.uint64)
    if len(starts):
        for k, seed in enumerate(seeds):
            least = np.minimum.reduceat((shingles ^ (seed >> np.uint64(7))) * seed, starts)
            band = out[:, k // rows]
            out[:, k // rows] = mix(band + least + np.uint64(k))
    return out
