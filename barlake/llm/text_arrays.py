"""Hashes of words and word windows, computed on whole Arrow text columns."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as `\x20\x09-\x0D`; every other byte belongs to a word.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Letters, digits and every byte of a non-ASCII character belong to a word;
# ASCII punctuation separates words as white space does.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks]
                                 or [pa.array([], pa.large_string())])
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), starts


def word_hashes(
    texts, separator: np.ndarray = SPACE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the position of each text's first word.

    ``separator`` says for each byte value whether it parts words.  The
    second array has one entry more than there are texts.  With ``prefixes``
    the first array has one row more for each of these lengths: hashes of the
    words cut after so many bytes.
    """
    data, starts = text_bytes(texts)
    hashes, firsts, before, lo = [], [np.zeros(1, np.int64)], 0, 0
    while lo < len(starts) - 1:
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + _BLOCK_BYTES, "right")) - 1)
        raw, offsets = data[starts[lo]: starts[hi]], starts[lo: hi + 1] - starts[lo]
        size = len(raw)
        gap = np.ones(size + 2, bool)
        gap[1:-1] = separator[raw]
        new = np.zeros(size + 1, bool)
        new[offsets] = True
        word = ~gap[1:-1]
        begin = np.flatnonzero(word & (gap[:-2] | new[:-1]))
        end = np.flatnonzero(word & (gap[2:] | new[1:])) + 1
        up, down = _powers(1 << max(size, _BLOCK_BYTES).bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[raw] * up[:size], out=total[1:])
        hashes.append(np.stack([
            mix((total[until] - total[begin]) * down[begin] + np.uint64(salt))
            for salt, until in enumerate([end, *(np.minimum(begin + k, end) for k in prefixes)])]))
        firsts.append(np.searchsorted(begin, offsets[1:]) + before)
        before += len(begin)
        lo = hi
    found = np.concatenate(hashes, axis=1) if hashes else np.empty((1 + len(prefixes), 0), np.uint64)
    return (found if prefixes else found[0]), np.concatenate(firsts)


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word.

    Runs are built by doubling, so the cost grows with the logarithm of the
    length.  The caller drops runs that cross into the next text.
    """
    base = int(mix(np.array([2 * seed + 1], np.uint64))[0]) | 1

    def joined(a, len_a, b, len_b):
        size = len(words) - len_a - len_b + 1
        return a[:size] * np.uint64(pow(base, len_b, 1 << 64)) + b[len_a: len_a + size]

    if len(words) < length:
        return np.empty(0, np.uint64)
    power, power_len, out, out_len, rest = mix(words + np.uint64(seed)), 1, None, 0, length
    while rest:
        if rest & 1:
            out = power if out is None else joined(out, out_len, power, power_len)
            out_len += power_len
        rest >>= 1
        if rest:
            power = joined(power, power_len, power, power_len)
            power_len *= 2
    return mix(out)


def window_positions(firsts: np.ndarray, length: int) -> np.ndarray:
    """Positions of the first words of all windows that lie within one text."""
    left = np.repeat(firsts[1:], np.diff(firsts)) - np.arange(firsts[-1])
    return np.flatnonzero(left >= length)
