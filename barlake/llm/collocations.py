"""Phrases whose words occur together more often than chance would have it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.scratch import saved
from barlake.llm.text_arrays import mix, word_hashes

# Phrases don't reach across these characters.
_BREAKS = r"[.,;:!?\n\x0B\f\r]"

_NO_SEPARATOR = np.zeros(256, bool)
_SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def find_collocations(
    docs: DataFrame,
    top: int = 2000,
    least: int = 100,
    longest: int = 5,
    covered: float = 1.0,
    lang_col: str = "lang",
    text_col: str = "text",
    filter_bits: int = 26,
) -> DataFrame:
    """The ``top`` phrases of every language, strongest first.

    Texts are lower-cased (A-Z), parted at punctuation and line breaks, and
    split into words at spaces and tabs.  A candidate is a phrase of 2 to
    ``longest`` words that occurs ``least`` times or more.  Cut in two parts
    that occur ``l`` and ``r`` times, it scores ``floor(1000 * a * n / (l * r))``,
    where ``a`` counts the phrase and ``n`` all words of its language; the cut
    with the lowest score counts, the first of equals.  Candidates inside a
    longer one that occurs at least ``covered`` times as often are left out.

    Returns ``lang``, ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n``
    and ``score``; ties go to the greater ``a``, then to the phrase that comes
    first in byte order.  A null language is ``und``; null and empty texts have
    no words, repeated rows count each time, and other columns are ignored.

    Only the longest window from each word is counted, padded where its piece
    of text ends; a rollup over the windows' columns adds up all shorter
    phrases.  A first pass finds the word pairs that are frequent enough, and
    windows end where a rarer pair begins, as no phrase across it can be a
    candidate.  The pairs reach the tasks as a filter of ``2**filter_bits``
    bits, whatever the size of the corpus.  A bit shared with another pair
    only leaves a window longer than needed, so every count is exact.  Words
    are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    common = saved(
        texts.mapInArrow(_count_pairs, "lang string, key long, word string, n long")
        .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least),
        "common-words",
    )
    frequent = _bit_filter(common.where("word is null"), filter_bits)
    phrases = _phrase_counts(texts, frequent, longest, least)
    best = _without_covered(_scored(phrases, least), phrases, covered, least)
    order = [F.desc("score"), F.desc("a")]
    # Texts are looked up only for phrases that can still be among the first.
    leading = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= top)
    named = _with_text(leading, common)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


# --- counting --------------------------------------------------------------------


def _words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Languages and their codes, distinct words, and each word's place among them,
    hash, language code and number of words left in its piece, for parts of a batch."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    lo = 0
    while lo < len(ends):
        done = ends[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + _SLICE_BYTES, "right")))
        languages = batch["lang"].slice(lo, hi - lo).dictionary_encode()
        texts = pc.ascii_lower(pc.fill_null(batch["text"].slice(lo, hi - lo), ""))
        by_text = pc.split_pattern_regex(texts, pattern=_BREAKS)
        by_piece = pc.split_pattern_regex(by_text.flatten(), pattern=r"[ \t]")
        text_of_piece = pc.list_parent_indices(by_text).to_numpy()
        words, piece = by_piece.flatten(), pc.list_parent_indices(by_piece)
        some = pc.greater(pc.binary_length(words), 0)
        words, piece = words.filter(some).dictionary_encode(), piece.filter(some).to_numpy()
        lo = hi
        if not len(words):
            continue
        place = words.indices.to_numpy()
        hashes = word_hashes(words.dictionary, _NO_SEPARATOR)[0] | np.uint64(1)
        left = np.searchsorted(piece, piece, "right") - np.arange(len(piece))
        code = languages.indices.to_numpy()[text_of_piece[piece]]
        yield languages.dictionary, words.dictionary, place, hashes[place], code, left


def _distinct(keys: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each pair of key and language first occurs, and how often it does."""
    _, first, n = np.unique(mix(keys + code.astype(np.uint64) * _STEP), return_index=True, return_counts=True)
    return first, n


def _pair_keys(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * _STEP + hashes[1:])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "key", "word", "n"]
    for batch in batches:
        for languages, distinct, place, hashes, code, left in _words(batch):
            first, n = _distinct(hashes, code)
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(code[first])), pa.array(hashes[first].view(np.int64)),
                 distinct.take(pa.array(place[first])).cast(pa.string()), pa.array(n)], names)
            inside = left[:-1] > 1
            keys, code = _pair_keys(hashes)[inside], code[:-1][inside]
            first, n = _distinct(keys, code)
            yield pa.RecordBatch.from_arrays(
                [languages.take(pa.array(code[first])), pa.array(keys[first].view(np.int64)),
                 pa.nulls(len(first), pa.string()), pa.array(n)], names)


def _bit_filter(pairs: DataFrame, bits: int) -> np.ndarray:
    """One bit for each possible start of a pair's key, as an array of bytes."""
    at = F.shiftrightunsigned("key", 64 - bits)
    rows = pairs.groupBy(F.shiftright(at, 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(shiftrightunsigned(key, {}) & 7 as int))".format(64 - bits))).alias("set")).toArrow()
    out = np.zeros(1 << (bits - 3), np.uint8)
    out[rows["byte"].to_numpy()] = rows["set"].to_numpy()
    return out


def _phrase_counts(texts: DataFrame, frequent: np.ndarray, longest: int, least: int) -> DataFrame:
    """How often every frequent phrase occurs, as ``lang``, ``words`` and ``f``.

    The empty phrase counts all words of a language.
    """
    columns = [f"w{i}" for i in range(1, longest + 1)]
    shift = np.uint64(64 - int(len(frequent) * 8).bit_length() + 1)

    def windows(batches):
        for batch in batches:
            for languages, _, _, hashes, code, left in _words(batch):
                bit = _pair_keys(hashes) >> shift
                follows = np.zeros(len(hashes) + longest, bool)
                follows[: len(hashes) - 1] = (left[:-1] > 1) & (frequent[bit >> np.uint64(3)] >> (bit & np.uint64(7)) & 1).astype(bool)
                padded = np.append(hashes, np.zeros(longest, np.uint64))
                reached, window, key = np.ones(len(hashes), bool), [hashes], hashes
                for i in range(1, longest):
                    reached = reached & follows[i - 1: i - 1 + len(hashes)]
                    window.append(np.where(reached, padded[i: i + len(hashes)], np.uint64(0)))
                    key = mix(key * _STEP + window[-1])
                first, n = _distinct(key, code)
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(code[first])), *(pa.array(w[first].view(np.int64)) for w in window), pa.array(n)],
                    ["lang", *columns, "n"])

    schema = ", ".join(["lang string", *(f"{c} long" for c in columns), "n long"])
    longest_windows = texts.mapInArrow(windows, schema).groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    prefixes = longest_windows.rollup("lang", *columns).agg(F.sum("n").alias("f"))
    words = F.array_compact(F.array(*columns))
    # A prefix that ends in padding repeats a shorter one.
    return saved(
        prefixes.select("lang", words.alias("words"), "f")
        .where(F.col("lang").isNotNull() & ~F.array_contains("words", F.lit(0)) & ((F.size("words") == 0) | (F.col("f") >= least))),
        "phrase-counts",
    )


# --- scoring ---------------------------------------------------------------------


def _scored(phrases: DataFrame, least: int) -> DataFrame:
    """Every candidate with its lowest-scoring cut."""
    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("words").alias(name), F.col("f").alias(count))

    totals = saved(phrases.where(F.size("words") == 0).select("lang", F.col("f").alias("n")), "words-per-language")
    size = F.size("words")
    cuts = (
        phrases.where((size > 1) & (F.col("f") >= least))
        .select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
        .withColumn("head", F.slice("words", F.lit(1), F.col("k")))
        .withColumn("tail", F.slice("words", F.col("k") + 1, size))
        .join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"]).join(totals, "lang")
    )
    # Whole numbers of up to 38 digits, as the products may not fit in 64 bits.
    score = F.expr("(1000BD * cast(a as decimal(17,0)) * cast(n as decimal(17,0)))"
                   " div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    return (
        cuts.withColumn("score", score).groupBy("lang", "words", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score")
    )


def _without_covered(scored: DataFrame, phrases: DataFrame, covered: float, least: int) -> DataFrame:
    """Leave out phrases inside a longer one that is nearly as frequent.

    Phrases one word longer are enough: if a still longer one is frequent
    enough, so is the one between.
    """
    size = F.size("words")
    longer = phrases.where((size > 2) & (F.col("f") >= least))
    inner = longer.select("lang", F.col("f").alias("longer"), F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    most = inner.groupBy("lang", "words").agg(F.max("longer").alias("longer"))
    joined = scored.join(most, ["lang", "words"], "left")
    return joined.where(F.col("longer").isNull() | (F.col("longer") < F.col("a") * covered)).drop("longer")


def _with_text(phrases: DataFrame, common: DataFrame) -> DataFrame:
    """Phrases with their text, from the words' hashes."""
    words = common.where("word is not null").select("lang", "key", "word")
    spelled = (
        phrases.select("lang", "words", F.posexplode("words").alias("at", "key")).join(words, ["lang", "key"])
        .groupBy("lang", "words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    )
    return phrases.join(spelled, ["lang", "words"]).withColumn("phrase", F.array_join("spelled.word", " ")).drop("spelled")
