"""Search for benchmark items inside documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.scratch import saved, with_small


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs of a document and an item of which it holds at least ``containment``.

    Texts are compared as sets of runs of ``words`` words, without case and
    punctuation.  An item is far smaller than most documents, so only items
    get MinHash sketches: their runs with the smallest hashes, more for
    larger items.  If a document holds the required share of an item, it
    misses too few runs to miss the whole sketch, so none is overlooked.
    Documents that hold any run of a sketch are candidates, and the item's
    full set is then counted in them.

    Returns the two ids, ``n_shared`` (runs of the item in the document),
    ``n_shingles`` (runs of the item) and ``containment``, one row per pair.
    An item with fewer than ``words`` words counts as one run of all its words
    and is found wherever a document holds them in a row.  Null and empty texts
    match nothing.  Rows that share an id count as one document or item; null ids are
    left out.
    """
    n_words = F.size(_words(item_text_col))
    short = items.where(n_words < words).select(n_words.alias("n")).where("n > 0").distinct()
    lengths = sorted(r.n for r in short.collect()) + [words]
    known = saved(
        _shingles(items, item_id_col, item_text_col, [words], whole=True).withColumnRenamed("id", "item").distinct(), "item-shingles")
    sizes = known.groupBy("item").agg(F.count("*").alias("n_shingles"), F.array_sort(F.collect_list("shingle")).alias("all"))
    # Items are sketched by size class: up to 2, 4, 8, ... runs.
    class_size = F.pow(2, F.ceil(F.log2("n_shingles")))
    sketched = F.floor((1 - containment) * class_size + 1e-6).cast("int") + 1
    sketches = saved(
        sizes.select("item", F.explode(F.slice("all", 1, sketched)).alias("shingle")), "sketches")

    found = _shingles(docs, id_col, text_col, lengths)
    candidates = saved(with_small(found, sketches, "shingle").select("id", "item").distinct(), "candidates")
    held = saved(candidates.groupBy("id").agg(F.collect_set("item").alias("items")), "candidate-documents")
    texts = with_small(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                       held.select("id"), "id", "left_semi")
    shared = (
        with_small(_shingles(texts, "id", "text", lengths), known, "shingle").distinct()
        .groupBy("id", "item").agg(F.count("*").alias("n_shared"))
    )
    share = F.col("n_shared") / F.col("n_shingles")
    return (
        shared.join(sizes.select("item", "n_shingles"), "item").where(share >= containment - 1e-9)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "n_shared", "n_shingles",
                share.alias("containment"))
    )


def _words(text_col: str) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}]+", " "))
    return F.split(F.when(plain != "", plain), " ")


def _shingles(texts: DataFrame, id_col: str, text_col: str, lengths: list[int], whole: bool = False) -> DataFrame:
    """A row for each run of so many words in each text, as ``id`` and ``shingle``, a 64-bit hash.

    With ``whole``, a text too short for any run is one run of all its words.
    """
    split = texts.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), _words(text_col).alias("words"))

    def runs(length: int) -> Column:
        # Words past the end are null and leave the hash as it is.
        def run(i: Column) -> Column:
            return F.xxhash64(*(F.get("words", i + k) for k in range(length)))

        found = F.when(F.size("words") >= length, F.transform(F.sequence(F.lit(0), F.size("words") - length), run))
        return F.when((F.size("words") > 0) & (F.size("words") < length), F.array(run(F.lit(0)))).otherwise(found) if whole else found

    every = [runs(n) for n in lengths]
    if len(every) == 1:
        return split.select("id", F.explode(every[0]).alias("shingle"))
    return split.select("id", F.explode(F.flatten(F.array(*(F.coalesce(r, F.array().cast("array<bigint>")) for r in every)))).alias("shingle"))
