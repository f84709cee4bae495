"""Removal of lines that repeat, exactly or nearly, across a corpus."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.scratch import saved, with_small

# Of lines with few long words, those that share so many features of a sketch are compared.
_SKETCH = 6
_SHARED = 3

# Lines with more long words are compared if they share one of these runs of
# neighbouring word hashes.  For each length of a run: the fewest and the most
# long words.  These ranges overlap, so that lines at their ends meet.
_FEW_LONG = 8
_RUN_RANGES = {3: (8, 24), 4: (20, 1 << 30)}
_RUNS = 10

# Lines with fewer characters or words than this are also sketched by letters.
_FEW_LETTERS = 40
_FEW_WORDS = 6

# Lines of so many words are compared by characters only if this share of their words agrees.
_WORDS_COMPARED = 12
_SAME_WORDS = 0.4

# Hashes from here on are those of short words.
_SHORT = 1 << 62


def deduplicate_lines(
    docs: DataFrame,
    similarity: float = 0.8,
    part_size: int = 250,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one occurrence of every line, counting near copies as the same line.

    Lines are compared without case, punctuation and repeated spaces.  Two
    lines are linked if their edit similarity (1 - edit distance / longer
    length, in characters) is at least ``similarity``.  Of all lines linked
    with each other, directly or through others, the one with the smallest id
    and position stays.

    Only lines that have hashes in common are compared: three of a sketch's six
    for lines with few long words, where runs of three letters count too if
    the line is short, and else a run of three or four that are neighbours in
    the order of hashes.  Lines with one word changed all but always meet; with more
    changes it is a matter of chance, and lines of twelve words or more with
    a typo in most words are missed.  All lines that meet are compared with
    each other, ``part_size`` against ``part_size`` at a time.

    Returns all columns and rows of ``docs`` with the text rewritten, plus
    ``n_lines`` and ``n_lines_removed``.  Lines without a letter or digit
    always stay, as do documents that lose every line (their text is empty),
    rows with a null text and rows with a null id.  Rows that share an id are
    copies of one document and lose the same lines.
    """
    lines = saved(_lines(docs, id_col, text_col), "lines")
    at = F.struct("id", "position")
    different = saved(
        lines.where("worded").groupBy("key", "key2")
        .agg(F.min(at).alias("first"), F.count("*").alias("n")),
        "different-lines",
    )
    groups = connected_components(_linked(docs, lines, different, similarity, part_size, id_col, text_col))
    grouped = different.join(groups.withColumnRenamed("node", "key"), "key", "left")
    leaders = grouped.where("component is not null").groupBy("component").agg(F.min("first").alias("leader"))
    repeated = (
        grouped.where("n > 1 or component is not null").join(leaders, "component", "left")
        .select("key", "key2", F.coalesce("leader", "first").alias("kept"))
    )
    dropped = lines.where("worded").join(repeated, ["key", "key2"]).where(at != F.col("kept")).select("id", "position").distinct()
    removed = saved(dropped.groupBy("id").agg(F.collect_list("position").alias("removed")), "removed-lines")
    return _rewritten(docs, removed, id_col, text_col)


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Two hashes of every line, whether it has any word, and the blocks in which it meets others."""
    split = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("position", "line"))
    # One step per select, so that each result is computed once.
    normal = split.select("id", "position", _normal(F.col("line")).alias("line"))
    worded = F.when(F.col("line") != "", F.col("line"))
    hashed = normal.select("id", "position", "line", F.xxhash64(worded).alias("key"), F.xxhash64(F.lit(1), worded).alias("key2"),
                           worded.isNotNull().alias("worded"), F.split("line", " ").alias("split"))
    short = (F.length("line") < _FEW_LETTERS) | (F.size("split") < _FEW_WORDS)
    sketched = hashed.select(
        "id", "position", "key", "key2", "worded", F.sort_array(F.array_distinct(F.transform("split", _word_hash))).alias("words"),
        F.when(short, _sketch(_letter_hashes(F.col("line")))).alias("letters"))
    counted = sketched.select("*", F.filter("words", lambda h: h < _SHORT).alias("long"))
    none = F.array().cast("array<bigint>")
    blocks = F.concat(F.when(F.size("long") <= _FEW_LONG, _shared_features("words", 0)).otherwise(none),
                      *(F.when(F.size("long").between(*sizes), _runs("long", run)).otherwise(none) for run, sizes in _RUN_RANGES.items()),
                      F.when(F.col("letters").isNotNull(), _shared_features("letters", 1)).otherwise(none))
    return counted.select("id", "position", "key", "key2", "worded", F.when(F.col("worded"), blocks).alias("blocks"))


def _shared_features(name: str, kind: int) -> Column:
    """A block for every three of a sketch's features."""
    return F.array_compact(F.array(*(
        F.when(F.size(name) > c[-1], F.xxhash64(F.lit(kind), *(F.get(name, F.lit(i)) for i in c)))
        for c in combinations(range(_SKETCH), _SHARED))))


def _runs(name: str, length: int) -> Column:
    """Blocks of neighbouring hashes, the last ones followed by the first: those that hash lowest."""
    def run(i: Column) -> Column:
        return F.xxhash64(F.lit(length), *(F.get(name, (i + k) % F.size(name)) for k in range(length)))

    return F.slice(F.sort_array(F.transform(F.sequence(F.lit(0), F.size(name) - 1), run)), 1, _RUNS)


def _word_hash(word: Column) -> Column:
    """A hash that puts words of up to three letters, which say little, after all others."""
    return F.xxhash64(word).bitwiseAND(F.lit(_SHORT - 1)) + F.when(F.length(word) > 3, 0).otherwise(_SHORT)


def _letter_hashes(line: Column) -> Column:
    """Hashes of all runs of three letters, with the line's ends padded."""
    padded = F.concat(F.lit("  "), line, F.lit("  "))
    return F.transform(F.sequence(F.lit(1), F.length(line) + 2), lambda i: F.xxhash64(F.substring(padded, i, F.lit(3))))


def _sketch(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _SKETCH)


def _linked(docs, lines, different, similarity, part_size, id_col, text_col) -> DataFrame:
    """Links that connect all different lines that are similar enough, by their keys."""
    groups = saved(_groups(lines, part_size), "line-groups")
    members = groups.select("group", F.explode("keys").alias("key"))
    wanted = saved(
        different.join(members.select("key").distinct(), "key")
        .groupBy("first.id").agg(F.collect_list(F.struct("first.position", "key")).alias("wanted")),
        "wanted-lines",
    )
    texts = saved(
        with_small(docs.select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines")), wanted, "id")
        .select("lines", F.explode("wanted").alias("w"))
        .select(F.col("w.key").alias("key"), _normal(F.get("lines", F.col("w.position"))).alias("line"))
        .dropDuplicates(["key"]),
        "line-texts",
    )
    together = members.join(texts, "key").groupBy("group").agg(
        F.collect_list("key").alias("keys"), F.collect_list("line").alias("lines"))
    return (
        together.select("keys", F.transform("lines", _measured).alias("lines"))
        .select("keys", F.explode(_clusters(F.col("lines"), similarity)).alias("cluster"))
        .where(F.size("cluster") > 1)
        .select(F.get("keys", F.get("cluster", F.lit(0))).alias("b"), "keys", F.explode("cluster").alias("i"))
        .select(F.get("keys", F.col("i")).alias("a"), "b")
    )


def _groups(lines: DataFrame, part_size: int) -> DataFrame:
    """Lines to compare with each other, as ``group`` and ``keys``.

    Lines that meet in several blocks are compared once.  Large blocks are
    dealt into parts, and every two parts make a group.
    """
    # Copies of a line are merged within each task, before the shuffle.
    met = (
        lines.select("key", F.explode("blocks").alias("block")).groupBy("block").agg(F.sort_array(F.collect_set("key")).alias("keys"))
        .where(F.size("keys") > 1).select("keys").distinct()
    )
    last = F.ceil(F.size("keys") / part_size).cast("int") - 1
    parts = met.select("keys", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("p"))
    # A part meets itself along with each other part.
    pairs = parts.where("p < last or last = 0").select(
        "keys", "p", F.explode(F.sequence(F.least(F.col("p") + 1, "last"), F.col("last"))).alias("q"))

    def part(name: str) -> Column:
        return F.slice("keys", F.col(name) * part_size + 1, F.lit(part_size))

    return pairs.select(F.array_union(part("p"), part("q")).alias("keys")).select(F.xxhash64("keys").alias("group"), "keys")


def _measured(line: Column) -> Column:
    """A line, its words, these as one character each, their number and the length of the longest."""
    words = F.split(line, " ")
    # Code points from U+10000 on: a million, all of them valid.
    code = F.array_join(F.transform(words, lambda w: F.lpad(F.hex(F.xxhash64(w).bitwiseAND(F.lit(0xFFFFF)) + 0x10000), 8, "0")), "")
    return F.struct(line.alias("text"), F.length(line).alias("length"), words.alias("split"), F.decode(F.unhex(code), "UTF-32").alias("words"),
                    F.size(words).alias("n"), F.array_max(F.transform(words, F.length)).alias("longest"))


def _similar(a: Column, b: Column, similarity: float) -> Column:
    """Whether the edit distance of two measured lines is small enough.

    Comparing words is far cheaper than comparing characters.  If few words
    differ, even replacing them whole is within the distance allowed; words at
    the same places are compared first, as that takes one pass.
    """
    def within(part: str, most: Column) -> Column:
        return F.call_function("levenshtein", a[part], b[part], most.cast("int")) >= 0

    most = F.floor((1 - similarity) * F.greatest(a["length"], b["length"]) + 1e-6)
    n = F.greatest(a["n"], b["n"])
    replaced = F.aggregate(
        F.zip_with(a["split"], b["split"], lambda x, y: F.when(x == y, 0).otherwise(F.greatest(F.length(x), F.length(y)))),
        F.lit(0), lambda total, length: total + length)
    same_places = (a["n"] == b["n"]) & (replaced <= most)
    few_differ = within("words", F.floor(most / (F.greatest(a["longest"], b["longest"]) + 1)))
    hopeful = (n < _WORDS_COMPARED) | within("words", F.floor((1 - _SAME_WORDS) * n))
    return (F.abs(a["length"] - b["length"]) <= most) & (same_places | few_differ | (hopeful & within("text", most)))


def _clusters(lines: Column, similarity: float) -> Column:
    """Places of the measured lines that are linked with each other, directly or through others.

    Each line joins all clusters that hold a line similar to it, which makes
    them one.  One similar line settles a cluster, so that many variants of one
    line stay cheap.
    """
    def similar(i: Column, j: Column) -> Column:
        return _similar(F.get(lines, i), F.get(lines, j), similarity)

    def added(clusters: Column, i: Column) -> Column:
        judged = F.transform(clusters, lambda c: F.struct(F.exists(c, lambda j: similar(i, j)).alias("near"), c.alias("c")))

        def joined(found: Column) -> Column:
            near = F.filter(found, lambda f: f["near"])["c"]
            return F.concat(F.filter(found, lambda f: ~f["near"])["c"], F.array(F.concat(F.flatten(near), F.array(i))))

        # An array of one, so that the comparisons are made once.
        return F.get(F.transform(F.array(judged), joined), F.lit(0))

    places = F.sequence(F.lit(0), F.size(lines) - 1)
    return F.aggregate(places, F.array().cast("array<array<int>>"), added)


def _rewritten(docs: DataFrame, removed: DataFrame, id_col: str, text_col: str) -> DataFrame:
    # Names that no column of the input is likely to have.
    small = removed.select(F.col("id").alias("_dedup_id"), F.col("removed").alias("_dedup_removed"))
    joined = with_small(docs, small, docs[id_col] == small["_dedup_id"], "left")
    text, gone = docs[text_col], F.col("_dedup_removed")
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rewritten = F.when(gone.isNull(), text).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return joined.select(
        *(rewritten.alias(c) if c == text_col else docs[c] for c in docs.columns),
        F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long").alias("n_lines"),
        F.coalesce(F.size(gone), F.lit(0)).cast("long").alias("n_lines_removed"),
    )
