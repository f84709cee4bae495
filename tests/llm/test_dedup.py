"""Duplicate lines, passages and documents against brute force, on made-up texts."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from barlake.llm.decontamination import find_benchmark_items
from barlake.llm.line_dedup import deduplicate_lines
from barlake.llm.ngram_join import near_duplicates
from barlake.llm.substring_dedup import _Chunk, _unpack, remove_repeated_passages

SCHEMA = "doc_id long, text string, id string, removed string"


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(n)]


def frame(spark, texts):
    """Texts by position, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def made_up_texts():
    rng = random.Random(4)
    base = [words(rng, 120) for _ in range(6)]
    texts = [" ".join(w) for w in base]
    for w in base[:3]:  # one word in 120 changed, then an exact copy
        changed = list(w)
        changed[50] = "CHANGED"
        texts += [" ".join(changed), " ".join(w)]
    return texts + ["", None, "one", "one", "a b  c\n\td", " ".join(base[4][:60] + words(rng, 60)), "word " * 3000]


def shingles(text, n=5):
    w = re.findall(r"\w+", (text or "").lower())
    return {tuple(w[i: i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_near_duplicates_match_all_pairs(spark):
    texts = made_up_texts()
    found = {r.doc_id: r for r in near_duplicates(frame(spark, texts), block_size=3000).collect()}
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a, b in combinations(range(len(texts)), 2)
              if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    assert [found[i].class_id for i in range(len(texts))] == label
    assert [found[i].n_links for i in range(len(texts))] == [sum(i in p for p in linked) for i in range(len(texts))]


@pytest.mark.parametrize("chunk_bytes", [500, 1 << 24])
def test_passages_match_a_plain_scan(spark, chunk_bytes):
    texts = made_up_texts()
    found = remove_repeated_passages(frame(spark, texts), chunk_bytes=chunk_bytes, slice_cells=1 << 10)
    rows, seen = {r.doc_id: r for r in found.collect()}, set()
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(w) - 19):
            window = tuple(w[k: k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(w), len(gone), kept)


def test_one_of_each_line_stays(spark):
    rng = random.Random(2)
    long = [" ".join(words(rng, 40)) for _ in range(3)]
    texts = [f"{long[0]}\nOnly here\n\n!!", f"{long[0].upper()}.\n{long[1]}", None, "", f"{long[1]} it\n{long[2]}", "only, HERE"]
    rows = {r.doc_id: r for r in deduplicate_lines(frame(spark, texts)).collect()}
    assert rows[0].text == texts[0] and rows[1].text == long[1] and rows[2].text is None and rows[3].text == ""
    assert rows[4].text == long[2] and rows[5].text == "" and rows[5].n_lines_removed == 1 and rows[0].id == "x"


def lines_left(spark, lines, **options):
    """Documents of one line each, of which some are near copies: the places of those that stay."""
    rows = deduplicate_lines(frame(spark, lines), **options).collect()
    return sorted(r.doc_id for r in rows if r.n_lines_removed == 0)


def test_lines_with_changed_long_words_go(spark):
    rng = random.Random(5)
    base = [words(rng, n) for n in (10, 20, 40) for _ in range(20)]
    changed = []
    for line in base:
        places = rng.sample([i for i, w in enumerate(line) if len(w) > 3], len(line) // 20 + 1)
        changed.append(" ".join("".join(rng.choices("klmnop", k=len(w))) if i in places else w for i, w in enumerate(line)))
    assert lines_left(spark, [" ".join(w) for w in base] + changed) == list(range(len(base)))


def test_all_lines_that_share_words_are_compared(spark):
    rng = random.Random(6)
    base = [[str(rng.randint(100, 999)) for _ in range(25)] for _ in range(40)]
    changed = [[*line[:20], *(str(rng.randint(100, 999)) for _ in range(5))] for line in base]
    lines = ["total amount invoiced " + " ".join(line) for line in base + changed]
    for part_size in (7, 250):
        assert lines_left(spark, lines, part_size=part_size) == list(range(40))


def test_long_lines_are_measured_by_characters(spark):
    rng = random.Random(7)
    line = [rng.randint(100, 999) for _ in range(400)]
    changed = [n // 10 * 10 + (n + 1) % 10 if i % 4 == 0 else n for i, n in enumerate(line)]
    assert lines_left(spark, ["table of measured values " + " ".join(map(str, x)) for x in (line, changed)]) == [0]


def test_items_are_found_at_any_place(spark):
    rng = random.Random(3)
    item, other = words(rng, 30), words(rng, 30)
    texts = [" ".join(words(rng, 2000) + item + words(rng, 500)), " ".join(item[:27]).upper(), " ".join(item[:15]),
             " ".join(words(rng, 50)), None, ""]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "too short"), (4, None), (None, "x")],
                                  "item_id long, text string")
    found = find_benchmark_items(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found} == {(0, 1, 26), (1, 1, 23)}


def test_items_shorter_than_a_run_are_found(spark):
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, "blue"), (3, "")], "item_id long, text string")
    texts = ["He asked: who wrote it, and when?", "who wrote", "Blue", "it wrote who", ""]
    found = find_benchmark_items(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.n_shared) for r in found} == {(0, 1, 1), (2, 2, 1)}


def test_sketches_of_very_large_corpora_keep_all_cells():
    text = " ".join(words(random.Random(8), 2000))
    chunk = _Chunk(pa.table({"id": [1], "text": [text]}), 20)
    slices = dict(chunk.touched(0, 16, 1 << 35))
    assert sum(len(_unpack(payload)[0]) for payload in slices.values()) == 1981


def test_empty_tables(spark):
    none = frame(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(none), remove_repeated_passages(none), deduplicate_lines(none),
                   find_benchmark_items(none, items)):
        assert result.collect() == []
