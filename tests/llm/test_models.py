"""Classifiers, page text, packing, vector search and URL lists."""

import os
import random
import tracemalloc
import zlib
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.html_extraction import extract_main_text, features, trained_model
from barlake.llm.packing import best_fit, pack_documents
from barlake.llm.page_blocks import page_blocks
from barlake.llm.quality import score_quality
from barlake.llm.tokenizing import WordIds, word_ids
from barlake.llm.toxicity import _telling_terms, label_model, score_toxicity
from barlake.llm.training_pages import MARK, training_pages
from barlake.llm.url_filters import apply_url_lists
from barlake.llm.vector_search import top_inner_products


def held_out_accuracy(spark, root, score, label, threshold):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").select(F.col("doc_id").alias("id"), F.col(label).alias("label"))
    learnt = F.crc32(F.col("id").cast("string")) % 4 != 1
    scores = score(docs, labels.where(learnt))
    assert scores.count() == docs.count()
    told = scores.join(labels.where(~learnt), scores.doc_id == F.col("id"))
    return told.agg(F.avg(((F.col("score") >= threshold) == (F.col("label") == 1)).cast("double"))).first()[0]


def test_quality_and_toxicity_on_held_out_labels(spark, sf001):
    root = sf001.replace("sf0.01", "sf0.1")
    assert held_out_accuracy(spark, root, score_quality, "quality", 0.7) > 0.98
    assert held_out_accuracy(spark, root, score_toxicity, "toxic", 0.5) > 0.96


def test_scores_without_labels_and_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text")], "doc_id long, text string")
    none = spark.createDataFrame([], "id long, label int")
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert all(r.score < 0.01 for r in score_toxicity(docs, none).collect())


def test_clean_texts_take_no_memory_when_terms_are_chosen():
    rng = random.Random(1)

    def peak(n):
        # Made-up texts: many clean ones and five that count as toxic.
        clean = [" ".join(str(rng.randrange(10**6)) for _ in range(200)) for _ in range(n)]
        texts = pa.array(clean + ["toxic words here"] * 5)
        tracemalloc.start()
        _telling_terms(texts, np.arange(len(texts)) >= n)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(600)
    assert peak(5120) - peak(1024) < 2_000_000


def test_label_model_without_labels():
    rng = np.random.default_rng(0)
    truth = rng.random(8000) < 0.4
    votes = np.stack([rng.random(8000) < np.where(truth, 0.6, 0.02) for _ in range(4)], axis=1)
    repeated = np.column_stack([votes, votes[:, :1], votes[:, :1]])  # the first voter speaks three times
    heard = repeated.any(axis=1)
    found = label_model(repeated[heard], truth[heard].mean())
    # Here even a single vote is likelier right than wrong, so no labelling of
    # the rows can beat trusting each vote by more than chance.
    assert ((found > 0.5) == truth[heard]).mean() > truth[heard].mean() - 0.01
    alone = (repeated[heard].sum(axis=1) == 3) & repeated[heard][:, 0]
    agreed = votes[heard][:, 1:].all(axis=1)
    assert found[alone].mean() < found[agreed].mean()


def test_main_text(spark):
    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies</div><article>"
            "<h1>A &amp; B</h1><script>var x='<p>no</p>'</script><p>First   paragraph,\n with <b>some</b> words.</p>"
            "<p>Second one, also of a fair length, ends here.<section class='comments'><p>Nice post!</p></section>"
            "</article><footer>&copy; us</footer></body></html>")  # made up for this test
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    rows = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert rows[1] == "A & B\nFirst paragraph, with some words.\nSecond one, also of a fair length, ends here."
    assert rows[2] == rows[3] == rows[4] == ""


def test_page_model_on_unseen_pages():
    wrong = total = 0
    for page in training_pages(100, seed=77):
        blocks = page_blocks(page)
        plain = [b._replace(text=b.text.lstrip(MARK) or "-") for b in blocks]
        labels = trained_model().decode(features(plain))
        wrong += sum(b.text.startswith(MARK) != bool(label) for b, label in zip(blocks, labels, strict=True))
        total += len(blocks)
    assert wrong < 0.02 * total


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts():
    plain = Tokenizer.from_file(vocabulary())
    for text in ("It's  THE\tend!!\n x", "ÉTÉ é ß ΟΔΟΣ İ 漢字 <|endoftext|>x 12ab", "", "a\x1cb \x85 c d", "😀😀 'll"):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(word_ids(vocabulary()).of_text(text.encode()), "<u4").tolist() == ids


def test_latin_words_need_no_whole_encoder():
    plain = Tokenizer.from_file(vocabulary())
    words = WordIds(vocabulary())
    words.tokenizer = None
    for text in (*(f"aB{chr(code)}c {chr(code)}." for code in range(1, 0x250)), "ÉTÉ, Straße 12 it's"):
        ids = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.of_text(text.encode()), "<u4").tolist() == ids


def test_packing_is_gapless_and_tight(spark):
    texts = ["word " * n for n in (5000, 4095, 3000, 1000, 90, 3, 0)] + [None] + ["some text"] * 40
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, vocabulary()).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(by_sequence) == 4
    empty = next(r for r in rows if r.doc_id == 7)
    assert (empty.length, empty.ids_crc32) == (1, zlib.crc32(b"\x01\0\0\0"))


def test_best_fit_takes_the_fullest_sequence():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 500)
    free: list[int] = []
    for size in sorted(sizes, reverse=True):
        fits = [f for f in free if f >= size]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 100) - size)
    plan = best_fit({int(s): int(n) for s, n in zip(*np.unique(sizes, return_counts=True), strict=True)}, 100)
    assert plan[:, 2].max() < len(free) * 1.0 + 1


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 8)).astype(float)  # many equal scores
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_inner_products(table, table.where("vec_id % 10 = 0"), 4, shard_rows=90).collect()
    wanted = []
    for q in range(0, 300, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        wanted += [(q, k + 1, int(i), float(scores[i])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == wanted


def test_lists_apply_as_of_the_fetch(spark):
    def day(n):
        return datetime(2024, 1, n)

    entries = spark.createDataFrame(
        [("example.org", "block", day(5)), ("example.org", None, day(10)), ("www.Example.org/shop/", "allow", day(6)),
         ("org", "block", day(20)), ("example.org", "allow", None), (None, "block", day(1))],
        "entry string, action string, dated timestamp")
    cases = [("http://a.example.org/x", 4, None, False), ("http://a.example.org/x", 5, "example.org", True),
             ("https://EXAMPLE.org:80/shop/1?q#f", 7, "example.org/shop", False), ("http://example.org/shopping", 7, "example.org", True),
             ("http://example.org", 12, None, False), ("http://example.org", 21, "org", True), (None, 7, None, False), ("no url", 7, None, False)]
    captures = spark.createDataFrame([(i, u, day(n), "e") for i, (u, n, *_) in enumerate(cases)],
                                     "page long, url string, fetched_at timestamp, entry string")
    rows = {r.page: (r.filter_entry, r.blocked) for r in apply_url_lists(captures, entries).collect()}
    assert rows == {i: (entry, blocked) for i, (_, _, entry, blocked) in enumerate(cases)}
    assert apply_url_lists(captures, entries.where("entry = 'none'")).where("blocked").count() == 0
