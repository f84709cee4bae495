import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barlake.llm.collocations import find_collocations
from barlake.llm.neighbour_search import ProjectionTree, chi_square_quantile, nearest_vectors
from barlake.llm.whitening import whiten


def expected_collocations(rows, top, least, longest=5):
    """The same ranking from plain counts of every phrase."""
    counts, out = defaultdict(Counter), []
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts[lang or "und"][()] += 0
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(longest + 1):
                for i in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und"][tuple(words[i: i + size])] += 1
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * f[()] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, f[()], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def some_texts():
    """Made-up texts: random words from a small vocabulary, with some odd rows."""
    draw = np.random.default_rng(3)
    vocabulary = ["The", "cat", "sat", "on", "über", "mat", "éa", "x-y", "42"]
    texts = []
    for i in range(300):
        words = draw.choice(vocabulary, size=draw.integers(1, 40), p=[.3, .2, .1, .1, .1, .05, .05, .05, .05])
        texts.append((["en", "de", None][i % 3], "".join(w + draw.choice([" ", "  ", "\t", ", ", "\n"], p=[.7, .1, .1, .05, .05]) for w in words)))
    return texts + texts[:50] + [("en", None), ("fr", ""), (None, " \t."), ("en", "cat sat on the mat " * 2000)]


@pytest.mark.parametrize("top, bits", [(2000, 26), (7, 26), (2000, 4)])
def test_collocations_equal_plain_counts(spark, top, bits):
    # With 4 bits nearly every pair shares its bit; the counts stay the same.
    rows = some_texts()
    docs = spark.createDataFrame([(*r, 1, "w1") for r in rows], "lang string, text string, n int, w1 string")
    found = find_collocations(docs, top=top, least=12, filter_bits=bits)
    assert sorted(tuple(r) for r in found.collect()) == expected_collocations(rows, top, 12)


def test_collocations_of_nothing(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_collocation_scores_pass_64_bits(spark):
    from barlake.llm.collocations import _scored

    big = 3 * 10**12
    phrases = spark.createDataFrame(
        [("en", [], big), ("en", [1], big - 1), ("en", [2], big - 7), ("en", [1, 2], big - 9)],
        "lang string, words array<long>, f long")
    assert _scored(phrases, 2).first()["score"] == 1000 * (big - 9) * big // ((big - 1) * (big - 7))


VECTORS = "vec_id long, embedding array<float>, shard int, rank int"


def clustered(n: int, seed: int = 0) -> np.ndarray:
    draw = np.random.default_rng(seed)
    return draw.normal(size=(20, 24))[draw.integers(0, 20, n)] + 0.2 * draw.normal(size=(n, 24))


def test_search_finds_nearly_all_neighbours(spark):
    vectors = clustered(3000).astype(np.float32)
    vectors[100:140] = vectors[100]
    frame = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)], VECTORS)
    found = nearest_vectors(frame, frame.where("vec_id % 20 = 0"), 10, shard_rows=700).toPandas()
    exact, hits = vectors.astype(float), 0
    for query, rows in found.groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(rows["vec_id"]) & set(np.lexsort((np.arange(3000), -scores))[:10]))
        assert rows.sort_values("rank")["score"].is_monotonic_decreasing
        assert np.allclose(rows["score"], scores[rows["vec_id"]], rtol=0, atol=1e-12)
    assert found.groupby("query_id").size().tolist() == [10] * 150
    assert hits >= 0.95 * 1500


def test_search_stops_before_it_has_seen_everything():
    vectors = clustered(20_000)
    tree = ProjectionTree(np.arange(20_000), vectors, 8, seed=1)
    seen, verify = [], tree._verified
    tree._verified = lambda query, leaf, *rest: seen.append(len(leaf)) or verify(query, leaf, *rest)
    tree.search(np.arange(50), vectors[:50], 10, chi_square_quantile(0.95, 8))
    assert sum(seen) < 0.5 * 50 * len(tree.lows)


def test_search_with_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 0, 0), (2, [1.0, 0.0], 0, 0), (3, None, 0, 0), (4, [0.0, 0.0], 0, 0), (5, [float("nan"), 1.0], 0, 0),
            (6, [None, 1.0], 0, 0), (7, [2.0], 0, 0), (None, [9.0, 9.0], 0, 0), (8, [], 0, 0), (9, [float("inf"), 0.0], 0, 0)]
    frame = spark.createDataFrame(rows, VECTORS)
    found = nearest_vectors(frame, frame.where("vec_id is null or vec_id <> 7"), 20)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 7, 2.0), (1, 2, 2, 1.0), (2, 1, 7, 2.0), (2, 2, 1, 1.0)]
    assert nearest_vectors(frame.limit(0), frame, 5).count() == nearest_vectors(frame, frame.limit(0), 5).count() == 0


def test_chi_square_quantiles():
    # Values of the usual printed tables.
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.9, 2) == pytest.approx(4.605, abs=1e-3)


def test_whitening_equals_an_eigendecomposition(spark):
    draw = np.random.default_rng(5)
    x = np.floor(1000 * draw.normal(size=(400, 12)) * np.arange(1, 13) / 12).astype(int) + 100_000
    frame = spark.createDataFrame([(i, v.tolist(), 0, 0) for i, v in enumerate(x)], "vec_id long, embedding array<long>, n int, component int")
    got = whiten(frame, 3).toPandas().sort_values(["component", "vec_id"])
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    for i in range(3):
        part = got[got["component"] == i + 1]
        want = (x - x.mean(axis=0)) @ directions[:, -1 - i] / np.sqrt(variances[-1 - i])
        assert min(np.abs(part["whitened"] - want).max(), np.abs(part["whitened"] + want).max()) < 1e-9
        assert np.allclose(part["explained"], variances[-1 - i] / variances.sum())
        assert part["deviation"].tolist() == ((400 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert got["identity_error"].max() < 1e-9


def test_whitening_of_odd_vectors(spark):
    schema = "vec_id long, embedding array<long>"
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3]), (3, None), (4, [None, 1]), (None, [5, 5])]
    got = whiten(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"] or 0, r["component"], r["n"]) for r in got) == sorted(
        (i, c, 4) for i in (0, 1, 1, 2) for c in (1, 2))
    same = spark.createDataFrame([(1, [7, 7]), (2, [7, 7])], schema)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0
    huge = whiten(spark.createDataFrame([(1, [0]), (2, [2**40])], schema)).collect()
    assert [r["deviation"] for r in huge] == [None, None]
