"""Whitening, lexical search and the URL filter on small rows made up for the tests, against plain restatements."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from blotter.llm import search, url_filter, whitening

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


@pytest.mark.parametrize("matrix", [
    np.zeros((3, 3)), np.ones((6, 6)), np.diag([3.0, 1, 1, 1, 0]), np.kron(np.eye(4), np.ones((2, 2))),
    np.cov(np.random.default_rng(1).standard_normal((40, 90)))], ids=["zero", "rank one", "diagonal", "pairs", "full"])
def test_spectral_division_finds_eigenvectors(matrix):
    values, vectors = whitening.eigenvectors(matrix)
    size = len(matrix)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(size), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitening_matches_plain_algebra(spark):
    rng = np.random.default_rng(2)
    made = [(i, (rng.standard_normal(5) * [3, 2, 1, 1, 0.5]).tolist()) for i in range(60)]
    made += [(100 + i, made[0][1]) for i in range(40)]  # copies count once in the fit
    odd = [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [math.nan] * 5), (203, [math.inf] * 5), (204, []), (205, [1.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in made + odd], "vec_id long, embedding array<float>, row_ string").repartition(4)
    rows = whitening.usable(frame, "embedding")
    model = whitening.fit(rows.select("x").distinct(), 3)
    got = {r.row_.vec_id: r for r in whitening.whitened(rows, model).collect()}
    assert sorted(got) == sorted(i for i, _ in made)
    x = {i: [math.floor(64 * float(np.float32(c))) for c in v] for i, v in made}
    distinct = np.array(sorted(set(map(tuple, x.values()))))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for i, steps in x.items():
        assert got[i].deviation == sum((n * a - int(s)) ** 2 for a, s in zip(steps, sums))
        for k, white in enumerate(got[i].white):
            plain = float((np.array(steps) - sums / n) @ vectors[:, -1 - k]) / math.sqrt(values[-1 - k])
            assert abs(white) == pytest.approx(abs(plain), rel=1e-9, abs=1e-12)
    assert model.explained == pytest.approx(values[::-1][:3] / values.sum())
    assert whitening.identity_error(rows.select("x").distinct(), model) < 1e-12


def test_whitening_without_spread_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.usable(frame, "embedding")
    model = whitening.fit(rows.select("x").distinct())
    assert [(r.deviation, r.white) for r in whitening.whitened(rows, model).collect()] == [(0, []), (0, [])]
    assert whitening.fit(whitening.usable(frame.limit(0), "embedding").select("x")) is None


def plain_ranking(docs, items, best):
    """Every document scored for every item."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    total, length = len(counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in asked.items():
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in wanted)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=str)


def test_search_matches_scoring_everything(spark, monkeypatch):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdeéÜ", k=rng.randint(1, 3))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choices(vocabulary, weights=range(1, 151), k=n))
    docs = [(i, prose(rng.randint(1, 80))) for i in range(400)]
    docs += [(1_000 + i, docs[7][1]) for i in range(60)] + [(None, docs[7][1]), (3, docs[7][1]), docs[9], docs[9]]
    docs += [(2_000, None), (2_001, ""), (2_002, " .,-"), (2_003, prose(30_000))]
    items = [(i, prose(12)) for i in range(20)] + [(50, docs[7][1].upper()), (51, None), (52, "unheard-of"), (0, prose(3)), (None, prose(4))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_ranking(docs, items, 5)
    for at_once, cells in ((4_000_000, 4_000_000), (300, 2_000)):
        monkeypatch.setattr(search, "ITEM_BYTES_AT_ONCE", at_once)
        monkeypatch.setattr(search, "BLOCK_CELLS", cells)
        assert sorted(map(tuple, search.ranked(frame, queries, 5).collect()), key=str) == expected
    assert search.ranked(frame.limit(0), queries).count() == search.ranked(frame, queries.limit(0)).count() == 0


def test_subtrees_are_left_out_only_below_an_items_best(spark):
    """Bounds never fall below the score of a document in the subtree."""
    rng = np.random.default_rng(3)
    items = search.Items(spark.createDataFrame([(i, " ".join(f"t{k}" for k in rng.choice(30, 5))) for i in range(8)],
                                               "item_id long, text string").toArrow())
    walk = search.Search(items, rng.integers(1, 9_000, len(items.number)), 3)
    counts = rng.poisson(0.7, (50, len(items.number))).astype(np.int32)
    penalties = rng.integers(10, 400, 50)
    everything = np.arange(8)
    bounds = walk.scores(counts.max(axis=0)[None], penalties.min()[None], everything)
    assert (bounds >= walk.scores(counts, penalties, everything)).all()


@pytest.fixture(scope="module")
def url_model(spark):
    return url_filter.learned(spark)


def test_longest_rule_decides(spark, url_model):
    cases = {
        "http://Sub.Example.COM/en/5?x#y": ("sub.example.com", "/en/5", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "ftp://a.net/es/x://y": ("a.net", "/es/x://y", "net/es/", "block"),
        "http://a.net/ES/": ("a.net", "/ES/", None, None),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?q=/": ("a.com", "", None, None),
        "HTTP://Ä.NET#/fr/": ("Ä.net", "", None, None),
        "a.com/en": ("", "", None, None), "": ("", "", None, None), "://": ("", "", None, None), None: ("", "", None, None),
        "http://x.org/" + "a/" * 50_000: ("x.org", "/" + "a/" * 50_000, None, None),
    }
    frame = spark.createDataFrame([(u, "kept") for u in [*cases, *cases]], "url string, host string")
    got = url_filter.judged(frame, url_model).collect()
    assert len(got) == 2 * len(cases) and all(r.row_.host == "kept" for r in got)
    for r in got:
        host, path, rule, verdict = cases[r.row_.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if rule else ("allow", "block"))
    assert url_filter.judged(frame.limit(0), url_model).count() == 0


def test_classifier_tells_held_out_addresses(spark):
    from blotter.llm.url_examples import ALLOWED, BLOCKED
    assert len(set(ALLOWED + BLOCKED)) == len(ALLOWED) + len(BLOCKED)
    right = 0
    for fold in range(3):
        held = lambda urls: [u for i, u in enumerate(urls) if i % 3 == fold]
        rest = lambda urls: [u for i, u in enumerate(urls) if i % 3 != fold]
        model = url_filter.learned(spark, rest(ALLOWED), rest(BLOCKED))
        frame = spark.createDataFrame([(u, v) for urls, v in ((ALLOWED, "allow"), (BLOCKED, "block")) for u in held(urls)], "url string, label string")
        right += url_filter.judged(frame, model, rules=[("allow", "never/")]).filter("verdict = row_.label").count()
    assert right >= 0.8 * len(ALLOWED + BLOCKED)


def test_new_queries_keep_every_row(spark, sf_small):
    pages = url_filter.page_verdicts(spark, sf_small)
    assert pages.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert pages.count() == spark.read.parquet(f"{sf_small}/pages.parquet").count()
    white = whitening.whitened_embeddings(spark, sf_small)
    assert white.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert white.count() == 16 * spark.read.parquet(f"{sf_small}/embeddings.parquet").count()
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    got = search.benchmark_matches(spark, sf_small)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(docs, items, 10)
