"""The ready-made reports on a folder of documents, against plain Python, and the corpus pipeline over the same folder."""

import collections
import hashlib
import itertools
import math
import random
import re
import tempfile
import zlib

import pytest

import corpus_pipeline
from blotter.llm import (context_tree, decontamination, licenses, lines, mixing, quality, quality_classifier, sharding,
                         simhash)

SPACED = re.compile("[^\x20\x09-\x0d]+")
WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def made():
    """Documents and benchmark items made up for the test: nulls, a very long text, shared lines, passages, copies."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgÉü", k=rng.randint(2, 7))) for _ in range(500)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [("b1", prose(25)), ("b2", prose(4)), ("b10", prose(12).upper()), ("none", None), ("empty", "")]
    source = lambda i: (None, "zeta", "Alpha", "beta", "émile")[i % 5]
    docs = [(i, prose(rng.randint(55, 250)) + "\n" + prose(8), source(i)) for i in range(50)]
    docs += [(100, None, "beta"), (101, "", None), (102, " \n\t\n", "zeta"), (103, prose(20_000), "beta"), (104, docs[7][1], "zeta")]
    docs += [(110 + i, prose(70) + "\n\t A line found in MANY documents \n" + prose(i), "Alpha") for i in range(4)]
    docs += [(120, prose(60) + " under the MIT  license, or CC-BY; the Apache\nLicense\n" + prose(9), None),
             (121, "GNU General Public License. " * 3 + prose(60), "beta"), (122, ("again and again " * 40).strip(), "beta"),
             (130, prose(60) + " " + items[0][1].replace("a", "A") + "! " + prose(60), "zeta"), (131, prose(60) + " " + items[1][1] + " " + prose(5), None),
             (132, "same # line\nsame # line\n" + prose(55), "zeta")]
    return docs, items


@pytest.fixture(scope="module")
def folder(spark, made):
    docs, items = made
    path = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(i, text, "en", source, len(text or "")) for i, text, source in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(frame, *columns):
    rows = frame.collect()
    found = {r.doc_id: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def test_mix(spark, folder, made):
    sizes = {i: len(SPACED.findall(text or "")) for i, text, _ in made[0]}
    held = collections.Counter()
    for i, _, source in made[0]:
        held[source] += sizes[i]
    weights = dict(zip(sorted(held, key=lambda s: (s is None, s or "")), itertools.cycle((5, 2, 1))))
    targets, left = {}, 1.5 * sum(held.values())
    while len(targets) < len(held):
        share = {s: left * weights[s] / sum(weights[o] for o in held if o not in targets) for s in held if s not in targets}
        full = {s: 2.0 * held[s] for s in share if share[s] > 2 * held[s]}
        targets |= full or share
        left -= sum(full.values())
    got = by_id(mixing.document_mix(spark, folder), "size", "source_size", "target", "taken")
    assert {i: row[:2] for i, row in got.items()} == {i: (sizes[i], held[source]) for i, _, source in made[0]}
    taken = collections.Counter()
    for i, _, source in made[0]:
        assert got[i][2] == pytest.approx(targets[source]) and got[i][3] <= 2 * sizes[i]
        taken[source] += got[i][3]
    largest = {s: max(sizes[i] for i, _, source in made[0] if source == s) for s in held}
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in held)


def test_copies_and_shards(spark, folder, made):
    got = by_id(simhash.document_components(spark, folder), "fingerprint", "component_id")
    assert set(got) == {i for i, _, _ in made[0]} and got[104] == got[7] and got[7][1] == 7
    assert got[100] == got[101] == got[102] == ("0" * 16, 100)
    assert set(by_id(sharding.document_shards(spark, folder), "shard")) == set(got)


def test_licences(spark, folder, made):
    expected = {}
    for i, text, _ in made[0]:
        words = WORD.findall(lower(text))
        places = sorted((at, label) for phrase, label in PHRASES.items() for at in range(len(words))
                        if words[at:at + phrase.count(" ") + 1] == phrase.split())
        expected[i] = (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                       ",".join(sorted({label for _, label in places})))
    report = licenses.document_licenses(spark, folder)
    assert by_id(report, "n_words", "n_base", "first_word", "last_word", "base_labels") == expected
    assert expected[120][1] == 3 and expected[121][1] == 3
    for labels, base, score in by_id(report, "labels", "base_labels", "score").values():
        assert set(filter(None, base.split(","))) <= set(labels.split(",")) and 0 <= score <= 1


def test_lines(spark, folder, made):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = collections.defaultdict(set)
    for i, text, _ in made[0]:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 20 or len(holders[key(line)]) < 3 or i == max(holders[key(line)])
    expected = {}
    for i, text, _ in made[0]:
        every = (text or "").split("\n")
        kept = [line for line in every if stays(i, line)]
        expected[i] = (len(every), len(every) - len(kept), sha("\n".join(kept)))
    assert by_id(lines.document_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected
    assert sum(dropped for _, dropped, _ in expected.values()) == 3


def test_benchmark_passages(spark, folder, made):
    windows = collections.defaultdict(set)
    for item, text in made[1]:
        words = WORD.findall(lower(text))
        for at in range(max(len(words) - 9, min(len(words), 1))):
            windows[tuple(words[at:at + 10])].add(item)
    expected = {}
    for i, text, _ in made[0]:
        words, hit, items = WORD.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at:at + size])):
                    hit |= set(range(at, at + size))
                    items |= found
        expected[i] = (len(words), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))
    got = by_id(decontamination.document_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == expected and expected[130][1] >= 25 and expected[131][1] >= 4


def test_quality_counts(spark, folder, made):
    expected = {}
    for i, text, _ in made[0]:
        words, text = SPACED.findall(text or ""), text or ""
        seen = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, window in enumerate(zip(words, words[1:], words[2:])) if seen[window] > 1 for k in range(3)}
        full = [line for line in text.split("\n") if SPACED.search(line)]
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), len(repeated),
                       len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    report = quality.document_quality(spark, folder)
    assert by_id(report, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert expected[122][-1] and not any(kept for failed, kept in by_id(report, "base_failed", "kept").values() if failed)


def test_language_model_base(spark, folder, made):
    tokens = {i: [*SPACED.findall(lower(text)), None] for i, text, _ in made[0]}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    seen = collections.Counter(t for i, found in tokens.items() if not held[i] for t in found)
    n, v = seen.total(), len(seen)
    got = by_id(context_tree.document_scores(spark, folder), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    for i, found in tokens.items():
        assert got[i][:4] == (held[i], len(found), sum(t in seen for t in found), n)
        assert got[i][4] == pytest.approx(sum(math.log10((seen[t] + 1) / (n + v + 1)) for t in found))
        assert got[i][5] <= 0
    assert any(held.values())


def test_quality_classes(spark, folder, made):
    got = by_id(quality_classifier.document_classes(spark, folder), "held_out", "score", "predicted")
    assert {i: row[0] for i, row in got.items()} == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i, _, _ in made[0]}
    assert all(0 <= score <= 1 and predicted == (score >= 0.7) for _, score, predicted in got.values())


def test_pipeline_keeps_clean_documents(spark, folder, made):
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "decontamination", "mixing", "sharding"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left, ids = docs, []
    for _, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, left, folder)
        assert left.columns == docs.columns
        ids.append({r.doc_id for r in left.collect()})
    every = {i for i, _, _ in made[0]}
    assert every - ids[0] == {100, 101, 102, 122}
    assert len((ids[0] - ids[1]) & {7, 104}) == 1 and len(ids[0] - ids[1]) == 1
    assert ids[1] - ids[2] == {130, 131}
    final = corpus_pipeline.run(spark, folder)
    assert final.columns == [*docs.columns, "shard"]
    assert {r.doc_id for r in final.collect()} <= ids[2] and final.where("shard is null").isEmpty()
