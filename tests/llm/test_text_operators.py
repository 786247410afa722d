"""The text operators on small rows made up for the tests, against plain restatements in Python."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from blotter.llm import (chat, context_tree, decontamination, licenses, lines, mixing, quality, quality_classifier,
                         sharding, simhash, texts)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SPACED = re.compile("[^\x20\x09-\x0d]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, repeated rows and ids, near copies, a very long text, non-ASCII letters."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéü", k=rng.randint(2, 6))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    made = [(i, prose(rng.randint(1, 300)) + "\n" + prose(30), "en", f"s{i % 3}", 1) for i in range(60)]
    shared = "A line that many documents have in common"
    made += [(100 + i, f"{prose(60)}\n  {shared.upper() if i % 2 else shared}\t\n{prose(5)}", "en", None, 1) for i in range(5)]
    made += [(200, None, None, None, None), (201, "", "", "", 0), (202, " \n\n\t", "en", "s1", 4), (None, "no id", "en", "s1", 5)]
    made += [(300, prose(20_000), "de", "s2", 1), made[0], made[0], (1, made[2][1], "en", "s0", 1)]
    made += [(400 + i, made[300 % 60][1] + " end" * i, "en", "s0", 1) for i in range(3)]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_keeps_source_totals_and_reruns_agree(spark):
    sizes = [(i, f"s{i % 4}" if i % 4 else None, i % 90) for i in range(20_000)]
    sized = spark.createDataFrame(sizes, "doc_id long, source string, size long").coalesce(3)
    taken = lambda rows: {r.row_.doc_id: (r.copies, r.target, r.row_.source) for r in mixing.mix(rows).collect()}
    first = taken(sized)
    assert first == taken(sized.repartition(7)) and len(first) == len(sizes)
    total, targets, words = sum(s for _, _, s in sizes), {}, collections.Counter()
    for doc_id, source, size in sizes:
        copies, targets[source], _ = first[doc_id]
        assert 0 <= copies <= 2
        words[source] += copies * size
    assert math.isclose(sum(targets.values()), 1.5 * total)
    assert all(abs(words[s] - targets[s]) < 90 for s in targets)


def test_mix_reshares_what_full_sources_cannot_supply(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 450 words at weights 5, 2, 1 and 5: a and the null source are full at twice their size, b and c share the other 250.
    assert got == pytest.approx({"a": 20, "b": 500 / 3, "c": 250 / 3, None: 180})


def test_fingerprints_and_components_match_brute_force(docs, rows):
    import xxhash

    def plain(text):
        words = SPACED.findall(lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [plain(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    ids = collections.defaultdict(list)
    for r, g in zip(rows, group):
        ids[g] += [r[0]] if r[0] is not None else []
    expected = sorted((str(r[0]), p, min(ids[g], default=None)) for r, p, g in zip(rows, prints, group))
    got = sorted((str(r.doc_id), r.bits % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_crowded_keys_lose_no_link(spark, monkeypatch):
    rng = random.Random(3)
    values = {rng.getrandbits(60) for _ in range(30)}
    values |= {v ^ (1 << rng.randrange(16)) ^ (1 << rng.randrange(16)) for v in values for _ in range(40)}
    frame = spark.createDataFrame([(v,) for v in values], "bits long")
    found = lambda: sorted(map(tuple, simhash.components(simhash.links(frame)).select("bits", "root").collect()))
    whole = found()
    keys = np.zeros(200, np.int64)
    batch = simhash.pa.RecordBatch.from_arrays([simhash.pa.array(keys), simhash.pa.array(np.arange(200))], ["key", "bits"])
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 100)
    assert sum(b.num_rows for b in simhash._link_blocks(iter([batch]))) == 200  # all passed on without a link
    assert found() == whole


def test_shards_are_even_stable_and_replace_a_column(docs, rows):
    owners = sharding.fill_slots([f"n{i}" for i in range(7)], 1_009)
    assert max(collections.Counter(owners).values()) - min(collections.Counter(owners).values()) <= 1
    fewer = sharding.fill_slots([f"n{i}" for i in range(6)], 1_009)
    assert sum(a != b for a, b in zip(owners, fewer) if a < 6) < 200
    placed = sharding.place(docs.withColumnRenamed("lang", "shard"))
    assert placed.count() == len(rows) and placed.columns.count("shard") == 1
    with pytest.raises(ValueError):
        sharding.fill_slots(["a"], 10)


def test_licenses_suppress_inner_matches_and_keep_phrases(spark):
    text = "x CC-BY-SA! Licensed under the Apache License, Version 2.0; SPDX-License-Identifier: MIT License. cc\nby"
    found = licenses.scan(spark.createDataFrame([(1, text), (2, None), (3, "limit by accent")], "doc_id long, text string"))
    by_id = {r.row_.doc_id: r for r in found.collect()}
    assert [m.label for m in by_id[1].detections] == ["cc-by-sa", "apache-2.0", "mit", "cc-by"]
    assert [(m.label, m.start) for m in by_id[1].matches if m.phrase] == [("cc-by", 1), ("apache", 7), ("mit", 15), ("cc-by", 17)]
    assert not by_id[2].matches and by_id[2].n_words == 0 and not by_id[3].matches


def test_license_phrases_match_plain_search_at_any_length(spark):
    """Texts made up for the test; long runs of words that rules allow between others must not exhaust the stack."""
    rng = random.Random(8)
    parts = ["GNU", "General", "public", "License", "apache", "license,", "CC", "by", "MIT", "license", "under", "the", "terms", "ü"]
    made = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 200)))) for i in range(60)]
    made += [(100, "licensed under " + "the " * 100_000 + "mit license"), (101, "mit license " * 3), (102, None), (103, "under" + " " * 100_000 + "mit")]
    phrases = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    found = licenses.scan(spark.createDataFrame(made, "doc_id long, text string"))
    got = {r.row_.doc_id: sorted((m.start, m.label) for m in r.matches if m.phrase) for r in found.collect()}
    for doc_id, text in made:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
        assert got[doc_id] == sorted((i, label) for label, phrase in phrases.items() for i in range(len(words))
                                     if words[i:i + phrase.count(" ") + 1] == phrase.split())


def test_license_identifiers_count_where_announced(spark):
    tags = {"MIT": "mit", "ISC": "isc", "Zlib": "zlib", "MPL-2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "LGPL-2.1": "lgpl-2.1",
            "AGPL-3.0": "agpl-3.0", "GPL-2.0-or-later": "gpl-2.0", "MIT-0": "mit-0", "Apache-2.0": "apache-2.0", "BSD-3-Clause": "bsd-3-clause"}
    forms = ("# SPDX-License-Identifier: {}\nimport os", "Licensed under {}.", "Released under the terms of the {}")
    made = [(form.format(tag), [label]) for tag, label in tags.items() for form in forms]
    made += [("He studied at MIT under a licence", []), ("zlib and ISC BIND are licensed", [])]
    found = licenses.scan(spark.createDataFrame([(i, text) for i, (text, _) in enumerate(made)], "doc_id long, text string"))
    assert {r.row_.doc_id: [m.label for m in r.detections] for r in found.collect()} == {i: labels for i, (_, labels) in enumerate(made)}


def test_shared_lines_stay_in_the_last_document_only(docs, rows):
    key = lambda line: lower(line.strip(texts.WHITE_SPACE))
    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc_id is None else doc_id)
    drop = lambda line, i: len(key(line)) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != (-1 if i is None else i)
    expected = sorted((str(i), [x for x in (t or "").split("\n") if not drop(x, i)]) for i, t, *_ in rows)
    got = sorted((str(r.row_.doc_id), r.kept) for r in lines.drop_shared_lines(docs).collect())
    assert got == expected and sum(len(k) for _, k in got) < sum((t or "").count("\n") + 1 for _, t, *_ in rows)


@pytest.fixture
def low_skew_limits(spark):
    """Settings under which Spark treats even small partitions as skewed."""
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1"}
    for name, value in low.items():
        spark.conf.set(name, value)
    yield
    for name in low:
        spark.conf.unset(name)


def test_a_line_in_most_documents_is_split_over_tasks(spark, low_skew_limits):
    shared = "this line stands in every document"
    made = spark.range(0, 4_000, 1, 8).selectExpr("id as doc_id", f"concat('{shared}\n', id, ' a line of its own, long enough\n', id) as text")
    done = lines.drop_shared_lines(made)
    assert done.filter("size(kept) = 3").count() == 1
    done.collect()
    assert "SortMergeJoin(skew=true)" in done._jdf.queryExecution().executedPlan().toString()


def test_many_dropped_lines_of_one_document(spark):
    text = "\n".join(f"line number {i} of a long text" for i in range(30_000))
    frame = spark.createDataFrame([(i, text + f"\nown {i}") for i in range(3)], "doc_id long, text string")
    assert sorted(len(r.kept) for r in lines.drop_shared_lines(frame).collect()) == [1, 1, 30_001]


def test_shards_are_written_in_several_files(spark, tmp_path):
    placed = spark.range(2_000).selectExpr("id", "if(id < 1500, 'a', 'b') as shard")
    sharding.write_shards(placed, f"{tmp_path}/shards", 400)
    assert len(list((tmp_path / "shards" / "shard=a").glob("*.parquet"))) == 4
    assert spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().orderBy("shard").collect() == [("a", 1_500), ("b", 500)]


def test_benchmark_passages_match_brute_force_in_parts(spark, docs, rows, monkeypatch):
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    items = [(1, " ".join(rows[3][1].split()[:14])), (2, rows[7][1].split()[0]), (3, None), (4, "..."), (1, "never seen words here")]
    windows = collections.defaultdict(set)
    for item, text in items:
        w = word.findall(lower(text))
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item))

    def plain(text):
        w, hit, ids = word.findall(lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i:i + size])):
                    hit |= set(range(i, i + size))
                    ids |= found
        return len(w), len(hit), sorted(ids)

    expected = sorted((str(r[0]), *plain(r[1])) for r in rows)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (500_000, 5):
        monkeypatch.setattr(decontamination, "ITEM_WORDS_AT_ONCE", at_once)
        got = decontamination.find_passages(docs, benchmark).collect()
        assert sorted((str(r.row_.doc_id), r.n_words, sum(s.last - s.first + 1 for s in r.spans), r["items"]) for r in got) == expected


def test_repeated_phrases_and_proven_cutoffs(docs, rows, spark):
    def plain(text):
        w = SPACED.findall(text or "")
        counts = collections.Counter(zip(w, w[1:], w[2:]))
        return len({j for i in range(len(w) - 2) if counts[tuple(w[i:i + 3])] > 1 for j in (i, i + 1, i + 2)})

    got = sorted((str(r.row_.doc_id), r.m.n_repeat_words) for r in quality.measured(docs).collect())
    assert got == sorted((str(r[0]), plain(r[1])) for r in rows)
    exact = sum(math.comb(300, k) * 0.02 ** k * 0.98 ** (300 - k) for k in range(4))
    assert math.exp(quality.log_binomial_tail(3, 300, 0.02)) == pytest.approx(exact)
    # Each of four rules alone loses 0.6% of the good documents at a mild cutoff, all together 2.4%: too many.
    spoilt = spark.range(4_100).selectExpr("id as doc_id", "int(id < 4000) as quality", """named_struct(
        'n_words', 100L, 'word_chars', 100L, 'n_lines', 100L, 'n_symbols', if(id < 24 or id >= 4000, 95L, 0L),
        'n_capitals', if(id between 24 and 47, 95L, 0L), 'n_dup_lines', if(id between 48 and 71, 95L, 0L),
        'n_repeat_words', if(id between 72 and 95, 48L, 0L)) as m""")
    assert quality.proven_cutoffs(spoilt) == {}
    assert quality.proven_cutoffs(spoilt.filter("doc_id < 12 or doc_id > 95")) == {1: 0.925}
    clean, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}%%" for i in range(60))
    made = spark.range(3_100).selectExpr("id as doc_id", f"if(id < 3000, '{clean}', '{junk}') as text")
    labels = made.selectExpr("doc_id", "int(doc_id < 3000) as quality")
    assert quality.drop_low_quality(made, labels).count() == 3_000
    assert quality.drop_low_quality(made, labels.filter("doc_id % 10 = 0")).count() == 3_100  # too few labels to prove anything


def test_language_model_nears_entropy_and_sums_to_one(spark, docs, rows):
    rng = random.Random(1)
    parts = ["sto", "riv", "clo", "ment", "tion", "ker", "ba", "lu"]  # 12 bits a word
    made = [(i, " ".join("".join(rng.choices(parts, k=4)) for _ in range(80)), i % 5 == 0) for i in range(150)] + [(900, None, True), (901, "", False)]
    got = context_tree.scored(spark.createDataFrame(made, "doc_id long, text string, held_out boolean")).collect()
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    bits_per_word = -sum(r.score for r in held) / math.log10(2) / (80 * len(held))
    assert 12 <= bits_per_word < 12 * 4 / 3 and all(r.score < 0 for r in got)
    seen = collections.Counter(w for _, t, h in made if not h for w in [*(t or "").split(), ""])
    size = sum(seen.values()) + len(seen) + 1
    for row in got:
        words = [*(dict((m[0], m[1]) for m in made)[row.doc_id] or "").split(), ""]
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / size) for w in words))
        assert row.n_known == sum(w in seen for w in words)
    after = [int.from_bytes(context + bytes([b])) for context in (b" stor", b"xxxto", b"\xff\xfe\xfd\xfc\xfb") for b in range(256)]
    learned = collections.Counter(int.from_bytes(t.encode()[i:i + 6]) for _, t, _ in made[:20] for i in range(len(t or "") - 5))
    grams = spark.createDataFrame([(k, learned[k]) for k in {*learned, *after}], "key long, n long")
    values = {r.key: r.value for r in context_tree.gram_scores(grams).collect()}
    for at in range(0, len(after), 256):
        assert sum(10 ** values[k] for k in after[at:at + 256]) == pytest.approx(1)


def test_language_model_uses_every_context(spark, monkeypatch):
    """Against a plain tree of all contexts, those seen once too, with few and with many grams left to the join."""
    rng = random.Random(4)
    made = [(i, " ".join("".join(rng.choices("abcé", k=3)) for _ in range(rng.randint(0, 40))), i % 4 == 0) for i in range(24)]
    made += [(50, None, False), (51, "zz \xff never", True)]

    def steps(text):
        data = b"\0" * 5 + (text or "").encode() + b"\0"
        for at in range(5, len(data)):
            for i in range(8):
                yield data[at - 5:at], (data[at] | 256) >> (8 - i), data[at] >> (7 - i) & 1

    seen, longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for _, text, held_out in made:
        for context, bits, bit in () if held_out else steps(text):
            for depth in range(6):
                seen[context[5 - depth:], bits][bit] += 1
                if depth:
                    longer[context[6 - depth:], bits].add((context[5 - depth:], bits))
    own = lambda node: sum(math.lgamma(n + 0.5) for n in seen[node]) - math.lgamma(sum(seen[node]) + 1) - math.log(math.pi)
    weighted = {}
    for node in sorted(seen, key=lambda x: -len(x[0])):
        weighted[node] = own(node) if len(node[0]) == 5 else math.log(
            (math.exp(own(node)) + math.exp(sum(weighted[x] for x in longer[node]))) / 2)

    def log_p(context, bits, bit):
        settled, rest, p = 0, 1, 0.5
        for depth in range(6):
            node = context[5 - depth:], bits
            if node not in weighted:
                break
            estimate = (seen[node][1] + 0.5) / (sum(seen[node]) + 1)
            stop = math.exp(own(node) - weighted[node]) / 2
            p = settled + rest * estimate
            settled, rest = settled + rest * stop * estimate, rest * (1 - stop)
        return math.log10(p if bit else 1 - p)

    expected = {i: sum(log_p(*step) for step in steps(text)) for i, text, _ in made}
    frame = spark.createDataFrame(made, "doc_id long, text string, held_out boolean")
    for common in (2 ** 22, 100):
        monkeypatch.setattr(context_tree, "COMMON_GRAMS", common)
        assert {r.doc_id: r.score for r in context_tree.scored(frame).collect()} == pytest.approx(expected)


def test_classifier_finds_held_out_classes(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(2, 8)))
    made = [(i, " ".join(word() + ("%%%" if i % 3 == 0 and rng.random() < 0.8 else "") for _ in range(rng.randint(60, 200)))) for i in range(600)]
    frame = spark.createDataFrame([*made, (1_000, None), (1_001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(600)], "doc_id long, quality int")
    got = quality_classifier.classified(frame, labels, quality_classifier.F.col("doc_id") % 4 == 2).collect()
    assert len(got) == 602 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert sum((r.score >= 0.7) == (r.doc_id % 3 != 0) for r in held) >= 0.97 * len(held)
    assert {r.score for r in quality_classifier.classified(frame, labels.limit(0), quality_classifier.F.lit(False)).collect()} == {0.5}


def test_chat_log_folds_to_final_messages(spark):
    """A conversation made up for the test: streamed pieces, an edit, and a reply generated anew."""
    log = [(1, 1, 0, "message", "user", "helo"), (1, 2, 1, "message", "assistant", ""), (1, 3, 1, "delta", None, "Hi "),
           (1, 4, 1, "delta", None, "there"), (1, 5, 2, "message", "user", "gone"), (1, 6, 0, "edit", "user", "hello"),
           (1, 7, 1, "regenerate", "assistant", "Good "), (1, 8, 1, "delta", None, "day"), (2, 1, 0, "delta", "user", None)]
    frame = spark.createDataFrame(log, "conv_id long, seq long, turn long, event string, role string, text string")
    got = [tuple(r) for r in chat.final_messages(frame).orderBy("conv_id", "turn").collect()]
    assert got == [(1, 0, "user", "hello"), (1, 1, "assistant", "Good day"), (2, 0, "user", "")]


def test_formatted_chat_reads_back_whole(spark):
    """Texts made up for the test imitate control strings, escaped ones too."""
    said = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system<|im_sep|>x", "<\\|im_end|> <\\\\/s> [\\INST]", "", None, "plain\n<", "[[INST]"]
    made = [(7, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(8, 0, None, "a"), (8, 0, None, "a")]
    frame = spark.createDataFrame(made, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.formatted(chat.as_events(frame))).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert got[7].turns_sha256 == digest("".join(f"{r}\n{t or ''}\n" for _, _, r, t in made[:7]))
    assert got[7].loss_sha256 == digest("".join(t or "" for _, _, r, t in made[:7] if r == "assistant"))
    assert (got[8].n_turns, got[8].loss_chars) == (2, 0)


def test_empty_tables_and_clashing_columns(spark, none, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    stages = [lambda d: quality.drop_low_quality(d, labels), simhash.drop_near_duplicates,
              lambda d: decontamination.drop_contaminated(d, benchmark), mixing.mixed_documents, sharding.place]
    clashing = docs.limit(20).selectExpr("*", "1 as size", "2 as key", "3 as m", "4 as row_", "5 as unit", "6 as bits")
    for stage in stages:
        assert stage(none).count() == 0
        assert stage(clashing).columns[:len(clashing.columns)] == clashing.columns
        stage(clashing).collect()
    held = none.selectExpr("doc_id", "text", "false as held_out")
    for empty in (context_tree.scored(held), licenses.scan(none), lines.drop_shared_lines(none),
                  quality_classifier.classified(none, labels, quality_classifier.F.lit(False))):
        assert empty.count() == 0
