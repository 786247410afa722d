"""Quality rules whose cutoffs are proven on labelled documents.

Four rules reject documents in which a share (symbols, capitals, repeated lines or
repeated phrases) lies above a cutoff, which they have in common. A cutoff may be used
for a length class only if the labels show that the rules together reject few good
documents: the exact binomial test must rule out a false rejection rate above the limit,
at a level shared by all classes. Of the proven cutoffs, the one with the best balance of
bad documents caught and good ones lost is taken. With too few labels (408 good ones
in a class, at the default limit), nothing is rejected.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.sources.storage import stored

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CLASSES = (0, 200, 1_000)  # smallest number of words of each length class
CUTOFFS = tuple(i / 40 for i in range(40, 0, -1))  # from mild to strict
FALSE_REJECTIONS = 0.01
ERROR_LEVEL = 0.05


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in an array of words, first occurrences included."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = texts.let(placed, lambda p: F.filter(p, lambda w, k: F.coalesce(
            F.get(p, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(p, k + 1)["h"] == w["h"], F.lit(False))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda w: w["i"])), start, lambda found, i: F.struct(
            i.alias("last"), (found["n"] + F.least(F.lit(3), i - found["last"])).alias("n")), lambda found: found["n"])

    def count(w: Column) -> Column:
        hashes = F.transform(F.sequence(F.lit(0), F.size(w) - 3),
                             lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) >= 3, texts.let(hashes, lambda h: F.when(
            F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))).otherwise(0)

    return texts.let(words, count).cast("long")


def measured(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The struct `row_` (columns `keep`, all by default) of every document and the rules' counts in the struct `m`.

    A null text has no words.
    """
    text = F.coalesce("row_.text", F.lit(""))
    symbols = F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", ""))
    capitals = F.char_length(F.regexp_replace(text, r"[^A-Z]+", ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(texts.WHITE_SPACE)) != "")
    counts = texts.packed(docs).select(
        "row_", symbols.cast("long").alias("n_symbols"),
        capitals.cast("long").alias("n_capitals"),
        texts.let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x)))
                                            .cast("long").alias("repeated"))).alias("lines"),
        texts.let(F.regexp_extract_all(text, F.lit(texts.SPACED_WORD), F.lit(0)), lambda w: F.struct(
            F.size(w).cast("long").alias("n"), F.char_length(F.array_join(w, "")).cast("long").alias("chars"), repeated_words(w).alias("repeated"))).alias("words"))
    kept = F.struct(*(F.col(f"row_.`{c}`").alias(c) for c in keep or docs.columns))
    return counts.select(kept.alias("row_"), F.struct(
        F.col("words.n").alias("n_words"), F.col("words.chars").alias("word_chars"), "n_symbols", F.col("lines.repeated").alias("n_dup_lines"),
        F.col("words.repeated").alias("n_repeat_words"), "n_capitals", F.col("lines.n").alias("n_lines")).alias("m"))


def base_failed() -> Column:
    """Too short, or made of repeated phrases for the larger part."""
    return (F.col("m.n_words") < LEAST_WORDS) | (
        F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * MOST_REPEATED_PERCENT)


def rule_shares() -> dict[str, Column]:
    """The share that each rule compares with the cutoff, from 0 up."""
    of = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {"symbols": of("m.n_symbols", "m.n_words"), "capitals": of("m.n_capitals", "m.word_chars"),
            "lines": of("m.n_dup_lines", "m.n_lines"), "phrases": of("m.n_repeat_words", "m.n_words")}


def length_class() -> Column:
    return F.size(F.filter(F.array(*map(F.lit, CLASSES)), lambda least: least <= F.col("m.n_words")))


def log_binomial_tail(rejected: int, good: int, rate: float) -> float:
    """log P(X <= rejected) for X ~ Binomial(good, rate), summed from the largest term down until terms vanish."""
    term = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
            + rejected * math.log(rate) + (good - rejected) * math.log1p(-rate))
    total, ratio, k = 1.0, 1.0, rejected
    while k and ratio > 1e-17:
        ratio *= k * (1 - rate) / ((good - k + 1) * rate)
        total += ratio
        k -= 1
    return term + math.log(total)


def proven_cutoffs(labelled: DataFrame, false_rejections: float = FALSE_REJECTIONS,
                   error_level: float = ERROR_LEVEL) -> dict[int, float]:
    """The cutoff of each length class that has a proven one, from rows with `m` and `quality` (1: good, 0: bad).

    The labels are counted by Spark; at most one number for each class, cutoff and label comes back. Rows with
    another label or none don't count. The cutoffs of a class are tested from mild to strict up to the first that
    fails, which needs no correction; the tests of all classes share `error_level`.
    """
    beaten = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: cutoff < F.greatest(*rule_shares().values())))
    counted = (labelled.filter(~base_failed() & F.col("quality").isin(0, 1))
               .groupBy(length_class().alias("class"), "quality", beaten.alias("beats")).count().collect())
    rows: dict[int, dict[int, list[int]]] = defaultdict(lambda: {q: [0] * (len(CUTOFFS) + 1) for q in (0, 1)})
    for row in counted:
        # `beats` counts from the strict end: a share beats the last `beats` cutoffs.
        rows[row["class"]][row["quality"]][row["beats"]] += row["count"]
    level = math.log(error_level / len(CLASSES))
    found = {}
    for number, by_label in rows.items():
        good, best = sum(by_label[1]), 0
        for at, cutoff in enumerate(CUTOFFS):
            rejected, caught = (sum(by_label[q][len(CUTOFFS) - at:]) for q in (1, 0))
            if rejected >= good * false_rejections or log_binomial_tail(rejected, good, false_rejections) > level:
                break
            if caught - rejected > best:
                found[number], best = cutoff, caught - rejected
    return found


def judged(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The struct `row_` (columns `keep`, doc_id among them) of every document with `m`, base_failed and kept.

    Documents match labels by doc_id; repeated rows count as often as they occur. Empty and null texts fail.
    Texts are measured once; the counts are stored with the rows, and both labels and verdicts read them there.
    """
    counts = stored(measured(docs, keep), "quality")
    labelled = counts.select(F.col("row_.doc_id").alias("doc_id"), "m").join(labels.select("doc_id", "quality"), "doc_id")
    rejected, highest = F.lit(False), F.greatest(*rule_shares().values())
    for number, cutoff in sorted(proven_cutoffs(labelled).items()):
        rejected = rejected | ((length_class() == number) & (highest > cutoff))
    return counts.select("row_", "m", base_failed().alias("base_failed"), (~base_failed() & ~rejected).alias("kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns.

    Null and empty texts go; repeated rows stay or go together; an empty table stays empty.
    """
    return judged(docs, labels).filter("kept").select("row_.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and verdict: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept."""
    docs = texts.read(spark, data_dir, "documents").select("doc_id", "text")
    done = judged(docs, texts.read(spark, data_dir, "labels"), ["doc_id"])
    return done.select("row_.doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                       "base_failed", "kept")
