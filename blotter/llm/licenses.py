"""Licence mentions in documents, by ordered signature rules.

Only texts with a trace of a licence are looked at closely, and there only rules
whose gating word occurs. Every match is an interval of words. A match inside a
longer one is suppressed ("apache license" in "licensed under the apache license
version 2 0"); of equal intervals the rule of higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import license_rules, texts

START, END = "\x01", "\x02"  # never in words, so they can mark where a match starts and ends
MATCH = "struct<start:int,before_end:int,priority:int,label:string,score:double,phrase:boolean>"


def _rule_table() -> Column:
    """All rules as one constant array."""
    return F.array(*(F.struct(
        F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(f" {word} ").alias("word"),
        F.lit(f"(?<= )(?:{pattern})(?= )").alias("pattern"), F.lit(score).alias("score"), F.lit(phrase).alias("phrase"))
        for priority, (label, word, pattern, score, phrase) in enumerate(license_rules.rules())))


def _matches(words: Column, rule: Column) -> Column:
    """Every match of a rule in words joined (and surrounded) by spaces; `before_end` is minus the last word's position."""
    def places(tokens: Column, marks) -> Column:
        return F.filter(F.transform(tokens, lambda t, i: F.when(marks(t), i)), lambda i: i.isNotNull())

    def intervals(tokens: Column) -> Column:
        return F.zip_with(places(tokens, lambda t: F.startswith(t, F.lit(START))),
                          places(tokens, lambda t: F.endswith(t, F.lit(END))),
                          lambda first, last: F.struct(
                              first.alias("start"), (-last).alias("before_end"), rule["priority"].alias("priority"),
                              rule["label"].alias("label"), rule["score"].alias("score"), rule["phrase"].alias("phrase")))

    marked = F.regexp_replace(words, rule["pattern"], F.lit(f"{START}$0{END}"))
    return texts.let(marked, lambda m: F.when(F.contains(m, F.lit(START)), texts.let(
        F.split(F.btrim(m, F.lit(" ")), " "), intervals)).otherwise(F.expr(f"cast(array() as array<{MATCH}>)")))


def _outermost(matches: Column) -> Column:
    """Sorted matches without those that lie inside an earlier one."""
    start = F.struct(F.lit(-1).alias("reach"), F.expr(f"cast(array() as array<{MATCH}>)").alias("kept"))
    return F.aggregate(matches, start, lambda found, m: F.when(
        -m["before_end"] > found["reach"],
        F.struct((-m["before_end"]).alias("reach"), F.concat(found["kept"], F.array(m)).alias("kept")),
    ).otherwise(found), lambda found: found["kept"])


def scan(docs: DataFrame) -> DataFrame:
    """The struct `row_` of every document with n_words, `matches` (all) and `detections` (those not suppressed).

    Words are runs of letters, digits and non-ASCII characters, in lower case (A-Z), numbered from 0. Null and
    empty texts have no words and no matches. The scan is one pass without a shuffle.
    """
    text = F.coalesce("row_.text", F.lit(""))
    low = F.lower(text)
    trace = text.rlike(r"(?i)cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by")
    gap, identifiers = texts.NOT_LETTERS, "|".join(sorted(set(license_rules.IDENTIFIER_WORDS.values())))
    # Bounded like the rules: a repeat without a bound takes stack for every round, until a long text exhausts it.
    trace = trace | low.rlike(f"under(?:{gap}(?:the|terms|conditions|of|and)){{0,7}}{gap}(?:{identifiers})")
    for part in license_rules.TRACES:
        trace = trace | F.contains(low, F.lit(part))
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(texts.ascii_lower(text), texts.NOT_LETTERS, " "), F.lit(" ")), F.lit(" "))

    def all_matches(joined: Column) -> Column:
        gated = F.filter(_rule_table(), lambda rule: F.contains(joined, rule["word"]))
        return F.sort_array(F.flatten(F.transform(gated, lambda rule: _matches(joined, rule))))

    found = F.when(trace, texts.let(words, all_matches)).otherwise(F.expr(f"cast(array() as array<{MATCH}>)"))
    both = texts.let(found, lambda m: F.struct(m.alias("matches"), _outermost(m).alias("detections")))
    return texts.packed(docs).select("row_", texts.count_of(F.col("row_.text"), texts.LETTER_WORD).alias("n_words"),
                                     both.alias("found")).select("row_", "n_words", "found.matches", "found.detections")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    n_base, first_word, last_word and base_labels tell of all places of the counted phrases, `labels` of these and of
    the detections; `score` is that of the surest detection, 0 without any.
    """
    def summary(matches: Column, detections: Column) -> Column:
        phrases = F.filter(matches, lambda m: m["phrase"])
        label = lambda m: m["label"]
        return texts.let(phrases, lambda p: F.struct(
            F.size(p).cast("long").alias("n_base"),
            F.array_min(F.transform(p, lambda m: m["start"])).cast("long").alias("first_word"),
            F.array_max(F.transform(p, lambda m: m["start"])).cast("long").alias("last_word"),
            F.array_join(F.sort_array(F.array_distinct(F.transform(p, label))), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.array_union(F.transform(p, label), F.transform(detections, label))), ",").alias("labels"),
            F.coalesce(F.array_max(F.transform(detections, lambda m: m["score"])), F.lit(0.0)).alias("score")))

    found = scan(texts.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("row_.doc_id", "n_words", summary(F.col("matches"), F.col("detections")).alias("s")).select(
        "doc_id", "n_words", "s.*")
