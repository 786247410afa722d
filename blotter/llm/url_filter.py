"""Web addresses allowed or blocked by hand-kept rules, and by a classifier where no rule fits.

A rule names a host, which stands for its subdomains too, and the beginning of the path;
of several that fit, the longest decides. All other addresses are judged by logistic
regression on hashed character n-grams of the words in host and path, learned from a small
table of labelled addresses (`url_examples`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.llm.url_examples import ALLOWED, BLOCKED

# (verdict, host and beginning of the path)
RULES: tuple[tuple[str, str], ...] = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
GRAM_CHARS = (3, 4, 5)
BUCKETS = 1 << 14
REGULARISATION = 0.01
TOLERANCE = 0.001


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, in lower case (A-Z), and the path of an address; both empty without "://"."""
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return (texts.ascii_lower(F.regexp_extract(rest, "^[^/?#]*", 0)),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def deciding_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct (length, rule, verdict); null if none does."""
    fitting = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = F.endswith(F.concat(F.lit("."), host), F.lit(f".{rule_host}")) & F.startswith(path, F.lit(slash + rule_path))
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def grams(host: Column, path: Column) -> Column:
    """All runs of 3 to 5 characters within the words of an address, whose ends are marked.

    Numbers, punctuation and the order of words say little about an address, and few examples can't show that.
    """
    words = F.array_distinct(F.split(F.concat(host, F.lit("/"), texts.ascii_lower(path)), r"[^\p{L}\p{M}]+"))
    marked = F.concat(F.lit("^"), F.array_join(words, "$ ^"), F.lit("$"))

    def runs(chars: Column) -> Column:
        return F.flatten(F.array(*(F.transform(
            F.filter(F.sequence(F.lit(0), F.size(chars)), lambda i: i + n <= F.size(chars)),
            lambda i: F.concat(*(F.get(chars, i + k) for k in range(n)))) for n in GRAM_CHARS)))

    return F.filter(texts.let(F.split(marked, ""), runs), lambda run: ~run.contains(" "))


def _counted(addresses: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features").transform(addresses)


def learned(spark: SparkSession, allowed: Iterable[str] = ALLOWED, blocked: Iterable[str] = BLOCKED) -> LogisticRegressionModel:
    """The classifier (1: block) from labelled addresses."""
    labelled = spark.createDataFrame([(u, 0.0) for u in allowed] + [(u, 1.0) for u in blocked], "url string, label double")
    examples = _counted(labelled.select(grams(*host_and_path(F.col("url"))).alias("grams"), "label").coalesce(1))
    return LogisticRegression(regParam=REGULARISATION, tol=TOLERANCE, standardization=False).fit(examples)


def judged(pages: DataFrame, model: LogisticRegressionModel, rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """The struct `row_` of every row of `pages` (with a column url) and its host, path, rule and verdict.

    `rule` is null where the classifier decides. Null addresses and those without "://" have an empty host and
    path and are judged like any other; repeated rows are judged alike; an empty table gives an empty result.
    One pass without a shuffle.
    """
    host, path = host_and_path(F.col("row_.url"))
    parted = texts.packed(pages).select("row_", host.alias("host"), path.alias("path"))
    ruled = parted.withColumn("decided", deciding_rule(F.col("host"), F.col("path"), rules))
    # Only addresses that no rule decides are taken apart.
    open_grams = F.when(F.col("decided").isNull(), grams(F.col("host"), F.col("path"))).otherwise(F.expr("cast(array() as array<string>)"))
    scored = model.transform(_counted(ruled.withColumn("grams", open_grams)))
    return scored.select("row_", "host", "path", "decided.rule", F.coalesce("decided.verdict", F.when(
        F.col("prediction") == 1, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed: page_id, host, path, rule, verdict."""
    pages = texts.read(spark, data_dir, "pages").select("page_id", "url")
    return judged(pages, learned(spark)).select("row_.page_id", "host", "path", "rule", "verdict")
