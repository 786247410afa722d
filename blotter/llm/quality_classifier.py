"""A quality classifier by regularised quadratic discriminant analysis.

Counts of a document become a few statistics on scales where the classes are about
normal. Each class has its mean and its covariance, shrunk towards the variances
of all labelled documents, so that statistics which hardly vary within a class don't
decide on their own. The score compares the two log densities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import quality, texts
from blotter.sources.storage import stored

SHRINKAGE = 0.2
ACCEPTED = 0.7


def statistics() -> list[Column]:
    """The statistics, from the counts in the struct `m`: length, word length, and roots of the rules' shares."""
    words = F.greatest("m.n_words", F.lit(1))
    return [F.log1p("m.n_words"), F.log1p(F.col("m.word_chars") / words),
            *(F.sqrt(F.least(share, F.lit(2.0))) for share in quality.rule_shares().values())]


class Discriminant:
    """Means, Cholesky factors of the covariances and log weights of the classes 0 and 1."""

    def __init__(self, moments: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = SHRINKAGE):
        """`moments`: by class, the number of rows, the sums of the statistics and the sums of their products."""
        rows = sum(n for n, _, _ in moments.values())
        mean = sum(s for _, s, _ in moments.values()) / rows
        spread = np.diag(np.diag(sum(p for _, _, p in moments.values()) / rows - np.outer(mean, mean)).clip(1e-6))
        self.classes = []
        for label in (0, 1):
            n, sums, products = moments[label]
            centre = sums / n
            covariance = (1 - shrinkage) * (products / n - np.outer(centre, centre)) + shrinkage * spread
            factor = np.linalg.cholesky(covariance)
            self.classes.append((centre, np.linalg.inv(factor), np.log(n / rows) - np.log(np.diag(factor)).sum()))

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        bad, good = (weight - 0.5 * (((x - centre) @ inverse.T) ** 2).sum(axis=1) for centre, inverse, weight in self.classes)
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant | None:
    """The model from rows with `x` (array of statistics) and `quality` (0 or 1); None unless both classes occur.

    Spark adds up the moments of all rows; one row for each class comes back.
    """
    d = len(statistics())
    sums = [F.sum(F.col("x")[i]) for i in range(d)]
    products = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(d)]
    rows = labelled.filter(F.col("quality").isin(0, 1)).groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*sums).alias("s"), F.array(*products).alias("p")).collect()
    if len(rows) < 2:
        return None
    return Discriminant({r["quality"]: (r["n"], np.array(r["s"]), np.array(r["p"]).reshape(d, d)) for r in rows}, shrinkage)


def classified(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out and score of every row of `docs` (doc_id, text), learned where `held_out` (on doc_id) is false.

    Null and empty texts have statistics, hence a score, like any other. Repeated rows and labels count as often as
    they occur. Without labels of both classes every score is 0.5.
    """
    measured = stored(quality.measured(docs, ["doc_id"]).select(
        "row_.doc_id", F.array(*statistics()).alias("x")), "quality-statistics").withColumn("held_out", held_out)
    model = fit(measured.filter("not held_out").join(labels.select("doc_id", "quality"), "doc_id"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    return measured.select("doc_id", "held_out", (F.lit(0.5) if model is None else score("x")).alias("score"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality: doc_id, held_out, score, predicted. A quarter of the ids (by a checksum) is not learned from."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4, F.lit(0))
    done = classified(texts.read(spark, data_dir, "documents").select("doc_id", "text"),
                      texts.read(spark, data_dir, "labels"), fold == 2)
    return done.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
