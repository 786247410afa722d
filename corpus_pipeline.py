"""From raw documents to a sharded training corpus.

Each stage takes the documents that its predecessor kept and returns those that go
on, with their columns; the last one adds each document's shard. Stages are written
to the shared folder in between, so that a lost executor costs one stage at most.

Every stage takes an empty table and gives one, and passes further columns of documents on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm import decontamination, mixing, quality, sharding, simhash, texts
from blotter.sources.storage import stored


def passing_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null and empty texts do."""
    return quality.drop_low_quality(docs, texts.read(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies; repeated rows and texts without words are such groups too."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items; null and empty texts hold none."""
    return decontamination.drop_contaminated(docs, texts.read(spark, sf_dir, "benchmark"))


def mixed_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source supplies its share of words; a null source is one too."""
    return mixing.mixed_documents(docs)


def placed_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the name of each document's shard as the column `shard`; a null doc_id has a shard too."""
    return sharding.place(docs)


STAGES = [
    ("quality rules", passing_quality_rules),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("mixing", mixed_to_target_weights),
    ("sharding", placed_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = texts.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
