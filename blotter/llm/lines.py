"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.sources.storage import stored

LEAST_CHARS = 20
LEAST_DOCUMENTS = 3


def line_hash(line: Column, least_chars: int = LEAST_CHARS) -> Column:
    """128 bits of hash of a line without outer white space and case (A-Z); null if it is too short to count."""
    key = texts.ascii_lower(F.btrim(line, F.lit(texts.WHITE_SPACE)))
    return F.when(F.char_length(key) >= least_chars,
                  F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit("line"), key).alias("b")))


def _buckets(hashes: Column) -> Column:
    """Hashes dealt into about as many buckets as each then holds, because Spark searches an array from its start."""
    count = F.ceil(F.sqrt(F.size(hashes))).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.filter(hashes, lambda h: F.pmod(h["a"], count) == i))


def _found(buckets: Column, hash_: Column) -> Column:
    return texts.let(hash_, lambda h: F.array_contains(F.get(buckets, F.pmod(h["a"], F.size(buckets)).cast("int")), h))


def drop_shared_lines(docs: DataFrame, least_chars: int = LEAST_CHARS, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The struct `row_` of every document with `lines` (all of them) and `kept` (those that stay, in order).

    A line that occurs in at least `least_documents` documents stays in the one with the largest doc_id only, there
    in all its places. Lines shorter than `least_chars` stay. Null and empty texts are one empty line. Rows that
    repeat a doc_id count as one document; rows without one count as one more, ranked below all others.

    Only hashes are exploded and shuffled. They are stored, as counting and removal both need them. Counting
    starts within each task. The shared lines are stored too: Spark splits a join's hot key, such as a line found in
    a third of all documents, only if both sides come straight from a shuffle.
    """
    line = F.split(F.coalesce("row_.text", F.lit("")), "\n")
    packed = texts.packed(docs).select("row_", F.struct("row_.doc_id").alias("doc"))
    hashes = F.transform("lines", lambda x: line_hash(x, least_chars))
    exploded = stored(packed.withColumn("lines", line).select("doc", F.explode(hashes).alias("hash")).filter("hash is not null"), "line-hashes")
    shared = (exploded.groupBy("hash", "doc").agg(F.lit(1).alias("one"))
              .groupBy("hash").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
              .filter(F.col("n") >= least_documents).select("hash", "keeper"))
    shared = stored(shared, "shared-lines")
    dropped = (exploded.join(shared, "hash").filter("doc != keeper")
               .groupBy("doc").agg(F.collect_set("hash").alias("drop")))
    kept = F.when(F.col("drop").isNull(), F.col("lines")).otherwise(texts.let(_buckets(F.col("drop")), lambda drop: F.filter(
        "lines", lambda x: ~F.coalesce(_found(drop, line_hash(x, least_chars)), F.lit(False)))))
    # Texts are split after the join, which so moves each of them once.
    return packed.join(dropped, "doc", "left").withColumn("lines", line).select("row_", "lines", kept.alias("kept"))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What line removal leaves of each document: doc_id, n_lines, n_dropped, kept_sha256 (of the remaining text)."""
    done = drop_shared_lines(texts.read(spark, data_dir, "documents").select("doc_id", "text"))
    return done.select("row_.doc_id", F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"),
                       F.sha2(F.array_join("kept", "\n"), 256).alias("kept_sha256"))
