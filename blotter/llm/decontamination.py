"""Benchmark passages in training documents, by multi-pattern search over words.

Every run of ten words of a benchmark item is a pattern. The search looks at the
last two words of a position's window: a shift table tells how far the next
possible occurrence is away, so most positions are never visited. Where the shift
is zero, the windows that end in these two words, and begin like the text, are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm import texts
from blotter.sources.storage import stored

WINDOW_WORDS = 10
ITEM_WORDS_AT_ONCE = 500_000
BLOCK = 2

# Bytes outside words become spaces, A-Z lower case; all bytes of non-ASCII characters belong to words.
_KEPT = set(range(128, 256)) | set(b"0123456789abcdefghijklmnopqrstuvwxyz")
_BYTES = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_BYTES).split()


class WindowIndex:
    """The windows of one length, as a shift table and buckets by their last words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK, length)
        self.furthest = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = {}

    def add(self, item_id: str, words: list[bytes]) -> None:
        for at in range(len(words) - self.length + 1):
            window = tuple(words[at:at + self.length])
            for end in range(self.block, self.length + 1):
                key = window[end - self.block:end]
                self.shift[key] = min(self.shift.get(key, self.furthest), self.length - end)
            self.buckets.setdefault(window[-self.block:] + window[:1], {}).setdefault(window, set()).add(item_id)

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """The stretches of words that lie in occurrences, as [first, last] in order, and the items they come from."""
        spans: list[list[int]] = []
        items: set[str] = set()
        shift, furthest, block, length = self.shift.get, self.furthest, self.block, self.length
        end = length
        while end <= len(words):
            suffix = tuple(words[end - block:end])
            ahead = shift(suffix, furthest)
            if ahead:
                end += ahead
                continue
            first = end - length
            found = self.buckets.get(suffix + (words[first],), {}).get(tuple(words[first:end]))
            if found:
                items |= found
                if spans and first <= spans[-1][1] + 1:
                    spans[-1][1] = end - 1
                else:
                    spans.append([first, end - 1])
            end += 1
        return spans, items


@lru_cache(maxsize=1)
def indexes(items: tuple[tuple[str, bytes], ...], window: int = WINDOW_WORDS) -> list[WindowIndex]:
    """One index per window length: items shorter than a window are a single, shorter one.

    A worker process keeps the last result for its next tasks.
    """
    made: dict[int, WindowIndex] = {}
    for item_id, text in items:
        words = words_of(text)
        if words:
            length = min(window, len(words))
            made.setdefault(length, WindowIndex(length)).add(item_id, words)
    return list(made.values())


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return out


def find_passages(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The struct `row_` (columns `keep`, all by default) of every document with n_words, spans and items.

    `spans` are the word positions (from 0) inside occurrences of windows, and `items` the ids of the benchmark
    items these come from, as sorted strings. Null and empty texts have no words. Items without words match
    nothing, items with a null id count as the id "", repeated items count once. A benchmark of more than
    `ITEM_WORDS_AT_ONCE` words is searched for in parts of about that size, one after the other, which bounds
    what a task holds.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // (ITEM_WORDS_AT_ONCE * 6)))
    numbered = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text").cast("binary"),
                                F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)).alias("part"))
    nothing = "cast(array() as array<struct<first:bigint,last:bigint>>)"
    found = texts.packed(docs).select("row_", F.lit(0).cast("long").alias("n_words"), F.expr(nothing).alias("spans"),
                                      F.expr("cast(array() as array<string>)").alias("items"))
    for part in range(parts):
        items = tuple((row[0], bytes(row[1])) for row in numbered.filter(F.col("part") == part).collect() if row[1])
        names = docs.columns if keep is None or part < parts - 1 else keep
        row = T.StructType([docs.schema[name] for name in names])
        schema = T.StructType([T.StructField("row_", row), *(found.schema[c] for c in ("n_words", "spans", "items"))])
        found = found.mapInArrow(_search(spark.sparkContext.broadcast(items), docs.columns.index("text"),
                                         [docs.columns.index(name) for name in names]), schema)
        if part < parts - 1:
            found = stored(found, "decontamination")
    return found


def _search(items, text_at: int, kept: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = indexes(items.value)
        for batch in batches:
            row = batch.column(0)
            counts, spans, ids = [], [], []
            for text, old_spans, old_ids in zip(row.field(text_at).cast(pa.binary()), batch.column(2).to_pylist(),
                                                batch.column(3).to_pylist()):
                words = words_of(text.as_py())
                hits, names = [[s["first"], s["last"]] for s in old_spans], set(old_ids)
                for table in tables:
                    new_spans, new_names = table.search(words)
                    hits += new_spans
                    names |= new_names
                counts.append(len(words))
                spans.append([{"first": a, "last": b} for a, b in merged(hits)])
                ids.append(sorted(names))
            fields = [row.type.field(i) for i in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.StructArray.from_arrays([row.field(i) for i in kept], fields=fields), pa.array(counts, pa.int64()),
                 pa.array(spans, batch.column(2).type), pa.array(ids, batch.column(3).type)],
                ["row_", "n_words", "spans", "items"])
    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their columns.

    Null and empty texts hold none and stay, as do repeated rows; an empty table stays empty.
    """
    return find_passages(docs, benchmark).filter("size(spans) = 0").select("row_.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in each document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    `n_hit` counts the words inside occurrences; the digest covers the sorted item ids, joined by commas.
    """
    docs = texts.read(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, texts.read(spark, data_dir, "benchmark").select("item_id", "text"), ["doc_id"])
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"] + 1)
    return found.select("row_.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
