"""Ranked lexical search of all documents for a set of query items.

A score adds up, over an item's terms, the term's weight (rare terms weigh more) times a
share that grows with its occurrences in the document and falls with the document's length.

Documents are reduced to the terms that items ask for, in order of falling frequency. Sorted
that way, documents with a common beginning form the subtrees of a trie (an FP-tree). From the
most occurrences of each term and the shortest length in a subtree follows the highest score
that any document in it can have. A depth-first walk takes all items down together; an item
leaves a subtree as soon as it can't hold one of the item's best documents.
"""

from __future__ import annotations

import math
from bisect import insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.llm.arrays import added_up
from blotter.sources.storage import stored

BEST = 10
ITEM_BYTES_AT_ONCE = 4_000_000
BLOCK_CELLS = 4_000_000  # documents times terms in a trie
LEAF_DOCUMENTS = 16

# Bytes of letters, digits and non-ASCII characters stay, A-Z in lower case; all others separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


class Items:
    """The query items of one part: their ids, and for each its terms as numbers."""

    def __init__(self, rows: pa.Table):
        """`rows`: item ids and texts."""
        asked: dict[object, set[bytes]] = defaultdict(set)
        for item_id, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            asked[item_id] |= set(terms_of(text))
        self.id_type = rows.schema.types[0]
        self.ids = [item for item, terms in asked.items() if terms]
        self.number = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        # Every item's terms in a row, and where each item starts.
        self.terms = np.array([self.number[t] for item in self.ids for t in sorted(asked[item])], np.int64)
        self.sizes = np.array([len(asked[item]) for item in self.ids], np.int64)


def term_vectors(docs: DataFrame, items: Items) -> DataFrame:
    """doc_id, length (all terms), and the items' terms among them with their occurrences, for documents with a term."""
    number = docs.sparkSession.sparkContext.broadcast(items.number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = number.value
        for batch in batches:
            lengths, terms, occurrences = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = [(numbers[t], n) for t, n in Counter(words).items() if t in numbers]
                lengths.append(len(words))
                terms.append([t for t, _ in found])
                occurrences.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(occurrences, pa.list_(pa.int32()))], ["doc_id", "length", "terms", "occurrences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, length long, terms array<int>, occurrences array<int>").filter("length > 0")


class Trie:
    """Documents of one block, sorted by their terms from the most frequent on; a subtree is a range of them."""

    def __init__(self, ids: list, penalties: np.ndarray, terms: list[np.ndarray], occurrences: list[np.ndarray],
                 place: np.ndarray):
        paths = [np.sort(place[t]).astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.ids, self.penalties = [ids[i] for i in order], penalties[order]
        self.paths = [paths[i] for i in order]
        self.counts = np.zeros((len(ids), len(place)), np.int32)
        for line, i in enumerate(order):
            self.counts[line, terms[i]] = occurrences[i]

    def children(self, first: int, last: int) -> list[tuple[int, int]]:
        """The ranges into which documents first to last - 1 part behind their common beginning."""
        low, high = self.paths[first], self.paths[last - 1]
        common = 0
        while common < min(len(low), len(high)) and low[common:common + 4] == high[common:common + 4]:
            common += 4
        heads = [self.paths[i][common:common + 4] for i in range(first, last)]
        cuts = [first, *(first + i for i in range(1, len(heads)) if heads[i] != heads[i - 1]), last]
        return list(zip(cuts, cuts[1:]))


class Search:
    """The best documents of every item so far, improved by one trie after the other."""

    def __init__(self, items: Items, weights: np.ndarray, best: int):
        self.items, self.weights, self.best = items, weights, best
        self.found: list[list[tuple]] = [[] for _ in items.ids]  # (-score, doc_id is null, doc_id), sorted
        self.least = np.ones(len(items.ids), np.int64)  # the score that a further document must reach

    def scores(self, counts: np.ndarray, penalties: np.ndarray, asked: np.ndarray) -> np.ndarray:
        """The scores of documents (or bounds, from a subtree's extremes) for the items `asked`, in whole numbers."""
        chosen = np.repeat(np.isin(np.arange(len(self.items.ids)), asked), self.items.sizes)
        terms, sizes = self.items.terms[chosen], self.items.sizes[asked]
        tf = counts[:, terms].astype(np.int64)
        parts = self.weights[terms] * (1_000_000_000 * tf // (1_000 * tf + 8 * penalties[:, None]))
        return np.add.reduceat(parts, np.cumsum(sizes) - sizes, axis=1)

    def walk(self, trie: Trie) -> None:
        """Go through a trie depth first, with the items that each subtree may still serve."""
        ahead = [(0, len(trie.ids), np.arange(len(self.items.ids)))]
        while ahead:
            first, last, asked = ahead.pop()
            most, shortest = trie.counts[first:last].max(axis=0)[None], trie.penalties[first:last].min()[None]
            asked = asked[self.scores(most, shortest, asked)[0] >= self.least[asked]]
            if not len(asked):
                continue
            if last - first > LEAF_DOCUMENTS and trie.paths[first] != trie.paths[last - 1]:
                ahead += [(*child, asked) for child in reversed(trie.children(first, last))]
                continue
            for start in range(first, last, LEAF_DOCUMENTS):
                self.take(trie, slice(start, min(last, start + LEAF_DOCUMENTS)), asked)

    def take(self, trie: Trie, lines: slice, asked: np.ndarray) -> None:
        """Score documents one by one and keep those that belong to an item's best."""
        scores = self.scores(trie.counts[lines], trie.penalties[lines], asked)
        for line, column in zip(*np.nonzero(scores >= self.least[asked])):
            item, doc_id = asked[column], trie.ids[lines.start + line]
            best = self.found[item]
            insort(best, (-int(scores[line, column]), doc_id is None, 0 if doc_id is None else doc_id))
            if len(best) > self.best:
                best.pop()
            if len(best) == self.best:
                self.least[item] = -best[-1][0]


def _search(items, weights: np.ndarray, place: np.ndarray, documents: int, length: int, best: int):
    block = max(LEAF_DOCUMENTS, BLOCK_CELLS // max(1, len(weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, id_type = Search(items.value, weights, best), None
        for batch in batches:
            id_type = batch.column(0).type
            for start in range(0, batch.num_rows, block):
                part = batch.slice(start, block)
                penalties = 10 + np.array([90 * n * documents // length for n in part.column(1).to_pylist()], np.int64)
                lists = [[line.values.to_numpy() for line in part.column(i)] for i in (2, 3)]
                search.walk(Trie(part.column(0).to_pylist(), penalties, *lists, place))
        rows = [(item, None if missing else doc_id, -score)
                for item, found in zip(search.items.ids, search.found) for score, missing, doc_id in found]
        if rows:
            item_ids, doc_ids, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(item_ids, search.items.id_type), pa.array(doc_ids, id_type),
                                              pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])
    return run


def ranked(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents (doc_id, text) for each item of `queries` (item_id, text): item_id, rank, doc_id, score.

    Only documents with a score above 0 count; equal scores are ranked by ascending doc_id, a null one last. Rows
    with equal item_id form one item. Null texts have no terms; items without terms and empty tables give no rows.
    Repeated documents each have a rank.

    Queries of more than `ITEM_BYTES_AT_ONCE` are searched for in parts of about that size, which bounds what is
    broadcast. Of every task's documents, only the best for each item are shuffled.
    """
    spark = docs.sparkSession
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // ITEM_BYTES_AT_ONCE))
    numbered = queries.select("item_id", F.col("text").cast("binary"), F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"))
    schema = f"item_id {queries.schema['item_id'].dataType.simpleString()}, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long"
    found = spark.createDataFrame([], schema)
    for part in range(parts):
        items = Items(numbered.filter(F.col("part") == part).toArrow())
        if not items.ids:
            continue
        vectors = stored(term_vectors(docs, items), "search-terms")
        documents, length = vectors.agg(F.count("*"), F.sum("length")).first()
        counted = lambda batch: np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(items.number))
        holders = added_up(vectors.select("terms"), counted, len(items.number), "long")
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        place = np.argsort(np.argsort(-holders, kind="stable"))
        found = found.union(vectors.mapInArrow(_search(spark.sparkContext.broadcast(items), weights, place, documents,
                                                       length or 1, best), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item: item_id, rank, doc_id, score."""
    return ranked(texts.read(spark, data_dir, "documents").select("doc_id", "text"),
                  texts.read(spark, data_dir, "benchmark").select("item_id", "text"))
