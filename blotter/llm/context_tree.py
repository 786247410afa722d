"""Language-model scores by context-tree weighting over bytes.

A byte is eight yes-no decisions. For every decision and every context of up to
five preceding bytes, the training texts give counts of both outcomes, and the
Krichevsky-Trofimov rule turns counts into a probability. How far back to look is
not chosen: each context's estimate is weighted against those of its longer
contexts by how well either would have coded the training texts. Every context
counts, also one seen once. The tree gives each gram (five bytes of context and a
byte) of any text its probability; common grams are looked up in a table that tasks
receive, all others by a join.

The same passes count words for a plain word-frequency score to compare with.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.sources.storage import stored

DEPTH = 5
NEAR = 3  # tasks weigh the contexts that end in the same NEAR bytes together
SLOTS = 4_194_301  # a prime; a gram's place is its remainder
COMMON_GRAMS = 2 ** 22
COMMON_WORDS = 2 ** 20
ROWS_AT_ONCE = 200_000
EVENTS_AT_ONCE = 1 << 21
HELD_KEYS = 4_000_000
GRAM, WORD = 0, 1
END_WORD = xxhash.xxh64_intdigest(b" end ", 42)  # no word holds a space


def events(batch: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte of the texts, and an end after each, as a number of six bytes: five of context and the byte itself.

    Comes in parts of bounded size, with the text's position for each. Contexts start as zeros; the end is a zero.
    """
    pieces: list[bytes] = []
    owners: list[int] = []
    held = 0
    for at, text in enumerate(batch):
        whole = b"\0" * DEPTH + text + b"\0"
        for start in range(0, len(text) + 1, EVENTS_AT_ONCE):
            pieces.append(whole[start:start + EVENTS_AT_ONCE + DEPTH])
            owners.append(at)
            held += len(pieces[-1])
            if held >= EVENTS_AT_ONCE:
                yield _grams(pieces, owners)
                pieces, owners, held = [], [], 0
    if pieces:
        yield _grams(pieces, owners)


def _grams(pieces: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    grams = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        grams = (grams << np.uint64(8)) | data[i:len(data) - DEPTH + i]
    inside = np.ones(len(data), bool)  # the first bytes of each piece are context only
    for i in range(DEPTH):
        inside[np.cumsum(sizes) - sizes + i] = False
    return grams[inside[DEPTH:]], np.repeat(np.array(owners), sizes - DEPTH)


def word_hashes(text: bytes) -> list[int]:
    return [xxhash.xxh64_intdigest(word, 42) for word in text.split()]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of grams and words in a partition's rows (text, held_out), as rows (kind, key, n).

    Held-out texts count nothing, but their grams get rows too.
    """
    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
            ["kind", "key", "n"])

    def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.add.reduceat(counts, first)

    grams: list[tuple[np.ndarray, np.ndarray]] = []
    words: Counter[bytes] = Counter()
    ends = 0

    def all_words() -> pa.RecordBatch:
        return rows(WORD, np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in words), np.uint64, len(words)),
                    np.fromiter(words.values(), np.int64, len(words)))

    for batch in batches:
        data: dict[bool, list[bytes]] = {False: [], True: []}
        for text, held_out in zip(batch.column("text"), batch.column("held_out").to_pylist()):
            data[held_out is not False].append((text.as_py() or b"").lower())
        for held_out, part in data.items():
            for keys, _ in events(part):
                keys, counts = np.unique(keys, return_counts=True)
                grams.append((keys, counts * (not held_out)))
                if sum(len(k) for k, _ in grams) > HELD_KEYS:
                    grams = [summed(grams)]
                    if len(grams[0][0]) > HELD_KEYS // 2:
                        yield rows(GRAM, *grams.pop())
        for text in data[False]:
            words.update(text.split())
            ends += 1
            if len(words) > HELD_KEYS // 4:
                yield all_words()
                words.clear()
    if grams:
        yield rows(GRAM, *summed(grams))
    if ends:
        yield all_words()
        yield rows(WORD, np.array([END_WORD], np.uint64), np.array([ends]))


def log_gamma(x, log=F.log):
    """log of the gamma function for x > 0, by Stirling's series after shifting x up by 6; `log` fits the type of x."""
    shifted = x + 6
    series = (shifted - 0.5) * log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + 1 / (12 * shifted) - 1 / (
        360 * shifted * shifted * shifted)
    return series - log(x * (x + 1) * (x + 2)) - log((x + 3) * (x + 4) * (x + 5))


def log_evidence(n0, n1, log=F.log):
    """log probability of n0 zeros and n1 ones in a context, by the Krichevsky-Trofimov rule."""
    return log_gamma(n0 + 0.5, log) + log_gamma(n1 + 0.5, log) - log_gamma(n0 + n1 + 1.0, log) - math.log(math.pi)


def _near_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by `near`, in tables of about `ROWS_AT_ONCE` rows that never part equal values."""
    held: list[pa.RecordBatch] = []
    n, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        near = batch.column("near").to_numpy()
        start = int(np.searchsorted(near, near[-1]))
        if n >= ROWS_AT_ONCE and (start or near[0] != last):
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held, n, batch = [], 0, batch.slice(start)
        held.append(batch)
        n, last = n + batch.num_rows, near[-1]
    if held:
        yield pa.Table.from_batches(held)


def _weigh(keys: np.ndarray, n: np.ndarray, bit: int):
    """The part of the tree from `DEPTH` up to `NEAR` for one decision of the grams' last bytes.

    Returns the nodes of depth `NEAR`, their counts and weighted log probability, and for every depth from the longest:
    the node above each item of the depth before (first: of each gram), n0, n1 and the share of weight that stops there.
    A node is a context and, in the lowest byte, the bits decided so far after a leading 1.
    """
    byte = keys & 255
    one = (byte >> (7 - bit)) & 1
    nodes, up = np.unique((keys - byte) | ((byte | 256) >> (8 - bit)), return_inverse=True)
    n0, n1 = np.bincount(up, n * (1 - one), len(nodes)), np.bincount(up, n * one, len(nodes))
    weighted = log_evidence(n0, n1, np.log)
    levels = [(up, n0, n1, np.ones(len(nodes)))]
    for depth in range(DEPTH - 1, NEAR - 1, -1):
        nodes, up = np.unique(nodes & (2 ** (8 * depth + 8) - 1), return_inverse=True)
        n0, n1, longer = (np.bincount(up, x, len(nodes)) for x in (n0, n1, weighted))
        own = log_evidence(n0, n1, np.log)
        weighted = np.logaddexp(own, longer) - math.log(2)
        levels.append((up, n0, n1, np.exp(own - math.log(2) - weighted)))
    return nodes, n0, n1, weighted, levels


def _near_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of depth `NEAR` with counts and weighted log probability, from rows (near, key, n)."""
    for table in _near_groups(batches):
        keys, n = table["key"].to_numpy(), table["n"].to_numpy()
        for bit in range(8):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _weigh(keys, n, bit)[:4]], ["node", "n0", "n1", "weighted"])


def _gram_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """log10 probability of each gram's last byte after its context.

    Rows are grams (near, key, n) and, with a null n, the nodes of depth `NEAR` with what shorter contexts say:
    `settled`, the probability of a 1 from weight that stops there, `rest`, the weight left, and `p`, the
    probability where no longer context is known.
    """
    for table in _near_groups(batches):
        is_gram = table["n"].is_valid()
        grams, above = table.filter(is_gram), table.filter(pc.invert(is_gram)).sort_by("key")
        keys, n = grams["key"].to_numpy(), grams["n"].to_numpy()
        total = np.zeros(len(keys))
        for bit in range(8):
            nodes, *_, levels = _weigh(keys, n, bit)
            at = np.searchsorted(above["key"].to_numpy(), nodes)
            settled, rest, p = (above[c].to_numpy()[at] for c in ("settled", "rest", "p"))
            for up, n0, n1, stop in reversed(levels):
                estimate = (n1 + 0.5) / (n0 + n1 + 1)
                p = np.where(n0 + n1 > 0, settled + rest * estimate, p)
                settled, rest = settled + rest * stop * estimate, rest * (1 - stop)
                settled, rest, p = settled[up], rest[up], p[up]
            total += np.log10(np.where((keys >> (7 - bit)) & 1 == 1, p, 1 - p))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n), pa.array(total)], ["key", "n", "value"])


def gram_scores(grams: DataFrame) -> DataFrame:
    """`value`, the log10 probability of the last byte after its context, for distinct grams (key, n).

    The tree is learned from the counts n. Grams with a count of 0 teach nothing; each of their decisions is predicted
    from the longest context that was seen.
    """
    grams = grams.select(F.shiftright("key", 8).bitwiseAND(2 ** (8 * NEAR) - 1).alias("near"), "key", "n")
    grouped = lambda rows: rows.repartition("near").sortWithinPartitions("near")
    level = stored(grouped(grams).mapInArrow(_near_nodes, "node long, n0 double, n1 double, weighted double"), "contexts")
    nearest, levels = level, {}
    for depth in range(NEAR - 1, -1, -1):
        level = level.groupBy(F.col("node").bitwiseAND(2 ** (8 * depth + 8) - 1).alias("node")).agg(
            F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("longer")).withColumn(
            "own", log_evidence(F.col("n0"), F.col("n1")))
        top = F.greatest("own", "longer")
        weighted = top + F.log(F.exp(F.col("own") - top) + F.exp(F.col("longer") - top)) - math.log(2)
        level = levels[depth] = stored(level.withColumn("weighted", weighted).withColumn(
            "stop", F.exp(F.col("own") - math.log(2) - F.col("weighted"))).drop("own", "longer"), "contexts")
    estimate = (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1)
    here = levels[0].withColumns({"settled": F.lit(0.0), "rest": F.lit(1.0), "p": F.lit(0.5)})
    for depth in range(1, NEAR + 1):
        above = here.select(
            F.col("node").alias("parent"), (F.col("settled") + F.col("rest") * F.col("stop") * estimate).alias("settled"),
            (F.col("rest") * (1 - F.col("stop"))).alias("rest"),
            F.when(F.col("n0") + F.col("n1") > 0, F.col("settled") + F.col("rest") * estimate).otherwise(F.col("p")).alias("p"))
        here = levels.get(depth, nearest).withColumn("parent", F.col("node").bitwiseAND(2 ** (8 * depth) - 1)).join(above, "parent")
    known = here.select(F.shiftright("node", 8).alias("near"), F.col("node").alias("key"), "settled", "rest", "p")
    return grouped(grams.unionByName(known, allowMissingColumns=True)).mapInArrow(_gram_scores, "key long, n long, value double")


class Scorer:
    """The scores of common grams and common words, each sorted by key."""

    def __init__(self, grams: np.ndarray, gram_values: np.ndarray, words: np.ndarray, word_scores: np.ndarray):
        self.grams = np.append(grams, np.uint64(2 ** 64 - 1))  # no gram has this key, so searches always end at a row
        self.gram_values = np.append(gram_values, 0.0)
        self.places = np.zeros(SLOTS, np.int32)
        self.places[grams % np.uint64(SLOTS)] = np.arange(len(grams))
        self.words, self.word_scores = words, word_scores

    def scores(self, batch: list[bytes]) -> tuple[np.ndarray, pa.ListArray]:
        """log10 probability of each text's common grams, its end included, and a list of its other grams."""
        totals = np.zeros(len(batch))
        others, their_owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for grams, owners in events(batch):
            at = self.places[grams % np.uint64(SLOTS)]
            missed = np.flatnonzero(self.grams[at] != grams)  # not common, or a common one in its place
            at[missed] = np.searchsorted(self.grams, grams[missed])
            common = self.grams[at] == grams
            totals += np.bincount(owners[common], self.gram_values[at[common]], len(batch))
            others.append(grams[~common])
            their_owners.append(owners[~common])
        starts = np.searchsorted(np.concatenate(their_owners), np.arange(len(batch) + 1))
        return totals, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.concatenate(others).view(np.int64)))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in batches:
            scorer = scorer or Scorer(*model.value)
            data = [(t.as_py() or b"").lower() for t in batch.column("text")]
            n_tokens, n_known, base, rare = [], [], [], []
            for text in data:
                hashes = np.array([*word_hashes(text), END_WORD], np.uint64)
                at = np.minimum(np.searchsorted(scorer.words, hashes), max(len(scorer.words) - 1, 0))
                common = scorer.words[at] == hashes if len(scorer.words) else np.zeros(len(hashes), bool)
                n_tokens.append(len(hashes))
                n_known.append(int(common.sum()))
                base.append(float(scorer.word_scores[at[common]].sum()))
                rare.append(hashes[~common].view(np.int64))
            score, rare_grams = scorer.scores(data)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()),
                 pa.array(base, pa.float64()), pa.array(rare, pa.list_(pa.int64())), pa.array(map(len, data), pa.int64()),
                 pa.array(score, pa.float64()), rare_grams],
                ["doc_id", "held_out", "n_tokens", "n_common", "base", "rare", "n_bytes", "common_score", "rare_grams"])
    return run


def scored(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte for rows (doc_id, text, held_out).

    Texts are put in lower case (A-Z) and learned from where `held_out` is false. `score` is the log10 probability of
    the text and its end. `base_score` adds up log10((c + 1) / (N + V + 1)) over words and one end; words stand for
    64-bit hashes. Null and empty texts have just an end. Without training rows every decision is even.

    Tasks receive two tables of bounded size: grams that make up at least 1 in `COMMON_GRAMS` of all learned ones and
    words that make up at least 1 in `COMMON_WORDS`, of which there can't be more than that. Scores of the other grams
    and counts of the other words are joined.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "held_out", F.col("text").cast("binary").alias("text"))
    counts = stored(rows.select("text", "held_out").mapInArrow(_count, "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "language-counts")
    words = counts.filter(F.col("kind") == WORD).select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    denominator = total + distinct + 1
    common = words.filter(F.col("n") * COMMON_WORDS >= total).toArrow()
    hashes = common["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    word_scores = np.log10((common["n"].to_numpy()[order] + 1) / denominator)
    grams = stored(gram_scores(counts.filter(F.col("kind") == GRAM).select("key", "n")), "gram-scores")
    learned = grams.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    is_common = (F.col("n") > 0) & (F.col("n") * COMMON_GRAMS >= learned)
    table = grams.filter(is_common).select("key", "value").toArrow().sort_by("key")
    model = spark.sparkContext.broadcast((table["key"].to_numpy().view(np.uint64), table["value"].to_numpy(), hashes[order], word_scores))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    first = stored(rows.mapInArrow(_score(model), f"doc_id {doc_id}, held_out boolean, n_tokens long, n_common long, base double, "
                                   "rare array<long>, n_bytes long, common_score double, rare_grams array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "language-scores")
    rare = first.select("row", F.explode("rare").alias("word")).join(
        words.filter(F.col("n") * COMMON_WORDS < total), "word", "left")
    sums = rare.groupBy("row").agg(F.count("n").alias("known"), F.sum(
        F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(denominator)))).alias("rest"))
    gram_sums = first.select("row", F.explode("rare_grams").alias("key")).join(
        grams.filter(~is_common).select("key", "value"), "key").groupBy("row").agg(F.sum("value").alias("rare_score"))
    score = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    return first.drop("rare", "rare_grams").join(sums, "row", "left").join(gram_sums, "row", "left").withColumn("score", score).select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score", (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, learned from six sevenths of them (by a checksum of doc_id)."""
    docs = texts.read(spark, data_dir, "documents")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7, F.lit(0))
    return scored(docs.select("doc_id", "text", (fold == 2).alias("held_out")))
