"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles, so texts that share most shingles get fingerprints that differ in
few bits. Two fingerprints at most two bits apart agree on two of four 16-bit
quarters; rows that share two quarters are compared in blocks of bit planes, 64
documents to a machine word. Links join into components by spreading the smallest
fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts
from blotter.sources.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_ROWS = 1_024
HASHES_AT_ONCE = 65_536


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit integer; a text without words has 0."""
    words = (text or b"").lower().split()  # bytes: only A-Z change case and only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    shingles = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:shingles], ends[-shingles:]
    ones = np.zeros(64, np.int64)
    for at in range(0, shingles, HASHES_AT_ONCE):
        spans = zip(starts[at:at + HASHES_AT_ONCE].tolist(), ends[at:at + HASHES_AT_ONCE].tolist())
        digests = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > shingles).view(">i8")[0])


def _add_fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                ["doc_id", "text_hash", "bits"])
    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of the text, and the fingerprint (`bits`) of every row."""
    needed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    doc_id = needed.schema["doc_id"].dataType.simpleString()
    return needed.mapInArrow(_add_fingerprints(shingle_words), f"doc_id {doc_id}, text_hash long, bits long")


def within(prints: np.ndarray, groups: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Which pairs of a block belong to one group and differ in at most `max_bits` bits, as a square boolean array.

    The block is stored as 64 bit planes. Comparing a plane with one bit of every fingerprint gives 64
    differences per machine word; a carry-save counter of bitwise words adds them up for all pairs at once.
    Planes are no longer read once every pair of different rows is beyond the limit.
    """
    n = len(prints)
    padded = -(-n // 64) * 64
    columns = np.ascontiguousarray(np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1).T)
    flip = columns.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)

    def packed(bits: np.ndarray, padding: int) -> np.ndarray:
        wide = np.pad(bits, ((0, 0), (0, padded - n)), constant_values=padding)
        return np.ascontiguousarray(np.packbits(wide, axis=1)).view(np.uint64)

    planes = packed(columns, 0)
    # A set bit of `beyond` rules a pair out: other groups, the row itself and padding from the start.
    beyond = packed((groups[:, None] != groups[None, :]) | np.eye(n, dtype=bool), 1)
    counter = [np.zeros_like(beyond) for _ in range((max_bits + 1).bit_length())]
    for bit in range(64):
        carry = planes[bit][None, :] ^ flip[bit][:, None]
        for digit in counter:
            digit ^= carry
            carry = carry & ~digit
        reached = np.full_like(beyond, 0xFFFFFFFFFFFFFFFF)
        for power, digit in enumerate(counter):
            reached &= digit if (max_bits + 1) >> power & 1 else ~digit
        beyond |= reached | carry
        if bit % 8 == 7 and (beyond == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
            break
    return np.unpackbits((~beyond).view(np.uint8), axis=1)[:, :n].astype(bool)


def _link_rows(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of a block that have a link, each with the smallest that it reaches under its key."""
    again = keys[1:] == keys[:-1]
    shared = np.append(again, False) | np.insert(again, 0, False)
    keys, prints = keys[shared], prints[shared]
    if not len(keys):
        return prints, prints
    close = within(prints.view(np.uint64), keys) | np.eye(len(keys), dtype=bool)
    least, before = prints, None
    while before is None or (least != before).any():
        before, least = least, np.where(close, least[None, :], np.iinfo(np.int64).max).min(axis=1)
    return prints[least != prints], least[least != prints]


def _link_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the rows (key, bits), sorted by key, in blocks of whole keys.

    Rows of a key that has more rows than a block come out with a null link.
    """
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    crowded = None  # the key whose rows are passed on just now

    def drain(ended: bool) -> Iterator[pa.RecordBatch]:
        nonlocal keys, prints, crowded
        while len(keys):
            edges = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            if keys[0] == crowded or edges[1] > BLOCK_ROWS:
                crowded, upto = keys[0], edges[1]
                found, least = prints[:upto], pa.nulls(upto, pa.int64())
            else:
                whole = edges if ended else edges[:-1]  # the last key may go on in the next batch
                upto = whole[whole <= BLOCK_ROWS][-1]
                if not upto:
                    return
                found, least = _link_rows(keys[:upto], prints[:upto])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(least, pa.int64())], ["bits", "least"])
            keys, prints = keys[upto:], prints[upto:]

    for batch in batches:
        keys = np.append(keys, batch.column(0).to_numpy(zero_copy_only=False))
        prints = np.append(prints, batch.column(1).to_numpy(zero_copy_only=False))
        yield from drain(False)
    yield from drain(True)


def links(prints: DataFrame) -> DataFrame:
    """Links (`bits`, `least`) that connect all distinct fingerprints at most two bits apart.

    A key with more fingerprints than a block holds is not compared pair by pair. There, each fingerprint
    and its 64 one-bit neighbours serve as keys: two fingerprints share one exactly if they are at most two
    bits apart, and no such key has more than 65 fingerprints.
    """
    quarters = [F.shiftrightunsigned("bits", 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = F.array(*((a * 65_536 + b) * 8 + i for i, (a, b) in enumerate(combinations(quarters, 2))))
    keyed = prints.select(F.explode(keys).alias("key"), "bits").repartition("key").sortWithinPartitions("key", "bits")
    found = stored(keyed.mapInArrow(_link_blocks, "bits long, least long"), "simhash-links")
    near = F.expr("transform(sequence(0, 64), i -> if(i = 64, bits, bits ^ shiftleft(1L, i)))")
    crowded = found.filter("least is null").select("bits").distinct().select("bits", F.explode(near).alias("key"))
    least = crowded.groupBy("key").agg(F.min("bits").alias("least"), F.count("*").alias("n")).filter("n > 1")
    neighbours = crowded.join(least, "key").filter("bits != least").select("bits", "least")
    return found.filter("least is not null").union(neighbours).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest member (`root`) of the component of every other member (`bits`), from links (`bits`, `least`).

    In each round, every node points its larger neighbours and then its smaller ones to the smallest of all,
    until the links form stars. The number of rounds grows with the logarithm of a component's size.
    The smallest are stored before each join, as Spark splits a hot key (a node with very many links) only if both
    sides of the join come straight from a shuffle.
    """
    before = None
    while True:
        both = edges.union(edges.select("least", "bits"))
        smallest = stored(both.groupBy("bits").agg(F.min("least").alias("root")), "simhash-smallest")
        large = both.filter("least > bits").join(smallest, "bits").select(
            F.col("least").alias("bits"), F.least("bits", "root").alias("least")).distinct()
        large = stored(large, "simhash-larger")
        smallest = stored(large.groupBy("bits").agg(F.min("least").alias("root")), "simhash-smallest")
        small = large.join(smallest, "bits").select(F.explode(F.array("bits", "least")).alias("bits"), "root")
        edges = stored(small.filter("bits != root").distinct().withColumnRenamed("root", "least"), "simhash-components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("bits", "least").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return edges.withColumnRenamed("least", "root")
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, text_hash, bits, root, component_id.

    `component_id` is the smallest doc_id that links reach, the row's own included, and `root` the component's
    smallest fingerprint. Null, empty and blank texts have fingerprint 0 and are linked like any other;
    texts shorter than a shingle count as one shingle; repeated rows share a component; a null doc_id is a
    component's id only if the component has no other. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-prints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(distinct.select("bits")))
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    names = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-names")
    named = rooted.join(names, "root")
    return prints.join(named, "bits").select("doc_id", "text_hash", "bits", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with the input's columns.

    Of texts without words one stays, too. A row without a doc_id stays only if its component has no other; of
    repeated rows one stays; an empty table stays empty.
    """
    found = near_duplicates(docs, shingle_words)
    key = F.struct("doc_id", "text_hash").alias("key")  # structs compare nulls as equal
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), key)).alias("first"))
    keyed = texts.packed(docs).withColumn("key", F.struct("row_.doc_id", F.xxhash64("row_.text").alias("text_hash")))
    chosen = keyed.join(kept.select("first.key"), "key", "left_semi")
    return chosen.dropDuplicates(["key"]).select("row_.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its component of near copies: doc_id, fingerprint, component_id."""
    found = near_duplicates(texts.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
