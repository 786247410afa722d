"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size. The shards take turns, each claiming its next free slot, until the table
is full. All shards then own the same number of slots (give or take one), and
adding or removing a shard moves little besides that shard's own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import texts

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))
ROWS_PER_FILE = 500_000


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The owner of each slot, as a position in `shards`. `slots` is a prime, well above the number of shards."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, one at least")
    if slots < len(shards) or slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime, no smaller than the number of shards")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    position = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[position[shard]] >= 0:
                position[shard] = (position[shard] + step[shard]) % slots
            owner[position[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def place(rows: DataFrame, key: str = "doc_id", shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """Every row with the name of its shard in the column `shard` (an input column of that name is replaced).

    The shard depends on the key alone, so repeated rows and a later run place a key
    alike; a null key has a shard as well. The lookup table has `slots` rows at any input
    size, which bounds the broadcast, and no row is shuffled.
    """
    spark = rows.sparkSession
    owners = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(fill_slots(shards, slots))], "slot int, shard string")
    keyed = texts.packed(rows).withColumn("slot", F.pmod(F.xxhash64(F.col(f"row_.`{key}`")), F.lit(slots)).cast("int"))
    placed = keyed.join(F.broadcast(owners), "slot")
    return placed.select(*(F.col(f"row_.`{c}`").alias(c) for c in rows.columns if c.lower() != "shard"), "shard")


def write_shards(placed: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write placed rows as one Parquet folder per shard, in files of up to `rows_per_file` rows, by about a task each."""
    largest = placed.groupBy("shard").count().agg(F.max("count")).first()[0] or 0
    # The salt depends on the row alone, so that a task that is run again deals its rows out as before.
    salt = F.pmod(F.xxhash64(*(placed[f"`{c}`"] for c in placed.columns)), F.lit(max(1, -(-largest // rows_per_file))))
    placed.repartition("shard", salt).write.option("maxRecordsPerFile", rows_per_file).partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: doc_id, source, shard."""
    return place(texts.read(spark, data_dir, "documents").select("doc_id", "source"))
