"""Deterministic deduplication by key.

One survivor per key is chosen by an explicit ordering, through a grouped
`min` over a struct whose leading fields are the ordering. That is a partial
(map-side) then final aggregate, so a key holding a large share of all rows is
reduced inside every map task before the shuffle instead of landing whole in
one window partition.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marks for keys that repeat: so many tables of 32,768 bits each, 8 MB together.
MARK_TABLES = 2_048


def asc_nulls_last(c: Column | str) -> list[Column]:
    """Sort-key fields ordering `c` ascending with nulls after every value."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull(), c]


def latest_nulls_last(ts: Column | str) -> list[Column]:
    """Sort-key fields putting the latest `timestamp_ntz` first, nulls last."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # Microseconds from `ts` back to the epoch: smaller for later times, zone-free.
    return [ts.isNull(), F.timestamp_diff("MICROSECOND", ts, epoch)]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None) -> DataFrame:
    """One row per `keys`: the row whose `order` fields are smallest.

    `order` is a list of ascending sort fields (see `asc_nulls_last`); rows
    still tied are broken by the remaining columns in their declared order,
    nulls last, so the survivor never depends on partitioning. With
    `count_as`, the number of input rows per key is added under that name.
    """
    rest = [c for c in df.columns if c not in keys]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    for i, c in enumerate(rest):
        missing, value = asc_nulls_last(c)
        fields += [missing.alias(f"_n{i}"), value.alias(f"_v{i}")]
    aggs = [F.min(F.struct(*fields)).alias("_best")] + ([F.count(F.lit(1)).alias(count_as)] if count_as else [])
    out = df.groupBy(*keys).agg(*aggs)
    values = {c: F.col(f"_best._v{i}").alias(c) for i, c in enumerate(rest)}
    return out.select(*(values.get(c, c) for c in df.columns), *([count_as] if count_as else []))


def may_repeat(df: DataFrame, key: str) -> Column:
    """A condition that holds for every row of `df` whose `key` is on another row too, and for few others.

    It lets a job send only rows with repeated keys through a shuffle, where a join with a list of those keys would
    send all. The keys' hashes are counted at once; those that repeat set bits in tables of a fixed size, which every
    task gets. Two keys that share a bit let a row through needlessly, so what follows must still compare the keys.
    """
    digest = F.xxhash64(key)
    repeated = df.groupBy(digest.alias("digest")).count().where("count > 1")
    bit = F.pmod("digest", F.lit(MARK_TABLES * 32_768))
    tables = repeated.groupBy(F.shiftright(bit, 15).alias("table")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32_767))).alias("bits"))
    marks = np.zeros((MARK_TABLES, 4_096), np.uint8)
    for row in tables.toLocalIterator():
        marks[row.table] = np.frombuffer(row.bits, np.uint8)
    marks = marks.ravel()

    @F.pandas_udf(T.BooleanType())
    def marked(bits: pd.Series) -> pd.Series:
        at = bits.to_numpy()
        return pd.Series((marks[at >> 3] >> (at & 7) & 1).astype(bool))

    return marked(F.pmod(digest, F.lit(MARK_TABLES * 32_768)))
