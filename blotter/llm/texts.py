"""Shared pieces of the text operators: table readers, word patterns and row packing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.tables import table_path

# The six ASCII white-space characters, as a set for trimming and as a pattern for a run of anything else.
WHITE_SPACE = " \t\n\x0b\f\r"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
# A run of letters, digits and non-ASCII characters, in either case.
LETTER_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NOT_LETTERS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def packed(frame: DataFrame, name: str = "row_") -> DataFrame:
    """Each row as one struct column, so that an operator's own columns clash with none of the input's."""
    return frame.select(F.struct(*(frame[f"`{c}`"] for c in frame.columns)).alias(name))


def count_of(text: Column, pattern: str) -> Column:
    """How often a pattern occurs in a text, as a long; a null text counts as empty."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, lower))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once per row, however often a lambda inside reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
