"""Ranking within groups, top-n with ties, and both ends of a ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, by: Sequence[str], measure: str, name: str = "rank",
                n: int | None = None) -> DataFrame:
    """Rank with gaps by descending `measure` inside each `by` group; keep rank <= n.

    Comparing the rank with a literal lets Spark plan a per-group limit that
    trims each map task's rows before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(measure).desc())
    out = df.withColumn(name, F.rank().over(w))
    return out.where(F.col(name) <= n) if n is not None else out


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str], descending: bool = True) -> DataFrame:
    """The k rows with the highest (or lowest) `measure`, ties broken by `tiebreak` ascending.

    Planned as a take-ordered: every task keeps only its own best k rows.
    """
    m = F.col(measure).desc() if descending else F.col(measure).asc()
    return df.orderBy(m, *[F.col(c).asc() for c in tiebreak]).limit(k)


def extremes(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str], drop_nulls: bool = True) -> DataFrame:
    """Top and bottom k rows of a ranking in one table, with a `side` column."""
    if drop_nulls:
        df = df.where(F.col(measure).isNotNull())
    top = top_k(df, measure, k, tiebreak, True).withColumn("side", F.lit("top"))
    bottom = top_k(df, measure, k, tiebreak, False).withColumn("side", F.lit("bottom"))
    return top.unionByName(bottom)
