"""Patterns across incidents: method codes that recur together, and lasting shifts in a precinct's level."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.common import typed
from blotter.plans.periods import monthly_series_by_area
from blotter.sources.storage import stored
from blotter.sources.tables import read_raw_incidents

LEAST_INCIDENTS = 5
ONE_INCIDENT_IN = 5_000
# Rows of codes that a task holds in memory while sets are searched.
TASK_ROWS = 100_000


def recurring_sets(baskets: DataFrame, least: int, total: int | None = None) -> DataFrame:
    """Sets of codes that occur together in at least `least` rows of `codes`: codes (sorted), incident_count.

    A set is left out if a larger one that contains it occurs as often, since the larger one says it all. `total` is
    the number of rows, if it is already known.
    """
    total = baskets.count() if total is None else total
    if total < least:
        return baskets.select("codes", F.lit(0).cast("long").alias("incident_count")).limit(0)
    # The search keeps all rows in memory, where they take many times their size in files. It goes over them several
    # times and would deal them out anew each time.
    dealt = baskets.repartition(max(baskets.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_ROWS))).persist()
    try:
        # The share lies between two whole numbers of rows, so that rounding can't move the limit.
        model = FPGrowth(itemsCol="codes", minSupport=(least - 0.5) / total).fit(dealt)
        found = model.freqItemsets.select(F.array_sort("items").alias("codes"), F.col("freq").alias("incident_count"))
        return stored(without_implied(found), "code-sets")
    finally:
        dealt.unpersist()


def without_implied(found: DataFrame) -> DataFrame:
    """The sets that no set with one code more equals in `incident_count`; `found` has every part of each of its sets."""
    none = F.lit(None).cast("long")
    row = lambda codes, own, larger: F.struct(codes.alias("codes"), own.alias("incident_count"), larger.alias("larger"))
    parts = F.transform("codes", lambda left_out: row(F.filter("codes", lambda c: c != left_out), none, F.col("incident_count")))
    counts = found.select(F.inline(F.concat(F.array(row(F.col("codes"), F.col("incident_count"), none)), parts))).groupBy("codes").agg(
        F.max("incident_count").alias("incident_count"), F.max("larger").alias("larger"))
    return counts.where("incident_count > coalesce(larger, 0)").select("codes", "incident_count")


def method_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of method codes that recur across incidents, a guide to typical ways of committing offences.

    An incident's codes are those of all its rows. They are gathered as sets within each task first, so an incident on
    very many rows gathers no more than its distinct codes.
    """
    raw = read_raw_incidents(spark, data_dir)
    codes = raw.select("dr_no", F.explode(F.split("mocodes", r"[ \t\n\x0B\f\r]+")).alias("code")).where("code != ''")
    baskets = stored(codes.groupBy("dr_no").agg(F.collect_set("code").alias("codes")).select("codes"), "incident-codes")
    total = baskets.count()
    found = recurring_sets(baskets, max(LEAST_INCIDENTS, -(-total // ONE_INCIDENT_IN)), total)
    return found.select("codes", F.size("codes").alias("code_count"), "incident_count",
                        (F.col("incident_count") / F.lit(max(1, total))).alias("incident_share"))


def best_runs(counts: list[int]) -> list[int]:
    """Where the runs start that fit a series best, each at its own level.

    The cost is the squared distance of every count from its run's mean, plus a charge per run that grows with the
    noise from month to month. Of equal costs, fewer runs win, then an earlier first difference.
    """
    n = len(counts)
    charge = 3 * math.log(n) * float(np.mean(np.square(np.diff(counts)))) / 2 if n > 1 else 0.0
    sums, squares = np.cumsum([0, *counts]), np.cumsum([0, *(c * c for c in counts)])
    best: list[tuple[float, int, tuple[int, ...]]] = [(0.0, 0, ())]
    for end in range(1, n + 1):
        start = np.arange(end)
        inside = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        # Costs are compared to nine digits, below which they differ by rounding alone.
        best.append(min((float(f"{best[i][0] + inside[i] + charge:.9g}"), best[i][1] + 1, (*best[i][2], i)) for i in start.tolist()))
    return list(best[n][2])


def _shifts(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("month_start")
    counts = series["incident_count"].tolist()
    starts = best_runs(counts)
    runs = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)])]
    means = [sum(r) / len(r) for r in runs]
    return pd.DataFrame({
        "area_id": series["area_id"].iloc[0], "start_month": series["month_start"].iloc[starts].tolist(),
        "month_count": [len(r) for r in runs], "incident_count": [sum(r) for r in runs], "mean_monthly": means,
        "change": [None, *(b - a for a, b in zip(means, means[1:]))]})


def count_shift_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The months in which a precinct's incident level shifted lastingly, one row per run of months at one level.

    A precinct's series has one number per calendar month, so it fits a task at any number of incidents.
    """
    series = monthly_series_by_area(typed(spark, data_dir))
    return series.groupBy("area_id").applyInPandas(
        _shifts, "area_id int, start_month date, month_count int, incident_count long, mean_monthly double, change double")
