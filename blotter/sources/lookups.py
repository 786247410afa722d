"""Typed lookup tables: one postal code per point, parsed incomes, stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.parsing import currency_int, double_text


def geocode_zip_lookup(geocodes: DataFrame) -> DataFrame:
    """One postal code per numeric (lat, lon): the smallest non-null code text.

    Text coordinates are read as doubles so '34.05' and '34.0500' meet; pairs
    whose coordinates are not numbers, or that have no code, drop out. A cell
    naming two codes is kept whole. Grouping is a partial-then-final aggregate,
    so a heavily repeated point costs one row per map task before the shuffle.
    """
    return (
        geocodes.select(double_text("lat").alias("lat"), double_text("lon").alias("lon"), "zipcode")
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("zipcode").isNotNull())
        .groupBy("lat", "lon")
        .agg(F.min("zipcode").alias("zip"), F.count_distinct("zipcode").alias("zip_count"))
    )


def income_typed(income: DataFrame) -> DataFrame:
    """Distinct (zip_code, median_income) with the currency text parsed to whole dollars."""
    return income.select("zip_code", currency_int("estimated_median_income").alias("median_income")).distinct()


def income_per_zip(income: DataFrame) -> DataFrame:
    """One income per postal code: the largest parsed value; codes with only nulls keep null."""
    return income_typed(income).groupBy("zip_code").agg(F.max("median_income").alias("median_income"))


def stations_typed(stations: DataFrame) -> DataFrame:
    """Stations with readable coordinate names: `y` is latitude, `x` longitude."""
    return stations.select("prec", "division", F.col("y").alias("site_lat"), F.col("x").alias("site_lon"))
