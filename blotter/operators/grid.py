"""Pairs of points that lie close together, found through grid cells.

The earth is cut into bands of latitude and each band into cells, no cell narrower than the
distance searched for. Two points at most that far apart lie in the same or in adjacent cells, so
a join on cells finds all of them without pairing every point with every other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km

# A degree of latitude has at least so many km; 1% off for the slant of great circles.
KM_PER_DEGREE = 110.5 * 0.99


def _band(lat: Column, km: float) -> Column:
    return F.floor((lat + 90) * (KM_PER_DEGREE / km)).cast("int")


def _cells_around(band: Column, km: float) -> Column:
    """How many cells a band of latitude has: fewer towards the poles, where meridians draw near."""
    height = km / KM_PER_DEGREE
    farthest = F.least(F.greatest(F.abs((band - 1) * height - 90), F.abs((band + 2) * height - 90)), F.lit(90.0))
    return F.greatest(F.floor(F.cos(F.radians(farthest)) * (360 * KM_PER_DEGREE / km)), F.lit(1)).cast("int")


def _place(lon: Column, cells: Column) -> Column:
    return F.floor((lon + 180) / 360 * cells).cast("int")


def cell(lat: Column, lon: Column, km: float) -> Column:
    """The cell of a point, as a struct (band, place)."""
    band = _band(lat, km)
    cells = _cells_around(band, km)
    return F.struct(band.alias("band"), F.pmod(_place(lon, cells), cells).alias("place"))


def cells_nearby(lat: Column, lon: Column, km: float, edge: float | None = None) -> Column:
    """The distinct cells in which points at most `km` away can lie.

    Cells are `km` wide, or `edge` if given, which must not be less: the wider they are, the fewer lie within reach.
    """
    edge = edge or km
    steps = F.array(*(F.lit(side * km / edge) for side in (-1, 0, 1)))

    def in_band(step: Column) -> Column:
        band = F.floor((lat + 90) * (KM_PER_DEGREE / edge) + step).cast("int")
        cells = _cells_around(band, edge)
        return F.transform(steps, lambda side: F.struct(
            band.alias("band"), F.pmod(F.floor((lon + 180) / 360 * cells + side).cast("int"), cells).alias("place")))

    return F.array_distinct(F.flatten(F.transform(steps, in_band)))


def dealt_to_cells(points: DataFrame, km: float, edge: float) -> DataFrame:
    """Every row once for each cell of `cells_nearby`, with `band` and `place` of the cell and `own`, true in the point's own cell.

    Ranges of numbers are exploded one after the other, which is much faster for many rows than an array of cells each.
    """
    reach, height = km / edge, (F.col("lat") + 90) * (KM_PER_DEGREE / edge)
    banded = points.select("*", F.explode(F.sequence(F.floor(height - reach), F.floor(height + reach))).alias("band"))
    banded = banded.withColumn("cells", _cells_around(F.col("band"), edge).cast("long"))
    along = banded.withColumn("along", (F.col("lon") + 180) / 360 * F.col("cells"))
    first, last = F.floor(F.col("along") - reach), F.floor(F.col("along") + reach)
    # Near the poles a band has so few cells that the range could go round more than once.
    ranged = along.select("*", F.explode(F.sequence(first, F.least(last, first + F.col("cells") - 1))).alias("step"))
    place = F.pmod("step", "cells")
    own = (F.col("band") == F.floor(height)) & (place == F.pmod(F.floor("along"), F.col("cells")))
    return ranged.select(*points.columns, "band", place.alias("place"), own.alias("own"))


def close_pairs(points: DataFrame, km: float, equal: Sequence[str] = ()) -> DataFrame:
    """All pairs of rows at most `km` apart (WGS-84 geodesic) and equal in the columns `equal`.

    Each pair is a row with the structs `a` and `b` and `distance_km`; a row is paired with itself too, and two rows
    come out in both orders. Rows need `lat` and `lon`; give every point once, with a count, so that places with
    very many rows make no pairs of their own.
    """
    row, lat, lon = F.struct(*points.columns), F.col("lat"), F.col("lon")
    a = points.select(row.alias("a"), cell(lat, lon, km).alias("cell"), *(F.col(c).alias(f"_{c}") for c in equal))
    b = points.select(row.alias("b"), F.explode(cells_nearby(lat, lon, km)).alias("cell"), *(F.col(c).alias(f"_{c}") for c in equal))
    # Latitude alone rules many pairs out before the exact distance is taken.
    met = a.join(b, ["cell", *(f"_{c}" for c in equal)]).where(F.abs(F.col("a.lat") - F.col("b.lat")) <= km / KM_PER_DEGREE)
    return met.select("a", "b", geodesic_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")).alias(
        "distance_km")).where(F.col("distance_km") <= km)
