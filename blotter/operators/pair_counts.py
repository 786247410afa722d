"""Counts of incidents that happen close to each other in space and time, without a row for every pair.

The map is cut into tiles, and each task counts within the tiles it gets. In a tile, candidates are found by sorted
search over small squares and days, and compared as whole arrays, so a pair costs a few nanoseconds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geodesic import WGS84_A_KM, WGS84_F, vincenty_km
from blotter.operators.grid import dealt_to_cells

# Ship this module's UDF code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Straight and geodesic distances differ by far less over a few km; pairs closer to a limit get the geodesic one.
UNSURE_KM = 1e-7
# Bound on pairs compared in one NumPy pass.
_CHUNK_PAIRS = 250_000
# A tile's edge, in multiples of the greatest distance: wide ones repeat fewer rows at their borders, narrow ones fit more tasks.
TILE_EDGE = 5


def _positions(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Points on the ellipsoid in km from the earth's centre, one row per axis."""
    lat, lon = np.radians(lat), np.radians(lon)
    e2 = WGS84_F * (2 - WGS84_F)
    normal = WGS84_A_KM / np.sqrt(1 - e2 * np.sin(lat) ** 2)
    return np.stack([normal * np.cos(lat) * np.cos(lon), normal * np.cos(lat) * np.sin(lon), normal * (1 - e2) * np.sin(lat)])


def _squares(lat: np.ndarray, lon: np.ndarray, at: np.ndarray, km: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and column, from 1, of each point's square of `km` on the plane that touches the earth at the first point."""
    p, q = np.radians(lat[0]), np.radians(lon[0])
    east, north = np.array([-np.sin(q), np.cos(q), 0]), np.array([-np.sin(p) * np.cos(q), -np.sin(p) * np.sin(q), np.cos(p)])
    row, column = (np.floor(axis @ (at - at[:, :1]) / (km + UNSURE_KM)).astype(np.int64) for axis in (north, east))
    return row - row.min() + 1, column - column.min() + 1


def _candidates(square: np.ndarray, width: int, day: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every unordered pair of rows in the same or adjoining squares and at most `most` days apart, in chunks."""
    day = day - day.min()
    span = int(day.max()) + most + 1
    key = square * span + day
    order = np.argsort(key)
    key = key[order]
    for step in (0, 1, width - 1, width, width + 1):
        start = np.searchsorted(key, key + step * span - most) if step else np.arange(1, len(key) + 1)
        count = np.searchsorted(key, key + step * span + most, "right") - start
        upto = np.cumsum(count)
        first = 0
        while first < len(key):
            done = upto[first] - count[first]
            last = max(first + 1, int(np.searchsorted(upto, done + _CHUNK_PAIRS, "right")))
            n = count[first:last]
            other = np.arange(upto[last - 1] - done) + np.repeat(start[first:last] - (upto[first:last] - n - done), n)
            yield order[np.repeat(np.arange(first, last), n)], order[other]
            first = last


def _tally(rows: pd.DataFrame, kinds: int, bands: Sequence[float], days: Sequence[int]) -> np.ndarray:
    """Pairs by number of days, kind and distance band, each counted once for either member that lies in the tile itself."""
    lat, lon, kind, day, n, own = (rows[c].to_numpy() for c in ("lat", "lon", "kind", "day", "n", "own"))
    at = _positions(lat, lon)
    row, column = _squares(lat, lon, at, bands[-1])
    at = at - at[:, :1]
    width = int(column.max()) + 2
    square = (kind * (int(row.max()) + 2) + row) * width + column
    own = own.astype(np.int64)
    found = np.zeros((len(days), kinds * len(bands)), np.int64)
    if bands[0] == 0:
        for k in range(len(days)):
            np.add.at(found[k], kind * len(bands), n * (n - 1) * own)
    for a, b in _candidates(square, width, day, max(days)):
        apart = np.sqrt(sum((axis[a] - axis[b]) ** 2 for axis in at))
        near = apart <= bands[-1] + UNSURE_KM
        a, b, apart = a[near], b[near], apart[near]
        unsure = np.flatnonzero(np.any([np.abs(apart - limit) <= UNSURE_KM for limit in bands], axis=0)
                                & ((lat[a] != lat[b]) | (lon[a] != lon[b])))
        apart[(lat[a] == lat[b]) & (lon[a] == lon[b])] = 0
        apart[unsure] = vincenty_km(lat[a[unsure]], lon[a[unsure]], lat[b[unsure]], lon[b[unsure]])
        band = np.searchsorted(bands, apart)
        pairs = np.where(band < len(bands), n[a] * n[b] * (own[a] + own[b]), 0)
        group = kind[a] * len(bands) + np.minimum(band, len(bands) - 1)
        between = np.abs(day[a] - day[b])
        for k, most in enumerate(days):
            found[k] += np.bincount(group, pairs * (between <= most), found.shape[1]).astype(np.int64)
    return found


def close_pair_counts(rows: DataFrame, bands: Sequence[float], days: Sequence[int]) -> DataFrame:
    """Pairs of incidents of one kind per distance band: kind, band (from 0), close (on any days), and within (by `days`).

    `rows` has kind, lat, lon, day (a number) and n, the incidents of that kind, point and day. `bands` are the rising
    upper limits of the distance bands in km (WGS-84 geodesic), the first one 0 for pairs at one point; `days` are the
    most days between two incidents. A pair that spans two tiles is counted by half in each.
    """
    bands, days, edge = list(bands), list(days), TILE_EDGE * bands[-1]

    def count(tile: pd.DataFrame) -> pd.DataFrame:
        codes, kinds = pd.factorize(tile["kind"])
        tile = tile.assign(kind=codes.astype(np.int64))
        points = tile.groupby(["kind", "lat", "lon", "own"], as_index=False, sort=False)["n"].sum().assign(day=0)
        found = np.concatenate([_tally(points, len(kinds), bands, [0]), _tally(tile, len(kinds), bands, days)])
        return pd.DataFrame({"kind": np.repeat(np.asarray(kinds, object), len(bands)), "band": np.tile(np.arange(len(bands)), len(kinds)),
                             "close": found[0], "within": list(found[1:].T)})

    dealt = dealt_to_cells(rows.select("kind", "lat", "lon", "day", "n"), bands[-1], edge)
    counted = dealt.groupBy("band", "place").applyInPandas(count, "kind string, band int, close long, within array<long>")
    half = lambda c: (F.sum(c) / 2).cast("long")
    return counted.groupBy("kind", "band").agg(half("close").alias("close"), F.array(
        *(half(F.col("within")[k]) for k in range(len(days)))).alias("within"))
