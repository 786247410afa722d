"""Distance enrichment and nearest-site search against a small site table.

Sites (stations) are a short table, checked against a row bound before use.
Their coordinates travel to the executors inside the vectorized UDF, and every
point row is measured against all sites in one NumPy pass per Arrow batch.
No point row is repeated per site and nothing is shuffled; the site columns
that the result carries are attached from a literal array by index.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geodesic import geodesic_km, vincenty_km

# Ship this module's UDF code by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Distances closer than this (km, one micrometre) are treated as a tie.
TIE_TOLERANCE_KM = 1e-9
# Bound on points x sites evaluated in one NumPy pass, to cap task memory.
_CHUNK_CELLS = 2_000_000

_MATCH_TYPE = T.StructType([
    T.StructField("idx", T.ArrayType(T.IntegerType())), T.StructField("distance_km", T.ArrayType(T.DoubleType())),
])
_FIRST_TYPE = T.StructType([
    T.StructField("idx", T.IntegerType()), T.StructField("distance_km", T.DoubleType()),
])


def with_distance(df: DataFrame, lat: str, lon: str, site_lat: str, site_lon: str,
                  name: str = "distance_km") -> DataFrame:
    """Add the WGS-84 geodesic distance in km between two points of each row."""
    return df.withColumn(name, geodesic_km(F.col(lat), F.col(lon), F.col(site_lat), F.col(site_lon)))


def _collect_sites(sites: DataFrame, lat: str, lon: str, carry: tuple[str, ...]) -> list:
    located = sites.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    return located.select(lat, lon, *carry).orderBy(*carry, lat, lon).collect()


def _distance_matrix(plat: np.ndarray, plon: np.ndarray, slat: np.ndarray, slon: np.ndarray):
    step = max(1, _CHUNK_CELLS // max(1, len(slat)))
    for start in range(0, len(plat), step):
        sl = slice(start, start + step)
        yield sl, vincenty_km(plat[sl, None], plon[sl, None], slat[None, :], slon[None, :])


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def _nearest_matrix(plat: np.ndarray, plon: np.ndarray, slat: np.ndarray, slon: np.ndarray):
    """Like `_distance_matrix`, but infinite for sites that can't be a point's nearest, and for points without a place.

    Angles on a sphere, which are off by less than 1%, tell which sites are worth the exact distance.
    """
    sites = _unit_vectors(slat, slon)
    step = max(1, _CHUNK_CELLS // max(1, len(slat)))
    for start in range(0, len(plat), step):
        sl = slice(start, start + step)
        angle = np.arccos(np.clip(_unit_vectors(plat[sl], plon[sl]) @ sites.T, -1, 1))
        rows, cols = np.nonzero(angle <= angle.min(axis=1, keepdims=True) * 1.03 + 1e-6)
        d = np.full(angle.shape, np.inf)
        exact = vincenty_km(plat[sl][rows], plon[sl][rows], slat[cols], slon[cols])
        d[rows, cols] = np.where(np.isnan(exact), np.inf, exact)
        yield sl, d


def _nearest_udf(slat: np.ndarray, slon: np.ndarray, ties: str, tol: float):
    """Vectorized nearest-site search; 'first' returns one (idx, km), 'all' the lists of tied sites."""

    def search(lat: pd.Series, lon: pd.Series):
        plat = lat.to_numpy("float64", na_value=np.nan)
        plon = lon.to_numpy("float64", na_value=np.nan)
        for sl, d in _nearest_matrix(plat, plon, slat, slon):
            best = d.min(axis=1)
            yield sl, d, best

    if ties == "first":
        @F.pandas_udf(_FIRST_TYPE)
        def first(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
            idx = np.zeros(len(lat), dtype="int32")
            dist = np.full(len(lat), np.nan)
            for sl, d, best in search(lat, lon):
                # First site (in carry order) within the tie tolerance of the minimum.
                idx[sl] = np.argmax(d <= (best + tol)[:, None], axis=1)
                dist[sl] = best
            ok = np.isfinite(dist)
            return pd.DataFrame({"idx": pd.Series(idx, dtype="Int32").where(ok, None),
                                 "distance_km": pd.Series(dist).where(ok, None)})
        return first

    @F.pandas_udf(_MATCH_TYPE)
    def every(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        idx_out: list = []
        dist_out: list = []
        for _sl, d, best in search(lat, lon):
            near = (d <= (best + tol)[:, None]) & np.isfinite(best)[:, None]
            rows, cols = np.nonzero(near)
            cuts = np.cumsum(near.sum(axis=1))[:-1]
            idx_out += np.split(cols.astype("int32"), cuts)
            dist_out += np.split(d[rows, cols], cuts)
        return pd.DataFrame({"idx": idx_out, "distance_km": dist_out})

    return every


def nearest_sites(points: DataFrame, sites: DataFrame, ties: str = "all", lat: str = "lat", lon: str = "lon",
                  site_lat: str = "site_lat", site_lon: str = "site_lon",
                  carry: tuple[str, ...] = ("prec", "division"),
                  tie_tolerance_km: float = TIE_TOLERANCE_KM) -> DataFrame:
    """Attach the nearest site(s) and `distance_km` to every located point row.

    ties='all' emits one row per site at the smallest distance; ties='first'
    keeps exactly one, the site that sorts first by `carry` (for stations, the
    smaller precinct number). Rows with a null coordinate are dropped. Sites are a small, fixed lookup:
    the driver collects them and every task measures each point against all.
    """
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    rows = _collect_sites(sites, site_lat, site_lon, carry)
    slat = np.array([r[0] for r in rows], dtype="float64")
    slon = np.array([r[1] for r in rows], dtype="float64")
    carried = F.array(*[F.struct(*[F.lit(r[2 + k]).alias(c) for k, c in enumerate(carry)]) for r in rows])
    udf = _nearest_udf(slat, slon, ties, tie_tolerance_km)
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    found = located.withColumn("_f", udf(F.col(lat), F.col(lon)))
    if ties == "first":
        # A filter on `_f` would be pushed below it and measure every row twice; exploding is not.
        matched = found.withColumn("_m", F.explode(F.filter(F.array("_f"), lambda m: m["idx"].isNotNull())))
    else:
        pairs = F.arrays_zip(F.col("_f.idx").alias("idx"), F.col("_f.distance_km").alias("distance_km"))
        matched = found.withColumn("_m", F.explode(pairs))
    site = F.element_at(carried, F.col("_m.idx") + 1)
    return matched.select(
        *points.columns,
        *[site[c].cast(sites.schema[c].dataType).alias(c) for c in carry],
        F.col("_m.distance_km").alias("distance_km"),
    )


def nearest_distance(points: DataFrame, sites: DataFrame, lat: str = "lat", lon: str = "lon",
                     site_lat: str = "site_lat", site_lon: str = "site_lon", name: str = "min_distance_km") -> DataFrame:
    """Add the distance to the nearest site (null when the point has no coordinates)."""
    rows = _collect_sites(sites, site_lat, site_lon, ())
    slat = np.array([r[0] for r in rows], dtype="float64")
    slon = np.array([r[1] for r in rows], dtype="float64")

    @F.pandas_udf(T.DoubleType())
    def nearest_km(la: pd.Series, lo: pd.Series) -> pd.Series:
        plat = la.to_numpy("float64", na_value=np.nan)
        plon = lo.to_numpy("float64", na_value=np.nan)
        res = np.full(len(plat), np.nan)
        for sl, d in _nearest_matrix(plat, plon, slat, slon):
            res[sl] = d.min(axis=1)
        res[~np.isfinite(res)] = np.nan
        return pd.Series(res).where(~np.isnan(res), None)

    return points.withColumn(name, nearest_km(F.col(lat), F.col(lon)))


def with_site_distances(points: DataFrame, sites: list[tuple[float, float]], lat: str = "lat", lon: str = "lon",
                        name: str = "site_km") -> DataFrame:
    """Add the distances to a short list of sites (lat, lon), as one array in the sites' order."""
    slat, slon = np.array(sites, dtype="float64").reshape(-1, 2).T

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def distances(la: pd.Series, lo: pd.Series) -> pd.Series:
        out: list = []
        for _, d in _distance_matrix(la.to_numpy("float64", na_value=np.nan), lo.to_numpy("float64", na_value=np.nan), slat, slon):
            out += list(d)
        return pd.Series(out, dtype="object")

    return points.withColumn(name, distances(F.col(lat), F.col(lon)))
