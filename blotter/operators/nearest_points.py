"""The nearest of many points, for tables too large to measure every pair.

The searched points form a tree of map cells, each a sixteenth of the one above, with one point
of each cell as its sample. All searching points go down the tree together, a join per level:
a cell is followed only if it can hold a point nearer than the nearest sample seen so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geodesic import geodesic_km

# Edge lengths of the cells in degrees, from the top (at most 72 cells) down.
EDGES = tuple(32 / 4 ** i for i in range(8))
MEAN_RADIUS_KM = 6371.0088
# Distances on the sphere are off by less than this share.
SPHERE_ERROR = 0.01
KM_PER_DEGREE = 111.7  # at most, along a meridian or a parallel


def _on_sphere(a_lat: Column, a_lon: Column, b_lat: Column, b_lon: Column) -> Column:
    half = (F.pow(F.sin(F.radians(b_lat - a_lat) / 2), F.lit(2))
            + F.cos(F.radians(a_lat)) * F.cos(F.radians(b_lat)) * F.pow(F.sin(F.radians(b_lon - a_lon) / 2), F.lit(2)))
    return 2 * MEAN_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(lat: Column, lon: Column, edge: float) -> Column:
    return F.struct(F.floor((lat + 90) / edge).alias("i"), F.floor((lon + 180) / edge).alias("j"))


def nearest_point(points: DataFrame, others: DataFrame, carry: str) -> DataFrame:
    """The column `carry` of the nearest row of `others` and `distance_km` (WGS-84) for every row of `points`.

    Both tables have distinct, non-null `lat` and `lon`, in -90 to 90 and -180 to 180. Of points equally near (to a
    micrometre) the smallest `carry` wins. Without any `others` there are no rows.
    """
    lat, lon = F.col("lat"), F.col("lon")
    place = F.struct(lat, lon)
    top = others.groupBy(_cell(lat, lon, EDGES[0]).alias("cell")).agg(F.min(place).alias("sample")).collect()
    if not top:
        return points.limit(0).select("*", F.lit(None).cast(others.schema[carry].dataType).alias(carry), F.lit(0.0).alias("distance_km"))
    samples = F.array(*(F.struct(
        F.struct(F.lit(r.cell.i).alias("i"), F.lit(r.cell.j).alias("j")).alias("cell"),
        F.struct(F.lit(r.sample.lat).alias("lat"), F.lit(r.sample.lon).alias("lon")).alias("sample")) for r in top))
    ahead = points.select("lat", "lon", F.inline(samples))
    for edge, below in zip(EDGES, (*EDGES[1:], None)):
        measured = ahead.withColumn("km", _on_sphere(lat, lon, F.col("sample.lat"), F.col("sample.lon")))
        best = F.min("km").over(Window.partitionBy("lat", "lon"))
        reach = best * (1 + 2 * SPHERE_ERROR) + 2 * edge * KM_PER_DEGREE
        ahead = measured.withColumn("reach", reach).where(F.col("km") * (1 - SPHERE_ERROR) <= F.col("reach")).select("lat", "lon", "cell")
        if below:
            tree = (others.groupBy(_cell(lat, lon, edge).alias("cell"), _cell(lat, lon, below).alias("inner"))
                    .agg(F.min(place).alias("sample")))
            ahead = ahead.join(tree, "cell").select("lat", "lon", F.col("inner").alias("cell"), "sample")
    leaves = others.select(_cell(lat, lon, EDGES[-1]).alias("cell"), lat.alias("o_lat"), lon.alias("o_lon"), carry)
    met = ahead.join(leaves, "cell").withColumn("km", geodesic_km(lat, lon, F.col("o_lat"), F.col("o_lon")))
    first = F.min(F.struct(F.round("km", 9).alias("rounded"), carry, "km")).alias("first")
    found = met.groupBy("lat", "lon").agg(first)
    return points.join(found, ["lat", "lon"]).select(*points.columns, f"first.{carry}", F.col("first.km").alias("distance_km"))
