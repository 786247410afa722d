"""Parsing, label and distance functions on small hand-built rows, including malformed ones."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from blotter.functions.geodesic import vincenty_km
from blotter.functions.labels import daypart, descent_label
from blotter.functions.parsing import currency_int, int_text, us_timestamp


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_int_text(spark):
    got = _one_col(spark, ["07", " 2400 ", "-1", "abc", "12:30", None, "575", "99999999999"], int_text)
    assert got == [7, 2400, -1, None, None, None, 575, None]


def test_us_timestamp(spark):
    got = _one_col(spark, ["02/20/2010 12:00:00 AM", "2/3/2010 1:00:00 PM", "02/30/2015 12:00:00 AM",
                           "13/01/2015 12:00:00 AM", "2019-04-07", None, "1/1/2012 12:00:00 PM", "bad"], us_timestamp)
    assert got == [dt.datetime(2010, 2, 20), dt.datetime(2010, 2, 3, 13), None, None, None, None,
                   dt.datetime(2012, 1, 1, 12), None]


def test_currency_int(spark):
    got = _one_col(spark, ["$33,887", "$1,234.50", "n/a", None, "$48,943"], currency_int)
    assert got == [33887, 1234, None, None, 48943]


def test_dayparts_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, 2400, 0, -1, 460, 1175, None]],
                               "t int")
    got = [r[0] for r in df.select(daypart(F.col("t"))).collect()]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night",
                   "Night", "Night", "460", "1175", None]
    fb = [r[0] for r in df.select(daypart(F.col("t"), F.lit("None"))).collect()]
    assert fb[-3:] == ["None", "None", None]


def test_descent_labels(spark):
    got = _one_col(spark, ["H", "X", "-", "h", None, "Z"], descent_label)
    assert got == ["Hispanic/Latin/Mexican", "Unknown", "Unknown", "Unknown", None, "Asian Indian"]


@pytest.mark.parametrize("a,b,km", [
    ((-(37 + 57 / 60 + 3.7203 / 3600), 144 + 25 / 60 + 29.5244 / 3600),
     (-(37 + 39 / 60 + 10.1561 / 3600), 143 + 55 / 60 + 35.3839 / 3600), 54.972271),  # Flinders Peak to Buninyong
    ((0.0, 0.0), (0.0, 1.0), 111.319491),  # one degree of the equator
    ((0.0, 0.0), (90.0, 0.0), 10001.965729),  # quarter meridian
])
def test_vincenty_published_vectors(a, b, km):
    assert abs(float(vincenty_km(a[0], a[1], b[0], b[1])) - km) < 1e-5


def test_geodesic_column(spark):
    from blotter.functions.geodesic import geodesic_km
    df = spark.createDataFrame([(33.9825, -118.2695, 33.9599, -118.3962), (34.0, -118.0, 34.0, -118.0),
                                (None, -118.0, 34.0, -118.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert math.isclose(got[0], 11.974441, abs_tol=1e-5)  # haversine would give 11.950984
    assert got[1] == 0.0 and got[2] is None
