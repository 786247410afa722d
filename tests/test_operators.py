"""Operators against brute-force versions on small rows built here, with ties, repeats and nulls."""

import itertools

import numpy as np
import pytest
from oracle import assert_same_rows
from pyspark.sql import functions as F

from blotter.functions.geodesic import vincenty_km
from blotter.operators.dedup import asc_nulls_last, keep_first, may_repeat
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import _nearest_matrix, nearest_distance, nearest_sites
from blotter.plans.common import typed as typed_incidents
from blotter.plans.quality import current_rows, merge_current

SITES = [(1, "A", 34.00, -118.30), (2, "B", 34.10, -118.20), (3, "C", 34.10, -118.20), (4, "D", 33.90, -118.40)]
POINTS = [("p1", 34.01, -118.29), ("p2", 34.10, -118.20), ("p2", 34.10, -118.20), ("p3", None, -118.2),
          ("p4", 33.95, -118.35), ("p5", 34.05, -118.25)]


def _frames(spark):
    sites = spark.createDataFrame(SITES, "prec bigint, division string, site_lat double, site_lon double")
    pts = spark.createDataFrame(POINTS, "incident_id string, lat double, lon double")
    return pts, sites


def _brute(ties):
    out = []
    for pid, la, lo in POINTS:
        if la is None or lo is None:
            continue
        d = [(float(vincenty_km(la, lo, s[2], s[3])), s[0], s[1]) for s in SITES]
        m = min(x[0] for x in d)
        hits = sorted((x for x in d if x[0] <= m + 1e-9), key=lambda x: x[1])
        for x in (hits[:1] if ties == "first" else hits):
            out.append((pid, x[1], x[2], round(x[0], 9)))
    return sorted(out)


@pytest.mark.parametrize("ties", ["all", "first"])
def test_nearest_sites_matches_brute_force(spark, ties):
    pts, sites = _frames(spark)
    got = nearest_sites(pts, sites, ties=ties).collect()
    assert sorted((r.incident_id, r.prec, r.division, round(r.distance_km, 9)) for r in got) == _brute(ties)


def test_nearest_distance_keeps_rows(spark):
    pts, sites = _frames(spark)
    got = {(r.incident_id, r.lat): r.d for r in nearest_distance(pts, sites, name="d").collect()}
    assert got[("p3", None)] is None
    assert got[("p2", 34.10)] == 0.0


def test_keep_first_orders_nulls_last(spark):
    df = spark.createDataFrame([("a", None, "x"), ("a", 2, "y"), ("a", 2, "b"), ("b", None, "z")], "k string, v int, w string")
    got = sorted(keep_first(df, ["k"], asc_nulls_last("v")).collect())
    assert [tuple(r) for r in got] == [("a", 2, "b"), ("b", None, "z")]


def test_keep_first_hot_key_independent_of_partitioning(spark):
    rows = [("hot", i % 97, str(i)) for i in range(3000)] + [("cold", 1, "q")]
    df = spark.createDataFrame(rows, "k string, v int, w string")
    a = keep_first(df.repartition(1), ["k"], [F.col("v")]).collect()
    b = keep_first(df.repartition(13), ["k"], [F.col("v")]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) == [("cold", 1, "q"), ("hot", 0, "0")]


def test_join_strategies_give_same_rows_and_plans(spark):
    left = spark.createDataFrame([(i, i % 5) for i in range(50)], "id int, k int")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(4)], "k int, v string")
    expected = sorted(map(tuple, left.join(right, "k").collect()))
    operators = {"broadcast": "BroadcastHashJoin", "merge": "SortMergeJoin", "shuffle_hash": "ShuffledHashJoin",
                 "nested_loop": "CartesianProduct"}
    for strategy, op in operators.items():
        j = lookup_join(left, right, "k", "inner", strategy)
        assert sorted(map(tuple, j.collect())) == expected
        assert op in j._jdf.queryExecution().executedPlan().toString() or op in j._jdf.queryExecution().sparkPlan().toString()
    with pytest.raises(ValueError):
        lookup_join(left, right, "k", "inner", "fastest")


def test_requested_broadcast_is_kept_at_any_size(spark):
    left = spark.createDataFrame([(1, 1)], "id int, k int")
    right = spark.range(2_000_000).selectExpr("cast(id as int) as k", "id as v")
    j = lookup_join(left, right, "k", "inner", "broadcast")
    assert "BroadcastHashJoin" in j._jdf.queryExecution().sparkPlan().toString()


def test_nearly_opposite_points_have_a_distance():
    from blotter.functions.geodesic import vincenty_km
    assert 19_900 < float(vincenty_km(0.0, 0.0, 0.3, 179.7)) < 20_010


def test_arriving_rows_merge_into_the_current_table(spark, sf_small):
    typed = typed_incidents(spark, sf_small)
    merged = merge_current(current_rows(typed.where("source = 'early'")), typed.where("source = 'recent'"))
    assert_same_rows(merged.collect(), current_rows(typed).collect())


def test_only_rows_with_repeated_keys_are_marked(spark):
    keys = [str(i) for i in range(2_000)] + [str(i) for i in range(0, 2_000, 100)] + [None, None]
    frame = spark.createDataFrame([(k,) for k in keys], "key string").repartition(4)
    marked = [r.key for r in frame.where(may_repeat(frame, "key")).collect()]
    repeated = [k for k in keys if keys.count(k) > 1]
    assert all(marked.count(k) == 2 for k in set(repeated)) and len(marked) <= len(repeated) + 5


def test_only_sites_that_may_be_nearest_are_measured():
    rng = np.random.default_rng(3)
    points, sites = rng.uniform((-90, -180), (90, 180), (2_000, 2)), rng.uniform((-90, -180), (90, 180), (30, 2))
    points[0], sites[1] = sites[0], sites[0]
    exact = vincenty_km(points[:, :1], points[:, 1:], sites[:, 0], sites[:, 1])
    found = np.concatenate([d for _, d in _nearest_matrix(*points.T, *sites.T)])
    assert np.allclose(found.min(axis=1), exact.min(axis=1), rtol=0, atol=1e-9) and (found[0, :2] == 0).all()
    assert np.isfinite(found).sum() < 1.2 * len(points)
