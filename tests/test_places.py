"""Reports on places and patterns against brute force over a few hundred incidents made up for the tests."""

import collections
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from raw_rows import data_folder

from blotter.functions.geodesic import vincenty_km
from blotter.operators import pair_counts
from blotter.operators.grid import cell, cells_nearby, close_pairs
from blotter.operators.nearest_points import nearest_point
from blotter.plans import patterns, refresh, stations
from blotter.plans.common import typed
from blotter.sources.tables import RAW_INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(11)
    spots = [(round(34.2 + rng.gauss(0, 0.004), 4), round(-118 + rng.gauss(0, 0.004), 4)) for _ in range(40)]
    rows = []
    for i in range(400):
        lat, lon = rng.choice(spots[:5] if i % 3 else spots)
        day = f"{rng.randint(1, 3):02d}/{rng.randint(1, 28):02d}/2015 12:00:00 AM"
        rows.append({"dr_no": str(i % 370), "date_rptd": day, "date_occ": day, "time_occ": rng.choice(["1200", "1215", "30", "2359", "0", "575", None]),
                     "area": str(rng.randint(1, 3)), "rpt_dist_no": rng.choice(["0101", "0102", None]), "crm_cd": rng.choice(["510", "330", None]),
                     "mocodes": rng.choice([None, "", "0344 0913", "0344  1822\t0913", "1822 0344", "0400"]),
                     "location": rng.choice(["1  MAIN ST", "1 MAIN   ST ", "2 OAK AV", " ", None]), "lat": str(lat), "lon": str(lon)})
    odd = [("0", "0"), ("0", "-118"), (None, None), ("95", "-118"), ("0.0", "0")]
    rows += [{**rows[i], "dr_no": f"odd{i}", "lat": lat, "lon": lon} for i, (lat, lon) in enumerate(odd)]
    geocodes = [(str(lat), str(lon), f"9{k:04d}") for k, (lat, lon) in enumerate(spots[:30])] + [("34.1", "-118", "90001"), ("34.1", "-118", "90000")]
    return data_folder(spark, rows[:250], rows[250:], geocodes)


def usable(spark, folder, order, carry=(), where="true"):
    """One row per id, the smallest by `order`, of the located rows."""
    rows = collections.defaultdict(list)
    for r in typed(spark, folder, carry).where(where).where("lat is not null and lon is not null and not (lat = 0 and lon = 0)").collect():
        if all(r[c] is not None for c in order):
            rows[r.incident_id].append(tuple(r[c] for c in order))
    return {i: min(found) for i, found in rows.items()}


def km(a, b):
    return float(vincenty_km(*a, *b))


def test_nearest_point_and_close_pairs_all_over_the_globe(spark):
    """Poles, the date line and clusters of points included."""
    rng = np.random.default_rng(7)
    spots = [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 60), rng.uniform(-180, 180, 60))]
    spots += [(90.0, 0.0), (-90.0, 10.0), (89.9999, 170.0), (89.9999, -10.0), (10.0, 180.0), (10.0, -179.9999), (10.0, 179.9999), (0.0, 0.0)]
    spots += [(float(a), float(b)) for a, b in zip(rng.normal(34, 0.01, 60), rng.normal(-118, 0.01, 60))]
    others, points = spots[::2], spots[1::2]
    frame = lambda rows: spark.createDataFrame([(*p, i) for i, p in enumerate(rows)], "lat double, lon double, name int")
    for row in nearest_point(frame(points).drop("name"), frame(others), "name").collect():
        assert row.distance_km == pytest.approx(min(km((row.lat, row.lon), p) for p in others))
        assert km((row.lat, row.lon), others[row.name]) == pytest.approx(row.distance_km)
    for most in (0.5, 40.0):
        expected = {(i, j) for i, a in enumerate(spots) for j, b in enumerate(spots) if km(a, b) <= most}
        assert {(r.a.name, r.b.name) for r in close_pairs(frame(spots), most).collect()} == expected


@pytest.mark.parametrize("lat, lon", [(34.2, -118.0), (0.0, 180.0), (89.999, 20.0)])
def test_pairs_are_counted_once_across_tiles(spark, monkeypatch, lat, lon):
    """Many points on narrow tiles, also where longitudes wrap and at the pole, compared in small chunks."""
    monkeypatch.setattr(pair_counts, "TILE_EDGE", 1.5)
    monkeypatch.setattr(pair_counts, "_CHUNK_PAIRS", 100)
    rng = random.Random(5)
    wide = 0.01 / max(math.cos(math.radians(lat)), 1e-4)
    points = [(min(round(lat + rng.uniform(-0.01, 0.01), 4), 90.0), (round(lon + rng.uniform(-wide, wide), 4) + 180) % 360 - 180) for _ in range(120)]
    rows = {(rng.choice("ab"), *rng.choice(points), rng.randint(0, 60)): rng.randint(1, 3) for _ in range(300)}
    expected = collections.Counter()
    for (kind, *a, day), n in rows.items():
        expected.update({(kind, 0, most): n * (n - 1) // 2 for most in (14, 28, 99)})
    for ((kind, *a, day), n), ((other, *b, other_day), m) in itertools.combinations(rows.items(), 2):
        apart = 0 if a == b else km(a, b)
        if kind == other and apart <= 0.4:
            band = 0 if apart == 0 else 1 if apart <= 0.2 else 2
            expected.update({(kind, band, most): n * m for most in (14, 28, 99) if abs(day - other_day) <= most})
    frame = spark.createDataFrame([(*row, n) for row, n in rows.items()], "kind string, lat double, lon double, day int, n long")
    got = {(r.kind, r.band, most): count for r in pair_counts.close_pair_counts(frame, (0.0, 0.2, 0.4), (14, 28)).collect()
           for most, count in zip((14, 28, 99), (*r.within, r.close)) if count}
    assert got == {key: count for key, count in expected.items() if count} and len(got) > 12


def test_loading_reads_an_extract_once_for_its_digest_and_once_for_the_table(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def seen(value):
        reads.add(1)
        return value

    rows = [tuple(str(i) if c == "dr_no" else None for c in RAW_INCIDENT_COLUMNS) for i in range(50)]
    raw = spark.createDataFrame(rows, RAW_INCIDENT_SCHEMA).withColumn("dr_no", F.udf(seen, "string").asNondeterministic()("dr_no"))
    assert refresh.load_extract(raw, "early", str(tmp_path)).count() == 50
    assert reads.value == 100


def grouped(nodes, linked):
    """Connected groups by repeated merging."""
    groups = [{n} for n in nodes]
    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            one, two = next(g for g in groups if a in g), next(g for g in groups if b in g)
            if one is not two:
                one |= two
                groups.remove(two)
    return groups


def test_wide_cells_leave_few_to_search_and_lose_none(spark):
    rng = random.Random(5)
    spots = [(rng.uniform(-90, 90), rng.choice([-180.0, 179.9999, rng.uniform(-180, 180)])) for _ in range(300)]
    moved = [(*p, max(-90.0, min(90.0, p[0] + rng.uniform(-1, 1) / 1_200)), (p[1] + 180 + rng.uniform(-1, 1) / 1_200) % 360 - 180) for p in spots]
    frame = spark.createDataFrame([m for m in moved if km(m[:2], m[2:]) <= 0.1], "lat double, lon double, o_lat double, o_lon double")
    rows = frame.select(cells_nearby(frame.lat, frame.lon, 0.1, edge=2.0).alias("near"), cell(frame.o_lat, frame.o_lon, 2.0).alias("other")).collect()
    assert len(rows) > 100 and all(r.other in r.near for r in rows)
    # Two thirds lie at the date line, where cells end; cells as narrow as the distance would be nine each.
    assert sum(len(r.near) for r in rows) < 2.5 * len(rows)


def test_station_reviews(spark, folder):
    """Only precincts 1 and 2 have a station."""
    sites = {1: (34.5, -118.0), 2: (34.0, -118.0)}
    names, groups = {1: "NORTH", 2: "SOUTH"}, collections.defaultdict(list)
    for area, district, *point in usable(spark, folder, ["area_id", "rpt_dist_no", "lat", "lon"], ("rpt_dist_no",)).values():
        if area in sites:
            groups[area, district].append([km(point, sites[1]), km(point, sites[2])])
    got = {(r.area_id, r.rpt_dist_no): r for r in stations.district_station_review(spark, folder).collect()}
    assert set(got) == set(groups)
    for (area, district), far in groups.items():
        means, row = np.mean(far, axis=0), got[area, district]
        assert (row.incident_count, row.assigned_division, row.best_division) == (len(far), names[area], names[1 + int(means.argmin())])
        assert (row.assigned_km, row.best_km) == pytest.approx((means[area - 1], means.min()))
    changed = collections.defaultdict(list)
    for at, area, *point in usable(spark, folder, ["reported_at", "area_id", "lat", "lon"]).values():
        if area in sites:
            changed[names[area], at.year].append(km(point, sites[3 - area]) < km(point, sites[area]))
    got = {(r.division, r.year): tuple(r)[2:] for r in stations.nearest_station_change_by_year(spark, folder).collect()}
    assert got == {k: (len(v), sum(v), sum(v) / len(v)) for k, v in changed.items()}


def test_recurring_code_sets(spark, folder):
    codes = collections.defaultdict(set)
    for r in typed(spark, folder, ("mocodes",)).collect():
        codes[r.incident_id] |= set((r.mocodes or "").split())
    held = [c for c in codes.values() if c]
    support = {s: sum(set(s) <= c for c in held) for k in range(1, 5) for s in itertools.combinations(sorted(set().union(*held)), k)}
    frequent = {s: n for s, n in support.items() if n >= 5}
    closed = {s: n for s, n in frequent.items() if not any(set(s) < set(t) and m == n for t, m in frequent.items())}
    got = {tuple(r.codes): r for r in patterns.method_code_sets(spark, folder).collect()}
    assert {s: r.incident_count for s, r in got.items()} == closed
    assert all(r.code_count == len(s) and r.incident_share == closed[s] / len(held) for s, r in got.items())


def test_runs_at_one_level():
    rng = random.Random(2)

    def plain(counts):
        n = len(counts)
        charge = 3 * math.log(n) * sum((a - b) ** 2 for a, b in itertools.pairwise(counts)) / (n - 1) / 2
        spread = lambda r: sum((c - sum(r) / len(r)) ** 2 for c in r)
        cuts = [(0, *inner) for k in range(n) for inner in itertools.combinations(range(1, n), k)]
        return list(min((round(sum(spread(counts[a:b]) for a, b in zip(c, (*c[1:], n))) + charge * len(c), 6), len(c), c) for c in cuts)[2])

    for counts in [[5, 5, 5, 5], [1, 1, 9, 9], [0, 0, 0, 50, 51, 49, 50, 10, 11]] + [[rng.randint(0, 4) + 30 * (i > 4) for i in range(9)] for _ in range(10)]:
        assert patterns.best_runs(counts) == plain(counts)
    assert patterns.best_runs([7]) == [0]
    assert patterns.best_runs([rng.randint(40, 60) for _ in range(90)] + [rng.randint(80, 100) for _ in range(90)]) == [0, 90]


def test_replaced_extract(spark, folder, tmp_path):
    early, recent = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("crimes_early", "crimes_recent"))
    old = recent.where("dr_no != '300'").withColumn("area", refresh.F.expr("if(dr_no = '301', null, area)"))
    old = old.unionByName(early.where("dr_no = '50'")).unionByName(recent.where("dr_no = '302'"))
    table = f"{tmp_path}/table"
    refresh.load_extract(early, "early", table)
    assert refresh.load_extract(old, "recent", table).where("change != 'added'").isEmpty()
    changes = {r.dr_no: tuple(r)[1:] for r in refresh.load_extract(recent.repartition(5), "recent", table).collect()}
    assert changes == {"300": ("added", 0, 1), "301": ("changed", 1, 1), "302": ("changed", 2, 1), "50": ("withdrawn", 1, 0)}
    assert refresh.load_extract(recent, "recent", table).isEmpty()
    now, expected = refresh.read_refreshed(spark, table), typed(spark, folder)
    assert now.drop("report_year").exceptAll(expected).isEmpty() and now.count() == expected.count()


def test_digests_are_compared_in_one_shuffle_and_stored_once(spark, tmp_path):
    """Ids without a value, repeated rows, and a row that only lost a copy; all are made up for the test."""
    rows = lambda *cells: spark.createDataFrame([tuple(dict(zip(("dr_no", "area"), c)).get(k) for k in RAW_INCIDENT_COLUMNS) for c in cells], RAW_INCIDENT_SCHEMA)
    old = rows((None, "1"), ("1", "1"), ("1", "1"), ("2", "1"), ("2", "1"), ("2", "2"), ("3", None), ("4", "4"), ("4", "5"))
    new = rows((None, "2"), ("1", "1"), ("2", "2"), ("2", "1"), ("2", "1"), ("3", ""), ("4", "5"), ("4", "4"), ("5", "5"), ("5", "5"))
    changes = refresh.changed_ids(refresh.raw_digest(old).localCheckpoint(), refresh.raw_digest(new).localCheckpoint())
    expected = {(None, "changed", 1, 1), ("1", "changed", 2, 1), ("3", "changed", 1, 1), ("5", "added", 0, 2)}
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert set(map(tuple, changes.collect())) == expected
    written = []
    with pytest.MonkeyPatch.context() as patch:
        write = DataFrameWriter.parquet
        patch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **k: written.append(path) or write(self, path, *a, **k))
        refresh.load_extract(old, "recent", f"{tmp_path}/table")
        assert sum("-digest" in path and "/finished/" not in path for path in written) == 1
        assert set(map(tuple, refresh.load_extract(new, "recent", f"{tmp_path}/table").collect())) == expected
        written.clear()
        assert refresh.load_extract(new.repartition(3), "recent", f"{tmp_path}/table").isEmpty()
        assert not any("/table/recent/" in path or "/recent-digest/finished/" in path for path in written)


def test_search_for_code_sets_spreads_its_rows(spark, monkeypatch):
    """The rows come from one file; no task may hold more of them than allowed."""
    baskets = spark.createDataFrame([(["a", "b"] if i % 2 else ["a"],) for i in range(400)], "codes array<string>").coalesce(1)
    held = []

    class Watched(patterns.FPGrowth):
        def fit(self, rows):
            held.extend(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())
            return super().fit(rows)

    monkeypatch.setattr(patterns, "FPGrowth", Watched)
    monkeypatch.setattr(patterns, "TASK_ROWS", 20)
    found = {tuple(r.codes): r.incident_count for r in patterns.recurring_sets(baskets, 5).collect()}
    assert found == {("a",): 400, ("a", "b"): 200}
    assert sum(held) == 400 and max(held) <= 25


def test_codes_are_gathered_and_dealt_out_once(spark, monkeypatch):
    """Rows without an id are one incident; rows without codes are none. All of them are made up for the test."""
    rows = [{"dr_no": str(i // 2), "mocodes": ("0100 0200", " 0200\t0100 0100 ")[i % 2]} for i in range(12)]
    rows += [{"mocodes": "0100 0300"}, {"mocodes": "0200"}, {"dr_no": "90", "mocodes": " "}, {"dr_no": "91", "mocodes": ""}, {"dr_no": "92"}]
    kept, searched = [], []

    class Watched(patterns.FPGrowth):
        def fit(self, rows):
            searched.append(rows.is_cached)
            return super().fit(rows)

    store = patterns.stored
    monkeypatch.setattr(patterns, "FPGrowth", Watched)
    monkeypatch.setattr(patterns, "stored", lambda frame, label: kept.append(frame) or store(frame, label))
    found = patterns.method_code_sets(spark, data_folder(spark, rows[:5], rows[5:])).collect()
    assert [tuple(r) for r in found] == [(["0100", "0200"], 2, 7, 1.0)]
    assert kept[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert searched == [True] and spark._jsparkSession.sharedState().cacheManager().isEmpty()
