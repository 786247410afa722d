"""Station reports: distance to the assigned and to the nearest station, per year and division.

Stations are a small, fixed lookup; joins to it are broadcast by
default (any strategy can be requested). Distances are WGS-84 geodesics.
Deduplication picks one row per report id through a partial-then-final
aggregate, which stays balanced when one id repeats very often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.labels import is_firearm, weapon_class
from blotter.operators.assignment import assign_within_limit
from blotter.operators.dedup import asc_nulls_last, keep_first, latest_nulls_last
from blotter.operators.joins import lookup_join
from blotter.operators.nearest import TIE_TOLERANCE_KM, nearest_distance, nearest_sites, with_distance, with_site_distances
from blotter.operators.ranking import rank_within
from blotter.plans.common import TYPED_INCIDENTS_SQL, located, stations, typed, duck_distance_ctes
from blotter.sources.storage import stored


def _required(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond &= F.col(c).isNotNull()
    return df.where(cond)


def join_assigned(df: DataFrame, sites: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """Inner join of incident rows to their precinct's station, with `distance_km`."""
    j = lookup_join(df, sites, F.col("area_id") == F.col("prec"), "inner", strategy)
    return with_distance(j, "lat", "lon", "site_lat", "site_lon")


def _summary(df: DataFrame, key, avg_name: str = "average_distance_km") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("incident_count"), F.avg("distance_km").alias(avg_name))


def assigned_by_year(spark: SparkSession, data_dir: str, strategy: str = "broadcast",
                     incidents: DataFrame | None = None) -> DataFrame:
    """Firearm incidents, one per id: count and mean km to the precinct's station, per report year."""
    df = located(_required(typed(spark, data_dir, incidents=incidents), "incident_id", "weapon_code", "lat", "lon", "reported_at", "area_id"))
    order = [F.col(c) for c in ("reported_at", "area_id", "weapon_code", "lat", "lon")]
    one = keep_first(df.select("incident_id", "reported_at", "area_id", "weapon_code", "lat", "lon"),
                     ["incident_id"], order).where(is_firearm(F.col("weapon_code")))
    rows = join_assigned(one, stations(spark, data_dir), strategy)
    return _summary(rows, F.year("reported_at").cast("int").alias("year")).orderBy("year")


def assigned_by_division(spark: SparkSession, data_dir: str, strategy: str = "broadcast",
                         incidents: DataFrame | None = None) -> DataFrame:
    """Incidents with any weapon, one per id: count and mean km to the assigned station, per division."""
    df = located(_required(typed(spark, data_dir, incidents=incidents), "incident_id", "weapon_code", "lat", "lon", "area_id"))
    order = [f for c in ("area_id", "weapon_code", "lat", "lon", "reported_at") for f in asc_nulls_last(c)]
    one = keep_first(df.select("incident_id", "area_id", "weapon_code", "lat", "lon", "reported_at"), ["incident_id"], order)
    rows = join_assigned(one, stations(spark, data_dir), strategy)
    return _summary(rows, "division").orderBy(F.desc("incident_count"), "division")


def nearest_by_year(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Firearm incidents: count and mean km to the nearest station, one per (id, year), per year."""
    df = located(_required(typed(spark, data_dir, incidents=incidents), "incident_id", "weapon_code", "lat", "lon", "reported_at"))
    df = df.where(is_firearm(F.col("weapon_code")))
    d = nearest_distance(df, stations(spark, data_dir), name="distance_km")
    per_id = (d.groupBy("incident_id", F.year("reported_at").cast("int").alias("year"))
              .agg(F.min("distance_km").alias("distance_km")))
    return _summary(per_id, "year", "average_min_distance_km").orderBy("year")


def nearest_pairs_per_id(df: DataFrame, sites: DataFrame, tol: float = TIE_TOLERANCE_KM) -> DataFrame:
    """Every (row, station) pair at its id's smallest distance over all its rows and stations.

    Every row is measured once; equal pairs become one row with their number in `pair_count`. These and each id's
    minimum are stored before they are joined, as adaptive execution splits a hot id only if both sides of the join
    come straight from a shuffle.
    """
    pairs = nearest_sites(df.select("incident_id", "lat", "lon"), sites, ties="all")
    pairs = stored(pairs.groupBy("incident_id", "prec", "division", "distance_km").agg(F.count("*").alias("pair_count")), "nearest-pairs")
    best = stored(pairs.groupBy("incident_id").agg(F.min("distance_km").alias("_m")), "nearest-distances")
    return pairs.join(best, "incident_id").where(F.col("distance_km") <= F.col("_m") + tol).drop("_m")


def nearest_by_division(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Any-weapon rows: count and mean km to the nearest station per division, repeats and ties counted."""
    df = located(_required(typed(spark, data_dir, incidents=incidents), "incident_id", "weapon_code", "lat", "lon"))
    kept = nearest_pairs_per_id(df, stations(spark, data_dir))
    n = F.sum("pair_count")
    return (kept.groupBy("division").agg(n.alias("incident_count"), (F.sum(F.col("distance_km") * F.col("pair_count")) / n)
                                         .alias("average_distance_km")).orderBy(F.desc("incident_count"), "division"))


def nearest_by_division_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any-weapon incidents, one per id and one station each (smaller precinct on ties), per division."""
    df = located(_required(typed(spark, data_dir), "incident_id", "weapon_code", "lat", "lon"))
    one = keep_first(df.select("incident_id", "lat", "lon", "weapon_code"), ["incident_id"], [F.col("lat"), F.col("lon"), F.col("weapon_code")])
    near = nearest_sites(one, stations(spark, data_dir), ties="first")
    return _summary(near, "division").orderBy(F.desc("incident_count"), "division")


def district_distances(spark: SparkSession, data_dir: str) -> tuple[list, DataFrame]:
    """The stations in order of precinct, and per reporting district its incidents and their total km to each station.

    Distances to all stations add up as one array per district. Incidents of a point and district are counted first,
    so each point is measured once, however many incidents it has.
    """
    rows = located(_required(typed(spark, data_dir, carry=("rpt_dist_no",)), "rpt_dist_no", "area_id", "lat", "lon"))
    keys = ["area_id", "rpt_dist_no", "lat", "lon"]
    one = keep_first(rows.select("incident_id", *keys), ["incident_id"], [F.col(c) for c in keys])
    sites = stations(spark, data_dir).orderBy("prec").collect()
    points = one.where(F.col("area_id").isin([s.prec for s in sites])).groupBy(*keys).agg(F.count("*").alias("n"))
    measured = with_site_distances(points, [(s.site_lat, s.site_lon) for s in sites])
    sums = [F.sum(F.col("site_km")[i] * F.col("n")) for i in range(len(sites))]
    return sites, measured.groupBy("area_id", "rpt_dist_no").agg(F.sum("n").alias("incident_count"), F.array(*sums).alias("km"))


def district_station_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting district, the station nearest on average to its incidents, against the one now responsible."""
    sites, totals = district_distances(spark, data_dir)
    station = F.array(*(F.struct(F.lit(s.prec).alias("prec"), F.lit(s.division).alias("division")) for s in sites))
    means = F.zip_with(station, "km", lambda s, km: F.struct(
        (km / F.col("incident_count")).alias("km"), (s["prec"] != F.col("area_id")).alias("other"), s["prec"].alias("prec"),
        s["division"].alias("division")))
    assigned = F.get(F.filter("means", lambda m: ~m["other"]), F.lit(0))
    return totals.withColumn("means", means).select(
        "area_id", "rpt_dist_no", "incident_count", assigned["division"].alias("assigned_division"), assigned["km"].alias("assigned_km"),
        F.array_min("means")["division"].alias("best_division"), F.array_min("means")["km"].alias("best_km"))


# Upper bound on reporting districts: their codes have four digits.
MOST_DISTRICTS = 100_000


def district_workload_balance(spark: SparkSession, data_dir: str, slack: float = 1.2, gap: float = 0.01) -> DataFrame:
    """Reporting districts dealt anew to stations, so that none is overloaded and incidents stay near their station.

    No station gets more incidents than `slack` times the mean plus those of the largest district, and the total
    distance is at most `gap` above the smallest one possible. Spark reduces the incidents to one row per district;
    that short list, whose length is checked, is dealt out on the driver.
    """
    sites, totals = district_distances(spark, data_dir)
    districts = totals.limit(MOST_DISTRICTS + 1).collect()
    if len(districts) > MOST_DISTRICTS:
        raise ValueError(f"more than {MOST_DISTRICTS} reporting districts")
    counts = [d.incident_count for d in districts]
    limit = slack * sum(counts) / max(len(sites), 1) + max(counts, default=0)
    chosen = assign_within_limit([d.km for d in districts], counts, limit, gap)
    division = {s.prec: s.division for s in sites}
    rows = [(d.area_id, d.rpt_dist_no, d.incident_count, division[d.area_id], sites[i].division, d.km[i] / d.incident_count)
            for d, i in zip(districts, chosen)]
    return spark.createDataFrame(rows, "area_id int, rpt_dist_no string, incident_count long, assigned_division string, "
                                       "new_division string, new_km double")


def nearest_station_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assigned division and report year, how many incidents have a nearest station other than their own.

    Incidents are counted per place and year first, so each place is measured once.
    """
    df = located(_required(typed(spark, data_dir), "reported_at", "area_id", "lat", "lon"))
    keys = ["reported_at", "area_id", "lat", "lon"]
    one = keep_first(df.select("incident_id", *keys), ["incident_id"], [])
    place = ["area_id", "lat", "lon"]
    yearly = one.groupBy(*place, F.year("reported_at").alias("year")).agg(F.count("*").alias("n"))
    places = yearly.groupBy(*place).agg(F.collect_list(F.struct("year", "n")).alias("years"))
    sites = stations(spark, data_dir)
    rows = nearest_distance(join_assigned(places, sites), sites, name="nearest_km").select(
        "division", (F.col("distance_km") > F.col("nearest_km") + TIE_TOLERANCE_KM).alias("farther"), F.inline("years"))
    changed = F.sum(F.when(F.col("farther"), F.col("n")).otherwise(0))
    return rows.groupBy("division", "year").agg(
        F.sum("n").alias("incident_count"), changed.alias("changed_count"), (changed / F.sum("n")).alias("changed_share"))


def assigned_rows(spark: SparkSession, data_dir: str, strategy: str = "broadcast") -> DataFrame:
    df = located(_required(typed(spark, data_dir), "lat", "lon", "area_id"))
    return join_assigned(df, stations(spark, data_dir), strategy)


def assigned_station_distance(spark: SparkSession, data_dir: str, strategy: str = "broadcast") -> DataFrame:
    """Every located row joined to its precinct's station, with the geodesic distance."""
    return assigned_rows(spark, data_dir, strategy).select("incident_id", "source", "area_id", "division", "distance_km")


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located row with its nearest station(s) and distance; tied stations all listed."""
    near = nearest_sites(located(typed(spark, data_dir)), stations(spark, data_dir), ties="all")
    return near.select("incident_id", "source", "prec", "division", "distance_km")


def assigned_vs_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per assigned division: incidents, how many have a nearer other station, mean extra km."""
    df = located(_required(typed(spark, data_dir), "incident_id", "weapon_code", "lat", "lon", "area_id"))
    order = [f for c in ("area_id", "weapon_code", "lat", "lon", "reported_at") for f in asc_nulls_last(c)]
    one = keep_first(df.select("incident_id", "area_id", "weapon_code", "lat", "lon", "reported_at"), ["incident_id"], order)
    sites = stations(spark, data_dir)
    rows = nearest_distance(join_assigned(one, sites), sites, name="nearest_km")
    extra = F.greatest(F.col("distance_km") - F.col("nearest_km"), F.lit(0.0))
    return (rows.groupBy("division")
            .agg(F.count(F.lit(1)).alias("incident_count"),
                 F.count_if(F.col("distance_km") > F.col("nearest_km") + TIE_TOLERANCE_KM).alias("farther_count"),
                 F.avg(extra).alias("mean_extra_km")))


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of distances to the assigned station in 1 km bands (10 = 10 km or more), per division."""
    rows = assigned_rows(spark, data_dir)
    band = F.least(F.floor("distance_km"), F.lit(10)).cast("int")
    return rows.groupBy("division", band.alias("band_km")).agg(F.count(F.lit(1)).alias("incident_count"))


def nearest_division_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (id, year) the single nearest row and station; counted per nearest division and year."""
    df = located(_required(typed(spark, data_dir), "incident_id", "reported_at", "lat", "lon"))
    near = nearest_sites(df, stations(spark, data_dir), ties="first").withColumn(
        "year", F.year("reported_at").cast("int"))
    one = keep_first(near.select("incident_id", "year", "distance_km", "prec", "division"),
                     ["incident_id", "year"], [F.col("distance_km"), F.col("prec")])
    return (one.groupBy("division", "year")
            .agg(F.count(F.lit(1)).alias("incident_count"), F.avg("distance_km").alias("average_distance_km")))


def approx_distance_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile km to the assigned station per division.

    `percentile_approx` keeps a mergeable quantile summary per group; with
    accuracy 10,000 the rank error is at most 1/10,000 of the rows.
    """
    rows = assigned_rows(spark, data_dir)
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("division").agg(F.count(F.lit(1)).alias("row_count"), q.alias("_q"))
    return out.select("division", "row_count", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"),
                      F.col("_q")[2].alias("p99_km"))


def weapon_class_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per id (smallest area, then earliest report, then weapon), per division and weapon class."""
    df = _required(typed(spark, data_dir), "incident_id", "area_id")
    order = [f for c in ("area_id", "reported_at", "weapon_code") for f in asc_nulls_last(c)]
    one = keep_first(df.select("incident_id", "area_id", "reported_at", "weapon_code"), ["incident_id"], order)
    j = lookup_join(one, stations(spark, data_dir), F.col("area_id") == F.col("prec"), "inner", "broadcast")
    return (j.groupBy("division", weapon_class(F.col("weapon_code")).alias("weapon_class"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def top_offences_per_division(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most frequent offence codes per assigned division, one row per report id (latest report)."""
    df = _required(typed(spark, data_dir, carry=("crm_cd", "crm_cd_desc")), "area_id", "crm_cd")
    df = df.select("incident_id", "reported_at", "area_id", "crm_cd", "crm_cd_desc")
    one = keep_first(df, ["incident_id"], latest_nulls_last("reported_at") + [F.col("crm_cd")])
    j = lookup_join(one, stations(spark, data_dir), F.col("area_id") == F.col("prec"), "inner", "broadcast")
    counts = (j.groupBy("division", "crm_cd")
              .agg(F.min("crm_cd_desc").alias("crm_cd_desc"), F.count(F.lit(1)).alias("incident_count")))
    ranked = rank_within(counts, ["division"], "incident_count", "offence_rank", n)
    return ranked.select("division", "crm_cd", "crm_cd_desc", "incident_count", F.col("offence_rank").cast("int"))


def incidents_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per precinct and report year, with the station division when there is one."""
    df = _required(typed(spark, data_dir), "reported_at", "area_id")
    counts = df.groupBy("area_id", F.year("reported_at").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    j = lookup_join(counts, stations(spark, data_dir), F.col("area_id") == F.col("prec"), "left", "broadcast")
    return j.select("area_id", "year", "division", "incident_count")


def unassigned_precincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose precinct is null or has no station, per precinct value."""
    df = typed(spark, data_dir)
    missing = lookup_join(df, stations(spark, data_dir), F.col("area_id") == F.col("prec"), "left_anti", "broadcast")
    return missing.groupBy("area_id").agg(F.count(F.lit(1)).alias("incident_count"),
                                          F.count_distinct("incident_id").alias("distinct_ids"))


def area_name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precinct names in incident rows against station division names, ignoring case and spaces."""
    df = _required(typed(spark, data_dir, carry=("area_name",)), "area_id")
    counts = df.groupBy("area_id", "area_name").agg(F.count(F.lit(1)).alias("row_count"))
    j = lookup_join(counts, stations(spark, data_dir), F.col("area_id") == F.col("prec"), "left", "broadcast")
    white = F.lit(" \t\n\x0b\f\r")
    same = F.when(F.col("area_name").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.upper(F.btrim("area_name", white)) == F.upper(F.btrim("division", white)), F.lit(False)))
    return j.select("area_id", "area_name", "row_count", "division", same.alias("matches_ignoring_case"))


_LOC = "lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)"
_ST = "(SELECT prec, division, y AS site_lat, x AS site_lon FROM stations)"

ASSIGNED_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
k AS (SELECT * FROM typed WHERE incident_id IS NOT NULL AND weapon_code IS NOT NULL AND reported_at IS NOT NULL
      AND area_id IS NOT NULL AND {_LOC}),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at, area_id, weapon_code, lat, lon) rn FROM k) WHERE rn = 1
        AND weapon_code BETWEEN 100 AND 199),
j AS (SELECT one.*, s.* FROM one JOIN {_ST} s ON s.prec = one.area_id),
{duck_distance_ctes('j', 'jd', 'lat', 'lon', 'site_lat', 'site_lon')}
SELECT CAST(year(reported_at) AS INTEGER) AS year, count(*) AS incident_count, avg(distance_km) AS average_distance_km
FROM jd GROUP BY 1"""

_ASSIGNED_ONE = f"""k AS (SELECT * FROM typed WHERE incident_id IS NOT NULL AND weapon_code IS NOT NULL AND area_id IS NOT NULL AND {_LOC}),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY area_id, weapon_code, lat, lon,
        reported_at NULLS LAST) rn FROM k) WHERE rn = 1),
j AS (SELECT one.*, s.* FROM one JOIN {_ST} s ON s.prec = one.area_id),
{duck_distance_ctes('j', 'jd', 'lat', 'lon', 'site_lat', 'site_lon')}"""

ASSIGNED_BY_DIVISION_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {_ASSIGNED_ONE}
SELECT division, count(*) AS incident_count, avg(distance_km) AS average_distance_km FROM jd GROUP BY 1"""


def _pairs_sql(where: str) -> str:
    return f"""p0 AS (SELECT t.*, s.prec, s.division, s.site_lat, s.site_lon FROM typed t CROSS JOIN {_ST} s WHERE {where}),
{duck_distance_ctes('p0', 'pairs', 'lat', 'lon', 'site_lat', 'site_lon')}"""


NEAREST_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
{_pairs_sql(f"incident_id IS NOT NULL AND weapon_code BETWEEN 100 AND 199 AND reported_at IS NOT NULL AND {_LOC}")},
per AS (SELECT incident_id, year(reported_at) AS y, min(distance_km) AS d FROM pairs GROUP BY 1, 2)
SELECT CAST(y AS INTEGER) AS year, count(*) AS incident_count, avg(d) AS average_min_distance_km FROM per GROUP BY 1"""

NEAREST_BY_DIVISION_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
{_pairs_sql(f"incident_id IS NOT NULL AND weapon_code IS NOT NULL AND {_LOC}")},
m AS (SELECT incident_id, min(distance_km) AS m FROM pairs GROUP BY 1)
SELECT division, count(*) AS incident_count, avg(distance_km) AS average_distance_km
FROM pairs JOIN m USING (incident_id) WHERE distance_km <= m.m + 1e-9 GROUP BY 1"""

NEAREST_BY_DIVISION_DEDUP_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
one AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY lat, lon, weapon_code) rn
        FROM typed WHERE incident_id IS NOT NULL AND weapon_code IS NOT NULL AND {_LOC}) WHERE rn = 1),
p0 AS (SELECT one.*, s.prec, s.division, s.site_lat, s.site_lon FROM one CROSS JOIN {_ST} s),
{duck_distance_ctes('p0', 'pairs', 'lat', 'lon', 'site_lat', 'site_lon')},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY distance_km, prec) rn FROM pairs) WHERE rn = 1)
SELECT division, count(*) AS incident_count, avg(distance_km) AS average_distance_km FROM b GROUP BY 1"""

_ASSIGNED_ROWS = f"""j AS (SELECT t.*, s.* FROM typed t JOIN {_ST} s ON s.prec = t.area_id WHERE {_LOC}),
{duck_distance_ctes('j', 'jd', 'lat', 'lon', 'site_lat', 'site_lon')}"""

ASSIGNED_STATION_DISTANCE_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {_ASSIGNED_ROWS}
SELECT incident_id, source, area_id, division, distance_km FROM jd"""

NEAREST_STATION_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {_pairs_sql(_LOC)},
m AS (SELECT *, min(distance_km) OVER (PARTITION BY incident_id, source, reported_at, occurred_at, time_hhmm, area_id,
        victim_age, descent_code, premise, weapon_code, lat, lon, dr_no, date_rptd, date_occ, time_occ, area, area_name,
        rpt_dist_no, part_1_2, crm_cd, crm_cd_desc, mocodes, vict_age, vict_sex, vict_descent, premis_cd, premis_desc,
        weapon_used_cd, weapon_desc, status, status_desc, location, cross_street) AS m FROM pairs)
SELECT incident_id, source, prec, division, distance_km FROM m WHERE distance_km <= m + 1e-9"""

ASSIGNED_VS_NEAREST_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {_ASSIGNED_ONE},
p0 AS (SELECT jd.incident_id AS iid, jd.distance_km AS assigned_km, jd.division AS adiv, jd.lat AS plat, jd.lon AS plon,
       s.site_lat, s.site_lon FROM jd CROSS JOIN {_ST} s),
{duck_distance_ctes('p0', 'pairs', 'plat', 'plon', 'site_lat', 'site_lon')},
per AS (SELECT iid, adiv, any_value(assigned_km) AS a, min(distance_km) AS n FROM pairs GROUP BY 1, 2)
SELECT adiv AS division, count(*) AS incident_count, count(*) FILTER (WHERE a > n + 1e-9) AS farther_count,
  avg(greatest(a - n, 0.0)) AS mean_extra_km FROM per GROUP BY 1"""

DISTANCE_BAND_COUNTS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {_ASSIGNED_ROWS}
SELECT division, CAST(least(floor(distance_km), 10) AS INTEGER) AS band_km, count(*) AS incident_count FROM jd GROUP BY 1, 2"""

NEAREST_DIVISION_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
{_pairs_sql(f"incident_id IS NOT NULL AND reported_at IS NOT NULL AND {_LOC}")},
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id, year(reported_at) ORDER BY distance_km, prec) rn
      FROM pairs) WHERE rn = 1)
SELECT division, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS incident_count, avg(distance_km) AS average_distance_km
FROM b GROUP BY 1, 2"""

WEAPON_CLASS_BY_DIVISION_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY area_id, reported_at NULLS LAST,
        weapon_code NULLS LAST) rn FROM typed WHERE incident_id IS NOT NULL AND area_id IS NOT NULL) WHERE rn = 1)
SELECT s.division, CASE WHEN weapon_code IS NULL THEN 'no_weapon' WHEN weapon_code BETWEEN 100 AND 199 THEN 'firearm'
  ELSE 'other' END AS weapon_class, count(*) AS incident_count
FROM one JOIN stations s ON s.prec = one.area_id GROUP BY 1, 2"""

TOP_OFFENCES_PER_DIVISION_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC NULLS LAST, crm_cd,
        source NULLS LAST, occurred_at NULLS LAST, time_hhmm NULLS LAST, area_id NULLS LAST, victim_age NULLS LAST,
        descent_code NULLS LAST, premise NULLS LAST, weapon_code NULLS LAST, lat NULLS LAST, lon NULLS LAST,
        crm_cd_desc NULLS LAST) rn
        FROM typed WHERE area_id IS NOT NULL AND crm_cd IS NOT NULL) WHERE rn = 1),
c AS (SELECT s.division, crm_cd, min(crm_cd_desc) AS crm_cd_desc, count(*) AS incident_count
      FROM one JOIN stations s ON s.prec = one.area_id GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY division ORDER BY incident_count DESC) AS INTEGER) AS offence_rank FROM c)
SELECT division, crm_cd, crm_cd_desc, incident_count, offence_rank FROM r WHERE offence_rank <= 3"""

INCIDENTS_BY_AREA_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT area_id, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS incident_count FROM typed
      WHERE reported_at IS NOT NULL AND area_id IS NOT NULL GROUP BY 1, 2)
SELECT c.area_id, c.year, s.division, c.incident_count FROM c LEFT JOIN stations s ON s.prec = c.area_id"""

UNASSIGNED_PRECINCTS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT area_id, count(*) AS incident_count, count(DISTINCT incident_id) AS distinct_ids FROM typed
WHERE area_id IS NULL OR area_id NOT IN (SELECT prec FROM stations) GROUP BY 1"""

AREA_NAME_CONSISTENCY_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT area_id, area_name, count(*) AS row_count FROM typed WHERE area_id IS NOT NULL GROUP BY 1, 2)
SELECT c.area_id, c.area_name, c.row_count, s.division,
  CASE WHEN c.area_name IS NULL THEN NULL ELSE coalesce(upper(trim(c.area_name)) = upper(trim(s.division)), false) END
    AS matches_ignoring_case
FROM c LEFT JOIN stations s ON s.prec = c.area_id"""
