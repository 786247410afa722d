"""Profiles of premises, locations, map cells and weapons; sketches and samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.labels import is_firearm, weapon_class
from blotter.operators.dedup import asc_nulls_last, keep_first
from blotter.operators.ranking import rank_within
from blotter.plans.common import TYPED_INCIDENTS_SQL, located, typed
from blotter.sources.tables import EXTRACTS, RAW_INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA, table_path
from blotter.sources.typed import TYPED_COLUMNS, type_incidents


def top_premises_per_area(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most frequent premise texts per precinct (exact text), ties kept."""
    df = typed(spark, data_dir).where(F.col("area_id").isNotNull() & F.col("premise").isNotNull())
    counts = df.groupBy("area_id", "premise").agg(F.count(F.lit(1)).alias("incident_count"))
    out = rank_within(counts, ["area_id"], "incident_count", "premise_rank", n)
    return out.withColumn("premise_rank", F.col("premise_rank").cast("int"))


def victim_age_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and lower-median victim age (1-110) per premise, with rows of age 0 counted aside.

    The median is a discrete percentile whose buffer holds one counter per
    distinct age, so a very common premise needs no more memory than a rare one.
    """
    df = typed(spark, data_dir).where(F.col("premise").isNotNull())
    age = F.col("victim_age")
    valid = age.between(1, 110)
    out = df.groupBy("premise").agg(
        F.count_if(valid).alias("row_count"),
        F.avg(F.when(valid, age)).alias("mean_age"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY CASE WHEN victim_age BETWEEN 1 AND 110 "
               "THEN victim_age END)").alias("median_age"),
        F.count_if(age == 0).alias("zero_age_rows"),
    )
    return out.where(F.col("row_count") > 0).withColumn("median_age", F.col("median_age").cast("int"))


def premise_weapon_crosstab(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Weapon-class counts (firearm, other, no_weapon) for the n most common premises."""
    df = typed(spark, data_dir).where(F.col("premise").isNotNull())
    classes = df.withColumn("weapon_class", weapon_class(F.col("weapon_code")))
    per = (classes.groupBy("premise").pivot("weapon_class", ["firearm", "other", "no_weapon"])
           .agg(F.count(F.lit(1))).na.fill(0, ["firearm", "other", "no_weapon"]))
    per = per.withColumn("total", F.col("firearm") + F.col("other") + F.col("no_weapon"))
    return per.orderBy(F.desc("total"), "premise").limit(n)


def firearm_share_by_area_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incidents (one per id) involving a firearm, per precinct and report year."""
    df = typed(spark, data_dir).where(
        F.col("incident_id").isNotNull() & F.col("area_id").isNotNull() & F.col("reported_at").isNotNull())
    order = [F.col("reported_at"), F.col("area_id")] + asc_nulls_last("weapon_code")
    one = keep_first(df.select("incident_id", "reported_at", "area_id", "weapon_code"), ["incident_id"], order)
    out = (one.groupBy("area_id", F.year("reported_at").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("incidents"),
                F.count_if(is_firearm(F.col("weapon_code"))).alias("firearm_incidents")))
    return out.withColumn("firearm_share", F.col("firearm_incidents") / F.col("incidents"))


def top_locations_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n coordinate points with most incidents per report year, with a cleaned address text."""
    df = located(typed(spark, data_dir, carry=("location",)).where(F.col("reported_at").isNotNull()))
    clean = F.trim(F.regexp_replace("location", r"\s+", " "))
    counts = (df.groupBy(F.year("reported_at").cast("int").alias("year"), "lat", "lon")
              .agg(F.min(clean).alias("location"), F.count(F.lit(1)).alias("incident_count")))
    out = rank_within(counts, ["year"], "incident_count", "location_rank", n)
    return out.select("year", "lat", "lon", "location", "incident_count", F.col("location_rank").cast("int"))


def hotspot_grid_cells(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n map cells of 0.01 degree with most incidents, with each cell's dominant precinct."""
    df = located(typed(spark, data_dir))
    cells = df.select(F.floor(F.round(F.col("lat") * 10000) / 100).cast("int").alias("cell_lat"),
                      F.floor(F.round(F.col("lon") * 10000) / 100).cast("int").alias("cell_lon"), "area_id")
    per_area = cells.groupBy("cell_lat", "cell_lon", "area_id").agg(F.count(F.lit(1)).alias("n"))
    top_area = F.min(F.when(F.col("area_id").isNotNull(), F.struct(F.negative("n").alias("k"), F.col("area_id").alias("a"))))
    per_cell = per_area.groupBy("cell_lat", "cell_lon").agg(F.sum("n").cast("bigint").alias("incident_count"),
                                                            top_area.alias("_t"))
    top = per_cell.orderBy(F.desc("incident_count"), "cell_lat", "cell_lon").limit(n)
    w = Window.orderBy(F.desc("incident_count"), "cell_lat", "cell_lon")
    return top.select("cell_lat", "cell_lon", "incident_count", F.col("_t.a").alias("top_area"),
                      F.row_number().over(w).cast("int").alias("cell_rank"))


def approx_frequent_premises(spark: SparkSession, data_dir: str, support: float = 0.01,
                             tracked: int = 100_000) -> DataFrame:
    """Premises holding at least `support` of the rows, with approximate counts, in one bounded-memory pass.

    Spark's frequent-item sketch keeps at most `tracked` counters, so an estimate is off by less than 5 in
    `tracked` of the rows; the threshold is lowered by as much, and so misses no premise at the support.
    """
    df = typed(spark, data_dir).where(F.col("premise").isNotNull())
    found = df.agg(F.expr(f"approx_top_k(premise, {int(2 / support)}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    threshold = F.col("n") * (support - 5 / tracked)
    return (found.select("n", F.inline("top")).where(F.col("count") >= threshold)
            .select(F.col("item").alias("premise"), F.col("count").alias("approx_count")))


def stratified_sample_by_area(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A reproducible Bernoulli sample of typed rows, each kept with `fraction`, inside every precinct.

    A row is drawn by a hash of the seed, its extract, its file and its position there, so neither the split of
    files into tasks nor other rows matter, and only drawn rows are typed. Nothing is shuffled.
    """
    def drawn(source: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(source), "_metadata.file_name", "_metadata.row_index"), F.lit(2 ** 32))

    frames = [spark.read.schema(RAW_INCIDENT_SCHEMA).parquet(table_path(data_dir, table))
              .where(drawn(source) < int(fraction * 2 ** 32)).select(F.lit(source).alias("source"), *RAW_INCIDENT_COLUMNS)
              for table, source in EXTRACTS.items()]
    sample = type_incidents(reduce(DataFrame.unionByName, frames))
    return sample.where(F.col("area_id").isNotNull()).select(*TYPED_COLUMNS)


TOP_PREMISES_PER_AREA_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT area_id, premise, count(*) AS incident_count FROM typed WHERE area_id IS NOT NULL AND premise IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY area_id ORDER BY incident_count DESC) AS INTEGER) AS premise_rank FROM c)
SELECT * FROM r WHERE premise_rank <= 3"""

VICTIM_AGE_BY_PREMISE_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT premise, count(*) FILTER (WHERE victim_age BETWEEN 1 AND 110) AS row_count,
  avg(victim_age) FILTER (WHERE victim_age BETWEEN 1 AND 110) AS mean_age,
  CAST(quantile_disc(victim_age, 0.5) FILTER (WHERE victim_age BETWEEN 1 AND 110) AS INTEGER) AS median_age,
  count(*) FILTER (WHERE victim_age = 0) AS zero_age_rows
FROM typed WHERE premise IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE victim_age BETWEEN 1 AND 110) > 0"""

PREMISE_WEAPON_CROSSTAB_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT premise, count(*) FILTER (WHERE weapon_code BETWEEN 100 AND 199) AS firearm,
  count(*) FILTER (WHERE weapon_code IS NOT NULL AND NOT weapon_code BETWEEN 100 AND 199) AS other,
  count(*) FILTER (WHERE weapon_code IS NULL) AS no_weapon, count(*) AS total
FROM typed WHERE premise IS NOT NULL GROUP BY 1 ORDER BY total DESC, premise LIMIT 10"""

FIREARM_SHARE_BY_AREA_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at, area_id, weapon_code NULLS LAST) rn
        FROM typed WHERE incident_id IS NOT NULL AND area_id IS NOT NULL AND reported_at IS NOT NULL) WHERE rn = 1)
SELECT area_id, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS incidents,
  count(*) FILTER (WHERE weapon_code BETWEEN 100 AND 199) AS firearm_incidents,
  count(*) FILTER (WHERE weapon_code BETWEEN 100 AND 199) / count(*) AS firearm_share
FROM one GROUP BY 1, 2"""

TOP_LOCATIONS_PER_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT CAST(year(reported_at) AS INTEGER) AS year, lat, lon,
        min(trim(regexp_replace(location, '\\s+', ' ', 'g'))) AS location, count(*) AS incident_count
      FROM typed WHERE reported_at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
      GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS INTEGER) AS location_rank FROM c)
SELECT * FROM r WHERE location_rank <= 10"""

HOTSPOT_GRID_CELLS_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
k AS (SELECT CAST(floor(round(lat * 10000) / 100) AS INTEGER) AS cell_lat, CAST(floor(round(lon * 10000) / 100) AS INTEGER) AS cell_lon,
        area_id FROM typed WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)),
a AS (SELECT cell_lat, cell_lon, area_id, count(*) AS n FROM k WHERE area_id IS NOT NULL GROUP BY 1, 2, 3),
ta AS (SELECT cell_lat, cell_lon, arg_min(area_id, [-n, area_id]) AS top_area FROM a GROUP BY 1, 2),
c AS (SELECT cell_lat, cell_lon, count(*) AS incident_count FROM k GROUP BY 1, 2),
r AS (SELECT c.*, ta.top_area, CAST(row_number() OVER (ORDER BY incident_count DESC, c.cell_lat, c.cell_lon) AS INTEGER) AS cell_rank
      FROM c LEFT JOIN ta USING (cell_lat, cell_lon))
SELECT cell_lat, cell_lon, incident_count, top_area, cell_rank FROM r WHERE cell_rank <= 20"""
