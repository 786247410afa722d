"""Postal-code and income reports: point-to-ZIP lookup, income extremes, descent labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.labels import age_band, descent_label
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import extremes
from blotter.plans.common import (INCOME_TYPED_SQL, TYPED_INCIDENTS_SQL, ZIP_LOOKUP_SQL, incomes, located, typed,
                                  zip_lookup)
from blotter.sources.lookups import income_per_zip
from blotter.sources.tables import read_income
from blotter.sources.typed import typed_incidents


def geocode_zip_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One postal code per numeric coordinate pair, with the number of distinct codes seen."""
    return zip_lookup(spark, data_dir)


def income_typed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postal-code incomes parsed to whole dollars."""
    return incomes(spark, data_dir)


def income_extremes(income: DataFrame, k: int = 3) -> DataFrame:
    """The k highest and k lowest non-null incomes, ties to the smaller code, with a `side`."""
    return extremes(income, "median_income", k, ["zip_code"]).select("side", "zip_code", "median_income")


def income_extreme_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three highest- and three lowest-income postal codes as one table."""
    return income_extremes(incomes(spark, data_dir))


def descent_in_zips(incidents: DataFrame, lookup: DataFrame, chosen_zips: DataFrame, strategy: str = "auto",
                    by_year: bool = False) -> DataFrame:
    """Descent label counts of incidents whose point's postal code is in `chosen_zips`.

    The point lookup is first cut down to the chosen codes (a semi-join against
    a handful of codes), so the join with the incident table meets only the
    points that matter. `strategy` picks the physical join for both joins.
    """
    points = lookup_join(lookup, chosen_zips.select(F.col("zip_code").alias("zip")).distinct(), "zip",
                         "left_semi", strategy)
    hits = lookup_join(incidents, points.select("lat", "lon"), ["lat", "lon"], "inner", strategy)
    keys = ([F.year("reported_at").cast("int").alias("year")] if by_year else [])
    return (hits.groupBy(*keys, descent_label(F.col("descent_code")).alias("descent"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def descent_by_income_extremes(spark: SparkSession, data_dir: str, year: int = 2015, k: int = 3,
                               strategy: str = "auto", incidents: DataFrame | None = None) -> DataFrame:
    """Descent of one year's older-extract incidents located in the k richest and k poorest ZIPs.

    From a stored typed table (`incidents`), only the partition of that report year is read.
    """
    if incidents is None:
        inc = typed_incidents(spark, data_dir, extracts={"crimes_early": "early"}).where(F.year("reported_at") == year)
    else:
        inc = incidents.where((F.col("report_year") == year) & (F.col("source") == "early"))
    inc = inc.where(F.col("descent_code").isNotNull())
    chosen = income_extremes(incomes(spark, data_dir), k)
    out = descent_in_zips(inc, zip_lookup(spark, data_dir), chosen, strategy)
    return out.orderBy(F.desc("incident_count"), "descent")


def descent_by_income_extremes_by_year(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The same descent counts for every report year and both extracts, one fixed ZIP set."""
    inc = typed(spark, data_dir).where(F.col("reported_at").isNotNull() & F.col("descent_code").isNotNull())
    chosen = income_extremes(incomes(spark, data_dir), k)
    return descent_in_zips(inc, zip_lookup(spark, data_dir), chosen, by_year=True).select(
        "year", "descent", "incident_count")


def with_zip(df: DataFrame, lookup: DataFrame, income_by_zip: DataFrame) -> DataFrame:
    """Attach `zip` (inner match on numeric lat/lon) and the zip's `median_income` (left)."""
    hits = df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).join(
        lookup.select("lat", "lon", "zip"), ["lat", "lon"], "inner")
    inc = income_by_zip.select(F.col("zip_code").alias("zip"), "median_income")
    return hits.join(inc, "zip", "left")


def incident_zip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_zip(typed(spark, data_dir), zip_lookup(spark, data_dir), income_per_zip(read_income(spark, data_dir)))


def incident_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located incident row with its postal code and that code's income."""
    return incident_zip_rows(spark, data_dir).select("incident_id", "source", "lat", "lon", "zip", "median_income")


def zip_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per postal code and report year, with the code's income."""
    df = incident_zip_rows(spark, data_dir).where(F.col("reported_at").isNotNull())
    return (df.groupBy("zip", F.year("reported_at").cast("int").alias("year"))
            .agg(F.max("median_income").alias("median_income"), F.count(F.lit(1)).alias("incident_count")))


def income_deciles(income: DataFrame) -> DataFrame:
    """Decile 1-10 of each postal code by ascending income (ties by code).

    The postal-code table is a bounded lookup (hundreds to a few thousand
    codes), so the single ordered window over it is cheap.
    """
    per_zip = income.groupBy("zip_code").agg(F.max("median_income").alias("median_income")).where(
        F.col("median_income").isNotNull())
    w = Window.orderBy("median_income", "zip_code")
    return (per_zip.withColumn("_i", F.row_number().over(w) - 1)
            .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy()))
            .withColumn("decile", (F.floor(F.col("_i") * 10 / F.col("_n")) + 1).cast("int"))
            .drop("_i", "_n"))


def income_decile_incidents(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Incidents of one year grouped by the income decile of their postal code."""
    deciles = income_deciles(incomes(spark, data_dir))
    zips = deciles.groupBy("decile").agg(F.count(F.lit(1)).alias("zips"), F.min("median_income").alias("min_income"),
                                         F.max("median_income").alias("max_income"))
    inc = incident_zip_rows(spark, data_dir).where(F.year("reported_at") == year)
    counts = (inc.join(deciles.select(F.col("zip_code").alias("zip"), "decile"), "zip")
              .groupBy("decile").agg(F.count(F.lit(1)).alias("incident_count")))
    return (zips.join(counts, "decile", "left")
            .select("decile", "zips", "min_income", "max_income",
                    F.coalesce("incident_count", F.lit(0)).cast("bigint").alias("incident_count")))


def geocode_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located rows per extract and year, and how many find a postal code."""
    df = located(typed(spark, data_dir).where(F.col("reported_at").isNotNull()))
    pts = zip_lookup(spark, data_dir).select("lat", "lon", F.lit(True).alias("_hit"))
    j = df.join(pts, ["lat", "lon"], "left")
    out = (j.groupBy("source", F.year("reported_at").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("located_rows"), F.count("_hit").alias("matched_rows")))
    return out.withColumn("matched_share", F.col("matched_rows") / F.col("located_rows"))


def zips_without_incidents(spark: SparkSession, data_dir: str, year: int = 2015) -> DataFrame:
    """Income ZIPs without incidents in a year, and geocoded ZIPs missing from the income table."""
    income_zips = read_income(spark, data_dir).select(F.col("zip_code").alias("zip")).where(F.col("zip").isNotNull()).distinct()
    seen = incident_zip_rows(spark, data_dir).where(F.year("reported_at") == year).select("zip").distinct()
    geo = zip_lookup(spark, data_dir).select("zip").distinct()
    a = income_zips.join(seen, "zip", "left_anti").withColumn("kind", F.lit("no_incidents"))
    b = geo.join(income_zips, "zip", "left_anti").withColumn("kind", F.lit("no_income"))
    return a.unionByName(b)


def incident_descent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with a descent code and its readable label."""
    df = typed(spark, data_dir).where(F.col("descent_code").isNotNull())
    return df.select("incident_id", "source", "descent_code", descent_label(F.col("descent_code")).alias("descent"))


def age_bands_by_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Victim age bands per descent label, for rows that record a person (age 1-110)."""
    df = typed(spark, data_dir).where(F.col("descent_code").isNotNull() & F.col("victim_age").between(1, 110))
    return (df.groupBy(descent_label(F.col("descent_code")).alias("descent"), age_band(F.col("victim_age")).alias("age_band"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


DESCENT_LABEL_SQL = """CASE WHEN descent_code IS NULL THEN NULL ELSE coalesce(CASE descent_code
  WHEN 'A' THEN 'Other Asian' WHEN 'B' THEN 'Black' WHEN 'C' THEN 'Chinese' WHEN 'D' THEN 'Cambodian'
  WHEN 'F' THEN 'Filipino' WHEN 'G' THEN 'Guamanian' WHEN 'H' THEN 'Hispanic/Latin/Mexican'
  WHEN 'I' THEN 'American Indian/Alaskan Native' WHEN 'J' THEN 'Japanese' WHEN 'K' THEN 'Korean'
  WHEN 'L' THEN 'Laotian' WHEN 'O' THEN 'Other' WHEN 'P' THEN 'Pacific Islander' WHEN 'S' THEN 'Samoan'
  WHEN 'U' THEN 'Hawaiian' WHEN 'V' THEN 'Vietnamese' WHEN 'W' THEN 'White' WHEN 'X' THEN 'Unknown'
  WHEN 'Z' THEN 'Asian Indian' END, 'Unknown') END"""

_EXTREMES = f"""{INCOME_TYPED_SQL},
nn AS (SELECT * FROM income_typed WHERE median_income IS NOT NULL),
ext AS (
  (SELECT 'top' AS side, zip_code, median_income FROM nn ORDER BY median_income DESC, zip_code LIMIT 3)
  UNION ALL
  (SELECT 'bottom' AS side, zip_code, median_income FROM nn ORDER BY median_income ASC, zip_code LIMIT 3))"""

GEOCODE_ZIP_LOOKUP_SQL = f"WITH {ZIP_LOOKUP_SQL} SELECT lat, lon, zip, zip_count FROM zip_lookup"
INCOME_TYPED_SQL_REPORT = f"WITH {INCOME_TYPED_SQL} SELECT zip_code, median_income FROM income_typed"
INCOME_EXTREME_ZIPS_SQL = f"WITH {_EXTREMES} SELECT side, zip_code, median_income FROM ext"

DESCENT_BY_INCOME_EXTREMES_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {ZIP_LOOKUP_SQL}, {_EXTREMES}
SELECT {DESCENT_LABEL_SQL} AS descent, count(*) AS incident_count
FROM typed JOIN zip_lookup z ON z.lat = typed.lat AND z.lon = typed.lon
WHERE source = 'early' AND year(reported_at) = 2015 AND descent_code IS NOT NULL
  AND z.zip IN (SELECT zip_code FROM ext)
GROUP BY 1"""

DESCENT_BY_INCOME_EXTREMES_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {ZIP_LOOKUP_SQL}, {_EXTREMES}
SELECT CAST(year(reported_at) AS INTEGER) AS year, {DESCENT_LABEL_SQL} AS descent, count(*) AS incident_count
FROM typed JOIN zip_lookup z ON z.lat = typed.lat AND z.lon = typed.lon
WHERE reported_at IS NOT NULL AND descent_code IS NOT NULL AND z.zip IN (SELECT zip_code FROM ext)
GROUP BY 1, 2"""

_INCIDENT_ZIP = f"""{TYPED_INCIDENTS_SQL}, {ZIP_LOOKUP_SQL}, {INCOME_TYPED_SQL},
iz AS (SELECT zip_code, max(median_income) AS median_income FROM income_typed GROUP BY 1),
incident_zip AS (SELECT typed.*, z.zip, iz.median_income FROM typed
  JOIN zip_lookup z ON z.lat = typed.lat AND z.lon = typed.lon LEFT JOIN iz ON iz.zip_code = z.zip)"""

INCIDENT_ZIP_SQL = f"WITH {_INCIDENT_ZIP} SELECT incident_id, source, lat, lon, zip, median_income FROM incident_zip"

ZIP_INCIDENT_COUNTS_SQL = f"""WITH {_INCIDENT_ZIP}
SELECT zip, CAST(year(reported_at) AS INTEGER) AS year, max(median_income) AS median_income, count(*) AS incident_count
FROM incident_zip WHERE reported_at IS NOT NULL GROUP BY 1, 2"""

INCOME_DECILE_INCIDENTS_SQL = f"""WITH {_INCIDENT_ZIP},
pz AS (SELECT zip_code, max(median_income) AS inc FROM income_typed GROUP BY 1 HAVING max(median_income) IS NOT NULL),
dz AS (SELECT zip_code, inc, CAST(floor(10 * (row_number() OVER (ORDER BY inc, zip_code) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS decile FROM pz),
zs AS (SELECT decile, count(*) AS zips, min(inc) AS min_income, max(inc) AS max_income FROM dz GROUP BY 1),
ic AS (SELECT dz.decile, count(*) AS n FROM incident_zip JOIN dz ON dz.zip_code = incident_zip.zip
       WHERE year(reported_at) = 2015 GROUP BY 1)
SELECT zs.decile, zs.zips, zs.min_income, zs.max_income, CAST(coalesce(ic.n, 0) AS BIGINT) AS incident_count
FROM zs LEFT JOIN ic ON ic.decile = zs.decile"""

GEOCODE_COVERAGE_SQL = f"""WITH {TYPED_INCIDENTS_SQL}, {ZIP_LOOKUP_SQL}
SELECT source, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS located_rows, count(z.zip) AS matched_rows,
  count(z.zip) / count(*) AS matched_share
FROM typed LEFT JOIN zip_lookup z ON z.lat = typed.lat AND z.lon = typed.lon
WHERE reported_at IS NOT NULL AND typed.lat IS NOT NULL AND typed.lon IS NOT NULL AND NOT (typed.lat = 0 AND typed.lon = 0)
GROUP BY 1, 2"""

ZIPS_WITHOUT_INCIDENTS_SQL = f"""WITH {_INCIDENT_ZIP},
a AS (SELECT DISTINCT zip_code AS zip FROM income_2015 WHERE zip_code IS NOT NULL),
b AS (SELECT DISTINCT zip FROM incident_zip WHERE year(reported_at) = 2015),
c AS (SELECT DISTINCT zip FROM zip_lookup)
SELECT zip, 'no_incidents' AS kind FROM a WHERE zip NOT IN (SELECT zip FROM b)
UNION ALL
SELECT zip, 'no_income' AS kind FROM c WHERE zip NOT IN (SELECT zip FROM a)"""

INCIDENT_DESCENT_LABELS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT incident_id, source, descent_code, {DESCENT_LABEL_SQL} AS descent FROM typed WHERE descent_code IS NOT NULL"""

AGE_BANDS_BY_DESCENT_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT {DESCENT_LABEL_SQL} AS descent,
  CASE WHEN victim_age <= 17 THEN '1-17' WHEN victim_age <= 29 THEN '18-29' WHEN victim_age <= 44 THEN '30-44'
       WHEN victim_age <= 64 THEN '45-64' ELSE '65+' END AS age_band, count(*) AS incident_count
FROM typed WHERE descent_code IS NOT NULL AND victim_age BETWEEN 1 AND 110 GROUP BY 1, 2"""
