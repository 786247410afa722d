"""Time-of-day reports over the occurrence time (HHMM)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.labels import daypart, is_firearm
from blotter.operators.dedup import asc_nulls_last, keep_first
from blotter.plans.common import TYPED_INCIDENTS_SQL, typed

STREET = "STREET"


def daypart_counts(df: DataFrame, premise: str | None = STREET, require_id: bool = True,
                   fallback: str | None = None) -> DataFrame:
    """Rows per part of the day, optionally for one exact premise text.

    Unmatched HHMM values keep their decimal text, or all share `fallback`.
    """
    cond = F.col("time_hhmm").isNotNull()
    if premise is not None:
        cond &= F.col("premise") == premise
    if require_id:
        cond &= F.col("incident_id").isNotNull()
    label = daypart(F.col("time_hhmm"), None if fallback is None else F.lit(fallback))
    return (df.where(cond).groupBy(label.alias("time_period"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def street_dayparts(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Street incidents per part of the day of occurrence, most first."""
    return daypart_counts(typed(spark, data_dir, incidents=incidents)).orderBy(F.desc("incident_count"), "time_period")


def street_dayparts_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street daypart counts where unmatched times share the label 'None' and null ids are kept."""
    return (daypart_counts(typed(spark, data_dir), require_id=False, fallback="None")
            .orderBy(F.desc("incident_count"), "time_period"))


def incident_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed row labelled with its part of the day (null time gives null)."""
    df = typed(spark, data_dir)
    return df.select("incident_id", "source", "time_hhmm", daypart(F.col("time_hhmm")).alias("time_period"))


def dayparts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per precinct and part of the day, with the share of the precinct's rows."""
    df = typed(spark, data_dir).where(F.col("area_id").isNotNull() & F.col("time_hhmm").isNotNull())
    counts = (df.groupBy("area_id", daypart(F.col("time_hhmm")).alias("time_period"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    total = F.sum("incident_count").over(Window.partitionBy("area_id"))
    return counts.withColumn("share", F.col("incident_count") / total)


def firearm_dayparts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firearm incidents, one per id (earliest report, then earliest time), per year and part of the day."""
    df = typed(spark, data_dir).where(
        F.col("incident_id").isNotNull() & F.col("reported_at").isNotNull() & F.col("time_hhmm").isNotNull()
        & is_firearm(F.col("weapon_code")))
    one = keep_first(df.select("incident_id", "reported_at", "time_hhmm"), ["incident_id"], asc_nulls_last("reported_at") + asc_nulls_last("time_hhmm"))
    return (one.groupBy(F.year("reported_at").cast("int").alias("year"),
                        daypart(F.col("time_hhmm")).alias("time_period"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


_LABEL = """CASE WHEN time_hhmm IS NULL THEN NULL
  WHEN time_hhmm BETWEEN 500 AND 1159 THEN 'Morning' WHEN time_hhmm BETWEEN 1200 AND 1659 THEN 'Afternoon'
  WHEN time_hhmm BETWEEN 1700 AND 2059 THEN 'Evening' WHEN time_hhmm >= 2100 OR time_hhmm <= 459 THEN 'Night'
  ELSE @FALLBACK END"""
DAYPART_LABEL_SQL = _LABEL.replace("@FALLBACK", "CAST(time_hhmm AS VARCHAR)")

STREET_DAYPARTS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT {DAYPART_LABEL_SQL} AS time_period, count(*) AS incident_count FROM typed
WHERE premise = 'STREET' AND incident_id IS NOT NULL AND time_hhmm IS NOT NULL GROUP BY 1"""

STREET_DAYPARTS_FALLBACK_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT {_LABEL.replace("@FALLBACK", "'None'")} AS time_period, count(*) AS incident_count FROM typed
WHERE premise = 'STREET' AND time_hhmm IS NOT NULL GROUP BY 1"""

INCIDENT_DAYPARTS_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT incident_id, source, time_hhmm, {DAYPART_LABEL_SQL} AS time_period FROM typed"""

DAYPARTS_BY_AREA_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT area_id, {DAYPART_LABEL_SQL} AS time_period, count(*) AS incident_count FROM typed
      WHERE area_id IS NOT NULL AND time_hhmm IS NOT NULL GROUP BY 1, 2)
SELECT area_id, time_period, incident_count, incident_count / sum(incident_count) OVER (PARTITION BY area_id) AS share FROM c"""

FIREARM_DAYPARTS_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
f AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at, time_hhmm) AS rn FROM typed
      WHERE incident_id IS NOT NULL AND reported_at IS NOT NULL AND time_hhmm IS NOT NULL AND weapon_code BETWEEN 100 AND 199)
SELECT CAST(year(reported_at) AS INTEGER) AS year, {DAYPART_LABEL_SQL} AS time_period, count(*) AS incident_count
FROM f WHERE rn = 1 GROUP BY 1, 2"""
