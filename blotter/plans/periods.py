"""Period reports: busiest months, monthly series, year-over-year, delays, weekday/hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.operators.ranking import rank_within
from blotter.plans.common import TYPED_INCIDENTS_SQL, typed


def month_counts(df: DataFrame, ts: str = "reported_at") -> DataFrame:
    """Rows per (year, month) of `ts`; rows with a null `ts` are left out."""
    return (df.where(F.col(ts).isNotNull())
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def ranked_months(df: DataFrame, ts: str = "reported_at", n: int | None = 3, distinct: bool = False) -> DataFrame:
    """Months ranked by row count within their year (rank with gaps), ties kept, rank <= n.

    With `distinct`, each (incident_id, calendar date of `ts`) pair counts once.
    """
    if distinct:
        df = (df.where(F.col(ts).isNotNull())
              .select("incident_id", F.to_date(ts).alias("_d")).distinct()
              .withColumnRenamed("_d", ts))
    ranked = rank_within(month_counts(df, ts), ["year"], "incident_count", "month_rank", n)
    return ranked.select(F.col("year").cast("int"), F.col("month").cast("int"), "incident_count",
                         F.col("month_rank").cast("int"))


def top_months(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Three busiest report months of each year, repeated rows counted, ties kept."""
    return ranked_months(typed(spark, data_dir, incidents=incidents), n=3)


def top_months_distinct(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Three busiest report months per year counting distinct (id, report date) pairs."""
    return ranked_months(typed(spark, data_dir, incidents=incidents), n=3, distinct=True)


def monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report month ranked within its year, no cut."""
    return ranked_months(typed(spark, data_dir), n=None)


def top_months_by_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three busiest months per year by occurrence date, ties kept."""
    return ranked_months(typed(spark, data_dir), ts="occurred_at", n=3)


def monthly_series_by_area(df: DataFrame) -> DataFrame:
    """Monthly counts per precinct over the whole report-month range, zero-filled.

    Rows are read and counted once. The range of months comes from a window over one
    row per precinct, each with its counts by month.
    """
    kept = df.where(F.col("reported_at").isNotNull() & F.col("area_id").isNotNull())
    counts = (kept.groupBy("area_id", F.trunc(F.to_date("reported_at"), "month").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    months = counts.groupBy("area_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month_start", "incident_count"))).alias("by_month"),
        F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    everywhere = Window.partitionBy(F.lit(0))
    span = months.select("area_id", "by_month", F.sequence(
        F.min("lo").over(everywhere), F.max("hi").over(everywhere), F.expr("INTERVAL 1 MONTH")).alias("span"))
    grid = span.select("area_id", "by_month", F.explode("span").alias("month_start"))
    return grid.select("area_id", "month_start", F.coalesce(
        F.try_element_at("by_month", "month_start"), F.lit(0)).cast("bigint").alias("incident_count"))


def monthly_counts_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incident series per precinct, months without incidents as zero."""
    return monthly_series_by_area(typed(spark, data_dir))


def rolling_12_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month totals per precinct, month by month."""
    series = monthly_series_by_area(typed(spark, data_dir))
    w = Window.partitionBy("area_id").orderBy("month_start").rowsBetween(-11, 0)
    return series.select(
        "area_id", "month_start", "incident_count",
        F.sum("incident_count").over(w).cast("bigint").alias("trailing_12"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def year_over_year_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly counts per precinct with the previous year's count and percent change."""
    df = typed(spark, data_dir).where(F.col("reported_at").isNotNull() & F.col("area_id").isNotNull())
    counts = df.groupBy("area_id", F.year("reported_at").alias("year")).agg(F.count(F.lit(1)).alias("incident_count"))
    last_year = Window.partitionBy("area_id").orderBy("year").rangeBetween(-1, -1)
    out = counts.withColumn("previous_count", F.first("incident_count").over(last_year))
    return out.select(
        "area_id", F.col("year").cast("int"), "incident_count", "previous_count",
        (F.lit(100.0) * (F.col("incident_count") - F.col("previous_count")) / F.col("previous_count")).alias("change_pct"),
    )


def area_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by (year, month, precinct) with year-month, year-precinct, year and grand-total subtotals.

    One grouping-sets aggregate: a single scan and a single shuffle for all
    five levels, with map-side partial counts.
    """
    df = typed(spark, data_dir).where(F.col("reported_at").isNotNull() & F.col("area_id").isNotNull())
    df = df.select(F.year("reported_at").alias("year"), F.month("reported_at").alias("month"), "area_id")
    return _grouping_sets_rollup(df)


def _grouping_sets_rollup(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    return spark.sql(
        """
        SELECT CASE grouping_id(year, month, area_id)
                 WHEN 0 THEN 'year_month_area' WHEN 1 THEN 'year_month'
                 WHEN 2 THEN 'year_area' WHEN 3 THEN 'year' ELSE 'total' END AS level,
               CAST(year AS INT) AS year, CAST(month AS INT) AS month, area_id,
               count(*) AS incident_count
        FROM {t}
        GROUP BY GROUPING SETS ((year, month, area_id), (year, month), (year, area_id), (year), ())
        """,
        t=df,
    )


def delay_days(df: DataFrame) -> DataFrame:
    return df.withColumn("delay_days", F.datediff(F.to_date("reported_at"), F.to_date("occurred_at")))


def report_delay_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean report delay and counts of late and negative delays per report year."""
    df = delay_days(typed(spark, data_dir).where(F.col("reported_at").isNotNull() & F.col("occurred_at").isNotNull()))
    d = F.col("delay_days")
    return (df.groupBy(F.year("reported_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.avg(d).alias("mean_delay_days"),
                 F.count_if(d > 30).alias("late_30"), F.count_if(d > 365).alias("late_365"),
                 F.count_if(d < 0).alias("negative_delay")))


def late_reports_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows reported more than thirty days after occurrence, per precinct and year."""
    df = typed(spark, data_dir).where(
        F.col("area_id").isNotNull() & F.col("reported_at").isNotNull() & F.col("occurred_at").isNotNull())
    df = delay_days(df)
    out = (df.groupBy("area_id", F.year("reported_at").cast("int").alias("year"))
           .agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("delay_days") > 30).alias("late_rows")))
    return out.withColumn("late_share", F.col("late_rows") / F.col("row_count"))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ISO weekday (1 Monday) and hour of occurrence, valid HHMM only."""
    t = F.col("time_hhmm")
    df = typed(spark, data_dir).where(
        F.col("occurred_at").isNotNull() & t.isNotNull() & t.between(0, 2359) & ((t % 100) <= 59))
    return (df.groupBy(((F.dayofweek("occurred_at") + 5) % 7 + 1).cast("int").alias("weekday"),
                       (t / 100).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incident_count")))


def approx_distinct_ids_by_year(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct ids per report year (mergeable, bounded memory)."""
    df = typed(spark, data_dir).where(F.col("reported_at").isNotNull())
    return (df.groupBy(F.year("reported_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.approx_count_distinct("incident_id", rsd).cast("double").alias("approx_distinct_ids")))


_MONTHS = f"""WITH {TYPED_INCIDENTS_SQL},
m AS (SELECT CAST(year(@TS) AS INTEGER) AS year, CAST(month(@TS) AS INTEGER) AS month, count(*) AS incident_count
      FROM @SRC WHERE @TS IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS INTEGER) AS month_rank FROM m)
SELECT year, month, incident_count, month_rank FROM r WHERE @CUT"""


def _months_sql(ts: str, src: str, cut: str) -> str:
    return _MONTHS.replace("@TS", ts).replace("@SRC", src).replace("@CUT", cut)


TOP_MONTHS_SQL = _months_sql("reported_at", "typed", "month_rank <= 3")
MONTHLY_RANKS_SQL = _months_sql("reported_at", "typed", "true")
TOP_MONTHS_BY_OCCURRENCE_SQL = _months_sql("occurred_at", "typed", "month_rank <= 3")
TOP_MONTHS_DISTINCT_SQL = _months_sql(
    "reported_at",
    "(SELECT DISTINCT incident_id, CAST(CAST(reported_at AS DATE) AS TIMESTAMP) AS reported_at FROM typed)",
    "month_rank <= 3")

_SERIES = f"""{TYPED_INCIDENTS_SQL},
k AS (SELECT area_id, CAST(date_trunc('month', reported_at) AS DATE) AS month_start FROM typed
      WHERE reported_at IS NOT NULL AND area_id IS NOT NULL),
c AS (SELECT area_id, month_start, count(*) AS n FROM k GROUP BY 1, 2),
months AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM k),
series AS (SELECT a.area_id, m.month_start, coalesce(c.n, 0) AS incident_count
           FROM (SELECT DISTINCT area_id FROM k) a CROSS JOIN months m
           LEFT JOIN c ON c.area_id = a.area_id AND c.month_start = m.month_start)"""

MONTHLY_COUNTS_BY_AREA_SQL = f"WITH {_SERIES} SELECT area_id, month_start, CAST(incident_count AS BIGINT) AS incident_count FROM series"
ROLLING_12_MONTH_COUNTS_SQL = f"""WITH {_SERIES}
SELECT area_id, month_start, CAST(incident_count AS BIGINT) AS incident_count,
  CAST(sum(incident_count) OVER w AS BIGINT) AS trailing_12, CAST(count(*) OVER w AS INTEGER) AS months_in_window
FROM series WINDOW w AS (PARTITION BY area_id ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""

YEAR_OVER_YEAR_BY_AREA_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
c AS (SELECT area_id, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS incident_count FROM typed
      WHERE reported_at IS NOT NULL AND area_id IS NOT NULL GROUP BY 1, 2)
SELECT c.area_id, c.year, c.incident_count, p.incident_count AS previous_count,
  100.0 * (c.incident_count - p.incident_count) / p.incident_count AS change_pct
FROM c LEFT JOIN c p ON p.area_id = c.area_id AND p.year = c.year - 1"""

AREA_MONTH_ROLLUP_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
k AS (SELECT CAST(year(reported_at) AS INTEGER) AS year, CAST(month(reported_at) AS INTEGER) AS month, area_id
      FROM typed WHERE reported_at IS NOT NULL AND area_id IS NOT NULL)
SELECT CASE grouping(year, month, area_id) WHEN 0 THEN 'year_month_area' WHEN 1 THEN 'year_month'
         WHEN 2 THEN 'year_area' WHEN 3 THEN 'year' ELSE 'total' END AS level,
  year, month, area_id, count(*) AS incident_count
FROM k GROUP BY GROUPING SETS ((year, month, area_id), (year, month), (year, area_id), (year), ())"""

REPORT_DELAY_BY_YEAR_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
d AS (SELECT CAST(year(reported_at) AS INTEGER) AS year,
        date_diff('day', CAST(occurred_at AS DATE), CAST(reported_at AS DATE)) AS dd
      FROM typed WHERE reported_at IS NOT NULL AND occurred_at IS NOT NULL)
SELECT year, count(*) AS row_count, avg(dd) AS mean_delay_days, count(*) FILTER (WHERE dd > 30) AS late_30,
  count(*) FILTER (WHERE dd > 365) AS late_365, count(*) FILTER (WHERE dd < 0) AS negative_delay
FROM d GROUP BY 1"""

LATE_REPORTS_BY_AREA_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
d AS (SELECT area_id, CAST(year(reported_at) AS INTEGER) AS year,
        date_diff('day', CAST(occurred_at AS DATE), CAST(reported_at AS DATE)) AS dd
      FROM typed WHERE area_id IS NOT NULL AND reported_at IS NOT NULL AND occurred_at IS NOT NULL)
SELECT area_id, year, count(*) AS row_count, count(*) FILTER (WHERE dd > 30) AS late_rows,
  count(*) FILTER (WHERE dd > 30) / count(*) AS late_share
FROM d GROUP BY 1, 2"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT CAST(isodow(occurred_at) AS INTEGER) AS weekday, CAST(time_hhmm // 100 AS INTEGER) AS hour, count(*) AS incident_count
FROM typed WHERE occurred_at IS NOT NULL AND time_hhmm BETWEEN 0 AND 2359 AND time_hhmm % 100 <= 59
GROUP BY 1, 2"""
