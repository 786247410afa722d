"""Run the standard reports and write each to its own folder."""

from __future__ import annotations

import datetime as dt
import posixpath
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans import dayparts, income, periods, quality, stations
from blotter.sources.storage import location_key, output_path, write_version
from blotter.sources.tables import read_geocodes, read_income, read_raw_incidents, read_stations, table_path

# The eight standard reports, by output folder name.
STANDARD_REPORTS = {
    "top_months": periods.top_months,
    "top_months_distinct": periods.top_months_distinct,
    "street_dayparts": dayparts.street_dayparts,
    "descent_by_income_extremes": income.descent_by_income_extremes,
    "assigned_by_year": stations.assigned_by_year,
    "assigned_by_division": stations.assigned_by_division,
    "nearest_by_year": stations.nearest_by_year,
    "nearest_by_division": stations.nearest_by_division,
}


def write_report(df: DataFrame, folder: str) -> str:
    """Write a report, sorted by all its columns (a total order readers can rely on), as the folder's latest version."""
    return write_version(df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]), folder)


def reports_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   run_date: dt.date | None = None) -> DataFrame:
    """Write each standard report to `<out_dir>/run_date=<date>/<report>`; rows written per report.

    The extracts are typed and stored once, and all reports read that table. Running again on the same date adds
    a version that takes the place of the earlier one (see `storage.latest_version`).
    """
    run_date = run_date or dt.date.today()
    out_dir = out_dir or output_path(spark, "reports", location_key(data_dir))
    incidents = quality.store_typed(read_raw_incidents(spark, data_dir), posixpath.join(out_dir, "typed_incidents"))
    rows = []
    for name, build in STANDARD_REPORTS.items():
        report = build(spark, data_dir, incidents=incidents)
        path = write_report(report, posixpath.join(out_dir, f"run_date={run_date.isoformat()}", name))
        rows.append(spark.read.parquet(path).agg(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def import_csv(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Store all five tables of a folder of headed CSV files; return the typed incidents.

    The lookups go to `out_dir` under their usual names, so that every report can read them there. Each file is
    read once.
    """
    for name, read in (("geocodes", read_geocodes), ("income_2015", read_income), ("stations", read_stations)):
        read(spark, csv_dir, fmt="csv").write.parquet(table_path(out_dir, name))
    return quality.store_typed(read_raw_incidents(spark, csv_dir, fmt="csv"), posixpath.join(out_dir, "typed_incidents"))


# What a report calls its label and its distance.
LABELS = ("time_period", "descent", "division")
DISTANCES = ("average_distance_km", "average_min_distance_km")


def all_reports(spark: SparkSession, data_dir: str, incidents: DataFrame | None = None) -> DataFrame:
    """Every row of the standard reports in one table: report, year, month, label, incident_count, distance_km, month_rank.

    A column that a report lacks is null.
    """
    rows = []
    for name, build in STANDARD_REPORTS.items():
        report = build(spark, data_dir, incidents=incidents)
        pick = lambda names, kind: F.coalesce(F.lit(None).cast(kind), *(F.col(c) for c in names if c in report.columns)).cast(kind)
        rows.append(report.select(
            F.lit(name).alias("report"), pick(["year"], "int").alias("year"), pick(["month"], "int").alias("month"),
            pick(LABELS, "string").alias("label"), F.col("incident_count").cast("long").alias("incident_count"),
            pick(DISTANCES, "double").alias("distance_km"), pick(["month_rank"], "int").alias("month_rank")))
    return reduce(DataFrame.unionByName, rows)


def csv_report_run(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the standard reports from headed CSV files, the form in which the tables are published."""
    out_dir = out_dir or output_path(spark, "csv-runs", f"{location_key(csv_dir)}-{uuid.uuid4().hex}")
    return all_reports(spark, out_dir, import_csv(spark, csv_dir, out_dir))


def _reports_export_sql() -> str:
    from blotter.plans.dayparts import STREET_DAYPARTS_SQL
    from blotter.plans.income import DESCENT_BY_INCOME_EXTREMES_SQL
    from blotter.plans.periods import TOP_MONTHS_DISTINCT_SQL, TOP_MONTHS_SQL
    from blotter.plans.stations import (ASSIGNED_BY_DIVISION_SQL, ASSIGNED_BY_YEAR_SQL, NEAREST_BY_DIVISION_SQL,
                                        NEAREST_BY_YEAR_SQL)
    parts = {
        "top_months": TOP_MONTHS_SQL, "top_months_distinct": TOP_MONTHS_DISTINCT_SQL,
        "street_dayparts": STREET_DAYPARTS_SQL, "descent_by_income_extremes": DESCENT_BY_INCOME_EXTREMES_SQL,
        "assigned_by_year": ASSIGNED_BY_YEAR_SQL, "assigned_by_division": ASSIGNED_BY_DIVISION_SQL,
        "nearest_by_year": NEAREST_BY_YEAR_SQL, "nearest_by_division": NEAREST_BY_DIVISION_SQL,
    }
    return "\nUNION ALL\n".join(f"SELECT '{k}' AS report, count(*) AS row_count FROM ({v})" for k, v in parts.items())


# DuckDB: rows each standard report holds.
REPORTS_EXPORT_SQL = _reports_export_sql()
