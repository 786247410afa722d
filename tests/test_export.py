"""Stored results: reports from the typed table, and versions that never replace what is there."""

import datetime as dt
import os
import tempfile

from oracle import assert_same_rows

from blotter.plans import export, income, quality
from blotter.sources.storage import latest_version, write_version
from blotter.sources.tables import EXTRACTS, RAW_INCIDENT_SCHEMA, read_raw_incidents
from blotter.sources.typed import TYPED_COLUMNS


def test_export_writes_every_report_and_keeps_other_files(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-")
    other = os.path.join(out, "notes.txt")
    with open(other, "w") as f:
        f.write("not ours")
    day = dt.date(2024, 1, 2)
    for _ in range(2):
        counts = {r.report: r.row_count for r in export.reports_export(spark, sf_small, out, day).collect()}
    assert os.path.exists(other)
    for name, build in export.STANDARD_REPORTS.items():
        written = spark.read.parquet(latest_version(spark, f"{out}/run_date=2024-01-02/{name}"))
        expected = build(spark, sf_small).collect()
        assert counts[name] == len(expected)
        assert_same_rows(written.collect(), expected)


def test_one_year_reads_one_partition(spark, sf_small):
    typed = quality.store_typed(read_raw_incidents(spark, sf_small), tempfile.mkdtemp(prefix="run-"))
    report = income.descent_by_income_extremes(spark, sf_small, incidents=typed)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_year" in plan


def test_reports_on_armed_incidents_skip_the_others(spark):
    """One incident in ten has a weapon, one in fifty no readable report date; all are made up for the test."""
    cells = {"dr_no": "string(id)", "weapon_used_cd": "if(id % 10 = 0, '102', null)", "lat": "'34.5'", "lon": "'-118'",
             "date_rptd": "if(id % 50 = 1, 'soon', '01/05/2015 12:00:00 AM')"}
    raw = spark.range(40_000).selectExpr("'early' source", *(f"{cells.get(c, 'string(null)')} {c}" for c in RAW_INCIDENT_SCHEMA.names))
    table = quality.store_typed(raw, tempfile.mkdtemp(prefix="run-"))
    assert table.count() == 40_000 and table.where("report_year is null and unparsed = array('reported_at')").count() == 800
    armed = table.where("weapon_code is not null").select("incident_id")
    assert len(armed.collect()) == 4_000
    scan = armed._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 20_000


def test_empty_extracts_give_an_empty_typed_table(spark):
    data, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for table in EXTRACTS:
        spark.createDataFrame([], RAW_INCIDENT_SCHEMA).write.parquet(f"{data}/{table}.parquet")
    typed = quality.incident_ingest(spark, data, out)
    assert typed.columns == list(TYPED_COLUMNS) and typed.count() == 0


def test_stored_failures_equal_those_of_the_raw_text(spark, sf_small):
    typed = quality.store_typed(read_raw_incidents(spark, sf_small), tempfile.mkdtemp(prefix="run-"))
    side = tempfile.mkdtemp(prefix="run-")
    assert_same_rows(quality.stored_failures(typed).collect(), quality.cast_failure_audit(spark, sf_small, side).collect())
    set_aside = spark.read.parquet(latest_version(spark, side))
    assert set_aside.columns == read_raw_incidents(spark, sf_small).columns
    assert set_aside.count() == typed.where("reported_at is null").count()


def test_a_version_counts_once_it_is_complete(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = write_version(spark.range(3), folder)
    spark.range(5).write.parquet(f"{folder}/version-99999999999999999999-0000abcd")  # a write that stopped halfway
    assert latest_version(spark, folder) == path
