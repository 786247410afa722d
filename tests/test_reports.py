"""Reports over the given tables, compared with their DuckDB restatements."""

import pytest

from oracle import assert_same_rows, duck

from blotter.plans import dayparts, income, periods, profiles, quality, stations

CASES = [
    (periods.top_months, periods.TOP_MONTHS_SQL),
    (periods.top_months_distinct, periods.TOP_MONTHS_DISTINCT_SQL),
    (periods.monthly_counts_by_area, periods.MONTHLY_COUNTS_BY_AREA_SQL),
    (periods.area_month_rollup, periods.AREA_MONTH_ROLLUP_SQL),
    (dayparts.street_dayparts, dayparts.STREET_DAYPARTS_SQL),
    (dayparts.street_dayparts_fallback, dayparts.STREET_DAYPARTS_FALLBACK_SQL),
    (income.descent_by_income_extremes, income.DESCENT_BY_INCOME_EXTREMES_SQL),
    (income.incident_zip, income.INCIDENT_ZIP_SQL),
    (income.income_decile_incidents, income.INCOME_DECILE_INCIDENTS_SQL),
    (stations.assigned_by_year, stations.ASSIGNED_BY_YEAR_SQL),
    (stations.assigned_by_division, stations.ASSIGNED_BY_DIVISION_SQL),
    (stations.nearest_by_year, stations.NEAREST_BY_YEAR_SQL),
    (stations.nearest_by_division, stations.NEAREST_BY_DIVISION_SQL),
    (stations.nearest_by_division_dedup, stations.NEAREST_BY_DIVISION_DEDUP_SQL),
    (stations.top_offences_per_division, stations.TOP_OFFENCES_PER_DIVISION_SQL),
    (quality.incident_profile, quality.INCIDENT_PROFILE_SQL),
    (quality.cast_failure_audit, quality.CAST_FAILURE_AUDIT_SQL),
    (quality.duplicate_id_conflicts, quality.DUPLICATE_ID_CONFLICTS_SQL),
    (quality.incident_current_by_id, quality.INCIDENT_CURRENT_BY_ID_SQL),
    (profiles.victim_age_by_premise, profiles.VICTIM_AGE_BY_PREMISE_SQL),
    (profiles.hotspot_grid_cells, profiles.HOTSPOT_GRID_CELLS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_restatement(spark, sf_small, build, sql):
    assert_same_rows(build(spark, sf_small).collect(), duck(sf_small, sql))


@pytest.mark.parametrize("strategy", ["auto", "broadcast", "merge", "shuffle_hash", "nested_loop"])
def test_descent_report_same_under_every_strategy(spark, sf_small, strategy):
    expected = duck(sf_small, income.DESCENT_BY_INCOME_EXTREMES_SQL)
    assert_same_rows(income.descent_by_income_extremes(spark, sf_small, strategy=strategy).collect(), expected)


@pytest.mark.parametrize("strategy", ["broadcast", "merge", "shuffle_hash", "nested_loop"])
def test_assigned_report_same_under_every_strategy(spark, sf_small, strategy):
    expected = duck(sf_small, stations.ASSIGNED_BY_DIVISION_SQL)
    assert_same_rows(stations.assigned_by_division(spark, sf_small, strategy=strategy).collect(), expected)


def test_nearest_never_exceeds_assigned(spark, sf_small):
    for r in stations.assigned_vs_nearest(spark, sf_small).collect():
        assert r.mean_extra_km >= 0 and 0 <= r.farther_count <= r.incident_count


def test_scan_prunes_columns(spark, sf_small):
    plan = periods.top_months(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date_rptd:string>" in plan or "date_rptd" in plan and "location" not in plan


def test_default_reports_have_no_python_evaluation(spark, sf_small):
    for build in (periods.top_months, dayparts.street_dayparts, income.descent_by_income_extremes):
        plan = build(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_approximate_queries_meet_their_bounds(spark, sf_small):
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in periods.typed(spark, sf_small).where("reported_at IS NOT NULL")
             .groupBy(F.year("reported_at")).agg(F.count_distinct("incident_id")).collect()}
    for r in periods.approx_distinct_ids_by_year(spark, sf_small).collect():
        assert abs(r.approx_distinct_ids - exact[r.year]) <= 0.05 * exact[r.year]
    prem = periods.typed(spark, sf_small).where("premise IS NOT NULL")
    n = prem.count()
    truth = {r[0]: r[1] for r in prem.groupBy("premise").count().collect()}
    got = {r.premise: r.approx_count for r in profiles.approx_frequent_premises(spark, sf_small).collect()}
    assert all(p in got for p, c in truth.items() if c >= 0.01 * n)
    assert all(truth[p] >= 0.005 * n and abs(c - truth[p]) <= 0.001 * n for p, c in got.items())
