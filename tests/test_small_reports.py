"""Every smaller report on seven incidents made up for the tests, with results worked out by hand."""

import pytest

from raw_rows import data_folder

from blotter.plans import dayparts, export, income, periods, profiles, quality, stations

MIDNIGHT = " 12:00:00 AM"


def incident(dr_no, reported, occurred=None, time="1200", area="1", **more):
    """A raw row at the northern station unless told otherwise; dates are days."""
    at = {"date_rptd": reported and reported + MIDNIGHT, "date_occ": (occurred or reported) and (occurred or reported) + MIDNIGHT}
    return {"dr_no": dr_no, "time_occ": time, "area": area, "area_name": "North", "lat": "34.5", "lon": "-118", **at, **more}


GUN, KNIFE = "102", "200"
# Repeats, ties, nulls, a precinct without a station, and an id that both extracts report.
EARLY = [
    incident("1", "01/05/2015", weapon_used_cd=GUN, vict_descent="H", vict_age="30", premis_desc="STREET"),
    incident("1", "01/05/2015", weapon_used_cd=GUN, vict_descent="H", vict_age="30", premis_desc="STREET"),
    incident("2", "02/01/2015", "12/25/2014", "0459", "2", vict_descent="X", vict_age="0", premis_desc="STREET", weapon_used_cd=KNIFE),
    incident("3", "02/02/2015", "02/01/2015", "500", "02", premis_desc="BANK", vict_descent="Z", lat="34", area_name="south"),
    incident("4", None, "03/01/2015", "575", "9", lat="0", lon="0", vict_descent="H"),
    incident("5", "03/09/2016", time=None, area="1", lat=None, premis_desc="BANK", vict_descent="-", vict_age="17"),
]
RECENT = [incident("5", "03/10/2020", "03/09/2016", "2100", "1", lat="0", weapon_used_cd=GUN, vict_descent="B", vict_age="65")]
GEOCODES = [("34.5000", "-118", "90002"), ("34.50", "-118.0", "90001"), ("34", "-118", "90003"), ("1", "1", None), ("x", "1", "90009")]
INCOME = [("90001", "A", "$50,000"), ("90001", "A", "$50,000"), ("90002", "B", "$1,234.50"), ("90003", "C", "n/a"), ("90004", "D", "$50,000"), ("90005", "E", None)]

RESULTS = [
    (periods.monthly_ranks, [(2015, 1, 2, 1), (2015, 2, 2, 1), (2016, 3, 1, 1), (2020, 3, 1, 1)]),
    (periods.top_months_by_occurrence, [(2014, 12, 1, 1), (2015, 1, 2, 1), (2015, 2, 1, 2), (2015, 3, 1, 2), (2016, 3, 2, 1)]),
    (periods.year_over_year_by_area, [(1, 2015, 2, None, None), (1, 2016, 1, 2, -50.0), (1, 2020, 1, None, None), (2, 2015, 2, None, None)]),
    (periods.report_delay_by_year, [(2015, 4, 9.75, 1, 0, 0), (2016, 1, 0.0, 0, 0, 0), (2020, 1, 1462.0, 1, 1, 0)]),
    (periods.late_reports_by_area, [(1, 2015, 2, 0, 0.0), (1, 2016, 1, 0, 0.0), (1, 2020, 1, 1, 1.0), (2, 2015, 2, 1, 0.5)]),
    (periods.weekday_hour_matrix, [(1, 12, 2), (3, 21, 1), (4, 4, 1), (7, 5, 1)]),
    (dayparts.incident_dayparts, [("1", "early", 1200, "Afternoon"), ("1", "early", 1200, "Afternoon"), ("2", "early", 459, "Night"),
                                  ("3", "early", 500, "Morning"), ("4", "early", 575, "Morning"), ("5", "early", None, None),
                                  ("5", "recent", 2100, "Night")]),
    (dayparts.dayparts_by_area, [(1, "Afternoon", 2, 0.667), (1, "Night", 1, 0.333), (2, "Morning", 1, 0.5), (2, "Night", 1, 0.5),
                                 (9, "Morning", 1, 1.0)]),
    (dayparts.firearm_dayparts_by_year, [(2015, "Afternoon", 1), (2020, "Night", 1)]),
    (income.geocode_zip_lookup_report, [(34.0, -118.0, "90003", 1), (34.5, -118.0, "90001", 2)]),
    (income.income_typed_report, [("90001", 50000), ("90002", 1234), ("90003", None), ("90004", 50000), ("90005", None)]),
    (income.income_extreme_zips, [(side, *row) for side in ("top", "bottom") for row in (("90001", 50000), ("90002", 1234), ("90004", 50000))]),
    (income.descent_by_income_extremes_by_year, [(2015, "Hispanic/Latin/Mexican", 2), (2015, "Unknown", 1)]),
    (income.zip_incident_counts, [("90001", 2015, 50000, 3), ("90003", 2015, None, 1)]),
    (income.geocode_coverage, [("early", 2015, 4, 4, 1.0), ("recent", 2020, 1, 0, 0.0)]),
    (income.zips_without_incidents, [("90002", "no_incidents"), ("90004", "no_incidents"), ("90005", "no_incidents")]),
    (income.incident_descent_labels, [("1", "early", "H", "Hispanic/Latin/Mexican"), ("1", "early", "H", "Hispanic/Latin/Mexican"),
                                      ("2", "early", "X", "Unknown"), ("3", "early", "Z", "Asian Indian"),
                                      ("4", "early", "H", "Hispanic/Latin/Mexican"), ("5", "early", "-", "Unknown"), ("5", "recent", "B", "Black")]),
    (income.age_bands_by_descent, [("Black", "65+", 1), ("Hispanic/Latin/Mexican", "30-44", 2), ("Unknown", "1-17", 1)]),
    (stations.assigned_station_distance, [("1", "early", 1, "NORTH", 0.0), ("1", "early", 1, "NORTH", 0.0), ("2", "early", 2, "SOUTH", 55.463),
                                          ("3", "early", 2, "SOUTH", 0.0), ("5", "recent", 1, "NORTH", 3819.125)]),
    (stations.distance_band_counts, [("NORTH", 0, 2), ("NORTH", 10, 1), ("SOUTH", 0, 1), ("SOUTH", 10, 1)]),
    (stations.nearest_division_by_year, [("NORTH", 2015, 2, 0.0), ("SOUTH", 2015, 1, 0.0), ("SOUTH", 2020, 1, 3763.661)]),
    (stations.weapon_class_by_division, [("NORTH", "firearm", 1), ("NORTH", "no_weapon", 1), ("SOUTH", "no_weapon", 1), ("SOUTH", "other", 1)]),
    (stations.incidents_by_area_year, [(1, 2015, "NORTH", 2), (1, 2016, "NORTH", 1), (1, 2020, "NORTH", 1), (2, 2015, "SOUTH", 2)]),
    (stations.unassigned_precincts, [(9, 1, 1)]),
    (stations.area_name_consistency, [(1, "North", 4, "NORTH", True), (2, "North", 1, "SOUTH", False), (2, "south", 1, "SOUTH", True),
                                      (9, "North", 1, None, False)]),
    (quality.coordinate_quality, [("early", 2015, 4, 0, 0, 0, 4), ("early", 2016, 1, 1, 0, 0, 0), ("early", None, 1, 0, 1, 0, 0),
                                  ("recent", 2020, 1, 0, 0, 1, 1)]),
    (quality.distinct_incidents, [(source, i, day and day + MIDNIGHT, n) for source, i, day, n in (
        ("early", "1", "01/05/2015", 2), ("early", "2", "02/01/2015", 1), ("early", "3", "02/02/2015", 1), ("early", "4", None, 1),
        ("early", "5", "03/09/2016", 1), ("recent", "5", "03/10/2020", 1))]),
    (profiles.top_premises_per_area, [(1, "BANK", 1, 2), (1, "STREET", 2, 1), (2, "BANK", 1, 1), (2, "STREET", 1, 1)]),
    (profiles.premise_weapon_crosstab, [("BANK", 0, 0, 2, 2), ("STREET", 2, 1, 0, 3)]),
    (profiles.firearm_share_by_area_year, [(1, 2015, 1, 1, 1.0), (1, 2016, 1, 0, 0.0), (2, 2015, 2, 0, 0.0)]),
    (profiles.top_locations_per_year, [(2015, 34.0, -118.0, None, 1, 2), (2015, 34.5, -118.0, None, 3, 1), (2020, 0.0, -118.0, None, 1, 1)]),
]


@pytest.fixture(scope="module")
def folder(spark):
    return data_folder(spark, EARLY, RECENT, GEOCODES, INCOME)


@pytest.mark.parametrize("build,expected", RESULTS, ids=[build.__name__ for build, _ in RESULTS])
def test_report(spark, folder, build, expected):
    got = [tuple(round(x, 3) if isinstance(x, float) else x for x in row) for row in build(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_trailing_year(spark, folder):
    got = {(r.area_id, str(r.month_start)[:7]): tuple(r)[2:] for r in periods.rolling_12_month_counts(spark, folder).collect()}
    assert len(got) == 2 * 63  # January 2015 to March 2020
    assert got[1, "2015-01"] == (2, 2, 1) and got[1, "2015-12"] == (0, 2, 12) and got[1, "2016-01"] == (0, 0, 12)


def test_text_cells_survive_csv(spark, tmp_path):
    """Cells with line breaks, outer spaces, quotes and commas; a missing cell is not an empty one."""
    from blotter.sources.tables import INCOME_SCHEMA, read_csv
    rows = [("1", " two\nlines ", 'say "hi", \\ you'), ("2", "", None), ("3", None, "")]
    frame = spark.createDataFrame(rows, INCOME_SCHEMA).toDF("Zip Code", "COMMUNITY", "Estimated Median Income").select(
        "COMMUNITY", "Estimated Median Income", "Zip Code")
    keep = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    frame.write.options(**keep).csv(f"{tmp_path}/income")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/income", INCOME_SCHEMA).collect())) == rows


def test_tasks_share_a_large_csv_file(spark, tmp_path):
    from blotter.sources.tables import INCOME_SCHEMA, read_csv
    header, size = "Zip Code,Community,Estimated Median Income\n", spark.conf.get("spark.sql.files.maxPartitionBytes")
    lines = [f'{i},"Old ""Mill"", north",{i}' for i in range(5000)]
    (tmp_path / "plain.csv").write_text(header + "\n".join(lines))
    # A stray quote and then a cell that goes on in the next line, made up for the test.
    (tmp_path / "broken.csv").write_text(header + "\n".join([*lines, '5000,5","two\nlines"']))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        plain, broken = (read_csv(spark, f"{tmp_path}/{name}.csv", INCOME_SCHEMA) for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 5
        rows = {(str(i), 'Old "Mill", north', str(i)) for i in range(5000)}
        assert plain.count() == 5000 and set(map(tuple, plain.collect())) == rows
        assert broken.count() == 5001 and set(map(tuple, broken.collect())) == rows | {("5000", '5"', "two\nlines")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_standard_reports_from_csv_equal_those_from_the_tables(spark, folder, tmp_path):
    for name in ("crimes_early", "crimes_recent", "geocodes", "income_2015", "stations"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.option("header", True).option("escape", '"').csv(f"{tmp_path}/in/{name}.csv")
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(export.csv_report_run(spark, f"{tmp_path}/in", f"{tmp_path}/out")) == rows(export.all_reports(spark, folder))
