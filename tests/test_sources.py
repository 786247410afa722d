"""Readers of raw tables."""

from __future__ import annotations

import os

import pytest

from blotter.plans import quality
from blotter.sources import tables

# Header names as exports spell them, with a stray space and a dash.
SPELLED = {"dr_no": "DR_NO", "date_rptd": "Date Rptd", "area": "AREA ", "part_1_2": "Part 1-2", "lat": "LAT"}


def test_csv_extracts_give_the_same_typed_rows(spark, sf_small, tmp_path):
    for at, name in enumerate(tables.EXTRACTS):
        raw = spark.read.parquet(tables.table_path(sf_small, name))
        order = sorted(raw.columns, reverse=bool(at))
        named = raw.select(*(raw[c].alias(SPELLED.get(c, c.replace("_", " ").title())) for c in order))
        named.selectExpr("*", "1 as `Crm Cd 1`").write.option("header", True).option("escape", '"').option(
            "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{name}.csv"))
    from_csv = quality.incident_ingest(spark, str(tmp_path), str(tmp_path / "a"), fmt="csv")
    from_parquet = quality.incident_ingest(spark, sf_small, str(tmp_path / "b"))
    assert from_csv.count() == from_parquet.count() > 0
    assert from_csv.exceptAll(from_parquet).isEmpty()


def test_csv_lookups_cast_cells_and_name_missing_columns(spark, tmp_path):
    path = os.path.join(tmp_path, "stations.csv")
    with open(path, "w") as f:
        f.write("X,Y,OBJECTID,Division,LOCATION,PREC\n-118.2,34.0,1,CENTRAL,\"1 Main, 2nd floor\",01\n?,34.1,2,NORTH,,2\n")
    rows = [tuple(r) for r in tables.read_stations(spark, str(tmp_path), "csv").orderBy("objectid").collect()]
    assert rows == [(1, "CENTRAL", "1 Main, 2nd floor", 1, -118.2, 34.0), (2, "NORTH", None, 2, None, 34.1)]
    with pytest.raises(ValueError, match="zipcode"):
        tables.read_csv(spark, path, tables.GEOCODES_SCHEMA)
