"""Raw tables of a few rows, written for a test; all incidents in them are made up."""

from __future__ import annotations

import tempfile

from blotter.sources.tables import GEOCODES_SCHEMA, INCOME_SCHEMA, RAW_INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA, STATIONS_SCHEMA

# Two stations on one meridian, half a degree apart.
STATIONS = [(1, "NORTH", "1 Main St", 1, -118.0, 34.5), (2, "SOUTH", "2 Main St", 2, -118.0, 34.0)]


def data_folder(spark, early, recent=(), geocodes=(), income=(), stations=STATIONS) -> str:
    """A data folder; incidents are dicts of raw columns, those left out are null."""
    folder = tempfile.mkdtemp(prefix="run-")
    for name, rows in (("crimes_early", early), ("crimes_recent", recent)):
        cells = [tuple(row.get(c) for c in RAW_INCIDENT_COLUMNS) for row in rows]
        spark.createDataFrame(cells, RAW_INCIDENT_SCHEMA).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    for name, rows, schema in (("geocodes", geocodes, GEOCODES_SCHEMA), ("income_2015", income, INCOME_SCHEMA), ("stations", stations, STATIONS_SCHEMA)):
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
