"""The typed incident table: one typed row per raw extract row, repeats kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.parsing import double_text, int_text, us_timestamp
from blotter.sources.tables import EXTRACTS, read_raw_incidents

TYPED_COLUMNS: tuple[str, ...] = (
    "incident_id", "source", "reported_at", "occurred_at", "time_hhmm", "area_id",
    "victim_age", "descent_code", "premise", "weapon_code", "lat", "lon",
)

# Typed column -> raw column it is parsed from.
PARSED_FROM: dict[str, str] = {
    "reported_at": "date_rptd",
    "occurred_at": "date_occ",
    "time_hhmm": "time_occ",
    "area_id": "area",
    "victim_age": "vict_age",
    "weapon_code": "weapon_used_cd",
    "lat": "lat",
    "lon": "lon",
}


def typed_expressions() -> dict[str, Column]:
    """Typed column -> expression over the raw text columns."""
    lat, lon = double_text("lat"), double_text("lon")
    # Only a present value outside its range voids the pair; a missing one does not. Each is named once, as Spark
    # parses the text again wherever a filter names it.
    out_of_range = F.coalesce(F.abs(lat) > 90.0, F.lit(False)) | F.coalesce(F.abs(lon) > 180.0, F.lit(False))
    return {
        "incident_id": F.col("dr_no"),
        "source": F.col("source"),
        "reported_at": us_timestamp("date_rptd"),
        "occurred_at": us_timestamp("date_occ"),
        "time_hhmm": int_text("time_occ"),
        "area_id": int_text("area"),
        "victim_age": int_text("vict_age"),
        "descent_code": F.col("vict_descent"),
        "premise": F.col("premis_desc"),
        "weapon_code": int_text("weapon_used_cd"),
        # A position outside the valid ranges nulls both coordinates.
        "lat": F.when(~out_of_range, lat),
        "lon": F.when(~out_of_range, lon),
    }


def type_incidents(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Type raw incident rows; `carry` names raw columns kept alongside, unchanged."""
    exprs = typed_expressions()
    return raw.select(*[exprs[c].alias(c) for c in TYPED_COLUMNS], *carry)


def typed_incidents(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = (),
                    extracts: dict[str, str] | None = None) -> DataFrame:
    """Typed incidents of the extracts (both by default), every row kept."""
    return type_incidents(read_raw_incidents(spark, data_dir, extracts or EXTRACTS), carry)
