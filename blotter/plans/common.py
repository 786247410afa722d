"""Shared loading for the reports and the DuckDB text of the typing rules.

The `*_SQL` constants in the report modules restate each report in DuckDB SQL
over the raw tables (registered as views under their table names). They are
an independent second implementation used to check the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.lookups import geocode_zip_lookup, income_typed, stations_typed
from blotter.sources.tables import read_geocodes, read_income, read_stations
from blotter.sources.typed import typed_incidents


def typed(spark: SparkSession, data_dir: str, carry: tuple[str, ...] = (),
          incidents: DataFrame | None = None) -> DataFrame:
    """`incidents`, a typed table that is already stored, or else both extracts, typed as they are read."""
    return typed_incidents(spark, data_dir, carry) if incidents is None else incidents


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations_typed(read_stations(spark, data_dir))


def zip_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocode_zip_lookup(read_geocodes(spark, data_dir))


def incomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return income_typed(read_income(spark, data_dir))


def parsed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, where filters that follow see ready values.

    Spark moves filters below the step that parses text, and then parses the same text again for the result. It
    moves none below a generator.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def located(df: DataFrame) -> DataFrame:
    """Rows with both coordinates present and not both zero (one zero stays)."""
    # The sum is null if a coordinate is; each is named once, as its text is parsed again wherever a filter names it.
    return df.where(F.abs("lat") + F.abs("lon") > 0.0)


def _duck_ts(c: str) -> str:
    parts = f"string_split_regex({c}, '[/ :]')"
    h = f"CAST({parts}[4] AS INTEGER)"
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}} (AM|PM)') "
        f"AND {h} BETWEEN 1 AND 12 THEN try(make_timestamp(CAST({parts}[3] AS BIGINT), CAST({parts}[1] AS BIGINT), "
        f"CAST({parts}[2] AS BIGINT), CASE WHEN {parts}[7] = 'PM' THEN {h} % 12 + 12 ELSE {h} % 12 END, "
        f"CAST({parts}[5] AS BIGINT), CAST({parts}[6] AS DOUBLE))) END"
    )


def _duck_int(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '^\\s*(-?[0-9]+)\\s*$', 1) AS INTEGER)"


def _duck_double(c: str) -> str:
    return f"TRY_CAST(regexp_extract({c}, '^\\s*([-+]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+))\\s*$', 1) AS DOUBLE)"


# DuckDB: raw rows of both extracts with a source label, matched by name.
RAW_INCIDENTS_SQL = """raw AS (
  SELECT 'early' AS source, * FROM crimes_early
  UNION ALL BY NAME
  SELECT 'recent' AS source, * FROM crimes_recent
)"""

# DuckDB: the typing rules of the typed incident table, over `raw`.
TYPED_INCIDENTS_SQL = f"""{RAW_INCIDENTS_SQL},
typed0 AS (
  SELECT raw.*, dr_no AS incident_id,
    {_duck_ts('date_rptd')} AS reported_at,
    {_duck_ts('date_occ')} AS occurred_at,
    {_duck_int('time_occ')} AS time_hhmm,
    {_duck_int('area')} AS area_id,
    {_duck_int('vict_age')} AS victim_age,
    vict_descent AS descent_code,
    premis_desc AS premise,
    {_duck_int('weapon_used_cd')} AS weapon_code,
    {_duck_double('lat')} AS lat0,
    {_duck_double('lon')} AS lon0
  FROM raw
),
typed AS (
  SELECT * EXCLUDE (lat, lon, lat0, lon0), typed0.lat AS raw_lat, typed0.lon AS raw_lon,
    CASE WHEN coalesce(NOT lat0 BETWEEN -90 AND 90, false) OR coalesce(NOT lon0 BETWEEN -180 AND 180, false)
      THEN NULL ELSE lat0 END AS lat,
    CASE WHEN coalesce(NOT lat0 BETWEEN -90 AND 90, false) OR coalesce(NOT lon0 BETWEEN -180 AND 180, false)
      THEN NULL ELSE lon0 END AS lon
  FROM typed0
)"""

# DuckDB: one postal code per numeric point.
ZIP_LOOKUP_SQL = f"""zip_lookup AS (
  SELECT {_duck_double('lat')} AS lat, {_duck_double('lon')} AS lon, min(zipcode) AS zip,
         count(DISTINCT zipcode) AS zip_count
  FROM geocodes
  WHERE {_duck_double('lat')} IS NOT NULL AND {_duck_double('lon')} IS NOT NULL AND zipcode IS NOT NULL
  GROUP BY 1, 2
)"""

# DuckDB: distinct parsed incomes.
INCOME_TYPED_SQL = """income_typed AS (
  SELECT DISTINCT zip_code,
    CAST(trunc(TRY_CAST(regexp_extract(regexp_replace(estimated_median_income, '[$,]', '', 'g'),
      '^\\s*([-+]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+))\\s*$', 1) AS DECIMAL(38,6))) AS INTEGER) AS median_income
  FROM income_2015
)"""

def duck_distance_ctes(src: str, out: str, a_lat: str, a_lon: str, b_lat: str, b_lon: str) -> str:
    """DuckDB CTEs adding `distance_km` (WGS-84, Vincenty, 20 fixed steps) to relation `src` as `out`."""
    fl = "(1/298.257223563)"

    def su(lat: str) -> str:
        return f"(((1-{fl})*tan(radians({lat})))/sqrt(1+((1-{fl})*tan(radians({lat})))^2))"

    def cu(lat: str) -> str:
        return f"(1/sqrt(1+((1-{fl})*tan(radians({lat})))^2))"

    init = (f"{{'su1': {su(a_lat)}, 'cu1': {cu(a_lat)}, 'su2': {su(b_lat)}, 'cu2': {cu(b_lat)}, "
            f"'L': radians({b_lon}) - radians({a_lon}), 'lam': radians({b_lon}) - radians({a_lon})}}")
    ss = "sqrt((s.cu2*sin(s.lam))^2 + (s.cu1*s.su2 - s.su1*s.cu2*cos(s.lam))^2)"
    cs = "(s.su1*s.su2 + s.cu1*s.cu2*cos(s.lam))"
    sa = f"(CASE WHEN {ss} = 0 THEN 0 ELSE s.cu1*s.cu2*sin(s.lam)/{ss} END)"
    c2a = f"(1 - {sa}^2)"
    c2sm = f"(CASE WHEN {c2a} = 0 THEN 0 ELSE {cs} - 2*s.su1*s.su2/{c2a} END)"
    cc = f"({fl}/16*{c2a}*(4+{fl}*(4-3*{c2a})))"
    lam = (f"CASE WHEN {ss} = 0 THEN s.lam ELSE s.L + (1-{cc})*{fl}*{sa}*(atan2({ss}, {cs}) + "
           f"{cc}*{ss}*({c2sm} + {cc}*{cs}*(-1+2*{c2sm}^2))) END")
    step = f"{{'su1': s.su1, 'cu1': s.cu1, 'su2': s.su2, 'cu2': s.cu2, 'L': s.L, 'lam': {lam}}}"
    b = "(6378.137*(1-1/298.257223563))"
    return f"""{out}_s AS (SELECT *, list_reduce(range(20), lambda s, i: {step}, {init}) AS _st FROM {src}),
{out}_v AS (SELECT *, sqrt((_st.cu2*sin(_st.lam))^2 + (_st.cu1*_st.su2 - _st.su1*_st.cu2*cos(_st.lam))^2) AS _ss,
    _st.su1*_st.su2 + _st.cu1*_st.cu2*cos(_st.lam) AS _cs FROM {out}_s),
{out}_w AS (SELECT *, atan2(_ss, _cs) AS _sigma,
    CASE WHEN _ss = 0 THEN 0 ELSE _st.cu1*_st.cu2*sin(_st.lam)/_ss END AS _sa FROM {out}_v),
{out}_x AS (SELECT *, 1 - _sa*_sa AS _c2a FROM {out}_w),
{out}_y AS (SELECT *, CASE WHEN _c2a = 0 THEN 0 ELSE _cs - 2*_st.su1*_st.su2/_c2a END AS _c2sm,
    _c2a * (6378.137^2 - {b}^2) / {b}^2 AS _u2 FROM {out}_x),
{out}_z AS (SELECT *, 1 + _u2/16384*(4096 + _u2*(-768 + _u2*(320 - 175*_u2))) AS _aa,
    _u2/1024*(256 + _u2*(-128 + _u2*(74 - 47*_u2))) AS _bb FROM {out}_y),
{out} AS (SELECT * EXCLUDE (_st, _ss, _cs, _sigma, _sa, _c2a, _c2sm, _u2, _aa, _bb),
    CASE WHEN _ss = 0 THEN 0.0 ELSE {b} * _aa * (_sigma - _bb*_ss*(_c2sm + _bb/4*(_cs*(-1+2*_c2sm^2)
      - _bb/6*_c2sm*(-3+4*_ss^2)*(-3+4*_c2sm^2)))) END AS distance_km FROM {out}_z)"""
