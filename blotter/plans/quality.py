"""Ingestion and data-quality jobs: the typed table, load check, parse failures, repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dedup import asc_nulls_last, latest_nulls_last, may_repeat
from blotter.plans.common import RAW_INCIDENTS_SQL, TYPED_INCIDENTS_SQL
from blotter.sources.storage import location_key, output_path, store_version, write_version
from blotter.sources.tables import EXTRACTS, RAW_INCIDENT_COLUMNS, read_raw_incidents
from blotter.sources.typed import PARSED_FROM, TYPED_COLUMNS, type_incidents


# Upper bound on the files of one report year in a stored table.
YEAR_FILES = 64
# Rows of a page, the smallest part of a stored table's file that readers can skip.
PAGE_ROWS = 2_000


def cast_failure_audit(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Parse failures per extract and column; rows without a report date go to a quarantine table.

    The raw text is read once: all counts are taken from the rows on their way to the quarantine filter.
    """
    raw = read_raw_incidents(spark, data_dir)
    checked = type_incidents(raw.withColumn("raw", F.struct(*raw.columns)), carry=("raw",))
    counts = {}
    for source in EXTRACTS.values():
        for t, column in PARSED_FROM.items():
            of_source, text = F.col("source") == source, F.col(f"raw.{column}")
            counts |= {(source, t, "raw_present"): of_source & text.isNotNull(), (source, t, "raw_null"): of_source & text.isNull(),
                       (source, t, "failed"): of_source & text.isNotNull() & F.col(t).isNull()}
    found = Observation()
    counted = checked.observe(found, *(F.count_if(which).alias("/".join(name)) for name, which in counts.items()))
    quarantine_dir = quarantine_dir or output_path(spark, "quarantine", "no_report_date", location_key(data_dir))
    write_version(counted.where(F.col("reported_at").isNull()).select("raw.*"), quarantine_dir)
    rows = [(source, t, *(found.get[f"{source}/{t}/{name}"] for name in ("raw_present", "failed", "raw_null")))
            for source in EXTRACTS.values() for t in PARSED_FROM]
    return spark.createDataFrame(rows, "source string, column_name string, raw_present long, failed long, raw_null long")


def store_typed(raw: DataFrame, out_dir: str) -> DataFrame:
    """Type raw rows, write them partitioned by `report_year`, and return the table as read back from storage.

    The column `unparsed` names a row's typed columns whose raw text could not be parsed. Rows are dealt out by year
    and a salt, so that a year has at most `YEAR_FILES` files, however many tasks read the extracts. Within a file they are
    sorted by weapon, so that reports on armed incidents skip most pages of the others.
    """
    unparsed = F.array(*(F.when(F.col(f"raw_{t}").isNotNull() & F.col(t).isNull(), F.lit(t)) for t in PARSED_FROM))
    named = raw.select("*", *(F.col(r).alias(f"raw_{t}") for t, r in PARSED_FROM.items()))
    typed = type_incidents(named, carry=tuple(f"raw_{t}" for t in PARSED_FROM)).select(
        *TYPED_COLUMNS, F.array_compact(unparsed).alias("unparsed"), F.year("reported_at").alias("report_year"))
    salt = F.pmod(F.xxhash64(*TYPED_COLUMNS), F.lit(YEAR_FILES))
    dealt = typed.repartition("report_year", salt).sortWithinPartitions("report_year", "weapon_code")
    return store_version(dealt, out_dir, ["report_year"], **{"parquet.page.row.count.limit": PAGE_ROWS})


def stored_failures(typed: DataFrame) -> DataFrame:
    """The counts of `cast_failure_audit` from a table that `store_typed` wrote, without parsing anything again."""
    counted = typed.groupBy("source").agg(*(f(t).alias(f"{t}__{name}") for t in PARSED_FROM for name, f in (
        ("parsed", F.count), ("failed", lambda c: F.count_if(F.array_contains("unparsed", c)))) ), F.count("*").alias("n"))
    return counted.select("source", "n", F.explode(F.array(*(F.struct(
        F.lit(t).alias("column_name"), F.col(f"{t}__parsed").alias("parsed"), F.col(f"{t}__failed").alias("failed"))
        for t in PARSED_FROM))).alias("s")).select(
        "source", "s.column_name", (F.col("s.parsed") + F.col("s.failed")).alias("raw_present"), "s.failed",
        (F.col("n") - F.col("s.parsed") - F.col("s.failed")).alias("raw_null"))


def incident_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Type both extracts (matched by name, every row kept) and write the table partitioned by report year.

    `fmt` is the extracts' format, 'parquet' or 'csv' (headed, columns in any order).

    The parse-failure counts are written beside the table. Returns the typed
    table as read back from storage.
    """
    out_dir = out_dir or output_path(spark, "typed_incidents", location_key(data_dir))
    raw = read_raw_incidents(spark, data_dir, fmt=fmt)
    typed = store_typed(raw, out_dir)
    write_version(stored_failures(typed), out_dir + "_parse_failures")
    return typed.select(*TYPED_COLUMNS)


def incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load check: row counts of the typed table; prints the schema and a five-row preview."""
    typed = type_incidents(read_raw_incidents(spark, data_dir))
    typed.printSchema()
    typed.orderBy("incident_id", "reported_at").limit(5).show(truncate=False)
    return typed.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("reported_at").alias("rows_with_report_date"),
        F.count_if(F.col("reported_at").isNull()).alias("null_reported_at"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("null_lat_lon"),
    )


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and report year: rows with missing, zero, one-zero and usable coordinates."""
    t = type_incidents(read_raw_incidents(spark, data_dir))
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull()
    island = ~missing & (lat == 0.0) & (lon == 0.0)
    one_zero = ~missing & ((lat == 0.0) != (lon == 0.0))
    return (t.groupBy("source", F.year("reported_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("total"), F.count_if(missing).alias("null_coords"),
                 F.count_if(island).alias("null_island"), F.count_if(one_zero).alias("one_zero"),
                 F.count_if(~missing & ~island).alias("usable")))


def distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows per extract with the number of identical copies of each.

    Only rows whose report id repeats can have copies, so only they are compared.
    """
    raw = read_raw_incidents(spark, data_dir)
    repeats = may_repeat(raw, "dr_no")
    columns = ["source", "dr_no", "date_rptd", "copies"]
    compared = raw.where(repeats).groupBy("source", *RAW_INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return compared.select(*columns).union(raw.where(~repeats).withColumn("copies", F.lit(1).cast("long")).select(*columns))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ids on two or more rows: copies or conflicting rows, which columns differ, which extracts.

    Ids are looked through first, and only rows of repeated ids go on. Then come
    two grouped aggregates, both with map-side partial results: identical raw
    rows collapse first, then each id summarises its distinct rows. A column
    differs when its distinct rows disagree, a null counting as a value.
    """
    raw = read_raw_incidents(spark, data_dir)
    rows = raw.where(may_repeat(raw, "dr_no")).groupBy(*RAW_INCIDENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.bool_or(F.col("source") == "early").alias("_early"),
        F.bool_or(F.col("source") == "recent").alias("_recent"))
    aggs = [F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"),
            F.bool_or("_early").alias("in_early"), F.bool_or("_recent").alias("in_recent")]
    for c in RAW_INCIDENT_COLUMNS:
        if c == "dr_no":
            continue
        differs = (F.coalesce(F.min(c) != F.max(c), F.lit(False))
                   | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))))
        aggs.append(differs.alias(f"_d_{c}"))
    per_id = rows.groupBy("dr_no").agg(*aggs).where(F.col("row_count") >= 2)
    names = F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in RAW_INCIDENT_COLUMNS if c != "dr_no"])
    differing = F.array_sort(F.filter(names, lambda x: x.isNotNull()))
    return per_id.select("dr_no", F.col("row_count").cast("bigint"), "distinct_rows", "in_early", "in_recent",
                         differing.alias("differing_columns"))


def current_rows(typed: DataFrame, weight: str | None = None) -> DataFrame:
    """One current row per incident_id: latest report, then the newer extract, then smallest columns.

    `weight` names a column counting how many input rows a row stands for (for
    merging an existing current table); otherwise each row counts once. The
    choice is a grouped min over a sort-key struct: partial aggregation keeps
    a heavily repeated id balanced.
    """
    rest = [c for c in TYPED_COLUMNS if c != "incident_id"]
    order = (latest_nulls_last("reported_at") + [F.col("source") != "recent"]
             + [f for c in rest for f in asc_nulls_last(c)])
    best = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                          F.struct(*rest).alias("_row"))).alias("_best")
    n = F.sum(weight).cast("bigint") if weight else F.count(F.lit(1))
    out = typed.groupBy("incident_id").agg(best, n.alias("report_rows"))
    return out.select("incident_id", *[F.col(f"_best._row.{c}").alias(c) for c in rest], "report_rows")


def merge_current(existing: DataFrame, arriving_typed: DataFrame) -> DataFrame:
    """Merge newly typed rows into an existing current-by-id table (later reports replace earlier ones)."""
    old = existing.select(*TYPED_COLUMNS, F.col("report_rows").alias("_w"))
    new = arriving_typed.select(*TYPED_COLUMNS, F.lit(1).cast("bigint").alias("_w"))
    return current_rows(old.unionByName(new), weight="_w")


def incident_current_by_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the one-row-per-id current table built from both extracts."""
    out_dir = out_dir or output_path(spark, "incident_current", location_key(data_dir))
    current = current_rows(type_incidents(read_raw_incidents(spark, data_dir)))
    return store_version(current, out_dir)


INCIDENT_INGEST_SQL = f"WITH {TYPED_INCIDENTS_SQL} SELECT {', '.join(TYPED_COLUMNS)} FROM typed"

INCIDENT_PROFILE_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT count(*) AS row_count, count(reported_at) AS rows_with_report_date,
  count(*) FILTER (WHERE reported_at IS NULL) AS null_reported_at,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_lat_lon FROM typed"""

CAST_FAILURE_AUDIT_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
pairs AS (
  SELECT source, unnest([
    {{'c': 'reported_at', 'r': date_rptd IS NOT NULL, 't': reported_at IS NOT NULL}},
    {{'c': 'occurred_at', 'r': date_occ IS NOT NULL, 't': occurred_at IS NOT NULL}},
    {{'c': 'time_hhmm', 'r': time_occ IS NOT NULL, 't': time_hhmm IS NOT NULL}},
    {{'c': 'area_id', 'r': area IS NOT NULL, 't': area_id IS NOT NULL}},
    {{'c': 'victim_age', 'r': vict_age IS NOT NULL, 't': victim_age IS NOT NULL}},
    {{'c': 'weapon_code', 'r': weapon_used_cd IS NOT NULL, 't': weapon_code IS NOT NULL}},
    {{'c': 'lat', 'r': raw_lat IS NOT NULL, 't': lat IS NOT NULL}},
    {{'c': 'lon', 'r': raw_lon IS NOT NULL, 't': lon IS NOT NULL}}]) AS p FROM typed)
SELECT source, p.c AS column_name, count(*) FILTER (WHERE p.r) AS raw_present,
  count(*) FILTER (WHERE p.r AND NOT p.t) AS failed, count(*) FILTER (WHERE NOT p.r) AS raw_null
FROM pairs GROUP BY 1, 2"""

COORDINATE_QUALITY_SQL = f"""WITH {TYPED_INCIDENTS_SQL}
SELECT source, CAST(year(reported_at) AS INTEGER) AS year, count(*) AS total,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_coords,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) AS null_island,
  count(*) FILTER (WHERE (lat = 0) <> (lon = 0)) AS one_zero,
  count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS usable
FROM typed GROUP BY 1, 2"""

DISTINCT_INCIDENTS_SQL = f"""WITH {RAW_INCIDENTS_SQL}
SELECT source, dr_no, date_rptd, count(*) AS copies FROM raw GROUP BY source, {', '.join(RAW_INCIDENT_COLUMNS)}"""

_DIFF = ", ".join(
    f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in RAW_INCIDENT_COLUMNS if c != "dr_no")
DUPLICATE_ID_CONFLICTS_SQL = f"""WITH {RAW_INCIDENTS_SQL},
d AS (SELECT * EXCLUDE (source), bool_or(source = 'early') AS e, bool_or(source = 'recent') AS r, count(*) AS n
      FROM raw GROUP BY ALL)
SELECT dr_no, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, bool_or(e) AS in_early, bool_or(r) AS in_recent,
  list_sort(list_filter([{_DIFF}], lambda x: x IS NOT NULL)) AS differing_columns
FROM d GROUP BY dr_no HAVING sum(n) >= 2"""

INCIDENT_CURRENT_BY_ID_SQL = f"""WITH {TYPED_INCIDENTS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reported_at DESC NULLS LAST,
        CASE WHEN source = 'recent' THEN 0 ELSE 1 END, {', '.join(c + ' NULLS LAST' for c in TYPED_COLUMNS if c != 'incident_id')}) AS rn,
      count(*) OVER (PARTITION BY incident_id) AS report_rows FROM typed)
SELECT {', '.join(TYPED_COLUMNS)}, report_rows FROM r WHERE rn = 1"""
