"""Raw table readers with declared schemas, matched by column name.

The two incident extracts carry the same 24 text columns in different
orders, so every read declares its schema and selects columns by name before
any union; nothing depends on position.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw incident columns, in the order of the older extract.
RAW_INCIDENT_COLUMNS: tuple[str, ...] = (
    "dr_no", "date_rptd", "date_occ", "time_occ", "area", "area_name", "rpt_dist_no",
    "part_1_2", "crm_cd", "crm_cd_desc", "mocodes", "vict_age", "vict_sex", "vict_descent",
    "premis_cd", "premis_desc", "weapon_used_cd", "weapon_desc", "status", "status_desc",
    "location", "cross_street", "lat", "lon",
)
RAW_INCIDENT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_INCIDENT_COLUMNS])

# Extract table name -> source label.
EXTRACTS: dict[str, str] = {"crimes_early": "early", "crimes_recent": "recent"}

GEOCODES_SCHEMA = T.StructType([
    T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType()),
    T.StructField("zipcode", T.StringType()),
])
INCOME_SCHEMA = T.StructType([
    T.StructField("zip_code", T.StringType()), T.StructField("community", T.StringType()),
    T.StructField("estimated_median_income", T.StringType()),
])
STATIONS_SCHEMA = T.StructType([
    T.StructField("objectid", T.LongType()), T.StructField("division", T.StringType()),
    T.StructField("location", T.StringType()), T.StructField("prec", T.LongType()),
    T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()),
])


# What the CSV reader puts for a cell without quotes or text, before it becomes null. No real cell has this text;
# with the usual empty text here, a quoted empty cell would become null too.
MISSING_CELL = "\x01missing\x01"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(data_dir, f"{name}.{fmt}")


def one_record_per_line(spark: SparkSession, path: str) -> bool:
    """Whether every line of the CSV files is surely a record of its own, so that they can be read in pieces.

    Not so if a line has a quote that neither opens nor closes a cell within the line, a carriage return before its
    end, or nothing but white space.
    """
    line = F.rtrim("value", F.lit("\r"))
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '(^|,)"[^"]*"(?=,|$)', "")
    # The first half of each pair is quick and rules out most lines.
    unsure = (line.contains('"') & unquoted.contains('"')) | line.contains("\r") | ((line < "!") & line.rlike(r"^[\x00-\x20]+$"))
    return spark.read.option("lineSep", "\n").text(path).agg(F.count_if(unsure)).first()[0] == 0


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV file, or a folder of files with one header, with the columns of `schema`.

    Columns are found by the header's names, in any order and beside any others. Case, outer spaces and
    punctuation don't count: `"AREA "` is `area` and `Part 1-2` is `part_1_2`. Cells that don't fit a column's
    type become null; text stays as it is, with outer spaces and line breaks, and "" differs from a missing cell.
    Many tasks share a large file, unless some cell holds a line break. Then each file is read by one task: publish a
    very large table with such cells as several files.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", not one_record_per_line(spark, path))
           .option("nullValue", MISSING_CELL).option("emptyValue", "").csv(path))
    named = {re.sub(r"[^a-z0-9]+", "_", c.strip().lower()).strip("_"): c for c in raw.columns}
    missing = [c for c in schema.names if c not in named]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}; its header names {', '.join(raw.columns)}")
    return raw.select(*(raw[f"`{named[f.name]}`"].try_cast(f.dataType).alias(f.name) for f in schema))


def read_file(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """One table from `path`, matched by column name; `fmt` is 'parquet' or 'csv'."""
    return read_csv(spark, path, schema) if fmt == "csv" else spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    return read_file(spark, table_path(data_dir, name, fmt), schema, fmt)


def read_extract(spark: SparkSession, path: str, source: str, fmt: str = "parquet") -> DataFrame:
    """One raw incident extract as text columns in canonical order plus its `source` label."""
    return read_file(spark, path, RAW_INCIDENT_SCHEMA, fmt).select(F.lit(source).alias("source"), *RAW_INCIDENT_COLUMNS)


def read_raw_incidents(spark: SparkSession, data_dir: str, extracts: dict[str, str] | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Both raw incident extracts combined by column name, every row kept."""
    extracts = extracts or EXTRACTS
    frames = [read_extract(spark, table_path(data_dir, t, fmt), s, fmt) for t, s in extracts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_geocodes(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "geocodes", GEOCODES_SCHEMA, fmt)


def read_income(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "income_2015", INCOME_SCHEMA, fmt)


def read_stations(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, data_dir, "stations", STATIONS_SCHEMA, fmt)
