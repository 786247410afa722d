"""A typed incident table of which one extract can be replaced when it is published anew.

Every extract has its own part of the table, so replacing one leaves the others' files alone. Beside each part
lies a digest of the raw rows it was made from: the number of copies of each row, by report id. Two copies of an
extract are compared through their digests alone, whatever the files are called and however the rows are ordered.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.quality import store_typed
from blotter.sources.storage import finish_version, latest_version, store_version, write_draft
from blotter.sources.tables import RAW_INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA
from blotter.sources.typed import type_incidents

DIGEST = "dr_no string, row struct<a: bigint, b: bigint>, copies bigint"


def raw_digest(raw: DataFrame) -> DataFrame:
    """How often each raw row occurs: dr_no, a 128-bit hash of all columns by name, and copies."""
    # Hashes skip nulls, so the marks of missing cells are hashed along.
    cells = [c for name in RAW_INCIDENT_COLUMNS for c in (F.col(name), F.col(name).isNull())]
    row = F.struct(F.xxhash64(*cells).alias("a"), F.xxhash64(F.lit("row"), *cells).alias("b"))
    return raw.groupBy("dr_no", row.alias("row")).agg(F.count("*").alias("copies"))


def changed_ids(old: DataFrame, new: DataFrame) -> DataFrame:
    """Report ids whose rows differ between two digests: dr_no, change (added, withdrawn, changed), old_rows, new_rows.

    A digest has each row once. So hashes of its rows and their copies, joined by exclusive or over both digests, leave
    zero only where an id has the same rows in both. No row needs to meet its counterpart.
    """
    none = F.lit(0).cast("long")
    both = (old.select("dr_no", "row", "copies", F.col("copies").alias("old"), none.alias("new"))
            .unionByName(new.select("dr_no", "row", "copies", none.alias("old"), F.col("copies").alias("new"))))
    ids = both.groupBy("dr_no").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
                                    F.bit_xor(F.xxhash64("row", "copies")).alias("a"),
                                    F.bit_xor(F.xxhash64(F.lit("id"), "row", "copies")).alias("b")).where("a != 0 or b != 0")
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "withdrawn").otherwise("changed")
    return ids.select("dr_no", change.alias("change"), "old_rows", "new_rows")


def load_extract(raw: DataFrame, source: str, table: str) -> DataFrame:
    """Make `raw` the table's only rows of `source`, and return the report ids that this adds, changes or withdraws.

    `raw` has the raw incident columns. A copy with the same rows as the one loaded last leaves the table as it is. A run
    that stops halfway leaves the old copy in place; run it again.
    """
    spark, part = raw.sparkSession, posixpath.join(table, source)
    try:
        old = spark.read.parquet(latest_version(spark, part + "-digest"))
    except AnalysisException:  # the first copy
        old = None
    draft = write_draft(raw_digest(raw), part + "-digest")
    new = spark.read.schema(DIGEST).parquet(draft)
    changes = store_version(changed_ids(spark.createDataFrame([], DIGEST) if old is None else old, new), part + "-changes")
    if old is None or not changes.isEmpty():
        labelled = raw.select(F.lit(source).alias("source"), *RAW_INCIDENT_COLUMNS)
        store_typed(labelled, part)
        # The digest comes last: only with it the copy counts as loaded.
        finish_version(spark, draft)
    return changes


def restatements(old: DataFrame, new: DataFrame) -> DataFrame:
    """Figures that differ between two runs of `export.all_reports`, one row each.

    Rows are matched by report, year, month and label. A distance counts as changed beyond one part in a million.
    """
    keys, values = ["report", "year", "month", "label"], {"incident_count": "count", "distance_km": "km", "month_rank": "rank"}
    side = lambda df, name: df.select(*keys, F.lit(name).alias("run"), F.struct(*values).alias("row"))
    run = lambda name: F.max(F.when(F.col("run") == name, F.col("row"))).alias(name)
    met = side(old, "old").unionByName(side(new, "new")).groupBy(*keys).agg(run("old"), run("new"))
    moved = F.abs(F.col("new.distance_km") - F.col("old.distance_km")) > F.abs(F.col("old.distance_km")) * 1e-6
    differs = (~F.col("old.incident_count").eqNullSafe(F.col("new.incident_count"))
               | ~F.col("old.month_rank").eqNullSafe(F.col("new.month_rank")) | F.coalesce(moved, F.lit(False)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").when(differs, "changed")
    return met.withColumn("change", change).where("change is not null").select(*keys, "change", *(
        F.col(f"{run}.{c}").alias(f"{run}_{short}") for c, short in values.items() for run in ("old", "new")))


def read_refreshed(spark: SparkSession, table: str, sources: tuple[str, ...] = ("early", "recent")) -> DataFrame:
    """The typed rows of all extracts that were loaded into `table`."""
    none = spark.createDataFrame([], RAW_INCIDENT_SCHEMA).withColumn("source", F.lit(""))
    schema = type_incidents(none).withColumn("report_year", F.year("reported_at")).schema
    return reduce(DataFrame.unionByName, (
        spark.read.schema(schema).parquet(latest_version(spark, posixpath.join(table, source))) for source in sources))
