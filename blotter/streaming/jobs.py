"""Streaming incident jobs: typed ingest, running counts, first report per id, enrichment, alerts."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.labels import is_firearm
from blotter.functions.parsing import us_timestamp
from blotter.operators.nearest import nearest_sites
from blotter.plans.common import stations
from blotter.plans.dayparts import daypart_counts
from blotter.sources.storage import latest_version, location_key, output_path, write_version
from blotter.sources.tables import EXTRACTS, RAW_INCIDENT_COLUMNS, RAW_INCIDENT_SCHEMA, table_path
from blotter.sources.typed import TYPED_COLUMNS, type_incidents


def extract_stream(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows of every extract location (a file, or a folder of them) as one stream, matched by name, with `source`.

    A file counts when it arrives, whatever date it carries.
    """
    frames = []
    for source, path in paths.items():
        reader = spark.readStream.schema(RAW_INCIDENT_SCHEMA).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = _files(spark, {source: path}).select("path").take(2)
        if len(files) == 1 and posixpath.basename(files[0][0]) == posixpath.basename(path.rstrip("/")):
            # A stream watches folders: take this one's parent, restricted to the file's name.
            path, name = posixpath.split(path.rstrip("/"))
            reader = reader.option("pathGlobFilter", name)
        frames.append(reader.parquet(path).select(F.lit(source).alias("source"), *RAW_INCIDENT_COLUMNS))
    return reduce(DataFrame.unionByName, frames)


def _files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Path, length and date of every file, without reading any."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths.values()))
            .select("path", "length", "modificationTime"))


def current_state(spark: SparkSession, base: str, paths: dict[str, str]) -> str:
    """The folder for a job's table and checkpoint under `base`.

    A stream takes each file name once, and what a file added can't be withdrawn. When a file that was taken is gone
    or has a new length or date, as after a table folder is written anew, the job starts over in a new folder and
    takes all files again.
    """
    now = _files(spark, paths)
    record = base + "/files"
    try:
        known = spark.read.parquet(record)
    except AnalysisException:  # the first run
        now.withColumn("start", F.lit(0)).write.parquet(record)
        return base + "/start-0"
    start = known.agg(F.max("start")).first()[0] or 0
    known = known.where(F.col("start") == start)
    replaced = known.alias("k").join(now.alias("n"), "path", "left").where(
        "n.length is null or k.length != n.length or k.modificationTime != n.modificationTime")
    if replaced.isEmpty():
        now = now.join(known, "path", "left_anti")
    else:
        start += 1
    now.withColumn("start", F.lit(start)).write.mode("append").parquet(record)
    return f"{base}/start-{start}"


def extract_paths(data_dir: str) -> dict[str, str]:
    return {source: table_path(data_dir, table) for table, source in EXTRACTS.items()}


def as_instant(ts: Column) -> Column:
    """A `timestamp_ntz` read as a UTC instant, for event-time operators (no zone shifts)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_seconds(F.timestamp_diff("SECOND", epoch, ts))


def _run(writer, checkpoint: str):
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _paths(spark: SparkSession, name: str, base: str | None, data_dir: str) -> tuple[str, str]:
    base = base or output_path(spark, "streams", name, location_key(data_dir))
    base = current_state(spark, base, extract_paths(data_dir))
    return base + "/table", base + "/checkpoint"


def stream_typed_ingest(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Type extract files as they land and append them, exactly once, to the typed table.

    Rows without a report date also go, with their raw text and source, to a
    quarantine table written by its own exactly-once file sink.
    """
    table, ck = _paths(spark, "typed_ingest", base, data_dir)
    raw = extract_stream(spark, extract_paths(data_dir))
    typed = type_incidents(raw).withColumn("report_year", F.year("reported_at"))
    _run(typed.writeStream.format("parquet").option("path", table).partitionBy("report_year"), ck)
    quarantine = raw.where(us_timestamp("date_rptd").isNull())
    _run(quarantine.writeStream.format("parquet").option("path", table + "_quarantine"), ck + "_quarantine")
    return spark.read.parquet(table).select(*TYPED_COLUMNS)


def _complete_counts(spark: SparkSession, name: str, counts: DataFrame, base: str | None, data_dir: str,
                     result: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run a streaming aggregate in complete mode; every batch writes `result` of all counts as a new version."""
    table, ck = _paths(spark, name, base, data_dir)

    def write(batch: DataFrame, _batch_id: int) -> None:
        write_version(result(batch), table)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), ck)
    return spark.read.parquet(latest_version(spark, table))


def stream_monthly_counts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Running rows per report year and month; late rows for old months still count."""
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir))).where(F.col("reported_at").isNotNull())
    counts = (typed.groupBy(F.year("reported_at").cast("int").alias("year"), F.month("reported_at").cast("int").alias("month"))
              .agg(F.count(F.lit(1)).alias("incident_count")))
    return _complete_counts(spark, "monthly_counts", counts, base, data_dir)


def stream_street_dayparts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Street-premise rows per part of the day, kept current from the stream."""
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    return _complete_counts(spark, "street_dayparts", daypart_counts(typed), base, data_dir)


def stream_daily_firearm_by_area(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Firearm rows per precinct and occurrence date; no row is discarded for lateness."""
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    kept = typed.where(is_firearm(F.col("weapon_code")) & F.col("occurred_at").isNotNull() & F.col("area_id").isNotNull())
    counts = kept.groupBy("area_id", F.to_date("occurred_at").alias("occurred_date")).agg(
        F.count(F.lit(1)).alias("incident_count"))
    return _complete_counts(spark, "daily_firearm_by_area", counts, base, data_dir)


def first_of_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of every incident_id in each Arrow batch."""
    for batch in batches:
        codes = batch.column("incident_id").dictionary_encode(null_encoding="encode").indices.to_numpy()
        yield batch.take(pa.array(np.sort(np.unique(codes, return_index=True)[1])))


def stream_first_report_per_id(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Keep the first arriving row of every report id; the seen-id state lives in the checkpoint.

    The state holds one entry per distinct id; for very large id sets run the
    session with the RocksDB state store provider. Repeats are dropped inside the
    reading tasks first, so that an id with very many rows sends few of them to its state.
    """
    table, ck = _paths(spark, "first_report_per_id", base, data_dir)
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    told = typed.select("incident_id", "source", "reported_at", "area_id", "weapon_code", "lat", "lon")
    first = told.mapInArrow(first_of_batch, told.schema).dropDuplicates(["incident_id"])
    _run(first.writeStream.format("parquet").option("path", table), ck)
    return spark.read.parquet(table)


def stream_watermarked_weekly_counts(spark: SparkSession, data_dir: str, lateness: str = "30 days",
                                     base: str | None = None) -> DataFrame:
    """Weekly rows per precinct by occurrence time; a week closes once the watermark passes it.

    Rows arriving later than `lateness` behind the latest occurrence time seen
    are dropped, and closed weeks are appended once, never revised. Weeks run
    Monday to Sunday.
    """
    table, ck = _paths(spark, "watermarked_weekly_counts", base, data_dir)
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    ev = (typed.where(F.col("occurred_at").isNotNull() & F.col("area_id").isNotNull())
          .withColumn("event_time", as_instant(F.col("occurred_at"))).withWatermark("event_time", lateness))
    weekly = ev.groupBy(F.window("event_time", "7 days", "7 days", "4 days").alias("w"), "area_id").agg(
        F.count(F.lit(1)).alias("incident_count"))
    day = F.lit(86400)
    out = weekly.select(
        "area_id",
        F.date_from_unix_date((F.unix_seconds(F.col("w.start")) / day).cast("int")).alias("week_start"),
        "incident_count")
    _run(out.writeStream.outputMode("append").format("parquet").option("path", table), ck)
    return spark.read.parquet(table)


def stream_nearest_station_enrich(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Located rows enriched with their nearest station(s) and distance, written exactly once."""
    table, ck = _paths(spark, "nearest_station_enrich", base, data_dir)
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    lat, lon = F.col("lat"), F.col("lon")
    pts = typed.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0.0) & (lon == 0.0)))
    near = nearest_sites(pts, stations(spark, data_dir), ties="all").select(
        "incident_id", "source", "prec", "division", "distance_km")
    _run(near.writeStream.format("parquet").option("path", table), ck)
    return spark.read.parquet(table)


def spike_alerts(daily: DataFrame, days: int = 28, factor: float = 3.0, minimum: int = 5) -> DataFrame:
    """Precinct-days whose count exceeds `factor` times the mean of the preceding `days` days.

    Days without rows count as zero: the baseline is the sum over the window
    divided by `days`, and it exists only when the whole window lies on or
    after the precinct's first report date. A range window over day numbers
    needs no zero-filled calendar.
    """
    day_no = F.unix_date("report_date")
    w = Window.partitionBy("area_id").orderBy(day_no).rangeBetween(-days, -1)
    first = F.min(day_no).over(Window.partitionBy("area_id"))
    with_base = (daily.withColumn("_sum", F.coalesce(F.sum("incident_count").over(w), F.lit(0)))
                 .withColumn("_first", first))
    base = F.col("_sum") / F.lit(float(days))
    return (with_base.where((day_no - days >= F.col("_first")) & (F.col("incident_count") > base * factor)
                            & (F.col("incident_count") >= minimum))
            .select("area_id", "report_date", "incident_count", base.alias("baseline")))


def stream_area_spike_alerts(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Daily counts per precinct kept by the stream; alerts recomputed from them after each batch."""
    typed = type_incidents(extract_stream(spark, extract_paths(data_dir)))
    daily = (typed.where(F.col("area_id").isNotNull() & F.col("reported_at").isNotNull())
             .groupBy("area_id", F.to_date("reported_at").alias("report_date"))
             .agg(F.count(F.lit(1)).alias("incident_count")))
    return _complete_counts(spark, "area_spike_alerts", daily, base, data_dir, spike_alerts)


def incremental_load(spark: SparkSession, landing: dict[str, str], table: str, checkpoint: str) -> DataFrame:
    """Append newly arrived extract files to the typed table exactly once.

    The file-stream source records every file it has taken in the checkpoint,
    and the file sink commits each batch atomically, so a run stopped at any
    point and started again neither skips nor repeats a file. Returns typed
    rows per source now in the table.
    """
    typed = type_incidents(extract_stream(spark, landing)).withColumn("report_year", F.year("reported_at"))
    _run(typed.writeStream.format("parquet").option("path", table).partitionBy("report_year"), checkpoint)
    return spark.read.parquet(table).groupBy("source").agg(F.count(F.lit(1)).alias("row_count"))


def incident_incremental_load(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """Load the extract files that have arrived and are not yet in the typed table; rows per source."""
    table, ck = _paths(spark, "incremental_load", base, data_dir)
    return incremental_load(spark, extract_paths(data_dir), table, ck)


STREAM_AREA_SPIKE_ALERTS_SQL_BODY = """daily AS (SELECT area_id, CAST(reported_at AS DATE) AS d, count(*) AS c FROM typed
  WHERE area_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(c) OVER (PARTITION BY area_id ORDER BY d
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS s,
      min(d) OVER (PARTITION BY area_id) AS f FROM daily)
SELECT area_id, d AS report_date, c AS incident_count, s / 28.0 AS baseline FROM w
WHERE d - 28 >= f AND c > 3 * s / 28.0 AND c >= 5"""
