"""Where jobs write: a folder under the cluster's shared checkpoint location.

The location comes from the session (`spark.checkpoint.dir`, or the
checkpoint directory already set on the context). When neither is set, a
session whose executors live in one process (`local[...]`) uses a folder under
its warehouse directory; on a cluster, where every machine would write to its
own disk, the job stops with a message that names the setting.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The stable shared folder: the same across application restarts."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # The context appends a per-application folder; its parent is the configured one.
        return posixpath.dirname(current.rstrip("/"))
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that the driver and all executors share")
    base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(base)
    return base


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path for a job's output under the shared location."""
    return posixpath.join(shared_dir(spark), "blotter", *parts)


def location_key(path: str) -> str:
    """A short stable name for an input location, so state for different inputs never mixes."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def write_draft(frame: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str) -> str:
    """Write a table's new content below `folder` and return its path. It counts only once `finish_version` gets it.

    `options` are those of Spark's Parquet writer.
    """
    path = posixpath.join(folder, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    writer = frame.write.options(**options)
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
    return path


def finish_version(spark: SparkSession, path: str) -> None:
    """Make a complete draft count as a version of its table, by a record below `finished`."""
    folder, name = posixpath.split(path)
    spark.range(1).coalesce(1).write.parquet(posixpath.join(folder, "finished", name))


def write_version(frame: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str) -> str:
    """Write a table's new content as the latest version below `folder` and return its path.

    Earlier versions stay, so running queries can finish reading them and nothing that was there is removed.
    A version counts once its write is complete.
    """
    path = write_draft(frame, folder, partition_by, **options)
    finish_version(frame.sparkSession, path)
    return path


def store_version(frame: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int | str) -> DataFrame:
    """`write_version`, and the table as read back from there, with its columns' types even if it has no rows."""
    path = write_version(frame, folder, partition_by, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def latest_version(spark: SparkSession, folder: str) -> str:
    """The path of the last version below `folder` that `write_version` completed."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(posixpath.join(folder, "finished")))
    name = F.regexp_extract("path", "/(version-[0-9]+-[0-9a-f]+)/", 1)
    return posixpath.join(folder, files.agg(F.max(name)).first()[0])


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The rows of `frame`, written once to a new folder of the shared location and read back.

    Cuts the lineage like a checkpoint, but computes the frame only once, and later
    reads can skip columns. The folder stays, as the returned frame reads it lazily.
    """
    path = output_path(frame.sparkSession, "intermediate", f"{label}-{uuid.uuid4().hex}")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
