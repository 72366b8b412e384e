"""Writers for the typed tables.

* ``append_new`` appends only rows whose key is not in the table yet, so a rerun
  adds nothing twice.  Keys are looked up in the whole table, because a late
  delivery can carry another day; only the key columns are read.
* ``append_captures`` decides by capture instead of by row: once a capture is
  stored, another body delivered for it adds nothing.
* ``write_run`` replaces the result of an earlier run.  Nothing is deleted: each
  repetition is a new version, and ``read_runs`` takes the newest complete one.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool | None:
    """Whether ``path`` exists, asked of the cluster's file system; None when
    the session gives no access to it."""
    try:
        jvm, jsc = spark._jvm, spark._jsc
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return bool(hadoop_path.getFileSystem(jsc.hadoopConfiguration()).exists(hadoop_path))
    except Exception:
        return None


def matching_globs(spark: SparkSession, patterns: list[str]) -> list[str]:
    """The glob patterns that match at least one path (all of them when the
    session gives no access to the file system)."""
    kept = []
    for pattern in patterns:
        try:
            jvm, jsc = spark._jvm, spark._jsc
            hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
            found = hadoop_path.getFileSystem(jsc.hadoopConfiguration()).globStatus(hadoop_path)
            if found is not None and len(found) > 0:
                kept.append(pattern)
        except Exception:
            kept.append(pattern)
    return kept


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    if path_exists(spark, path) is False:
        return None
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``df`` whose key is not yet stored at ``path``.

    ``df`` must be unique on ``keys``.  The table at ``path`` then holds every
    key of ``df`` exactly once, in whichever partition it came first; keys may
    hold nulls.

    With ``partition_by``, the new rows are gathered by partition before the
    write, and AQE splits large partitions, so that the number of files follows
    the data and not the number of tasks.
    """
    existing = read_if_exists(df.sparkSession, path)
    new_rows = df
    if existing is not None:
        stored = existing.select(F.struct(*keys).alias("_stored"))
        new_rows = df.join(stored, F.struct(*keys).eqNullSafe(F.col("_stored")), "left_anti")
    append_all(new_rows, path, keys, partition_by)


def append_all(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append all rows of ``df``, which are known to be new.  Takes what ``append_new`` takes."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def append_captures(rows: DataFrame, captures: DataFrame, path: str, partition_by: list[str]) -> None:
    """Append the ``rows`` of all ``captures`` that are not stored at ``path`` yet.

    ``rows`` hold one delivery of each capture and any number of rows for it.  A
    capture without rows is remembered beside the table, in a folder that reads
    of the table skip, so a later delivery adds nothing either.
    """
    spark, empty = rows.sparkSession, f"{path}/_without_rows"
    known = read_if_exists(spark, empty)
    append_new(rows if known is None else rows.join(known, "capture_id", "left_anti"), path, ["capture_id"], partition_by)
    ids = captures.select("capture_id").distinct()
    stored = read_if_exists(spark, path)
    append_new(ids if stored is None else ids.join(stored.select("capture_id"), "capture_id", "left_anti"), empty, ["capture_id"])


def write_run(rows: DataFrame, path: str, run: str, partition_by: str | None = None) -> DataFrame:
    """Store the result of ``run`` below ``path``, in place of what an earlier
    repetition stored; returns it as written."""
    folder = f"{path}/run={quote(run, safe='')}/version={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(folder)
    else:
        rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_runs(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest complete version of every run stored below ``path``, with its
    name in the column ``run``; None without any.  A given ``schema`` saves the job
    that would read it from the files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/run=*/version=*/_SUCCESS")
    done = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop_path) or []
    newest = {folder.getParent(): folder.getName() for folder in sorted((f.getPath().getParent() for f in done), key=str)}
    if not newest:
        return None
    reader = spark.read.option("basePath", path)
    return (reader.schema(schema) if schema else reader).parquet(*[f"{run}/{version}" for run, version in newest.items()]).drop("version")


def read_table_at(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a written table back with its columns in the given order."""
    return spark.read.parquet(path).select(*columns)


def write_captures(captures: DataFrame, path: str) -> None:
    """Append raw captures to a compressed Parquet archive partitioned by kind
    and day; captures already archived (same source, path and time) are
    skipped.  ``captures`` holds each capture once, already laid out by
    ``capstan.operators.archive.compact_rows``."""
    append_new(captures, path, ["source", "capture_id", "captured_at"], ["kind", "capture_date"])


def write_media(media: DataFrame, path: str) -> None:
    """Append stored media rows partitioned by owner kind, skipping paths
    already stored."""
    append_new(media, path, ["path"], ["owner_kind"])
