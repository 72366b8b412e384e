"""Ingesting live-video captures as they arrive.

Every micro-batch runs the same projections as the batch jobs on the captures
that are not in the ingest ledger yet, and appends their rows to the typed tables.
The ledger is written last.  So a repeated delivery, another body of a stored
capture, or a late one never adds rows twice.

The ledger records, per capture, its kind, status and how many rows its projection
produced.  It is also the key index: it is stored in buckets by archive folder, and
a batch reads only the buckets of its own captures.  Its cost follows the folders
that captures arrive for, not the age of the tables.

Only the first batch after a start can repeat one that was stopped half-way; that
one also looks its captures up in the typed tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from capstan import session as S
from capstan.operators import live as L
from capstan.functions.delivery import DELIVERY, first_delivery, folder_bucket
from capstan.operators.quality import capture_status
from capstan.sources.sinks import append_all, append_new, read_if_exists
from capstan.sources.tables import TABLE_SCHEMAS
from capstan.streaming.replay import table_stream

# Projection of each capture kind: (table name, function, key columns).
PROJECTIONS = {
    L.LIVE_MAP: ("live_snapshots", L.live_snapshots, ["capture_id", "pos"]),
    L.VIEWERS: ("viewer_interactions", L.viewer_interactions, ["capture_id"]),
    L.VIDEO_META: ("video_metadata", L.video_metadata, ["capture_id"]),
    L.VIDEO_DETAIL: ("engagement_snapshots", L.engagement_snapshots, ["capture_id"]),
    L.VIDEO_PAGE: ("post_broadcast_snapshots", L.post_broadcast_snapshots, ["capture_id"]),
}


LEDGER_COLUMNS = ["capture_id", "kind", "video_id", "capture_date", "status", "rows_emitted"]


def ledger(captures: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per capture and kind: video, day, status, rows emitted and when it was delivered.

    ``snapshots`` are the ``live_snapshots`` of the same captures.
    """
    status = capture_status(captures).withColumn("delivered_at", F.col(DELIVERY)["at"])
    snapshot_rows = snapshots.groupBy("capture_id").agg(F.count(F.lit(1)).alias("n"))
    return first_delivery(status, ["capture_id", "kind"]).join(snapshot_rows, "capture_id", "left").select(
        "capture_id", "kind", "video_id", "capture_date", "status",
        F.when(F.col("kind") == L.LIVE_MAP, F.coalesce(F.col("n"), F.lit(0)))
         .otherwise(F.lit(1)).cast("bigint").alias("rows_emitted"), "delivered_at", folder_bucket())


def not_ingested(batch: DataFrame, ledger_path: str) -> DataFrame:
    """The captures of ``batch`` that the ledger does not have, reading only the buckets they fall in."""
    known = read_if_exists(batch.sparkSession, ledger_path)
    if known is None:
        return batch
    buckets = [r.bucket for r in batch.select(folder_bucket()).distinct().collect()]  # small numbers, LEDGER_BUCKETS at most
    repeated = known.filter(F.col("bucket").isin(buckets)).select("capture_id", "kind").join(
        batch.select("capture_id", "kind"), ["capture_id", "kind"], "left_semi")
    return batch.join(repeated, ["capture_id", "kind"], "left_anti")


def ingest_batch(batch: DataFrame, out_dir: str, may_repeat: bool = True) -> None:
    """Append one micro-batch to the typed tables, then to the ledger.

    The new captures are cached once, and the independent appends are submitted
    as concurrent Spark jobs, which share the cluster instead of running one
    after another.  The cache is filled before they start, as each executor would
    otherwise read the batch for itself.  The ledger counts the live-map rows that
    were appended, which wait for it on disk.  ``may_repeat`` says that an earlier
    try may have stored part of the batch.
    """
    new = not_ingested(batch, f"{out_dir}/ledger").persist()
    rows = {kind: project(new) for kind, (_, project, _) in PROJECTIONS.items()}
    snapshots = rows[L.LIVE_MAP].persist(StorageLevel.DISK_ONLY)
    append = append_new if may_repeat else append_all
    try:
        new.count()
        with ThreadPoolExecutor(max_workers=len(PROJECTIONS)) as pool:
            for done in [pool.submit(append, rows[kind], f"{out_dir}/{table}", ["capture_id"], ["capture_date"])
                         for kind, (table, _, _) in PROJECTIONS.items()]:
                done.result()
        append_all(ledger(new, snapshots), f"{out_dir}/ledger", ["capture_id"], ["bucket"])
    finally:
        snapshots.unpersist()
        new.unpersist()


def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Start the ingest stream; returns the running query."""
    done = []

    def ingest(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, out_dir, may_repeat=not done)
        done[:] = [batch_id]

    writer = stream.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def capture_stream_ingest(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run ``live_captures`` as a stream through the ingest job; return the ledger.

    Running it again with the same ``work`` folder resumes from the checkpoint
    and adds nothing.
    """
    work = work or S.work_dir(spark, "ingest")
    stream = table_stream(spark, data_dir, "live_captures", TABLE_SCHEMAS["live_captures"])
    start_ingest(stream, f"{work}/tables", f"{work}/checkpoint").awaitTermination()
    # A path that several kinds share counts once, as what was delivered first.
    first = Window.partitionBy("capture_id").orderBy("delivered_at", "kind")
    return spark.read.parquet(f"{work}/tables/ledger").withColumn("nth", F.row_number().over(first)).filter(
        "nth = 1").select(*LEDGER_COLUMNS)
